"""Lines that many documents share, such as licence notices and page furniture.

Each document is exploded into its normalised lines, which are hashed and counted once a
document.  A line that enough documents hold goes from all of them but one, and what is
left of each text is put together again in its old order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import Workspace, read_documents, row_keys

MIN_CHARS = 40
MIN_DOCUMENTS = 5
ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A to Z in lower case and other letters as they are."""
    bare = F.trim(line, F.lit(ASCII_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _hashes(key: str) -> list[Column]:
    """128 bits that stand for a line: 64 of them would collide among 10^10 lines."""
    return [F.xxhash64(key).alias("_h1"), F.xxhash64(F.lit(1), key).alias("_h2")]


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """The documents without the lines they share, and with columns ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters that at least ``min_documents`` rows hold
    stays only in the document with the largest id, as often as it stands there.  Lines
    compare without ASCII white space at their ends and with A to Z in lower case.

    Every row counts as a document, repeated ones too; all rows with the largest id keep
    the line.  A null id is smaller than any other.  A null text becomes an empty one.  An
    empty table gives no rows.  Other columns stay as they are, but for columns already
    named ``n_lines`` or ``n_dropped``, which are replaced.
    """
    work = Workspace(docs.sparkSession, "shared-lines")
    texts = docs.select(F.col(id_col).alias("_id"), *row_keys(id_col, text_col), F.col(text_col).alias("_text"))
    long_enough = F.char_length("_line") >= min_chars

    # Each line once a document, so that a count of rows is one of documents.
    keys = F.array_distinct(F.transform(split_lines(F.col("_text")), line_key))
    lines = texts.select("_id", F.explode(keys).alias("_line")).where(long_enough)
    counted = lines.groupBy(*_hashes("_line")).agg(F.count("*").alias("_documents"), F.max("_id").alias("_last"))
    shared = work.store(counted.where(F.col("_documents") >= min_documents).drop("_documents"), "shared")

    placed = texts.select("_id", "_key", "_hash", F.posexplode(split_lines(F.col("_text"))).alias("_at", "_raw"))
    placed = placed.select("_id", "_key", "_hash", "_at", line_key(F.col("_raw")).alias("_line")).where(long_enough)
    found = placed.select("_id", "_key", "_hash", "_at", *_hashes("_line")).join(shared, ["_h1", "_h2"])
    # Repeated rows lose the same places, so a set of them serves each of the rows.
    drops = work.store(
        found.where(~F.col("_id").eqNullSafe(F.col("_last")))
        .groupBy("_key", "_hash")
        .agg(F.collect_set("_at").alias("_places")),
        "drops",
    )

    row = docs.select(F.struct("*").alias("_row"), *row_keys(id_col, text_col))
    # Sorted and merged at every size: the places grow with the documents, so a broadcast
    # would suit small corpora only and give way to another plan without notice.
    joined = row.join(drops.hint("merge"), ["_key", "_hash"], "left")
    text = F.coalesce(F.col(f"_row.{text_col}"), F.lit(""))
    n_lines = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    kept = F.when(F.col("_places").isNull(), text).otherwise(_without(text, F.col("_places")))
    others = [F.col(f"_row.{c}").alias(c) for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *others,
        kept.alias(text_col),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select(*columns, "n_lines", "n_dropped")


def _without(text: Column, places: Column) -> Column:
    """The text without the lines at the given places."""

    def reassemble(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")

    # Bound as a lambda's argument, the lines are split once and not once for each place.
    return F.get(F.transform(F.array(split_lines(text)), reassemble), F.lit(0))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays of its text."""
    kept = drop_shared_lines(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: What ``documents_without_shared_lines`` returns, as SQL for a small table of documents.
SHARED_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
),
shared AS (
  SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
  SELECT doc_id, place, line, (last IS NOT NULL AND doc_id <> last) AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
