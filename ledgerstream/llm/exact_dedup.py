"""Exact duplicates by deterministic block naming.

Each text, without white space, is cut into blocks of a fixed size.  The distinct blocks
are sorted and numbered, so equal blocks get the same integer name and different blocks
different ones.  Adjacent names are paired and the distinct pairs numbered in turn, which
halves the names of a document each time, until one name is left.  Documents are equal
exactly if they end with the same name after the same number of rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import SPACE_PATTERN, Workspace, read_documents, row_keys, rows_named

BLOCK_CHARS = 4096


def _numbered(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Number distinct rows in sorted order within each partition."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _blocks(normal: Column, block_chars: int) -> Column:
    pieces = F.regexp_extract_all(normal, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(normal == "", F.array(F.lit(""))).otherwise(pieces)


def name_documents(docs: DataFrame, text_col: str, block_chars: int, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Give every row a collision-free identity of its text without white space.

    Returns the stored rows, with a ``_row`` number, text length and digest instead of
    the text, and a table (_row, rounds, name).  A block's digest only leads it to its
    name: the blocks themselves are compared, and should two different blocks ever share
    a digest, the job stops.
    """
    normal = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE_PATTERN, "")
    others = [c for c in docs.columns if c != text_col]
    cut = docs.select(
        F.monotonically_increasing_id().alias("_row"),
        *others,
        F.coalesce(F.char_length(text_col), F.lit(0)).alias("_chars"),
        normal.alias("_normal"),
    ).select(
        "_row", *others, "_chars", F.sha2("_normal", 256).alias("_sha256"), _blocks(F.col("_normal"), block_chars).alias("_blocks")
    )
    keyed = work.store(
        cut.select(
            "_row", *others, "_chars", "_sha256", F.transform("_blocks", lambda b: F.unhex(F.sha2(b, 256))).alias("_keys")
        ),
        "rows",
    )
    blocks = docs.select(F.explode(_blocks(normal, block_chars)).alias("block")).select(
        F.unhex(F.sha2("block", 256)).alias("key"), "block"
    )
    names = work.store(_numbered(blocks.distinct(), ["block"]).select("key", "name"), "names-0")
    found = names.agg(F.count("*"), F.countDistinct("key")).first()
    if found[0] != found[1]:
        raise ValueError("two different blocks share a SHA-256 digest")

    occurrences = keyed.select("_row", F.size("_keys").alias("n"), F.posexplode("_keys").alias("at", "key"))
    current = work.store(occurrences.join(names, "key").select("_row", "n", "at", "name"), "level-0")
    done, rounds = [], 0
    while True:
        done.append(current.where("n = 1").select("_row", F.lit(rounds).alias("rounds"), "name"))
        left = current.where("n > 1")
        if left.isEmpty():
            break
        rounds += 1
        odd = F.col("at") % 2 == 1
        pairs = left.groupBy("_row", (F.col("at") / 2).cast("int").alias("pair")).agg(
            F.first("n").alias("n"),
            F.min(F.when(~odd, F.col("name"))).alias("left"),
            F.coalesce(F.min(F.when(odd, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs = work.store(pairs, f"pairs-{rounds}")
        names = work.store(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), f"names-{rounds}")
        current = work.store(
            pairs.join(names, ["left", "right"]).select(
                "_row", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.col("pair").alias("at"), "name"
            ),
            f"level-{rounds}",
        )
    identities = done[0]
    for more in done[1:]:
        identities = identities.unionByName(more)
    return keyed.drop("_keys"), identities


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: which document of its class of equal texts stays.

    Texts are equal when they are identical without ASCII white space; a null text counts
    as empty, and all empty texts are one class.  The longest original text stays, then
    the smallest id (null last), then any one row of fully repeated rows.  Returns the id,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the text compared.
    An empty table gives no rows; other columns of ``docs`` are not read.
    """
    return _judged(docs, id_col, text_col, block_chars).drop("_key", "_hash").withColumnRenamed("_id", id_col)


def _judged(docs: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    work = Workspace(docs.sparkSession, "exact-dedup")
    docs = docs.select(F.col(id_col).alias("_id"), *row_keys(id_col, text_col), F.col(text_col).alias("_text"))
    rows, identities = name_documents(docs, "_text", block_chars, work)
    named = work.store(rows.join(identities, "_row"), "named")
    best = F.min(F.struct(-F.col("_chars"), F.col("_id").isNull(), F.col("_id"), F.col("_row")))
    classes = work.store(
        named.groupBy("rounds", "name").agg(best.alias("best"), F.count("*").alias("group_size")), "classes"
    )
    return named.join(classes, ["rounds", "name"]).select(
        "_id",
        F.col("best._id").alias("keep_id"),
        "group_size",
        (F.col("best._row") == F.col("_row")).alias("kept"),
        F.col("_sha256").alias("text_sha256"),
        "_key",
        "_hash",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that stay when each class of equal texts keeps one, with all columns."""
    return rows_named(docs, _judged(docs, id_col, text_col, block_chars).where("kept"), id_col, text_col)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, and which of them stay."""
    return exact_duplicates(read_documents(spark, data_dir))


#: What ``duplicate_documents`` returns, as SQL for a small table of documents.
DUPLICATE_DOCUMENTS_SQL = """
WITH d AS (
  SELECT doc_id, coalesce(length(text), 0) AS chars,
         regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', '', 'g') AS normal
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER same AS keep_id,
       count(*) OVER (PARTITION BY normal) AS group_size,
       row_number() OVER same = 1 AS kept,
       sha256(normal) AS text_sha256
FROM d
WINDOW same AS (PARTITION BY normal ORDER BY chars DESC, doc_id NULLS LAST)
"""
