"""The raw (bronze) table: creating it and loading landed lines into it.

Bronze keeps one row per loaded JSON line: the document as VARIANT (``raw_json``), the
load time as a timestamp without time zone (``inserted_at``), and the file and line it
came from.  It keeps duplicates (redelivered changes, reloaded files); the reduction to
the fact absorbs them.

Each load has a number and writes its valid lines, rejected lines and report into folders
of that number; the load history comes last and ends the load.  A load that broke off keeps
its number, so the next one overwrites whatever it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from ledgerstream.functions.jsondoc import parse_document
from ledgerstream.functions.timefmt import ntz_literal
from ledgerstream.operators.landing import load_report, new_files_lines, tag_lines
from ledgerstream.sources import fs

BRONZE_SCHEMA = StructType(
    [
        StructField("raw_json", VariantType()),
        StructField("inserted_at", TimestampNTZType()),
        StructField("file_path", StringType()),
        StructField("line_no", IntegerType()),
    ]
)
HISTORY_SCHEMA = StructType(
    [StructField("file_path", StringType()), StructField("loaded_at", TimestampNTZType())]
)

REJECTED_SCHEMA = StructType([*BRONZE_SCHEMA.fields[2:], StructField("value", StringType())])


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table of numbered loads if none exists; existing rows are kept."""
    if not fs.exists(spark, f"{path}/load=0/_SUCCESS"):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/load=0")


def ensure_bronze(spark: SparkSession, path: str) -> None:
    ensure_table(spark, path, BRONZE_SCHEMA)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_SCHEMA.fieldNames())


def bronze_rows(tagged_lines: DataFrame, now) -> DataFrame:
    """Valid tagged lines as bronze rows."""
    return tagged_lines.filter("ok").select(
        parse_document("value").alias("raw_json"),
        ntz_literal(now).alias("inserted_at"),
        "file_path",
        F.col("line_no").cast("int").alias("line_no"),
    )


def unloaded_lines(spark: SparkSession, lines: DataFrame, history: DataFrame, target: str, load: int) -> DataFrame:
    """Lines of files in neither history, and lines that files loaded earlier didn't have then."""
    own = spark.read.schema(HISTORY_SCHEMA).parquet(f"{target}/load_history").select("file_path")
    pending = new_files_lines(lines, history)
    fresh = new_files_lines(pending, own)
    grown = pending.join(own.distinct(), "file_path", "left_semi")
    if grown.isEmpty():
        return fresh
    loaded = None
    for table in ("bronze", "quarantine"):
        # What a load that broke off left doesn't count.
        rows = spark.read.parquet(f"{target}/{table}").filter(F.col("load") < load).select("file_path", "line_no")
        loaded = rows if loaded is None else loaded.unionByName(rows)
    return fresh.unionByName(grown.join(loaded, ["file_path", "line_no"], "left_anti"))


def load_new_files(
    spark: SparkSession,
    lines: DataFrame,
    history: DataFrame,
    target: str,
    now,
) -> tuple[DataFrame, DataFrame]:
    """Load lines of files in neither ``history`` nor the target's own history into ``<target>/bronze``.

    Writes ``<target>/quarantine`` (rejected lines), ``<target>/reports`` (per-file counts)
    and ``<target>/load_history`` (files loaded now).  Lines that come later for a file
    loaded before are loaded too.  Returns (loaded rows with raw_json as text, report).
    """
    ensure_bronze(spark, f"{target}/bronze")
    ensure_table(spark, f"{target}/load_history", HISTORY_SCHEMA)
    ensure_table(spark, f"{target}/quarantine", REJECTED_SCHEMA)
    load = 1 + spark.read.parquet(f"{target}/load_history").agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]

    def put(df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{target}/{table}/load={load}")

    tagged = tag_lines(unloaded_lines(spark, lines, history, target, load))
    put(tagged.select("file_path", F.col("line_no").cast("int").alias("line_no"), "value", "ok"), "_staged_lines")
    tagged = spark.read.parquet(f"{target}/_staged_lines/load={load}")
    put(bronze_rows(tagged, now), "bronze")
    put(tagged.filter(~F.col("ok")).select(*REJECTED_SCHEMA.fieldNames()), "quarantine")
    report = load_report(tagged)
    put(report, "reports")
    put(tagged.select("file_path").distinct().select("file_path", ntz_literal(now).alias("loaded_at")), "load_history")
    loaded = tagged.filter("ok").select(
        "file_path",
        "line_no",
        F.col("value").alias("raw_json"),
        ntz_literal(now).alias("inserted_at"),
    )
    return loaded, report
