"""What the corpus operators share: stored intermediate tables and bounded text slices."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstream.session import new_run_dir
from ledgerstream.sources import fs

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
#: Texts handed to a Python worker at once.
TEXT_ROWS = 1000


class Workspace:
    """Tables that one run of an operator writes under the session's shared folder.

    A stored table cuts the lineage: a lost executor costs only the tasks that read it,
    and values drawn while it was written never change.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_from_texts(self, df: DataFrame, name: str) -> DataFrame:
        """Store what Python functions make of whole texts, handing these over in small batches.

        Spark's usual batches suit short rows; of long texts, both Spark and the Python
        worker would hold tens of megabytes in every task.
        """
        conf, setting = self.spark.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
        before = conf.get(setting)
        conf.set(setting, TEXT_ROWS if int(before) <= 0 else min(TEXT_ROWS, int(before)))
        try:
            return self.store(df, name)
        finally:
            conf.set(setting, before)

    def drop(self, name: str) -> None:
        """Remove a table that this run stored and no longer reads."""
        fs.delete(self.spark, f"{self.path}/{name}")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(id_col: str, folds: int, fold: int):
    """Whether crc32 of the id's text falls into the fold kept from training (null: no)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def utf8_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The batch's texts as UTF-8 bytes, null as the empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def row_keys(id_col: str, text_col: str) -> list:
    """Columns _key and _hash that name a row by its id and text; null ids compare equal."""
    return [F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("_key"), F.xxhash64(text_col).alias("_hash")]


def rows_named(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``keys`` (_key, _hash) names, once each, with all columns."""
    named = docs.select(F.struct("*").alias("row"), *row_keys(id_col, text_col))
    return named.join(keys, ["_key", "_hash"], "left_semi").dropDuplicates(["_key", "_hash"]).select("row.*")


def running_start(df: DataFrame, keys: list[str], size: str, order: list[str], into: str) -> DataFrame:
    """Add where each row starts when the rows of a key lie end to end, ``size`` long each.

    Rows are dealt into as many hash groups as the square root of their number; a sum
    over a key's group totals places the groups, a window places the rows within one.  So a key that holds most rows is still worked on by many tasks.  ``order``
    makes the order within a group definite; ``df`` should be a stored table.
    """
    groups = 1 + math.isqrt(df.count())
    dealt = df.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    totals = dealt.groupBy(*keys, "_group").agg(F.sum(size).alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("_group").alias("_base_group"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"),
    )
    within = Window.partitionBy(*keys, "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
    same = F.col("_group") == F.col("_base_group")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (
        placed.join(bases, same)
        .withColumn(into, F.col("_base") + F.col("_within"))
        .drop("_group", "_within", "_base", "_base_group", *[f"_{k}" for k in keys])
    )
