"""Global ordering with gap-free positions, without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Instead the rows
are range-partitioned and sorted, tagged with ``monotonically_increasing_id`` (partition
index in the high bits, row index within the partition in the low 33 bits), and each
partition's first position comes from a count table with one row per partition — a
bounded table, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.session import work_dir

_ROW_BITS = 33


def with_positions(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Add ``position``: the 1-based place of each row in ``order`` (a total order)."""
    work_dir(df.sparkSession)  # reliable checkpoints need the shared folder
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_start"),
    )
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = tagged.join(F.broadcast(starts), part == F.col("_part"))
    out = joined.withColumn(position_col, (F.col("_start") + local + 1).cast("bigint"))
    return out.drop("_row_id", "_part", "_start")


def top_n(df: DataFrame, order: list[Column], n: int, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with 1-based positions (a top-k report)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
