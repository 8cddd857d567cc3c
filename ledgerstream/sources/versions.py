"""Tables that are replaced as a whole: each version is a folder, a small file names the current one.

Readers and a crash meet either the old version or the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.sources import fs


def current_version(spark: SparkSession, path: str) -> str | None:
    pointer = f"{path}/_current"
    return fs.read_text(spark, pointer).strip() if fs.exists(spark, pointer) else None


def publish_version(df: DataFrame, path: str, version: str) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{version}")
    fs.replace_text(df.sparkSession, f"{path}/_current", version)
