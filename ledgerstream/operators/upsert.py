"""Keeping a table current: the latest change of every row, merged with each new batch.

A merge unites the stored changes with the batch, keeps the latest of each key, and writes
the result as a new table.  A delete stays as a row of its own, so that an older change that
arrives later cannot bring its row back.  Merging a batch twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerstream.contracts import TableContract, row_schema
from ledgerstream.operators.changes import latest_state
from ledgerstream.sources.versions import current_version, publish_version


def state_schema(contract: TableContract) -> StructType:
    """The key, lsn and op of a change, and the row as it left it."""
    key, *details = row_schema(contract).fields
    return StructType([key, StructField("lsn", LongType()), StructField("op", StringType()), *details])


def read_state(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    """The latest change of every key merged so far, deletes included."""
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], state_schema(contract))
    return spark.read.schema(state_schema(contract)).parquet(f"{path}/{version}")


def live_rows(state: DataFrame, contract: TableContract) -> DataFrame:
    return state.filter(F.col("op") != "d").select(*contract.column_names)


def merge_changes(changes: DataFrame, path: str, contract: TableContract, version: str | None = None) -> DataFrame:
    """Merge a batch of changes into the table under ``path``; returns its new state."""
    spark = changes.sparkSession
    names = state_schema(contract).fieldNames()
    both = read_state(spark, path, contract).unionByName(changes.filter(F.col(contract.key).isNotNull()).select(*names))
    latest = latest_state(both, [contract.key], [n for n in names if n not in (contract.key, "lsn", "op")])
    publish_version(latest.select(*names), path, version or f"version-{uuid.uuid4().hex}")
    return read_state(spark, path, contract)
