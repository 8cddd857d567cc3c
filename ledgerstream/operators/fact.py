"""Bronze change documents -> the gold transactions fact.

The fact holds one typed row per live transaction: for each transaction_id the change
with the greatest lsn decides (a non-snapshot change wins an lsn tie), and a delete
leaves no row.  ``transaction_date`` of the source table becomes ``transaction_at``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerstream.contracts import FACT_COLUMNS, TRANSACTIONS
from ledgerstream.operators.changes import decode_changes, latest_state
from ledgerstream.functions.jsondoc import parse_document
from ledgerstream.functions.timefmt import instant_literal
from ledgerstream.sources import fs

# Payload of a transaction change, in fact column order (transaction_date is renamed).
FACT_PAYLOAD = [
    "account_id",
    "transaction_type",
    "amount",
    "transaction_date",
    "description",
    "merchant_name",
]


def bronze_documents(bronze: DataFrame, raw_col: str = "raw_json", doc_col: str = "doc") -> DataFrame:
    """Add the parsed document of each bronze row.

    A bronze table written by this library stores VARIANT already; raw text (as landed)
    is parsed here, and text that is not one whole JSON document gives NULL.
    """
    raw = F.col(raw_col)
    if isinstance(bronze.schema[raw_col].dataType, StringType):
        return bronze.withColumn(doc_col, parse_document(raw))
    return bronze.withColumn(doc_col, raw)


def transaction_changes(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed transaction change rows (key, op, lsn, source_at, after image) of bronze."""
    docs = bronze_documents(bronze)
    return decode_changes(docs, "doc", TRANSACTIONS, keep=keep)


def fact_state(changes: DataFrame) -> DataFrame:
    """Per transaction_id the winning change, deletes included, with its lsn and op."""
    keyed = changes.filter(F.col("transaction_id").isNotNull())
    return latest_state(keyed, ["transaction_id"], FACT_PAYLOAD)


def fact_from_state(state: DataFrame) -> DataFrame:
    """Live rows of a fact state, in fact columns."""
    return state.filter(F.col("op") != "d").select(
        "transaction_id",
        "account_id",
        "transaction_type",
        "amount",
        F.col("transaction_date").alias("transaction_at"),
        "description",
        "merchant_name",
    )


def fact_from_changes(changes: DataFrame) -> DataFrame:
    return fact_from_state(fact_state(changes))


def build_fact(bronze: DataFrame) -> DataFrame:
    """The gold fact of a bronze table (raw_json as text or VARIANT)."""
    return fact_from_changes(transaction_changes(bronze))


def fact_as_of(bronze: DataFrame, instant) -> DataFrame:
    """The fact as it stood at ``instant``: only changes committed at or before it count."""
    changes = transaction_changes(bronze)
    return fact_from_changes(changes.filter(F.col("source_at") <= instant_literal(instant)))


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact as typed Parquet, partitioned by UTC day.

    Each rebuild is a version of its own that readers turn to once it is whole; one that
    fails leaves the version before it in use.  Older versions stay until they are removed.
    """
    from ledgerstream.functions.timefmt import utc_day

    version = f"version-{uuid.uuid4().hex}"
    (
        fact.select(*FACT_COLUMNS)
        .withColumn("transaction_day", utc_day("transaction_at"))
        .hint("rebalance", "transaction_day")  # few files a day, and several tasks for a large day
        .write.partitionBy("transaction_day")
        .parquet(f"{path}/{version}")
    )
    fs.replace_text(fact.sparkSession, f"{path}/_current", version)


def read_fact(spark, path: str) -> DataFrame:
    """Scan the current version of a fact written by ``write_fact``, in fact columns."""
    version = fs.read_text(spark, f"{path}/_current")
    return spark.read.parquet(f"{path}/{version}").select(*FACT_COLUMNS)
