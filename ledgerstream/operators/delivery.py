"""Following transaction changes from the feed through landed files to bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.contracts import TRANSACTIONS
from ledgerstream.functions.jsondoc import parse_document
from ledgerstream.operators.changes import decode_changes, ok_messages
from ledgerstream.operators.fact import bronze_documents

CHANGE = ["transaction_id", "op", "lsn"]


def line_changes(lines: DataFrame, keep: list[str] | None = None, image: bool = False) -> DataFrame:
    """The transaction changes among landed lines."""
    return decode_changes(lines.withColumn("_parsed", parse_document("value")), "_parsed", TRANSACTIONS, keep, image)


def bronze_changes(bronze: DataFrame, keep: list[str] | None = None, image: bool = False) -> DataFrame:
    """The transaction changes among bronze rows."""
    return decode_changes(bronze_documents(bronze, doc_col="_parsed"), "_parsed", TRANSACTIONS, keep, image)


def change_delivery(feed: DataFrame, lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """How often each transaction change is in the feed, the landed files and bronze.

    ``state`` is 'loaded' when bronze holds the change, else 'pending' when a landed file
    does, else 'not_landed'.  One aggregate over all three places counts the copies, so a
    change that is lost or repeated anywhere shows in its one row.  Changes without a
    transaction id are followed as well.
    """
    messages = ok_messages(feed, [TRANSACTIONS.topic]).select(
        "partition", "offset", F.col("record_key").alias("transaction_id"), "op", "lsn"
    )
    places = {"feed": messages.distinct(), "landed": line_changes(lines), "bronze": bronze_changes(bronze)}
    found = None
    for place, changes in places.items():
        counted = changes.select(*CHANGE, *[F.lit(int(place == p)).alias(p) for p in places])
        found = counted if found is None else found.unionByName(counted)
    copies = found.groupBy(*CHANGE).agg(*[F.sum(p).alias(f"{p}_copies") for p in places])
    state = (
        F.when(F.col("bronze_copies") > 0, "loaded").when(F.col("landed_copies") > 0, "pending").otherwise("not_landed")
    )
    return copies.withColumn("state", state)
