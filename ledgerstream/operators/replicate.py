"""Source-table replicas and row histories from the change feed.

A replica holds, per key, the row image of the winning change (greatest lsn, a
non-snapshot change wins a tie) and no row when that change is a delete, so the result
does not depend on arrival order or on how the feed is split into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.contracts import ACCOUNTS, CUSTOMERS, TableContract
from ledgerstream.operators.changes import CHANGE_OPS, OK, classify_messages, decode_changes, latest_state
from ledgerstream.operators.sequence import next_value, previous_value


def table_changes(feed: DataFrame, contract: TableContract) -> DataFrame:
    """Typed change rows of one source table from its topic's 'ok' messages.

    Copies of one message are left in; every consumer here is insensitive to them.
    """
    classified = classify_messages(feed.filter(F.col("topic") == contract.topic)).filter(
        F.col("status") == OK
    )
    return decode_changes(classified, "doc", contract)


def replica_state(changes: DataFrame, contract: TableContract) -> DataFrame:
    """Per key the winning change (deletes included) with lsn and op."""
    payload = [c for c in contract.column_names if c != contract.key]
    keyed = changes.filter(F.col(contract.key).isNotNull())
    return latest_state(keyed, [contract.key], payload)


def replica(feed: DataFrame, contract: TableContract) -> DataFrame:
    """Live rows of the replicated table, in the table's column order."""
    state = replica_state(table_changes(feed, contract), contract)
    return state.filter(F.col("op") != "d").select(*contract.column_names)


def replicate_accounts(feed: DataFrame) -> DataFrame:
    return replica(feed, ACCOUNTS)


def replicate_customers(feed: DataFrame) -> DataFrame:
    return replica(feed, CUSTOMERS)


def customer_history(feed: DataFrame) -> DataFrame:
    """One row per r/c/u change of a customer with its validity interval.

    Of changes at one log position the delete counts, else the update, else the insert.
    valid_to is the commit time of the customer's next change by lsn (a delete
    included), found without gathering a customer's whole history in one task.
    """
    changes = table_changes(feed, CUSTOMERS).filter(F.col("customer_id").isNotNull())
    details = [F.col("source_at").alias("valid_from"), "email", "first_name", "last_name", "city", "country"]
    rank = F.array_position(F.array(*[F.lit(op) for op in CHANGE_OPS]), F.col("op"))
    counted = changes.groupBy("customer_id", "lsn").agg(F.max(F.struct(rank.alias("_rank"), "op", *details)).alias("_c"))
    distinct = counted.select("customer_id", "lsn", "_c.*").drop("_rank")
    timed = next_value(distinct, "customer_id", "lsn", "valid_from", "valid_to")
    return timed.filter(F.col("op") != "d").select(
        "customer_id",
        "lsn",
        "valid_from",
        "valid_to",
        "email",
        "first_name",
        "last_name",
        "city",
        "country",
        F.col("valid_to").isNull().alias("current"),
    )


def account_balance_changes(feed: DataFrame) -> DataFrame:
    """Balance and status per distinct r/c/u account change, with the previous balance."""
    changes = table_changes(feed, ACCOUNTS).filter(
        F.col("account_id").isNotNull() & F.col("op").isin("r", "c", "u")
    )
    distinct = changes.select(
        "account_id", "lsn", F.col("source_at").alias("changed_at"), "op", "balance", "status"
    ).dropDuplicates(["account_id", "op", "lsn"])
    withprev = previous_value(distinct, "account_id", "lsn", "balance", "previous_balance")
    return withprev.select("account_id", "lsn", "changed_at", "op", "balance", "status", "previous_balance")
