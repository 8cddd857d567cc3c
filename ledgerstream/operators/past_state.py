"""What a table held at earlier times, from the changes that made it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.contracts import ACCOUNTS
from ledgerstream.operators.changes import winner_order
from ledgerstream.operators.sequence import greatest_so_far
from ledgerstream.session import stored

ACCOUNT_DETAILS = [c for c in ACCOUNTS.column_names if c != ACCOUNTS.key]


def with_past_account(fact: DataFrame, account_changes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every fact row with its account's status and balance as they stood at its time.

    Of the account's changes committed at or before the transaction, the one with the
    greatest log position counts, whatever the order of their times.  After a delete the
    status and balance are null; without a change, account or time ``account_lsn`` is too.

    Transactions and changes are sorted together by account and time and cut into ranges,
    so an account with very many rows is worked on by many tasks; a range takes over what
    the ranges before it found for the account that it begins with.
    """
    fact = stored(fact.select("transaction_id", "account_id", "transaction_at", "amount"), "fact-rows")
    dated = F.col("account_id").isNotNull() & F.col("transaction_at").isNotNull()
    state = winner_order("status", "balance").alias("_state")
    changes = account_changes.filter(F.col("account_id").isNotNull() & F.col("source_at").isNotNull()).select(
        "account_id", F.col("source_at").alias("_at"), F.lit(0).alias("_is_fact"), state
    )
    changes = stored(changes, "account-changes")
    facts = fact.filter(dated).select("*", F.col("transaction_at").alias("_at"), F.lit(1).alias("_is_fact"))
    # A change at the very time of a transaction comes before it.
    both = facts.unionByName(changes, allowMissingColumns=True)
    found = greatest_so_far(both, "account_id", ["_at", "_is_fact"], "_state", "_found", partitions)
    rows = found.filter("_is_fact = 1").unionByName(fact.filter(~dated), allowMissingColumns=True)
    return rows.select(
        "transaction_id",
        "account_id",
        "transaction_at",
        "amount",
        F.col("_found.lsn").alias("account_lsn"),
        F.col("_found.status").alias("status"),
        F.col("_found.balance").alias("balance"),
    )


def accounts_at(account_changes: DataFrame, instants: list[int]) -> DataFrame:
    """The accounts table at several instants (microseconds since the epoch), in one pass.

    Each change is reduced within the span between two instants in which it was committed,
    so an account with very many changes leaves one row a span.  These few rows are then
    carried on to the later instants.  Returns ``_instant`` and the live accounts' columns.
    """
    moments = F.array(*[F.lit(i).cast("long") for i in sorted(instants)])
    at = F.unix_micros("source_at")
    known = account_changes.filter(F.col("account_id").isNotNull()).withColumn(
        "_since", F.array_min(F.filter(moments, lambda i: i >= at))
    )
    spans = known.filter(F.col("_since").isNotNull()).groupBy("account_id", "_since").agg(
        F.max(winner_order(*ACCOUNT_DETAILS)).alias("_w")
    )
    in_order = Window.partitionBy("account_id").orderBy("_since")
    lasting = spans.select(
        "account_id",
        "_since",
        F.lead("_since").over(in_order).alias("_until"),
        F.max("_w").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_w"),
    )
    held = F.filter(moments, lambda i: (i >= F.col("_since")) & (F.col("_until").isNull() | (i < F.col("_until"))))
    states = lasting.filter(F.col("_w.op") != "d").select(F.explode(held).alias("_instant"), "account_id", "_w")
    return states.select("_instant", "account_id", *[F.col(f"_w.{c}").alias(c) for c in ACCOUNT_DETAILS])


def reconcile_accounts(snapshots: DataFrame, account_changes: DataFrame) -> DataFrame:
    """Each account of each stored extract against the replica that the changes give.

    ``state`` is 'missing' when only the extract has the account, 'extra' when only the
    replica has it, and else 'differs' or 'same'; ``differing`` names the columns that differ.
    The driver holds one number for each extract.
    """
    extracts = snapshots.dropDuplicates(["snapshot_at", "account_id"]).select(
        F.unix_micros("snapshot_at").alias("_instant"), "account_id", F.struct(*ACCOUNT_DETAILS).alias("_stored")
    )
    instants = [r[0] for r in snapshots.select(F.unix_micros("snapshot_at")).distinct().collect()]
    replica = accounts_at(account_changes, instants).select(
        "_instant", "account_id", F.struct(*ACCOUNT_DETAILS).alias("_replica")
    )
    both = extracts.join(replica, ["_instant", "account_id"], "full_outer")
    differs = [
        F.when(~F.col(f"_stored.{c}").eqNullSafe(F.col(f"_replica.{c}")), F.lit(c)) for c in sorted(ACCOUNT_DETAILS)
    ]
    in_both = F.col("_stored").isNotNull() & F.col("_replica").isNotNull()
    differing = F.when(in_both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    state = (
        F.when(F.col("_replica").isNull(), "missing")
        .when(F.col("_stored").isNull(), "extra")
        .when(F.size("differing") > 0, "differs")
        .otherwise("same")
    )
    return both.withColumn("differing", differing).select(
        F.timestamp_micros("_instant").alias("snapshot_at"), "account_id", state.alias("state"), "differing"
    )
