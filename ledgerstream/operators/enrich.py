"""Joins of the fact with the replicated accounts and customers.

The fact is large and may hold one hot account in a large share of its rows; the
replicas hold one row per key.  The replicas are stored first, and then these are plain
equi-joins: adaptive execution broadcasts a replica only when its measured size is below
the broadcast threshold and otherwise splits the hot account's partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.session import stored


def orphan_fact_transactions(fact: DataFrame, accounts_state: DataFrame) -> DataFrame:
    """Fact rows whose non-null account is unknown ('unknown') or deleted ('deleted').

    ``accounts_state`` is the winning change per account_id, deletes included.
    """
    winners = stored(accounts_state.select("account_id", F.col("op").alias("_account_op")), "account-states")
    keyed = fact.filter(F.col("account_id").isNotNull())
    joined = keyed.join(winners, "account_id", "left")
    orphans = joined.filter(F.col("_account_op").isNull() | (F.col("_account_op") == "d"))
    return orphans.select(
        "transaction_id",
        "account_id",
        "amount",
        F.when(F.col("_account_op") == "d", F.lit("deleted")).otherwise(F.lit("unknown")).alias("reason"),
    )


def enriched_fact(fact: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every fact row with its live account's type, currency, customer and country."""
    acc = stored(accounts.select("account_id", "account_type", "currency", "customer_id"), "accounts")
    cust = stored(customers.select("customer_id", "country"), "customers")
    with_account = fact.select("transaction_id", "amount", "transaction_at", "account_id").join(
        acc, "account_id", "left"
    )
    return with_account.join(cust, "customer_id", "left").select(
        "transaction_id",
        "amount",
        "transaction_at",
        "account_type",
        "currency",
        "customer_id",
        "country",
    )


def load_lag(feed_state: DataFrame, bronze_state: DataFrame) -> DataFrame:
    """Transactions whose winning change differs between the feed and bronze.

    Both inputs hold the winning change per transaction_id (lsn, op).  state is
    'not_loaded' when bronze has no change for the key, 'behind' when bronze's winner
    is older, 'not_in_feed' when the feed has none, and 'differs' otherwise.
    """
    f = feed_state.select("transaction_id", F.col("lsn").alias("feed_lsn"), F.col("op").alias("feed_op"))
    b = bronze_state.select("transaction_id", F.col("lsn").alias("bronze_lsn"), F.col("op").alias("bronze_op"))
    both = f.join(b, "transaction_id", "full_outer")
    same = F.col("feed_lsn").eqNullSafe(F.col("bronze_lsn")) & F.col("feed_op").eqNullSafe(F.col("bronze_op"))
    state = (
        F.when(F.col("bronze_lsn").isNull(), F.lit("not_loaded"))
        .when(F.col("feed_lsn").isNull(), F.lit("not_in_feed"))
        .when(F.col("bronze_lsn") < F.col("feed_lsn"), F.lit("behind"))
        .otherwise(F.lit("differs"))
    )
    return both.filter(~same).select(
        "transaction_id", "feed_lsn", "feed_op", "bronze_lsn", "bronze_op", state.alias("state")
    )
