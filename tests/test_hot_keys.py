"""A key that holds a large share of all rows has its join partition split over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerstream.contracts import TRANSACTIONS
from ledgerstream.operators import enrich, integrity

# No broadcasts, and thresholds low enough for small tables.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def small_thresholds(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture()
def transactions(spark):
    """Made-up transactions in eight parts; every second one belongs to account 0."""
    account = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(0, 40_000, numPartitions=8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("transaction_id"),
        account.cast("string").alias("account_id"),
        (F.col("id") % 1000).cast("decimal(15,2)").alias("amount"),
        F.timestamp_seconds("id").alias("transaction_at"),
    )


@pytest.fixture()
def accounts(spark):
    """Made-up accounts, each with a customer of its own."""
    return spark.range(0, 500, numPartitions=2).select(
        F.col("id").cast("string").alias("account_id"),
        F.concat(F.lit("c"), "id").alias("customer_id"),
        F.lit("checking").alias("account_type"),
        F.lit("USD").alias("currency"),
        F.lit("u").alias("op"),
    )


def _split_joins(df) -> int:
    """Joins whose skewed partitions were split, in the plan as it ran."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("skew=true")


def test_enrichment_splits_the_hot_account_and_customer(spark, small_thresholds, transactions, accounts):
    latest = accounts.groupBy("account_id").agg(*(F.max(c).alias(c) for c in accounts.columns[1:]))
    customers = accounts.groupBy("customer_id").agg(F.lit("DE").alias("country"))
    assert _split_joins(enrich.enriched_fact(transactions, latest, customers)) == 2


def test_orphan_search_splits_the_hot_account(spark, small_thresholds, transactions, accounts):
    latest = accounts.groupBy("account_id").agg(F.max("op").alias("op"))
    assert _split_joins(enrich.orphan_fact_transactions(transactions, latest)) == 1


def test_reference_check_splits_the_hot_account(spark, small_thresholds, transactions, accounts):
    rows = transactions.select(
        *(F.col(c) if c in transactions.columns else F.lit(None).cast("string").alias(c) for c in TRANSACTIONS.column_names)
    ).withColumn("amount", F.col("amount").cast("string"))
    assert _split_joins(integrity.validate(rows, TRANSACTIONS, accounts.select("account_id"))) >= 1


def test_cascade_splits_the_hot_account(spark, small_thresholds, transactions, accounts):
    deleted = accounts.filter("account_id < '3'").select("customer_id")
    customers = accounts.select("customer_id")
    *_, gone = integrity.cascade_removals(deleted, customers, accounts, transactions)
    assert _split_joins(gone) >= 1
