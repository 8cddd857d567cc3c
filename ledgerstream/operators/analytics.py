"""Dashboard and reporting aggregates over the gold fact.

Every aggregate is an ordinary ``groupBy``: Spark combines partial sums map-side, so a
hot account, merchant or hour is reduced before it is shuffled.  Sums are exact
decimals; a sum of decimal(15,2) is decimal(25,2) and a mean decimal(19,6).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions.money import SUM_TYPE, money_mean, money_sum
from ledgerstream.functions.timefmt import utc_day, utc_hour
from ledgerstream.operators.ordering import top_n, with_positions

HIGH_VALUE_THRESHOLD = Decimal("500.00")


def newest_first_order() -> list:
    """Dashboard order: newest first with NULL times first, then transaction_id."""
    return [F.col("transaction_at").desc_nulls_first(), F.col("transaction_id").asc()]


def high_value(fact: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Rows whose amount is strictly above the threshold (NULL amounts are out)."""
    return fact.filter(F.col("amount") > F.lit(threshold))


def _is_high(threshold: Decimal = HIGH_VALUE_THRESHOLD):
    return F.count_if(F.col("amount") > F.lit(threshold))


def kpis(fact: DataFrame) -> DataFrame:
    """One row: total_volume, transaction_count, average_amount."""
    return fact.agg(
        money_sum("amount").alias("total_volume"),
        F.count(F.lit(1)).alias("transaction_count"),
        money_mean("amount").alias("average_amount"),
    )


def format_kpis(k: DataFrame) -> DataFrame:
    """Display texts: total as '$1,234.50', mean as '$1234.50' (half up, no grouping)."""
    return k.withColumns(
        {
            "total_text": F.concat(F.lit("$"), F.format_number(F.col("total_volume"), 2)),
            "average_text": F.concat(
                F.lit("$"), F.round(F.col("average_amount"), 2).cast("decimal(18,2)").cast("string")
            ),
        }
    )


def dashboard_kpis(fact: DataFrame) -> DataFrame:
    return format_kpis(kpis(fact))


def volume_by_hour(fact: DataFrame) -> DataFrame:
    """Sum of amounts per UTC clock hour holding at least one row with a time."""
    timed = fact.filter(F.col("transaction_at").isNotNull())
    return timed.groupBy(utc_hour("transaction_at").alias("hour")).agg(
        money_sum("amount").alias("volume")
    )


def fill_hours(series: DataFrame, value_col: str = "volume") -> DataFrame:
    """Every hour from the first to the last of ``series``; a missing hour is 0.00.

    The hour spine is generated from the two bounds, so its size is the time span in
    hours, not the number of rows.
    """
    bounds = series.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    spine = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    return spine.join(series, "hour", "left").select(
        "hour", F.coalesce(F.col(value_col), F.lit(Decimal("0")).cast(SUM_TYPE)).alias(value_col)
    )


def hourly_volume(fact: DataFrame) -> DataFrame:
    return fill_hours(volume_by_hour(fact))


def high_value_hourly_volume(fact: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Hourly volume of rows above the threshold, every hour between the first and the
    last such hour, empty hours as 0.00."""
    return fill_hours(volume_by_hour(high_value(fact, threshold)))


def fact_newest_first(fact: DataFrame) -> DataFrame:
    """The whole fact with each row's 1-based place in the dashboard order."""
    positioned = with_positions(fact, newest_first_order())
    return positioned.select("position", *fact.columns)


def recent_high_value(
    fact: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD, n: int = 10
) -> DataFrame:
    """The ``n`` most recent rows above the threshold (not the largest), newest first."""
    head = top_n(high_value(fact, threshold), newest_first_order(), n)
    return head.select(F.col("position").cast("int").alias("position"), *fact.columns)


def daily_volume_by_type(fact: DataFrame) -> DataFrame:
    timed = fact.filter(F.col("transaction_at").isNotNull())
    return timed.groupBy(utc_day("transaction_at").alias("day"), "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("volume")
    )


def daily_kpis(fact: DataFrame) -> DataFrame:
    return fact.groupBy(utc_day("transaction_at").alias("day")).agg(
        money_sum("amount").alias("total_volume"),
        F.count(F.lit(1)).alias("transactions"),
        money_mean("amount").alias("average_amount"),
        _is_high().alias("high_value"),
    )


def account_activity(fact: DataFrame) -> DataFrame:
    return fact.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("volume"),
        F.min("transaction_at").alias("first_at"),
        F.max("transaction_at").alias("last_at"),
        _is_high().alias("high_value"),
    )


def top_merchants(fact: DataFrame, n: int = 10) -> DataFrame:
    per_merchant = (
        fact.filter(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name")
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("volume"))
    )
    order = [F.col("volume").desc(), F.col("merchant_name").asc()]
    head = top_n(per_merchant, order, n)
    return head.select(
        F.col("position").cast("int").alias("position"), "merchant_name", "transactions", "volume"
    )


def hourly_active_accounts(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct accounts per UTC hour."""
    rows = fact.filter(F.col("transaction_at").isNotNull() & F.col("account_id").isNotNull())
    return rows.groupBy(utc_hour("transaction_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts_estimate"),
    )


def amount_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and p99 of amounts per transaction type (rank error about 1/accuracy)."""
    priced = fact.filter(F.col("amount").isNotNull()).withColumn(
        "_amount", F.col("amount").cast("double")
    )
    q = F.percentile_approx("_amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = priced.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"), q.alias("_q")
    )
    return out.select(
        "transaction_type",
        "transactions",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def balance_snapshot_summary(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("snapshot_at", "currency", "account_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        money_sum("balance").alias("total_balance"),
        money_mean("balance").alias("average_balance"),
    )
