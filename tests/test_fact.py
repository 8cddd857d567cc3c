"""The fact and its reports against a row-by-row model, plus hand-made change orders."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

import brute_force as bf
from ledgerstream.operators import analytics
from ledgerstream.operators.fact import build_fact


def _fact_dict(df):
    return {
        r.transaction_id: (r.account_id, r.transaction_type, r.amount, r.transaction_at, r.description, r.merchant_name)
        for r in df.collect()
    }


def _doc(key, op, lsn, amount="MDk=", at="2026-02-07T09:15:00Z", ts_ms=1770455700000):
    image = {
        "transaction_id": key,
        "account_id": "00000000-0000-4000-8000-0000000000a1",
        "transaction_type": "payment",
        "amount": amount,
        "transaction_date": at,
        "description": f"{op}@{lsn}",
        "merchant_name": None,
    }
    payload = {
        "before": {"transaction_id": key} if op == "d" else None,
        "after": None if op == "d" else image,
        "source": {"table": "acc_transactions", "lsn": lsn, "ts_ms": ts_ms},
        "op": op,
        "ts_ms": ts_ms,
    }
    return json.dumps({"schema": {"type": "struct"}, "payload": payload})


def test_change_order_cases(spark):
    # Events in arrival order; made-up keys for the test.
    cases = {
        "k1": [("c", 10), ("c", 10)],
        "k2": [("u", 21), ("c", 20)],
        "k3": [("c", 30), ("d", 31), None, ("c", 30)],
        "k4": [("c", 40), ("d", 41), ("c", 42)],
        "k5": [("u", 50), ("r", 50)],
        "k6": [("d", 60)],
    }
    docs = []
    for key, events in cases.items():
        for e in events:
            docs.append((None if e is None else _doc(key, *e),))
    docs.append(('{"payload": {"op": "c", "source": {"lsn": "7"}}}',))  # lsn as text: not a change
    docs.append(('{"bad',))
    bronze = spark.createDataFrame(docs, "raw_json string").filter("raw_json is not null")
    got = {r.transaction_id: r.description for r in build_fact(bronze).collect()}
    assert got == {"k1": "c@10", "k2": "u@21", "k4": "c@42", "k5": "u@50"}


def _hand_fact(spark):
    # Made-up fact rows for the test, around the 500.00 threshold and hour edges.
    base = datetime(2026, 2, 7)
    rows = [
        ("t1", base + timedelta(hours=9, minutes=15), "10.00"),
        ("t2", base + timedelta(hours=9, minutes=59, seconds=59, microseconds=999999), "500.00"),
        ("t3", base + timedelta(hours=10), "500.01"),
        ("t4", base + timedelta(hours=12, minutes=30), "750.00"),
        ("t5", base + timedelta(hours=12, minutes=30), "1200.00"),
        ("t6", base + timedelta(hours=12, minutes=45), "-123.45"),
        ("t7", None, "600.00"),
    ]
    data = [(k, "a1", "payment", Decimal(a), t, None, None) for k, t, a in rows]
    return spark.createDataFrame(
        data,
        "transaction_id string, account_id string, transaction_type string, amount decimal(15,2), "
        "transaction_at timestamp, description string, merchant_name string",
    )


def test_dashboard_on_hand_made_rows(spark):
    fact = _hand_fact(spark)
    k = analytics.dashboard_kpis(fact).collect()[0]
    assert k.total_volume == Decimal("3436.56") and k.transaction_count == 7
    assert k.total_text == "$3,436.56" and k.average_text == "$490.94"
    hours = {r.hour.hour: r.volume for r in analytics.hourly_volume(fact).collect()}
    assert hours == {9: Decimal("510.00"), 10: Decimal("500.01"), 11: Decimal("0.00"), 12: Decimal("1826.55")}
    recent = [r.transaction_id for r in analytics.recent_high_value(fact).orderBy("position").collect()]
    assert recent == ["t7", "t4", "t5", "t3"]
    order = [r.transaction_id for r in analytics.fact_newest_first(fact).orderBy("position").collect()]
    assert order == ["t7", "t6", "t4", "t5", "t3", "t2", "t1"]


def test_dashboard_on_empty_fact(spark):
    fact = _hand_fact(spark).limit(0)
    k = analytics.dashboard_kpis(fact).collect()[0]
    assert k.total_volume == Decimal("0.00") and k.transaction_count == 0
    assert k.average_amount is None and k.average_text is None
    assert analytics.hourly_volume(fact).count() == 0


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000), repeat=st.integers(min_value=0, max_value=3))
def test_fact_ignores_order_and_repeats(spark, odd, seed, repeat):
    import random

    docs = bf.bronze_docs(odd)
    rng = random.Random(seed)
    shuffled = docs + [rng.choice(docs) for _ in range(repeat * 50)]
    rng.shuffle(shuffled)
    bronze = spark.createDataFrame([(d,) for d in shuffled], "raw_json string").repartition(7)
    assert _fact_dict(build_fact(bronze)) == bf.fact_rows(docs)


def test_validation_uses_no_window_per_value(spark, sf0001):
    from ledgerstream.contracts import ACCOUNTS
    from ledgerstream.operators import integrity

    rows = spark.read.parquet(f"{sf0001}/accounts.parquet")
    parents = spark.read.parquet(f"{sf0001}/customers.parquet").select("customer_id")
    plan = integrity.validate(rows, ACCOUNTS, parents)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_fact_files_follow_days_not_tasks(spark, scratch_dir):
    import glob
    from decimal import Decimal

    from ledgerstream.operators.fact import FACT_COLUMNS, read_fact, write_fact

    fact = spark.range(0, 2000, 1, 16).selectExpr(
        "cast(id as string) transaction_id", "'a' account_id", "'deposit' transaction_type", "cast(1 as decimal(15,2)) amount",
        "timestamp_seconds(1767225600 + 86400 * (id % 5)) transaction_at", "'' description", "'' merchant_name",
    )
    write_fact(fact.select(*FACT_COLUMNS), f"{scratch_dir}/fact")
    assert 5 <= len(glob.glob(f"{scratch_dir}/fact/*/*/part-*")) <= 10
    assert read_fact(spark, f"{scratch_dir}/fact").agg({"amount": "sum"}).first()[0] == Decimal(2000)
    # A rebuild that fails leaves the fact as it was.
    broken = fact.withColumn("description", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        write_fact(broken.select(*FACT_COLUMNS), f"{scratch_dir}/fact")
    assert read_fact(spark, f"{scratch_dir}/fact").count() == 2000
