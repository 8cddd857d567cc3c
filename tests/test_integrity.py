"""Source-table rules against a row-by-row model, plus hand-made edge cases."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from ledgerstream.contracts import ACCOUNTS
from ledgerstream.operators import capture, integrity
from ledgerstream.plans import source_jobs


def _multiset(pairs):
    return Counter((tuple(sorted((k, str(v)) for k, v in r.items())), tuple(v)) for r, v in pairs)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_validations_match_model(spark, request, folder):
    d = request.getfixturevalue(folder)
    customers = bf.table_rows(d, "customers")
    accounts = bf.table_rows(d, "accounts")
    txns = bf.table_rows(d, "acc_transactions")
    cases = [
        (source_jobs.validate_customers, bf.validate(customers, bf.CUSTOMER_SPEC)),
        (
            source_jobs.validate_accounts,
            bf.validate(accounts, bf.ACCOUNT_SPEC, ("customer_id", {r["customer_id"] for r in customers})),
        ),
        (
            source_jobs.validate_transactions,
            bf.validate(txns, bf.TRANSACTION_SPEC, ("account_id", {r["account_id"] for r in accounts})),
        ),
    ]
    for job, want in cases:
        df = job(spark, d)
        got = []
        for r in df.collect():
            row = r.asDict()
            violations = row.pop("violations")
            assert row.pop("valid") == (not violations)
            for extra in ("balance_value", "amount_value"):
                row.pop(extra, None)
            got.append((row, violations))
        want_rows = [({k: (v.replace(tzinfo=None) if isinstance(v, datetime) and v.tzinfo else v) for k, v in r.items()}, v) for r, v in want]
        assert _multiset(got) == _multiset(want_rows), job.__name__


@pytest.mark.parametrize(
    "job, table, key",
    [
        (source_jobs.validate_customers, "customers", "customer_id"),
        (source_jobs.validate_accounts, "accounts", "account_id"),
        (source_jobs.validate_transactions, "acc_transactions", "transaction_id"),
    ],
)
def test_stored_rows_are_not_stored_again(spark, odd, scratch_dir, job, table, key):
    first = job(spark, odd, out_dir=scratch_dir).filter("valid").count()
    again = job(spark, odd, out_dir=scratch_dir)
    assert first and again.filter("valid").count() == 0
    assert spark.read.parquet(f"{scratch_dir}/tables/{table}").count() == first
    assert again.filter(F.array_contains("violations", f"unique:{key}")).count() >= first


def test_money_values_match_model(spark, odd):
    got = {r.amount: (r.value, r.ok) for r in source_jobs.normalize_money(spark, odd).collect()}
    texts = {r["amount"] for r in bf.table_rows(odd, "acc_transactions")}
    assert set(got) == texts
    for t in texts:
        want = bf.money_text(t)
        assert got[t] == (want, want is not None), t


def test_defaults_only_fill_omitted_columns(spark):
    now = datetime(2024, 1, 1)
    # A made-up account insert for the test.
    omitted = spark.createDataFrame([(None, "c1", "N1", "loan")], "account_id string, customer_id string, account_number string, account_type string")
    row = integrity.apply_account_defaults(omitted, now).collect()[0]
    assert row.currency == "USD" and row.status == "active" and row.balance == Decimal("0.00")
    assert row.created_at == now and len(row.account_id) == 36 and row.account_id[14] == "4"
    present = omitted.withColumn("currency", F.lit(None).cast("string"))
    assert integrity.apply_account_defaults(present, now).collect()[0].currency is None


def test_assigned_keys_are_stored_keys(spark, odd):
    keyed = source_jobs.assign_missing_keys(spark, odd)
    first = sorted((r.customer_id, r.assigned) for r in keyed.collect())
    second = sorted((r.customer_id, r.assigned) for r in keyed.collect())
    assert first == second
    new = [k for k, a in first if a]
    assert len(new) == len(set(new)) and all(bf.UUID.match(k) and k[14] == "4" and k[19] in "89ab" for k in new)
    given = {r["customer_id"] for r in bf.table_rows(odd, "customers") if r["customer_id"]}
    assert not set(new) & given


def test_append_returns_what_is_stored(spark, odd, scratch_dir):
    out = source_jobs.append_returning_keys(spark, odd, table_dir=scratch_dir)
    returned = sorted(map(tuple, out.collect()))
    stored = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/tables/customers").select("customer_id", "email").collect()))
    assert returned == stored and returned


def test_cascade_delete(spark):
    # Made-up keys for the test: customer c1 has accounts a1, a2 and three transactions.
    customers = spark.createDataFrame([("c1",), ("c2",)], "customer_id string")
    accounts = spark.createDataFrame([("a1", "c1"), ("a2", "c1"), ("a3", "c2"), ("a4", None)], "account_id string, customer_id string")
    txns = spark.createDataFrame(
        [("t1", "a1"), ("t2", "a1"), ("t3", "a2"), ("t4", "a3"), ("t5", None)], "transaction_id string, account_id string"
    )
    deleted = spark.createDataFrame([("c1",)], "customer_id string")
    gc, ga, gt = integrity.cascade_removals(deleted, customers, accounts, txns)
    assert {r.customer_id for r in gc.collect()} == {"c1"}
    assert {r.account_id for r in ga.collect()} == {"a1", "a2"}
    assert {r.transaction_id for r in gt.collect()} == {"t1", "t2", "t3"}
    kept = integrity.without(txns, ga.select("account_id"), "account_id")
    assert {r.transaction_id for r in kept.collect()} == {"t4", "t5"}


def test_capture_law(spark, odd):
    snaps = spark.read.parquet(f"{odd}/account_snapshots.parquet")
    times = sorted({r.snapshot_at for r in snaps.select("snapshot_at").distinct().collect()})
    old = snaps.filter(F.col("snapshot_at") == times[0]).select(*ACCOUNTS.column_names)
    new = snaps.filter(F.col("snapshot_at") == times[-1]).select(*ACCOUNTS.column_names)
    events = capture.capture_account_changes(snaps)
    applied = capture.apply_events(old, events, ACCOUNTS)
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, new.collect()))
    snap = capture.snapshot_accounts(snaps)
    assert snap.count() == old.count()
    back = capture.apply_events(old.limit(0), snap.withColumnRenamed("account_id", "account_id"), ACCOUNTS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, old.collect()))


def _b64_cents(value):
    import base64

    if value is None:
        return None
    cents = int(value * 100)
    width = max(1, (cents.bit_length() + 8) // 8)
    return base64.b64encode(cents.to_bytes(width, "big", signed=True)).decode()


def _iso(ts):
    from datetime import timezone

    return None if ts is None else ts.astimezone(timezone.utc).replace(tzinfo=None)


def test_published_events_carry_valid_rows(spark, odd):
    import json

    customers = bf.table_rows(odd, "customers")
    accounts = bf.table_rows(odd, "accounts")
    txns = bf.table_rows(odd, "acc_transactions")
    valid = {
        "banking_dev.public.customers": [r for r, v in bf.validate(customers, bf.CUSTOMER_SPEC) if not v],
        "banking_dev.public.accounts": [
            r for r, v in bf.validate(accounts, bf.ACCOUNT_SPEC, ("customer_id", {c["customer_id"] for c in customers})) if not v
        ],
        "banking_dev.public.acc_transactions": [
            r for r, v in bf.validate(txns, bf.TRANSACTION_SPEC, ("account_id", {a["account_id"] for a in accounts})) if not v
        ],
    }
    got = source_jobs.publish_change_feed(spark, odd).collect()
    assert Counter(r.topic for r in got) == Counter({t: len(rows) for t, rows in valid.items()})
    by_key = {(r.topic, r.record_key): json.loads(r.after_json) for r in got}
    for row in valid["banking_dev.public.accounts"]:
        after = by_key[("banking_dev.public.accounts", row["account_id"])]
        assert after["balance"] == _b64_cents(bf.money_text(row["balance"]))
        assert bf.decode_cents(after["balance"]) == bf.money_text(row["balance"]) or row["balance"] is None
        assert bf.parse_instant(after["created_at"]) == _iso(row["created_at"])
        assert {k: after[k] for k in ("customer_id", "account_number", "currency", "status")} == {
            k: row[k] for k in ("customer_id", "account_number", "currency", "status")
        }
    for row in valid["banking_dev.public.acc_transactions"]:
        after = by_key[("banking_dev.public.acc_transactions", row["transaction_id"])]
        assert bf.decode_cents(after["amount"]) == bf.money_text(row["amount"])
        assert bf.parse_instant(after["transaction_date"]) == _iso(row["transaction_date"])
        assert after["description"] == row["description"]


def test_defaults_follow_each_table_contract(spark):
    from ledgerstream.contracts import CUSTOMERS

    now = datetime(2024, 1, 1)
    # A made-up insert naming only two columns, one of them the key left NULL.
    inserts = spark.createDataFrame([(None, "Ada")], "customer_id string, first_name string")
    row = integrity.apply_defaults(inserts, CUSTOMERS, now, flag="assigned").collect()[0]
    assert row.assigned and bf.UUID.match(row.customer_id) and row.first_name == "Ada"
    assert row.created_at == now and row.updated_at == now
    assert row.email is None and row.address is None
