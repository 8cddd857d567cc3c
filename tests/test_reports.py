"""Feed, bronze and approximate reports against row-by-row models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import brute_force as bf
from ledgerstream.plans import feed_jobs, source_jobs


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_decode_feed_decimals(spark, folder):
    want = {}
    for (topic, part, off), (status, op, lsn, key, doc, _) in bf.messages(folder).items():
        table = topic.split(".")[-1]
        if status != "ok" or table not in ("accounts", "acc_transactions"):
            continue
        after = doc["payload"].get("after")
        if after is None:
            continue
        enc = after.get("balance" if table == "accounts" else "amount")
        enc = enc if enc is None or isinstance(enc, str) else str(enc)
        want[(topic, part, off)] = (key, enc, bf.decode_cents(enc))
    got = {
        (r.topic, r.partition, r.offset): (r.record_key, r.encoded, r.value)
        for r in feed_jobs.decode_feed_decimals(spark, folder).collect()
    }
    assert got == want


def _bronze_changes(folder):
    out = []
    for text in bf.bronze_docs(folder):
        parsed = bf.parse_json(text)
        ch = bf.change_of(parsed[1], "transaction_id") if parsed else None
        if ch is not None:
            out.append(ch)
    return out


def test_unwrap_and_duplicates(spark, folder):
    changes = _bronze_changes(folder)
    got = feed_jobs.unwrap_changes(spark, folder).collect()
    assert Counter((r.transaction_id, r.op, r.lsn) for r in got) == Counter((k, op, lsn) for k, op, lsn, _, _ in changes)
    for r in got:
        if r.op == "d":
            assert r.amount is None and r.account_id is None
    copies = Counter((k, op, lsn) for k, op, lsn, _, _ in changes)
    dup = {(r.transaction_id, r.op, r.lsn): r.copies for r in feed_jobs.bronze_duplicate_documents(spark, folder).collect()}
    assert dup == {k: n for k, n in copies.items() if n > 1}


def _winners(folder, topic):
    by_key = defaultdict(set)
    images = {}
    for (t, _, _), (status, op, lsn, key, doc, _) in bf.messages(folder).items():
        if status == "ok" and t == topic and key is not None:
            by_key[key].add((op, lsn))
            images[(key, op, lsn)] = doc["payload"].get("after")
    out = {}
    for key, ch in by_key.items():
        lsn, _, op = bf.winner(ch)
        out[key] = (op, images[(key, op, lsn)])
    return out


def test_orphans_and_enrichment(spark, folder):
    fact = bf.fact_rows(bf.bronze_docs(folder))
    accounts = _winners(folder, "banking_dev.public.accounts")
    customers = _winners(folder, "banking_dev.public.customers")
    want_orphans = {}
    for tid, row in fact.items():
        acc = row[0]
        if acc is None:
            continue
        if acc not in accounts:
            want_orphans[tid] = "unknown"
        elif accounts[acc][0] == "d":
            want_orphans[tid] = "deleted"
    got = {r.transaction_id: r.reason for r in feed_jobs.orphan_fact_transactions(spark, folder).collect()}
    assert got == want_orphans
    enriched = {r.transaction_id: r for r in feed_jobs.enriched_fact(spark, folder).collect()}
    assert set(enriched) == set(fact)
    for tid, row in fact.items():
        acc = accounts.get(row[0]) if row[0] is not None else None
        live_acc = acc[1] if acc and acc[0] != "d" else None
        e = enriched[tid]
        assert e.account_type == (live_acc or {}).get("account_type")
        cust_id = (live_acc or {}).get("customer_id")
        assert e.customer_id == cust_id
        cust = customers.get(cust_id) if cust_id is not None else None
        live_cust = cust[1] if cust and cust[0] != "d" else None
        assert e.country == (live_cust or {}).get("country")


def _rank_ok(values, q, reported):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
    hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
    return lo - 1e-9 <= reported <= hi + 1e-9


def test_latency_reports(spark, folder):
    msgs = bf.messages(folder)
    groups = defaultdict(list)
    for (topic, _, _), (status, op, lsn, key, doc, ts) in msgs.items():
        if status != "ok":
            continue
        ms = doc["payload"]["source"].get("ts_ms")
        arrival = ts.astimezone(timezone.utc).replace(tzinfo=None)
        hour = arrival.replace(minute=0, second=0, microsecond=0)
        micros = (ts - EPOCH) // timedelta(microseconds=1)
        groups[(topic, hour)].append(None if ms is None else (micros - ms * 1000) / 1_000_000)
    got = {(r.topic, r.hour): r for r in feed_jobs.feed_latency_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, delays in groups.items():
        r = got[k]
        assert r.messages == len(delays)
        present = [d for d in delays if d is not None]
        if present:
            assert abs(r.max_seconds - max(present)) < 1e-3
            assert _rank_ok(present, 0.5, r.p50_seconds) and _rank_ok(present, 0.99, r.p99_seconds)


def test_ingest_latency(spark, folder):
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{folder}/bronze_rows.parquet").to_pylist()
    days = defaultdict(list)
    for r in rows:
        parsed = bf.parse_json(r["raw_json"])
        ch = bf.change_of(parsed[1], "transaction_id") if parsed else None
        if ch is None or ch[3] is None:
            continue
        if r["inserted_at"] is None:
            days[None].append(None)
            continue
        loaded = r["inserted_at"].replace(tzinfo=timezone.utc)
        micros = (loaded - EPOCH) // timedelta(microseconds=1)
        days[loaded.date()].append((micros - ch[3] * 1000) / 1_000_000)
    got = {r.day: r for r in feed_jobs.ingest_latency_quantiles(spark, folder).collect()}
    assert set(got) == set(days)
    for day, delays in days.items():
        r = got[day]
        assert r.rows == len(delays)
        known = [d for d in delays if d is not None]
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds), (0.99, r.p99_seconds)):
            assert (v is None) if not known else _rank_ok(known, q, v), (day, q)


def test_cascade_customer_deletes(spark, folder):
    deleted = {k for k, (op, _) in _winners(folder, "banking_dev.public.customers").items() if op == "d"}
    customers = bf.table_rows(folder, "customers")
    accounts = bf.table_rows(folder, "accounts")
    txns = bf.table_rows(folder, "acc_transactions")
    gone_accounts = [a for a in accounts if a["customer_id"] in deleted]
    gone_ids = {a["account_id"] for a in gone_accounts if a["account_id"] is not None}
    want = Counter(
        [("customers", c["customer_id"]) for c in customers if c["customer_id"] in deleted]
        + [("accounts", a["account_id"]) for a in gone_accounts]
        + [("acc_transactions", t["transaction_id"]) for t in txns if t["account_id"] in gone_ids]
    )
    got = Counter((r.table_name, r.row_key) for r in source_jobs.cascade_customer_deletes(spark, folder).collect())
    assert got == want


def _feed_transaction_docs(folder):
    docs = {}
    for r in bf.feed_rows(folder):
        if r["topic"] != "banking_dev.public.acc_transactions" or r["value"] is None:
            continue
        try:
            docs[(r["topic"], r["partition"], r["offset"])] = r["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
    return list(docs.values())


def test_replicate_customers(spark, folder, scratch_dir):
    winners = _winners(folder, "banking_dev.public.customers")
    want = {k: img for k, (op, img) in winners.items() if op != "d"}
    got = {r.customer_id: r for r in feed_jobs.replicate_customers(spark, folder, replica_path=f"{scratch_dir}/c").collect()}
    assert set(got) == set(want)
    for k, img in want.items():
        r = got[k]
        assert (r.email, r.first_name, r.city, r.country) == tuple(img.get(c) for c in ("email", "first_name", "city", "country"))
        assert r.created_at == bf.parse_instant(img.get("created_at"))


def test_base_table_kpis(spark, folder):
    from decimal import ROUND_HALF_UP, Decimal

    accounts = {a["account_id"] for a in bf.table_rows(folder, "accounts")}
    txns = bf.table_rows(folder, "acc_transactions")
    valid = [r for r, v in bf.validate(txns, bf.TRANSACTION_SPEC, ("account_id", accounts)) if not v]
    amounts = [bf.money_text(r["amount"]) for r in valid]
    k = source_jobs.base_table_kpis(spark, folder).collect()[0]
    assert k.transaction_count == len(valid)
    assert k.total_volume == sum(amounts, Decimal("0"))
    mean = (sum(amounts, Decimal("0")) / len(amounts)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    assert k.average_amount == mean
    assert k.over_500 == sum(1 for a in amounts if a > 500)


def test_load_bronze_incremental(spark, folder, scratch_dir):
    import json
    from datetime import datetime

    from ledgerstream.plans import landing_jobs

    history = {r["file_path"] for r in bf.table_rows(folder, "load_history")}
    want = {
        (r["file_path"], r["line_no"]): json.loads(r["value"])
        for r in bf.table_rows(folder, "landing_lines")
        if r["file_path"] not in history and bf.parse_json(r["value"]) is not None
    }
    now = datetime(2026, 2, 1, 12, 0, 0)
    got = landing_jobs.load_bronze_incremental(spark, folder, now=now, target=f"{scratch_dir}/t").collect()
    assert {(r.file_path, r.line_no): json.loads(r.raw_json) for r in got} == want
    assert len(got) == len(want) and all(r.inserted_at == now for r in got)
