"""Appending to filled tables, erasing customers and recreating tables, against row-by-row models."""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import datetime

import pytest

import brute_force as bf
from ledgerstream.operators.fact import build_fact, fact_as_of
from ledgerstream.plans import upkeep_jobs
from ledgerstream.sources.versions import current_version


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _valid(rows, spec, key, parents, stored):
    """Rows that may be appended to the stored ones, as (key as given, row)."""
    keyed = [{**r, key: r[key] or str(uuid.uuid4())} for r in rows]
    unique = [c for c, s in spec.items() if s.get("unique")]
    known = {c: {r[c] for r in stored} for c in unique}
    checked = bf.validate(keyed, spec, parents)
    return [
        (given[key], row)
        for given, (row, broken) in zip(rows, checked, strict=True)
        if not broken and not any(row[c] in known[c] for c in unique)
    ]


def test_batches_append_what_the_tables_allow(spark, folder, scratch_dir):
    accounts, transactions = bf.table_rows(folder, "accounts"), bf.table_rows(folder, "acc_transactions")
    versions = bf.table_rows(folder, "account_snapshots")
    before = [r for r in versions if r["snapshot_at"] == min(v["snapshot_at"] for v in versions)]
    customers = {r["customer_id"] for r in bf.table_rows(folder, "customers")}
    new = _valid(accounts, bf.ACCOUNT_SPEC, "account_id", ("customer_id", customers), before)
    known = {r["account_id"] for r in before} | {r["account_id"] for given, r in new if given}
    fact = [{"transaction_id": i} for i in bf.fact_rows(bf.bronze_docs(folder))]
    moved = _valid(transactions, bf.TRANSACTION_SPEC, "transaction_id", ("account_id", known), fact)
    expected = Counter(("accounts", given, r["customer_id"]) for given, r in new)
    expected += Counter(("acc_transactions", given, r["account_id"]) for given, r in moved)
    found = upkeep_jobs.append_source_batch(spark, folder, scratch_dir).collect()
    assert Counter(map(tuple, found)) == expected

    tables = {name: spark.read.parquet(f"{scratch_dir}/tables/{name}") for name in ("accounts", "acc_transactions")}
    held = {r["account_id"] for r in before}
    assert tables["accounts"].count() == len(held) + len(new)
    assert tables["acc_transactions"].count() == len(fact) + len(moved)
    for table, column in (("accounts", "account_id"), ("accounts", "account_number"), ("acc_transactions", "transaction_id")):
        assert tables[table].select(column).distinct().count() == tables[table].count()
    refused = spark.read.parquet(f"{scratch_dir}/quarantine/acc_transactions")
    assert refused.count() == len(transactions) - len(moved) and refused.where("size(violations) = 0").count() == 0
    again = upkeep_jobs.append_source_batch(spark, folder, scratch_dir).collect()
    assert [r for r in again if r["table_name"] == "accounts" or r["given_key"]] == []


def _latest(changes):
    """The last (lsn, op, value) of changes other than deletes."""
    return max((c for c in changes if c[1] != "d"), key=lambda c: (c[0], c[1] != "r", c[1], c[2] or ""), default=(0, "", None))[2]


def test_erasing_customers_leaves_everything_else(spark, folder, scratch_dir):
    customers, accounts = {}, {}
    for (topic, _, _), (status, op, lsn, key, doc, _) in bf.messages(folder).items():
        if status == "ok" and key is not None and topic.endswith(".customers"):
            customers.setdefault(key, []).append((op, lsn))
        elif status == "ok" and key is not None and topic.endswith(".accounts"):
            owner = None if op == "d" else doc["payload"]["after"].get("customer_id")
            accounts.setdefault(key, []).append((lsn, op, owner))
    deleted = {c for c, changes in customers.items() if bf.winner(changes)[2] == "d"}
    gone = {a for a, changes in accounts.items() if _latest(changes) in deleted}

    def change(text):
        parsed = bf.parse_json(text)
        return parsed and bf.change_of(parsed[1], "transaction_id")

    bronze = bf.table_rows(folder, "bronze_rows")
    lines = bf.table_rows(folder, "landing_lines")
    copies = {}
    for place, texts in enumerate([[r["raw_json"] for r in bronze], [r["value"] for r in lines]]):
        for found in filter(None, map(change, texts)):
            key, op, lsn, _, after = found
            if key is not None:
                copies.setdefault(key, []).append((lsn, op, after.get("account_id"), place))
    expected = {
        (key, sum(c[3] == 0 for c in changes), sum(c[3] == 1 for c in changes))
        for key, changes in copies.items()
        if _latest([c[:3] for c in changes]) in gone
    }
    removed = upkeep_jobs.erase_deleted_customers(spark, folder, scratch_dir).collect()
    assert len(removed) == len(expected) and {tuple(r) for r in removed} == expected

    erased = {key for key, *_ in expected}
    kept = Counter(r["raw_json"] for r in bronze if (change(r["raw_json"]) or [None])[0] not in erased)
    assert Counter(r["raw_json"] for r in spark.read.parquet(f"{scratch_dir}/bronze_rows.parquet").collect()) == kept
    left = Counter((r["file_path"], r["line_no"], r["value"]) for r in lines if (change(r["value"]) or [None])[0] not in erased)
    stored = spark.read.parquet(f"{scratch_dir}/landing_lines.parquet")
    assert Counter((r["file_path"], r["line_no"], r["value"]) for r in stored.collect()) == left
    spark.read.parquet(f"{folder}/change_feed.parquet").write.parquet(f"{scratch_dir}/change_feed.parquet")
    assert upkeep_jobs.erase_deleted_customers(spark, scratch_dir).count() == 0


def test_recreated_tables_are_typed_and_empty(spark, folder):
    report = upkeep_jobs.reset_tables(spark, folder).collect()
    assert len(report) == 25 and {r["rows_after"] for r in report} == {0}
    for table in ("customers", "accounts", "acc_transactions"):
        rows = bf.table_rows(folder, table)
        own = [r for r in report if r["table_name"] == table]
        assert [r["column_name"] for r in own] == list(rows[0])
        assert {r["rows_before"] for r in own} == {len(rows)}
    types = {r["column_name"]: r["data_type"] for r in report}
    assert {c for c, t in types.items() if t == "decimal(15,2)"} == {"balance", "amount"}
    assert {c for c, t in types.items() if t == "timestamp"} == {"created_at", "updated_at", "transaction_date"}
    database = [r[0] for r in spark.sql("SHOW DATABASES LIKE 'source_*'").collect()][-1]
    again = upkeep_jobs.reset_database(spark, database).collect()
    assert [tuple(r)[:4] for r in again] == [tuple(r)[:4] for r in report] and {r["rows_before"] for r in again} == {0}


def _current(spark, path):
    return spark.read.parquet(f"{path}/{current_version(spark, path)}")


def test_compacted_bronze_gives_the_same_facts(spark, folder, scratch_dir):
    instant = datetime(2026, 1, 15)
    kept = upkeep_jobs.compact_bronze(spark, folder, instant, scratch_dir)
    bronze, smaller = spark.read.parquet(f"{folder}/bronze_rows.parquet"), _current(spark, f"{scratch_dir}/bronze_rows")
    assert kept.count() <= smaller.count() < bronze.count()
    assert smaller.select("raw_json").subtract(bronze.select("raw_json")).isEmpty()
    for at in (instant, datetime(2026, 1, 22), datetime(2027, 1, 1)):
        assert Counter(fact_as_of(smaller, at).collect()) == Counter(fact_as_of(bronze, at).collect())
    assert Counter(build_fact(smaller).collect()) == Counter(build_fact(bronze).collect())
    smaller.write.parquet(f"{scratch_dir}/again/bronze_rows.parquet")
    upkeep_jobs.compact_bronze(spark, f"{scratch_dir}/again", instant, f"{scratch_dir}/second")
    assert Counter(_current(spark, f"{scratch_dir}/second/bronze_rows").collect()) == Counter(smaller.collect())


def test_archived_and_remaining_lines_are_all_lines(spark, folder, scratch_dir):
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    columns = ["file_path", "line_no", "value"]
    for _ in range(2):  # archiving again adds nothing
        files = upkeep_jobs.archive_landed_files(spark, folder, scratch_dir)
        archive, stage = spark.read.parquet(f"{scratch_dir}/archive"), _current(spark, f"{scratch_dir}/stage")
        both = archive.select(*columns).unionByName(stage.select(*columns))
        assert Counter(both.collect()) == Counter(lines.select(*columns).collect())
        assert archive.count() == sum(r["lines"] for r in files.collect()) > 0
    assert len(archive.inputFiles()) <= 3 * archive.select("day").distinct().count()
    history = spark.read.parquet(f"{folder}/load_history.parquet")
    assert stage.join(history, "file_path").isEmpty()
