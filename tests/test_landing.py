"""Landed-file jobs and the bronze load against a row-by-row model."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from ledgerstream.operators import landing
from ledgerstream.plans import landing_jobs
from ledgerstream.sources.bronze import load_new_files, read_bronze


def _good(text):
    return bf.parse_json(text) is not None


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _naive(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def test_split_and_report(spark, folder, scratch_dir):
    lines = bf.table_rows(folder, "landing_lines")
    history = {r["file_path"] for r in bf.table_rows(folder, "load_history")}
    bad = Counter((r["file_path"], r["line_no"], r["value"]) for r in lines if not _good(r["value"]))
    got = Counter(tuple(r) for r in landing_jobs.split_malformed_lines(spark, folder, f"{scratch_dir}/q").collect())
    assert got == bad
    report = defaultdict(lambda: [0, 0, 0])
    for r in lines:
        if r["file_path"] in history:
            continue
        rep = report[r["file_path"]]
        rep[0] += 1
        rep[1 if _good(r["value"]) else 2] += 1
    got = {r.file_path: [r.lines_read, r.rows_loaded, r.rows_rejected] for r in landing_jobs.load_report(spark, folder).collect()}
    assert got == dict(report)


def test_batch_metrics_pending_and_layout(spark, folder):
    lines = bf.table_rows(folder, "landing_lines")
    hist = Counter(r["file_path"] for r in bf.table_rows(folder, "load_history"))
    per_file = defaultdict(list)
    for r in lines:
        per_file[r["file_path"]].append(r)
    metrics = {r.file_path: (r.flushed_at, r.records, r.over_limit) for r in landing_jobs.landing_batch_metrics(spark, folder).collect()}
    assert metrics == {
        f: (max(_naive(x["file_modified_at"]) for x in rs), len(rs), len(rs) > 20) for f, rs in per_file.items()
    }
    pending = {r.file_path: (r.state, r.lines, r.loads) for r in landing_jobs.stage_files_pending(spark, folder).collect()}
    want = {f: ("pending", len(rs), 0) for f, rs in per_file.items() if f not in hist}
    want.update({f: ("missing", None, n) for f, n in hist.items() if f not in per_file})
    assert pending == want
    pat = re.compile(r"^transactions/batch_([0-9]{8})_([0-9]{6})_[0-9]+\.json\.gz$")
    for r in landing_jobs.landing_layout_check(spark, folder).collect():
        m = pat.match(r.file_path)
        assert r.name_ok == bool(m)
        if m:
            try:
                t = datetime.strptime(m.group(1) + m.group(2), "%Y%m%d%H%M%S")
            except ValueError:
                t = None
            assert r.name_time == t
            newest = max(_naive(x["file_modified_at"]) for x in per_file[r.file_path]).replace(microsecond=0)
            assert r.time_ok == (t == newest)
        assert r.size_ok == (1 <= len(per_file[r.file_path]) <= 20)


def test_layout_rejects_impossible_dates(spark):
    lines = spark.createDataFrame(
        [
            ("transactions/batch_20260230_101010_1.json.gz", datetime(2026, 2, 1), 1, "{}"),
            ("transactions/batch_20260131_101010_7.json.gz", datetime(2026, 1, 31, 10, 10, 10, 500), 1, "{}"),
            ("transactions/batch_20260131_101010_x.json.gz", datetime(2026, 1, 31), 1, "{}"),
        ],
        "file_path string, file_modified_at timestamp, line_no int, value string",
    )
    rows = {r.file_path[19:27] + r.file_path[-9:-8]: r for r in landing.layout_check(lines).collect()}
    assert rows["202602301"].name_ok and rows["202602301"].name_time is None
    assert rows["202601317"].time_ok
    assert not rows["20260131x"].name_ok


def test_bronze_load_rerun_adds_nothing(spark, folder, scratch_dir):
    now = datetime(2026, 2, 1, 12, 0, 0)
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    history = spark.read.parquet(f"{folder}/load_history.parquet")
    target = f"{scratch_dir}/load"
    loaded, report = load_new_files(spark, lines, history, target, now)
    n = loaded.count()
    assert n == sum(r.rows_loaded for r in report.collect())
    bronze = read_bronze(spark, f"{target}/bronze")
    assert bronze.count() == n
    assert bronze.filter(F.col("inserted_at") != F.lit("2026-02-01 12:00:00").cast("timestamp_ntz")).count() == 0
    again, _ = load_new_files(spark, lines, history, target, now)
    assert again.count() == 0 and read_bronze(spark, f"{target}/bronze").count() == n


@pytest.mark.parametrize("broken", ["bronze", "quarantine", "reports", "load_history"])
def test_bronze_load_that_broke_off_is_not_repeated(spark, folder, scratch_dir, broken):
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    history = spark.read.parquet(f"{folder}/load_history.parquet")
    now = datetime(2026, 2, 1, 12, 0, 0)
    tables = ["bronze", "quarantine", "reports", "load_history"]
    target, whole = f"{scratch_dir}/broken", f"{scratch_dir}/whole"
    load_new_files(spark, lines, history, whole, now)
    load_new_files(spark, lines, history, target, now)
    # As after a crash before one of the tables was written: it and those after it are missing.
    for table in tables[tables.index(broken) :]:
        os.rename(f"{target}/{table}/load=1", f"{scratch_dir}/lost-{table}")
    for _ in range(2):
        load_new_files(spark, lines, history, target, now)
    for table in tables:
        counts = [spark.read.parquet(f"{path}/{table}").count() for path in (target, whole)]
        assert counts[0] == counts[1] and (counts[0] or table == "quarantine"), table
