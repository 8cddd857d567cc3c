"""Streams split into several files and micro-batches, restarted and replayed."""

from __future__ import annotations

import gzip
import json
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from ledgerstream.contracts import TRANSACTIONS
from ledgerstream.streaming.bronze_load import load_stage_stream, read_loaded
from ledgerstream.streaming.landing import LandingWriter, land_stream, read_landed

NAME = re.compile(r"^transactions/batch_[0-9]{8}_[0-9]{6}_[0-9]+\.json\.gz$")


def _split(src, folder, parts, stem):
    """Write a table as ``parts`` Parquet files in a shuffled row order."""
    table = pq.read_table(src)
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    table = table.take(pa.array(order))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/{stem}-{i:03d}.parquet")


def _stream(spark, folder, schema_src, max_files=1):
    schema = spark.read.parquet(schema_src).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)


def _kept_values(feed_src):
    seen = {}
    for r in pq.read_table(feed_src).to_pylist():
        if r["topic"] != TRANSACTIONS.topic or r["value"] is None:
            continue
        seen[(r["topic"], r["partition"], r["offset"])] = r["value"]
    out = Counter()
    for v in seen.values():
        try:
            text = v.decode("utf-8")
        except UnicodeDecodeError:
            continue
        parsed = bf.parse_json(text)
        if parsed is not None:
            out[json.dumps(parsed[1], sort_keys=True)] += 1
    return out


def test_landing_restarts_land_every_message_once(spark, odd, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    _split(f"{odd}/change_feed.parquet", feed_dir, 4, "part")
    held_back = f"{feed_dir}/part-003.parquet"
    os.rename(held_back, f"{scratch_dir}/later.parquet")
    stage, work = f"{scratch_dir}/stage", f"{scratch_dir}/work"
    for _ in range(2):
        q = land_stream(_stream(spark, feed_dir, f"{odd}/change_feed.parquet"), stage, work, None)
        q.awaitTermination()
    os.rename(f"{scratch_dir}/later.parquet", held_back)
    q = land_stream(_stream(spark, feed_dir, f"{odd}/change_feed.parquet"), stage, work, None)
    q.awaitTermination()
    observed = [p["observedMetrics"]["landing"] for p in q.recentProgress if "landing" in p.get("observedMetrics", {})]
    assert observed and sum(m["messages"] for m in observed) > 0
    landed = read_landed(spark, stage).collect()
    got = Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in landed)
    assert got == _kept_values(f"{odd}/change_feed.parquet")
    per_file = Counter(r.file_path for r in landed)
    assert all(NAME.match(f) and 1 <= n <= 20 for f, n in per_file.items())
    for name in os.listdir(f"{stage}/transactions"):
        if name.startswith("."):
            continue
        with gzip.open(f"{stage}/transactions/{name}", "rt", encoding="utf-8") as fh:
            assert fh.read().strip()
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    assert quarantined > 0


def test_stream_bronze_load_each_file_once(spark, odd, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    _split(f"{odd}/change_feed.parquet", feed_dir, 2, "part")
    stage = f"{scratch_dir}/stage"
    land_stream(_stream(spark, feed_dir, f"{odd}/change_feed.parquet"), stage, f"{scratch_dir}/work", None).awaitTermination()
    target = f"{scratch_dir}/load"
    for _ in range(2):
        load_stage_stream(spark, stage, target, None, max_files_per_trigger=50).awaitTermination()
    loaded = read_loaded(spark, target).collect()
    landed = read_landed(spark, stage).collect()
    assert Counter(json.dumps(json.loads(r.raw_json), sort_keys=True) for r in loaded) == Counter(
        json.dumps(json.loads(r.value), sort_keys=True) for r in landed
    )
    assert len({(r.file_path, r.line_no) for r in loaded}) == len(loaded)


def _landed_files(stage):
    names = sorted(os.listdir(f"{stage}/transactions"))
    return {n: gzip.open(f"{stage}/transactions/{n}").read() for n in names if not n.startswith((".", "_"))}


def test_landing_a_batch_again_makes_the_same_files(spark, odd, scratch_dir):
    feed = spark.read.parquet(f"{odd}/change_feed.parquet").filter(
        (F.col("topic") == TRANSACTIONS.topic) & F.col("value").isNotNull()
    )
    stage, work = f"{scratch_dir}/stage", f"{scratch_dir}/work"
    LandingWriter(stage, work)(feed.repartition(3), 7)
    first = _landed_files(stage)
    assert first and all(1 <= text.count(b"\n") <= 20 for text in first.values())
    # As after a crash before the batch ended, with some of its files not written yet.
    os.rename(f"{work}/landed/epoch=7", f"{scratch_dir}/unfinished")
    for name in list(first)[::3]:
        os.rename(f"{stage}/transactions/{name}", f"{scratch_dir}/{name}")
    LandingWriter(stage, work)(feed.repartition(5), 7)
    assert _landed_files(stage) == first


@pytest.fixture(scope="module")
def parted(odd, tmp_path_factory):
    """The odd tables as folders of three files, the way Spark writes tables."""
    folder = str(tmp_path_factory.mktemp("parted"))
    for name in ("change_feed", "bronze_rows", "landing_lines"):
        _split(f"{odd}/{name}.parquet", f"{folder}/{name}.parquet", 3, "part")
    return folder


@pytest.mark.parametrize("listed", [False, True])
def test_a_load_writes_each_document_once(spark, scratch_dir, listed):
    stage, work, target = f"{scratch_dir}/stage", f"{scratch_dir}/work", f"{scratch_dir}/load"
    os.makedirs(f"{stage}/transactions")
    name = "transactions/batch_20260101_000000_0.json.gz"
    with gzip.open(f"{stage}/{name}", "wt") as out:
        out.write('{"a":1}\n{"a":2} broken\n[3]\n')  # made up, the second line is no document
    spark.createDataFrame([(name, 3)], "file_path string, records long").write.parquet(f"{work}/landed/epoch=0")
    load_stage_stream(spark, stage, target, None, work_dir=work if listed else None).awaitTermination()
    assert sorted((r.line_no, r.raw_json) for r in read_loaded(spark, target).collect()) == [(1, '{"a":1}'), (3, "[3]")]
    rejected = spark.read.parquet(f"{target}/quarantine").select("file_path", "line_no", "value")
    assert [tuple(r) for r in rejected.collect()] == [(name, 2, '{"a":2} broken')]
    report = spark.read.parquet(f"{target}/reports").select("file_path", "lines_read", "rows_loaded", "rows_rejected")
    assert [tuple(r) for r in report.collect()] == [(name, 3, 2, 1)]
    assert set(os.listdir(target)) == {"_checkpoint", "bronze", "load_history", "quarantine", "reports"}
