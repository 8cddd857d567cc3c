"""Producing change events from stored table versions (snapshot and diff) and
combining the events of all tables into one feed.

Re-aimed from reading the database log: a snapshot emits every row as an 'r' event and
a diff of two versions emits 'c', 'u' and 'd' events, so intermediate changes between
the versions collapse into one.  Event rows carry the row image as JSON text with money
as base64 cents and instants as ISO-8601 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.contracts import ACCOUNTS, INSTANT, MONEY, TableContract
from ledgerstream.functions.jsondoc import to_json_object
from ledgerstream.functions.money import encode_cents
from ledgerstream.functions.timefmt import iso_utc


def image_json(contract: TableContract, money_source: dict[str, str] | None = None) -> Column:
    """The row image as JSON text: money as base64 cents, instants as ISO UTC text."""
    money_source = money_source or {}
    encoded: dict[str, Column] = {}
    for c in contract.columns:
        if c.kind == MONEY:
            encoded[c.name] = encode_cents(F.col(money_source.get(c.name, c.name)))
        elif c.kind == INSTANT:
            encoded[c.name] = iso_utc(F.col(c.name))
    return to_json_object(contract.column_names, encoded)


def _at_bound(df: DataFrame, column: str, pick) -> DataFrame:
    """Rows whose ``column`` equals its least (or greatest) value, via a one-row join."""
    bound = df.agg(pick(column).alias(column))
    return df.join(F.broadcast(bound), column, "left_semi")


def snapshot_events(version: DataFrame, contract: TableContract, lsn: int = 0) -> DataFrame:
    """Every row of a table version as an 'r' event: topic, op, key, lsn, after_json."""
    return version.select(
        F.lit(contract.topic).alias("topic"),
        F.lit("r").alias("op"),
        F.col(contract.key),
        F.lit(lsn).cast("bigint").alias("lsn"),
        image_json(contract).alias("after_json"),
    )


def snapshot_accounts(snapshots: DataFrame, snapshot_at=None, lsn: int = 0) -> DataFrame:
    """Snapshot events of the accounts version at ``snapshot_at`` (default: earliest)."""
    if snapshot_at is None:
        version = _at_bound(snapshots, "snapshot_at", F.min)
    else:
        version = snapshots.filter(F.col("snapshot_at") == F.lit(snapshot_at).cast("timestamp"))
    return snapshot_events(version, ACCOUNTS, lsn)


def diff_events(old: DataFrame, new: DataFrame, contract: TableContract, lsn: int = 1) -> DataFrame:
    """'c' for keys only in new, 'd' for keys only in old, 'u' when any other column
    differs (NULLs equal each other); unchanged keys give no event."""
    key = contract.key
    others = [c for c in contract.column_names if c != key]
    o = old.select(key, F.struct(*others).alias("_old"))
    n = new.select(*contract.column_names).withColumn("_new", F.struct(*others))
    joined = o.join(n, key, "full_outer")
    op = (
        F.when(F.col("_old").isNull(), F.lit("c"))
        .when(F.col("_new").isNull(), F.lit("d"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("u"))
    )
    events = joined.withColumn("op", op).filter(F.col("op").isNotNull())
    return events.select(
        F.col(key),
        "op",
        F.lit(lsn).cast("bigint").alias("lsn"),
        F.when(F.col("op") != "d", image_json(contract)).alias("after_json"),
    )


def capture_account_changes(snapshots: DataFrame, lsn: int = 1) -> DataFrame:
    """Events turning the earliest stored accounts version into the latest."""
    old = _at_bound(snapshots, "snapshot_at", F.min)
    new = _at_bound(snapshots, "snapshot_at", F.max)
    return diff_events(old, new, ACCOUNTS, lsn)


def apply_events(old: DataFrame, events: DataFrame, contract: TableContract) -> DataFrame:
    """Apply diff events to a version (used to check the diff law)."""
    key = contract.key
    kept = old.join(events.select(key), key, "left_anti").select(*contract.column_names)
    schema = old.select(*contract.column_names).schema
    upserts = events.filter(F.col("op") != "d").select(
        F.from_json("after_json", _json_schema(contract)).alias("_a")
    )
    decoded = upserts.select(*_decode_image(contract, schema))
    return kept.unionByName(decoded)


def _json_schema(contract: TableContract) -> str:
    return ", ".join(f"`{c}` string" for c in contract.column_names)


def _decode_image(contract: TableContract, schema) -> list[Column]:
    from ledgerstream.functions.money import decode_cents
    from ledgerstream.functions.timefmt import parse_instant

    cols = []
    for c in contract.columns:
        v = F.col(f"_a.{c.name}")
        if c.kind == MONEY:
            v = decode_cents(v)
        elif c.kind == INSTANT:
            v = parse_instant(v)
        cols.append(v.cast(schema[c.name].dataType).alias(c.name))
    return cols


def publish_snapshot(valid_rows: DataFrame, contract: TableContract) -> DataFrame:
    """Validated source rows as 'r' events: topic, record_key, op, after_json."""
    money_source = {c.name: f"{c.name}_value" for c in contract.columns if c.kind == MONEY}
    return valid_rows.select(
        F.lit(contract.topic).alias("topic"),
        F.col(contract.key).alias("record_key"),
        F.lit("r").alias("op"),
        image_json(contract, money_source).alias("after_json"),
    )
