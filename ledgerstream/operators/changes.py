"""Change events: decoding envelopes, classifying broker messages, reducing to state.

A change envelope is ``{schema, payload: {before, after, source {ts_ms, lsn, ...}, op,
ts_ms}}``.  ``op`` is r (snapshot), c, u or d; ``source.lsn`` (an integer) orders the
changes of one row.  A delete carries its key in ``before`` and a NULL ``after``.

The reduction to current state takes, per key, the change with the greatest lsn, a
non-snapshot change winning an lsn tie.  It is written as an aggregate of
``max(struct(lsn, not_snapshot, ...))`` so Spark combines map-side before the shuffle:
a key that holds a large share of all changes never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.contracts import INSTANT, MONEY, TABLES, TableContract
from ledgerstream.functions.jsondoc import (
    is_valid_utf8_bytes,
    parse_document,
    variant_integer,
    variant_text,
)
from ledgerstream.functions.money import decode_cents
from ledgerstream.functions.timefmt import millis_to_instant, parse_instant

CHANGE_OPS = ("r", "c", "u", "d")
OK = "ok"
TOMBSTONE = "tombstone"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NO_CHANGE = "no_change"


def op_of(doc: Column) -> Column:
    return variant_text(doc, "$.payload.op")


def lsn_of(doc: Column) -> Column:
    return variant_integer(doc, "$.payload.source.lsn")


def source_millis_of(doc: Column) -> Column:
    return variant_integer(doc, "$.payload.source.ts_ms")


def image_value(doc: Column, side: str, name: str, kind: str) -> Column:
    """One column of the before/after row image, typed by its kind."""
    text = variant_text(doc, f"$.payload.{side}.{name}")
    if kind == MONEY:
        return decode_cents(text)
    if kind == INSTANT:
        return parse_instant(text)
    return text


def record_key(doc: Column, op: Column, key: str) -> Column:
    """The row key: from ``after``, or from ``before`` for a delete."""
    return F.when(op == "d", variant_text(doc, f"$.payload.before.{key}")).otherwise(
        variant_text(doc, f"$.payload.after.{key}")
    )


def decode_changes(
    df: DataFrame,
    doc_col: str,
    contract: TableContract,
    keep: list[str] | None = None,
    image: bool = True,
) -> DataFrame:
    """Rows holding a change document -> typed change rows of one table.

    Output: ``keep`` columns, the table key, op, lsn, source_at and (when ``image``) the
    after-image columns typed by the contract; image columns are NULL for deletes.
    Documents that are not changes are dropped.
    """
    keep = keep or []
    doc = F.col(doc_col)
    staged = df.select(
        *keep,
        op_of(doc).alias("op"),
        lsn_of(doc).alias("lsn"),
        source_millis_of(doc).alias("_ts_ms"),
        doc.alias("_doc"),
    ).filter(F.col("op").isin(*CHANGE_OPS) & F.col("lsn").isNotNull())
    d = F.col("_doc")
    cols = [
        *[F.col(k) for k in keep],
        record_key(d, F.col("op"), contract.key).alias(contract.key),
        F.col("op"),
        F.col("lsn"),
        millis_to_instant(F.col("_ts_ms")).alias("source_at"),
    ]
    if image:
        for c in contract.columns:
            if c.name == contract.key:
                continue
            value = image_value(d, "after", c.name, c.kind)
            cols.append(F.when(F.col("op") != "d", value).alias(c.name))
    return staged.select(*cols)


def classify_messages(feed: DataFrame) -> DataFrame:
    """Broker messages -> one row per message with status, op, lsn and record_key.

    Narrow: no shuffle.  Repeated copies of one (topic, partition, offset) stay; callers
    collapse them on the projection they need, which keeps raw bytes out of the shuffle.
    Output columns: topic, partition, offset, timestamp, key, value, text, doc, status,
    op, lsn, record_key.
    """
    text = F.col("value").cast("string")
    staged = feed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        F.when(is_valid_utf8_bytes(F.col("value")), text).alias("text"),
    ).withColumn("doc", parse_document(F.col("text")))
    doc = F.col("doc")
    op = op_of(doc)
    lsn = lsn_of(doc)
    status = (
        F.when(F.col("value").isNull(), F.lit(TOMBSTONE))
        .when(F.col("text").isNull(), F.lit(BAD_UTF8))
        .when(doc.isNull(), F.lit(BAD_JSON))
        .when(~F.coalesce(op.isin(*CHANGE_OPS) & lsn.isNotNull(), F.lit(False)), F.lit(NO_CHANGE))
        .otherwise(F.lit(OK))
    )
    table = F.element_at(F.split(F.col("topic"), r"\."), -1)
    key = F.lit(None).cast("string")
    for contract in TABLES.values():
        key = F.when(table == contract.name, record_key(doc, op, contract.key)).otherwise(key)
    ok = status == OK
    return staged.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        "text",
        "doc",
        status.alias("status"),
        F.when(ok, op).alias("op"),
        F.when(ok, lsn).alias("lsn"),
        F.when(ok, key).alias("record_key"),
    )


def ok_messages(feed: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Classified messages with status 'ok', optionally of some topics only."""
    classified = classify_messages(feed if not topics else feed.filter(F.col("topic").isin(*topics)))
    return classified.filter(F.col("status") == OK)


def winner_order(*payload: str | Column) -> Column:
    """Ordering struct of a change: greatest lsn first, a non-snapshot op wins a tie."""
    cols = [F.col(p) if isinstance(p, str) else p for p in payload]
    return F.struct(
        F.col("lsn").alias("lsn"),
        (F.col("op") != "r").alias("not_snapshot"),
        F.col("op").alias("op"),
        *cols,
    )


def latest_state(changes: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per key, the winning change: (keys, lsn, op, payload...).

    Copies of one change collapse; deletes are kept so the caller decides (a fact drops
    them, an index reports them).
    """
    reduced = changes.groupBy(*keys).agg(F.max(winner_order(*payload)).alias("_w"))
    return reduced.select(
        *keys,
        F.col("_w.lsn").alias("lsn"),
        F.col("_w.op").alias("op"),
        *[F.col(f"_w.{p}").alias(p) for p in payload],
    )
