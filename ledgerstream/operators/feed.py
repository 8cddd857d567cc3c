"""Jobs over the broker's change feed (Kafka columns: key, value, topic, partition,
offset, timestamp).

A message is identified by (topic, partition, offset); rows repeating an identity are
copies and count once.  Copies are collapsed on a narrow projection of the classified
message, so raw message bytes are shuffled only by the jobs that return them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.contracts import ACCOUNTS, TRANSACTIONS
from ledgerstream.functions.jsondoc import variant_text
from ledgerstream.functions.money import decode_cents
from ledgerstream.operators.changes import OK, classify_messages, source_millis_of, winner_order

IDENTITY = ["topic", "partition", "offset"]

# Rows of one (topic, record_key, partition) are examined for log-order inversions in
# offset ranges of this width, so a key with very many changes is split across tasks.
OFFSET_CHUNK = 1 << 20


def distinct_messages(classified: DataFrame, columns: list[str]) -> DataFrame:
    """One row per message identity, on a projection that copies share."""
    return classified.select(*IDENTITY, *[c for c in columns if c not in IDENTITY]).distinct()


def parse_feed_messages(feed: DataFrame) -> DataFrame:
    classified = classify_messages(feed)
    return distinct_messages(classified, ["status", "op", "lsn", "record_key"])


def ok_changes(feed: DataFrame, extra: list[str] | None = None, topics: list[str] | None = None) -> DataFrame:
    """Distinct 'ok' messages with topic, partition, offset, record_key, op, lsn (+ extra)."""
    source = feed if not topics else feed.filter(F.col("topic").isin(*topics))
    classified = classify_messages(source).filter(F.col("status") == OK)
    return distinct_messages(classified, ["record_key", "op", "lsn", *(extra or [])])


def current_change_index(feed: DataFrame) -> DataFrame:
    """Per (topic, record_key): the winning change, whether the row is live, and how many
    distinct changes the key has."""
    changes = ok_changes(feed).select("topic", "record_key", "op", "lsn").distinct()
    per_key = changes.groupBy("topic", "record_key").agg(
        F.max(winner_order()).alias("_w"), F.count(F.lit(1)).alias("changes")
    )
    return per_key.select(
        "topic",
        "record_key",
        F.col("_w.op").alias("op"),
        F.col("_w.lsn").alias("lsn"),
        (F.col("_w.op") != "d").alias("live"),
        "changes",
    )


def decode_feed_decimals(feed: DataFrame) -> DataFrame:
    """Base64 money of account and transaction change events decoded to decimal(15,2)."""
    topics = [ACCOUNTS.topic, TRANSACTIONS.topic]
    classified = classify_messages(feed.filter(F.col("topic").isin(*topics))).filter(
        F.col("status") == OK
    )
    after = F.variant_get(F.col("doc"), "$.payload.after", "variant")
    has_after = after.isNotNull() & ~F.is_variant_null(after)
    encoded = F.when(
        F.col("topic") == ACCOUNTS.topic, variant_text(F.col("doc"), "$.payload.after.balance")
    ).otherwise(variant_text(F.col("doc"), "$.payload.after.amount"))
    staged = classified.filter(has_after).withColumn("encoded", encoded)
    out = distinct_messages(staged, ["record_key", "encoded"])
    return out.withColumn("value", decode_cents("encoded"))


def dedupe_change_events(feed: DataFrame) -> DataFrame:
    """One row per distinct change (topic, record_key, op, lsn) with its copies."""
    msgs = ok_changes(feed, extra=["timestamp", "text"])
    return msgs.groupBy("topic", "record_key", "op", "lsn").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_seen"),
        F.min("text").alias("value_json"),
    )


def change_event_counts(feed: DataFrame) -> DataFrame:
    msgs = parse_feed_messages(feed)
    kind = F.when(F.col("status") == OK, F.col("op")).otherwise(F.col("status"))
    counted = msgs.groupBy("topic", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.struct("record_key", "op", "lsn")).alias("_distinct"),
    )
    return counted.select(
        "topic",
        "kind",
        "messages",
        F.when(F.col("kind").isin("r", "c", "u", "d"), F.col("_distinct"))
        .otherwise(F.col("messages"))
        .alias("distinct_changes"),
    )


def out_of_order_changes(feed: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Keys whose messages in one partition have offsets o1 < o2 but lsns l1 > l2.

    An inversion lies either inside one offset chunk (found with a window over that
    chunk only) or across chunks, where it shows as an earlier chunk's greatest lsn
    exceeding a later chunk's least lsn (found with a window over chunk summaries).
    """
    msgs = ok_changes(feed).filter(F.col("record_key").isNotNull())
    key = ["topic", "record_key"]
    lane = [*key, "partition"]
    staged = msgs.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)))
    in_chunk = Window.partitionBy(*lane, "_chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = staged.withColumn("_inv", F.max("lsn").over(in_chunk) > F.col("lsn"))
    chunks = flagged.groupBy(*lane, "_chunk").agg(
        F.min("lsn").alias("_lo"),
        F.max("lsn").alias("_hi"),
        F.max(F.coalesce(F.col("_inv"), F.lit(False))).alias("_inv"),
    )
    earlier = Window.partitionBy(*lane).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    crossed = chunks.withColumn("_cross", F.max("_hi").over(earlier) > F.col("_lo"))
    bad_keys = (
        crossed.filter(F.col("_inv") | F.coalesce(F.col("_cross"), F.lit(False)))
        .select(*key)
        .distinct()
    )
    per_key = msgs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max_by("op", F.struct("partition", "offset")).alias("last_arrival_op"),
        F.max(winner_order()).alias("_w"),
    )
    return per_key.join(bad_keys, key, "left_semi").select(
        *key, "messages", "last_arrival_op", F.col("_w.op").alias("winning_op")
    )


def feed_offsets_summary(feed: DataFrame) -> DataFrame:
    """Per topic and partition: offset range, distinct messages, gaps and repeated rows."""
    per_offset = feed.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("timestamp").alias("_ts")
    )
    return per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("gaps"),
        F.sum(F.col("_rows") - 1).alias("repeated_rows"),
        F.max("_ts").alias("latest_timestamp"),
    )


def feed_latency_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Broker arrival minus source commit time, per topic and UTC hour of arrival."""
    from ledgerstream.functions.timefmt import utc_hour

    classified = classify_messages(feed).filter(F.col("status") == OK)
    staged = classified.withColumn("_ms", source_millis_of(F.col("doc")))
    msgs = distinct_messages(staged, ["timestamp", "_ms"])
    delay = (F.unix_micros("timestamp") - F.col("_ms") * 1000) / F.lit(1_000_000.0)
    q = F.percentile_approx("_delay", [0.5, 0.99], accuracy)
    out = msgs.withColumn("_delay", delay).groupBy(
        "topic", utc_hour("timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("_delay").alias("max_seconds"))
    return out.select(
        "topic",
        "hour",
        "messages",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p99_seconds"),
        "max_seconds",
    )
