"""The broker's change feed as a DataFrame with Kafka's columns.

``key binary, value binary, topic string, partition int, offset bigint, timestamp
timestamp``.  From Kafka it is read with Spark's Kafka source (the connector package
must be on the classpath); a Parquet table with the same columns serves as a file-based
stand-in, as a batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.contracts import TRANSACTIONS

FEED_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_kafka_feed(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str] | None = None,
    starting_offsets: str = "earliest",
    streaming: bool = True,
) -> DataFrame:
    """Subscribe to topics from the earliest offset (default: the transactions topic)."""
    reader = spark.readStream if streaming else spark.read
    frame = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics or [TRANSACTIONS.topic]))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return frame.select(*FEED_COLUMNS)
