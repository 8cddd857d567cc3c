"""Spark session settings and the shared work folder.

Jobs that must write (facts, quarantines, streaming checkpoints) write under the folder
named by ``spark.checkpoint.dir``: on a cluster that is a shared, fault-tolerant store.
Only when it is unset (a laptop or a test) does ``work_dir`` create a local one.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC clock, adaptive execution with skew handling, and a
# runtime broadcast only for join sides measured below the threshold.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "ledgerstream",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All times in this domain are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  When the session has none, a local master gets a
    local folder, and a cluster an error: its executors would each write to their own disk.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if configured and not registered:
        spark.sparkContext.setCheckpointDir(configured)
    if configured:
        return configured.rstrip("/")
    if registered:
        return registered.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    # spark.checkpoint.dir is fixed when the context starts; without it, register a
    # local folder for reliable checkpoints (suitable for a single machine only).
    local = tempfile.mkdtemp(prefix="ledgerstream-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the work folder and read it back.

    Joined to a stored table, a key with very many rows can be split over tasks, which
    Spark doesn't do when the other side is an aggregate on the join key.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
