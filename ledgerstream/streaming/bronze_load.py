"""Loading landed files into bronze continuously (Structured Streaming).

The stream takes the landed files from the lists that landing keeps, or, where other
programs fill the stage, from the stage folder.  Its checkpoint knows which files it has
consumed, so each file path is loaded once across restarts, even if it is seen again.
Each micro-batch reads whole files (a landed file is small: at most 20 records), splits
them into numbered lines, appends the valid lines to bronze as VARIANT with the load time,
and quarantines the rest with file path and line number.  Outputs are partitioned by
micro-batch id and overwritten per batch, so a replayed batch replaces its own rows
instead of adding them again.

Trigger: once a minute in production (``processing_time='1 minute'``), or ``None`` to
load every pending file and stop.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerstream.functions.jsondoc import parse_document
from ledgerstream.functions.timefmt import ntz_literal
from ledgerstream.operators.landing import load_report
from ledgerstream.streaming.landing import LANDING_FOLDER, LIST_FOLDER, LIST_SCHEMA, listed_lines

LOAD_INTERVAL = "1 minute"


def relative_path(path: F.Column, depth: int = 2) -> F.Column:
    """The last ``depth`` segments of a file URI ('transactions/batch_....json.gz')."""
    parts = F.split(path, "/")
    segments = [F.element_at(parts, -i) for i in range(depth, 0, -1)]
    return F.concat_ws("/", *segments)


def read_stage_files(
    spark: SparkSession, stage_dir: str, streaming: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed files as (file_path, text), one row per file, from ``<stage>/transactions``."""
    folder = f"{stage_dir.rstrip('/')}/{LANDING_FOLDER}"
    reader = spark.readStream if streaming else spark.read
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = (
        reader.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", "*.json.gz")
        .load(folder)
    )
    return files.select(relative_path(F.col("_metadata.file_path")).alias("file_path"), F.col("value").alias("text"))


def file_lines(files: DataFrame) -> DataFrame:
    """Split whole files into (file_path, line_no, value); a final newline ends the last
    line and does not start a new one."""
    exploded = files.select(
        "file_path",
        F.posexplode(F.split(F.regexp_replace("text", r"\n$", ""), "\n")).alias("_pos", "value"),
    )
    return exploded.select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "value")


def read_listed_files(spark: SparkSession, stage_dir: str, work_dir: str) -> DataFrame:
    """Lines (file_path, line_no, value) of the files on the landing's lists, as a stream.

    A landing that broke off may list its files again; each is taken once.
    """
    lists = spark.readStream.schema(LIST_SCHEMA).parquet(f"{work_dir.rstrip('/')}/{LIST_FOLDER}")
    return listed_lines(lists.select("file_path").dropDuplicates(["file_path"]), stage_dir)


class BronzeBatchLoader:
    """foreachBatch function loading the lines of one micro-batch of landed files."""

    def __init__(self, target: str) -> None:
        self.target = target.rstrip("/")

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        spark = lines.sparkSession
        now = datetime.now(timezone.utc).replace(tzinfo=None)

        def put(df: DataFrame, name: str) -> None:
            (
                df.withColumn("epoch", F.lit(epoch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("epoch")
                .parquet(f"{self.target}/{name}")
            )

        parsed = lines.withColumn("raw_json", parse_document("value"))
        ok = F.col("raw_json").isNotNull()
        # Counted on the way, so that documents are read and written once; rejected lines are rare.
        counts = Observation()
        counted = parsed.observe(counts, F.count_if(ok).alias("loaded"), F.count_if(~ok).alias("rejected"))
        put(counted.filter(ok).select("raw_json", ntz_literal(now).alias("inserted_at"), "file_path", "line_no"), "bronze")
        if counts.get["rejected"]:
            put(parsed.filter(~ok).select("file_path", "line_no", "value"), "quarantine")
        tagged = spark.createDataFrame([], "file_path string, line_no int, ok boolean")
        for name, state, rows in (("bronze", True, "loaded"), ("quarantine", False, "rejected")):
            if counts.get[rows]:
                stored = spark.read.schema("file_path string, line_no int").parquet(f"{self.target}/{name}/epoch={epoch_id}")
                tagged = tagged.unionByName(stored.withColumn("ok", F.lit(state)))
        put(load_report(tagged), "reports")
        put(tagged.select("file_path").distinct().withColumn("loaded_at", ntz_literal(now)), "load_history")


def load_stage_stream(
    spark: SparkSession,
    stage_dir: str,
    target: str,
    processing_time: str | None = LOAD_INTERVAL,
    max_files_per_trigger: int | None = None,
    work_dir: str | None = None,
):
    """Start loading landed files into ``<target>/bronze``; returns the StreamingQuery.

    Given the work folder of the landing, the files are those on its lists, which scales
    to very many files; without it the stage itself is listed, and ``max_files_per_trigger``
    may limit a micro-batch.
    """
    if work_dir:
        lines = read_listed_files(spark, stage_dir, work_dir)
    else:
        lines = file_lines(read_stage_files(spark, stage_dir, max_files_per_trigger=max_files_per_trigger))
    writer = lines.writeStream.foreachBatch(BronzeBatchLoader(target)).option(
        "checkpointLocation", f"{target}/_checkpoint"
    )
    if processing_time is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """Bronze rows loaded by the stream: file_path, line_no, raw_json (text), inserted_at."""
    from ledgerstream.sources import fs

    path = f"{target.rstrip('/')}/bronze"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], "file_path string, line_no int, raw_json string, inserted_at timestamp_ntz")
    bronze = spark.read.parquet(path)
    return bronze.select("file_path", "line_no", F.to_json("raw_json").alias("raw_json"), "inserted_at")
