"""Landing the transactions topic as gzip JSON-lines files (Structured Streaming).

Each micro-batch keeps the transactions topic, drops tombstones and repeated message
identities, quarantines values that are not valid UTF-8 or not one whole JSON document
(with topic, partition and offset), and writes the rest as gzip text with at most
``max_records`` lines per file.  Files are then named
``transactions/batch_<UTC flush time yyyyMMdd_HHmmss>_<epoch><index>.json.gz``.

Exactly once: the flush time is noted before any file is written, and which lines a task
gets, their order and the file names follow from the batch alone.  So a task that is tried
again, or a batch that is replayed, finds or makes the same files.  Together with the
streaming checkpoint (read position) a restart neither loses nor repeats a message.  Tasks
write their files themselves; the driver handles none.

Triggers: ``processing_time='10 seconds'`` flushes partial batches on a timer; ``None``
runs until nothing is pending (available-now) and stops, landing what is pending.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.contracts import TRANSACTIONS
from ledgerstream.functions.jsondoc import is_json_document, is_valid_utf8_bytes
from ledgerstream.sources import fs

MAX_RECORDS = 20
FLUSH_INTERVAL = "10 seconds"
# UTC flush time in landed file names: yyyyMMdd_HHmmss.
FLUSH_TIME_FORMAT = "%Y%m%d_%H%M%S"
LANDING_FOLDER = "transactions"
# Lines that one task lands.
TASK_RECORDS = 5000
# Lines that a task reads before it hands them on.
BATCH_LINES = 2000
# Lists of landed files, below the work folder, one folder for each micro-batch.
LIST_FOLDER = "landed"
LIST_SCHEMA = "file_path string, records long, epoch int"


def with_lines(messages: DataFrame) -> DataFrame:
    """Add ``line``, the value as it lands (NULL when it cannot be landed).

    A value spread over several lines is re-serialised compactly so each record stays one line.
    """
    text = F.col("value").cast("string")
    ok = is_valid_utf8_bytes("value") & is_json_document(text)
    one_line = F.when(
        text.contains("\n") | text.contains("\r"), F.to_json(F.parse_json(text))
    ).otherwise(text)
    return messages.withColumn("line", F.when(ok, one_line))


def store_opener(folder: str):
    """A function that tasks call for the file system of a folder and the folder's path in it."""
    def opened() -> tuple[pyarrow.fs.FileSystem, str]:
        if "://" in folder:
            return pyarrow.fs.FileSystem.from_uri(folder)
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")

    return opened


def file_writer(folder: str, prefix: str, max_records: int):
    """A function for mapInArrow that writes the lines of its task as gzip files.

    Names end with the number of the task and of the file in it.  A file shows up under its
    name only when it is whole.  Returns a row for each file: file_path and records.
    """
    opened = store_opener(folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened()
        task = TaskContext.get().partitionId()
        held: list[str] = []
        made: list[tuple[str, int]] = []

        def flush(lines: list[str]) -> None:
            name = f"{prefix}{task:08d}{len(made):08d}.json.gz"
            if store.get_file_info(f"{root}/{name}").type == pyarrow.fs.FileType.NotFound:
                aside = f"{root}/_{uuid.uuid4().hex}"
                with store.open_output_stream(aside, compression=None) as out:
                    out.write(gzip.compress("".join(f"{line}\n" for line in lines).encode(), mtime=0))
                store.move(aside, f"{root}/{name}")
            made.append((f"{LANDING_FOLDER}/{name}", len(lines)))

        for batch in batches:
            held += batch.column("line").to_pylist()
            while len(held) >= max_records:
                flush(held[:max_records])
                del held[:max_records]
        if held:
            flush(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name for name, _ in made], pa.string()), pa.array([n for _, n in made], pa.int64())],
            ["file_path", "records"],
        )

    return write


def file_reader(stage_dir: str):
    """A function for mapInArrow that reads the landed files named by file_path, relative to the stage."""
    opened = store_opener(stage_dir)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened()
        names: list[str] = []
        numbers: list[int] = []
        lines: list[str] = []

        def taken() -> pa.RecordBatch:
            columns = [pa.array(names, pa.string()), pa.array(numbers, pa.int32()), pa.array(lines, pa.string())]
            for column in (names, numbers, lines):
                column.clear()
            return pa.RecordBatch.from_arrays(columns, ["file_path", "line_no", "value"])

        for batch in batches:
            for name in batch.column("file_path").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as packed:
                    text = gzip.decompress(packed.read()).decode("utf-8", "replace")
                found = text.removesuffix("\n").split("\n")
                names += [name] * len(found)
                numbers += range(1, len(found) + 1)
                lines += found
                if len(lines) >= BATCH_LINES:
                    yield taken()
        if lines:
            yield taken()

    return read


def listed_lines(files: DataFrame, stage_dir: str) -> DataFrame:
    """Lines (file_path, line_no, value) of the landed files that rows name by ``file_path``.

    Tasks open the files themselves.  Landed files are many and tiny, and Spark's own file
    sources would have the driver look up every one of them.
    """
    schema = "file_path string, line_no int, value string"
    return files.select("file_path").mapInArrow(file_reader(stage_dir.rstrip("/")), schema)


class LandingWriter:
    """foreachBatch function writing one micro-batch of messages to the stage."""

    def __init__(
        self,
        stage_dir: str,
        work_dir: str,
        max_records: int = MAX_RECORDS,
        flush_time_format: str = FLUSH_TIME_FORMAT,
    ) -> None:
        self.stage_dir = stage_dir.rstrip("/")
        self.work_dir = work_dir.rstrip("/")
        self.max_records = max_records
        self.flush_time_format = flush_time_format

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        report = f"{self.work_dir}/{LIST_FOLDER}/epoch={epoch_id}"
        if fs.exists(spark, f"{report}/_SUCCESS"):
            return
        # Cached for its uses; a lost block is recomputed from the source batch.  What lands as a
        # line need not be held as a value too.
        value = F.when(F.col("line").isNull(), F.col("value")).alias("value")
        kept = with_lines(batch).select("topic", "partition", "offset", "line", value).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = kept.filter(F.col("line").isNull())
            if not rejected.isEmpty():
                rejected.select(
                    "topic", "partition", "offset", "value", F.lit(epoch_id).alias("epoch")
                ).write.mode("overwrite").parquet(f"{self.work_dir}/quarantine/epoch={epoch_id}")
            lines = kept.filter(F.col("line").isNotNull()).select("topic", "partition", "offset", "line")
            count = lines.count()
            if count:
                self._land(lines, count, epoch_id, report)
        finally:
            kept.unpersist()

    def _land(self, lines: DataFrame, count: int, epoch_id: int, report: str) -> None:
        spark = lines.sparkSession
        noted = f"{self.work_dir}/_flush_times/{epoch_id}"
        if not fs.exists(spark, noted):
            fs.replace_text(spark, noted, datetime.now(timezone.utc).strftime(self.flush_time_format))
        folder = f"{self.stage_dir}/{LANDING_FOLDER}"
        fs.mkdirs(spark, folder)
        write = file_writer(folder, f"batch_{fs.read_text(spark, noted).strip()}_{epoch_id}", self.max_records)
        # Tasks and their order follow from the batch, so that trying again makes the same files.
        identity = ["topic", "partition", "offset"]
        dealt = lines.repartition(1 + count // TASK_RECORDS, *identity).sortWithinPartitions(*identity, "line")
        dealt.select("line").mapInArrow(write, "file_path string, records long").write.mode("overwrite").parquet(report)


def land_stream(
    feed: DataFrame,
    stage_dir: str,
    work_dir: str,
    processing_time: str | None = FLUSH_INTERVAL,
    max_records: int = MAX_RECORDS,
    dedupe_identities: bool = True,
    flush_time_format: str = FLUSH_TIME_FORMAT,
):
    """Start landing a streaming feed; returns the StreamingQuery.

    ``work_dir`` holds the checkpoint, flush times, lists of landed files and quarantine.  Pass
    ``processing_time=None`` to land everything pending and stop.  With
    ``dedupe_identities`` a message identity seen in an earlier micro-batch is dropped
    (exact, kept in the state store); a Kafka source never repeats an offset within one
    checkpoint, so it may turn this off to keep no state.
    """
    wanted = (F.col("topic") == TRANSACTIONS.topic) & F.col("value").isNotNull()
    # Live batch metrics, reported in each trigger's progress (observedMetrics).
    feed = feed.observe(
        "landing",
        F.count(F.lit(1)).alias("messages"),
        F.count_if(wanted).alias("kept"),
    )
    # Selected first, so that only landed messages are shuffled and remembered.
    feed = feed.filter(wanted).select("topic", "partition", "offset", "value")
    if dedupe_identities:
        feed = feed.dropDuplicates(["topic", "partition", "offset"])
    landing = LandingWriter(stage_dir, work_dir, max_records, flush_time_format)
    writer = feed.writeStream.foreachBatch(landing).option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )
    if processing_time is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_landed(spark: SparkSession, stage_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landed records: (file_path relative to the stage, value), one row per line.

    Given the work folder of the landing, the files are those on its lists, which scales
    to very many files; without it the stage itself is listed.
    """
    root = stage_dir.rstrip("/")
    source = f"{work_dir.rstrip('/')}/{LIST_FOLDER}" if work_dir else f"{root}/{LANDING_FOLDER}"
    if not fs.exists(spark, source):
        return spark.createDataFrame([], "file_path string, value string")
    if work_dir:
        return listed_lines(spark.read.schema(LIST_SCHEMA).parquet(source), root).select("file_path", "value")
    lines = spark.read.format("text").option("pathGlobFilter", "*.json.gz").load(source)
    path = F.col("_metadata.file_path")
    relative = F.concat(F.lit(f"{LANDING_FOLDER}/"), F.element_at(F.split(path, "/"), -1))
    return lines.select(relative.alias("file_path"), "value")
