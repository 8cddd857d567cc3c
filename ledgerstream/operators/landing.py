"""Jobs over landed files, given as lines (file_path, file_modified_at, line_no, value),
and the load history of the bronze table (file_path, loaded_at).

Landed files are gzip JSON lines written under ``transactions/`` and named
``batch_<yyyyMMdd_HHmmss>_<unique digits>.json.gz`` after their UTC flush time, with at
most 20 records each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions.jsondoc import is_json_document

MAX_RECORDS_PER_FILE = 20
# Landed file names: folder, prefix, flush date and time, unique digits, extension.
LANDED_NAME_PATTERN = r"^transactions/batch_([0-9]{8})_([0-9]{6})_[0-9]+\.json\.gz\z"


def tag_lines(lines: DataFrame) -> DataFrame:
    """Add ``ok``: the line is one whole JSON document."""
    return lines.withColumn("ok", is_json_document("value"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, exactly as stored."""
    return tag_lines(lines).filter(~F.col("ok")).select("file_path", "line_no", "value")


def new_files_lines(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Lines of files that the load history does not list (exact path match)."""
    loaded = history.select("file_path").distinct()
    return lines.join(loaded, "file_path", "left_anti")


def load_report(tagged_new_lines: DataFrame) -> DataFrame:
    """Per new file: lines read, rows loaded, lines rejected."""
    return tagged_new_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("ok")).alias("rows_loaded"),
        F.count_if(~F.col("ok")).alias("rows_rejected"),
    )


def batch_metrics(lines: DataFrame) -> DataFrame:
    """Per landed file: flush time (latest modification), records, over the limit."""
    per_file = lines.groupBy("file_path").agg(
        F.max("file_modified_at").alias("flushed_at"), F.count(F.lit(1)).alias("records")
    )
    return per_file.withColumn("over_limit", F.col("records") > MAX_RECORDS_PER_FILE)


def files_pending(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Files landed but not loaded ('pending') and loaded but gone ('missing')."""
    staged = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_lines"), F.max("file_modified_at").alias("_modified")
    )
    loads = history.groupBy("file_path").agg(F.count(F.lit(1)).alias("_loads"))
    both = staged.join(loads, "file_path", "full_outer")
    pending = F.col("_loads").isNull()
    missing = F.col("_lines").isNull()
    return both.filter(pending | missing).select(
        "file_path",
        F.when(pending, F.lit("pending")).otherwise(F.lit("missing")).alias("state"),
        F.when(pending, F.col("_lines")).alias("lines"),
        F.when(pending, F.col("_modified")).alias("modified_at"),
        F.coalesce(F.col("_loads"), F.lit(0)).cast("bigint").alias("loads"),
    )


def throughput(lines: DataFrame) -> DataFrame:
    """Landing cadence per UTC hour of flush: files, records, records per file, and
    files over the record limit.  A file's flush time is its latest modification."""
    from ledgerstream.functions.timefmt import utc_hour

    per_file = batch_metrics(lines)
    return per_file.groupBy(utc_hour("flushed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("records").alias("records"),
        F.max("records").alias("max_records"),
        F.round(F.avg("records"), 2).cast("double").alias("mean_records"),
        F.count_if(F.col("over_limit")).alias("files_over_limit"),
    )


def layout_check(lines: DataFrame) -> DataFrame:
    """Per landed file: name pattern, flush time in the name, and 1 to 20 records."""
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_lines"), F.max("file_modified_at").alias("_modified")
    )
    name_ok = F.coalesce(F.col("file_path").rlike(LANDED_NAME_PATTERN), F.lit(False))
    stamp = F.concat(
        F.regexp_extract("file_path", LANDED_NAME_PATTERN, 1),
        F.regexp_extract("file_path", LANDED_NAME_PATTERN, 2),
    )
    name_time = F.when(name_ok, F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")))
    return per_file.select(
        "file_path",
        name_ok.alias("name_ok"),
        name_time.alias("name_time"),
        F.coalesce(name_time == F.date_trunc("second", "_modified"), F.lit(False)).alias("time_ok"),
        F.col("_lines").between(1, MAX_RECORDS_PER_FILE).alias("size_ok"),
    )
