"""Jobs over the landed files (as lines) and the bronze load history of a data folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.operators import landing
from ledgerstream.session import new_run_dir
from ledgerstream.sources.bronze import load_new_files
from ledgerstream.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_history")


def split_malformed_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines that are not one whole JSON document, written to a quarantine folder."""
    path = quarantine_dir or f"{new_run_dir(spark, 'landing-quarantine')}/lines"
    landing.malformed_lines(_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file not loaded yet: lines read, rows a load would take and lines it would reject."""
    tagged = landing.tag_lines(landing.new_files_lines(_lines(spark, data_dir), _history(spark, data_dir)))
    return landing.load_report(tagged)


def landing_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: flush time, records, and whether it is over 20 records."""
    return landing.batch_metrics(_lines(spark, data_dir))


def stage_files_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landed but not loaded, and loaded files no longer landed."""
    return landing.files_pending(_lines(spark, data_dir), _history(spark, data_dir))


def landing_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and records landed per UTC hour of flush time, to watch flush cadence."""
    return landing.throughput(_lines(spark, data_dir))


def landing_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: name pattern, flush time in the name, and 1 to 20 records."""
    return landing.layout_check(_lines(spark, data_dir))


def load_bronze_incremental(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load the lines of files not loaded before into bronze; return the loaded rows.

    ``now`` is the load time (default: the current UTC second).  Bronze, quarantine,
    load history and per-file reports are written under ``target``.
    """
    now = now or datetime.now(timezone.utc).replace(microsecond=0)
    out = target or new_run_dir(spark, "bronze-load")
    loaded, _ = load_new_files(spark, _lines(spark, data_dir), _history(spark, data_dir), out, now)
    return loaded


# DuckDB SQL stating the same results over the input tables registered as views.
SPLIT_MALFORMED_LINES_SQL = r"""
SELECT file_path, line_no, value FROM landing_lines WHERE NOT COALESCE(json_valid(value), false)
"""

LOAD_REPORT_SQL = r"""
SELECT file_path, COUNT(*) AS lines_read,
       COUNT(*) FILTER (WHERE COALESCE(json_valid(value), false)) AS rows_loaded,
       COUNT(*) FILTER (WHERE NOT COALESCE(json_valid(value), false)) AS rows_rejected
FROM landing_lines
WHERE file_path NOT IN (SELECT file_path FROM load_history)
GROUP BY 1
"""

LANDING_BATCH_METRICS_SQL = r"""
SELECT file_path, MAX(file_modified_at) AT TIME ZONE 'UTC' AS flushed_at,
       COUNT(*) AS records, COUNT(*) > 20 AS over_limit
FROM landing_lines GROUP BY 1
"""

STAGE_FILES_PENDING_SQL = r"""
WITH s AS (
  SELECT file_path, COUNT(*) AS n, MAX(file_modified_at) AS m FROM landing_lines GROUP BY 1
), h AS (
  SELECT file_path, COUNT(*) AS loads FROM load_history GROUP BY 1
)
SELECT COALESCE(s.file_path, h.file_path) AS file_path,
       CASE WHEN h.file_path IS NULL THEN 'pending' ELSE 'missing' END AS state,
       CASE WHEN h.file_path IS NULL THEN s.n END AS lines,
       CASE WHEN h.file_path IS NULL THEN s.m AT TIME ZONE 'UTC' END AS modified_at,
       COALESCE(h.loads, 0) AS loads
FROM s FULL OUTER JOIN h ON s.file_path = h.file_path
WHERE s.file_path IS NULL OR h.file_path IS NULL
"""

LANDING_LAYOUT_CHECK_SQL = r"""
WITH f AS (
  SELECT file_path, COUNT(*) AS n, MAX(file_modified_at) AT TIME ZONE 'UTC' AS m
  FROM landing_lines GROUP BY 1
), named AS (
  SELECT *, regexp_full_match(file_path, 'transactions/batch_[0-9]{8}_[0-9]{6}_[0-9]+\.json\.gz') AS name_ok
  FROM f
), timed AS (
  SELECT *, CASE WHEN name_ok THEN try_strptime(substr(file_path, 20, 8) || substr(file_path, 29, 6), '%Y%m%d%H%M%S') END AS name_time
  FROM named
)
SELECT file_path, name_ok, name_time,
       COALESCE(name_time = date_trunc('second', m), false) AS time_ok,
       n BETWEEN 1 AND 20 AS size_ok
FROM timed
"""

LANDING_THROUGHPUT_SQL = r"""
WITH f AS (
  SELECT file_path, MAX(file_modified_at) AT TIME ZONE 'UTC' AS flushed_at, COUNT(*) AS records
  FROM landing_lines GROUP BY 1
)
SELECT date_trunc('hour', flushed_at) AS hour, COUNT(*) AS files, SUM(records) AS records,
       MAX(records) AS max_records, CAST(ROUND(AVG(records), 2) AS DOUBLE) AS mean_records,
       COUNT(*) FILTER (WHERE records > 20) AS files_over_limit
FROM f GROUP BY 1
"""
