"""Jobs that keep stored tables in shape: appending batches, erasing rows, starting anew."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.contracts import ACCOUNTS, CUSTOMERS, TRANSACTIONS, TableContract
from ledgerstream.operators import compaction, erasure, integrity
from ledgerstream.operators.fact import build_fact
from ledgerstream.operators.replicate import table_changes
from ledgerstream.plans import fact_reports
from ledgerstream.plans.source_jobs import deleted_customers, materialise, unlike_stored
from ledgerstream.session import new_run_dir
from ledgerstream.sources import fs
from ledgerstream.sources.tables import read_table, recreate_tables
from ledgerstream.sources.versions import publish_version


def append_source_batch(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the incoming accounts, then their transactions, to tables that hold rows.

    The tables under ``table_dir`` are filled first if they aren't there yet: accounts with
    the earliest stored extract, transactions with the fact.  Rows without a key get one.
    A row is refused if it breaks a rule of its table, repeats a unique value of the batch
    or of the table, or refers to an account that the table doesn't hold after the accounts
    of this batch.  Refused rows go to ``<table_dir>/quarantine`` with the rules they break.

    Returns a row for each one appended: its table, its key if it came with one, and its
    customer or account.
    """
    out = table_dir or new_run_dir(spark, "source-tables")
    if not fs.exists(spark, f"{out}/tables/accounts/_SUCCESS"):
        versions = read_table(spark, data_dir, "account_snapshots")
        earliest = versions.agg(F.min("snapshot_at").alias("snapshot_at"))
        first = versions.join(F.broadcast(earliest), "snapshot_at").dropDuplicates(["account_id"])
        first.select(*ACCOUNTS.column_names).write.parquet(f"{out}/tables/accounts")
    if not fs.exists(spark, f"{out}/tables/acc_transactions/_SUCCESS"):
        fact = build_fact(read_table(spark, data_dir, "bronze_rows"))
        fact = fact.withColumnRenamed("transaction_at", "transaction_date")
        fact.select(*TRANSACTIONS.column_names).write.parquet(f"{out}/tables/acc_transactions")
    customers = read_table(spark, data_dir, CUSTOMERS.name).select(CUSTOMERS.key)
    accounts = _append(spark, read_table(spark, data_dir, ACCOUNTS.name), ACCOUNTS, customers, out)
    stored_accounts = spark.read.parquet(f"{out}/tables/accounts").select(ACCOUNTS.key)
    transactions = _append(spark, read_table(spark, data_dir, TRANSACTIONS.name), TRANSACTIONS, stored_accounts, out)
    return accounts.unionByName(transactions)


def _append(spark: SparkSession, rows: DataFrame, contract: TableContract, parents: DataFrame, out: str) -> DataFrame:
    """Append the valid rows to the contract's table and return their table, given key and parent."""
    batch = new_run_dir(spark, f"append-{contract.name}")
    table = f"{out}/tables/{contract.name}"
    # Written once, so that the keys checked are the keys stored.
    keyed = materialise(spark, integrity.assign_keys(rows, contract.key, "_made_here"), f"{batch}/keyed")
    tagged = unlike_stored(spark, integrity.validate(keyed, contract, parents), contract, table)
    tagged = materialise(spark, tagged, f"{batch}/validated")
    refused = tagged.filter(~F.col("valid")).drop("_made_here", "valid")
    refused.write.mode("append").parquet(f"{out}/quarantine/{contract.name}")
    valid = tagged.filter("valid")
    columns = [F.col(f"{c}_value").alias(c) if f"{c}_value" in tagged.columns else c for c in contract.column_names]
    valid.select(*columns).write.mode("append").parquet(table)
    return valid.select(
        F.lit(contract.name).alias("table_name"),
        F.when(~F.col("_made_here"), F.col(contract.key)).alias("given_key"),
        F.col(contract.parent[0]).alias("parent_key"),
    )


def erase_deleted_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write bronze and the landed lines without the transactions of deleted customers.

    The new tables lie under ``out_dir`` as ``bronze_rows.parquet`` and
    ``landing_lines.parquet``; a landed file that loses all its lines is gone.  Everything
    else is as it was, unusable lines included.  Returns each erased transaction with the
    bronze rows and landed lines removed.
    """
    out = out_dir or new_run_dir(spark, "erased")
    feed = read_table(spark, data_dir, "change_feed")
    bronze = read_table(spark, data_dir, "bronze_rows")
    lines = read_table(spark, data_dir, "landing_lines")
    erased = erasure.transactions_to_erase(deleted_customers(feed), table_changes(feed, ACCOUNTS), bronze, lines)
    erased = materialise(spark, erased, f"{out}/erased_transactions")
    erasure.without_transactions(bronze, erased, "raw_json").write.parquet(f"{out}/bronze_rows.parquet")
    erasure.without_transactions(lines, erased, "value").write.parquet(f"{out}/landing_lines.parquet")
    return erased


def compact_bronze(
    spark: SparkSession, data_dir: str, instant: datetime = datetime(2026, 1, 15), out_dir: str | None = None
) -> DataFrame:
    """Write bronze without repeated and superseded changes; the fact stays the same at
    ``instant`` (UTC) and at any time after it.

    The new table is a version under ``<out_dir>/bronze_rows`` that readers turn to once it
    is complete.  Rows that are no change of a transaction stay as they are.  Returns the
    changes kept.
    """
    out = out_dir or new_run_dir(spark, "compacted")
    bronze = read_table(spark, data_dir, "bronze_rows")
    kept = materialise(spark, compaction.compacted_changes(bronze, instant), f"{new_run_dir(spark, 'compaction')}/changes")
    columns = [F.col("inserted_at") if c == "inserted_at" else F.col(f"_row.{c}").alias(c) for c in bronze.columns]
    whole = kept.select(*columns).unionByName(compaction.rows_without_transaction(bronze))
    publish_version(whole, f"{out}/bronze_rows", f"version-{uuid.uuid4().hex}")
    return kept.drop("_row")


def archive_landed_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move the lines of landed files that are loaded into one archive a day.

    The archives lie under ``<out_dir>/archive``; lines that they hold already are not added
    again.  Only then the remaining stage is written, as a version under ``<out_dir>/stage``.
    Returns each file archived with its day and number of lines.
    """
    out = out_dir or new_run_dir(spark, "archived")
    lines = read_table(spark, data_dir, "landing_lines")
    files = compaction.loaded_files(lines, read_table(spark, data_dir, "load_history"))
    files = materialise(spark, files, f"{new_run_dir(spark, 'archiving')}/files")
    moved = lines.join(files.select("file_path", "day"), "file_path").select("file_path", "line_no", "value", "day")
    if fs.exists(spark, f"{out}/archive"):
        held = spark.read.parquet(f"{out}/archive").select("file_path", "line_no")
        moved = moved.join(held, ["file_path", "line_no"], "left_anti")
    # Few files a day, and several tasks for a large day.
    moved.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{out}/archive")
    rest = lines.join(files.select("file_path"), "file_path", "left_anti")
    publish_version(rest.select(*lines.columns), f"{out}/stage", f"version-{uuid.uuid4().hex}")
    return files


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the source rows as tables, drop these, and create them typed and empty.

    Returns each column as the new tables store it, with the number of rows before and
    after.  The tables lie in a database of their own, which this job makes.
    """
    location = new_run_dir(spark, "reset-tables")
    database = "source_" + location.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")
    for contract in (CUSTOMERS, ACCOUNTS, TRANSACTIONS):
        read_table(spark, data_dir, contract.name).write.saveAsTable(f"`{database}`.`{contract.name}`")
    return reset_database(spark, database)


def reset_database(spark: SparkSession, database: str) -> DataFrame:
    """Recreate a database's source tables, and report their stored columns."""
    names = [contract.name for contract in (CUSTOMERS, ACCOUNTS, TRANSACTIONS)]

    def rows() -> dict[str, int]:
        return {name: spark.table(f"`{database}`.`{name}`").count() for name in names}

    before = rows()
    recreate_tables(spark, database)
    after = rows()
    report = [
        (name, position, field.name, field.dataType.simpleString(), before[name], after[name])
        for name in names
        for position, field in enumerate(spark.table(f"`{database}`.`{name}`").schema, 1)
    ]
    return spark.createDataFrame(
        report,
        "table_name string, position int, column_name string, data_type string, rows_before bigint, rows_after bigint",
    )


# DuckDB SQL stating the same result over the input tables registered as views.
COMPACT_BRONZE_SQL = fact_reports.CHANGES_SQL + r"""
, each AS (
  SELECT transaction_id, op, lsn, min(inserted_at) AS inserted_at,
         coalesce(any_value(source_at) > TIMESTAMP '2026-01-15 00:00:00', true) AS later
  FROM typed WHERE transaction_id IS NOT NULL GROUP BY transaction_id, op, lsn
), placed AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id, later ORDER BY lsn DESC, array_position(['d', 'u', 'c', 'r'], op)) AS place
  FROM each
)
SELECT transaction_id, op, lsn, inserted_at FROM placed WHERE later OR place = 1
"""

ARCHIVE_LANDED_FILES_SQL = r"""
SELECT file_path, CAST(max(file_modified_at) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS lines
FROM landing_lines WHERE file_path IN (SELECT file_path FROM load_history) GROUP BY file_path
"""
