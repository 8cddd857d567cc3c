"""Removing the transactions of deleted customers from the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.operators.changes import CHANGE_OPS, latest_state, lsn_of, op_of, record_key
from ledgerstream.operators.delivery import bronze_changes, line_changes
from ledgerstream.operators.fact import bronze_documents
from ledgerstream.session import stored


def transactions_to_erase(
    deleted_customers: DataFrame, account_changes: DataFrame, bronze: DataFrame, lines: DataFrame
) -> DataFrame:
    """The transactions of accounts that belonged to deleted customers, with their copies.

    An account belongs to the customer, and a transaction to the account, that its latest
    change other than a delete names.  Returns transaction_id and how many bronze rows
    (``bronze_removed``) and landed lines (``landed_removed``) are changes of it.
    """
    customers = deleted_customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    owned = latest_state(
        account_changes.filter((F.col("op") != "d") & F.col("account_id").isNotNull()), ["account_id"], ["customer_id"]
    )
    accounts = stored(owned.join(customers, "customer_id", "left_semi").select("account_id"), "erased-accounts")
    places = ["transaction_id", "op", "lsn", "account_id"]
    held = bronze_changes(bronze, image=True).select(*places, F.lit(1).alias("in_bronze"), F.lit(0).alias("landed"))
    held = held.unionByName(
        line_changes(lines, image=True).select(*places, F.lit(0).alias("in_bronze"), F.lit(1).alias("landed"))
    )
    # Only changes other than deletes say whose a transaction is, but all of them are removed.
    order = F.struct("lsn", F.col("op") != "r", "op", "account_id")
    transactions = held.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.max(F.when(F.col("op") != "d", order)).alias("_latest"),
        F.sum("in_bronze").alias("bronze_removed"),
        F.sum("landed").alias("landed_removed"),
    )
    found = stored(transactions.withColumn("account_id", F.col("_latest.account_id")).drop("_latest"), "transactions")
    return found.join(accounts, "account_id", "left_semi").select("transaction_id", "bronze_removed", "landed_removed")


def without_transactions(rows: DataFrame, erased: DataFrame, raw_col: str) -> DataFrame:
    """The rows whose raw document isn't a change of an erased transaction, as they were."""
    keyed = bronze_documents(rows, raw_col, "_parsed")
    doc = F.col("_parsed")
    is_change = op_of(doc).isin(*CHANGE_OPS) & lsn_of(doc).isNotNull()
    transaction = F.when(is_change, record_key(doc, op_of(doc), "transaction_id"))
    # Rows without a transaction would all meet in one task; a hash that is no id spreads them.
    spread = F.concat(F.lit("no id "), F.xxhash64(F.col(raw_col).cast("string")).cast("string"))
    keyed = keyed.withColumn("_id", F.coalesce(transaction, spread))
    return keyed.join(erased.select(F.col("transaction_id").alias("_id")), "_id", "left_anti").select(*rows.columns)
