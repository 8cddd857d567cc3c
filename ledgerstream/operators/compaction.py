"""Shrinking what grows for ever: repeated and superseded raw changes, and tiny landed files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.contracts import TRANSACTIONS
from ledgerstream.functions.timefmt import instant_literal, utc_day
from ledgerstream.operators.changes import CHANGE_OPS, decode_changes, lsn_of, op_of, record_key
from ledgerstream.operators.fact import bronze_documents


def compacted_changes(bronze: DataFrame, instant: datetime) -> DataFrame:
    """The changes that the fact needs at ``instant`` and at any time after it, once each.

    All changes committed later stay, and of each transaction's earlier ones the last; a
    delete stays too, so that an older change loaded later can't bring its transaction
    back.  Of copies one stays, with the first time that any of them was loaded.  Returns
    transaction_id, op, lsn, inserted_at and the whole bronze row as ``_row``.
    """
    docs = bronze_documents(bronze.select(F.struct("*").alias("_row"), "raw_json", "inserted_at"), doc_col="_parsed")
    changes = decode_changes(docs, "_parsed", TRANSACTIONS, ["_row", "inserted_at"], image=False)
    each = changes.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id", "op", "lsn").agg(
        F.min("inserted_at").alias("inserted_at"), F.any_value(F.struct("_row", "source_at")).alias("_one")
    )
    later = F.coalesce(F.col("_one.source_at") > instant_literal(instant), F.lit(True))
    rank = F.array_position(F.array(*[F.lit(op) for op in CHANGE_OPS]), F.col("op"))
    # A transaction has few changes, so its window is small.
    last_first = Window.partitionBy("transaction_id", "_later").orderBy(F.desc("lsn"), F.desc(rank))
    placed = each.withColumn("_later", later).withColumn("_place", F.row_number().over(last_first))
    return placed.filter(F.col("_later") | (F.col("_place") == 1)).select(
        "transaction_id", "op", "lsn", "inserted_at", F.col("_one._row").alias("_row")
    )


def rows_without_transaction(bronze: DataFrame) -> DataFrame:
    """Bronze rows that are no change, or a change of no transaction, as they are."""
    docs = bronze_documents(bronze, doc_col="_parsed")
    doc = F.col("_parsed")
    is_change = op_of(doc).isin(*CHANGE_OPS) & lsn_of(doc).isNotNull()
    transaction = F.when(is_change, record_key(doc, op_of(doc), TRANSACTIONS.key))
    return docs.filter(transaction.isNull()).select(*bronze.columns)


def loaded_files(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Landed files that the load history lists: file_path, day of last change, and lines."""
    known = history.select("file_path").distinct()
    return lines.join(known, "file_path", "left_semi").groupBy("file_path").agg(
        utc_day(F.max("file_modified_at")).alias("day"), F.count("*").alias("lines")
    )
