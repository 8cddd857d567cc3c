"""Jobs over the change feed and the raw bronze table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.contracts import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerstream.functions.timefmt import ntz_as_utc
from ledgerstream.operators import feed as feed_ops
from ledgerstream.operators import replicate as rep
from ledgerstream.operators.changes import OK, classify_messages, decode_changes
from ledgerstream.operators.enrich import enriched_fact as _enriched_fact
from ledgerstream.operators.enrich import load_lag
from ledgerstream.operators.enrich import orphan_fact_transactions as _orphans
from ledgerstream.operators.fact import bronze_documents, build_fact, fact_state, transaction_changes
from ledgerstream.operators.upsert import live_rows, merge_changes
from ledgerstream.plans import fact_reports
from ledgerstream.session import new_run_dir
from ledgerstream.sources.tables import read_table

MESSAGE_COLUMNS = ["topic", "partition", "offset", "status", "op", "lsn", "record_key"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_feed")


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_rows")


def parse_feed_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every message once, quarantine the unusable ones with their raw bytes,
    and return one row per message identity."""
    out = out_dir or new_run_dir(spark, "feed-messages")
    classified = classify_messages(_feed(spark, data_dir))
    bad = F.col("status") != OK
    slim = classified.select(
        *MESSAGE_COLUMNS,
        F.when(bad, F.col("timestamp")).alias("timestamp"),
        F.when(bad, F.col("key")).alias("key"),
        F.when(bad, F.col("value")).alias("value"),
    ).distinct()
    slim.write.mode("overwrite").parquet(f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    messages.filter(bad).write.mode("overwrite").parquet(f"{out}/quarantine")
    return messages.select(*MESSAGE_COLUMNS)


def current_change_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row key of each topic: the winning change, whether it is live, and how many changes."""
    return feed_ops.current_change_index(_feed(spark, data_dir))


def decode_feed_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base64 money of account and transaction changes decoded to decimals."""
    return feed_ops.decode_feed_decimals(_feed(spark, data_dir))


def dedupe_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct change with its number of copies and first arrival."""
    return feed_ops.dedupe_change_events(_feed(spark, data_dir))


def change_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct changes per topic and kind (op or failure status)."""
    return feed_ops.change_event_counts(_feed(spark, data_dir))


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys whose changes reached a partition out of log order."""
    return feed_ops.out_of_order_changes(_feed(spark, data_dir))


def feed_offsets_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: offset range, messages, gaps and repeated rows."""
    return feed_ops.feed_offsets_summary(_feed(spark, data_dir))


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC hour of arrival: approximate capture-delay quantiles and the maximum."""
    return feed_ops.feed_latency_quantiles(_feed(spark, data_dir))


def _replicate(spark: SparkSession, data_dir: str, contract, replica_path: str | None) -> DataFrame:
    path = replica_path or f"{new_run_dir(spark, 'replica')}/{contract.name}"
    return live_rows(merge_changes(rep.table_changes(_feed(spark, data_dir), contract), path, contract), contract)


def replicate_accounts(spark: SparkSession, data_dir: str, replica_path: str | None = None) -> DataFrame:
    """Upsert the accounts changes of the feed into a replica table; return live rows."""
    return _replicate(spark, data_dir, ACCOUNTS, replica_path)


def replicate_customers(spark: SparkSession, data_dir: str, replica_path: str | None = None) -> DataFrame:
    """Upsert the customers changes of the feed into a replica table; return live rows."""
    return _replicate(spark, data_dir, CUSTOMERS, replica_path)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's versions with the interval in which each was current."""
    return rep.customer_history(_feed(spark, data_dir))


def account_balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance and status per distinct account change, with the previous balance."""
    return rep.account_balance_changes(_feed(spark, data_dir))


def orphan_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose account is unknown or deleted in the accounts replica."""
    fact = build_fact(_bronze(spark, data_dir))
    accounts_state = rep.replica_state(rep.table_changes(_feed(spark, data_dir), ACCOUNTS), ACCOUNTS)
    return _orphans(fact, accounts_state)


def enriched_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with their live account's type and currency and the customer's country."""
    feed = _feed(spark, data_dir)
    return _enriched_fact(
        build_fact(_bronze(spark, data_dir)),
        rep.replica(feed, ACCOUNTS),
        rep.replica(feed, CUSTOMERS),
    )


def fact_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose latest change in the feed is not what bronze holds as latest."""
    feed_state = rep.replica_state(rep.table_changes(_feed(spark, data_dir), TRANSACTIONS), TRANSACTIONS)
    bronze_state = fact_state(transaction_changes(_bronze(spark, data_dir)))
    return load_lag(feed_state, bronze_state)


def unwrap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed transaction change row per bronze row that is a change."""
    return decode_changes(bronze_documents(_bronze(spark, data_dir)), "doc", TRANSACTIONS)


def bronze_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes (transaction_id, op, lsn) that bronze holds more than once."""
    changes = decode_changes(
        bronze_documents(_bronze(spark, data_dir)), "doc", TRANSACTIONS, keep=["inserted_at"], image=False
    )
    held = changes.groupBy("transaction_id", "op", "lsn").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
    )
    return held.filter(F.col("copies") > 1)


def ingest_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of loading: rows and p50/p95/p99 of load time minus commit time."""
    changes = decode_changes(
        bronze_documents(_bronze(spark, data_dir)), "doc", TRANSACTIONS, keep=["inserted_at"], image=False
    )
    delay = (F.unix_micros(ntz_as_utc("inserted_at")) - F.unix_micros("source_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx("_delay", [0.5, 0.95, 0.99], accuracy)
    out = (
        changes.withColumn("_delay", delay)
        .groupBy(F.to_date("inserted_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    )
    return out.select(
        "day",
        "rows",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p95_seconds"),
        F.col("_q")[2].alias("p99_seconds"),
    )


# DuckDB SQL stating the same result over the input tables registered as views.
FEED_OFFSETS_SUMMARY_SQL = r"""
WITH o AS (
  SELECT topic, "partition", "offset", COUNT(*) AS n, MAX("timestamp") AS ts
  FROM change_feed GROUP BY ALL
)
SELECT topic, "partition", COUNT(*) AS messages, MIN("offset") AS min_offset,
       MAX("offset") AS max_offset, MAX("offset") - MIN("offset") + 1 - COUNT(*) AS gaps,
       SUM(n - 1) AS repeated_rows, MAX(ts) AT TIME ZONE 'UTC' AS latest_timestamp
FROM o GROUP BY ALL
"""

UNWRAP_CHANGES_SQL = fact_reports.CHANGES_SQL + r"""
SELECT transaction_id, op, lsn, source_at, account_id, transaction_type, amount,
       transaction_at AS transaction_date, description, merchant_name
FROM typed
"""

BRONZE_DUPLICATE_DOCUMENTS_SQL = fact_reports.CHANGES_SQL + r"""
SELECT transaction_id, op, lsn, COUNT(*) AS copies,
       MIN(inserted_at) AS first_inserted_at, MAX(inserted_at) AS last_inserted_at
FROM typed GROUP BY transaction_id, op, lsn HAVING COUNT(*) > 1
"""

# MESSAGES_SQL classifies each message identity of change_feed as the CTE ``k``
# (status, op, lsn, record_key, text) for the statements below.
MESSAGES_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM change_feed
), t AS (
  SELECT *, try(decode(value)) AS text FROM m
), s AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN text IS NULL THEN 'bad_utf8'
         WHEN NOT json_valid(text) THEN 'bad_json'
         WHEN json_extract_string(text, '$.payload.op') IN ('r', 'c', 'u', 'd')
              AND json_type(text, '$.payload.source.lsn') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract(text, '$.payload.source.lsn') AS BIGINT) IS NOT NULL
         THEN 'ok'
         ELSE 'no_change' END AS status
  FROM t
), k AS (
  SELECT topic, "partition", "offset", "timestamp", text, status,
    CASE WHEN status = 'ok' THEN json_extract_string(text, '$.payload.op') END AS op,
    CASE WHEN status = 'ok' THEN CAST(json_extract(text, '$.payload.source.lsn') AS BIGINT) END AS lsn,
    CASE WHEN status = 'ok' THEN json_extract_string(
      text,
      '$.payload.' || CASE WHEN json_extract_string(text, '$.payload.op') = 'd' THEN 'before' ELSE 'after' END
      || '.' || CASE string_split(topic, '.')[-1]
                  WHEN 'customers' THEN 'customer_id'
                  WHEN 'accounts' THEN 'account_id'
                  WHEN 'acc_transactions' THEN 'transaction_id' END
    ) END AS record_key
  FROM s
)
"""

PARSE_FEED_MESSAGES_SQL = MESSAGES_SQL + r"""
SELECT topic, "partition", "offset", status, op, lsn, record_key FROM k
"""

CURRENT_CHANGE_INDEX_SQL = MESSAGES_SQL + r"""
, ch AS (SELECT DISTINCT topic, record_key, op, lsn FROM k WHERE status = 'ok'),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY topic, record_key ORDER BY lsn DESC, (op <> 'r') DESC, op DESC) AS rn,
    COUNT(*) OVER (PARTITION BY topic, record_key) AS changes
  FROM ch
)
SELECT topic, record_key, op, lsn, op <> 'd' AS live, changes FROM r WHERE rn = 1
"""

CHANGE_EVENT_COUNTS_SQL = MESSAGES_SQL + r"""
, kinds AS (
  SELECT topic, CASE WHEN status = 'ok' THEN op ELSE status END AS kind, record_key, op, lsn FROM k
)
SELECT topic, kind, COUNT(*) AS messages,
       CASE WHEN kind IN ('r', 'c', 'u', 'd')
            THEN COUNT(DISTINCT {'k': record_key, 'o': op, 'l': lsn}) ELSE COUNT(*) END AS distinct_changes
FROM kinds GROUP BY topic, kind
"""

DEDUPE_CHANGE_EVENTS_SQL = MESSAGES_SQL + r"""
SELECT topic, record_key, op, lsn, COUNT(*) AS copies,
       MIN("timestamp") AT TIME ZONE 'UTC' AS first_seen, MIN(text) AS value_json
FROM k WHERE status = 'ok' GROUP BY topic, record_key, op, lsn
"""

DECODE_FEED_DECIMALS_SQL = MESSAGES_SQL + r"""
, e AS (
  SELECT topic, "partition", "offset", record_key,
    json_extract_string(text, CASE WHEN topic = 'banking_dev.public.accounts'
                                   THEN '$.payload.after.balance' ELSE '$.payload.after.amount' END) AS encoded
  FROM k
  WHERE status = 'ok'
    AND topic IN ('banking_dev.public.accounts', 'banking_dev.public.acc_transactions')
    AND json_type(text, '$.payload.after') IS NOT NULL AND json_type(text, '$.payload.after') <> 'NULL'
), b AS (
  SELECT *, CASE WHEN regexp_full_match(encoded, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                      AND length(encoded) > 0 THEN from_base64(encoded) END AS raw
  FROM e
)
SELECT topic, "partition", "offset", record_key, encoded,
  CASE WHEN octet_length(raw) BETWEEN 1 AND 8 THEN
    TRY_CAST(
      CAST(
        CAST(('0x' || hex(raw))::UBIGINT AS HUGEINT)
        - CASE WHEN substr(hex(raw), 1, 1) >= '8' THEN CAST(1 AS HUGEINT) << (8 * octet_length(raw)) ELSE 0 END
      AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(3, 2))
    AS DECIMAL(15, 2)) END AS value
FROM b
"""


def _money_sql(text: str) -> str:
    """DuckDB: base64 two's-complement cents text -> DECIMAL(15,2), NULL if undecodable."""
    raw = (
        f"(CASE WHEN regexp_full_match({text}, "
        "'(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') "
        f"AND length({text}) > 0 THEN from_base64({text}) END)"
    )
    return (
        f"(CASE WHEN octet_length({raw}) BETWEEN 1 AND 8 THEN TRY_CAST(CAST("
        f"CAST(('0x' || hex({raw}))::UBIGINT AS HUGEINT) - CASE WHEN substr(hex({raw}), 1, 1) >= '8' "
        f"THEN CAST(1 AS HUGEINT) << (8 * octet_length({raw})) ELSE 0 END AS DECIMAL(20, 0)) "
        "* CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(15, 2)) END)"
    )


def _image_sql(contract) -> list[str]:
    """DuckDB select items typing the after image of ``contract``'s changes in ``k``."""
    from ledgerstream.contracts import INSTANT, MONEY

    items = []
    for c in contract.columns:
        if c.name == contract.key:
            continue
        text = f"json_extract_string(text, '$.payload.after.{c.name}')"
        if c.kind == MONEY:
            value = _money_sql(text)
        elif c.kind == INSTANT:
            value = f"TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"
        else:
            value = text
        items.append(f"CASE WHEN op <> 'd' THEN {value} END AS {c.name}")
    return items


def table_changes_sql(contract) -> str:
    """MESSAGES_SQL plus the CTE ``tc``: typed change rows of one table with a key."""
    image = ",\n    ".join(_image_sql(contract))
    return MESSAGES_SQL + f"""
, tc AS (
  SELECT record_key AS {contract.key}, op, lsn,
    make_timestamp(CASE WHEN json_type(text, '$.payload.source.ts_ms') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract(text, '$.payload.source.ts_ms') AS BIGINT) END * 1000) AS source_at,
    "partition", "offset",
    {image}
  FROM k WHERE status = 'ok' AND topic = '{contract.topic}' AND record_key IS NOT NULL
)
"""


def _replica_sql(contract) -> str:
    payload = [c for c in contract.column_names if c != contract.key]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in payload)
    return table_changes_sql(contract) + f"""
, ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {contract.key} ORDER BY lsn DESC, (op <> 'r') DESC, op DESC, {order}) AS rn
  FROM tc
)
SELECT {", ".join(contract.column_names)} FROM ranked WHERE rn = 1 AND op <> 'd'
"""


REPLICATE_ACCOUNTS_SQL = _replica_sql(ACCOUNTS)

REPLICATE_CUSTOMERS_SQL = _replica_sql(CUSTOMERS)

CUSTOMER_HISTORY_SQL = table_changes_sql(CUSTOMERS) + r"""
, d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, lsn ORDER BY array_position(['d', 'u', 'c', 'r'], op), "partition", "offset") AS rn FROM tc
  ) WHERE rn = 1
), v AS (
  SELECT *, FIRST_VALUE(source_at) OVER (
    PARTITION BY customer_id ORDER BY lsn RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM d
)
SELECT customer_id, lsn, source_at AS valid_from, valid_to, email, first_name, last_name, city, country,
       valid_to IS NULL AS current
FROM v WHERE op <> 'd'
"""

ACCOUNT_BALANCE_CHANGES_SQL = table_changes_sql(ACCOUNTS) + r"""
, d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, op, lsn ORDER BY "partition", "offset") AS rn
    FROM tc WHERE op IN ('r', 'c', 'u')
  ) WHERE rn = 1
)
SELECT account_id, lsn, source_at AS changed_at, op, balance, status,
       LAST_VALUE(balance) OVER (
         PARTITION BY account_id ORDER BY lsn RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_balance
FROM d
"""

OUT_OF_ORDER_CHANGES_SQL = MESSAGES_SQL + r"""
, o AS (SELECT topic, record_key, "partition", "offset", op, lsn FROM k WHERE status = 'ok' AND record_key IS NOT NULL),
f AS (
  SELECT *, MAX(lsn) OVER (
    PARTITION BY topic, record_key, "partition" ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM o
), bad AS (SELECT DISTINCT topic, record_key FROM f WHERE earlier_max > lsn),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY topic, record_key ORDER BY "partition" DESC, "offset" DESC) AS last_rn,
    row_number() OVER (PARTITION BY topic, record_key ORDER BY lsn DESC, (op <> 'r') DESC, op DESC) AS win_rn,
    COUNT(*) OVER (PARTITION BY topic, record_key) AS messages
  FROM o
)
SELECT topic, record_key, MAX(messages) AS messages,
       MAX(CASE WHEN last_rn = 1 THEN op END) AS last_arrival_op,
       MAX(CASE WHEN win_rn = 1 THEN op END) AS winning_op
FROM r SEMI JOIN bad USING (topic, record_key)
GROUP BY topic, record_key
"""


def then(sql: str) -> str:
    """Continue a WITH list: the CTEs of ``sql`` without its leading WITH."""
    head, rest = sql.split("WITH", 1)
    assert not head.strip()
    return ",\n" + rest


_WINNERS_SQL = r"""
, w AS (
  SELECT topic, record_key, op, lsn FROM (
    SELECT *, row_number() OVER (
      PARTITION BY topic, record_key ORDER BY lsn DESC, (op <> 'r') DESC, op DESC) AS wn
    FROM k WHERE status = 'ok' AND record_key IS NOT NULL
  ) WHERE wn = 1
)
"""

ORPHAN_FACT_TRANSACTIONS_SQL = fact_reports.FACT_SQL + then(MESSAGES_SQL) + _WINNERS_SQL + r"""
SELECT f.transaction_id, f.account_id, f.amount,
       CASE WHEN w.op = 'd' THEN 'deleted' ELSE 'unknown' END AS reason
FROM fact f LEFT JOIN w ON w.topic = 'banking_dev.public.accounts' AND w.record_key = f.account_id
WHERE f.account_id IS NOT NULL AND (w.op IS NULL OR w.op = 'd')
"""

FACT_LOAD_LAG_SQL = fact_reports.CHANGES_SQL + then(MESSAGES_SQL) + _WINNERS_SQL + r"""
, b AS (
  SELECT transaction_id, op, lsn FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id ORDER BY lsn DESC, (op <> 'r') DESC, op DESC) AS bn
    FROM typed WHERE transaction_id IS NOT NULL
  ) WHERE bn = 1
), fw AS (
  SELECT record_key AS transaction_id, op, lsn FROM w WHERE topic = 'banking_dev.public.acc_transactions'
)
SELECT COALESCE(fw.transaction_id, b.transaction_id) AS transaction_id,
       fw.lsn AS feed_lsn, fw.op AS feed_op, b.lsn AS bronze_lsn, b.op AS bronze_op,
       CASE WHEN b.lsn IS NULL THEN 'not_loaded'
            WHEN fw.lsn IS NULL THEN 'not_in_feed'
            WHEN b.lsn < fw.lsn THEN 'behind'
            ELSE 'differs' END AS state
FROM fw FULL OUTER JOIN b ON fw.transaction_id = b.transaction_id
WHERE fw.lsn IS DISTINCT FROM b.lsn OR fw.op IS DISTINCT FROM b.op
"""


def _live_sql(contract, name: str) -> str:
    """A CTE ``name`` of the live rows of a replicated table (from ``k``)."""
    image = ",\n      ".join(_image_sql(contract))
    payload = [c for c in contract.column_names if c != contract.key]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in payload)
    return f"""
, {name}_c AS (
  SELECT record_key AS {contract.key}, op, lsn,
      {image}
  FROM k WHERE status = 'ok' AND topic = '{contract.topic}' AND record_key IS NOT NULL
), {name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {contract.key} ORDER BY lsn DESC, (op <> 'r') DESC, op DESC, {order}) AS rn
    FROM {name}_c
  ) WHERE rn = 1 AND op <> 'd'
)
"""


ENRICHED_FACT_SQL = (
    fact_reports.FACT_SQL
    + then(MESSAGES_SQL)
    + _live_sql(ACCOUNTS, "acc")
    + _live_sql(CUSTOMERS, "cust")
    + r"""
SELECT f.transaction_id, f.amount, f.transaction_at, acc.account_type, acc.currency, acc.customer_id,
       cust.country
FROM fact f
LEFT JOIN acc ON acc.account_id = f.account_id
LEFT JOIN cust ON cust.customer_id = acc.customer_id
"""
)
