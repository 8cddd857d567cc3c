"""Jobs over the incoming source-table rows and stored table versions of a data folder.

Validation jobs store valid rows and quarantine invalid ones with their violations;
key assignment materialises its random keys once so that returned keys are stored keys.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.contracts import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerstream.functions.money import money_mean, money_sum
from ledgerstream.operators import capture, integrity
from ledgerstream.operators.feed import current_change_index
from ledgerstream.plans import feed_jobs
from ledgerstream.session import new_run_dir, stored
from ledgerstream.sources import fs
from ledgerstream.sources.tables import read_table


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_validated(spark: SparkSession, tagged: DataFrame, contract, out_dir: str) -> DataFrame:
    """Write valid rows to the table and invalid rows to quarantine; return all rows."""
    tagged = materialise(spark, tagged, f"{out_dir}/validated")
    money = {c.name: f"{c.name}_value" for c in contract.columns if c.name + "_value" in tagged.columns}
    columns = [F.col(money[c]).alias(c) if c in money else F.col(c) for c in contract.column_names]
    tagged.filter("valid").select(*columns).write.mode("append").parquet(f"{out_dir}/tables/{contract.name}")
    tagged.filter(~F.col("valid")).write.mode("append").parquet(f"{out_dir}/quarantine/{contract.name}")
    return tagged


def _validated(spark: SparkSession, data_dir: str, contract, out_dir: str | None = None) -> DataFrame:
    rows = read_table(spark, data_dir, contract.name)
    parent = None
    if contract.parent is not None:
        fk, parent_table = contract.parent
        parent_key = {"customers": "customer_id", "accounts": "account_id"}[parent_table]
        parent = read_table(spark, data_dir, parent_table).select(parent_key)
    out = out_dir or new_run_dir(spark, f"validate-{contract.name}")
    tagged = unlike_stored(spark, integrity.validate(rows, contract, parent), contract, f"{out}/tables/{contract.name}")
    return store_validated(spark, tagged, contract, out)


def validate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incoming customer rows tagged with the rules they break; valid rows stored, others quarantined.

    With ``out_dir``, rows must also be unique among those that earlier calls stored there.
    """
    return _validated(spark, data_dir, CUSTOMERS, out_dir)


def validate_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incoming account rows tagged with the rules they break; valid rows stored, others quarantined.

    With ``out_dir``, rows must also be unique among those that earlier calls stored there.
    """
    return _validated(spark, data_dir, ACCOUNTS, out_dir)


def validate_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incoming transaction rows tagged with the rules they break; valid rows stored, others quarantined.

    With ``out_dir``, rows must also be unique among those that earlier calls stored there.
    """
    return _validated(spark, data_dir, TRANSACTIONS, out_dir)


def base_table_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over the valid source transactions."""
    tagged = integrity.validate(
        read_table(spark, data_dir, TRANSACTIONS.name),
        TRANSACTIONS,
        read_table(spark, data_dir, ACCOUNTS.name).select("account_id"),
    )
    valid = tagged.filter("valid")
    return valid.agg(
        money_sum("amount_value").alias("total_volume"),
        F.count(F.lit(1)).alias("transaction_count"),
        money_mean("amount_value").alias("average_amount"),
        F.count_if(F.col("amount_value") > F.lit(500)).alias("over_500"),
    )


def apply_account_defaults(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Fill omitted account columns with defaults; keys materialised once."""
    inserts = read_table(spark, data_dir, ACCOUNTS.name).select(
        "account_id", "customer_id", "account_number", "account_type"
    )
    filled = integrity.apply_account_defaults(inserts, now or _now(), flag="_assigned")
    keyed = materialise(spark, filled, f"{new_run_dir(spark, 'account-defaults')}/rows")
    if integrity.colliding_keys(keyed, "account_id", "_assigned").limit(1).count():
        raise RuntimeError("random key collision; rerun the assignment")
    return keyed.drop("_assigned")


def assign_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """New UUIDs for customer rows without a key, materialised once and checked unique."""
    rows = read_table(spark, data_dir, CUSTOMERS.name)
    out = new_run_dir(spark, "assign-keys")
    keyed = materialise(spark, integrity.assign_keys(rows, "customer_id"), f"{out}/rows")
    clashes = integrity.colliding_keys(keyed, "customer_id", "assigned")
    if clashes.limit(1).count():
        raise RuntimeError("random key collision; rerun the assignment")
    return keyed


def append_returning_keys(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Key, validate and append new customers; return (customer_id, email) as stored."""
    out = table_dir or new_run_dir(spark, "append-customers")
    rows = read_table(spark, data_dir, CUSTOMERS.name)
    keyed = materialise(
        spark, integrity.assign_keys(rows, "customer_id", flag=None), f"{out}/keyed"
    )
    table_path = f"{out}/tables/customers"
    tagged = unlike_stored(spark, integrity.validate(keyed, CUSTOMERS), CUSTOMERS, table_path)
    tagged = materialise(spark, tagged, f"{out}/validated")
    tagged.filter(~F.col("valid")).write.mode("append").parquet(f"{out}/quarantine/customers")
    appended = tagged.filter("valid").select(*CUSTOMERS.column_names)
    appended.write.mode("append").parquet(table_path)
    return appended.select("customer_id", "email")


def unlike_stored(spark: SparkSession, tagged: DataFrame, contract, table_path: str) -> DataFrame:
    """Flag new rows that repeat a unique value of the rows already in the table."""
    if not fs.exists(spark, table_path):
        return tagged
    existing = spark.read.parquet(table_path)
    out = tagged
    for col in (c.name for c in contract.columns if c.unique):
        hit = existing.select(col).filter(F.col(col).isNotNull()).distinct().withColumn(f"_in_{col}", F.lit(True))
        out = out.join(stored(hit, "stored-values"), col, "left")
        out = out.withColumn(
            "violations",
            F.array_sort(
                F.array_distinct(
                    F.array_compact(
                        F.concat(
                            F.col("violations"),
                            F.array(F.when(F.col(f"_in_{col}"), F.lit(f"unique:{col}"))),
                        )
                    )
                )
            ),
        ).drop(f"_in_{col}")
    return out.withColumn("valid", F.size("violations") == 0).select(*tagged.columns)


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct amount text as a half-up cents decimal, and whether it can be stored."""
    return integrity.normalize_money(read_table(spark, data_dir, TRANSACTIONS.name), "amount")


def flatten_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer addresses on one line: each newline becomes one space."""
    return integrity.flatten_addresses(read_table(spark, data_dir, CUSTOMERS.name))


def deleted_customers(feed: DataFrame) -> DataFrame:
    """The customers whose latest change in the feed is a delete."""
    latest = current_change_index(feed.filter(F.col("topic") == CUSTOMERS.topic))
    return latest.filter(F.col("op") == "d").select(F.col("record_key").alias("customer_id"))


def cascade_customer_deletes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove deleted customers (per the feed), their accounts and those accounts'
    transactions; rewrite the three tables and list the removed rows."""
    out = out_dir or new_run_dir(spark, "cascade")
    deleted = deleted_customers(read_table(spark, data_dir, "change_feed"))
    deleted = materialise(spark, deleted, f"{out}/deleted_customers")
    customers = read_table(spark, data_dir, CUSTOMERS.name)
    accounts = read_table(spark, data_dir, ACCOUNTS.name)
    transactions = read_table(spark, data_dir, TRANSACTIONS.name)
    gone_c, gone_a, gone_t = integrity.cascade_removals(deleted, customers, accounts, transactions)
    removed = (
        gone_c.select(F.lit("customers").alias("table_name"), F.col("customer_id").alias("row_key"))
        .unionByName(gone_a.select(F.lit("accounts").alias("table_name"), F.col("account_id").alias("row_key")))
        .unionByName(
            gone_t.select(F.lit("acc_transactions").alias("table_name"), F.col("transaction_id").alias("row_key"))
        )
    )
    removed = materialise(spark, removed, f"{out}/removed")
    gone_account_ids = gone_a.select("account_id").filter(F.col("account_id").isNotNull())
    integrity.without(customers, deleted, "customer_id").write.mode("overwrite").parquet(
        f"{out}/tables/customers"
    )
    integrity.without(accounts, deleted, "customer_id").write.mode("overwrite").parquet(
        f"{out}/tables/accounts"
    )
    integrity.without(transactions, gone_account_ids, "account_id").write.mode("overwrite").parquet(
        f"{out}/tables/acc_transactions"
    )
    return removed


def snapshot_accounts(spark: SparkSession, data_dir: str, snapshot_at=None, lsn: int = 0) -> DataFrame:
    """Every account of a stored version as a snapshot event (default: the earliest version)."""
    return capture.snapshot_accounts(read_table(spark, data_dir, "account_snapshots"), snapshot_at, lsn)


def capture_account_changes(spark: SparkSession, data_dir: str, lsn: int = 1) -> DataFrame:
    """Insert, update and delete events turning the earliest stored accounts version into the latest."""
    return capture.capture_account_changes(read_table(spark, data_dir, "account_snapshots"), lsn)


def publish_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot events of the valid rows of all three source tables, one topic each."""
    feeds = []
    for contract in (CUSTOMERS, ACCOUNTS, TRANSACTIONS):
        rows = read_table(spark, data_dir, contract.name)
        parent = None
        if contract.parent is not None:
            parent_table = contract.parent[1]
            parent_key = {"customers": "customer_id", "accounts": "account_id"}[parent_table]
            parent = read_table(spark, data_dir, parent_table).select(parent_key)
        valid = integrity.validate(rows, contract, parent).filter("valid")
        feeds.append(capture.publish_snapshot(valid, contract))
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


# DuckDB SQL stating the same result over the input tables registered as views.
FLATTEN_ADDRESSES_SQL = r"""
SELECT customer_id, replace(address, chr(10), ' ') AS address FROM customers
"""

NORMALIZE_MONEY_SQL = r"""
WITH d AS (SELECT DISTINCT amount FROM acc_transactions), v AS (
  SELECT amount,
    CASE WHEN regexp_full_match(amount, '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(regexp_extract(amount, '([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1)
                       AS DECIMAL(15, 2)) END AS value
  FROM d
)
SELECT amount, value, value IS NOT NULL AS ok FROM v
"""

CASCADE_CUSTOMER_DELETES_SQL = feed_jobs.MESSAGES_SQL + r"""
, deleted AS (
  SELECT record_key AS customer_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY record_key ORDER BY lsn DESC, (op <> 'r') DESC, op DESC) AS wn
    FROM k WHERE status = 'ok' AND topic = 'banking_dev.public.customers' AND record_key IS NOT NULL
  ) WHERE wn = 1 AND op = 'd'
), gone_accounts AS (
  SELECT * FROM accounts WHERE customer_id IN (SELECT customer_id FROM deleted)
)
SELECT 'customers' AS table_name, customer_id AS row_key
FROM customers WHERE customer_id IN (SELECT customer_id FROM deleted)
UNION ALL
SELECT 'accounts', account_id FROM gone_accounts
UNION ALL
SELECT 'acc_transactions', transaction_id FROM acc_transactions
WHERE account_id IN (SELECT account_id FROM gone_accounts WHERE account_id IS NOT NULL)
"""


# Number text and key layout as DuckDB regular expressions (the rules of validate()).
_NUMBER_RE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_UUID_RE = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def _validate_sql(contract, parent_table: str | None = None, parent_key: str | None = None) -> str:
    """DuckDB SQL tagging the rows of ``contract``'s table with the rules they break."""
    from ledgerstream.contracts import INSTANT, MONEY

    values, outputs, rules, windows = [], [], [], []
    for c in contract.columns:
        n = c.name
        outputs.append(f"{n} AT TIME ZONE 'UTC' AS {n}" if c.kind == INSTANT else n)
        if c.kind == MONEY:
            values.append(
                f"CASE WHEN regexp_full_match({n}, '\\s*{_NUMBER_RE}\\s*') "
                f"THEN TRY_CAST(regexp_extract({n}, '({_NUMBER_RE})', 1) AS DECIMAL(15, 2)) END AS {n}_value"
            )
            outputs.append(f"{n}_value")
            rules.append(f"CASE WHEN {n} IS NOT NULL AND {n}_value IS NULL THEN 'type:{n}' END")
        if c.required:
            rules.append(f"CASE WHEN {n} IS NULL THEN 'required:{n}' END")
        if c.uuid:
            rules.append(f"CASE WHEN {n} IS NOT NULL AND NOT regexp_full_match({n}, '{_UUID_RE}') THEN 'type:{n}' END")
        if c.max_length is not None:
            rules.append(f"CASE WHEN length({n}) > {c.max_length} THEN 'type:{n}' END")
        if c.allowed is not None:
            allowed = ", ".join(f"'{a}'" for a in c.allowed)
            rules.append(f"CASE WHEN {n} IS NOT NULL AND {n} NOT IN ({allowed}) THEN 'domain:{n}' END")
        if c.unique:
            windows.append(f"COUNT({n}) OVER (PARTITION BY {n}) AS _n_{n}")
            rules.append(f"CASE WHEN {n} IS NOT NULL AND _n_{n} > 1 THEN 'unique:{n}' END")
    join = "j AS (SELECT t.*, CAST(NULL AS VARCHAR) AS _pk FROM t)"
    if contract.parent is not None and parent_table:
        fk = contract.parent[0]
        join = (
            f"j AS (SELECT t.*, p._pk FROM t LEFT JOIN (SELECT DISTINCT {parent_key} AS _pk FROM {parent_table} "
            f"WHERE {parent_key} IS NOT NULL) p ON p._pk = t.{fk})"
        )
        rules.append(f"CASE WHEN {fk} IS NOT NULL AND _pk IS NULL THEN 'reference:{fk}' END")
    rule_list = ",\n      ".join(rules)
    extra = "".join(f", {e}" for e in [*values, *windows])
    return f"""
WITH t AS (SELECT *{extra} FROM {contract.name}),
{join},
v AS (
  SELECT *, list_sort(list_distinct(list_filter([
      {rule_list}
    ], lambda x: x IS NOT NULL))) AS violations
  FROM j
)
SELECT {", ".join(outputs)}, violations, len(violations) = 0 AS valid FROM v
"""


VALIDATE_CUSTOMERS_SQL = _validate_sql(CUSTOMERS)

VALIDATE_ACCOUNTS_SQL = _validate_sql(ACCOUNTS, "customers", "customer_id")

VALIDATE_TRANSACTIONS_SQL = _validate_sql(TRANSACTIONS, "accounts", "account_id")

BASE_TABLE_KPIS_SQL = "SELECT CAST(COALESCE(SUM(amount_value), 0) AS DECIMAL(25, 2)) AS total_volume, " \
    "COUNT(*) AS transaction_count, CAST(AVG(amount_value) AS DECIMAL(19, 6)) AS average_amount, " \
    "COUNT(*) FILTER (WHERE amount_value > 500.00) AS over_500 " \
    f"FROM ({VALIDATE_TRANSACTIONS_SQL}) WHERE valid"



def _cents_base64_sql(column: str) -> str:
    """DuckDB: decimal -> base64 of the cents as a minimal big-endian two's-complement integer."""
    cents = f"CAST(ROUND({column} * 100) AS BIGINT)"
    widths = []
    for n_bytes in range(1, 8):
        bound = 1 << (8 * n_bytes - 1)
        widths.append(f"WHEN {cents} BETWEEN {-bound} AND {bound - 1} THEN {n_bytes}")
    width = "CASE " + " ".join(widths) + " ELSE 8 END"
    return (
        f"CASE WHEN {column} IS NOT NULL THEN "
        f"to_base64(unhex(right(lpad(hex({cents}), 16, '0'), 2 * ({width})))) END"
    )


def _image_json_sql(contract, money_source: dict[str, str] | None = None, zoned: bool = True) -> str:
    """DuckDB: the row image as compact JSON text (money base64 cents, ISO UTC times)."""
    from ledgerstream.contracts import INSTANT, MONEY

    money_source = money_source or {}
    parts = []
    for c in contract.columns:
        if c.kind == MONEY:
            value = _cents_base64_sql(money_source.get(c.name, c.name))
        elif c.kind == INSTANT:
            at = f"{c.name} AT TIME ZONE 'UTC'" if zoned else c.name
            value = f"strftime({at}, '%Y-%m-%dT%H:%M:%S.%fZ')"
        else:
            value = c.name
        parts.append(f"'{c.name}', {value}")
    return f"CAST(json_object({', '.join(parts)}) AS VARCHAR)"


SNAPSHOT_ACCOUNTS_SQL = f"""
WITH v AS (SELECT * FROM account_snapshots WHERE snapshot_at = (SELECT MIN(snapshot_at) FROM account_snapshots))
SELECT '{ACCOUNTS.topic}' AS topic, 'r' AS op, account_id, CAST(0 AS BIGINT) AS lsn,
       {_image_json_sql(ACCOUNTS)} AS after_json
FROM v
"""

_ACCOUNT_FIELDS = [c for c in ACCOUNTS.column_names if c != ACCOUNTS.key]

CAPTURE_ACCOUNT_CHANGES_SQL = f"""
WITH o AS (SELECT * FROM account_snapshots WHERE snapshot_at = (SELECT MIN(snapshot_at) FROM account_snapshots)),
n AS (SELECT * FROM account_snapshots WHERE snapshot_at = (SELECT MAX(snapshot_at) FROM account_snapshots)),
e AS (
  SELECT COALESCE(n.account_id, o.account_id) AS account_id,
    CASE WHEN o.account_id IS NULL THEN 'c'
         WHEN n.account_id IS NULL THEN 'd'
         WHEN {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _ACCOUNT_FIELDS)} THEN 'u' END AS op,
    {", ".join(f"n.{c} AS {c}" for c in _ACCOUNT_FIELDS)}
  FROM o FULL OUTER JOIN n ON o.account_id = n.account_id
)
SELECT account_id, op, CAST(1 AS BIGINT) AS lsn,
       CASE WHEN op <> 'd' THEN {_image_json_sql(ACCOUNTS)} END AS after_json
FROM e WHERE op IS NOT NULL
"""


def _publish_sql(contract, validate_sql: str) -> str:
    money = {c.name: f"{c.name}_value" for c in contract.columns if c.name + "_value" in validate_sql}
    image = _image_json_sql(contract, money, zoned=False)
    return (
        f"SELECT '{contract.topic}' AS topic, {contract.key} AS record_key, 'r' AS op, {image} AS after_json "
        f"FROM ({validate_sql}) WHERE valid"
    )


PUBLISH_CHANGE_FEED_SQL = "\nUNION ALL\n".join(
    [
        _publish_sql(CUSTOMERS, VALIDATE_CUSTOMERS_SQL),
        _publish_sql(ACCOUNTS, VALIDATE_ACCOUNTS_SQL),
        _publish_sql(TRANSACTIONS, VALIDATE_TRANSACTIONS_SQL),
    ]
)
