"""Source-table rules as Spark jobs: validation, defaults, keys and cascades.

Parquet enforces no constraint, so each rule of the source database becomes a job that
tags every row with the rules it breaks; callers store the valid rows and quarantine
the rest.  Rule names are ``required:<col>``, ``type:<col>``, ``domain:<col>``,
``unique:<col>`` and ``reference:<col>``.

Uniqueness and references are checked with aggregates joined back on the value (no
window per value), so a value shared by a large share of the rows is reduced map-side.
The aggregates are stored before the join, so that adaptive execution can split the value's
join partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.contracts import ACCOUNTS, MONEY, TableContract, spark_type
from ledgerstream.functions.money import MONEY_TYPE, parse_money_text
from ledgerstream.functions.timefmt import instant_literal
from ledgerstream.functions.text import flatten_lines, is_uuid_text, longer_than, random_uuid
from ledgerstream.session import stored


def _row_rules(contract: TableContract, money_value: dict[str, Column]) -> list[Column]:
    rules: list[Column] = []
    for c in contract.columns:
        col = F.col(c.name)
        if c.required:
            rules.append(F.when(col.isNull(), F.lit(f"required:{c.name}")))
        if c.uuid:
            rules.append(F.when(col.isNotNull() & ~is_uuid_text(col), F.lit(f"type:{c.name}")))
        if c.max_length is not None:
            rules.append(F.when(longer_than(col, c.max_length), F.lit(f"type:{c.name}")))
        if c.kind == MONEY and c.name in money_value:
            rules.append(F.when(col.isNotNull() & money_value[c.name].isNull(), F.lit(f"type:{c.name}")))
        if c.allowed is not None:
            rules.append(
                F.when(col.isNotNull() & ~col.isin(*c.allowed), F.lit(f"domain:{c.name}"))
            )
    return rules


def _flag_repeated(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-null value of ``column`` occurs in several rows."""
    repeated = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(column, F.lit(True).alias(flag))
    )
    return df.join(stored(repeated, "repeated-values"), column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _flag_missing_parent(df: DataFrame, fk: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-null foreign key has no parent row."""
    present = parent_keys.select(F.col(parent_keys.columns[0]).alias(fk)).filter(
        F.col(fk).isNotNull()
    ).distinct().withColumn("_present", F.lit(True))
    present = stored(present, "parent-keys")
    joined = df.join(present, fk, "left")
    return joined.withColumn(
        flag, F.col(fk).isNotNull() & F.col("_present").isNull()
    ).drop("_present")


def validate(
    df: DataFrame,
    contract: TableContract,
    parent_keys: DataFrame | None = None,
) -> DataFrame:
    """Tag each input row with ``violations`` (sorted, distinct) and ``valid``.

    Money columns arrive as text; ``<col>_value`` holds the cents-exact decimal.
    Repeated input rows give repeated output rows.
    """
    out_columns = list(df.columns)
    money_value: dict[str, Column] = {}
    for c in contract.columns:
        if c.kind == MONEY and c.name in df.columns:
            value_col = f"{c.name}_value"
            df = df.withColumn(value_col, parse_money_text(c.name))
            money_value[c.name] = F.col(value_col)
            out_columns.insert(out_columns.index(c.name) + 1, value_col)
    flags: list[tuple[str, str]] = []
    for c in contract.columns:
        if c.unique:
            flag = f"_dup_{c.name}"
            df = _flag_repeated(df, c.name, flag)
            flags.append((flag, f"unique:{c.name}"))
    if contract.parent is not None and parent_keys is not None:
        fk, _ = contract.parent
        df = _flag_missing_parent(df, fk, parent_keys, "_orphan")
        flags.append(("_orphan", f"reference:{fk}"))
    rules = _row_rules(contract, money_value) + [F.when(F.col(f), F.lit(name)) for f, name in flags]
    violations = F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))
    tagged = df.withColumn("violations", violations)
    return tagged.select(*out_columns, "violations", (F.size("violations") == 0).alias("valid"))


def assign_keys(df: DataFrame, key: str, flag: str | None = "assigned") -> DataFrame:
    """Give rows with a NULL key a new random version 4 UUID; keep other keys.

    The result is non-deterministic: materialise it once (write it) before using the
    keys, so the keys handed back are the keys stored.
    """
    missing = F.col(key).isNull()
    cols = []
    for c in df.columns:
        if c == key:
            cols.append(F.when(missing, random_uuid()).otherwise(F.col(key)).alias(key))
            if flag:
                cols.append(missing.alias(flag))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def colliding_keys(assigned: DataFrame, key: str, flag: str, existing: DataFrame | None = None) -> DataFrame:
    """Assigned keys that equal another row's key or a stored key (expected empty)."""
    new_keys = assigned.filter(F.col(flag)).select(key)
    counts = assigned.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    clash = new_keys.join(counts.filter(F.col("_n") > 1), key, "left_semi")
    if existing is not None:
        clash = clash.unionByName(new_keys.join(existing.select(key), key, "left_semi"))
    return clash


def apply_defaults(inserts: DataFrame, contract: TableContract, now, flag: str | None = None) -> DataFrame:
    """Fill the columns an insert omits with the table's declared defaults.

    Only absent columns take defaults; a column present with NULL stays NULL, and an
    absent column without a default is NULL.  A NULL key whose default is a new UUID
    gets one; with ``flag`` the output also says which rows got one.
    """
    out = inserts
    if contract.column(contract.key).default == "uuid" and contract.key in out.columns:
        out = assign_keys(out, contract.key, flag=flag)
    for c in contract.columns:
        if c.name in out.columns:
            continue
        if c.default == "now":
            value = instant_literal(now)
        elif c.default == "uuid":
            value = random_uuid()
        elif c.default is not None and c.kind == MONEY:
            value = F.lit(Decimal(c.default)).cast(MONEY_TYPE)
        elif c.default is not None:
            value = F.lit(c.default)
        else:
            value = F.lit(None).cast(spark_type(c.kind))
        out = out.withColumn(c.name, value)
    return out.select(*contract.column_names, *([flag] if flag else []))


def apply_account_defaults(inserts: DataFrame, now, flag: str | None = None) -> DataFrame:
    """Defaults of the accounts table: new UUID key, balance 0.00, currency 'USD',
    status 'active', created_at the load clock."""
    return apply_defaults(inserts, ACCOUNTS, now, flag)


def normalize_money(df: DataFrame, column: str = "amount") -> DataFrame:
    """One row per distinct amount text: the half-up cents value and whether it fits."""
    distinct = df.select(column).distinct()
    value = parse_money_text(column)
    return distinct.select(column, value.alias("value"), value.isNotNull().alias("ok"))


def flatten_addresses(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", flatten_lines("address").alias("address"))


def cascade_removals(
    deleted_customers: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows removed by deleting customers: theirs, their accounts, those accounts'
    transactions.  Rows with a NULL foreign key are never removed."""
    ids = deleted_customers.select("customer_id").filter(F.col("customer_id").isNotNull())
    gone_customers = customers.join(ids, "customer_id", "left_semi")
    gone_accounts = accounts.join(ids, "customer_id", "left_semi")
    gone_account_ids = gone_accounts.select("account_id").filter(F.col("account_id").isNotNull())
    gone_transactions = transactions.join(gone_account_ids, "account_id", "left_semi")
    return gone_customers, gone_accounts, gone_transactions


def without(rows: DataFrame, removed_keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not among ``removed_keys`` (NULL keys always stay)."""
    return rows.join(removed_keys.select(key), key, "left_anti")
