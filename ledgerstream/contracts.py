"""Declarative contracts of the three source tables.

One contract per table drives change-event decoding, defaults, validation and cascades.
The values below restate the source database's DDL: column order, types, length limits,
allowed values, defaults and foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass

TOPIC_PREFIX = "banking_dev.public."

# Column kinds: how a column travels in a change event and how it is stored.
TEXT = "text"  # JSON string -> string
MONEY = "money"  # base64 two's-complement cents -> decimal(15,2)
INSTANT = "instant"  # ISO-8601 UTC text -> timestamp


@dataclass(frozen=True)
class Column:
    name: str
    kind: str = TEXT
    max_length: int | None = None
    required: bool = False
    uuid: bool = False
    unique: bool = False
    allowed: tuple[str, ...] | None = None
    default: str | None = None  # 'uuid', 'now', or a literal


@dataclass(frozen=True)
class TableContract:
    name: str
    key: str
    columns: tuple[Column, ...]
    parent: tuple[str, str] | None = None  # (foreign key column, parent table)

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


CUSTOMERS = TableContract(
    name="customers",
    key="customer_id",
    columns=(
        Column("customer_id", uuid=True, required=True, unique=True, default="uuid"),
        Column("first_name", max_length=50, required=True),
        Column("last_name", max_length=50, required=True),
        Column("email", max_length=100, required=True, unique=True),
        Column("phone_number", max_length=50),
        Column("address"),
        Column("city", max_length=50),
        Column("country", max_length=50),
        Column("created_at", kind=INSTANT, default="now"),
        Column("updated_at", kind=INSTANT, default="now"),
    ),
)

ACCOUNTS = TableContract(
    name="accounts",
    key="account_id",
    columns=(
        Column("account_id", uuid=True, required=True, unique=True, default="uuid"),
        Column("customer_id", uuid=True),
        Column("account_number", max_length=50, required=True, unique=True),
        # Allowed account types, as the source table's CHECK constraint lists them.
        Column("account_type", max_length=50, allowed=("savings", "checking", "loan")),
        Column("balance", kind=MONEY, default="0.00"),
        Column("currency", max_length=3, default="USD"),
        Column("status", max_length=15, default="active"),
        Column("created_at", kind=INSTANT, default="now"),
    ),
    parent=("customer_id", "customers"),
)

TRANSACTIONS = TableContract(
    name="acc_transactions",
    key="transaction_id",
    columns=(
        Column("transaction_id", uuid=True, required=True, unique=True, default="uuid"),
        Column("account_id", uuid=True),
        # Allowed transaction types, as the source table's CHECK constraint lists them.
        Column(
            "transaction_type",
            max_length=30,
            allowed=("deposit", "withdrawal", "transfer", "payment"),
        ),
        Column("amount", kind=MONEY, required=True),
        Column("transaction_date", kind=INSTANT, default="now"),
        Column("description"),
        Column("merchant_name", max_length=100),
    ),
    parent=("account_id", "accounts"),
)

TABLES = {t.name: t for t in (CUSTOMERS, ACCOUNTS, TRANSACTIONS)}

# Columns of the gold transactions fact, in order.
FACT_COLUMNS = [
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount",
    "transaction_at",
    "description",
    "merchant_name",
]


def spark_type(kind: str):
    from pyspark.sql.types import DecimalType, StringType, TimestampType

    return {TEXT: StringType(), MONEY: DecimalType(15, 2), INSTANT: TimestampType()}[kind]


def row_schema(contract: TableContract):
    """Spark schema of a stored row of the table."""
    from pyspark.sql.types import StructField, StructType

    return StructType([StructField(c.name, spark_type(c.kind)) for c in contract.columns])
