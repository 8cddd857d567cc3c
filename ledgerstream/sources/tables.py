"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.contracts import CUSTOMERS, ACCOUNTS, TRANSACTIONS, row_schema
from ledgerstream.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def recreate_tables(spark: SparkSession, database: str) -> None:
    """Drop the three source tables of a database with their rows, and create them typed
    and empty, parents first."""
    for contract in (TRANSACTIONS, ACCOUNTS, CUSTOMERS):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{contract.name}`")
    for contract in (CUSTOMERS, ACCOUNTS, TRANSACTIONS):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in row_schema(contract))
        spark.sql(f"CREATE TABLE `{database}`.`{contract.name}` ({columns}) USING parquet")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a source table over JDBC in ``num_partitions`` parallel range queries on a
    numeric ``partition_column`` (the driver jar must be on the classpath).  Used to
    take a snapshot of a source table that is not exported to Parquet."""
    use_utc(spark)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
