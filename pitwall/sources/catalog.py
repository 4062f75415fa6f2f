"""Catalog registration, ad hoc SQL and tables created from queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _create_database(spark: SparkSession, database: str, next_to: str) -> None:
    """Create the database if absent, located beside the data it catalogs (not in a local warehouse)."""
    parent = next_to.rstrip("/").rsplit("/", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)} LOCATION '{parent}/{database}.db'")


def is_registered(spark: SparkSession, database: str, name: str, path: str) -> bool:
    """Whether ``database.name`` is a table over the dataset at ``path``."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return False
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(database)}.{_q(name)}").where("col_name = 'Location'").first()
    return bool(described) and described["data_type"].rstrip("/").endswith(path.rstrip("/").split(":", 1)[-1])


def register_table(spark: SparkSession, database: str, name: str, path: str, partitioned: bool = False) -> str:
    """Register the Parquet dataset at ``path`` as ``database.name`` with its discovered schema.

    Registering the same path again leaves the table and shows files written since; a table that points
    elsewhere is re-pointed. Partitioned datasets get their partitions
    recovered so every partition is visible.
    """
    _create_database(spark, database, path)
    full = f"{_q(database)}.{_q(name)}"
    if is_registered(spark, database, name, path):
        if partitioned:
            spark.catalog.recoverPartitions(f"{database}.{name}")
        spark.catalog.refreshTable(f"{database}.{name}")
        return full
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(f"{database}.{name}")
    return full


def query_tables(spark: SparkSession, sql: str, args=None, database: str | None = None) -> DataFrame:
    """Run ad hoc SQL over the registered tables (optionally with named parameters)."""
    before = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        return spark.sql(sql, args=args) if args else spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)


def create_table_as(spark: SparkSession, df: DataFrame, database: str, name: str, path: str) -> str:
    """Store a query result as a table of a separate database (replacing an earlier one)."""
    _create_database(spark, database, path)
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(f"{database}.{name}")
    return f"{database}.{name}"
