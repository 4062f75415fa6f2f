"""Copying modelled tables to a relational serving database over JDBC, and reading them back.

The database is the caller's: pass its JDBC URL and connection properties
(user, password, driver). Writes go through Spark's JDBC data source, one
connection per partition; reloads truncate the target instead of appending, so
a rerun or a retried job never doubles the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_like(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create ``table`` empty with the source's column names (and the types the database maps
    them to) when it is absent; an existing table is left unchanged."""
    df.limit(0).write.jdbc(url, table, mode="ignore", properties=properties or {})


def target_schema(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> T.StructType:
    """The column types of an existing table (no rows are fetched)."""
    return spark.read.jdbc(url, table, properties=properties or {}).schema


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name (case-insensitive), in the target's order.

    Fails when a source column has no target column; target columns the source
    lacks are filled with typed nulls.
    """
    by_lower = {c.lower(): c for c in df.columns}
    target = {f.name.lower() for f in schema.fields}
    missing = [c for c in df.columns if c.lower() not in target]
    if missing:
        raise ValueError(f"target lacks columns {missing}")
    return df.select(*[
        (F.col(by_lower[f.name.lower()]).cast(f.dataType) if f.name.lower() in by_lower
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def conform(df: DataFrame, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Cast source rows to the column types found in the existing target table."""
    return conform_to_schema(df, target_schema(df.sparkSession, url, table, properties))


def copy(df: DataFrame, url: str, table: str, properties: dict | None = None, reload: bool = True,
         batch_size: int = 10000, num_partitions: int = 8) -> None:
    """Bulk-copy rows into ``table``. ``reload`` truncates first (keeping the table's definition)."""
    props = dict(properties or {}, batchsize=str(batch_size), numPartitions=str(num_partitions))
    if reload:
        props["truncate"] = "true"
    df.write.jdbc(url, table, mode="overwrite" if reload else "append", properties=props)


def read(spark: SparkSession, url: str, table: str, properties: dict | None = None,
         column: str | None = None, lower: int | None = None, upper: int | None = None,
         num_partitions: int = 8) -> DataFrame:
    """Read a table, view or ``(query) alias`` back; with ``column`` the read is split
    into ``num_partitions`` parallel range queries between ``lower`` and ``upper``."""
    props = properties or {}
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def export_tables(spark: SparkSession, tables: dict, url: str, properties: dict | None = None) -> DataFrame:
    """Copy each ``{name: DataFrame}`` into the serving database and confirm the copy.

    Per table: create it like the source if absent, conform rows to its column
    types, reload its rows, and count them back. Returns
    ``table_name, source_rows, target_rows``.
    """
    report = []
    for name, df in tables.items():
        create_like(df, url, name, properties)
        conformed = conform(df, url, name, properties)
        copy(conformed, url, name, properties)
        source_rows = df.count()
        target_rows = read(spark, url, name, properties).count()
        report.append((name, source_rows, target_rows))
    return spark.createDataFrame(report, "table_name string, source_rows bigint, target_rows bigint")


def columns_of(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The target table's columns as ``ordinal, column_name``."""
    fields = target_schema(spark, url, table, properties).fields
    return spark.createDataFrame([(i + 1, f.name) for i, f in enumerate(fields)], "ordinal int, column_name string")
