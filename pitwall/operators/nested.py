"""Unnesting and projection of nested records (the building blocks of the flatten jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest(df: DataFrame, column: str) -> DataFrame:
    """One row per array element, in place of the array. Null and empty arrays give
    no row; a null element gives one row with a null value."""
    return df.withColumn(column, F.explode(column))


def unnest_nested(df: DataFrame, path: str, alias: str = "record") -> DataFrame:
    """Unnest an array found inside each element of another (``outer.inner``).

    The row count is the sum of the inner lengths.
    """
    outer, inner = path.split(".", 1)
    return df.withColumn(outer, F.explode(outer)).withColumn(alias, F.explode(f"{outer}.{inner}"))


def project_paths(df: DataFrame, mapping) -> DataFrame:
    """Select dotted struct paths as named columns, in order; a null parent gives null leaves.

    ``mapping`` is a list of ``(path, name)`` pairs.
    """
    return df.select(*[F.col(path).alias(name) for path, name in mapping])


def promote_paths(df: DataFrame, mapping) -> DataFrame:
    """Append nested leaves as columns and keep the existing ones (one projection)."""
    return df.withColumns({name: F.col(path) for path, name in mapping})


def drop_envelope(df: DataFrame, names=("response", "errors", "get", "parameters", "results")) -> DataFrame:
    """Remove envelope and helper columns; absent or repeated names are ignored."""
    return df.drop(*dict.fromkeys(names))
