"""Stacking per-season tables and attaching dimension attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def combine_seasons(dfs, schema: T.StructType) -> DataFrame:
    """Stack per-season tables into one, every row kept.

    Each part is cast to the common ``schema`` first (seasons read on their own
    may disagree on types, e.g. points as bigint in one season and double in
    another); columns a part lacks become typed nulls.
    """
    def conform(df):
        have = set(df.columns)
        return df.select(*[
            (F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields])
    return reduce(DataFrame.unionByName, [conform(d) for d in dfs])


def join_entities(fact: DataFrame, dimensions) -> DataFrame:
    """Left-join dimension tables onto a fact table; every fact row is kept.

    ``dimensions`` is a list of ``(dim_df, fact_key, prefix)``; each dimension
    must be one row per ``id`` (check with ``verify_table`` first, duplicate
    ids would multiply fact rows). Dimension columns come back prefixed.
    """
    out = fact
    for dim, fact_key, prefix in dimensions:
        renamed = dim.select(*[F.col(c).alias(f"{prefix}_{c}") for c in dim.columns])
        out = out.join(renamed, out[fact_key] == renamed[f"{prefix}_id"], "left").drop(f"{prefix}_id")
    return out
