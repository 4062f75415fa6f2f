"""Inspection operators: table verification, column profiles that can be stored and merged, and ordered preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def verify_table(df: DataFrame, key: str) -> DataFrame:
    """One row per column: total rows, distinct non-null keys and nulls in that column.

    All counts come from a single aggregate pass over the table.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows"), F.countDistinct(key).alias("__ids")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(cols)]))
    return one.select(stacked.alias("s"), "__rows", "__ids").select(
        "s.column_name", F.col("__rows").alias("rows"), F.col("__ids").alias("distinct_ids"), "s.nulls")


#: log2 of a sketch's registers: distinct counts are within 1% of the truth in two cases of three, 16 KB a sketch at most.
SKETCH_SIZE = 14


def column_profiles(df: DataFrame, by: str) -> DataFrame:
    """Rows, nulls and a sketch of the distinct values of every column, for each value of ``by``.

    The profiles of parts of a table can be stored and later merged by ``merge_profiles``.
    """
    def profile(c: str) -> F.Column:
        # The mark in front keeps empty text, which a sketch would leave out.
        values = F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(SKETCH_SIZE))
        return F.struct(F.lit(c).alias("column_name"), F.count("*").alias("row_count"), F.count_if(F.col(c).isNull()).alias("nulls"),
                        values.alias("distinct_values"))
    return df.groupBy(by).agg(F.array(*[profile(c) for c in df.columns]).alias("p")).select(by, F.inline("p"))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per column for all the parts of a table together."""
    return profiles.groupBy("column_name").agg(F.sum("row_count").alias("row_count"), F.sum("nulls").alias("nulls"),
                                               F.hll_union_agg("distinct_values").alias("distinct_values"))


def preview(df: DataFrame, n: int = 20, order_by=()) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, nulls first) for a quick look."""
    order = [F.col(c).asc_nulls_first() for c in order_by]
    return (df.orderBy(*order) if order else df).limit(n)
