"""Landed response tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.feeds import Feed


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_responses(spark: SparkSession, root: str, feed: Feed, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed's landed rows as a stream. New files landing in the table are picked up
    in arrival order; each row keeps its ``fetched_at`` for event time."""
    table = f"{root.rstrip('/')}/{feed.table}.parquet"
    schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, table):
        return reader.parquet(table)
    # A table stored as a single file: watch its folder through a glob that
    # matches only that file name.
    name = f"{feed.table}.parquet"
    return reader.parquet(f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}]")
