"""Flatten jobs: landed responses -> typed flat tables written as Parquet.

One generic job serves all seven feeds from their specifications
(:mod:`pitwall.plans.feeds`). The plan is a scan, a parse, one generator per
array level and a projection; the only shuffle is the response-level dedupe,
because a redelivered response must not add its records twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.plans.feeds import (
    CIRCUITS, COMPETITIONS, DRIVER_STANDINGS, DRIVERS, RACES, TEAM_STANDINGS, TEAMS, Feed,
)
from pitwall.session import run_folder
from pitwall.sources.files import read_parquet, write_parquet
from pitwall.sources.responses import feed_records

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}


def flat_schema(feed: Feed) -> T.StructType:
    """Schema of a feed's flat table, in output order."""
    return T.StructType([T.StructField(f.name, _TYPES[f.type], True) for f in feed.fields])


def flatten_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Flat rows of a feed: one per record of each valid response, counted once.

    Null elements give all-null rows and repeated records across responses are
    all kept (the flat table mirrors what was delivered).
    """
    return feed_records(spark, root, feed, meta=(), once=True, keep_null=True)


def write_flat(df: DataFrame, feed: Feed, path: str) -> str:
    parts = (feed.partition_by,) if feed.partition_by else ()
    return write_parquet(df, path, partition_by=parts)


def read_flat(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read a written flat table back with its declared types and column order."""
    return read_parquet(spark, path, flat_schema(feed))


def flatten_to(spark: SparkSession, root: str, feed: Feed, path: str) -> DataFrame:
    """Flatten a feed, write it to ``path`` (replacing earlier output) and read it back."""
    write_flat(flatten_feed(spark, root, feed), feed, path)
    return read_flat(spark, feed, path)


def _job(feed: Feed, name: str):
    def run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
        return flatten_to(spark, root, feed, out or run_folder(spark, feed.table.replace("_responses", "")))
    run.__name__ = run.__qualname__ = name
    run.__doc__ = (f"Flatten {feed.table} into its flat table, write it as Parquet"
                   f"{' partitioned by ' + feed.partition_by if feed.partition_by else ''},"
                   " and return the table read back.")
    return run


flatten_competitions = _job(COMPETITIONS, "flatten_competitions")
flatten_circuits = _job(CIRCUITS, "flatten_circuits")
flatten_teams = _job(TEAMS, "flatten_teams")
flatten_drivers = _job(DRIVERS, "flatten_drivers")
flatten_races = _job(RACES, "flatten_races")
flatten_driver_rankings = _job(DRIVER_STANDINGS, "flatten_driver_rankings")
flatten_team_rankings = _job(TEAM_STANDINGS, "flatten_team_rankings")
