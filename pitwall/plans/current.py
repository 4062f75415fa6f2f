"""Current state of each entity: the latest valid record per key.

Feeds are fetched again and again (a season's races go Scheduled -> Live ->
Completed, standings gain points, the live poll repeats every few minutes), so
most analysis wants one record per entity: the one from the response with the
latest ``fetched_at``, ties going to the larger ``response_id``. Redelivered
copies cannot change that choice, so these builders skip the response-level
dedupe shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.latest import latest_per_key
from pitwall.plans.feeds import CIRCUITS, COMPETITIONS, DRIVER_STANDINGS, DRIVERS, RACES, TEAM_STANDINGS, TEAMS
from pitwall.sources.responses import feed_records

META = ("response_id", "fetched_at")


def current_races(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """One row per non-null race id: its latest record (live polls included)."""
    cols = list(dict.fromkeys(["id"] + list(columns or RACES.columns)))
    recs = feed_records(spark, root, RACES, cols, meta=META, with_position=True)
    recs = recs.filter(F.col("id").isNotNull())
    return latest_per_key(recs, ["id"]).drop("pos")


def current_driver_standings(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """One row per (season, driver_id): the latest standing record."""
    cols = list(dict.fromkeys(["season", "driver_id"] + list(columns or DRIVER_STANDINGS.columns)))
    recs = feed_records(spark, root, DRIVER_STANDINGS, cols, meta=META, with_position=True)
    return latest_per_key(recs, ["season", "driver_id"]).drop("pos")


def current_team_standings(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """One row per (season, team_id): the latest team standing record."""
    cols = list(dict.fromkeys(["season", "team_id"] + list(columns or TEAM_STANDINGS.columns)))
    recs = feed_records(spark, root, TEAM_STANDINGS, cols, meta=META, with_position=True)
    return latest_per_key(recs, ["season", "team_id"]).drop("pos")


def _latest_dimension(spark, root, feed, columns) -> DataFrame:
    cols = list(dict.fromkeys(["id"] + list(columns or feed.columns)))
    recs = feed_records(spark, root, feed, cols, meta=META, with_position=True)
    return latest_per_key(recs, ["id"]).drop("pos")


def latest_competitions(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return _latest_dimension(spark, root, COMPETITIONS, columns)


def latest_circuits(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return _latest_dimension(spark, root, CIRCUITS, columns)


def latest_teams(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return _latest_dimension(spark, root, TEAMS, columns)


def latest_drivers(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Latest driver profile per id, from the inner arrays of the driver responses."""
    return _latest_dimension(spark, root, DRIVERS, columns)
