"""Named metric views for reporting tools.

Each view is SQL over a current-state temp view, so a BI tool (or any SQL
user) reads it by name and Spark plans it like any query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.current import current_driver_standings, current_races, current_team_standings, latest_circuits

# The three leading drivers of each season by points (null points last), then wins, then driver id.
SEASON_LEADERS_SQL = """
SELECT season, rank, driver_id, driver_name, team_name, points, wins
FROM (
  SELECT season, driver_id, driver_name, team_name, points, wins,
         CAST(row_number() OVER (PARTITION BY season
              ORDER BY points DESC NULLS LAST, wins DESC NULLS LAST, driver_id ASC) AS INT) AS rank
  FROM current_driver_standings
) ranked
WHERE rank <= 3
"""

# Each driver's career from the standings.
DRIVER_CAREERS_SQL = """
SELECT driver_id,
       count(DISTINCT season) AS seasons,
       coalesce(sum(points), 0D) AS total_points,
       sum(wins) AS total_wins,
       min(position) AS best_position,
       min(season) AS first_season,
       max(season) AS last_season
FROM current_driver_standings
GROUP BY driver_id
"""

# Each team's points and position per season, and the change since its previous season.
TEAM_TRENDS_SQL = """
SELECT team_id, season, points, position,
       points - lag(points) OVER (PARTITION BY team_id ORDER BY season) AS change
FROM current_team_standings
"""

# Race activity per circuit. Current races and circuits have one row an id, so that races need no distinct count.
CIRCUIT_ACTIVITY_SQL = """
SELECT r.circuit_id,
       max(c.name) AS circuit_name,
       count(r.id) AS races,
       count(CASE WHEN r.status = 'Completed' THEN r.id END) AS completed,
       count(DISTINCT r.fastest_lap_driver_id) AS fastest_lap_drivers,
       min(r.season) AS first_season,
       max(r.season) AS last_season
FROM current_races r
LEFT JOIN latest_circuits c ON c.id = r.circuit_id
WHERE r.circuit_id IS NOT NULL
GROUP BY r.circuit_id
"""


def _define(spark: SparkSession, name: str, sql: str) -> DataFrame:
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {sql}")
    return spark.table(name)


def season_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Named view ``season_leaders``: the three leading drivers of each season, with their team."""
    current_driver_standings(spark, root).createOrReplaceTempView("current_driver_standings")
    return _define(spark, "season_leaders", SEASON_LEADERS_SQL)


def driver_careers(spark: SparkSession, root: str) -> DataFrame:
    """Named view ``driver_careers``: seasons raced, total points and wins, best stated position."""
    current_driver_standings(spark, root).createOrReplaceTempView("current_driver_standings")
    return _define(spark, "driver_careers", DRIVER_CAREERS_SQL)


def team_trends(spark: SparkSession, root: str) -> DataFrame:
    """Named view ``team_trends``: each team's points and position per season, and the change in points."""
    current_team_standings(spark, root).createOrReplaceTempView("current_team_standings")
    return _define(spark, "team_trends", TEAM_TRENDS_SQL)


def circuit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Named view ``circuit_activity``: races, completed races, fastest-lap drivers and seasons per circuit."""
    current_races(spark, root, ["circuit_id", "status", "fastest_lap_driver_id", "season"]).createOrReplaceTempView("current_races")
    latest_circuits(spark, root, ["name"]).createOrReplaceTempView("latest_circuits")
    return _define(spark, "circuit_activity", CIRCUIT_ACTIVITY_SQL)
