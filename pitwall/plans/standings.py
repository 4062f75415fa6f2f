"""Analytics over the driver and team standings feeds.

Most queries start from the *current* standings: per (season, driver) the
record of the latest fetch (see :mod:`pitwall.plans.current`). Standings
values (position, points, wins, behind) are taken as the feed states them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.text import iso_instant_utc, name_normal_form, trim_ws, ymd_date
from pitwall.operators.asof import asof_join
from pitwall.operators.latest import latest_per_key
from pitwall.operators.merge import KeyedTable
from pitwall.session import run_folder
from pitwall.plans.current import (
    current_driver_standings, current_races, current_team_standings, latest_drivers, latest_teams,
)
from pitwall.plans.feeds import DRIVER_STANDINGS, TEAM_STANDINGS
from pitwall.sources.responses import feed_records


def _spells(rows: DataFrame, keys: list) -> DataFrame:
    """Unbroken runs of one driver within ``keys``, in order of ``first``; ``spell`` numbers them from 1."""
    w = Window.partitionBy(*keys).orderBy("first")
    changed = ~F.col("driver_id").eqNullSafe(F.lag("driver_id").over(w))
    rows = rows.withColumn("changed", changed.cast("int")).withColumn("spell", F.sum("changed").over(w))
    return rows.groupBy(*keys, "spell").agg(
        F.first("driver_id").alias("driver_id"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("observations").alias("observations"), F.max_by("last_points", "last").alias("last_points"))


def championship_lead_changes(spark: SparkSession, root: str) -> DataFrame:
    """Who led each season's standings over successive fetches: one row per unbroken spell at position 1."""
    seen = feed_records(spark, root, DRIVER_STANDINGS, ["season", "driver_id", "position", "points"], with_position=True)
    seen = seen.filter("position = 1 and season is not null and driver_id is not null").distinct()
    at = F.struct("fetched_at", "response_id", "pos")
    rows = seen.select("season", F.to_date("fetched_at").alias("day"), "driver_id", at.alias("first"), at.alias("last"),
                       F.lit(1).cast("bigint").alias("observations"), F.col("points").alias("last_points"))
    # First within each day, so that a season fetched without end doesn't lie in one task; then over the days' few spells.
    return _spells(_spells(rows, ["season", "day"]).drop("spell"), ["season"]).select(
        "season", "spell", "driver_id", F.col("first.fetched_at").alias("first_seen"), F.col("last.fetched_at").alias("last_seen"),
        "observations", "last_points")


def driver_team_moves(spark: SparkSession, root: str) -> DataFrame:
    """Every change of team by a driver between consecutive seasons they appear in."""
    cur = current_driver_standings(spark, root, ["team_id"]).filter(F.col("team_id").isNotNull())
    w = Window.partitionBy("driver_id").orderBy("season")
    moves = cur.select(
        "driver_id",
        F.lag("season").over(w).alias("from_season"),
        F.col("season").alias("to_season"),
        F.lag("team_id").over(w).alias("from_team_id"),
        F.col("team_id").alias("to_team_id"),
    )
    return moves.filter(F.col("from_season").isNotNull() & (F.col("from_team_id") != F.col("to_team_id")))


def teammate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All teammate pairs per season and team, with both drivers' points.

    The result is by definition quadratic in a roster's size; rosters are a
    handful of drivers, and the join is an equi-join on (season, team).
    """
    cur = current_driver_standings(spark, root, ["team_id", "points"]).filter(F.col("team_id").isNotNull())
    a = cur.select("season", "team_id", F.col("driver_id").alias("driver_a"), F.col("points").alias("points_a"))
    b = cur.select("season", "team_id", F.col("driver_id").alias("driver_b"), F.col("points").alias("points_b"))
    pairs = a.join(b, ["season", "team_id"]).filter(F.col("driver_a") < F.col("driver_b"))
    ahead = (F.when(F.col("points_a") > F.col("points_b"), F.col("driver_a"))
             .when(F.col("points_b") > F.col("points_a"), F.col("driver_b")))
    return pairs.select("season", "team_id", "driver_a", "driver_b", "points_a", "points_b", ahead.alias("ahead"))


def team_points_share(spark: SparkSession, root: str) -> DataFrame:
    """Each team's share of all driver points in a season."""
    cur = current_driver_standings(spark, root, ["team_id", "points"]).filter(F.col("team_id").isNotNull())
    per_team = cur.groupBy("season", "team_id").agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
    # One row per season joined back, so that no task holds a whole season.
    totals = per_team.groupBy(F.col("season").alias("of_season")).agg(F.sum("points").alias("total"))
    return per_team.join(totals, F.col("season").eqNullSafe(F.col("of_season"))).select(
        "season", "team_id", "points", F.when(F.col("total") != 0, F.col("points") / F.col("total")).alias("share"))


def cumulative_driver_points(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each driver's points over the seasons they raced."""
    cur = current_driver_standings(spark, root, ["points"])
    w = Window.partitionBy("driver_id").orderBy("season").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cur.select("driver_id", "season", "points",
                      F.coalesce(F.sum("points").over(w), F.lit(0.0)).alias("cumulative"))


def rank_change_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Stated position per season against the driver's previous season present."""
    cur = current_driver_standings(spark, root, ["position"])
    w = Window.partitionBy("driver_id").orderBy("season")
    prev = F.lag("position").over(w)
    return cur.select("driver_id", "season", "position", prev.alias("previous_position"),
                      (prev - F.col("position")).alias("change"))


def driver_age_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's age in whole years on 1 July of every season they appear in."""
    cur = current_driver_standings(spark, root, []).select("driver_id", "season")
    born = latest_drivers(spark, root, ["birthdate"]).select(
        F.col("id").alias("driver_id"), ymd_date("birthdate").alias("born"))
    j = cur.join(born, "driver_id", "left")
    after_july_first = (F.month("born") > 7) | ((F.month("born") == 7) & (F.dayofmonth("born") > 1))
    age = F.col("season") - F.year("born") - F.when(after_july_first, 1).otherwise(0)
    return j.select("driver_id", "season", F.when(F.col("born").isNotNull(), age).cast("int").alias("age"))


def standings_as_of_race(spark: SparkSession, root: str, season: int = 2025) -> DataFrame:
    """For each completed race of ``season``: the fastest-lap driver's points as
    last published strictly before the race started (an as-of join)."""
    races = current_races(spark, root, ["season", "status", "fastest_lap_driver_id", "date"])
    races = races.filter((F.col("season") == season) & (F.col("status") == "Completed")
                         & F.col("fastest_lap_driver_id").isNotNull())
    left = races.select(F.col("id").alias("race_id"), F.col("fastest_lap_driver_id").alias("driver_id"),
                        iso_instant_utc("date").alias("race_start"))
    obs = feed_records(spark, root, DRIVER_STANDINGS, ["season", "driver_id", "points"],
                       meta=("response_id", "fetched_at"))
    obs = obs.filter(F.col("season") == season)
    j = asof_join(left, obs, by="driver_id", left_time="race_start", right_time="fetched_at",
                  right_order="response_id", right_cols=["points"])
    return j.select("race_id", "driver_id", "race_start",
                    F.col("asof_points").alias("points_before"), F.col("asof_time").alias("as_of"))


def team_roster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Drivers per team and season, with the team's most common name among them."""
    cur = current_driver_standings(spark, root, ["team_id", "team_name"]).filter(F.col("team_id").isNotNull())
    sizes = cur.groupBy("season", "team_id").agg(F.countDistinct("driver_id").alias("drivers"))
    names = (cur.filter(F.col("team_name").isNotNull())
             .groupBy("season", "team_id", "team_name").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("season", "team_id").orderBy(F.col("n").desc(), F.col("team_name").asc())
    top = names.withColumn("r", F.row_number().over(w)).filter("r = 1").select("season", "team_id", "team_name")
    return sizes.join(top, ["season", "team_id"], "left").select("season", "team_id", "drivers", "team_name")


def standings_team_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Team points against the sum of its drivers' points, per season and team."""
    teams = current_team_standings(spark, root, ["points"]).select(
        "season", "team_id", F.col("points").alias("team_points"))
    drivers = (current_driver_standings(spark, root, ["team_id", "points"])
               .filter(F.col("team_id").isNotNull())
               .groupBy("season", "team_id").agg(F.sum("points").alias("dp")))
    j = teams.join(drivers, ["season", "team_id"], "left")
    dp = F.coalesce(F.col("dp"), F.lit(0.0))
    return j.select("season", "team_id", "team_points", dp.alias("driver_points"),
                    (F.col("team_points") - dp).alias("difference"))


def _response_records(spark, root, columns):
    """Non-null standing records with their response and position in it."""
    return feed_records(spark, root, DRIVER_STANDINGS, columns, meta=("response_id",), with_position=True)


def behind_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Check each stated gap to the leader against the points in the same document."""
    recs = _response_records(spark, root, ["season", "driver_id", "behind", "points", "position"])
    leader = F.when((F.col("position") == 1) & F.col("points").isNotNull(),
                    F.struct(F.col("pos").alias("p"), F.col("points").alias("pts")))
    w = Window.partitionBy("response_id")
    recs = recs.withColumn("__lead", F.min(leader).over(w)).filter(F.col("__lead").isNotNull())
    recs = recs.filter(F.col("pos") != F.col("__lead.p"))
    diff = F.col("__lead.pts") - F.col("points")
    expected = F.when(diff != 0, diff)
    out = recs.select("response_id", "pos", "season", "driver_id", "behind", expected.alias("expected"))
    ok = ((F.col("behind").isNull() & F.col("expected").isNull())
          | (F.abs(F.col("behind") - F.col("expected")) <= 0.001))
    # Redelivered copies produce identical rows; keep each (response, record) once.
    return (out.distinct().select("response_id", "season", "driver_id", "behind", "expected",
                                  F.coalesce(ok, F.lit(False)).alias("ok")))


def position_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Records whose stated position contradicts the points order in their document:
    some record with a smaller position has fewer points."""
    recs = _response_records(spark, root, ["season", "driver_id", "position", "points"])
    recs = recs.filter(F.col("position").isNotNull() & F.col("points").isNotNull())
    w = (Window.partitionBy("response_id").orderBy("position")
         .rangeBetween(Window.unboundedPreceding, -1))
    flagged = recs.withColumn("__min_before", F.min("points").over(w))
    flagged = flagged.filter(F.col("__min_before") < F.col("points"))
    return (flagged.select("response_id", "pos", "season", "driver_id", "position", "points").distinct()
            .drop("pos"))


def top_drivers_all_time(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` drivers with the most points summed over all seasons."""
    cur = current_driver_standings(spark, root, ["points", "wins"])
    per = cur.groupBy("driver_id").agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
                                       F.sum("wins").alias("wins"))
    order = [F.col("points").desc_nulls_last(), F.col("wins").desc_nulls_last(), F.col("driver_id").asc()]
    top = per.orderBy(*order).limit(n)
    # The ranking window runs over the n rows left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "driver_id", "points", "wins")


def driver_name_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Standing names that differ from the driver feed, split into cosmetic and real differences."""
    cur = current_driver_standings(spark, root, ["driver_name"])
    feed = latest_drivers(spark, root, ["name"]).select(F.col("id").alias("driver_id"), F.col("name").alias("feed_name"))
    j = cur.join(feed, "driver_id").filter(~F.col("driver_name").eqNullSafe(F.col("feed_name")))
    cosmetic = F.coalesce(name_normal_form(F.col("driver_name")) == name_normal_form(F.col("feed_name")), F.lit(False))
    return j.select("season", "driver_id", F.col("driver_name").alias("standing_name"), "feed_name",
                    cosmetic.alias("cosmetic"))


def team_title_history(spark: SparkSession, root: str) -> DataFrame:
    """Seasons each team topped the team standings by points (ties all win)."""
    cur = current_team_standings(spark, root, ["points", "team_name"])
    best = cur.groupBy(F.col("season").alias("of_season")).agg(F.max("points").alias("best"))
    cur = cur.join(best, F.col("season").eqNullSafe(F.col("of_season"))).withColumn("title", F.col("points") == F.col("best"))
    latest_name = F.max_by("team_name", "season")
    return cur.groupBy("team_id").agg(
        latest_name.alias("team_name"),
        F.countDistinct("season").alias("seasons"),
        F.countDistinct(F.when(F.col("title"), F.col("season"))).alias("titles"),
    )


def points_cube(spark: SparkSession, root: str) -> DataFrame:
    """Points over every combination of season and nationality, with subtotals and total."""
    cur = current_driver_standings(spark, root, ["points"])
    nat = latest_drivers(spark, root, ["nationality"]).select(
        F.col("id").alias("driver_id"), F.lower(trim_ws("nationality")).alias("nat"))
    j = cur.join(nat, "driver_id", "left").withColumn(
        "nationality", F.when(F.col("nat").isNull() | (F.col("nat") == ""), F.lit("unknown")).otherwise(F.col("nat")))
    cube = j.cube("season", "nationality").agg(
        F.grouping("season").alias("gs"), F.grouping("nationality").alias("gn"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
        F.countDistinct("driver_id").alias("drivers"))
    return cube.select((F.col("gs") == 1).alias("all_seasons"), (F.col("gn") == 1).alias("all_nationalities"),
                       "season", "nationality", "points", "drivers")


def approx_distinct_drivers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct drivers per season estimated with HyperLogLog++ (relative error ``rsd``)."""
    recs = feed_records(spark, root, DRIVER_STANDINGS, ["season", "driver_id"], meta=())
    return (recs.filter(F.col("season").isNotNull()).groupBy("season")
            .agg(F.approx_count_distinct("driver_id", rsd).cast("double").alias("drivers_estimate")))


def approx_points_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of current points per season (rank error 1/accuracy)."""
    cur = current_driver_standings(spark, root, ["points"]).filter(F.col("points").isNotNull())
    q = F.percentile_approx("points", [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("season").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return agg.select("season", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "n")


def standings_joined_entities(spark: SparkSession, root: str) -> DataFrame:
    """Current driver standings with driver and team attributes; unknown references keep the row."""
    cur = current_driver_standings(spark, root, ["position", "points", "team_id", "driver_name"])
    drivers = latest_drivers(spark, root, ["nationality", "birthdate"]).withColumnRenamed("id", "driver_id")
    teams = latest_teams(spark, root, ["base"]).select(F.col("id").alias("team_id"), F.col("base").alias("team_base"))
    j = cur.join(drivers.select("driver_id", "nationality", "birthdate"), "driver_id", "left")
    j = j.join(teams, "team_id", "left")
    return j.select("season", "driver_id", "position", "points", "team_id", "driver_name",
                    "nationality", "birthdate", "team_base")


UPSERT_DRIVER_COLUMNS = ["season", "driver_id", "position", "points", "wins", "behind", "team_id", "fetched_at"]
UPSERT_TEAM_COLUMNS = ["season", "team_id", "position", "points", "team_name", "fetched_at"]


def driver_standing_updates(spark: SparkSession, root: str) -> DataFrame:
    """Driver standing records with non-null season and driver, ready to merge."""
    recs = feed_records(spark, root, DRIVER_STANDINGS, ["season", "driver_id", "position", "points", "wins",
                                                        "behind", "team_id"],
                        meta=("response_id", "fetched_at"), with_position=True)
    return recs.filter(F.col("season").isNotNull() & F.col("driver_id").isNotNull())


def team_standing_updates(spark: SparkSession, root: str) -> DataFrame:
    """Team standing records with non-null season and team, ready to merge."""
    recs = feed_records(spark, root, TEAM_STANDINGS, ["season", "team_id", "position", "points", "team_name"],
                        meta=("response_id", "fetched_at"), with_position=True)
    return recs.filter(F.col("season").isNotNull() & F.col("team_id").isNotNull())


def upsert_driver_standings(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge driver standing fetches into the current standings table keyed by (season, driver)."""
    table = KeyedTable(spark, path or run_folder(spark, "driver_standings"), ["season", "driver_id"],
                       period=F.col("season").cast("string"))
    table.merge(driver_standing_updates(spark, root))
    return table.read().select(*UPSERT_DRIVER_COLUMNS)


def upsert_team_standings(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge team standing fetches into the current team standings table keyed by (season, team)."""
    table = KeyedTable(spark, path or run_folder(spark, "team_standings"), ["season", "team_id"],
                       period=F.col("season").cast("string"))
    table.merge(team_standing_updates(spark, root))
    return table.read().select(*UPSERT_TEAM_COLUMNS)


def weekly_points_timeline(spark: SparkSession, root: str, season: int = 2025) -> DataFrame:
    """Each driver's points at the end of every week of a season, for a line chart without gaps.

    Weeks start on Monday (``week``). A driver's line begins with the first week in which the
    driver was seen and ends with the last in which anyone was; in between, weeks without a
    fetch repeat the points of the week before (``observed`` false, ``gained`` 0).
    """
    seen = feed_records(spark, root, DRIVER_STANDINGS, ["season", "driver_id", "points"], with_position=True)
    seen = seen.where((F.col("season") == season) & F.col("driver_id").isNotNull() & F.col("points").isNotNull())
    day = F.to_date("fetched_at")
    seen = seen.select("*", F.date_sub(day, F.weekday(day)).alias("seen_week")).withColumn("pos", -F.col("pos"))
    weekly = latest_per_key(seen, ["driver_id", "seen_week"])
    by_driver = Window.partitionBy("driver_id").orderBy("seen_week")  # at most one row a week
    last = weekly.agg(F.max("seen_week").alias("last_week"))
    spans = weekly.select("driver_id", "seen_week", "points", (F.col("points") - F.lag("points").over(by_driver)).alias("change"),
                          F.date_sub(F.lead("seen_week").over(by_driver), 7).alias("until"))
    weeks = F.sequence("seen_week", F.coalesce("until", "last_week"), F.expr("interval 7 days"))
    observed = F.col("week") == F.col("seen_week")
    return spans.join(F.broadcast(last), F.lit(True)).select("*", F.explode(weeks).alias("week")).select(  # ``last`` is one row
        "driver_id", "week", "points", F.when(observed, F.col("change")).otherwise(0.0).alias("gained"), observed.alias("observed"))
