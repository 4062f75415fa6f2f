"""Analytics over the races feed: current race states, history, calendars and joins.

Races are fetched per season page again and again and polled live, so the
*current* race is the record of the latest fetch per race id
(:func:`pitwall.plans.current.current_races`). Circuit 1 hosts a large share of
races and driver 1 sets a large share of fastest laps; every aggregate here is
a hash aggregate with a map-side partial step, so hot keys are pre-combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.numbers import json_long
from pitwall.operators.merge import KeyedTable
from pitwall.session import run_folder
from pitwall.functions.text import distance_km, iso_instant_utc, lap_seconds
from pitwall.plans.current import (
    current_races, latest_circuits, latest_competitions, latest_drivers,
)
from pitwall.plans.feeds import CIRCUITS, COMPETITIONS, DRIVER_STANDINGS, DRIVERS, RACES
from pitwall.sources.files import write_parquet
from pitwall.sources.responses import explode_records, feed_records, read_responses, record_schema, valid_documents

LIVE_POLL = "races?live=all"


def race_status_history(spark: SparkSession, root: str) -> DataFrame:
    """When each status of each race was first and last seen, and how often."""
    obs = feed_records(spark, root, RACES, ["id", "status"], meta=("response_id", "fetched_at"), with_position=True)
    obs = obs.filter(F.col("id").isNotNull() & F.col("status").isNotNull()).distinct()
    return obs.groupBy(F.col("id").alias("race_id"), "status").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"))


def races_joined_entities(spark: SparkSession, root: str) -> DataFrame:
    """Current races with circuit, competition and fastest-lap driver attributes.

    Left joins keep races whose references are missing. Dimension sides are
    one row per id; Spark picks broadcast or sort-merge from their measured size.
    """
    races = current_races(spark, root, ["season", "status", "circuit_id", "competition_id", "fastest_lap_driver_id"])
    circuits = latest_circuits(spark, root, ["name", "length"]).select(
        F.col("id").alias("circuit_id"), F.col("name").alias("circuit_name"), F.col("length").alias("circuit_length"))
    comps = latest_competitions(spark, root, ["name"]).select(
        F.col("id").alias("competition_id"), F.col("name").alias("competition_name"))
    drivers = latest_drivers(spark, root, ["name"]).select(
        F.col("id").alias("fastest_lap_driver_id"), F.col("name").alias("fastest_lap_driver_name"))
    j = (races.join(circuits, "circuit_id", "left").join(comps, "competition_id", "left")
         .join(drivers, "fastest_lap_driver_id", "left"))
    return j.select(F.col("id").alias("race_id"), "season", "status", "circuit_id", "circuit_name", "circuit_length",
                    "competition_id", "competition_name", "fastest_lap_driver_id", "fastest_lap_driver_name")


def races_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Current races by season and competition, with season subtotals and a grand total."""
    races = current_races(spark, root, ["season", "competition_id"])
    r = races.rollup("season", "competition_id").agg(
        F.grouping_id("season", "competition_id").alias("g"), F.countDistinct("id").alias("races"))
    level = F.when(F.col("g") == 0, 0).when(F.col("g") == 1, 1).otherwise(2)
    return r.select(level.cast("int").alias("level"), "season", "competition_id", "races")


def fastest_lap_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Drivers ranked by completed races in which they set the fastest lap."""
    races = current_races(spark, root, ["season", "status", "fastest_lap_driver_id"])
    done = races.filter((F.col("status") == "Completed") & F.col("fastest_lap_driver_id").isNotNull())
    per = done.groupBy(F.col("fastest_lap_driver_id").alias("driver_id")).agg(
        F.countDistinct("id").alias("fastest_laps"), F.countDistinct("season").alias("seasons"))
    names = latest_drivers(spark, root, ["name"]).select(F.col("id").alias("driver_id"), F.col("name").alias("driver_name"))
    return per.join(names, "driver_id", "left").select("driver_id", "fastest_laps", "seasons", "driver_name")


def fastest_lap_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Quickest parsed fastest lap per circuit and season, with its race and driver."""
    races = current_races(spark, root, ["circuit_id", "season", "fastest_lap_time", "fastest_lap_driver_id"])
    timed = races.withColumn("secs", lap_seconds("fastest_lap_time")).filter(F.col("secs").isNotNull())
    best = F.min(F.struct("secs", F.col("id").alias("race_id"), F.col("fastest_lap_driver_id").alias("driver_id")))
    agg = timed.groupBy("circuit_id", "season").agg(best.alias("b"), F.count(F.lit(1)).alias("races_timed"))
    return agg.select("circuit_id", "season", F.col("b.secs").alias("best_seconds"),
                      F.col("b.race_id").alias("race_id"), F.col("b.driver_id").alias("driver_id"), "races_timed")


def race_distance_km(spark: SparkSession, root: str) -> DataFrame:
    """Race distance text in kilometres, totalled per season."""
    races = current_races(spark, root, ["season", "distance"]).withColumn("km", distance_km("distance"))
    return races.groupBy("season").agg(
        F.countDistinct("id").alias("races"), F.count("km").alias("races_with_distance"),
        F.sum("km").alias("total_km"), F.avg("km").alias("average_km"))


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each season's first and last race date and its races by current status."""
    races = current_races(spark, root, ["season", "status", "date"]).withColumn("start", iso_instant_utc("date"))
    def n(status):
        return F.count(F.when(F.col("status") == status, F.lit(1))).alias(status.lower())
    return races.groupBy("season").agg(
        F.countDistinct("id").alias("races"), F.min("start").alias("first_race"), F.max("start").alias("last_race"),
        n("Completed"), n("Cancelled"), n("Scheduled"), n("Live"))


def weather_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Completed races per circuit by reported weather ('unknown' when not reported)."""
    races = current_races(spark, root, ["circuit_id", "status", "weather"]).filter(F.col("status") == "Completed")
    return races.groupBy("circuit_id", F.coalesce("weather", F.lit("unknown")).alias("weather")).agg(
        F.countDistinct("id").alias("races"))


def live_races_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per race seen in the live polls: polls, furthest lap, first and last seen."""
    raw = read_responses(spark, root, RACES, ["response_id", "request", "fetched_at", "http_status", "body"],
                         spread_out=True)
    raw = raw.filter(F.col("request") == LIVE_POLL)
    docs = valid_documents(raw, RACES, record_schema(["id", "laps.current"]))
    recs = explode_records(docs, RACES).filter(F.col("rec").isNotNull())
    recs = recs.select("response_id", "fetched_at", json_long("rec.id").alias("race_id"),
                       json_long("rec.laps.current").alias("lap"))
    return recs.groupBy("race_id").agg(
        F.countDistinct("response_id").alias("polls"), F.max("lap").alias("max_lap"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))


def competitions_without_races(spark: SparkSession, root: str) -> DataFrame:
    """Competitions that no current race belongs to."""
    comps = latest_competitions(spark, root, ["name"])
    used = current_races(spark, root, ["competition_id"]).select(F.col("competition_id").alias("id"))
    return comps.join(used, "id", "left_anti").select(F.col("id").alias("competition_id"), "name")


def _known_ids(spark, root, feed):
    return feed_records(spark, root, feed, ["id"], meta=()).filter(F.col("id").isNotNull()).distinct()


def orphan_race_references(spark: SparkSession, root: str) -> DataFrame:
    """Current races referring to a circuit, competition or driver that no feed knows."""
    races = current_races(spark, root, ["circuit_id", "competition_id", "fastest_lap_driver_id"])
    def known(feed, col):
        return _known_ids(spark, root, feed).select(F.col("id").alias(col), F.lit(True).alias("k_" + col))
    j = (races.join(known(CIRCUITS, "circuit_id"), "circuit_id", "left")
         .join(known(COMPETITIONS, "competition_id"), "competition_id", "left")
         .join(known(DRIVERS, "fastest_lap_driver_id"), "fastest_lap_driver_id", "left"))
    kinds = F.array(
        F.when(F.col("k_circuit_id").isNull(), F.struct(F.lit("circuit").alias("kind"), F.col("circuit_id").alias("missing_id"))),
        F.when(F.col("k_competition_id").isNull(), F.struct(F.lit("competition").alias("kind"), F.col("competition_id").alias("missing_id"))),
        F.when(F.col("fastest_lap_driver_id").isNotNull() & F.col("k_fastest_lap_driver_id").isNull(),
               F.struct(F.lit("driver").alias("kind"), F.col("fastest_lap_driver_id").alias("missing_id"))),
    )
    out = j.select(F.col("id").alias("race_id"), F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("o"))
    return out.select("race_id", "o.kind", "o.missing_id")


def latest_race_state(spark: SparkSession, root: str) -> DataFrame:
    """Most recent state of every race, as a current-races table would hold it."""
    table = KeyedTable(spark, run_folder(spark, "current_races"), keys=["race_id"])
    table.merge(race_state_updates(spark, root))
    return table.read().select(*RACE_STATE_COLUMNS)


RACE_STATE_COLUMNS = ["race_id", "season", "status", "current_lap", "total_laps", "fastest_lap_driver_id",
                      "fastest_lap_time", "fetched_at", "response_id"]


def race_state_updates(spark: SparkSession, root: str) -> DataFrame:
    """Race state records of valid responses, ready to merge into the current-races table."""
    recs = feed_records(spark, root, RACES, ["id", "season", "status", "current_lap", "total_laps",
                                             "fastest_lap_driver_id", "fastest_lap_time"],
                        meta=("response_id", "fetched_at"), with_position=True)
    return recs.filter(F.col("id").isNotNull()).withColumnRenamed("id", "race_id")


def race_distance_consistency(spark: SparkSession, root: str, tolerance: float = 0.05) -> DataFrame:
    """Races whose stated distance disagrees with circuit length times total laps.

    For current races with a readable distance, the circuit's length (latest
    circuit record, 'N km' or 'N m') and a total lap count, the expected
    distance is length x laps; a race is flagged when the stated distance is
    off by more than ``tolerance`` (relative). Catches wrong lap counts and
    mis-scaled distances that the feeds pass through as text.
    """
    cur = current_races(spark, root, ["season", "circuit_id", "distance", "total_laps"])
    circuits = latest_circuits(spark, root, ["length"]).select(
        F.col("id").alias("circuit_id"), distance_km("length").alias("length_km"))
    j = cur.join(circuits, "circuit_id").withColumn("distance_km", distance_km("distance"))
    j = j.filter(F.col("distance_km").isNotNull() & F.col("length_km").isNotNull()
                 & F.col("total_laps").isNotNull() & (F.col("total_laps") > 0))
    expected = F.col("length_km") * F.col("total_laps")
    j = j.withColumn("expected_km", expected).withColumn("ratio", F.col("distance_km") / F.col("expected_km"))
    return j.filter(F.abs(F.col("ratio") - 1) > tolerance).select(
        F.col("id").alias("race_id"), "season", "circuit_id", "distance_km", "length_km", "total_laps",
        "expected_km", "ratio")


def race_changes_between_exports(spark: SparkSession, root: str, old: str = "2025-07-01", new: str = "2025-08-01",
                                 out: str | None = None) -> DataFrame:
    """Races that are new or differ between two exports; the whole new rows are written to ``out`` as a change set.

    An export at a time holds each race as last fetched among the responses landed before it.
    """
    out = out or run_folder(spark, "race_changes")
    landed = feed_records(spark, root, RACES, meta=("response_id", "fetched_at", "landed_at"), with_position=True)
    landed = landed.filter(F.col("id").isNotNull() & (F.col("landed_at") < F.lit(new).cast("timestamp_ntz")))
    order = F.struct("fetched_at", "response_id", "pos")
    row = F.struct("response_id", *RACES.columns)
    # Both states in one aggregation: rows that landed later have no order for the older one.
    before = F.when(F.col("landed_at") < F.lit(old).cast("timestamp_ntz"), order)
    states = landed.groupBy("id").agg(F.max_by(row, order).alias("new"), F.max_by(row, before).alias("old"))
    differing = F.concat_ws(",", *[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in RACES.columns])
    changes = states.select(
        "new.*", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        F.when(F.col("old").isNotNull(), differing).alias("changed_columns")).filter("changed_columns is null or changed_columns <> ''")
    write_parquet(changes, out)
    return spark.read.parquet(out).select(F.col("id").alias("race_id"), "change", "changed_columns", "response_id")


def standings_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per season: the last completed race start against the last standings fetch.

    A season whose latest driver standings were fetched before its last
    completed race started has standings that miss that race (stale = true).
    """
    races = current_races(spark, root, ["season", "status", "date"]).filter(F.col("status") == "Completed")
    last_race = races.groupBy("season").agg(F.max(iso_instant_utc("date")).alias("last_completed_race"))
    fetches = feed_records(spark, root, DRIVER_STANDINGS, ["season"], meta=("fetched_at",))
    last_fetch = fetches.groupBy("season").agg(F.max("fetched_at").alias("last_standings_fetch"))
    j = last_race.join(last_fetch, "season", "full_outer")
    stale = F.coalesce(F.col("last_standings_fetch") < F.col("last_completed_race"),
                       F.col("last_standings_fetch").isNull() & F.col("last_completed_race").isNotNull())
    return j.select("season", "last_completed_race", "last_standings_fetch", stale.alias("stale"))
