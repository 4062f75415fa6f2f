"""From flat Parquet datasets to a catalog, a modelled database and table checks.

The flat datasets are registered as catalog tables in a *raw* database; the
*modelled* database receives one table per entity, with the per-season
slices of races and standings combined into one table each, stored as tables
created from queries.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.checks import column_profiles, merge_profiles, preview, verify_table
from pitwall.operators.combine import combine_seasons as stack_seasons
from pitwall.plans.feeds import ALL_FEEDS, FEEDS, FLAT_TABLE, RACES, Feed
from pitwall.plans.flatten import flat_schema, flatten_feed, flatten_to, read_flat
from pitwall.session import checkpoint_root, run_folder
from pitwall.sources.catalog import create_table_as, is_registered, query_tables, register_table
from pitwall.sources.files import overwrite_partitions, read_parquet

RAW_DB = "feeds_raw"
MODEL_DB = "feeds_model"
SEASONAL = ("race", "driver_standing", "team_standing")


def flatten_all(spark: SparkSession, root: str, out: str, feeds=ALL_FEEDS) -> dict:
    """Flatten and write every feed under ``out``; returns flat table name -> path."""
    paths = {}
    for feed in feeds:
        path = f"{out}/{FLAT_TABLE[feed.name]}"
        flatten_to(spark, root, feed, path)
        paths[FLAT_TABLE[feed.name]] = path
    return paths


def register_flat_tables(spark: SparkSession, paths: dict, database: str = RAW_DB) -> None:
    by_table = {FLAT_TABLE[f.name]: f for f in ALL_FEEDS}
    for name, path in paths.items():
        register_table(spark, database, name, path, partitioned=bool(by_table[name].partition_by))


def flat_folder(spark: SparkSession, root: str) -> str:
    """Where the registered flat tables of a source folder lie."""
    return f"{checkpoint_root(spark).rstrip('/')}/flat-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def register_catalog(spark: SparkSession, root: str, database: str = RAW_DB) -> DataFrame:
    """Flatten every feed, register each dataset as a catalog table and report rows and columns.

    The flat tables of a source folder always go to the same place, so that
    registering them again refreshes their rows and leaves the tables as they are.
    """
    out = flat_folder(spark, root)
    paths = flatten_all(spark, root, out)
    register_flat_tables(spark, paths, database)
    rows = []
    for name in paths:
        t = spark.table(f"{database}.{name}")
        rows.append(t.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(t.columns)).alias("column_count")))
    return reduce(DataFrame.unionByName, rows)


def season_slices(spark: SparkSession, feed: Feed, path: str) -> list:
    """Each season partition of a written flat table, read on its own (season added back)."""
    seasons = [r[0] for r in spark.read.parquet(path).select("season").distinct().collect()]

    def read_slice(s):
        folder = "__HIVE_DEFAULT_PARTITION__" if s is None else str(s)
        return spark.read.parquet(f"{path}/season={folder}").withColumn("season", F.lit(s).cast("bigint"))
    # Each read lists its folder and reads a footer on the driver; run them side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        return list(pool.map(read_slice, seasons))


def combined_season_table(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """The per-season slices of a flat table cast to common types and stacked, repeats kept."""
    return stack_seasons(season_slices(spark, feed, path), flat_schema(feed))


def combine_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Stack the per-season slices of races and standings; rows per combined table and season."""
    out = run_folder(spark, "seasons")
    parts = []
    for name in SEASONAL:
        feed = FEEDS[name]
        paths = flatten_all(spark, root, out, [feed])
        combined = combined_season_table(spark, feed, paths[FLAT_TABLE[name]])
        parts.append(combined.groupBy("season").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(FLAT_TABLE[name]).alias("table_name"), "season", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def build_modelled_database(spark: SparkSession, root: str, model_db: str = MODEL_DB) -> DataFrame:
    """Create the modelled database: seasons combined, dimensions copied, each stored from its query.

    The database of the registered flat tables is neither read nor changed.
    """
    out = run_folder(spark, "model")
    paths = flatten_all(spark, root, f"{out}/raw")
    by_table = {FLAT_TABLE[f.name]: f for f in ALL_FEEDS}
    report = []
    for name, path in paths.items():
        feed = by_table[name]
        if feed.name in SEASONAL:
            df = combined_season_table(spark, feed, path)
        else:
            df = read_flat(spark, feed, path)
        create_table_as(spark, df, model_db, name, f"{out}/model/{name}")
        t = spark.table(f"{model_db}.{name}")
        report.append(t.agg(F.count(F.lit(1)).alias("row_count"),
                            F.countDistinct(feed.id_column).alias("distinct_ids"))
                      .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids"))
    return reduce(DataFrame.unionByName, report)


# Example ad hoc query over the registered raw tables: races and standings rows per season.
ADHOC_EXAMPLE_SQL = """
SELECT r.season, r.races, d.standings, t.team_standings
FROM (SELECT season, count(*) AS races FROM races GROUP BY season) r
LEFT JOIN (SELECT season, count(*) AS standings FROM driver_rankings GROUP BY season) d USING (season)
LEFT JOIN (SELECT season, count(*) AS team_standings FROM team_rankings GROUP BY season) t USING (season)
"""


def adhoc_catalog_sql(spark: SparkSession, root: str, sql: str = ADHOC_EXAMPLE_SQL, database: str | None = None) -> DataFrame:
    """Run the given SQL over the registered tables of ``database``.

    Without a database the raw catalog is asked. Its tables stay as they are if they
    hold the responses under ``root``; seasonal tables that it lacks are built first.
    """
    if database is None:
        database, out = RAW_DB, flat_folder(spark, root)
        absent = [FEEDS[n] for n in SEASONAL if not is_registered(spark, database, FLAT_TABLE[n], f"{out}/{FLAT_TABLE[n]}")]
        register_flat_tables(spark, flatten_all(spark, root, out, absent), database)
    return query_tables(spark, sql, database=database)


PREVIEW_COLUMNS = ["id", "season", "date", "status", "type", "circuit_id", "competition_id",
                   "fastest_lap_driver_id", "current_lap", "total_laps"]


def preview_races(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First ``n`` flat race rows in a fixed order (all ten columns ascending, nulls first)."""
    flat = flatten_feed(spark, root, RACES).select(*PREVIEW_COLUMNS)
    return preview(flat, n, PREVIEW_COLUMNS)


def verify_flat_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct race ids and nulls per column of the written flat races table."""
    flat = flatten_to(spark, root, RACES, run_folder(spark, "races"))
    return verify_table(flat, "id")


SLICE_COLUMNS = ["id", "season", "date", "status", "circuit_id", "competition_id", "fastest_lap_driver_id",
                 "fastest_lap_time", "total_laps", "weather"]


def read_season_slice(spark: SparkSession, root: str, season: int = 2019, path: str | None = None) -> DataFrame:
    """One season read back from the season-partitioned races table (only its folder is scanned)."""
    if path is None:
        path = run_folder(spark, "races")
        flatten_to(spark, root, RACES, path)
    return read_flat(spark, RACES, path).filter(F.col("season") == season).select(*SLICE_COLUMNS)


def reload_season_partition(spark: SparkSession, root: str, season: int = 2025, path: str | None = None) -> DataFrame:
    """Rebuild one season of the partitioned races table from the responses; other seasons untouched."""
    if path is None:
        path = run_folder(spark, "races")
        flatten_to(spark, root, RACES, path)
    fresh = flatten_feed(spark, root, RACES).filter(F.col("season") == season)
    overwrite_partitions(fresh, path, ["season"])
    table = read_flat(spark, RACES, path)
    return table.groupBy("season").agg(F.count(F.lit(1)).alias("row_count"))


#: A stored profile of one column in one season.
PROFILE_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in [
    ("season", T.LongType()), ("column_name", T.StringType()), ("row_count", T.LongType()), ("nulls", T.LongType()),
    ("distinct_values", T.BinaryType())]])


def profile_seasons(races: DataFrame, path: str) -> None:
    """Store the column profiles of the seasons in ``races`` at ``path``; profiles of other seasons stay."""
    overwrite_partitions(column_profiles(races, "season"), path, ["season"])


def profile_races_by_season(spark: SparkSession, root: str, season: int = 2025, out: str | None = None) -> DataFrame:
    """Rows, nulls and distinct values of every column of the races table, by season and in total.

    All seasons are profiled once. After ``season`` is reloaded only its rows are read again;
    totals are merged from the stored profiles. Distinct counts are estimates. A table without
    rows has no profile.
    """
    out = out or run_folder(spark, "profiled_races")
    races = flatten_to(spark, root, RACES, f"{out}/races")
    profile_seasons(races, f"{out}/profiles")
    reload_season_partition(spark, root, season, f"{out}/races")
    profile_seasons(read_flat(spark, RACES, f"{out}/races").filter(F.col("season") == season), f"{out}/profiles")
    stored = read_parquet(spark, f"{out}/profiles", PROFILE_SCHEMA)
    total = merge_profiles(stored).withColumn("season", F.lit(None).cast("bigint"))
    lines = stored.withColumn("all_seasons", F.lit(False)).unionByName(total.withColumn("all_seasons", F.lit(True)))
    return lines.select("all_seasons", "season", "column_name", "row_count", "nulls",
                        F.hll_sketch_estimate("distinct_values").cast("double").alias("distinct_estimate"))
