"""Tables for a dashboard that links them by id: each entity once, and no reference without a match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.latest import latest_per_key
from pitwall.plans.feeds import CIRCUITS, COMPETITIONS, DRIVER_STANDINGS, DRIVERS, RACES, TEAM_STANDINGS, TEAMS, Feed
from pitwall.plans.flatten import flat_schema, read_flat, write_flat
from pitwall.session import run_folder
from pitwall.sources.files import write_parquet
from pitwall.sources.responses import feed_records, read_responses

#: Name, feed and key of each table. A table comes after those that refer to it.
TABLES = [
    ("races", RACES, ["id"]),
    ("driver_rankings", DRIVER_STANDINGS, ["season", "driver_id"]),
    ("team_rankings", TEAM_STANDINGS, ["season", "team_id"]),
    ("circuits", CIRCUITS, ["id"]),
    ("competitions", COMPETITIONS, ["id"]),
    ("teams", TEAMS, ["id"]),
    ("drivers", DRIVERS, ["id"]),
]

#: Columns that refer to the id of each dimension table.
REFERENCES = {
    "circuits": [("races", "circuit_id")],
    "competitions": [("races", "competition_id"), ("circuits", "competition_id")],
    "teams": [("driver_rankings", "team_id"), ("team_rankings", "team_id")],
    "drivers": [("races", "fastest_lap_driver_id"), ("driver_rankings", "driver_id")],
}


def latest_records(spark: SparkSession, root: str, feed: Feed, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """The latest record of each full key, with its ``response_id``; of several in one response the last."""
    records = feed_records(spark, root, feed, columns, with_position=True).dropna(subset=key)
    return latest_per_key(records.withColumn("pos", -F.col("pos")), key)


def _referred(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Every id of dimension ``name`` that another table refers to, once."""
    ids = [tables[table].select(F.col(column).alias("id")) for table, column in REFERENCES.get(name, [])]
    return reduce(DataFrame.unionByName, ids).where("id is not null").distinct()


def check_reporting_model(tables: dict[str, DataFrame]) -> None:
    """Raise an error if a key occurs twice or a reference finds no row."""
    faults = []
    for name, _, key in TABLES:
        repeated = tables[name].groupBy(*key).count().where("count > 1")
        faults.append(repeated.select(F.concat(F.lit(f"{name} holds a key twice: "), F.to_json(F.struct(*key))).alias("fault")))
        if name in REFERENCES:
            lost = _referred(tables, name).join(tables[name], "id", "left_anti")
            faults.append(lost.select(F.concat(F.lit(f"{name} lacks id "), F.col("id").cast("string")).alias("fault")))
    if found := reduce(DataFrame.unionByName, faults).first():
        raise ValueError(found["fault"])


def build_reporting_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write four dimension and three fact tables of current records under ``out``, and report their rows.

    An id that a table refers to but no feed describes gets a row of its own in
    its dimension, null except for the id, so that a dashboard's links lose
    nothing; ``added_ids`` counts these rows. Keys and references are checked in the
    written tables. Records without a full key are left out.
    """
    out = out or run_folder(spark, "reporting")
    work = run_folder(spark, "undescribed")
    tables, report = {}, []
    for name, feed, key in TABLES:
        rows = latest_records(spark, root, feed, key).select(*feed.columns)
        added = spark.createDataFrame([], "id long")
        if name in REFERENCES:
            _referred(tables, name).join(rows.select("id"), "id", "left_anti").write.parquet(f"{work}/{name}")
            added = spark.read.parquet(f"{work}/{name}")
            rows = rows.unionByName(added, allowMissingColumns=True)
        write_flat(rows.select(*[F.col(f.name).cast(f.dataType) for f in flat_schema(feed)]), feed, f"{out}/{name}")
        tables[name] = read_flat(spark, feed, f"{out}/{name}")
        report.append(tables[name].agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(added.count()).cast("long").alias("added_ids")))
    check_reporting_model(tables)
    return reduce(DataFrame.unionByName, report)


def archive_superseded_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the landed responses into those that current records come from and those that can move to cheaper storage.

    ``out/needed`` and ``out/archive`` each hold a table per feed, laid out and named like the
    landed ones, so every job that reads landed responses also reads either folder. Together they
    hold each response once. Returns the needed responses and how many current records each holds.
    """
    out = out or run_folder(spark, "archive")
    report = []
    for _, feed, key in TABLES:
        counts = latest_records(spark, root, feed, key, key).groupBy("response_id").agg(F.count("*").alias("current_records"))
        write_parquet(counts, f"{out}/counts/{feed.name}")
        # Read back, its size is known: a short list goes to the bodies, a long one is joined by a shuffle.
        counts = spark.read.parquet(f"{out}/counts/{feed.name}")
        landed = read_responses(spark, root, feed, once=True)
        write_parquet(landed.join(counts, "response_id", "left_semi"), f"{out}/needed/{feed.table}.parquet")
        write_parquet(landed.join(counts, "response_id", "left_anti"), f"{out}/archive/{feed.table}.parquet")
        report.append(counts.select(F.lit(feed.name).alias("feed"), "response_id", "current_records"))
    return reduce(DataFrame.unionByName, report)
