"""The metric views as stored tables, kept up to date from newly landed responses.

A batch of responses can change only the groups its records belong to: a
season's leaders, a driver's career, a team's trend, a circuit's activity. Just
these groups are worked out again, from the current records stored so far and
the batch, and compared with what the tables hold. The differences are written
as a change set and merged.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.merge import KeyedTable
from pitwall.plans import views
from pitwall.plans.feeds import CIRCUITS, DRIVER_STANDINGS, RACES, TEAM_STANDINGS
from pitwall.session import run_folder
from pitwall.sources.files import read_parquet, write_parquet
from pitwall.sources.responses import feed_records, read_all_responses

#: What the views read: feed, key and other columns of each table of current records.
RECORDS = {
    "current_driver_standings": (DRIVER_STANDINGS, ["season", "driver_id"], ["driver_name", "team_name", "points", "wins", "position"]),
    "current_team_standings": (TEAM_STANDINGS, ["season", "team_id"], ["points", "position"]),
    "current_races": (RACES, ["id"], ["circuit_id", "status", "fastest_lap_driver_id", "season"]),
    "latest_circuits": (CIRCUITS, ["id"], ["name"]),
}


@dataclass(frozen=True)
class Metric:
    """A view, its key, and the column whose value a record shares with every row it can change."""

    sql: str
    key: list[str]
    group: str
    reads: dict[str, str]  # table of current records -> its column that holds the group


METRICS = {
    "season_leaders": Metric(views.SEASON_LEADERS_SQL, ["season", "rank"], "season", {"current_driver_standings": "season"}),
    "driver_careers": Metric(views.DRIVER_CAREERS_SQL, ["driver_id"], "driver_id", {"current_driver_standings": "driver_id"}),
    "team_trends": Metric(views.TEAM_TRENDS_SQL, ["team_id", "season"], "team_id", {"current_team_standings": "team_id"}),
    "circuit_activity": Metric(views.CIRCUIT_ACTIVITY_SQL, ["circuit_id"], "circuit_id", {"current_races": "circuit_id", "latest_circuits": "id"}),
}

#: Tables whose records can move from one group of a metric to another.
MOVING = {table for metric in METRICS.values() for table, column in metric.reads.items() if column not in RECORDS[table][1]}


def _same(a: Column, b: Column, kind: str) -> Column:
    """Equal, two nulls included; sums of doubles may differ by rounding."""
    if kind != "double":
        return a.eqNullSafe(b)
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def changes_between(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``after`` that are new or differ, and keys that are gone, with ``outcome`` saying which."""
    values = [(name, kind) for name, kind in after.dtypes if name not in key]
    rows = [df.select(*key, F.struct(*[name for name, _ in values]).alias(side)) for df, side in [(before, "before"), (after, "after")]]
    same = reduce(Column.__and__, [_same(F.col(f"before.{name}"), F.col(f"after.{name}"), kind) for name, kind in values])
    outcome = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted").when(~same, "updated")
    return rows[0].join(rows[1], key, "full").select(*key, "after.*", outcome.alias("outcome")).where("outcome is not null")


class MetricTables:
    """The four metric tables under ``path`` and the current records they are made from.

    Batches can be applied in any order and more than once; the tables end up the
    same. A batch that was interrupted is completed by applying it again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.records = {name: KeyedTable(spark, f"{path}/records/{name}", key, period=F.col("season").cast("string") if "season" in key else None)
                        for name, (_, key, _) in RECORDS.items()}
        self.tables = {name: KeyedTable(spark, f"{path}/tables/{name}", metric.key, order=["applied"]) for name, metric in METRICS.items()}

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read().where("not deleted").drop("applied", "deleted")

    def _changes(self, name: str, batch: dict[str, DataFrame], replaced: dict[str, DataFrame], current: dict[str, DataFrame]) -> DataFrame:
        metric = METRICS[name]
        # The groups that records are in now, and those that records have moved away from.
        touched = [rows[table].select(F.col(column).alias(metric.group)) for table, column in metric.reads.items() for rows in (batch, replaced)]
        touched = reduce(DataFrame.unionByName, touched).distinct()
        for table, column in metric.reads.items():
            current[table].join(touched.withColumnRenamed(metric.group, column), column, "left_semi").createOrReplaceTempView(table)
        after = self.spark.sql(metric.sql)
        before = self.read(name).join(touched, metric.group, "left_semi") if self.tables[name].exists() else after.limit(0)
        return changes_between(before, after, metric.key)

    def _apply(self, name: str, changes: DataFrame, path: str) -> None:
        write_parquet(changes, path)
        changes, table = read_parquet(self.spark, path, changes.schema), self.tables[name]
        if not table.exists() or not changes.isEmpty():
            table.merge(changes.select("*", F.lit(table.last_version() + 1).alias("applied"), (F.col("outcome") == "deleted").alias("deleted"))
                        .drop("outcome"))

    def apply(self, records: dict[str, DataFrame], changes: str) -> None:
        """Bring all tables up to date with newly landed records; each table's change set goes to a folder in ``changes``.

        The records are merged once, and the metrics read the result. It is published last: until then a repeated run
        still finds what the records change.
        """
        with ThreadPoolExecutor(len(METRICS)) as pool:  # small jobs that don't wait for one another
            merged = dict(zip(RECORDS, pool.map(lambda name: self.records[name].prepare(records[name], keep_replaced=name in MOVING), RECORDS)))
            batch, replaced, current = ({name: self.records[name].read(version, rows) for name, (_, version) in merged.items()}
                                        for rows in ("updates", "replaced", "parts"))
            planned = {name: self._changes(name, batch, replaced, current) for name in METRICS}
            list(pool.map(lambda name: self._apply(name, planned[name], f"{changes}/{name}"), METRICS))
        for name, prepared in merged.items():
            self.records[name].publish(prepared)


def landed_records(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """The records that the metric tables are made from, parsed once and stored by ``month`` of landing."""
    staged = {}
    for name, (feed, key, columns) in RECORDS.items():
        records = feed_records(spark, root, feed, key + columns, meta=("response_id", "fetched_at", "landed_at"), with_position=True).dropna(subset=key)
        # Of records with one key in a response the last counts.
        records = records.select("*", F.trunc("landed_at", "month").alias("month")).drop("landed_at").withColumn("pos", -F.col("pos"))
        write_parquet(records, f"{out}/{name}", partition_by=["month"])
        staged[name] = read_parquet(spark, f"{out}/{name}", records.schema)
    return staged


def landing_months(spark: SparkSession, root: str) -> list[date]:
    """Every calendar month in which a response landed, usable or not."""
    landed = read_all_responses(spark, root, ["landed_at"], feeds=[feed for feed, _, _ in RECORDS.values()])
    return sorted(r[0] for r in landed.select(F.trunc("landed_at", "month")).distinct().collect() if r[0])


def maintain_metric_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the metric tables month by month from what landed, and report what each month changed."""
    out = out or run_folder(spark, "metrics")
    staged, months, tables = landed_records(spark, root, f"{out}/landed"), landing_months(spark, root), MetricTables(spark, out)
    for month in months:
        batch = {name: df.where(F.col("month") == F.lit(month)).drop("month") for name, df in staged.items()}
        tables.apply(batch, f"{out}/changes/{month}")
    # All change sets in one scan; the months and tables themselves are put beside them, for those without a change.
    folders = [f"{out}/changes/{month}/{name}" for month in months for name in METRICS]
    place = [F.element_at(F.split("_metadata.file_path", "/"), at) for at in (-3, -2)]
    changes = spark.read.schema("outcome string").parquet(*folders).select(place[0].cast("date").alias("month"), place[1].alias("table_name"), "outcome")
    every = spark.createDataFrame([(month, name, None) for month in months for name in METRICS], changes.schema)
    return changes.unionByName(every).groupBy("month", "table_name").agg(
        *[F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in ("inserted", "updated", "deleted")])
