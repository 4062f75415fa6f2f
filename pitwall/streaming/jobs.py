"""Structured Streaming jobs over landed responses.

All jobs read the landed tables as streams with ``fetched_at`` as event time
and an allowed lateness of seven days, keep their progress in a checkpoint
folder (so a stop and restart resumes without loss), and write through sinks
that make a replayed micro-batch harmless: the file sink's commit log, or
merges that are idempotent (newest record wins).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.merge import KeyedTable
from pitwall.plans.feeds import ALL_FEEDS, DRIVER_STANDINGS, RACES
from pitwall.plans.flatten import flat_schema
from pitwall.session import run_folder
from pitwall.sources.files import read_parquet
from pitwall.sources.raw_zone import landable
from pitwall.sources.responses import records_from
from pitwall.streaming.source import stream_responses

LATENESS = "7 days"
_EPOCH = "1970-01-01 00:00:00"


def _event_time() -> F.Column:
    """Event time for watermarks: the fetch time (stored without zone, in UTC) as a timestamp."""
    return F.concat(F.col("fetched_at").cast("string"), F.lit("Z")).cast("timestamp")


def _run(query_builder, available_now: bool = True):
    q = query_builder.trigger(availableNow=True).start() if available_now else query_builder.start()
    if available_now:
        q.awaitTermination()
    return q


def land_races_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the race landing stream: flatten newly landed race responses into ``out``.

    Redelivered responses are dropped by ``(response_id, fetched_at)`` within
    the lateness bound; rows are appended as Parquet partitioned by season
    through the file sink, whose commit log makes each batch land exactly once.
    """
    src = stream_responses(spark, root, RACES, max_files_per_trigger).withColumn("event_time", _event_time())
    once = src.withWatermark("event_time", LATENESS).dropDuplicates(["response_id", "event_time"])
    flat = records_from(once, RACES, meta=(), keep_null=True)
    w = (flat.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .partitionBy("season").outputMode("append"))
    return _run(w, available_now)


def stream_race_landing(spark: SparkSession, root: str) -> DataFrame:
    """Run the race landing stream over everything landed so far and return the races table."""
    base = run_folder(spark, "race_landing")
    land_races_stream(spark, root, f"{base}/races", f"{base}/_checkpoint")
    return read_parquet(spark, f"{base}/races", flat_schema(RACES))


def merge_stream_into(spark: SparkSession, stream: DataFrame, table: KeyedTable, checkpoint: str,
                      available_now: bool = True, output_mode: str = "append"):
    """Merge each micro-batch of ``stream`` into a keyed table (idempotent, newest wins)."""
    def merge_batch(batch: DataFrame, batch_id: int):
        table.merge(batch)
    w = (stream.writeStream.outputMode(output_mode).foreachBatch(merge_batch)
         .option("checkpointLocation", checkpoint))
    return _run(w, available_now)


STANDINGS_COLUMNS = ["season", "driver_id", "position", "points", "wins", "team_id", "fetched_at"]


def standings_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    src = stream_responses(spark, root, DRIVER_STANDINGS, max_files_per_trigger)
    recs = records_from(src, DRIVER_STANDINGS, ["season", "driver_id", "position", "points", "wins", "team_id"],
                        meta=("response_id", "fetched_at"), with_position=True)
    return recs.filter(F.col("season").isNotNull() & F.col("driver_id").isNotNull())


def stream_standings_upsert(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Merge driver standings, read as a stream, into the current standings table.

    ``base`` holds the table and the progress of the stream; give it again to go on from there.
    """
    base = base or run_folder(spark, "standings_stream")
    table = KeyedTable(spark, f"{base}/standings", ["season", "driver_id"], period=F.col("season").cast("string"))
    merge_stream_into(spark, standings_stream(spark, root), table, f"{base}/_checkpoint")
    return table.read().select(*STANDINGS_COLUMNS)


def race_status_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The newest record of every race in each week of fetches, given anew whenever it changes.

    Newest means the later fetch, then the larger response id, then the earlier
    place in the response. The state of a week is dropped once no more fetches
    of that week can arrive.
    """
    src = stream_responses(spark, root, RACES, max_files_per_trigger)
    recs = records_from(src, RACES, ["id", "season", "status", "current_lap"], meta=("response_id", "fetched_at"),
                        with_position=True)
    recs = recs.filter(F.col("id").isNotNull()).withColumn("event_time", _event_time()).withWatermark("event_time", LATENESS)
    newest = F.max_by(F.struct("season", "status", "current_lap", "fetched_at", "response_id"),
                      F.struct("fetched_at", "response_id", -F.col("pos")))
    return (recs.groupBy(F.col("id").alias("race_id"), F.window("event_time", "7 days")).agg(newest.alias("newest"))
            .select("race_id", "newest.*"))


def live_race_status_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Keep the newest state of every race from the race stream; return the state table.

    ``base`` holds the table and the progress of the stream; give it again to go on from there.
    """
    base = base or run_folder(spark, "race_status")
    table = KeyedTable(spark, f"{base}/races", ["race_id"], buckets=8)
    merge_stream_into(spark, race_status_stream(spark, root), table, f"{base}/_checkpoint", output_mode="update")
    return table.read().select("race_id", "season", "status", "current_lap", "fetched_at")


def response_windows_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    parts = []
    for feed in ALL_FEEDS:
        s = stream_responses(spark, root, feed, max_files_per_trigger)
        parts.append(s.select(F.lit(feed.name).alias("feed"), "response_id", "fetched_at", "http_status", "body"))
    allfeeds = reduce(DataFrame.unionByName, parts).withColumn("event_time", _event_time())
    allfeeds = allfeeds.withWatermark("event_time", LATENESS)
    once = allfeeds.dropDuplicates(["feed", "response_id", "event_time"])
    w = F.window("event_time", "10 minutes")
    agg = once.groupBy("feed", w.alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("http_status") == 200, 1)).alias("ok"),
        F.count(F.when(~landable(F.col("body")), 1)).alias("bad_bodies"))
    start = F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds("w.start").cast("decimal(18,6)"))
    return agg.select("feed", start.alias("window_start"),
                      "responses", "ok", "bad_bodies")


def response_rate_windows(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Responses per feed in ten-minute windows of fetch time, counted from the streams.

    Window counts are upserted as they change (update mode), so the table is
    complete once the input has been read; a window stops changing once the
    watermark passes its end plus the allowed lateness. ``base`` holds the table
    and the progress of the stream; give it again to go on from there.
    """
    base = base or run_folder(spark, "response_windows")
    table = KeyedTable(spark, f"{base}/windows", ["feed", "window_start"], order=("batch_id",),
                       period=F.date_format("window_start", "yyyy-MM"))

    def merge_batch(batch: DataFrame, batch_id: int):
        table.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
    w = (response_windows_stream(spark, root).writeStream.outputMode("update")
         .foreachBatch(merge_batch).option("checkpointLocation", f"{base}/_checkpoint"))
    _run(w)
    return table.read().select("feed", "window_start", "responses", "ok", "bad_bodies")
