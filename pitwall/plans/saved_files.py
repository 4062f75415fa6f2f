"""Flat tables from JSON files: the raw zone's one document a file, and files that hold several."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.latest import latest_per_key
from pitwall.plans.feeds import ALL_FEEDS, RACES
from pitwall.plans.flatten import flat_schema, read_flat, write_flat
from pitwall.plans.quality import land_raw_responses
from pitwall.session import run_folder
from pitwall.sources.files import read_parquet, write_parquet
from pitwall.sources.raw_zone import read_landed_bodies
from pitwall.sources.responses import feed_records, json_object, records_from

FLAT_NAMES = {"competition": "competitions", "circuit": "circuits", "team": "teams", "driver": "drivers", "race": "races",
              "driver_standing": "driver_rankings", "team_standing": "team_rankings"}


def rebuild_from_raw_zone(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the responses as JSON files, rebuild all flat tables from these files alone and report what they gave."""
    out = out or run_folder(spark, "rebuilt")
    zone = f"{out}/raw"
    land_raw_responses(spark, root, zone)
    # Each file is opened once; the tables are made from this copy of what the files hold.
    write_parquet(read_landed_bodies(spark, zone), f"{out}/documents", partition_by=["feed"])
    documents = read_parquet(spark, f"{out}/documents", T.StructType([T.StructField("body", T.StringType()), T.StructField("feed", T.StringType())]))
    has_array = json_object(F.col("body"), T.StructType([T.StructField("response", T.ArrayType(T.StringType()))]))["response"].isNotNull()
    report = None
    for feed in ALL_FEEDS:
        name, own = FLAT_NAMES[feed.name], documents.filter(F.col("feed") == feed.name)
        write_flat(records_from(own, feed, meta=(), keep_null=True, status_ok=False), feed, f"{out}/flat/{name}")
        key = "id" if "id" in feed.columns else feed.name.removesuffix("_standing") + "_id"
        files = own.agg(F.count(F.lit(1)).alias("files"), F.count_if(~F.coalesce(has_array, F.lit(False))).alias("unused_files"))
        rows = read_flat(spark, feed, f"{out}/flat/{name}").agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(key).alias("distinct_ids"))
        line = files.join(rows, F.lit(True)).select(F.lit(name).alias("table_name"), "*")  # one row each
        report = line if report is None else report.unionByName(line)
    return report


def split_documents(content: str) -> tuple[list[str], str]:
    """The JSON objects that follow one another in a text, and what is left where no whole object begins."""
    found, at, decoder = [], 0, json.JSONDecoder()
    while True:
        start = at
        while start < len(content) and content[start] in " \t\r\n":
            start += 1
        try:
            if content[start:start + 1] != "{":
                break
            end = decoder.raw_decode(content, start)[1]
        except (ValueError, RecursionError):
            break
        found.append(content[start:end])
        at = end
    return found, content[at:] if start < len(content) else ""


def flatten_race_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flat races from files in which several responses were saved one after another.

    Written under ``out``: ``races``, and ``quarantine`` with the unreadable rest of a file.
    """
    out = out or run_folder(spark, "race_files")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file_id, content in zip(batch["file_id"], batch["content"]):
                documents, rest = split_documents(content)
                rows += [(file_id, i, text, None) for i, text in enumerate(documents, 1)]
                if rest:
                    rows.append((file_id, None, None, rest))
            yield pd.DataFrame(rows, columns=["file_id", "document", "body", "rest"]).astype({"document": "Int32"})

    files = spark.read.parquet(f"{root.rstrip('/')}/race_files.parquet").select("file_id", "content")
    write_parquet(files.mapInPandas(split, "file_id long, document int, body string, rest string"), f"{out}/documents")
    documents = spark.read.parquet(f"{out}/documents")
    write_parquet(documents.filter("rest is not null").select("file_id", "rest"), f"{out}/quarantine")
    races = records_from(documents.filter("body is not null"), RACES, meta=("file_id", "document"), keep_null=True, with_position=True,
                         status_ok=False)
    write_parquet(races.select("file_id", "document", (F.col("pos") + 1).cast("int").alias("element"), *RACES.columns), f"{out}/races")
    return spark.read.parquet(f"{out}/races")


def backfill_races_from_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current races from responses and from files saved by hand, whichever saw a race last.

    A race is taken whole from one record; ``source``, ``source_id`` and ``seen_at`` say which, and
    ``only_in_files`` marks races that no response holds. At equal times a response wins. The
    table is written by season to ``out/races``.
    """
    out = out or run_folder(spark, "filled_races")

    def last_seen(records: DataFrame, source: str) -> DataFrame:
        last = latest_per_key(records.where("id is not null").withColumn("pos", -F.col("pos")), "id", ["seen_at", "source_id"])
        return last.select("id", F.struct(*RACES.columns, "seen_at", F.lit(source).alias("source"), "source_id").alias(source))

    fetched = feed_records(spark, root, RACES, with_position=True).withColumnsRenamed({"fetched_at": "seen_at", "response_id": "source_id"})
    uploads = spark.read.parquet(f"{root.rstrip('/')}/race_files.parquet").select("file_id", F.col("uploaded_at").alias("seen_at")).distinct()
    saved = flatten_race_files(spark, root, f"{out}/files").join(uploads, "file_id").withColumnRenamed("file_id", "source_id")
    saved = saved.withColumn("pos", F.col("document") * F.lit(1 << 32) + F.col("element"))

    both = last_seen(fetched, "response").join(last_seen(saved, "file"), "id", "full")
    file_wins = F.col("response").isNull() | F.coalesce(F.col("file.seen_at") > F.col("response.seen_at"), F.lit(False))
    races = both.select(F.when(file_wins, F.col("file")).otherwise(F.col("response")).alias("race"), F.col("response").isNull().alias("only_in_files"))
    races = races.select("race.*", "only_in_files")
    write_parquet(races, f"{out}/races", partition_by=["season"])
    return read_parquet(spark, f"{out}/races", T.StructType(flat_schema(RACES).fields + races.schema.fields[len(RACES.columns):]))
