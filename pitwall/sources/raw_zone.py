"""The raw zone: one landed JSON document per file, grouped by feed.

Landing writes every body that is exactly one JSON object, unchanged, as its
own file under ``<root>/feed=<feed>/part=<task>/``. A JSON reader in multi-line mode reads
one document per file, so keeping one document per file is what makes the zone
readable without silent loss. The tasks write the files in place, each into
folders of its own since a folder takes one new file at a time, and list them
in ``<root>/_files``, so no step moves or lists all files by itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.files import file_store, refuse_overlap
from pitwall.sources.responses import json_object

#: Bytes of bodies that a task reading the zone hands on together.
READ_TOGETHER = 8 << 20


def landable(body) -> F.Column:
    """True when the body parses as one JSON object."""
    return json_object(body, T.MapType(T.StringType(), T.StringType())).isNotNull()


def land_responses(df: DataFrame, root: str) -> DataFrame:
    """Write each landable body of ``df`` (columns ``feed``, ``response_id``, ``body``, ...) as
    its own file under ``root/feed=<feed>/``; return the rows that cannot be landed with a reason.

    ``df`` should hold each response once. The write replaces the zone, so a
    rerun over the same input gives the same set of documents.
    """
    tagged = df.withColumn("__ok", landable(F.col("body")))
    good = tagged.filter(F.col("__ok")).select("feed", "body")
    refuse_overlap(good, root)
    spark = df.sparkSession
    # An overwrite without rows clears the zone.
    (spark.createDataFrame([], "feed string, body string").write.mode("overwrite").partitionBy("feed")
          .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(root))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = file_store(root)
        task, number, feeds = TaskContext.get().partitionId(), 0, set()
        unfinished = f".{uuid.uuid4().hex}"  # another attempt at the same task has its own
        for batch in batches:
            names = []
            for feed, body in zip(batch.column("feed").to_pylist(), batch.column("body")):
                own = f"feed={feed}/part={task}"
                if feed not in feeds:
                    store.create_dir(f"{folder}/{own}")
                    feeds.add(feed)
                names.append(f"{own}/{number}.txt")
                with store.open_output_stream(f"{folder}/{own}/{unfinished}") as out:
                    out.write(body.as_buffer())
                    out.write(b"\n")
                store.move(f"{folder}/{own}/{unfinished}", f"{folder}/{names[-1]}")
                number += 1
            yield pa.RecordBatch.from_arrays([batch.column("feed"), pa.array(names, pa.string())], ["feed", "name"])

    # Every task writes its own bodies into the feed folders; no shuffle is
    # needed, and a large feed is written by as many tasks as it has splits.
    good.select("feed", F.col("body").cast("binary").alias("body")).mapInArrow(write, "feed string, name string").write.parquet(f"{root}/_files")
    blank = F.regexp_replace(F.col("body"), r"\s", "") == ""
    return tagged.filter(~F.col("__ok")).drop("__ok").withColumn(
        "reason", F.when(blank, F.lit("blank")).otherwise(F.lit("unparseable")))


def read_landed_bodies(spark: SparkSession, root: str) -> DataFrame:
    """The landed documents as ``(feed, body)``, each exactly as it was landed."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = file_store(root)
        for batch in batches:
            feeds, bodies, size = [], [], 0
            for feed, name in zip(batch.column("feed").to_pylist(), batch.column("name").to_pylist()):
                with store.open_input_stream(f"{folder}/{name}") as file:
                    bodies.append(file.read()[:-1])
                feeds.append(feed)
                size += len(bodies[-1])
                if size >= READ_TOGETHER:
                    yield pa.RecordBatch.from_arrays([pa.array(feeds, pa.string()), pa.array(bodies, pa.binary())], ["feed", "body"])
                    feeds, bodies, size = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(feeds, pa.string()), pa.array(bodies, pa.binary())], ["feed", "body"])

    files = spark.read.schema("feed string, name string").parquet(f"{root}/_files")
    files = files.repartition(4 * spark.sparkContext.defaultParallelism)  # the list is short, the files it names are not
    return files.mapInArrow(read, "feed string, body binary").select("feed", F.col("body").cast("string").alias("body"))


def read_json_documents(spark: SparkSession, paths, schema=None) -> DataFrame:
    """Read whole-file JSON documents; infer a nested schema unless one is given.

    With a declared schema the read skips the inference pass and fails fast on
    a truncated document instead of silently yielding no rows.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.json(paths)
