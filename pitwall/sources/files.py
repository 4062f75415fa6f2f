"""Parquet sinks and sources for the flat tables."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
            break
    return p.rstrip("/")


def file_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` and the path there, for tasks that write or read single files."""
    if re.match(r"(file:)?/", path):
        return fs.LocalFileSystem(), "/" + _norm(path).lstrip("/")
    return fs.FileSystem.from_uri(path.rstrip("/"))


def refuse_overlap(df: DataFrame, target: str) -> None:
    """Raise when ``target`` holds any file the DataFrame reads.

    An overwrite deletes the target first, so writing onto a folder that
    contains the job's own input would destroy the input mid-job.
    """
    t = _norm(target)
    for f in df.inputFiles():
        src = _norm(unquote(f))  # input names arrive URL-encoded
        if src == t or src.startswith(t + "/"):
            raise ValueError(f"refusing to write to {target}: it holds input file {f}")


def write_parquet(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    Refuses a target that holds the input. With ``partition_by`` the table is
    laid out by those columns so readers of one value only open its folder.
    """
    refuse_overlap(df, path)
    if partition_by:
        # Rebalance: AQE groups rows of a partition value into few tasks and
        # splits a value that is too big, giving few, evenly sized files.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back, for loops whose plans would grow.

    Unlike a checkpoint, which keeps the size estimate of its plan, a file's size doesn't grow
    with the number of joins before it, and small partitions are written together.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with ``schema`` the columns come back in that order and type.

    Declaring the schema also fixes the type of partition columns, which would
    otherwise be inferred from folder names (``season=2019`` reads as int).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> str:
    """Replace only the partitions present in ``df``; all other partitions stay as they are."""
    refuse_overlap(df, path)
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))
    return path
