"""Approximate nearest neighbours by cross-polytope hashing.

A table rotates every unit vector (random signs and fast Hadamard transforms,
three rounds) and files it under the nearest signed axis. A query looks into
its nearest axes in each of several tables, and every vector found there is
scored exactly. Queries that find too few vectors there are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import run_folder

#: Rows of either side compared in one task; a fuller bucket is split into blocks of about this size.
BLOCK_ROWS = 20_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table`` of the rows, padded with zeros to a power of two."""
    width = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors
    rng = np.random.default_rng((table, width))
    for _ in range(3):
        x *= rng.choice((-1.0, 1.0), width)
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), width)
            half *= 2
    return x


def nearest_axes(rotated: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest signed axes of each row, nearest first; axis ``i`` is ``2 i``, its opposite ``2 i + 1``."""
    both = np.stack((rotated, -rotated), axis=2).reshape(len(rotated), -1)
    return np.argsort(-both, axis=1, kind="stable")[:, :n]


def _buckets(df: DataFrame, tables: int, axes: int) -> DataFrame:
    """Rows ``(dim, hash_table, bucket, id, vector)``, one for each table and each of the ``axes`` nearest axes."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch["vector"].map(len)):
                vectors = np.stack(rows["vector"].to_numpy()).astype(float)
                for table in range(tables):
                    found = nearest_axes(rotate(vectors, table), axes)
                    yield pd.DataFrame({
                        "dim": dim, "hash_table": table, "bucket": found.ravel(), "id": rows["id"].repeat(found.shape[1]),
                        "vector": rows["vector"].repeat(found.shape[1])})
    return df.mapInPandas(hashed, f"dim int, hash_table int, bucket int, id long, vector {df.schema['vector'].dataType.simpleString()}")


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def best_in_block(queries: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` largest cosines of each query among ``points``, ties to smaller ids; never the query's own id."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(points):
        points = points.sort_values("id")
        # Beyond k + 1 copies of a vector, no further copy can be among the k best.
        points = points[points.groupby(points["vector"].map(lambda v: v.tobytes())).cumcount() <= k]
        p, pid = _unit(np.stack(points["vector"].to_numpy()).astype(float)), points["id"].to_numpy()
        for at in range(0, len(queries), 256):
            part = queries.iloc[at:at + 256]
            q, qid = _unit(np.stack(part["vector"].to_numpy()).astype(float)), part["id"].to_numpy()
            near = np.where(qid[:, None] == pid, -np.inf, q @ p.T)
            least = -np.partition(-near, min(k, len(pid)) - 1, axis=1)[:, min(k, len(pid)) - 1]
            i, j = np.nonzero((near >= least[:, None] - 1e-9) & (near > -np.inf))
            # Matrix products round differently from place to place; this sum gives equal vectors equal scores.
            found = pd.DataFrame({"query_id": qid[i], "vec_id": pid[j], "score": (q[i] * p[j]).sum(axis=1)})
            found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
            for name, values in out.items():
                values.append(found[name])
    return pd.DataFrame({name: np.concatenate(v) if v else [] for name, v in out.items()})


def nearest(df: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding",
            tables: int = 6, probes: int = 16) -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``is_query`` picks: ``query_id, rank, vec_id, score``.

    ``score`` is the cosine in double precision. Ranks start at 1; equal scores
    are ranked by smaller id. More ``tables`` and ``probes`` find more of the true
    neighbours and compare more vectors. A query has fewer than ``k`` rows only where
    there are fewer other vectors.

    Null, empty and zero vectors, vectors with a null or non-finite component and
    rows without an id take no part. An id that occurs more than once counts
    once, with its smallest vector. Only vectors of equal length are compared.
    An empty table gives an empty result; other columns are ignored.
    """
    v = F.col("vector")
    rows = (df.where(F.col(vec_id).isNotNull())
            .select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector"), is_query.alias("is_query"))
            .where(F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")))
    bucket = ["dim", "hash_table", "bucket"]
    points = _buckets(rows.select("id", "vector"), tables, 1)
    queries = _buckets(rows.where("is_query").select("id", "vector"), tables, probes)

    def compared(queries: DataFrame, points: DataFrame) -> DataFrame:
        """The best of each bucket, compared in blocks."""
        def blocks(side: DataFrame, name: str) -> DataFrame:
            return side.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

        # One row for each table and axis, so the sizes are broadcast.
        sizes = F.broadcast(blocks(points, "point_blocks").join(blocks(queries, "query_blocks"), bucket))

        def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
            return (side.join(sizes, bucket).withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)))
                    .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other).cast("long") - 1)))
                    .select(*bucket, "point_blocks", "query_blocks", "id", "vector"))

        key = [*bucket, "point_blocks", "query_blocks"]
        return (dealt(queries, "query_blocks", "point_blocks").groupBy(*key)
                .cogroup(dealt(points, "point_blocks", "query_blocks").groupBy(*key))
                .applyInPandas(lambda q, p: best_in_block(q, p, k), "query_id long, vec_id long, score double").distinct())

    spark, folder = df.sparkSession, run_folder(df.sparkSession, "neighbours")
    compared(queries, points).write.parquet(folder)
    found = spark.read.parquet(folder)
    enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    few = rows.where("is_query").join(enough, "id", "left_anti").select("id", "vector")
    if not few.isEmpty():
        one = [F.size("vector").alias("dim"), F.lit(-1).alias("hash_table"), F.lit(0).alias("bucket"),
               F.col("id").alias("id"), F.col("vector").alias("vector")]
        found = found.unionByName(compared(few.select(*one), rows.select(*one))).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, searched among all."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
