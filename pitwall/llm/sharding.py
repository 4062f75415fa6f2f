"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every row hashes to one of ``CELLS`` equal arcs of a ring. Each shard owns many
points (virtual nodes) on it, and a row goes to the shard of the next point
clockwise. A shard takes no more rows than its capacity; the rows beyond it
continue clockwise to the next shard with room. Only the rows counted per arc
reach the driver (``CELLS`` rows at any input size); the rows themselves are
placed by a join with that plan.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Arcs of the ring; also the number of groups in which rows are ranked.
CELLS = 4096
#: Points of each shard on the ring.
VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[tuple[int, int]]:
    """The points ``(cell, shard)`` in clockwise order; a shard's points don't depend on the other shards."""
    def at(shard: int, node: int) -> int:
        return int.from_bytes(blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big")
    points = sorted((at(s, v), s) for s in range(shards) for v in range(virtual_nodes))
    return [(p * cells >> 64, s) for p, s in points]


def place(counts: dict[int, int], shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES,
          cells: int = CELLS) -> list[dict]:
    """Deal out the rows counted per cell: ranks ``start`` to ``end - 1`` of ``cell`` go to ``shard`` from ``slot`` on.

    With ``slack`` 0 the capacities add up to the number of rows, so shard sizes
    differ by one at most. With more, a shard holds up to ``1 + slack`` times the
    mean and fewer rows leave their own shard.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) + int(slack * total / shards) for s in range(shards)]
    used = [0] * shards
    points = ring(shards, virtual_nodes, cells)
    first = [c for c, _ in points]
    pieces, waiting = [], []

    def put(cell: int, start: int, count: int, shard: int) -> int:
        n = min(count, room[shard] - used[shard])
        if n:
            pieces.append({"cell": cell, "start": start, "end": start + n, "shard": shard, "slot": used[shard]})
            used[shard] += n
        return n

    for cell, count in sorted(counts.items()):
        at = bisect_left(first, cell) % len(points)
        n = put(cell, 0, count, points[at][1])
        if n < count:
            waiting.append((cell, n, count, at))
    for cell, start, count, at in waiting:  # the overflow walks on after each shard has taken its own rows
        while start < count:
            at = (at + 1) % len(points)
            start += put(cell, start, count - start, points[at][1])
    return pieces


def shard_rows(df: DataFrame, key: list[str], shards: int, slack: float = 0.0) -> DataFrame:
    """The ``key`` columns of every row with its ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    The key columns decide a row's place on the ring. Rows equal in all of them
    are counted once with their multiplicity and dealt out one by one, so no
    group of copies has to fit into a task. Nulls are keys like any other; an
    empty table gives an empty result. The result depends on the rows alone,
    not on their order or partitioning.
    """
    names = [f"k{i}" for i in range(len(key))]
    # The hash passes over nulls, so their places are hashed too.
    where = F.xxhash64(*[F.col(n) for n in names], *[F.col(n).isNull() for n in names])
    groups = (df.select(*[F.col(k).alias(n) for k, n in zip(key, names)]).groupBy(*names).agg(F.count("*").alias("copies"))
              .withColumn("at", where).withColumn("cell", F.pmod("at", F.lit(CELLS)).cast("int")))
    counts = {r["cell"]: r["n"] for r in groups.groupBy("cell").agg(F.sum("copies").alias("n")).collect()}
    plan = df.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(place(counts, shards, slack) if counts else [])),
        "array<struct<cell:int,start:long,end:long,shard:int,slot:long>>")))
    order = Window.partitionBy("cell").orderBy("at", *names).rowsBetween(Window.unboundedPreceding, 0)
    # A row of the plan for each arc and shard that takes rows from it: a bounded table, so it is broadcast.
    return (groups.withColumn("upto", F.sum("copies").over(order)).join(F.broadcast(plan), "cell")
            .withColumn("from", F.greatest("start", F.col("upto") - F.col("copies")))
            .withColumn("to", F.least("end", "upto")).where("from < to")
            .withColumn("rank", F.explode(F.sequence("from", F.col("to") - 1)))
            .select(*[F.col(n).alias(k) for k, n in zip(key, names)], "shard",
                    (F.col("slot") + F.col("rank") - F.col("start")).alias("slot")))


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Deal all documents out to shards whose row counts differ by one at most (law ``rows``).

    ``size`` is the UTF-8 length of the text plus one, ``text_crc32`` its
    checksum; a null text counts as empty. ``grown_shard`` is null: where a row
    goes with one more shard also depends on how full the shards are.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, ["doc_id", "size", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
