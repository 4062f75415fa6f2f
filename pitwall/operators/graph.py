"""Graph algorithms as iterative DataFrame jobs: connected components and PageRank.

Each iteration is a join plus an aggregate; lineage is cut with a stored table
(reliable, in the shared checkpoint folder) so that long loops neither grow
their plans nor lose work when an executor dies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import run_folder
from pitwall.sources.files import stored


def _neighbours(edges: DataFrame) -> DataFrame:
    """Both directions of every edge: one row per (node, neighbour)."""
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    # Every neighbour larger than u is linked to the smallest node of u's neighbourhood.
    nb = _neighbours(edges)
    low = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (nb.filter(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # u and every neighbour not larger than u are linked to the smallest of them.
    nb = _neighbours(edges).filter(F.col("v") <= F.col("u"))
    low = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = nb.join(low, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    linked = linked.unionByName(low.select(F.col("u").alias("src"), F.col("m").alias("dst")))
    return linked.filter(F.col("src") != F.col("dst")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either has one edge, to the smaller node in its middle, or is such a middle itself."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out")).unionByName(edges.select(F.col("dst").alias("node"), F.lit(0).alias("out")))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.count("*").alias("all"))
    return not nodes.agg(F.bool_or((F.col("out") > 0) & (F.col("all") > 1))).first()[0]


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 200) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes``: column ``id``; ``edges``: columns ``src``, ``dst`` (undirected).
    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    every component into a star around its smallest node in a logarithmic
    number of rounds; each round keeps the edge count at most the input's.
    Edges that form such stars already, such as single pairs, take no round.
    """
    folder = run_folder(edges.sparkSession, "components")
    e = edges.filter(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    e = stored(e, f"{folder}/round-0")
    for number in range(1, max_iter + 1):
        if _are_stars(e):
            break
        e = stored(_small_star(_large_star(e)), f"{folder}/round-{number}")
    else:
        raise RuntimeError(f"components did not settle in {max_iter} rounds")
    return (nodes.select("id").distinct().join(e.withColumnsRenamed({"src": "id", "dst": "label"}), "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))


def weighted_pagerank_by_groups(members: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                                max_iter: int = 1000) -> DataFrame:
    """PageRank on the graph where, inside each group, every member links to every
    member with a strictly greater score, with weight 1 per group shared.

    ``members``: ``group, node, score`` (score may be null: such a member links
    and is linked in no comparison of that group). Edges are never listed: a
    node's out-weight is the number of group mates above it, and what a node
    receives in a group is a running sum over the mates below it, so each
    iteration is a window over groups and an aggregate, linear in the members.
    Nodes without out-links spread their rank uniformly, just as jumps do, so
    that part only scales all ranks alike: it is left out of the steps and made
    up for at the end, where ranks are brought to a sum of 1. Rank then leaves the
    steps at such nodes, and they settle sooner. Iteration stops when the L1 change is below ``tol``.
    """
    folder = run_folder(members.sparkSession, "pagerank")
    m = members.filter(F.col("score").isNotNull())
    # Rank of each member's score within its group: equal scores share a rank.
    m = m.withColumn("r", F.dense_rank().over(Window.partitionBy("group").orderBy("score")))
    above = F.count(F.lit(1)).over(Window.partitionBy("group").orderBy("r").rangeBetween(1, Window.unboundedFollowing))
    m = stored(m.withColumn("above", above).select("group", "node", "r", "above"), f"{folder}/members")
    # Each node with its out-weight (mates above it, over all its groups).
    outw = m.groupBy("node").agg(F.sum("above").alias("outw"))
    info = stored(members.select("node").distinct().join(outw, "node", "left")
                  .select("node", F.coalesce("outw", F.lit(0)).cast("double").alias("outw")), f"{folder}/nodes")
    n = info.count()
    base = (1.0 - damping) / n if n else 0.0
    ranks = info.select("node", "outw", F.lit(base).alias("rank"))
    below = Window.partitionBy("group").orderBy("r").rangeBetween(Window.unboundedPreceding, -1)
    for number in range(max_iter):
        per_edge = ranks.filter(F.col("outw") > 0).select("node", (F.col("rank") / F.col("outw")).alias("per_edge"))
        flow = (m.join(per_edge, "node", "left")
                .withColumn("inflow", F.coalesce(F.sum("per_edge").over(below), F.lit(0.0)))
                .groupBy("node").agg(F.sum("inflow").alias("inflow")))
        # The step keeps the previous rank beside the new one, so the L1 change
        # is read from the written step alone.
        step = (ranks.join(flow, "node", "left")
                .select("node", "outw", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                        F.col("rank").alias("old")))
        new = stored(step, f"{folder}/step-{number}")
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"), F.sum("rank").alias("total")).first()
        ranks = new.drop("old")
        if not n or stats["delta"] < tol * stats["total"]:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_iter} steps")
    return ranks.select("node", (F.col("rank") / F.lit(stats["total"])).alias("rank"))
