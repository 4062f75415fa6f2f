"""Graph analytics over teammates in the current standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.graph import connected_components, weighted_pagerank_by_groups
from pitwall.plans.current import current_driver_standings


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of drivers linked by ever having been teammates.

    Each (season, team) links its drivers through a star on its smallest
    driver id -- the same connectivity as all teammate pairs with edges linear
    in the roster, never quadratic.
    """
    cur = current_driver_standings(spark, root, ["team_id"])
    nodes = cur.select(F.col("driver_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    teams = cur.filter(F.col("team_id").isNotNull() & F.col("driver_id").isNotNull())
    hub = teams.groupBy("season", "team_id").agg(F.min("driver_id").alias("hub"))
    edges = teams.join(hub, ["season", "team_id"]).select(F.col("driver_id").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(nodes, edges)
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(size, "label").select(F.col("id").alias("driver_id"), F.col("label").alias("component_id"),
                                             "component_size")


def driver_head_to_head_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of drivers over "beaten on points by a teammate" links (loser -> winner)."""
    cur = current_driver_standings(spark, root, ["team_id", "points"])
    nodes = cur.select(F.col("driver_id").alias("node")).filter(F.col("node").isNotNull()).distinct()
    members = (cur.filter(F.col("team_id").isNotNull() & F.col("driver_id").isNotNull())
               .select(F.struct("season", "team_id").alias("group"), F.col("driver_id").alias("node"),
                       F.col("points").alias("score")))
    # Drivers without a team still take part as nodes (no links).
    members = members.unionByName(nodes.select(F.lit(None).cast(members.schema["group"].dataType).alias("group"),
                                               "node", F.lit(None).cast("double").alias("score")))
    ranks = weighted_pagerank_by_groups(members)
    return ranks.select(F.col("node").alias("driver_id"), F.col("rank").alias("score"))
