"""Strengths of players from paired comparisons (the Bradley-Terry model), fitted by joins and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import run_folder
from pitwall.sources.files import stored

#: Steps go this many times as far as plain minorise-maximise steps, which halves their number; 2 would no longer settle.
STEP_LENGTH = 1.9


def rating_changes(pairs: DataFrame, ratings: DataFrame, prior: float) -> DataFrame:
    """How far a plain step moves each rating.

    Both sides of the joins are shuffled: a broadcast would pass all ratings through the driver in every step.
    """
    strength = F.exp("rating")
    others = ratings.select(F.col("player").alias("other"), strength.alias("other_strength"))
    both = pairs.drop("wins").join(others.hint("merge"), "other").join(ratings.hint("merge"), "player")
    expected = both.groupBy("player", "wins", "games", "rating").agg(F.sum(F.col("n") / (strength + F.col("other_strength"))).alias("weight"))
    best = F.log((F.col("wins") + prior) / (F.col("weight") + 2 * prior / (strength + 1)))
    return expected.select("player", "wins", "games", "rating", (best - F.col("rating")).alias("change"))


def paired_comparison_ratings(games: DataFrame, prior: float = 1.0, tolerance: float = 1e-3, max_steps: int = 1000) -> DataFrame:
    """Rating and number of games of everyone in ``games`` (``winner``, ``loser``).

    The chance that a beats b is ``1 / (1 + exp(b's rating - a's rating))``. Everyone also wins and
    loses ``prior`` games against an average player of rating 0, so that players who never
    lost get finite ratings. Fitting ends when no plain step would change a rating by ``tolerance``.

    Each step is written to the shared work folder and read back.
    """
    folder = run_folder(games.sparkSession, "ratings")
    won = games.groupBy("winner", "loser").agg(F.count("*").alias("n"))
    sides = won.select(F.col("winner").alias("player"), F.col("loser").alias("other"), "n", F.col("n").alias("wins")).unionByName(
        won.select(F.col("loser").alias("player"), F.col("winner").alias("other"), "n", F.lit(0).cast("long").alias("wins")))
    pairs = stored(sides.groupBy("player", "other").agg(F.sum("n").alias("n"), F.sum("wins").alias("wins")), f"{folder}/pairs")
    players = pairs.groupBy("player").agg(F.sum("wins").alias("wins"), F.sum("n").alias("games"))
    ratings = stored(players.withColumn("rating", F.lit(0.0)), f"{folder}/start")
    for number in range(max_steps):
        step = stored(rating_changes(pairs, ratings, prior), f"{folder}/step-{number}")
        ratings = step.select("player", "wins", "games", (F.col("rating") + STEP_LENGTH * F.col("change")).alias("rating"))
        if (step.agg(F.max(F.abs("change"))).first()[0] or 0.0) < tolerance:
            return ratings.select("player", "rating", "games")
    raise RuntimeError(f"ratings did not settle in {max_steps} steps")
