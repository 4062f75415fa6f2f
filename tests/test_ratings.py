"""Driver ratings against a dense fit of the same model, and models against plain counts."""

import math
from collections import defaultdict

import numpy as np
import pytest

import brute
from pitwall.operators.ratings import paired_comparison_ratings, rating_changes


def _dense_fit(games, prior=1.0):
    """Newton's method on the penalised likelihood of all games."""
    players = sorted({p for game in games for p in game})
    place = {p: i for i, p in enumerate(players)}
    a, b = np.array([[place[w], place[x]] for w, x in games]).T
    x = np.zeros(len(players))
    for _ in range(50):
        lost, own = 1 / (1 + np.exp(x[a] - x[b])), 1 / (1 + np.exp(-x))
        slope = np.bincount(a, lost, len(x)) - np.bincount(b, lost, len(x)) + prior * (1 - 2 * own)
        curve = np.diag(2 * prior * own * (1 - own))
        for i, j, c in zip(a, b, lost * (1 - lost)):
            curve[[i, j], [i, j]] += c
            curve[[i, j], [j, i]] -= c
        x += np.linalg.solve(curve, slope)
    return dict(zip(players, x))


def test_ratings_agree_with_a_dense_fit(spark):
    # Made-up games: 1 never loses, 5 and 6 play only each other.
    games = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 2), (3, 4), (5, 6), (5, 6), (6, 5)]
    found = paired_comparison_ratings(spark.createDataFrame(games, "winner long, loser long"), tolerance=1e-6).collect()
    assert {r.player: r.rating for r in found} == pytest.approx(_dense_fit(games), abs=1e-4)
    assert {r.player: r.games for r in found} == {1: 3, 2: 4, 3: 4, 4: 1, 5: 3, 6: 3}
    assert paired_comparison_ratings(spark.createDataFrame([], "winner long, loser long")).isEmpty()


def test_a_step_sends_no_ratings_through_the_driver(spark):
    pairs = spark.createDataFrame([(1, 2, 3, 2), (2, 1, 3, 1)], "player long, other long, n long, wins long")
    ratings = spark.createDataFrame([(1, 2, 3, 0.0), (2, 1, 3, 0.0)], "player long, wins long, games long, rating double")
    step = rating_changes(pairs, ratings, 1.0)
    assert {r.player: r.change for r in step.collect()} == pytest.approx({1: math.log(3 / 2.5), 2: math.log(2 / 2.5)})
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
