"""Ranked search against scores of every document, worked out one by one. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import ranked_search

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def _ranking(docs, items, k):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in _terms(text))
            scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score}
    return found


def _sample(rng):
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x_y", "A1", " ", "½"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice((0, 1, 3, 20, 80))))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(1000, 1100)]  # a quarter of all rows are copies
    docs += [(2**60, None), (2**60 + 1, ""), (2**60 + 2, "w1 " * 50_000), (-5, "w59-w58")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)] + [(90, None), (91, "nowhere"), (92, docs[7][1])]
    return docs, items


def test_ranking_matches_all_scores(spark, monkeypatch):
    docs, items = _sample(random.Random(2))
    df = spark.createDataFrame(docs, DOCS).withColumn("item_id", F.lit(1)).withColumn("score", F.lit("x")).repartition(5)
    asked = spark.createDataFrame(items + items[:3] + [(None, "w1")], ITEMS)
    expected = _ranking(docs, items, 10)
    assert {tuple(r) for r in ranked_search.rank_documents(df, asked).collect()} == expected
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 300)  # several passes
    assert {tuple(r) for r in ranked_search.rank_documents(df, asked).collect()} == expected
    assert ranked_search.rank_documents(df.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(df, asked.limit(0)).count() == 0


def test_interval_bounds_hold_and_are_scores_of_single_documents():
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 50, (6, 40)) * (rng.random((6, 40)) < 0.4)
    terms, documents = np.nonzero(scores)
    index = ranked_search.Index(terms, documents, scores[terms, documents], 40)
    queries = ranked_search.Queries([(0, "a b c d e f"), (1, "b b d")])
    totals = np.array([scores.sum(axis=0), 2 * scores[1] + scores[3]])
    for a in range(40):
        for b in range(a + 1, 41):
            bound, top = index.bounds(queries, np.arange(2), np.array([a, a]), np.array([b, b]))
            assert (bound >= totals[:, a:b].max(axis=1)).all()
            assert b > a + 1 or (bound == totals[:, a]).all()
            assert ((a <= top) & (top < b) | (bound == 0)).all()


def test_search_finds_the_best_of_a_block():
    rng = np.random.default_rng(4)
    scores = rng.integers(0, 9, (5, 300)) * (rng.random((5, 300)) < 0.5)
    terms, documents = np.nonzero(scores)
    index = ranked_search.Index(terms, documents, scores[terms, documents], 300)
    queries = ranked_search.Queries([(0, "a b c d e")])
    ids = rng.permutation(300)
    for at_once in (1, 7, 1000):
        _, found, score = ranked_search.search(index, queries, ids, np.zeros(1, int), 10, at_once)
        expected = sorted(zip(-scores.sum(axis=0), ids))[:10]
        assert list(zip(-score, ids[found])) == expected
