"""SimHash groups against all pairs. All texts are made up for the tests."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64

from pitwall.llm import simhash


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, distance=2):
    """Smallest id reached by each, by looking at all pairs."""
    label, changed = dict(zip(prints, prints)), True
    near = [(i, j) for i, j in itertools.combinations(prints, 2) if (prints[i] ^ prints[j]).bit_count() <= distance]
    while changed:
        changed = False
        for i, j in near:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return label


def test_components_match_all_pairs(spark):
    rng = random.Random(6)
    docs = [(0, None), (1, ""), (2, " \t"), (3, "One  TWO"), (4, "one two"), (5, "É x y z"), (6, "one"), (7, "w " * 100_000)]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice((2, 30, 400)))]
        for _ in range(8):  # chains of ever more changed copies
            docs.append((len(docs), " ".join(words)))
            words[rng.randrange(len(words))] = "new"
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"fingerprint": F.lit("x"), "label": F.lit(0)}).repartition(4)
    prints = {i: _fingerprint(t) for i, t in docs}
    label = _components(prints)
    got = {r[0]: (r[1], r[2]) for r in simhash.simhash_components(df).collect()}
    assert got == {i: (f"{prints[i]:016x}", label[i]) for i in prints}
    assert simhash.simhash_components(df.limit(0)).count() == 0


def test_large_groups_are_divided_without_losing_links(spark):
    rng = random.Random(7)
    centre, prints = rng.getrandbits(64), set()
    while len(prints) < 700:  # a cloud of fingerprints around one
        value = centre
        for _ in range(rng.randint(0, 7)):
            value ^= 1 << rng.randrange(64)
        prints.add(value)
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long").repartition(3)
    expected = _components({p: p for p in prints})
    for group in (20, 100_000):
        links = [(r[0] % 2**64, r[1] % 2**64) for r in simhash.near_fingerprints(df, 2, group).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        label = {p: p for p in prints}
        for _ in range(60):
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        assert label == expected


def test_thresholds_are_the_cheapest_that_miss_no_pair():
    rng = random.Random(1)
    for _ in range(50):
        n, distance = rng.randint(1, 4), rng.randint(0, 3)
        costs = [[0.0, *(rng.random() for _ in range(distance + 1))] for _ in range(n)]
        every = [sum(c[t + 1] for c, t in zip(costs, ts)) for ts in itertools.product(range(-1, distance + 1), repeat=n)
                 if sum(t + 1 for t in ts) == distance + 1]
        cost, chosen = simhash.thresholds(costs, distance)
        assert abs(cost - min(every)) < 1e-12 and sum(t + 1 for t in chosen) == distance + 1


def test_correlated_bits_share_a_part_and_constant_ones_are_passed_over():
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 2, (2000, 64), dtype=np.uint64)
    bits[:, 10:20] = bits[:, 9:10]  # ten copies of one bit
    bits[:, 40:60] = 0
    parts = simhash.correlated_parts(bits.astype(float), 4)
    assert any(set(range(40, 56)) >= set(p) or set(p) <= set(range(40, 60)) for p in parts)
    values = (bits << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    looked_at = {b for part, _ in simhash.plan(values, 10**6, 2) for b in part}
    assert len(looked_at & set(range(40, 60))) < 20
