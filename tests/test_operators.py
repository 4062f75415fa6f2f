import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.functions.text import distance_km, iso_instant_utc, lap_seconds, name_normal_form, ymd_date
from pitwall.operators.asof import asof_join
from pitwall.operators.graph import connected_components, weighted_pagerank_by_groups


def test_text_parsers(spark):
    rows = [("1:26.116", "305.066 km", "2019-03-17T05:10:00+00:00", "1990-07-01"),
            (" 58.9 ", "5412 M", "2019-03-17T07:10:00+02:00", " 1990-07-02 "),
            ("1:2x", "n/a", "2019-13-17T05:10:00+00:00", "1990-02-30"),
            (None, None, None, None)]
    df = spark.createDataFrame(rows, "t string, d string, i string, b string")
    got = df.select(lap_seconds("t").alias("t"), distance_km("d").alias("d"), iso_instant_utc("i").alias("i"),
                    ymd_date("b").alias("b")).collect()
    assert got[0].t == pytest.approx(86.116) and got[0].d == pytest.approx(305.066)
    assert got[0].i == dt.datetime(2019, 3, 17, 5, 10) and got[1].i == dt.datetime(2019, 3, 17, 5, 10)
    assert got[1].t == pytest.approx(58.9) and got[1].d == pytest.approx(5.412)
    assert got[1].b == dt.date(1990, 7, 2)
    assert (got[2].t, got[2].d, got[2].i, got[2].b) == (None, None, None, None)
    assert (got[3].t, got[3].d, got[3].i, got[3].b) == (None, None, None, None)


def test_name_normal_form(spark):
    # Made-up names: case, spacing and a compatibility ligature differ only cosmetically.
    df = spark.createDataFrame([("  Ann  Smith ", "ann smith"), ("ﬁnn", "FINN"), ("Bo", "Bob")], "a string, b string")
    got = [r[0] for r in df.select(name_normal_form("a") == name_normal_form("b")).collect()]
    assert got == [True, True, False]


def test_asof_join_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    base = dt.datetime(2025, 1, 1)
    left = [(i, int(rng.integers(0, 3)), base + dt.timedelta(hours=int(rng.integers(0, 24 * 20)))) for i in range(200)]
    right = [(int(rng.integers(0, 3)), base + dt.timedelta(hours=int(rng.integers(0, 24 * 20))), int(j), float(j))
             for j in range(300)]
    right.append((1, left[0][2], 999, 999.0))  # same instant as a left row: not "before" it
    ldf = spark.createDataFrame(left, "lid long, k long, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "k long, t timestamp_ntz, o long, v double")
    got = {r.lid: (r.asof_time, r.asof_v) for r in
           asof_join(ldf, rdf, "k", "t", "t", "o", ["v"]).collect()}
    for lid, k, t in left:
        cands = [(rt, o, v) for rk, rt, o, v in right if rk == k and rt < t]
        want = (max(cands)[0], max(cands)[2]) if cands else (None, None)
        assert got[lid] == want


def test_connected_components(spark):
    edges = [(1, 2), (2, 3), (4, 5), (7, 7)]
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.label for r in connected_components(nodes, e).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}


def test_components_of_pairs_and_stars_take_no_round(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "id long")
    edges = spark.createDataFrame([(1, 2), (5, 3), (3, 4), (7, 6), (6, 7)], "src long, dst long")
    got = {r.id: r.label for r in connected_components(nodes, edges, max_iter=1).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 6}


def test_pagerank_of_one_order_settles_after_its_length(spark):
    df = spark.createDataFrame([("g", 1, 1.0), ("g", 2, 2.0), ("g", 3, 3.0)], "group string, node long, score double")
    got = {r.node: r.rank for r in weighted_pagerank_by_groups(df, max_iter=5).collect()}
    first, second = 1.0, 1.0 + 0.85 / 2
    third = 1.0 + 0.85 / 2 + 0.85 * second
    assert [got[n] for n in (1, 2, 3)] == pytest.approx([x / (first + second + third) for x in (first, second, third)], abs=1e-12)


def test_pagerank_matches_dense_power_iteration(spark):
    # Groups of members with scores; within a group lower scores link to every higher one.
    members = [("g1", 1, 1.0), ("g1", 2, 5.0), ("g1", 3, 5.0), ("g2", 2, 1.0), ("g2", 4, 9.0),
               ("g3", 3, 2.0), ("g3", 1, 7.0), ("g3", 5, None), ("g4", 6, 3.0)]
    df = spark.createDataFrame(members, "group string, node long, score double")
    got = {r.node: r.rank for r in weighted_pagerank_by_groups(df).collect()}
    nodes = sorted({m[1] for m in members})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    by_g = defaultdict(list)
    for g, node, s in members:
        if s is not None:
            by_g[g].append((node, s))
    for g, ms in by_g.items():
        for a, sa in ms:
            for b, sb in ms:
                if sa < sb:
                    w[idx[a], idx[b]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        nxt = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for i in range(n):
            if out[i] > 0:
                nxt += 0.85 * r[i] * w[i] / out[i]
        done = np.abs(nxt - r).sum() < 1e-12
        r = nxt
        if done:
            break
    for node in nodes:
        assert got[node] == pytest.approx(r[idx[node]], abs=1e-8)
    assert sum(got.values()) == pytest.approx(1.0)


def test_asof_join_keeps_left_rows_without_key_or_time(spark):
    day = dt.datetime(2025, 1, 2)
    left = spark.createDataFrame([(1, 7, day), (2, None, day), (3, 7, None)], "race long, k long, t timestamp_ntz")
    right = spark.createDataFrame([(7, dt.datetime(2025, 1, 1), 1, 5.0), (None, dt.datetime(2025, 1, 1), 2, 6.0)],
                                  "k long, u timestamp_ntz, o long, p double")
    got = asof_join(left, right, "k", "t", "u", "o", ["p"])
    assert sorted((r.race, r.asof_p) for r in got.collect()) == [(1, 5.0), (2, None), (3, None)]


def test_conform_to_serving_schema(spark):
    from pyspark.sql import types as T
    from pitwall.sources.jdbc import conform_to_schema
    df = spark.createDataFrame([(1, "2019", None)], "id long, season string, weather string")
    target = T.StructType([T.StructField("ID", T.IntegerType()), T.StructField("SEASON", T.LongType()),
                           T.StructField("WEATHER", T.StringType()), T.StructField("EXTRA", T.DoubleType())])
    out = conform_to_schema(df, target)
    assert out.columns == ["ID", "SEASON", "WEATHER", "EXTRA"]
    assert tuple(out.first()) == (1, 2019, None, None)
    with pytest.raises(ValueError):
        conform_to_schema(df.withColumn("nope", F.lit(1)), target)


def test_connected_components_long_chain(spark):
    # A path of 300 nodes plus a separate triangle: min-label propagation would
    # need 300 rounds; star contraction needs a logarithmic number.
    edges = [(i, i + 1) for i in range(300)] + [(400, 401), (401, 402), (402, 400)]
    nodes = spark.createDataFrame([(i,) for i in list(range(301)) + [400, 401, 402, 500]], "id long")
    got = {r.id: r.label for r in connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, 400: 400, 401: 400, 402: 400, 500: 500}


def test_trimming_covers_unicode_white_space(spark):
    from pitwall.functions.numbers import json_double, json_long
    from pitwall.functions.text import trim_ws
    # Made-up values padded with tabs, newlines and no-break spaces.
    df = spark.createDataFrame([("\t 12.5\u00a0", "\n5412 M\u00a0", "\u00a0Spain\u2003", "25.0 ")],
                               "p string, d string, c string, n string")
    r = df.select(json_double("p").alias("p"), distance_km("d").alias("d"), trim_ws("c").alias("c"),
                  json_long("n").alias("n"), json_long(F.lit("12.5")).alias("frac")).first()
    assert (r.p, r.d, r.c, r.n, r.frac) == (12.5, pytest.approx(5.412), "Spain", 25, None)
