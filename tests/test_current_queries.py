import math
from collections import defaultdict

import pytest

import brute
from pitwall.plans import races, standings, views


def _pts(rec):
    return brute.as_double(rec.get("points"))


def test_team_points_share(spark, sf):
    cur = brute.current_standings(sf)
    per = defaultdict(float)
    for (season, _), rec in cur.items():
        team = brute.as_long(brute.get(rec, "team.id"))
        if team is None:
            continue
        per[(season, team)] += _pts(rec) or 0.0
    got = {(r.season, r.team_id): (r.points, r.share) for r in standings.team_points_share(spark, sf).collect()}
    assert set(got) == set(per)
    totals = defaultdict(float)
    for (s, _), p in per.items():
        totals[s] += p
    for k, p in per.items():
        assert got[k][0] == pytest.approx(p)
        if totals[k[0]]:
            assert got[k][1] == pytest.approx(p / totals[k[0]])


def test_cumulative_points(spark, sf):
    cur = brute.current_standings(sf)
    by_driver = defaultdict(list)
    for (season, d), rec in cur.items():
        by_driver[d].append((season, _pts(rec)))
    want = {}
    for d, seasons in by_driver.items():
        run = 0.0
        for season, p in sorted(seasons):
            run += p or 0.0
            want[(d, season)] = run
    got = {(r.driver_id, r.season): r.cumulative for r in standings.cumulative_driver_points(spark, sf).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_season_leaders(spark, sf):
    cur = brute.current_standings(sf)
    by_season = defaultdict(list)
    for (season, d), rec in cur.items():
        p = _pts(rec)
        w = brute.as_long(rec.get("wins"))
        by_season[season].append(((p is None, -(p or 0)), (w is None, -(w or 0)), d))
    want = {}
    for s, rows in by_season.items():
        for i, (_, _, d) in enumerate(sorted(rows)[:3]):
            want[(s, i + 1)] = d
    got = {(r.season, r.rank): r.driver_id for r in views.season_leaders(spark, sf).collect()}
    assert got == want


def test_driver_team_moves(spark, odd):
    cur = brute.current_standings(odd)
    by_driver = defaultdict(list)
    for (season, d), rec in cur.items():
        t = brute.as_long(brute.get(rec, "team.id"))
        if t is not None:
            by_driver[d].append((season, t))
    want = set()
    for d, seq in by_driver.items():
        seq.sort()
        for (s0, t0), (s1, t1) in zip(seq, seq[1:]):
            if t0 != t1:
                want.add((d, s0, s1, t0, t1))
    got = {tuple(r) for r in standings.driver_team_moves(spark, odd).collect()}
    assert got == want


def test_weather_by_circuit(spark, sf):
    cur = brute.current_races(sf)
    want = defaultdict(set)
    for rid, rec in cur.items():
        if rec.get("status") == "Completed":
            want[(brute.as_long(brute.get(rec, "circuit.id")), rec.get("weather") or "unknown")].add(rid)
    got = {(r.circuit_id, r.weather): r.races for r in races.weather_by_circuit(spark, sf).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_fastest_lap_seconds_parsing(spark, sf):
    got = races.fastest_lap_seconds(spark, sf).collect()
    cur = brute.current_races(sf)
    best = {}
    for rid, rec in cur.items():
        t = brute.get(rec, "fastest_lap.time")
        if not isinstance(t, str):
            continue
        t = t.strip()
        if ":" in t:
            m, s = t.split(":", 1)
            secs = int(m) * 60 + float(s)
        else:
            secs = float(t)
        key = (brute.as_long(brute.get(rec, "circuit.id")), brute.as_long(rec.get("season")))
        if key not in best or (secs, rid) < best[key]:
            best[key] = (secs, rid)
    assert {(r.circuit_id, r.season): (round(r.best_seconds, 6), r.race_id) for r in got} == \
        {k: (round(v[0], 6), v[1]) for k, v in best.items()}


def test_race_status_history(spark, odd):
    want = {}
    for r, _, rec in brute.records(brute.once(brute.rows(odd, "race_responses"))):
        if rec is None or brute.as_long(rec.get("id")) is None or rec.get("status") is None:
            continue
        k = (brute.as_long(rec["id"]), rec["status"])
        f = r["fetched_at"]
        lo, hi, n = want.get(k, (f, f, 0))
        want[k] = (min(lo, f), max(hi, f), n + 1)
    got = {(r.race_id, r.status): (r.first_seen, r.last_seen, r.observations)
           for r in races.race_status_history(spark, odd).collect()}
    assert got == want


def test_approx_quantiles_within_rank_error(spark, sf):
    cur = brute.current_standings(sf)
    by_season = defaultdict(list)
    for (season, _), rec in cur.items():
        p = _pts(rec)
        if p is not None:
            by_season[season].append(p)
    for r in standings.approx_points_quantiles(spark, sf).collect():
        vals = sorted(by_season[r.season])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - exact) <= tol for k in ranks)
