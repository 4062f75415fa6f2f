import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

import brute
from pitwall.plans import flatten, modelling, standings
from pitwall.plans.feeds import DRIVER_STANDINGS, RACES, TEAM_STANDINGS
from pitwall.streaming import jobs


def _pts(rec):
    return brute.as_double(rec.get("points"))


def test_standings_as_of_race(spark, sf):
    races = brute.current_races(sf)
    obs = defaultdict(list)
    for r, pos, rec in brute.records(brute.rows(sf, "driver_standing_responses")):
        if rec is None or brute.as_long(rec.get("season")) != 2025:
            continue
        obs[brute.as_long(brute.get(rec, "driver.id"))].append((r["fetched_at"], r["response_id"], _pts(rec)))
    want = {}
    for rid, rec in races.items():
        d = brute.as_long(brute.get(rec, "fastest_lap.driver.id"))
        if brute.as_long(rec.get("season")) != 2025 or rec.get("status") != "Completed" or d is None:
            continue
        start = dt.datetime.fromisoformat(rec["date"]).astimezone(dt.timezone.utc).replace(tzinfo=None)
        before = [o for o in obs.get(d, []) if o[0] < start]
        best = max(before, key=lambda o: (o[0], o[1])) if before else None
        want[rid] = (d, start, best[2] if best else None, best[0] if best else None)
    got = {r.race_id: (r.driver_id, r.race_start, r.points_before, r.as_of)
           for r in standings.standings_as_of_race(spark, sf).collect()}
    assert got == want


def test_standings_team_views(spark, odd):
    cur = brute.current_standings(odd)
    roster = defaultdict(list)
    for (s, d), rec in cur.items():
        t = brute.as_long(brute.get(rec, "team.id"))
        if t is not None:
            roster[(s, t)].append((d, brute.get(rec, "team.name"), _pts(rec)))
    want = {}
    for k, ms in roster.items():
        names = Counter(n for _, n, _ in ms if n is not None)
        top = sorted(names.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] if names else None
        want[k] = (len({d for d, _, _ in ms}), top)
    got = {(r.season, r.team_id): (r.drivers, r.team_name) for r in standings.team_roster_sizes(spark, odd).collect()}
    assert got == want
    pairs = set()
    for (s, t), ms in roster.items():
        for a, _, pa in ms:
            for b, _, pb in ms:
                if a < b:
                    ahead = a if (pa is not None and pb is not None and pa > pb) else \
                        b if (pa is not None and pb is not None and pb > pa) else None
                    pairs.add((s, t, a, b, pa, pb, ahead))
    assert {tuple(r) for r in standings.teammate_pairs(spark, odd).collect()} == pairs


def test_rank_change_and_age(spark, sf):
    cur = brute.current_standings(sf)
    drivers = {}
    items = []
    for r, pos, rec in brute.records(brute.rows(sf, "driver_responses"), nested=True):
        if rec is not None:
            items.append((brute.as_long(rec.get("id")), r["fetched_at"], r["response_id"], pos, rec))
    drivers = brute.latest(items, None)
    by_driver = defaultdict(list)
    for (s, d), rec in cur.items():
        by_driver[d].append((s, brute.as_long(rec.get("position"))))
    want = {}
    for d, seq in by_driver.items():
        seq.sort()
        for i, (s, p) in enumerate(seq):
            prev = seq[i - 1][1] if i else None
            want[(d, s)] = (p, prev, prev - p if prev is not None and p is not None else None)
    got = {(r.driver_id, r.season): (r.position, r.previous_position, r.change)
           for r in standings.rank_change_by_season(spark, sf).collect()}
    assert got == want
    ages = {}
    for (s, d) in cur:
        b = (drivers.get(d) or {}).get("birthdate")
        try:
            born = dt.date.fromisoformat(b.strip()) if isinstance(b, str) and len(b.strip()) == 10 else None
        except ValueError:
            born = None
        ages[(d, s)] = None if born is None else s - born.year - (1 if (born.month, born.day) > (7, 1) else 0)
    got = {(r.driver_id, r.season): r.age for r in standings.driver_age_by_season(spark, sf).collect()}
    assert got == ages


def test_standings_consistency_and_team_upsert(spark, sf, scratch):
    items = []
    for r, pos, rec in brute.records(brute.rows(sf, "team_standing_responses")):
        if rec is None:
            continue
        k = (brute.as_long(rec.get("season")), brute.as_long(brute.get(rec, "team.id")))
        items.append((k, r["fetched_at"], r["response_id"], pos, (rec, r["fetched_at"])))
    teams = brute.latest(items, None)
    dsum = defaultdict(float)
    for (s, d), rec in brute.current_standings(sf).items():
        t = brute.as_long(brute.get(rec, "team.id"))
        if t is not None and _pts(rec) is not None:
            dsum[(s, t)] += _pts(rec)
    got = {(r.season, r.team_id): (r.team_points, r.driver_points) for r in
           standings.standings_team_consistency(spark, sf).collect()}
    assert set(got) == set(teams)
    for k, (rec, _) in teams.items():
        assert got[k][0] == (_pts(rec)) and got[k][1] == pytest.approx(dsum.get(k, 0.0))
    up = {(r.season, r.team_id): (r.points, r.team_name, r.fetched_at) for r in
          standings.upsert_team_standings(spark, sf, f"{scratch}/t").collect()}
    want = {k: (_pts(rec), brute.get(rec, "team.name"), f) for k, (rec, f) in teams.items()
            if k[0] is not None and k[1] is not None}
    assert up == want


def test_approx_distinct_within_error(spark, sf):
    seen = defaultdict(set)
    for _, _, rec in brute.records(brute.rows(sf, "driver_standing_responses")):
        if rec is None or brute.as_long(rec.get("season")) is None:
            continue
        d = brute.as_long(brute.get(rec, "driver.id"))
        if d is not None:
            seen[brute.as_long(rec["season"])].add(d)
    for r in standings.approx_distinct_drivers(spark, sf).collect():
        exact = len(seen[r.season])
        assert abs(r.drivers_estimate - exact) <= 0.05 * exact


def test_response_rate_windows(spark, odd):
    from pitwall.plans.feeds import ALL_FEEDS
    want = defaultdict(lambda: [set(), set(), set()])
    for f in ALL_FEEDS:
        for r in brute.rows(odd, f.table):
            t = r["fetched_at"]
            start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0)
            w = want[(f.name, start)]
            w[0].add(r["response_id"])
            if r["http_status"] == 200:
                w[1].add(r["response_id"])
            if brute.parse(r["body"]) is None:
                w[2].add(r["response_id"])
    got = {(r.feed, r.window_start): (r.responses, r.ok, r.bad_bodies) for r in jobs.response_rate_windows(spark, odd).collect()}
    assert got == {k: tuple(len(x) for x in v) for k, v in want.items()}


def test_catalog_model_and_combine_counts(spark, odd):
    flat = {}
    for feed, fn, name in ((RACES, flatten.flatten_races, "races"),
                           (DRIVER_STANDINGS, flatten.flatten_driver_rankings, "driver_rankings"),
                           (TEAM_STANDINGS, flatten.flatten_team_rankings, "team_rankings")):
        df = flatten.flatten_feed(spark, odd, feed)
        flat[name] = (df.count(), Counter(r.season for r in df.select("season").collect()))
    comb = defaultdict(dict)
    for r in modelling.combine_seasons(spark, odd).collect():
        comb[r.table_name][r.season] = r.row_count
    for name, (_, per_season) in flat.items():
        assert comb[name] == dict(per_season)
    reg = {r.table_name: (r.row_count, r.column_count) for r in modelling.register_catalog(spark, odd).collect()}
    assert reg["races"] == (flat["races"][0], 19) and reg["team_rankings"][1] == 6
    model = {r.table_name: r.row_count for r in modelling.build_modelled_database(spark, odd).collect()}
    assert model == {k: v[0] for k, v in reg.items()}
    preview = modelling.preview_races(spark, odd).collect()
    cols = modelling.PREVIEW_COLUMNS
    allrows = [tuple(r) for r in flatten.flatten_feed(spark, odd, RACES).select(*cols).collect()]
    key = lambda row: tuple((v is not None, v) for v in row)
    assert [tuple(r) for r in preview] == sorted(allrows, key=key)[:20]
