import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

import brute
from pitwall.plans import graphs, modelling, races, standings


def _pts(rec):
    return brute.as_double(rec.get("points"))


def _latest_dim(root, table, nested=False):
    items = []
    for r, pos, rec in brute.records(brute.rows(root, table), nested):
        if rec is None:
            continue
        items.append((brute.as_long(rec.get("id")), r["fetched_at"], r["response_id"], pos, rec))
    return brute.latest(items, None)


def test_behind_gap_check(spark, odd):
    want = Counter()
    for r, doc in brute.valid(brute.once(brute.rows(odd, "driver_standing_responses"))):
        recs = [(i, x) for i, x in enumerate(doc["response"]) if x is not None]
        leaders = [(i, x) for i, x in recs if brute.as_long(x.get("position")) == 1 and _pts(x) is not None]
        if not leaders:
            continue
        li, lx = leaders[0]
        lp = _pts(lx)
        for i, x in recs:
            if i == li:
                continue
            p, b = _pts(x), brute.as_double(x.get("behind"))
            exp = None if p is None or lp - p == 0 else lp - p
            ok = (b is None and exp is None) or (b is not None and exp is not None and abs(b - exp) <= 0.001)
            want[(r["response_id"], brute.as_long(x.get("season")), brute.as_long(brute.get(x, "driver.id")),
                  b, None if exp is None else round(exp, 6), ok)] += 1
    got = Counter((r.response_id, r.season, r.driver_id, r.behind,
                   None if r.expected is None else round(r.expected, 6), r.ok)
                  for r in standings.behind_gap_check(spark, odd).collect())
    assert got == want


def test_position_order_check(spark, sf):
    want = Counter()
    for r, doc in brute.valid(brute.once(brute.rows(sf, "driver_standing_responses"))):
        recs = [x for x in doc["response"] if x is not None and brute.as_long(x.get("position")) is not None
                and _pts(x) is not None]
        for x in recs:
            if any(brute.as_long(y["position"]) < brute.as_long(x["position"]) and _pts(y) < _pts(x) for y in recs):
                want[(r["response_id"], brute.as_long(x.get("season")), brute.as_long(brute.get(x, "driver.id")),
                      brute.as_long(x["position"]), _pts(x))] += 1
    got = Counter(tuple(r) for r in standings.position_order_check(spark, sf).collect())
    assert got == want


def test_teammate_components(spark, sf):
    cur = brute.current_standings(sf)
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a
    groups = defaultdict(list)
    for (season, d), rec in cur.items():
        find(d)
        t = brute.as_long(brute.get(rec, "team.id"))
        if t is not None:
            groups[(season, t)].append(d)
    for ds in groups.values():
        for d in ds[1:]:
            ra, rb = find(ds[0]), find(d)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for d in parent:
        members[find(d)].append(d)
    want = {d: (min(ms), len(ms)) for ms in members.values() for d in ms}
    got = {r.driver_id: (r.component_id, r.component_size) for r in graphs.teammate_components(spark, sf).collect()}
    assert got == want


def test_orphans_and_unused_competitions(spark, sf):
    cur = brute.current_races(sf)
    known = {}
    for table, nested in (("circuit_responses", False), ("competition_responses", False), ("driver_responses", True)):
        known[table] = {brute.as_long(rec.get("id")) for _, _, rec in brute.records(brute.rows(sf, table), nested)
                        if rec is not None and brute.as_long(rec.get("id")) is not None}
    want = set()
    for rid, rec in cur.items():
        c = brute.as_long(brute.get(rec, "circuit.id"))
        k = brute.as_long(brute.get(rec, "competition.id"))
        d = brute.as_long(brute.get(rec, "fastest_lap.driver.id"))
        if c not in known["circuit_responses"]:
            want.add((rid, "circuit", c))
        if k not in known["competition_responses"]:
            want.add((rid, "competition", k))
        if d is not None and d not in known["driver_responses"]:
            want.add((rid, "driver", d))
    assert {tuple(r) for r in races.orphan_race_references(spark, sf).collect()} == want
    used = {brute.as_long(brute.get(rec, "competition.id")) for rec in cur.values()}
    comps = _latest_dim(sf, "competition_responses")
    want = {(i, rec.get("name")) for i, rec in comps.items() if i not in used}
    assert {tuple(r) for r in races.competitions_without_races(spark, sf).collect()} == want


def test_season_calendar_and_distance(spark, sf):
    cur = brute.current_races(sf)
    by_season = defaultdict(list)
    for rid, rec in cur.items():
        by_season[brute.as_long(rec.get("season"))].append((rid, rec))
    cal = {r.season: r for r in races.season_calendar(spark, sf).collect()}
    dist = {r.season: r for r in races.race_distance_km(spark, sf).collect()}
    assert set(cal) == set(by_season) == set(dist)
    for s, rs in by_season.items():
        starts = []
        kms = []
        for _, rec in rs:
            try:
                starts.append(dt.datetime.fromisoformat(rec["date"].strip()).astimezone(dt.timezone.utc).replace(tzinfo=None))
            except (ValueError, AttributeError, TypeError):
                pass
            d = rec.get("distance")
            if isinstance(d, str):
                t = d.strip().lower()
                if t.endswith("km") and t[:-2].strip().replace(".", "", 1).isdigit():
                    kms.append(float(t[:-2]))
                elif t.endswith("m") and t[:-1].strip().replace(".", "", 1).isdigit():
                    kms.append(float(t[:-1]) / 1000)
        row = cal[s]
        assert row.races == len(rs)
        assert (row.first_race, row.last_race) == ((min(starts), max(starts)) if starts else (None, None))
        counts = Counter(rec.get("status") for _, rec in rs)
        assert (row.completed, row.cancelled, row.scheduled, row.live) == (
            counts["Completed"], counts["Cancelled"], counts["Scheduled"], counts["Live"])
        assert dist[s].races_with_distance == len(kms)
        if kms:
            assert dist[s].total_km == pytest.approx(sum(kms))


def test_live_races_latest(spark, odd):
    want = {}
    for r, _, rec in brute.records(brute.once(brute.rows(odd, "race_responses"))):
        if rec is None or r["request"] != "races?live=all":
            continue
        rid = brute.as_long(rec.get("id"))
        polls, lap, lo, hi = want.get(rid, (set(), None, r["fetched_at"], r["fetched_at"]))
        cur = brute.as_long(brute.get(rec, "laps.current"))
        polls.add(r["response_id"])
        lap = cur if lap is None else (lap if cur is None else max(lap, cur))
        want[rid] = (polls, lap, min(lo, r["fetched_at"]), max(hi, r["fetched_at"]))
    got = {r.race_id: (r.polls, r.max_lap, r.first_seen, r.last_seen) for r in races.live_races_latest(spark, odd).collect()}
    assert got == {k: (len(v[0]), v[1], v[2], v[3]) for k, v in want.items()}


def test_team_title_history_and_top_drivers(spark, sf):
    items = []
    for r, pos, rec in brute.records(brute.rows(sf, "team_standing_responses")):
        if rec is not None:
            items.append(((brute.as_long(rec.get("season")), brute.as_long(brute.get(rec, "team.id"))),
                          r["fetched_at"], r["response_id"], pos, rec))
    cur = brute.latest(items, None)
    best = defaultdict(lambda: None)
    for (s, t), rec in cur.items():
        p = _pts(rec)
        if p is not None and (best[s] is None or p > best[s]):
            best[s] = p
    want = defaultdict(lambda: [set(), 0, None])
    for (s, t), rec in cur.items():
        w = want[t]
        w[0].add(s)
        if _pts(rec) is not None and _pts(rec) == best[s]:
            w[1] += 1
        if w[2] is None or s > w[2][0]:
            w[2] = (s, brute.get(rec, "team.name"))
    got = {r.team_id: (r.team_name, r.seasons, r.titles) for r in standings.team_title_history(spark, sf).collect()}
    assert got == {t: (w[2][1], len(w[0]), w[1]) for t, w in want.items()}
    per = defaultdict(lambda: [0.0, None])
    for (s, d), rec in brute.current_standings(sf).items():
        per[d][0] += _pts(rec) or 0.0
        w = brute.as_long(rec.get("wins"))
        if w is not None:
            per[d][1] = (per[d][1] or 0) + w
    order = sorted(per.items(), key=lambda kv: (-kv[1][0], -(kv[1][1] if kv[1][1] is not None else -math.inf), kv[0]))[:10]
    got = [(r.rank, r.driver_id) for r in standings.top_drivers_all_time(spark, sf).orderBy("rank").collect()]
    assert got == [(i + 1, d) for i, (d, _) in enumerate(order)]


def test_points_cube_and_rollup(spark, sf):
    cube = standings.points_cube(spark, sf).collect()
    total = [r for r in cube if r.all_seasons and r.all_nationalities]
    cur = brute.current_standings(sf)
    assert len(total) == 1
    assert total[0].points == pytest.approx(sum(_pts(rec) or 0.0 for rec in cur.values()))
    assert total[0].drivers == len({d for (_, d) in cur})
    roll = races.races_rollup(spark, sf).collect()
    races_cur = brute.current_races(sf)
    assert [r.races for r in roll if r.level == 2] == [len(races_cur)]
    per_season = Counter(brute.as_long(rec.get("season")) for rec in races_cur.values())
    assert {r.season: r.races for r in roll if r.level == 1} == dict(per_season)


def test_season_partition_reload_and_slice(spark, sf, scratch):
    path = f"{scratch}/races"
    from pitwall.plans import flatten
    flat = flatten.flatten_races(spark, sf, path)
    before = Counter(r.season for r in flat.select("season").collect())
    counts = {r.season: r.row_count for r in modelling.reload_season_partition(spark, sf, 2025, path).collect()}
    again = {r.season: r.row_count for r in modelling.reload_season_partition(spark, sf, 2025, path).collect()}
    assert counts == dict(before) == again
    sl = modelling.read_season_slice(spark, sf, 2019, path)
    assert sl.count() == before[2019]
    plan = sl._jdf.queryExecution().executedPlan().toString()
    # Only the 2019 folder is scanned.
    assert "PartitionFilters: [isnotnull(season" in plan and "= 2019)" in plan


def _km(text):
    if not isinstance(text, str):
        return None
    t = text.strip().lower()
    for unit, scale in (("km", 1.0), ("m", 0.001)):
        if t.endswith(unit):
            num = t[: -len(unit)].strip()
            try:
                return float(num) * scale if num and num.replace(".", "", 1).isdigit() else None
            except ValueError:
                return None
    return None


def test_race_distance_consistency(spark, sf):
    cur = brute.current_races(sf)
    circuits = _latest_dim(sf, "circuit_responses")
    want = set()
    for rid, rec in cur.items():
        c = circuits.get(brute.as_long(brute.get(rec, "circuit.id")))
        laps = brute.as_long(brute.get(rec, "laps.total"))
        d, length = _km(rec.get("distance")), _km(c.get("length")) if c else None
        if d is None or length is None or not laps or laps <= 0:
            continue
        if abs(d / (length * laps) - 1) > 0.05:
            want.add(rid)
    assert {r.race_id for r in races.race_distance_consistency(spark, sf).collect()} == want


def test_standings_freshness(spark, sf):
    last_race, last_fetch = {}, {}
    for rid, rec in brute.current_races(sf).items():
        if rec.get("status") == "Completed":
            try:
                t = dt.datetime.fromisoformat(rec["date"].strip()).astimezone(dt.timezone.utc).replace(tzinfo=None)
            except (ValueError, AttributeError):
                continue
            s = brute.as_long(rec.get("season"))
            last_race[s] = max(last_race.get(s, t), t)
    for r, _, rec in brute.records(brute.rows(sf, "driver_standing_responses")):
        if rec is not None:
            s = brute.as_long(rec.get("season"))
            last_fetch[s] = max(last_fetch.get(s, r["fetched_at"]), r["fetched_at"])
    got = {r.season: (r.last_completed_race, r.last_standings_fetch, r.stale)
           for r in races.standings_freshness(spark, sf).collect()}
    for s in set(last_race) | set(last_fetch):
        lr, lf = last_race.get(s), last_fetch.get(s)
        stale = (lf < lr) if (lr is not None and lf is not None) else (lf is None and lr is not None)
        assert got[s] == (lr, lf, stale)
    assert set(got) == set(last_race) | set(last_fetch)
