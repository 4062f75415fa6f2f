"""Weekly points, column profiles, races filled in from files and the archive of superseded responses."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

import brute
from pitwall.plans import modelling, reporting, saved_files, standings
from pitwall.plans.feeds import RACES
from pitwall.plans.flatten import read_flat

SOURCES = pytest.mark.parametrize("source", ["sf", "odd"])


@SOURCES
def test_weekly_points(spark, request, source):
    root = request.getfixturevalue(source)
    seen = defaultdict(dict)
    for r, pos, rec in brute.records(brute.rows(root, "driver_standing_responses")):
        if not isinstance(rec, dict) or brute.as_long(rec.get("season")) != 2025:
            continue
        driver, points = brute.as_long(brute.get(rec, "driver.id")), brute.as_double(rec.get("points"))
        if driver is None or points is None:
            continue
        week = (r["fetched_at"] - timedelta(days=r["fetched_at"].weekday())).date()
        place = (r["fetched_at"], r["response_id"], pos)
        seen[driver][week] = max(seen[driver].get(week, (place, points)), (place, points))
    last, want = max(max(weeks) for weeks in seen.values()), {}
    for driver, weeks in seen.items():
        week, before = min(weeks), None
        while week <= last:
            points = weeks[week][1] if week in weeks else before
            want[driver, week] = (points, None if before is None else points - before, week in weeks)
            week, before = week + timedelta(days=7), points
    rows = standings.weekly_points_timeline(spark, root).collect()
    assert {(r.driver_id, r.week): (r.points, r.gained, r.observed) for r in rows} == want
    assert len(rows) == len(want)


@SOURCES
def test_profiles_by_season(spark, request, scratch, source):
    rows = modelling.profile_races_by_season(spark, request.getfixturevalue(source), out=scratch).collect()
    races = [r.asDict() for r in read_flat(spark, RACES, f"{scratch}/races").collect()]
    parts = defaultdict(list)
    for race in races:
        parts[False, race["season"]].append(race)
        parts[True, None].append(race)
    assert len(rows) == len(parts) * len(RACES.columns)
    for r in rows:
        values = [race[r.column_name] for race in parts[r.all_seasons, r.season]]
        exact = len(set(values) - {None})
        assert (r.row_count, r.nulls) == (len(values), values.count(None))
        assert abs(r.distinct_estimate - exact) <= 0.05 * exact


def test_profiles_count_empty_text_and_read_one_season_again(spark, scratch):
    # Made-up races; a profile stored for 2024 must outlive the one of 2025.
    races = spark.createDataFrame([(2024, ""), (2024, "a"), (2024, None), (None, "A"), (2025, "a"), (2025, "a ")], "season long, city string")
    modelling.profile_seasons(races, f"{scratch}/p")
    modelling.profile_seasons(races.where("season = 2025 and city = 'a'"), f"{scratch}/p")
    stored = modelling.read_parquet(spark, f"{scratch}/p", modelling.PROFILE_SCHEMA)
    counts = {(r.season, r.column_name): (r.row_count, r.nulls, r.n)
              for r in stored.selectExpr("*", "hll_sketch_estimate(distinct_values) n").collect()}
    assert counts == {(2024, "season"): (3, 0, 1), (2024, "city"): (3, 1, 2), (None, "season"): (1, 1, 0), (None, "city"): (1, 0, 1),
                      (2025, "season"): (1, 0, 1), (2025, "city"): (1, 0, 1)}


@SOURCES
def test_races_filled_in_from_files(spark, request, scratch, source):
    root = request.getfixturevalue(source)
    fields = [(f.name, f.path, f.type) for f in RACES.fields]
    best, fetched = {}, set()

    def offer(rec, rank):
        race = brute.as_long(rec.get("id")) if isinstance(rec, dict) else None
        if race is not None and (race not in best or rank > best[race][0]):
            best[race] = (rank, rec)
        return race

    for r, pos, rec in brute.records(brute.rows(root, "race_responses")):
        fetched.add(offer(rec, (r["fetched_at"], "response", r["response_id"], pos)))
    for f in brute.rows(root, "race_files"):
        for i, text in enumerate(saved_files.split_documents(f["content"] or "")[0]):
            records = json.loads(text).get("response")
            for j, rec in enumerate(records if isinstance(records, list) else []):
                offer(rec, (f["uploaded_at"], "file", f["file_id"], (i, j)))
    want = {race: (*brute.typed(rec, fields), *rank[:3], race not in fetched) for race, (rank, rec) in best.items()}
    got = saved_files.backfill_races_from_files(spark, root, scratch)
    assert got.columns == [*RACES.columns, "seen_at", "source", "source_id", "only_in_files"]
    rows = got.collect()
    assert {r.id: tuple(r) for r in rows} == want and len(rows) == len(want)
    assert {r.source for r in rows} == {"response", "file"}


@SOURCES
def test_archive_keeps_what_current_tables_need(spark, request, scratch, source):
    root = request.getfixturevalue(source)
    report = reporting.archive_superseded_responses(spark, root, scratch).collect()
    needed = defaultdict(dict)
    for r in report:
        needed[r.feed][r.response_id] = r.current_records
    for name, feed, key in reporting.TABLES:
        landed = {r["response_id"]: r for r in brute.rows(root, feed.table)}
        kept, archived = brute.rows(f"{scratch}/needed", feed.table), brute.rows(f"{scratch}/archive", feed.table)
        assert Counter(r["response_id"] for r in kept + archived) == dict.fromkeys(landed, 1)
        assert all(r == landed[r["response_id"]] for r in kept + archived)
        assert {r["response_id"] for r in kept} == set(needed[feed.name])

        def current(folder):
            return {tuple(r[k] for k in key): tuple(r) for r in reporting.latest_records(spark, folder, feed, key).drop("pos").collect()}
        whole = current(root)
        assert current(f"{scratch}/needed") == whole
        assert sum(needed[feed.name].values()) == len(whole)
