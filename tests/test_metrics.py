"""Metric tables maintained from monthly batches, against metrics worked out from scratch in plain Python."""

from collections import defaultdict
from datetime import datetime

import pytest

import brute
from pitwall.plans import metrics


def _landed(root):
    """(landing month, table, key, rank, typed values) of every record with a full key."""
    out = []
    for name, (feed, key, columns) in metrics.RECORDS.items():
        fields = [feed.field(c) for c in key + columns]
        for r, pos, rec in brute.records(brute.rows(root, feed.table)):
            if isinstance(rec, dict):
                values = brute.typed(rec, [(f.name, f.path, f.type) for f in fields])
                if None not in values[:len(key)]:
                    out.append((r["landed_at"].date().replace(day=1), name, values[:len(key)], (r["fetched_at"], r["response_id"], pos), values))
    return out


def _views(landed):
    """The four metric tables, as {key: other columns}, from all these records."""
    best = defaultdict(dict)
    for _, name, key, rank, values in landed:
        if key not in best[name] or rank > best[name][key][0]:
            best[name][key] = (rank, values)
    rows = {name: [v for _, v in found.values()] for name, found in best.items()}
    tables = {name: {} for name in metrics.METRICS}
    seasons, careers, teams, circuits = (defaultdict(list) for _ in range(4))
    for season, driver, name, team, points, wins, position in rows.get("current_driver_standings", []):
        seasons[season].append((points is None, -(points or 0), wins is None, -(wins or 0), driver, name, team, points, wins))
        careers[driver].append((season, points, wins, position))
    for season, found in seasons.items():
        for rank, row in enumerate(sorted(found, key=lambda r: r[:5])[:3], 1):
            tables["season_leaders"][season, rank] = row[4:]
    for driver, found in careers.items():
        wins, positions = [r[2] for r in found if r[2] is not None], [r[3] for r in found if r[3] is not None]
        tables["driver_careers"][driver,] = (len(found), sum(r[1] or 0.0 for r in found), sum(wins) if wins else None,
                                             min(positions, default=None), min(r[0] for r in found), max(r[0] for r in found))
    for season, team, points, position in rows.get("current_team_standings", []):
        teams[team].append((season, points, position))
    for team, found in teams.items():
        before = None
        for season, points, position in sorted(found, key=lambda r: r[0]):
            tables["team_trends"][team, season] = (points, position, None if None in (before, points) else points - before)
            before = points
    names = {row[0]: row[1] for row in rows.get("latest_circuits", [])}
    for race, circuit, status, driver, season in rows.get("current_races", []):
        if circuit is not None:
            circuits[circuit].append((race, status, driver, season))
    for circuit, found in circuits.items():
        raced = [r[3] for r in found if r[3] is not None]
        tables["circuit_activity"][circuit,] = (names.get(circuit), len(found), sum(r[1] == "Completed" for r in found),
                                                len({r[2] for r in found} - {None}), min(raced, default=None), max(raced, default=None))
    return tables


def _equal(a, b):
    return all(x == y or isinstance(x, float) and isinstance(y, float) and x == pytest.approx(y, rel=1e-9, abs=0) for x, y in zip(a, b, strict=True))


def _stored(tables, name):
    key, rows = metrics.METRICS[name].key, tables.read(name).collect()
    found = {tuple(r[k] for k in key): tuple(v for c, v in r.asDict().items() if c not in key) for r in rows}
    assert len(found) == len(rows)
    return found


def _assert_stored(tables, want):
    for name, rows in want.items():
        got = _stored(tables, name)
        assert got.keys() == rows.keys()
        assert all(_equal(got[k], rows[k]) for k in rows)


def test_monthly_batches_keep_metrics_current(spark, odd, scratch):
    report = {(r.month, r.table_name): (r.inserted, r.updated, r.deleted) for r in metrics.maintain_metric_tables(spark, odd, scratch).collect()}
    landed = _landed(odd)
    months = metrics.landing_months(spark, odd)
    before, want = _views([]), {}
    for month in months:
        after = _views([r for r in landed if r[0] <= month])
        for name in metrics.METRICS:
            a, b = before[name], after[name]
            want[month, name] = (len(b.keys() - a.keys()), sum(not _equal(a[k], b[k]) for k in a.keys() & b.keys()), len(a.keys() - b.keys()))
        before = after
    assert report == want
    tables = metrics.MetricTables(spark, scratch)
    _assert_stored(tables, before)

    staged = {name: spark.read.parquet(f"{scratch}/landed/{name}") for name in metrics.RECORDS}

    def batch(condition):
        return {name: df.where(condition).drop("month") for name, df in staged.items()}
    tables.apply(batch("month = date'2025-03-01'"), f"{scratch}/again")
    assert all(spark.read.parquet(f"{scratch}/again/{name}").isEmpty() for name in metrics.METRICS)
    other = metrics.MetricTables(spark, f"{scratch}/other")
    other.apply(batch("month >= date'2025-07-01'"), f"{scratch}/late")
    other.apply(batch("month < date'2025-07-01'"), f"{scratch}/early")
    _assert_stored(other, before)


def test_circuit_that_lost_its_races_is_deleted(spark, scratch):
    # Made-up records: race 1 moves from circuit 7 to circuit 8.
    def batch(response, races):
        rows = {"current_races": [(*r, "Completed", None, 2025, response, datetime(2025, 1, response), 0) for r in races]}
        return {name: spark.createDataFrame(rows.get(name, []), ", ".join(
            [f"{c} {feed.field(c).type}" for c in key + columns] + ["response_id long", "fetched_at timestamp_ntz", "pos long"]))
            for name, (feed, key, columns) in metrics.RECORDS.items()}
    tables = metrics.MetricTables(spark, scratch)
    tables.apply(batch(1, [(1, 7), (2, 9)]), f"{scratch}/1")
    tables.apply(batch(2, [(1, 8)]), f"{scratch}/2")
    changes = {r.circuit_id: r.outcome for r in spark.read.parquet(f"{scratch}/2/circuit_activity").collect()}
    assert changes == {7: "deleted", 8: "inserted"}
    assert _stored(tables, "circuit_activity").keys() == {(8,), (9,)}
    tables.apply(batch(1, [(1, 7), (2, 9)]), f"{scratch}/3")
    assert _stored(tables, "circuit_activity").keys() == {(8,), (9,)}
    assert _stored(tables, "driver_careers") == {}


def test_circuit_activity_does_not_multiply_races(spark):
    # Several distinct counts at once would make a copy of every race for each of them.
    spark.createDataFrame([(1, 7, "Completed", 3, 2024), (2, 7, "Scheduled", None, 2025), (3, None, "Completed", 3, 2025)],
                          "id long, circuit_id long, status string, fastest_lap_driver_id long, season int").createOrReplaceTempView("current_races")
    spark.createDataFrame([(7, "A")], "id long, name string").createOrReplaceTempView("latest_circuits")
    found = spark.sql(metrics.METRICS["circuit_activity"].sql)
    assert [tuple(r) for r in found.collect()] == [(7, "A", 2, 1, 1, 2024, 2025)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
