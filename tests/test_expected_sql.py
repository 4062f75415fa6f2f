"""Spark jobs against the expected-result SQL, run in DuckDB over the same tables."""

import datetime as dt

import duckdb
import pytest

from pitwall.plans import expected_sql as X
from pitwall.plans import flatten, races
from pitwall.plans.feeds import ALL_FEEDS


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    for f in ALL_FEEDS:
        con.execute(f"CREATE VIEW {f.table} AS SELECT * FROM '{sf}/{f.table}.parquet'")
    return con


def test_fastest_lap_counts(spark, sf, duck):
    got = {(r.driver_id, r.fastest_laps, r.seasons) for r in races.fastest_lap_leaderboard(spark, sf).collect()}
    want = set(duck.execute(X.FASTEST_LAP_COUNTS_SQL).fetchall())
    assert got == want
