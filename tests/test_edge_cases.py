"""Edge cases of envelopes and records. All bodies here are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from pitwall.operators.combine import combine_seasons, join_entities
from pitwall.operators.nested import drop_envelope, project_paths, promote_paths, unnest, unnest_nested
from pitwall.plans.feeds import CIRCUITS, DRIVER_STANDINGS, DRIVERS, TEAMS
from pitwall.plans.flatten import flat_schema
from pitwall.sources.raw_zone import read_json_documents
from pitwall.sources.responses import records_from

TEAM = {"base": "Ümlaut \"Quoted\"\nline", "id": 9, "name": "Team 9", "extra_key": 1,
        "highest_race_finish": {"number": 10, "position": 2}}


def _docs(spark, *bodies):
    rows = [(i, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, http_status int, body string")


def _flat(spark, feed, *bodies):
    return records_from(_docs(spark, *bodies), feed, meta=(), keep_null=True)


def test_pretty_printed_duplicates_and_null_elements(spark):
    body = json.dumps({"response": [TEAM, TEAM, None]}, indent=2)
    rows = _flat(spark, TEAMS, body).collect()
    assert len(rows) == 3
    assert rows[0] == rows[1] and all(v is None for v in rows[2])
    # Text is kept as given: accents, embedded quotes and a newline.
    assert rows[0].base == TEAM["base"]
    # An extra key inside a record is not an output column.
    assert "extra_key" not in _flat(spark, TEAMS, body).columns


def test_empty_or_missing_arrays_add_no_rows(spark):
    bodies = ['{"response": []}', '{"response": null}', '{"errors": {"token": "bad"}, "response": []}']
    out = _flat(spark, TEAMS, *bodies)
    assert out.count() == 0
    assert out.schema == flat_schema(TEAMS)


def test_null_or_absent_parent_gives_typed_nulls(spark):
    bodies = ['{"response": [{"id": 1, "lap_record": null}, {"id": 2}]}']
    out = _flat(spark, CIRCUITS, *bodies).select("id", "lap_record_driver", "lap_record_year")
    assert [tuple(r) for r in out.collect()] == [(1, None, None), (2, None, None)]
    assert dict(out.dtypes)["lap_record_year"] == "bigint"


def test_points_types_agree_across_seasons(spark):
    bodies = ['{"response": [{"season": 1990, "points": 25}]}', '{"response": [{"season": 1991, "points": 12.5}]}',
              '{"response": [{"season": 1992, "points": "12.5"}]}', '{"response": [{"season": 1993, "points": "n/a"}]}']
    out = _flat(spark, DRIVER_STANDINGS, *bodies).select("season", "points")
    assert [tuple(r) for r in out.orderBy("season").collect()] == [(1990, 25.0), (1991, 12.5), (1992, 12.5), (1993, None)]


def test_nested_driver_envelopes(spark):
    d = {"id": 7, "name": "Driver 7", "country": None}
    body = json.dumps({"get": "drivers", "paging": {"current": 1}, "response": [
        {"response": [d, dict(d, id=8)]}, {"response": []}, {"response": [None]}, None]})
    out = _flat(spark, DRIVERS, body)
    assert out.columns == [f.name for f in DRIVERS.fields]
    assert [r.id for r in out.collect()] == [7, 8, None]


def test_invalid_bodies_are_skipped(spark):
    bodies = ["", "   ", '{"response": [{"id": 1}', "[1, 2]", '{"response": {"id": 1}}']
    assert _flat(spark, TEAMS, *bodies).count() == 0
    df = spark.createDataFrame([(1, 502, '{"response": [{"id": 1}]}')], "response_id long, http_status int, body string")
    assert records_from(df, TEAMS, meta=()).count() == 0


def test_nested_operators(spark):
    df = spark.createDataFrame(
        [(1, [(1, [(10, "a"), (11, "b")]), (2, [])]), (2, None)],
        "k int, response array<struct<id:int, response:array<struct<v:int, s:string>>>>")
    assert unnest(df, "response").count() == 2
    flat = unnest_nested(df, "response.response", "record")
    assert flat.count() == 2
    projected = project_paths(flat, [("record.v", "v"), ("k", "key")])
    assert projected.columns == ["v", "key"]
    promoted = drop_envelope(promote_paths(flat, [("record.s", "s")]), ["response", "record", "response", "absent"])
    assert promoted.columns == ["k", "s"]


def test_combine_seasons_casts_before_stacking(spark):
    from pyspark.sql import types as T
    a = spark.createDataFrame([(25, 1990)], "points bigint, season bigint")
    b = spark.createDataFrame([("12.5", 1991)], "points string, season bigint")
    schema = T.StructType([T.StructField("points", T.DoubleType()), T.StructField("season", T.LongType()),
                           T.StructField("wins", T.LongType())])
    out = combine_seasons([a, b, a], schema)
    assert [tuple(r) for r in out.collect()] == [(25.0, 1990, None), (12.5, 1991, None), (25.0, 1990, None)]


def test_join_entities_keeps_fact_rows(spark):
    races = spark.createDataFrame([(1, 5), (2, 99), (3, None)], "id long, fastest_lap_driver_id long")
    drivers = spark.createDataFrame([(5, "Five")], "id long, name string")
    out = join_entities(races, [(drivers, "fastest_lap_driver_id", "driver")])
    assert sorted(tuple(r) for r in out.select("id", "driver_name").collect()) == \
        [(1, "Five"), (2, None), (3, None)]


def test_json_documents_reader(spark, scratch):
    folder = f"{scratch}/docs"
    os.makedirs(folder)
    with open(f"{folder}/a.json", "w") as f:
        json.dump({"response": [TEAM]}, f, indent=2)
    open(f"{folder}/empty.json", "w").close()
    df = read_json_documents(spark, folder)
    assert df.select(F.explode("response")).count() == 1
    with open(f"{folder}/cut.json", "w") as f:
        f.write('{"response": [{"id": 1}')
    schema = "response array<struct<id: string>>"
    with pytest.raises(Exception):
        read_json_documents(spark, folder, schema).collect()
