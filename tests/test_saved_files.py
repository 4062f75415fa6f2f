"""What counts as one JSON object, files of several documents, and jobs over successive fetches. Texts built here are made up for the tests."""

import datetime
import itertools
import json

from brute import as_double, as_long, get, once, parse, records, rows, typed
from pyspark.sql import functions as F

from pitwall.plans import races, saved_files, standings
from pitwall.plans.feeds import ALL_FEEDS, COMPETITIONS, DRIVERS, RACES
from pitwall.sources.raw_zone import landable
from pitwall.sources.responses import records_from


def test_only_one_whole_object_is_landable(spark):
    bodies = {'{"a": 1}': True, ' \n{"a": {"b": []}} ': True, "{}": True, '{"a": 1}{"b": 2}': False, '{"a": 1} tail': False, '{"a": 1},{"b": 2}': False,
              "{'a': 1}": False, '[{"a": 1}]': False, "7": False, "null": False, "": False, " ": False, '{"a": ': False, '{"a": [1}': False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r["body"]: r["ok"] for r in df.select("body", landable(F.col("body")).alias("ok")).collect()} == bodies


def test_odd_elements_leave_their_neighbours_alone(spark):
    good = {"id": 1, "name": "a"}
    bodies = [json.dumps({"response": [5, good, None, "text", [1]]}), '{"response": [{"id": 2, "id": 3}]}', '{"response": {}}']
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, http_status int, body string")
    got = records_from(df, COMPETITIONS, ["id", "name"], meta=("response_id",), keep_null=True, with_position=True).collect()
    assert [r["id"] for r in sorted(got, key=lambda r: r["pos"]) if r["response_id"] == 0] == [None, 1, None, None, None]
    assert {r["response_id"] for r in got} == {0, 1}
    nested = json.dumps({"response": [{"response": [3, good]}, {"response": None}, 4, {"response": [good]}]})
    df = spark.createDataFrame([(0, 200, nested)], "response_id long, http_status int, body string")
    assert [r["id"] for r in records_from(df, DRIVERS, ["id"], keep_null=True, meta=(), with_position=True).orderBy("pos").collect()] == [None, 1, 1]


def test_race_files_give_every_document_and_the_rest(spark, scratch):
    one, two = '{"response": [{"id": 1, "weather": "} {\\""}, null]}', '{\n"response": [{"id": "2"}]\n}'
    files = {1: one + two, 2: f"{one} \r\n{{}}\t{two} ", 3: one + '{"response": [{"id": 3', 4: " ", 5: "junk" + one, 6: one + " {'a': 1}" + two}
    spark.createDataFrame(list(files.items()), "file_id long, content string").write.parquet(f"{scratch}/race_files.parquet")
    got = saved_files.flatten_race_files(spark, scratch, f"{scratch}/out").collect()
    first = [(1, 1, 1), (1, 2, None)]
    expected = {1: first + [(2, 1, 2)], 2: first + [(3, 1, 2)], 3: first, 6: first}
    assert sorted(map(repr, ((r["file_id"], r["document"], r["element"], r["id"]) for r in got))) == sorted(
        repr((f, *row)) for f, own in expected.items() for row in own)
    rest = {r["file_id"]: r["rest"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert rest == {3: '{"response": [{"id": 3', 5: files[5], 6: " {'a': 1}" + two}


def test_race_changes_turn_the_old_export_into_the_new_one(spark, sf, scratch):
    def export(before):
        best = {}
        for r, pos, rec in records(once(rows(sf, "race_responses"))):
            if rec and as_long(rec.get("id")) is not None and r["landed_at"] < before:
                order = r["fetched_at"], r["response_id"], pos
                if order > best.get(as_long(rec["id"]), (order[:0],))[0]:
                    best[as_long(rec["id"])] = order, typed(rec, [(f.name, f.path, f.type) for f in RACES.fields])
        return {k: v[1] for k, v in best.items()}
    old, new = export(datetime.datetime(2025, 7, 1)), export(datetime.datetime(2025, 8, 1))
    got = {r["race_id"]: r for r in races.race_changes_between_exports(spark, sf, out=f"{scratch}/changes").collect()}
    assert {k: r["change"] for k, r in got.items()} == {k: "update" if k in old else "insert" for k in new if new[k] != old.get(k)}
    for k, r in got.items():
        if k in old:
            assert r["changed_columns"] == ",".join(c for c, a, b in zip(RACES.columns, old[k], new[k]) if a != b)
    written = {r["id"]: tuple(r[c] for c in RACES.columns) for r in spark.read.parquet(f"{scratch}/changes").collect()}
    assert old | written == new


def test_lead_spells_match_a_walk_through_the_fetches(spark, sf):
    seen = sorted((as_long(rec["season"]), r["fetched_at"], r["response_id"], pos, as_long(get(rec, "driver.id")), as_double(rec.get("points")))
                  for r, pos, rec in records(once(rows(sf, "driver_standing_responses")))
                  if rec and as_long(rec.get("position")) == 1 and as_long(rec.get("season")) and as_long(get(rec, "driver.id")))
    expected = []
    for season, own in itertools.groupby(seen, key=lambda x: x[0]):
        for i, (driver, spell) in enumerate(itertools.groupby(own, key=lambda x: x[4]), 1):
            spell = list(spell)
            expected.append((season, i, driver, spell[0][1], spell[-1][1], len(spell), spell[-1][5]))
    assert sorted(map(tuple, standings.championship_lead_changes(spark, sf).collect())) == expected


def test_tables_rebuilt_from_files_hold_every_landed_record(spark, sf, scratch):
    got = {r["table_name"]: r for r in saved_files.rebuild_from_raw_zone(spark, sf, f"{scratch}/out").collect()}
    for feed in ALL_FEEDS:
        landed = [r | {"http_status": 200} for r in once(rows(sf, feed.table)) if parse(r["body"]) is not None]
        row = got[saved_files.FLAT_NAMES[feed.name]]
        assert (row["files"], row["row_count"]) == (len(landed), len(list(records(landed, feed.nested))))
