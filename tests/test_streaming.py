import os
from collections import Counter

import pyarrow.parquet as pq
from pitwall.plans import flatten, races
from pitwall.plans.feeds import RACES
from pitwall.sources.files import read_parquet
from pitwall.streaming import jobs


def _land_in_parts(src_root, table, dest_root, parts):
    """Copy a landed table into ``parts`` files in landing order; return the file paths."""
    t = pq.read_table(f"{src_root}/{table}.parquet").sort_by("landed_at")
    folder = f"{dest_root}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = f"{folder}/part-{i:03d}.parquet"
        paths.append((p, t.slice(i * step, step)))
    return paths


def _write(paths, upto):
    for p, chunk in paths[:upto]:
        if not os.path.exists(p):
            pq.write_table(chunk, p)


def test_race_landing_survives_restart(spark, sf, scratch):
    land = f"{scratch}/land"
    parts = _land_in_parts(sf, RACES.table, land, 3)
    out, ckpt = f"{scratch}/races", f"{scratch}/ckpt"
    _write(parts, 2)
    jobs.land_races_stream(spark, land, out, ckpt, max_files_per_trigger=1)
    _write(parts, 3)
    jobs.land_races_stream(spark, land, out, ckpt, max_files_per_trigger=1)
    jobs.land_races_stream(spark, land, out, ckpt, max_files_per_trigger=1)
    got = Counter(tuple(r) for r in read_parquet(spark, out, flatten.flat_schema(RACES)).collect())
    want = Counter(tuple(r) for r in flatten.flatten_feed(spark, sf, RACES).collect())
    assert got == want


def test_live_race_state_stream_equals_latest_state(spark, sf, scratch):
    got = {tuple(r) for r in jobs.live_race_status_stream(spark, sf).collect()}
    want = {tuple(r) for r in races.latest_race_state(spark, sf)
            .select("race_id", "season", "status", "current_lap", "fetched_at").collect()}
    assert got == want


def test_rate_windows_do_not_depend_on_the_time_zone_and_resume(spark, sf, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = {tuple(r) for r in jobs.response_rate_windows(spark, sf, f"{scratch}/windows").collect()}
    assert want and {tuple(r) for r in jobs.response_rate_windows(spark, sf, f"{scratch}/windows").collect()} == want
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        assert {tuple(r) for r in jobs.response_rate_windows(spark, sf).collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert all(r[1].minute % 10 == 0 for r in want)


def test_race_state_stream_resumes(spark, sf, scratch):
    want = {tuple(r) for r in jobs.live_race_status_stream(spark, sf, f"{scratch}/races").collect()}
    assert want and {tuple(r) for r in jobs.live_race_status_stream(spark, sf, f"{scratch}/races").collect()} == want
