"""Physical-plan properties that matter at scale."""

from pitwall.plans import current, flatten
from pitwall.plans.feeds import RACES


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_scan_is_narrow_and_filtered(spark, sf):
    plan = flatten.flatten_feed(spark, sf, RACES)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)]" in plan or "EqualTo(http_status,200)" in plan
    # Besides the three columns, Spark adds each row's position, which tells copies of a response apart.
    assert "ReadSchema: struct<response_id:bigint,http_status:int,body:string,_tmp_metadata_row_index:bigint>" in plan
    assert "Python" not in plan


def test_latest_per_key_limits_before_the_shuffle(spark, sf):
    plan = _plan(current.current_races(spark, sf, ["status"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dimension_joins_are_broadcast_at_run_time(spark, sf):
    from pitwall.plans import races
    final = _plan(races.races_joined_entities(spark, sf)).split("== Initial Plan ==")[0]
    assert final.count("BroadcastHashJoin") == 3
