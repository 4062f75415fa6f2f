from collections import Counter

import pytest

import brute
from pitwall.plans import flatten
from pitwall.plans.feeds import ALL_FEEDS

JOBS = {
    "competition": flatten.flatten_competitions, "circuit": flatten.flatten_circuits,
    "team": flatten.flatten_teams, "driver": flatten.flatten_drivers, "race": flatten.flatten_races,
    "driver_standing": flatten.flatten_driver_rankings, "team_standing": flatten.flatten_team_rankings,
}


@pytest.mark.parametrize("feed", ALL_FEEDS, ids=lambda f: f.name)
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_flatten_matches_brute_force(spark, request, feed, which, scratch):
    root = request.getfixturevalue(which)
    out = JOBS[feed.name](spark, root, f"{scratch}/{feed.name}")
    assert out.columns == feed.columns
    got = Counter(tuple(r) for r in out.collect())
    fields = [(f.name, f.path, f.type) for f in feed.fields]
    rs = brute.once(brute.rows(root, feed.table))
    want = Counter(brute.typed(rec, fields) for _, _, rec in brute.records(rs, feed.nested))
    assert got == want


def test_partitioned_read_back_keeps_types_and_order(spark, sf, scratch):
    out = flatten.flatten_races(spark, sf, f"{scratch}/races")
    assert dict(out.dtypes)["season"] == "bigint"
    assert out.columns[-5:] == ["season", "status", "timezone", "type", "weather"]


def test_refuses_output_that_holds_input(spark, scratch):
    src = f"{scratch}/landing"
    spark.range(3).write.parquet(f"{src}/race_responses.parquet")
    from pitwall.sources.files import write_parquet
    df = spark.read.parquet(f"{src}/race_responses.parquet")
    with pytest.raises(ValueError):
        write_parquet(df, src)


def test_overwrite_replaces_earlier_output(spark, sf, scratch):
    path = f"{scratch}/teams"
    flatten.flatten_teams(spark, sf, path)
    again = flatten.flatten_teams(spark, sf, path)
    assert again.count() == flatten.flatten_feed(spark, sf, flatten.TEAMS).count()


def _shuffled(node) -> list:
    """Columns of every shuffle below a physical plan node."""
    own = [node.output().mkString(" ")] if node.nodeName() == "Exchange" else []
    return own + [c for i in range(node.children().size()) for c in _shuffled(node.children().apply(i))]


def test_flatten_plan_has_no_python_and_shuffles_no_bodies(spark, sf, scratch):
    path = f"{scratch}/race_responses.parquet"
    spark.read.parquet(f"{sf}/race_responses.parquet").repartition(8).write.parquet(path)  # enough files to parse in parallel as they are
    plan = flatten.flatten_feed(spark, scratch, flatten.RACES)._jdf.queryExecution().executedPlan()
    assert "Python" not in plan.toString()
    shuffled = _shuffled(plan.initialPlan())
    assert shuffled and not any("body" in columns for columns in shuffled)


def test_quoted_and_text_numbers(spark):
    # Made-up envelope for the test: points as number, quoted number and other text.
    from pitwall.plans.feeds import DRIVER_STANDINGS
    from pitwall.sources.responses import records_from
    body = ('{"response": [{"points": 25, "season": "2019", "driver": {"id": 1}},'
            ' {"points": "12.5", "season": 2019, "driver": null}, {"points": "n/a"}, null]}')
    df = spark.createDataFrame([(1, 200, body)], "response_id long, http_status int, body string")
    got = records_from(df, DRIVER_STANDINGS, ["points", "season", "driver_id"], meta=(), keep_null=True).collect()
    assert [tuple(r) for r in got] == [(25.0, 2019, 1), (12.5, 2019, None), (None, None, None), (None, None, None)]
