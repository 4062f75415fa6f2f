"""Conversation repair against a search of all edits. The damaged conversations here are made up for the tests."""

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from pitwall.llm.conversation_repair import cheapest_edits, plan_repairs, repair, repair_report

TURNS = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\x0b\x0c\r"


def _all_edits(roles, states):
    """The cheapest and alphabetically first of all lists of edits that end in a sound conversation."""
    found = []

    def edit(i, out, cost, audit, inserts):
        if cost > 4 * len(roles):
            return
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", out):
            found.append((cost, audit))
        if inserts < len(roles) + 2:
            for role in "ua":
                edit(i, out + role, cost + 3, audit + "I", inserts + 1)
        if i < len(roles):
            edit(i + 1, out, cost + 4, audit + "D", inserts)
            if states[i] != "x":
                left = 3 * (states[i] == "t")
                edit(i + 1, out + roles[i], cost + left, audit + "K", inserts)
                for role in "ua":
                    edit(i + 1, out + role, cost + left + 3, audit + "R", inserts)

    edit(0, "", 0, "", 0)
    return min(found)


def test_cheapest_edits_match_all_edits():
    for n in range(4):
        for roles in itertools.product("sua?", repeat=n):
            for states in itertools.product("-tx", repeat=n):
                assert cheapest_edits("".join(roles), "".join(states)) == _all_edits("".join(roles), "".join(states))


def test_search_of_a_very_long_conversation_ends():
    rng = random.Random(4)
    cost, audit = cheapest_edits("".join(rng.choices("sua", k=50_000)), "".join(rng.choices("-tx", k=50_000)))
    assert len(audit.replace("I", "")) == 50_000 and cost > 0


def _expected(turns):
    seen, kinds, illegal = set(), [], 0
    for i, (_, role, text) in enumerate(turns):
        bare = text.strip(WHITE)
        kinds.append("b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t")
        seen.add((role, text))
        illegal += i > 0 and turns[i - 1][1][:1] + role[:1] not in ("su", "ua", "au")
    cost, audit = _all_edits("".join(r[:1] or " " for _, r, _ in turns), "".join("x" if k in "bd" else k for k in kinds))
    numbers = {t for t, _, _ in turns if t is not None}
    lines, left = [], iter(turns)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        due = "assistant" if lines and lines[-1].startswith("u") else "user"
        if edit != "D":
            lines.append(f"{role if edit == 'K' else due}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, kinds.count("b"), kinds.count("d"), kinds.count("t"),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_matches_plain_python(spark):
    rng = random.Random(8)
    rows, expected = [], {}
    texts = ["Fine.", "Cut", "", " \n", "Yes!\n\n", "é…", "A. b", None, "long " * 5000 + "?"]
    for conv in range(60):
        turns = sorted(((t, rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(texts))
                        for t in rng.sample(range(-3, 9), rng.randint(1, 4))), key=lambda r: r[0])
        if conv % 7 == 0:
            turns[0] = (None, *turns[0][1:])  # sorts first
        if conv % 5 == 0:
            turns.insert(1, turns[0])
            turns = turns[:4]
        key = None if conv == 59 else 2**53 + conv
        rows += [(key, *t) for t in turns]
        expected[key] = _expected([(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns])
    expected[-1] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, TURNS).withColumn("audit", F.lit("x")).withColumn("id", F.lit(0)).repartition(4)
    ids = df.select("conv_id").union(spark.sql("select -1L"))
    assert {r[0]: tuple(r)[1:] for r in repair_report(df, ids).collect()} == expected
    assert repair_report(df.limit(0), df.limit(0)).count() == 0


def test_repaired_turns_alternate(spark):
    df = spark.createDataFrame([(1, 0, "assistant", "Hello."), (1, 1, "assistant", "Cut"), (2, 0, "user", "")], TURNS)
    plans = plan_repairs(df).cache()
    assert {(r.conv_id, r.cost, r.audit) for r in plans.collect()} == {(1, 6, "RK"), (2, 4, "D")}
    assert [tuple(r) for r in repair(df, plans).orderBy("place").collect()] == [(1, 0, "R", "user", "Hello."), (1, 1, "K", "assistant", "Cut")]
