"""Repair of damaged conversations by a depth-first branch-and-bound search for the cheapest edits.

A sound conversation is an optional system turn, then user and assistant in
turn, ending with the assistant. Every row is kept (K), given the role that is
due (R) or deleted (D), and empty turns can be inserted (I). Of the cheapest
lists of edits the alphabetically first one is taken.

Rows stream through the tasks in order. The search needs a letter or two of
each row, so a task never holds the texts of a conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall.session import run_folder

REROLE, DELETE, INSERT, LEFT_TRUNCATED = 3, 4, 3, 3
#: What a row may be: sound, cut off, or to be deleted (blank or a duplicate).
SOUND, TRUNCATED, SURPLUS = "-", "t", "x"

# Where a conversation stands: nothing yet, or after a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The place that each role's initial leads to.
_KEPT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
#: The place that an inserted or renamed turn leads to.
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_WHITE = " \t\n\x0b\x0c\r"
_COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _moves(place: int, role: str, state: str) -> Iterator[tuple[str, int, int]]:
    """``edit, cost, next place`` of each edit that uses up a row, in alphabetical order."""
    yield "D", DELETE, place
    if state != SURPLUS:
        left = LEFT_TRUNCATED if state == TRUNCATED else 0
        if role in _KEPT[place]:
            yield "K", left, _KEPT[place][role]
        yield "R", left + REROLE, _DUE[place]


def suffix_bounds(roles: str, states: str) -> list[tuple[int, ...]]:
    """For each row and place, the least that the edits from there on cost; audits play no part in it."""
    def with_inserts(costs: list[int]) -> tuple[int, ...]:
        start, system, user, assistant = costs
        user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
        return min(start, INSERT + user), min(system, INSERT + user), user, assistant

    never = (len(roles) + 2) * (DELETE + INSERT)
    bounds = [with_inserts([0, never, never, 0])]
    for role, state in zip(reversed(roles), reversed(states)):
        bounds.append(with_inserts([min(cost + bounds[-1][to] for _, cost, to in _moves(place, role, state)) for place in range(4)]))
    return bounds[::-1]


@lru_cache(4096)
def cheapest_edits(roles: str, states: str) -> tuple[int, str]:
    """Cost and edits of the best repair of rows with these role initials and states.

    The stack holds prefixes of edits so that they are visited in alphabetical
    order. A prefix is dropped when it can't end below the limit, or when an
    earlier one came to the same row and place at no greater cost. The bound at
    the root can be reached, so the search starts from it and takes time in
    proportion to the rows.
    """
    bounds = suffix_bounds(roles, states)
    limit, best = bounds[0][_START], None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, _START, 0, None)]
    while stack:
        row, place, cost, edits = stack.pop()
        if cost + bounds[row][place] > limit or cost >= reached.get((row, place), cost + 1):
            continue
        reached[row, place] = cost
        if row == len(roles) and place in (_START, _ASSISTANT):
            limit, best = cost - 1, (cost, edits)  # what follows in the alphabet must be cheaper
            continue
        moves = [("I", INSERT, _DUE[place], row)]
        if row < len(roles):
            moves += [(edit, more, to, row + 1) for edit, more, to in _moves(place, roles[row], states[row])]
        stack += [(at, to, cost + more, (edit, edits)) for edit, more, to, at in sorted(moves, reverse=True)]
    cost, edits = best
    audit = []
    while edits:
        edit, edits = edits
        audit.append(edit)
    return cost, "".join(reversed(audit))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 256)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _streamed(df: DataFrame, each, schema: str) -> DataFrame:
    """``each(rows)`` of every conversation, whose rows come in order; results are led by ``conv_id``."""
    result = StructType([df.schema["conv_id"], *StructType.fromDDL(schema)])
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conversation, *row) for conversation, rows in groupby(_rows(batches), itemgetter(0)) for row in each(rows))
        return _batches(found, arrow)
    return df.mapInArrow(run, result)


def _prepared(df: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role, text))
    # Two texts count as one when their lengths and digests agree.
    same = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return df.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                     F.unhex(F.sha2(same, 256)).alias("same"))


def plan_repairs(df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest edits that mend it.

    ``gaps`` counts turn numbers missing between the first and the last.
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end) count rows by their first fault, ``illegal``
    neighbours whose roles may not follow each other. ``audit`` lists the edits.

    Rows are ordered by turn (null first), rows of one turn by role and digest.
    A null role or text counts as a space. Rows without an id form one
    conversation. Other columns are ignored; an empty table gives an empty result.
    """
    rows = _prepared(df, conv_id, turn, role, text)
    end = F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)
    state = F.when(end == "", "b").when(end.isin(*".!?"), SOUND).otherwise(TRUNCATED)
    codes = rows.select("conv_id", "turn", "role", "same", F.substring("role", 1, 1).alias("initial"), state.alias("state"))

    def plan(turns: Iterator[tuple]) -> Iterator[tuple]:
        seen, roles, states = set(), [], []
        count = dict.fromkeys(("b", "d", TRUNCATED, SOUND), 0)
        first = last = None
        numbers = illegal = 0
        for _, number, _, same, initial, found in turns:
            if number is not None and number != last:
                first, last, numbers = number if first is None else first, number, numbers + 1
            if found != "b" and same in seen:
                found = "d"
            seen.add(same)
            count[found] += 1
            illegal += bool(roles) and roles[-1] + initial not in ("su", "ua", "au")
            roles.append(initial or " ")
            states.append(SURPLUS if found in "bd" else found)
        gaps = last - first + 1 - numbers if numbers else 0
        yield gaps, count["b"], count["d"], count[TRUNCATED], illegal, *cheapest_edits("".join(roles), "".join(states))

    return _streamed(codes.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "same"), plan, _COUNTS)


def repair(df: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The repaired turns, ``conv_id, place, edit, role, text``, by the ``plans`` made for the same rows.

    ``place`` counts from 0. Deleted rows are left out, and a conversation of
    which nothing stays has no row. Rows of a conversation lie together, in order.
    """
    rows = _prepared(df, conv_id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    audits = plans.select("conv_id", "audit").withColumns({name: F.lit(None).cast(rows.schema[name].dataType)
                                                           for name in ("turn", "role", "text", "same")})
    both = rows.unionByName(audits).select("conv_id", F.col("audit").isNull().alias("is_row"), "turn", "role", "same", "text", "audit")

    def apply(rows: Iterator[tuple]) -> Iterator[tuple]:
        audit = next(rows)[-1]  # sorted before the turns
        place, written = _START, 0
        for edit in audit:
            _, _, _, role, _, text, _ = next(rows) if edit != "I" else (None,) * 3 + ("", None, "", None)
            if edit == "D":
                continue
            place = _KEPT[place][role[0]] if edit == "K" else _DUE[place]
            yield written, edit, role if edit == "K" else _ROLES[place], text
            written += 1

    return _streamed(both.repartition("conv_id").sortWithinPartitions("conv_id", "is_row", "turn", "role", "same"), apply,
                     "place long, edit string, role string, text string")


def _digests(repaired: DataFrame) -> DataFrame:
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        sha = hashlib.sha256()
        for _, place, _, role, text in rows:
            sha.update(f"{chr(10) * (place > 0)}{role}:{text}".encode("utf-8", "replace"))
        yield (sha.hexdigest(),)
    return _streamed(repaired, digest, "repaired_sha256 string")


def repair_report(df: DataFrame, conversations: DataFrame) -> DataFrame:
    """``plan_repairs`` with a digest of each repaired conversation (``role:text``, joined by line feeds).

    ``conversations`` (``conv_id``) names those to report; one that has no rows
    left gets zeros, no edits and the digest of nothing.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "conversations")
    plan_repairs(df).write.parquet(folder)
    plans = spark.read.parquet(folder)
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    whole = (ids.join(plans, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
             .join(_digests(repair(df, plans)), F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id"))
    return (whole.withColumnRenamed("id", "conv_id").fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"])
            .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}))
