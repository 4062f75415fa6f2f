"""Brute-force reference computations in plain Python over the landed tables.

They parse every body with the standard ``json`` module and follow the
documented rules literally, one row at a time, so they share no code with the
Spark jobs under test.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

NUM = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def once(rs):
    seen, out = set(), []
    for r in rs:
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            out.append(r)
    return out


def parse(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def valid(rs):
    for r in rs:
        if r["http_status"] != 200:
            continue
        doc = parse(r["body"])
        if doc is None or not isinstance(doc.get("response"), list):
            continue
        yield r, doc


def records(rs, nested=False):
    """(row, position, record) for every record of valid responses, nulls included."""
    for r, doc in valid(rs):
        if not nested:
            for i, rec in enumerate(doc["response"]):
                yield r, i, rec
        else:
            k = 0
            for env in doc["response"]:
                inner = env.get("response") if isinstance(env, dict) else None
                if isinstance(inner, list):
                    for rec in inner:
                        yield r, k, rec
                        k += 1


def get(rec, path):
    cur = rec
    for p in path.split("."):
        if not isinstance(cur, dict) or p not in cur:
            return None
        cur = cur[p]
    return cur


def as_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM.match(v):
        return float(v.strip())
    return None


def as_long(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    d = as_double(v)
    if d is None or math.isnan(d) or math.isinf(d) or d != math.floor(d):
        return None
    return int(d)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def typed(rec, fields):
    """Flat row for a record given [(name, path, type)]."""
    out = []
    for name, path, kind in fields:
        v = get(rec, path) if isinstance(rec, dict) else None
        out.append(as_long(v) if kind == "bigint" else as_double(v) if kind == "double" else as_text(v))
    return tuple(out)


def latest(items, key):
    """items: (keyvals, fetched_at, response_id, pos, payload); keep the latest per key."""
    best = {}
    for k, f, rid, pos, payload in items:
        rank = (f, rid, -pos)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, payload)
    return {k: v[1] for k, v in best.items()}


def current_standings(root):
    items = []
    for r, pos, rec in records(rows(root, "driver_standing_responses")):
        if rec is None:
            continue
        key = (as_long(rec.get("season")), as_long(get(rec, "driver.id")))
        items.append((key, r["fetched_at"], r["response_id"], pos, rec))
    return latest(items, None)


def current_races(root):
    items = []
    for r, pos, rec in records(rows(root, "race_responses")):
        if rec is None:
            continue
        rid = as_long(rec.get("id"))
        if rid is None:
            continue
        items.append((rid, r["fetched_at"], r["response_id"], pos, rec))
    return latest(items, None)
