"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared by the general pigeonhole principle. The bits are
dealt into parts, and each part gets a threshold of its own, from -1 (the part
is not looked at) upwards. When the thresholds plus one add up to one more than
the bits that may differ, two near fingerprints meet in some part's threshold.
Correlated bits go to one part, so that what they have in common costs once, and
dynamic programming finds the thresholds with the fewest expected candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitwall.operators.graph import connected_components
from pitwall.session import run_folder

BITS, SEED = 64, 42
#: Fingerprints by which parts and thresholds are chosen. They decide how fast the search is, not what it finds.
SAMPLE = 2048
#: Fingerprints compared with each other in one group; larger groups are divided by further bits.
GROUP = 4096
#: Moving a row costs about as much as comparing so many pairs.
ROW_COST = 20
#: Groups up to this size are compared together, row by row.
_SMALL = 8

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, width: int = 3) -> int:
    """The bits that are set in over half of the hashes of the text's shingles of ``width`` words, repeats included.

    Words are parted by blanks, and A-Z count as a-z. A text with fewer words is
    one shingle; without words, the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])[:max(1, len(words) - width + 1)].tolist()
    ends = (ends[min(width, len(words)) - 1:] - 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)), ">u8", len(starts))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def fingerprints(df: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """``id, fingerprint`` of every row; the fingerprint is a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), width) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])
    rows = df.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def correlated_parts(bits: np.ndarray, n: int) -> list[list[int]]:
    """The columns of ``bits`` in ``n`` parts of like size, each grown from the bits that agree most with it."""
    centred = bits - bits.sum(axis=0) / max(1, len(bits))
    spread = np.sqrt((centred ** 2).sum(axis=0))
    alike = np.abs(centred.T @ centred) / np.maximum(np.outer(spread, spread), 1e-9)
    constant = np.flatnonzero(spread == 0)
    alike[np.ix_(constant, constant)] = 1  # these tell nothing apart: together they can be passed over
    left, parts = list(range(bits.shape[1])), []
    for size in [len(x) for x in np.array_split(np.arange(bits.shape[1]), n)]:
        part = [max(left, key=lambda b: alike[b, left].sum())]
        left.remove(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda b: alike[b, part].sum()))
            left.remove(part[-1])
        parts.append(sorted(part))
    return parts


def thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds by which pairs within ``distance`` meet; ``costs[part][t + 1]`` is the cost of threshold ``t``."""
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more in range(distance + 2 - used):
                option = (cost + part[more], [*chosen, more - 1])
                step[used + more] = min(step.get(used + more, option), option)
        best = step
    return best[distance + 1]


def plan(sample: np.ndarray, count: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits (0 the lowest) with their thresholds, for ``count`` fingerprints like those of ``sample``."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(float)
    a, b = np.triu_indices(len(sample), 1)
    differing = sample[a] ^ sample[b]
    plans = []
    for n in range(1, distance + 3):
        parts, costs = correlated_parts(bits, n), []
        for part in parts:
            apart = np.bitwise_count(differing & _mask(part))
            costs.append([0.0])
            for t in range(distance + 1):
                # The sample can't show rare meetings; there are no fewer than among random bits.
                by_chance = sum(math.comb(len(part), k) for k in range(t + 1)) / 2 ** len(part)
                share = max(by_chance, float((apart <= t).mean()) if len(apart) else 0.0)
                costs[-1].append(count * count / 2 * share + ROW_COST * count * math.comb(len(part), t))
        cost, chosen = thresholds(costs, distance)
        plans.append((cost, [(part, t) for part, t in zip(parts, chosen) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _mask(bits) -> np.uint64:
    return np.uint64(sum(1 << int(b) for b in bits))


def _signed(mask: np.uint64) -> Column:
    return F.lit(int(np.array(mask, np.uint64).view(np.int64)))


def _filed(prints: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """``key, known, fingerprint``: two fingerprints within a part's threshold share a key; ``known`` are the bits it stands for."""
    masks = [_signed(_mask(set(part) - set(ignored))) for part, t in parts for ignored in combinations(part, t)]
    rows = prints.select("fingerprint", F.explode(F.array(*masks)).alias("known"))
    return rows.select(F.xxhash64("known", F.col("known").bitwiseAND(F.col("fingerprint"))).alias("key"), "known", "fingerprint")


def _divided(filed: DataFrame, distance: int) -> DataFrame:
    """The rows of large groups under new keys: of the bits not known yet, cut into ``distance + 1`` parts, near ones share a part."""
    @F.pandas_udf("array<long>")
    def wider(known):
        def masks(mask: int) -> list[int]:
            free = [b for b in range(BITS) if not mask >> b & 1]
            return [int(np.int64(np.array(mask | int(_mask(part)), np.uint64).view(np.int64))) for part in np.array_split(free, distance + 1)]
        made = {mask: masks(int(mask) % 2**64) for mask in known.unique()}
        return known.map(made)

    rows = filed.select("key", "fingerprint", F.explode(wider("known")).alias("known"))
    return rows.select(F.xxhash64("key", "known", F.col("known").bitwiseAND(F.col("fingerprint"))).alias("key"), "known", "fingerprint")


def forest(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near pairs that connect all fingerprints which near pairs connect, and no more of them than that takes."""
    left, found = prints, []
    while len(left):
        if not found:
            found, left = [left[-1:]], left[:-1]
        here = found.pop()
        near = np.bitwise_count(left ^ here) <= distance
        if near.any():
            found += np.split(left[near], near.sum())
            yield np.repeat(here, near.sum()), left[near]
            left = left[~near]


def links_in_groups(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs within groups of equal, sorted ``keys``."""
    size = np.searchsorted(keys, keys, "right") - np.searchsorted(keys, keys)
    pairs = []
    small, group = prints[size <= _SMALL], keys[size <= _SMALL]
    for step in range(1, _SMALL):
        near = (group[step:] == group[:-step]) & (np.bitwise_count(small[step:] ^ small[:-step]) <= distance)
        pairs.append((small[:-step][near], small[step:][near]))
    large = np.flatnonzero((size > _SMALL) & (np.searchsorted(keys, keys) == np.arange(len(keys))))
    for at in large:
        pairs += forest(prints[at:at + size[at]], distance)
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _links(filed: DataFrame, distance: int) -> DataFrame:
    """Near pairs ``src, dst`` that connect each group's near fingerprints."""
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last group may go on
            yield given(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        yield given(keys, prints)

    def given(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        sides = links_in_groups(keys, prints, distance)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in sides], schema=schema)

    rows = filed.select("key", "fingerprint").repartition("key").sortWithinPartitions("key", "fingerprint")
    return rows.mapInArrow(find, "src long, dst long").distinct()


def near_fingerprints(prints: DataFrame, distance: int = 2, group: int = GROUP) -> DataFrame:
    """Links ``src, dst`` between the distinct values of ``fingerprint`` that differ in ``distance`` bits or fewer.

    The links connect what near pairs connect, but not every pair is listed. A
    group of over ``group`` fingerprints that share a key is divided by further
    bits, time and again, so that no task holds more than that.
    """
    spark, folder = prints.sparkSession, run_folder(prints.sparkSession, "near-fingerprints")
    sample = [r[0] for r in prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).collect()]
    parts = plan(np.array(sample, np.int64).view(np.uint64), prints.count(), distance)
    filed, links, level = _filed(prints, parts), None, 0
    while True:
        large = filed.groupBy("key").count().where(F.col("count") > group).select("key")
        large.write.parquet(f"{folder}/large-{level}")
        large = spark.read.parquet(f"{folder}/large-{level}")
        if done := large.isEmpty():
            found = _links(filed, distance)
        else:
            found = _links(filed.join(large, "key", "left_anti"), distance)
        found.write.parquet(f"{folder}/links-{level}")
        if done:
            break
        _divided(filed.join(large, "key", "left_semi"), distance).distinct().write.parquet(f"{folder}/filed-{level}")
        filed, level = spark.read.parquet(f"{folder}/filed-{level}"), level + 1
    return spark.read.parquet(*[f"{folder}/links-{i}" for i in range(level + 1)])


def simhash_components(df: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Two documents link when their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest id that links reach, a document's own
    included. ``fingerprint`` is written as 16 hexadecimal digits.

    Null, empty and blank texts have the fingerprint 0, which links like any
    other. Repeated rows and ids are kept. A null id is never the smallest. Other
    columns are ignored; an empty table gives an empty result. Intermediate
    tables go to the shared work folder.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "simhash")
    fingerprints(df, doc_id, text, width).write.parquet(f"{folder}/prints")
    rows = spark.read.parquet(f"{folder}/prints")
    rows.groupBy("fingerprint").agg(F.min("id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    links = near_fingerprints(distinct.select("fingerprint"), distance)
    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = connected_components(linked, links).select(F.col("id").alias("fingerprint"), "label")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    first = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    found = labelled.join(first, "label").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents whose fingerprints of three-word shingles differ in two bits at most."""
    return simhash_components(spark.read.parquet(f"{root}/documents.parquet"))
