"""Removal of long byte strings that occur more than once in a corpus.

Windows of the given length are grouped by the smallest hash among their
halves; equal windows fall into one group wherever they stand. A run of
neighbouring windows that occurs elsewhere as a whole is found by one hash of
it. What is left, mostly the edges of repeated passages, is small: the texts of
a group's different runs are put into one suffix array, in which equal windows
are neighbours. Groups too large for one task are counted window by window instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.suffix_array import suffix_array
from pitwall.session import run_folder

#: Text of one group that goes into a suffix array (about 200 times its size in memory); a larger group's windows are
#: sorted by their hashes instead.
SUFFIX_ARRAY_BYTES = 1 << 21
#: Text of one group that a single task compares; the windows of a larger group are counted over all tasks.
GROUP_BYTES = 1 << 22

#: Length from which a repeated string is removed, however few words it has.
LENGTH = 400

#: Words between blanks; in scripts written without blanks every character may be one.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORDS = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")

_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


class Hashes:
    """Hashes of any substring of a text, from running sums."""

    up, down = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)

    def __init__(self, text: np.ndarray) -> None:
        if len(text) >= len(self.up):
            Hashes.up, Hashes.down = _powers(_BASE, 2 * len(text)), _powers(_INVERSE, 2 * len(text))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[text] * self.down[:len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.up[start]
        x = (x ^ (x >> np.uint64(32))) * _SPREAD
        return x ^ (x >> np.uint64(29))

    def windows(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length`` bytes."""
        n = len(self.sums) - length
        x = (self.sums[length:] - self.sums[:n]) * self.up[:n]
        x = (x ^ (x >> np.uint64(32))) * _SPREAD
        return x ^ (x >> np.uint64(29))


def _sliding(values: np.ndarray, span: int, pick: np.ufunc, beyond: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``span`` neighbouring values."""
    padded = np.full(-(-len(values) // span) * span, np.uint64(beyond))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, span)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - span + 1
    return pick(back[:n], ahead[span - 1:span - 1 + n])


def runs(hashes: Hashes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes grouped by the smallest hash among their halves.

    Returns that hash, the first and last start of each run of neighbouring
    windows that have it in common, and whether a run may repeat itself. Equal
    windows have equal hashes wherever they stand, so only runs with one hash
    need be compared.
    """
    part = hashes.windows(length // 2)
    span = length - length // 2 + 1
    least = _sliding(part, span, np.minimum, 2**64 - 1)
    n = len(least)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.append(first[1:], n) - 1
    if (last - first).max() >= length:  # a run in monotonous text: cut it
        first = np.concatenate([np.arange(a, b + 1, length) for a, b in zip(first, last)])
        last = np.append(first[1:], n) - 1
    # Two equal windows of one run hold their smallest half at two places.
    edge = np.zeros(span - 1, np.uint64)
    smallest = part[part == _sliding(np.concatenate((edge, least, edge)), span, np.maximum, 0)]
    twice = np.unique(smallest[1:][smallest[1:] == smallest[:-1]])
    return least[first], first, last, np.isin(least[first], twice) if len(twice) else np.zeros(len(first), bool)


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows of ``length`` bytes also start elsewhere in the pieces."""
    text = b"".join(pieces)
    hashes = Hashes(np.frombuffer(text, np.uint8)).windows(length)
    starts = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
    inside = np.zeros(len(text), bool)
    for a, b in zip(starts, starts[1:]):
        inside[a:max(a, b - length + 1)] = True
    if len(text) <= SUFFIX_ARRAY_BYTES:
        order = np.array(suffix_array(text))
        order = order[inside[order]]
    else:
        order = np.flatnonzero(inside)
        order = order[np.argsort(hashes[order], kind="stable")]
    same = hashes[order[1:]] == hashes[order[:-1]]
    found = np.zeros(len(text), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return [found[a:max(a, b - length + 1)] for a, b in zip(starts, starts[1:])]


def _common(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    same, other = 0, min(len(a), len(b)) + 1
    while other - same > 1:
        middle = (same + other) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            other = middle
    return same


def _longest_common(parts: list[bytes]) -> list[int]:
    """For each string, how many first bytes it shares with the one of the others that is most like it."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    longest = [0] * len(parts)
    for i, j in zip(order, order[1:]):
        n = _common(parts[i], parts[j])
        longest[i], longest[j] = max(longest[i], n), max(longest[j], n)
    return longest


def repeated_in_group(pieces: list[bytes], length: int) -> list[tuple[int, np.ndarray]]:
    """``repeated_windows`` of the different runs of one group: where the windows looked at begin in each piece, and which repeat.

    All windows hold the half with the smallest hash, so equal ones hold it at the
    same place. Where every piece has it once, one byte that no text holds stands for
    it, and what no other piece has before or after it is left out.
    """
    half = length // 2
    at = int(np.argmin(Hashes(np.frombuffer(pieces[0], np.uint8)).windows(half)))
    anchor = pieces[0][at:at + half]
    places = [p.find(anchor) for p in pieces]
    if any(a < 0 or p.find(anchor, a + 1) >= 0 for a, p in zip(places, pieces)):
        return [(0, found) for found in repeated_windows(pieces, length)]
    before = _longest_common([p[:a][::-1] for a, p in zip(places, pieces)])
    after = _longest_common([p[a + half:] for a, p in zip(places, pieces)])
    short = length - half + 1
    left = [i for i in range(len(pieces)) if before[i] + 1 + after[i] >= short]
    cut = [pieces[i][places[i] - before[i]:places[i]] + b"\xff" + pieces[i][places[i] + half:places[i] + half + after[i]] for i in left]
    out = [(0, np.zeros(0, bool))] * len(pieces)
    for i, found in zip(left, repeated_windows(cut, short) if left else ()):
        out[i] = places[i] - before[i], found
    return out


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of every text. ``whole`` is the hash of all that a run covers; ``itself`` tells whether it may repeat itself."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, rows = [], 0
            for key, text in zip(batch["text_key"], batch["text"]):
                hashes = Hashes(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
                if len(hashes.sums) > length:
                    least, first, last, itself = runs(hashes, length)
                    parts.append(pd.DataFrame({"least": least.view(np.int64), "whole": hashes.of(first, last + length).view(np.int64),
                                               "text_key": key, "first": first, "last": last, "itself": itself}))
                    rows += len(least)
                if rows > 200_000:
                    yield pd.concat(parts)
                    parts, rows = [], 0
            if parts:
                yield pd.concat(parts)
    return texts.mapInPandas(cut, "least long, whole long, text_key long, first long, last long, itself boolean")


def _judged(found: DataFrame) -> DataFrame:
    """The runs that matter: ``repeated`` ones occur elsewhere as a whole; those to ``compare`` stand for
    each different run of a group, or may repeat themselves.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, kept = (None, None), None  # group and hash of the row before the one kept back, and that row

        def rows(table: pd.DataFrame, after: tuple) -> pd.DataFrame:
            least, whole = (np.concatenate(([0], table[c], [0])) for c in ("least", "whole"))
            near = [least[1:-1] == least[:-2], least[1:-1] == least[2:]]
            for side, other, i in ((near[0], before, 0), (near[1], after, -1)):
                side[i] = other[0] is not None and other[0] == table["least"].iloc[i]
            equal = [whole[1:-1] == whole[:-2], whole[1:-1] == whole[2:]]
            equal[0][0], equal[1][-1] = before[1] == table["whole"].iloc[0], after[1] == table["whole"].iloc[-1]
            out = table.assign(repeated=near[0] & equal[0] | near[1] & equal[1], 
                               compare=near[0] & ~equal[0] | near[1] & ~equal[1] | table["itself"])
            return out[out["repeated"] | out["compare"]].drop(columns=["whole", "itself"])

        for batch in batches:
            table = batch if kept is None else pd.concat((kept, batch), ignore_index=True)
            if len(table) > 1:
                last = table.iloc[-1]
                yield rows(table.iloc[:-1], (last["least"], last["whole"]))
                before = tuple(table.iloc[-2][["least", "whole"]])
            kept = table.iloc[-1:]
        if kept is not None:
            yield rows(kept, (None, None))
    return (found.repartition("least").sortWithinPartitions("least", "whole", "text_key", "first")
            .mapInPandas(judge, "least long, text_key long, first long, last long, repeated boolean, compare boolean"))


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """Ranges ``text_key, first, last`` of repeated windows among the ``piece`` texts of each group ``least``."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, own, out = None, {}, []

        def compare_group() -> None:
            for (key, start), (offset, found) in zip(own.values(), repeated_in_group(list(own), length)):
                if len(found):
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], found.astype(np.int8), [0])))) + start + offset
                    out.extend((key, a, b - 1) for a, b in edges.reshape(-1, 2).tolist())

        def ranges() -> pd.DataFrame:
            table = pd.DataFrame(out, columns=["text_key", "first", "last"])
            out.clear()
            return table

        for batch in batches:
            for least, key, first, piece in batch[["least", "text_key", "first", "piece"]].itertuples(index=False, name=None):
                if least != group:
                    if own:
                        compare_group()
                    group, own = least, {}
                own[piece] = key, first  # equal pieces are known to repeat as a whole; one stands for them
            yield ranges()
        if own:
            compare_group()
            yield ranges()
    return (pieces.repartition("least").sortWithinPartitions("least", "text_key", "first")
            .mapInPandas(compare, "text_key long, first long, last long"))


def _counted(pieces: DataFrame, length: int) -> DataFrame:
    """What ``_compared`` returns, for groups of any size: equal windows are counted by their hashes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, start, piece in batch[["text_key", "first", "piece"]].itertuples(index=False, name=None):
                found = Hashes(np.frombuffer(piece, np.uint8)).windows(length)
                yield pd.DataFrame({"window": found.view(np.int64), "text_key": key, "start": start, "at": start + np.arange(len(found))})
    windows = pieces.mapInPandas(cut, "window long, text_key long, start long, at long")
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    at = F.col("at")
    return (windows.join(repeated, "window", "left_semi").groupBy("text_key", "start").agg(F.array_sort(F.collect_set("at")).alias("at"))
            .select("text_key", F.explode(F.arrays_zip(F.array_except(at, F.transform(at, lambda i: i + 1)).alias("first"),
                                                       F.array_except(at, F.transform(at, lambda i: i - 1)).alias("last"))).alias("range"))
            .select("text_key", "range.first", "range.last"))


def remove_repeats(df: DataFrame, text: str = "text", length: int = LENGTH, whole_characters: bool = False, least_words: int = 0) -> DataFrame:
    """``df`` with a struct ``repeats``: ``n_bytes, n_removed, n_spans`` and the bytes ``kept``.

    Every byte covered by a ``length``-byte string that starts in another place
    too, in the same text or any other, is removed; matches never reach over the
    end of a text and are judged on the input as a whole. ``n_spans`` counts the
    removed stretches. With ``whole_characters`` a UTF-8 character that is only
    partly covered stays, so ``kept`` is valid text. With ``least_words`` a
    stretch stays if it has fewer words and is shorter than ``LENGTH`` bytes.

    A null text counts as empty; texts shorter than ``length`` stay whole. All
    rows and columns are kept, repeated rows too; a column named ``repeats`` is
    replaced. An empty table gives an empty result. Intermediate tables go to the
    shared work folder.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "repeats")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    clean = F.coalesce(F.col(text), F.lit(""))
    texts = df.select(F.xxhash64(clean).alias("text_key"), clean.alias("text")).where(F.octet_length("text") >= length)
    judged = kept(_judged(_runs(texts, length)), "runs")

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series, places: pd.Series) -> pd.Series:
        raw = (t.encode("utf-8", "replace") for t in texts)
        return pd.Series([[t[p["first"]:p["last"] + length] for p in own] for t, own in zip(raw, places)])

    def pieces(runs: DataFrame) -> DataFrame:
        places = runs.groupBy("text_key").agg(F.collect_set(F.struct("least", "first", "last")).alias("places"))
        return (texts.join(places, "text_key").select("text_key", "places", cut("text", "places").alias("pieces"))
                .select("text_key", F.explode(F.arrays_zip("places", "pieces")).alias("x"))
                .select("x.places.least", "text_key", "x.places.first", F.col("x.pieces").alias("piece")))

    different = judged.where("compare")
    large = kept(different.groupBy("least").agg(F.sum(F.col("last") - F.col("first") + length).alias("size"))
                 .where(F.col("size") > GROUP_BYTES).select("least"), "large")
    if large.isEmpty():
        edges = kept(_compared(pieces(different), length), "edges")
    else:
        small = kept(_compared(pieces(different.join(F.broadcast(large), "least", "left_anti")), length), "edges")
        edges = small.unionByName(kept(_counted(pieces(different.join(F.broadcast(large), "least", "left_semi")), length), "large_edges"))

    ranges = judged.where("repeated").select("text_key", "first", "last").unionByName(edges).distinct()
    spans = ranges.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for t, own in zip(texts, ranges):
            t = (t or "").encode("utf-8", "replace")
            parts, at, spans = [], 0, 0
            stretches: list[list[int]] = []  # first and last of repeated windows that start side by side
            for r in own if own is not None else ():
                if stretches and r["first"] <= stretches[-1][1] + 1:
                    stretches[-1][1] = max(stretches[-1][1], r["last"])
                else:
                    stretches.append([r["first"], r["last"]])
            for first, last in stretches:
                end = last + length
                if end - first < LENGTH and len(_WORDS.findall(t[first:end].decode("utf-8", "ignore"))) < least_words:
                    continue
                while whole_characters and first < len(t) and t[first] & 0xC0 == 0x80:
                    first += 1
                while whole_characters and end < len(t) and t[end] & 0xC0 == 0x80:
                    end -= 1
                if first > at or not spans:
                    parts.append(t[at:first])
                    spans += 1
                at = max(at, end)
            left = b"".join((*parts, t[at:]))
            out.append((len(t), len(t) - len(left), spans, left))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    key = "text_key_of_repeats"
    return (df.withColumn(key, F.xxhash64(clean)).join(spans.withColumnsRenamed({"text_key": key, "ranges": "ranges_of_repeats"}), key, "left")
            .withColumn("repeats", remove(F.col(text), F.col("ranges_of_repeats"))).drop(key, "ranges_of_repeats"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once.

    ``kept_sha256`` is that of the bytes left; in ``text``, halves of characters are replaced.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                                            F.sha2("repeats.kept", 256).alias("kept_sha256"),
                                            F.make_valid_utf8(F.col("repeats.kept").cast("string")).alias("text"))
