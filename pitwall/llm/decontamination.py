"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over consecutive words that looks at some places and
ignores the others, so a changed word at an ignored place doesn't hide a copied
passage. Seeds of the benchmark and of the training texts are joined on their
hashes; each hit is checked by laying the whole passage over the text at that place.

No overlap is missed: where 12 or more words agree and at most one in five is
changed, either four agreeing words stand in a row, or there are four times three
of them with one changed word between each. The two masks look for just that.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places looked at (1) and ignored (0).
MASKS = ("1111", "111011101110111")
#: Words that must agree for an overlap to count, or all words of a shorter passage.
LEAST_WORDS = 12
#: Share of words that agree in an overlap.
LEAST_SHARE = 0.8
#: Benchmark text handled in one pass over the documents.
BLOCK_BYTES = 32 << 20
#: Words compared at once when passages are laid over a text.
WORDS_AT_ONCE = 1 << 20

OVERLAP = "struct<item_id:long,text_word:long,item_word:long,words:long,matched:long>"

#: UTF-8 bytes as words see them: letters, digits and all beyond ASCII kept, the rest blank.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of letters and digits."""
    return text.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` of each size, one after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Begin, end and agreeing words of the stretch with the most of them, among those that agree at the least share."""
    percent = round(100 * LEAST_SHARE)
    gain = np.concatenate(([0], np.cumsum(np.where(same, 100 - percent, -percent))))
    agreeing = np.concatenate(([0], np.cumsum(same)))
    # The longest such stretch before each end begins where the gain first was no higher than there.
    begins = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    end = int(np.argmax(agreeing - agreeing[begins]))
    begin = int(begins[end])
    places = np.flatnonzero(same[begin:end])
    if not len(places):
        return 0, 0, 0
    return begin + int(places[0]), begin + int(places[-1]) + 1, len(places)


class Seeds:
    """Hashed seeds of benchmark passages, looked up in texts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.ids, self.passages = [], []
        for item_id, text in items:
            if words := words_of(text or ""):
                self.ids.append(item_id)
                self.passages.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]))
        rng = np.random.default_rng(7)
        self.factors = rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.lengths = np.array([len(p) for p in self.passages], int)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = np.concatenate(self.passages) if self.passages else np.zeros(0, int)
        # A passage shorter than the masks is its own seed, every word of it.
        short = sorted({len(p) for p in self.passages if len(p) < min(map(len, MASKS))})
        self.masks = [np.flatnonzero(np.array(list(m)) == "1") for m in MASKS] + [np.arange(n) for n in short]
        self.tables = []
        for k, mask in enumerate(self.masks):
            hashes, where = [], []
            for i, p in enumerate(self.passages):
                if k < len(MASKS) or len(p) == len(mask):
                    at, h = self._hash(p, mask)
                    hashes.append(h)
                    where.append(np.column_stack((np.full(len(at), i), at)))
            hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
            order = np.argsort(hashes, kind="stable")
            self.tables.append((hashes[order], np.concatenate(where)[order] if where else np.zeros((0, 2), int)))

    def _hash(self, words: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where every place looked at holds a benchmark word, and the hashes there."""
        n = len(words) - int(mask[-1])
        if n <= 0:
            return np.zeros(0, int), np.zeros(0, np.uint64)
        known = words > 0
        ok = known[mask[0]:mask[0] + n].copy()
        for o in mask[1:]:
            ok &= known[o:o + n]
        at = np.flatnonzero(ok)
        total = np.zeros(len(at), np.uint64)
        for o in mask:
            total += words[at + o].astype(np.uint64) * self.factors[o]
        total ^= total >> np.uint64(29)
        return at, total * self.factors[-1]

    def _promising(self, coded: np.ndarray, placed: np.ndarray) -> list[list[int]]:
        """The different ``(passage, start in the text)`` at which enough words agree in all."""
        if not len(placed):
            return []
        shift = self.lengths.max()
        item, start = np.divmod(np.unique(placed[:, 0] * (len(coded) + shift) + placed[:, 1] + shift), len(coded) + shift)
        start -= shift
        a = np.maximum(0, -start)
        sizes = np.minimum(self.lengths[item], len(coded) - start) - a
        enough = np.zeros(len(item), bool)
        blocks = np.flatnonzero(np.diff(np.cumsum(sizes) // WORDS_AT_ONCE, prepend=-1))
        for i, j in zip(blocks, [*blocks[1:], len(item)]):
            own = slice(i, j)
            same = self.words[_ranges(self.starts[item[own]] + a[own], sizes[own])] == coded[_ranges(start[own] + a[own], sizes[own])]
            agreeing = np.add.reduceat(same, np.cumsum(sizes[own]) - sizes[own], dtype=int)
            enough[own] = agreeing >= np.minimum(LEAST_WORDS, self.lengths[item[own]])
        return np.column_stack((item, start))[enough].tolist()

    def overlaps(self, text: str) -> list[tuple]:
        """``(item_id, text_word, item_word, words, matched)`` of the best overlap with each passage found in ``text``."""
        words = words_of(text)
        coded = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        placed = [np.zeros((0, 2), int)]
        for mask, (hashes, where) in zip(self.masks, self.tables):
            at, h = self._hash(coded, mask)
            first, last = np.searchsorted(hashes, h, "left"), np.searchsorted(hashes, h, "right")
            hits = where[_ranges(first, last - first)]
            hits[:, 1] = np.repeat(at, last - first) - hits[:, 1]
            placed.append(hits)
        best: dict[int, tuple] = {}
        for item, start in self._promising(coded, np.concatenate(placed)):
            passage = self.passages[item]
            a, b = max(0, -start), min(len(passage), len(coded) - start)
            begin, end, matched = best_stretch(passage[a:b] == coded[start + a:start + b])
            if matched >= min(LEAST_WORDS, len(passage)) and matched > best.get(item, (0,) * 5)[4]:
                best[item] = (self.ids[item], start + a + begin, a + begin, end - begin, matched)
        return list(best.values())


def _search(seeds: Seeds):
    @F.pandas_udf(f"array<{OVERLAP}>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([seeds.overlaps(t or "") for t in texts])
    return search


def overlaps(benchmark: DataFrame, text: Column) -> Column:
    """Overlaps of each text with the passages of ``benchmark`` (``item_id, text``), as an array of structs.

    A benchmark of any size is handled in blocks of about ``BLOCK_BYTES`` of
    text, each carried to the tasks by itself; every text is compared with all
    of them. Null and wordless texts and passages overlap with nothing. Repeated
    passages are reported under each of their ids.
    """
    passages = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = passages.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    found = []
    for block in range(blocks):
        items = passages.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).collect()
        seeds = Seeds(sorted((tuple(r) for r in items), key=lambda r: (r[0] is None, r[0] or 0, r[1])))
        found.append(_search(seeds)(text))
    return F.concat(*found) if len(found) > 1 else found[0]


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the place and quality of the best overlap per passage."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    found = overlaps(spark.read.parquet(f"{root}/benchmark.parquet"), F.col("text"))
    return (documents.select("doc_id", F.explode(found).alias("overlap")).select("doc_id", "overlap.*")
            .withColumn("share", F.col("matched") / F.col("words")))
