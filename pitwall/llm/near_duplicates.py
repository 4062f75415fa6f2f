"""Near-duplicate documents by an exact Jaccard join on word shingles with parity sketches.

A document's sketch has a bit for every hash value; each shingle flips its own
bit, so two sketches differ in at most as many bits as their sets differ in
shingles. Two documents of a given size and similarity differ in at most ``d``
shingles. With the sketch cut into more than ``d`` blocks, one block at least
must be equal in both, and documents are joined on equal blocks. Only documents
of like size meet: sizes are banded so that a pair lies in one band or two
neighbouring ones. Every candidate pair is then checked on its full sets.

Copies count once, and so do blocks that bring the same documents together.
Within a block, pairs are sifted by a second sketch, as long as the documents'
size asks for. Only as many pairs are checked as connect the group; those found
dissimilar may leave it in pieces, which the next round tries to connect. When a
round connects nothing more, what is near and still apart is checked in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.graph import connected_components
from pitwall.session import run_folder

#: Bits of the sketch by which pairs are sifted before their sets are compared; longer texts may have more.
SKETCH_BITS = 8192
#: Sets that share a block are compared row by row up to the smaller number, and cut into parts above the larger.
SMALL_GROUP, LARGE_GROUP = 8, 4096

_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_RANDOM = np.random.default_rng(11).integers(1, 2**63, (3, 4096), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES, _PLACES, _FACTORS = _RANDOM


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _FACTORS[-1]
    x = (x ^ (x >> np.uint64(29))) * _FACTORS[-2]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str], width: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``width`` words.

    Words are parted by blanks; A-Z count as a-z. A text with fewer words is one
    shingle, one without words has none.
    """
    at = 0
    while at < len(texts):  # about two million characters at a time, or one longer text
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < 2_000_000):
            size += len(texts[end])
            end += 1
        parts = [b" " + t.encode("utf-8", "replace").translate(_LOWER) for t in texts[at:end]]
        at = end
        text = np.frombuffer(b"".join(parts), np.uint8)
        blank = text == 32
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        if len(starts):
            place = np.arange(len(text)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(text)]))))
            letters = _BYTES[text] * (_PLACES[place & 4095] + (place >> 12).astype(np.uint64))
            letters[blank] = 0
            words = _mix(np.add.reduceat(letters, starts))
        else:
            words = np.zeros(0, np.uint64)
        ends = np.searchsorted(starts, np.cumsum([len(p) for p in parts]))
        full = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            full += words[i:i + len(full)] * _FACTORS[i]
        full = _mix(full)
        for a, b in zip(np.concatenate(([0], ends[:-1])), ends):
            if b - a >= width:
                yield np.unique(full[a:b - width + 1])
            elif b > a:
                yield _mix((words[a:b] * _FACTORS[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Smallest set size of each band: sets that can be similar lie in the same or neighbouring bands."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def block_keys(tokens: np.ndarray, percent: int, edges: np.ndarray) -> np.ndarray:
    """Hashes of the sketch blocks under which a set is filed, for its own band and the one below."""
    band = int(np.searchsorted(edges, len(tokens), side="right")) - 1
    keys = []
    for low in (band - 1, band):
        if low < 0:
            continue
        top = int(edges[low + 1]) - 1
        differ = (100 - percent) * (top + top * 100 // percent) // (100 + percent)  # shingles in one set only, at most
        spare = differ // 40
        blocks = differ + 1 + spare
        # Hashes are sorted and uniform, so a block is a slice of them.
        cuts = np.searchsorted(tokens, (np.arange(blocks, dtype=object) * 2**64 // blocks).astype(np.uint64))
        sizes = np.diff(np.append(cuts, len(tokens)))
        used = np.flatnonzero(sizes)
        sketch = np.zeros(blocks, np.uint64)
        sketch[used] = np.bitwise_xor.reduceat(_mix(tokens), cuts[used])
        # Of the equal blocks of a similar pair, at most ``spare`` are empty unless both sets have more empty ones.
        filed = np.arange(blocks) if blocks - len(used) > spare else used
        keys.append(_mix(sketch[filed] + _FACTORS[low] * (filed.astype(np.uint64) + np.uint64(1))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _set_key(tokens: np.ndarray) -> int:
    return int((_mix(tokens + _FACTORS[7]).sum(dtype=np.uint64) + np.uint64(len(tokens))).view(np.int64))


def _profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, text_key, set_key, n, sketch`` for each row; rows with equal sets share ``set_key``."""
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(_set_key(s), len(s), sketch(s, percent).tobytes()) for s in shingle_sets(list(batch["text"]), width)]
            yield pd.concat((batch[["id", "text_key"]], pd.DataFrame(sets, columns=["set_key", "n", "sketch"], index=batch.index)), axis=1)
    return texts.mapInPandas(profile, f"id {texts.schema['id'].dataType.simpleString()}, text_key long, set_key long, n long, sketch binary")


def _filed(texts: DataFrame, width: int, percent: int, edges: np.ndarray) -> DataFrame:
    """``block, set_key, n``: a row for each sketch block of each set."""
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks, keys, sizes, seen, rows = [], [], [], set(), 0
            for tokens in shingle_sets(list(batch["text"]), width):
                if len(tokens) and (key := _set_key(tokens)) not in seen:
                    seen.add(key)
                    blocks.append(block_keys(tokens, percent, edges))
                    keys.append(key)
                    sizes.append(len(tokens))
                    rows += len(blocks[-1])
                if rows > 500_000:
                    yield _table(blocks, keys, sizes)
                    blocks, keys, sizes, rows = [], [], [], 0
            if blocks:
                yield _table(blocks, keys, sizes)

    def _table(blocks: list, keys: list, sizes: list) -> pd.DataFrame:
        counts = [len(b) for b in blocks]
        return pd.DataFrame({"block": np.concatenate(blocks).view(np.int64), "set_key": np.repeat(np.array(keys, np.int64), counts),
                             "n": np.repeat(np.array(sizes, np.int64), counts)})

    return texts.select("text").mapInPandas(file, "block long, set_key long, n long")


def _shared(filed: DataFrame) -> DataFrame:
    """The rows of blocks that two or more sets have."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the row before: block, set_key, n, whether it was given out
        for batch in batches:
            block, key, n = (batch[c].to_numpy() for c in ("block", "set_key", "n"))
            if last:
                block, key, n = (np.concatenate(([old], new)) for old, new in zip(last[:3], (block, key, n)))
            new = np.ones(len(block), bool)
            new[1:] = (block[1:] != block[:-1]) | (key[1:] != key[:-1])
            block, key, n = block[new], key[new], n[new]
            if not len(block):
                continue
            first = np.ones(len(block), bool)
            first[1:] = block[1:] != block[:-1]
            out = ~first
            out[:-1] |= ~first[1:]
            given = bool(last and last[3])
            if given:
                out[0] = False
            last = (block[-1], key[-1], n[-1], bool(out[-1]) or (given and len(block) == 1))
            yield pd.DataFrame({"block": block[out], "set_key": key[out], "n": n[out]})
    return (filed.repartition("block").sortWithinPartitions("block", "set_key")
            .mapInPandas(keep, "block long, set_key long, n long"))


def sketch(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Bits that are each the parity of the set's hashes that fall on them, in words of 64.

    There are about as many bits as the square of the shingles by which similar
    sets differ, up to ``SKETCH_BITS`` or eight for each, so few fall together.
    """
    differ = 2 * (100 - percent) * len(tokens) // (100 + percent) + 1
    size = 1 << (max(256, min(differ * differ, max(SKETCH_BITS, 8 * differ))) - 1).bit_length()
    parity = np.bincount((_mix(tokens) & np.uint64(size - 1)).astype(int), minlength=size) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64)


def fold(words: np.ndarray, size: int) -> np.ndarray:
    """The sketch of the same set with ``size`` words only."""
    while len(words) > size:
        words = words[:len(words) // 2] ^ words[len(words) // 2:]
    return words


class Company:
    """Sets that share a block: what tells whether two of them may be similar."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, labels: np.ndarray, sketches: np.ndarray, percent: int) -> None:
        self.keys, self.n, self.labels, self.sketches, self.percent = keys, n, labels, sketches, percent

    def near(self, a, b) -> np.ndarray:
        """Whether sets ``a`` and ``b`` may be similar by size and sketch; no similar pair is left out."""
        bits = np.bitwise_count(self.sketches[a] ^ self.sketches[b]).sum(axis=-1, dtype=np.int64)
        x, y = self.n[a], self.n[b]
        return (((100 + self.percent) * bits <= (100 - self.percent) * (x + y))
                & (100 * np.minimum(x, y) >= self.percent * np.maximum(x, y)))

    def all_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All near pairs with different labels."""
        for a in range(len(self.keys) - 1):
            b = np.arange(a + 1, len(self.keys))
            b = b[self.labels[b] != self.labels[a]]
            b = b[self.near(a, b)]
            yield np.full(len(b), a), b

    def forest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Near pairs that connect all labels which near pairs connect, and few more."""
        left, found = np.arange(len(self.keys)), []
        while len(left):
            if not found:
                found, left = [left[-1]], left[:-1]
            here = found.pop()
            same = self.labels[left] == self.labels[here]
            taken = same.copy()
            taken[~same] = self.near(here, left[~same])
            b = left[taken & ~same]
            yield np.full(len(b), here), b
            found += left[taken].tolist()
            left = left[~taken]


def close_pairs(table: pd.DataFrame, percent: int, forest: bool) -> pd.DataFrame:
    """Pairs ``a, b`` of sets with different labels that may be similar, within groups of equal ``block``.

    With ``forest`` only as many as connect what near pairs connect.
    """
    block, key, n, label = (table[c].to_numpy() for c in ("block", "set_key", "n", "label"))
    starts = np.flatnonzero(np.diff(block, prepend=~block[:1]))
    sizes = np.diff(np.append(starts, len(block)))
    words = table["sketch"].map(len).to_numpy() // 8
    least = np.repeat(np.minimum.reduceat(words, starts), sizes)
    pairs = [np.zeros((0, 2), np.int64)]
    group, size = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes, sizes)
    for width in np.unique(least):
        rows = np.flatnonzero(least == width)
        sketches = np.stack([fold(np.frombuffer(x, np.uint64), width) for x in table["sketch"].iloc[rows]])
        own = Company(key[rows], n[rows], label[rows], sketches, percent)
        small = np.flatnonzero(size[rows] <= SMALL_GROUP)
        for step in range(1, SMALL_GROUP):
            a, b = small[:-step], small[step:]
            both = (group[rows[a]] == group[rows[b]]) & (own.labels[a] != own.labels[b])
            a, b = a[both], b[both]
            near = own.near(a, b)
            pairs.append(np.column_stack((own.keys[a[near]], own.keys[b[near]])))
        for first in np.flatnonzero(np.isin(rows, starts) & (size[rows] > SMALL_GROUP)):
            part = slice(first, first + size[rows[first]])
            company = Company(own.keys[part], own.n[part], own.labels[part], sketches[part], percent)
            pairs += [np.column_stack((company.keys[a], company.keys[b])) for a, b in (company.forest() if forest else company.all_pairs())]
    found = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
    return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})


def _close(rows: DataFrame, percent: int, forest: bool) -> DataFrame:
    """``close_pairs`` of every block, as distinct rows ``a, b``."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
            open_ = (batch["block"] == batch["block"].iloc[-1]).to_numpy()
            rest = batch[open_]
            if not open_.all():
                yield close_pairs(batch[~open_], percent, forest)
        if rest is not None:
            yield close_pairs(rest, percent, forest)
    return (rows.select("block", "set_key", "n", "label", "sketch").repartition("block").sortWithinPartitions("block", "set_key")
            .mapInPandas(find, "a long, b long").distinct())


def _companies(shared: DataFrame) -> DataFrame:
    """``block, set_key, n`` without the blocks that bring the same sets together as another one does.

    Blocks of many sets are cut into parts, each pair of which meets by itself.
    """
    key = F.col("set_key")
    blocks = shared.groupBy("block").agg(F.bit_xor(F.xxhash64(key)).alias("x"), F.bit_xor(F.xxhash64(key, F.lit(1))).alias("y"),
                                         F.count("*").alias("size"))
    one = blocks.groupBy("x", "y", "size").agg(F.min("block").alias("block")).select("block", F.ceil(F.col("size") / LARGE_GROUP).alias("parts"))
    own = F.pmod(F.xxhash64(key, F.lit(2)), "parts")
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.xxhash64("block", F.least(own, other), F.greatest(own, other)))
    return shared.join(one, "block").select(F.explode(F.when(F.col("parts") == 1, F.array("block")).otherwise(cells)).alias("block"),
                                            "set_key", "n")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``a, b`` those whose sets are similar, as edges ``src, dst``."""
    @F.pandas_udf("boolean")
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        def check(p: bytes, q: bytes) -> bool:
            both = np.concatenate((np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)))
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            return 100 * common >= percent * (len(both) - common)
        return pd.Series([check(p, q) for p, q in zip(x, y)], dtype=bool)

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(name), F.col("tokens").alias(f"{name}_tokens"))

    return (pairs.join(side("b"), "b").join(side("a"), "a").where(similar("a_tokens", "b_tokens"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _groups(df: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """``id, text_key, n, label`` for every row; linked rows share ``label``, and ``n`` is 0 for rows that link with nothing."""
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "near-duplicates")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    clean = F.coalesce(F.col(text), F.lit(""))
    texts = df.select(F.col(doc_id).alias("id"), F.xxhash64(clean).alias("text_key"), clean.alias("text"))
    profiles = kept(_profiles(texts, width, percent), "profiles")
    largest = profiles.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    shared = kept(_shared(_filed(texts, width, percent, size_bands(percent, largest))), "shared")
    rows = kept(_companies(shared), "companies")

    sets = profiles.select("set_key", "text_key", "sketch").join(rows.select("set_key").distinct(), "set_key", "left_semi")
    sets = kept(sets.groupBy("set_key").agg(F.min("text_key").alias("text_key"), F.first("sketch").alias("sketch")), "sets")

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {_set_key(s): s for s in shingle_sets(list(batch["text"]), width)}
            yield pd.DataFrame({"set_key": list(found), "tokens": [s.tobytes() for s in found.values()]})

    # Forests first, as long as they connect anything new. What is near and still apart then is looked at pair by pair.
    labels = sets.select("set_key", F.col("set_key").alias("label"))
    for step in count():
        forest = step == 0 or merged
        rows = kept(rows.select("block", "set_key", "n").join(labels, "set_key"), f"rows-{step}")
        apart = rows.groupBy("block").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y").select("block")
        pairs = _close(rows.join(apart, "block", "left_semi").join(sets.select("set_key", "sketch"), "set_key"), percent, forest)
        pairs = kept(pairs, f"pairs-{step}")
        if step == 0:
            # One text for each set in a pair. A forest names every set that is near another, so later pairs have no other sets.
            wanted = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), "set_key", "left_semi")
            full = (texts.select("text_key", "text").join(wanted.select("text_key").distinct(), "text_key", "left_semi").select("text")
                    .mapInPandas(tokens, "set_key long, tokens binary").dropDuplicates(["set_key"]))
            full = kept(full, "tokens")
        more = kept(_similar(pairs, full, percent), f"links-{step}")
        merged = not more.isEmpty()
        if merged:
            # A label stands for all links found before.
            links = more.unionByName(labels.where("set_key <> label").select(F.col("set_key").alias("src"), F.col("label").alias("dst")))
            nodes = sets.select(F.col("set_key").alias("id"))
            labels = kept(connected_components(nodes, links).withColumnRenamed("id", "set_key"), f"labels-{step}")
        if not forest:
            break

    return (profiles.join(labels, "set_key", "left")
              .withColumn("label", F.coalesce("label", "set_key")).select("id", "text_key", "n", "label"))


def components(df: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Two documents link when they share ``percent`` of their joint shingles of
    ``width`` words, or more; ``component_id`` is the smallest id that links
    reach, a document's own included. No link is missed.

    A null text counts as empty; empty texts link with nothing. A null id is
    never the smallest, so it gets the id of a document it links with, or null.
    Repeated rows and ids are kept. Other columns are ignored; an empty table
    gives an empty result. Intermediate tables go to the shared work folder.
    """
    groups = _groups(df, doc_id, text, width, percent)
    first = groups.where("n > 0").groupBy("label").agg(F.min("id").alias("component_id"))
    return groups.join(first, "label", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def one_per_group(df: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``df`` with one row of each component (see ``components``), the one with the smallest id.

    Ties between texts of one id go to one of them by hash. Rows equal in id and
    text count as copies, empty ones too; other empty texts all stay. A row
    without an id stays only where no row of its component has one.
    """
    groups = _groups(df, doc_id, text, width, percent)
    first = (groups.where("n > 0").groupBy("label").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("x"))
             .select("x.id", "x.text_key"))
    chosen = first.unionByName(groups.where("n = 0").select("id", "text_key").distinct())
    key = "text_key_of_groups"
    rows = df.withColumn(key, F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    return (rows.join(chosen, rows[doc_id].eqNullSafe(chosen["id"]) & (rows[key] == chosen["text_key"]), "left_semi")
            .dropDuplicates([doc_id, key]).drop(key))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents that share 85% of their four-word shingles."""
    return components(spark.read.parquet(f"{root}/documents.parquet"))
