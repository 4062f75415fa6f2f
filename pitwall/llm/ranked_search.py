"""Ranked lexical search with range-maximum tables over posting lists.

Documents are indexed in blocks. A term's posting list holds its documents and
their impacts, and a sparse table over it answers the largest impact among any
stretch of documents. The sum of these maxima over a query's terms bounds every
score in an interval of documents. The most promising intervals are split first,
at the document of greatest impact, which is scored; an interval is left once
its bound is below the k-th best score.

A first pass splits a few intervals in each block. The k-th best score found so
far, over all blocks, is then where the full search starts from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import run_folder

#: Query text handled in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Postings and documents indexed at once; a block holds this many and one batch more at most.
BLOCK_POSTINGS, BLOCK_DOCUMENTS = 1 << 19, 1 << 15
#: Intervals split for each query in the first pass over a block, and at a time in the second.
FIRST_SPLITS, SPLITS_AT_ONCE = 24, 32

#: UTF-8 bytes as terms see them: A-Z as a-z, digits and all beyond ASCII kept, the rest blank.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_DOCUMENT_BITS = 16


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of each size, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Queries:
    """The distinct terms of each query, how often each occurs, and the queries' ids."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        self.vocabulary: dict[bytes, int] = {}
        asked: dict[int, list[int]] = {}
        for i, text in items:
            asked.setdefault(i, []).extend(self.vocabulary.setdefault(t, len(self.vocabulary)) for t in terms_of(text))
        coded = [(i, np.unique(terms, return_counts=True)) for i, terms in asked.items() if terms]
        self.ids = [i for i, _ in coded]
        self.sizes = np.array([len(terms) for _, (terms, _) in coded], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.concatenate([terms for _, (terms, _) in coded] or [np.zeros(0, np.int64)]).astype(np.int64)
        self.repeats = np.concatenate([counts for _, (_, counts) in coded] or [np.zeros(0, np.int64)]).astype(np.int64)


class Index:
    """Posting lists of a block of documents, one after the other, under one sparse table of maxima."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, size: int) -> None:
        keys = terms.astype(np.int64) << _DOCUMENT_BITS | documents
        order = np.argsort(keys, kind="stable")
        self.size, self.keys = size, keys[order]
        levels = [impacts[order] << _DOCUMENT_BITS | documents[order]]  # so that a maximum names its document
        longest = int(np.bincount(terms).max()) if len(terms) else 0
        while 2 << len(levels) - 1 <= longest:
            half = 1 << len(levels) - 1
            level = levels[-1].copy()
            np.maximum(level[:-half], level[half:], out=level[:-half])
            levels.append(level)
        self.levels = np.stack(levels)

    def bounds(self, queries: Queries, query: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query and interval of documents: a bound of the scores, and the document of greatest impact.

        Of a single document the bound is the score.
        """
        if not len(query) or not len(self.keys):
            return np.zeros(len(query), np.int64), first
        sizes = queries.sizes[query]
        at = _spread(queries.starts[query], sizes)
        lists = queries.terms[at] << _DOCUMENT_BITS
        low = np.searchsorted(self.keys, lists + np.repeat(first, sizes))
        high = np.searchsorted(self.keys, lists + np.repeat(end, sizes))
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        largest = np.maximum(self.levels[level, np.minimum(low, len(self.keys) - 1)], self.levels[level, np.maximum(high - (1 << level), 0)])
        largest[high <= low] = 0
        starts = np.cumsum(sizes) - sizes
        bound = np.add.reduceat((largest >> _DOCUMENT_BITS) * queries.repeats[at], starts)
        return bound, np.maximum.reduceat(largest, starts) & (1 << _DOCUMENT_BITS) - 1


def search(index: Index, queries: Queries, ids: np.ndarray, least: np.ndarray, k: int, at_once: int,
           rounds: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, document, score`` of the ``k`` best documents of each query that score ``least`` or more, ties to smaller ids.

    With ``rounds`` the search stops early, with the best documents so far.
    """
    query = np.arange(len(queries.ids))
    first, end = np.zeros(len(query), np.int64), np.full(len(query), index.size)
    bound, top = index.bounds(queries, query, first, end)
    best, least = (np.zeros(0, np.int64),) * 3, np.maximum(least, 1)
    while len(query) and rounds != 0:
        rounds = rounds and rounds - 1
        order = np.lexsort((-bound, query))
        query, first, end, bound, top = (x[order] for x in (query, first, end, bound, top))
        chosen = np.arange(len(query)) - np.searchsorted(query, query) < at_once
        q, a, b, d = query[chosen], first[chosen], end[chosen], top[chosen]

        best = tuple(np.concatenate(both) for both in zip(best, (q, d, index.bounds(queries, q, d, d + 1)[0])))
        order = np.lexsort((ids[best[1]], -best[2], best[0]))
        best = tuple(x[order] for x in best)
        place = np.arange(len(order)) - np.searchsorted(best[0], best[0])
        least = least.copy()
        last = place == k - 1
        least[best[0][last]] = np.maximum(least[best[0][last]], best[2][last])
        good = (place < k) & (best[2] >= least[best[0]])
        best = tuple(x[good] for x in best)

        q, a, b = np.concatenate((q, q)), np.concatenate((a, d + 1)), np.concatenate((d, b))
        some = a < b
        q, a, b = q[some], a[some], b[some]
        new = (q, a, b, *index.bounds(queries, q, a, b))
        query, first, end, bound, top = (np.concatenate((x[~chosen], y)) for x, y in zip((query, first, end, bound, top), new))
        open_ = bound >= least[query]
        query, first, end, bound, top = (x[open_] for x in (query, first, end, bound, top))
    return best


def _postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id, n_terms, terms, counts``: of each document the length, and how often it holds each term of ``vocabulary``."""
    schema = pa.schema([("id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                coded = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                found = np.unique(coded[coded >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(found[0])
                counts.append(found[1])
            ends = pa.array(np.cumsum([len(t) for t in terms]), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int32())) for x in (terms, counts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *lists], schema=schema)
    return documents.mapInArrow(count, "id long, n_terms long, terms array<int>, counts array<int>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """``ids, lengths, number of terms, terms, counts`` of some documents at a time, the shortest first."""
    held, postings, rows = [], 0, 0

    def block() -> tuple[np.ndarray, ...]:
        table = pa.Table.from_batches(held).sort_by("n_terms").combine_chunks()
        terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
        return (table.column("id").to_numpy(), table.column("n_terms").to_numpy(), terms.value_lengths().to_numpy(),
                terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64))

    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            held.append(part)
            postings += len(part.column("terms").flatten())
            rows += part.num_rows
            if postings >= BLOCK_POSTINGS or rows >= BLOCK_DOCUMENTS:
                yield block()
                held, postings, rows = [], 0, 0
    if held:
        yield block()


def _found(postings: DataFrame, queries: Queries, weights: np.ndarray, documents: int, terms: int, least: np.ndarray, k: int,
           first_pass: bool) -> DataFrame:
    """``item_id, doc_id, score`` of each block's best documents."""
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
    items = np.array(queries.ids, np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, sizes, own, counts in _blocks(batches):
            document = np.repeat(np.arange(len(ids)), sizes)
            length = 25 + 75 * lengths * documents // max(1, terms)
            impacts = weights[own] * (1_000_000_000 * counts // (1000 * counts + 8 * length[document]))
            index = Index(own, document, impacts, len(ids))
            query, found, score = search(index, queries, ids, least, k, *((1, FIRST_SPLITS) if first_pass else (SPLITS_AT_ONCE,)))
            yield pa.RecordBatch.from_arrays([pa.array(items[query]), pa.array(ids[found]), pa.array(score)], schema=schema)
    return postings.mapInArrow(find, "item_id long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", query: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``item_id, rank, doc_id, score``.

    A term weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))``; a document's score
    grows with how often it holds the query's terms and falls with its length.
    Only scores above 0 count; equal scores are ranked by smaller id.

    Null texts have no terms. Rows without an id take no part. Repeated documents
    are ranked each. A repeated query counts once; different texts of one query
    id are asked together. Other columns are ignored; an empty table gives an
    empty result. Queries are handled in blocks of ``QUERY_BYTES``, each with a
    pass over all documents; results go to the shared work folder.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "ranked-search")
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    asked = queries.select(F.col(item_id).cast("long").alias("id"), F.col(query).alias("text")).where("id is not null").distinct()
    blocks = 1 + asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // QUERY_BYTES
    for block in range(blocks):
        items = Queries(sorted(map(tuple, asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()), key=lambda r: (r[0], r[1] or "")))
        _postings(texts, items.vocabulary).write.parquet(f"{folder}/postings-{block}")
        postings = spark.read.parquet(f"{folder}/postings-{block}")
        n, total = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        df = np.zeros(len(items.vocabulary), np.int64)
        for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)

        least = dict.fromkeys(items.ids, 1)
        nothing = np.zeros(len(items.ids), np.int64)
        first = _ranked(_found(postings, items, weights, n, total, nothing, k, True), k)
        least.update(first.where(F.col("rank") == k).select("item_id", "score").collect())
        least = np.array([least[i] for i in items.ids], np.int64)
        _ranked(_found(postings, items, weights, n, total, least, k, False), k).write.parquet(f"{folder}/ranked-{block}")
    return spark.read.parquet(*[f"{folder}/ranked-{block}" for block in range(blocks)])


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that rank highest for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
