"""Toxicity: a string-kernel support vector machine over words, with Nyström landmarks.

The kernel compares two words by the letter triples they share in order.
Letters of a triple may lie up to ``MAX_STEP`` apart and count less the further
apart they are, so inserted or missing letters lower the similarity only a
little. The machine is linear in the similarities to a few hundred landmark
words. A text is judged by its most suspicious words.

Labels belong to texts, not words: training starts from words that toxic texts
use more than others, then keeps as examples the words that give each toxic
text away, and all words of the clean ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Furthest step from one letter of a triple to the next, and the weight lost with each letter passed over.
MAX_STEP, DECAY = 3, 0.6
#: Training rows read at most, half of them toxic where there are enough.
TRAINING_ROWS = 6000
#: Landmark words taken from suspicious and from ordinary ones.
LANDMARKS = (120, 60)
#: Word scores that describe a text: its highest ones, in order.
TOP_WORDS = 3
#: First letters by which rare words are counted together when training starts.
STEM = 5
_FLOOR = -1.5
_SPACE, _OTHER = 0, 255
_STEPS = [(a, b) for a in range(1, MAX_STEP + 1) for b in range(1, MAX_STEP + 1)]


def _letter_codes() -> np.ndarray:
    """Six-bit codes: blanks 0, a-z from 1, Latin letters with accents after them, other letters share the rest."""
    table = np.full(0x110000, _OTHER, np.uint8)
    for point in range(0x3000):
        c = chr(point)
        if c.isspace():
            table[point] = _SPACE
        elif "a" <= c <= "z":
            table[point] = point - 96
        elif 0xDF <= point <= 0xFF and c.isalpha():
            table[point] = 27 + point - 0xDF
        elif c.isalpha():
            table[point] = 60 + point % 4
    table[0x3001:] = 60
    return table


_CODES = _letter_codes()


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of the lower-cased texts, each after a blank, and the number of codes of each text.

    Signs within words are left out: ``i.d.i.o.t`` reads as ``idiot``.
    """
    points = np.frombuffer("".join(" " + t for t in texts).lower().encode("utf-32-le", "replace"), np.uint32)
    sizes = np.array([1 + len(t.lower()) for t in texts])
    codes = _CODES[points]
    keep = codes != _OTHER
    counts = np.add.reduceat(keep, np.concatenate(([0], np.cumsum(sizes)[:-1])), dtype=np.int64)
    return codes[keep], counts


def _norms(longest: int = 4096) -> np.ndarray:
    """Length of the triple vector of a word of so many letters that are all different."""
    total = np.zeros(longest + 1)
    for a, b in _STEPS:
        total[a + b:] += DECAY ** (2 * (a + b - 2)) * np.arange(1, longest + 2 - a - b)
    return np.sqrt(np.maximum(total, 1e-9))


_NORMS = _norms()


@dataclass
class Words:
    """Words of some texts: letter codes, where each word starts (at its blank), letters so far, and the length of each."""
    codes: np.ndarray
    starts: np.ndarray
    depth: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> Words:
        starts = np.flatnonzero(codes == _SPACE)
        lengths = np.diff(np.append(starts, len(codes))) - 1
        depth = np.arange(len(codes), dtype=np.int32) - np.repeat(starts, lengths + 1).astype(np.int32)
        return cls(codes, starts, depth, lengths)

    def triples(self):
        """For each pair of steps: the triples ending at positions ``a + b`` onwards, whether each lies in one word, its weight."""
        c = self.codes.astype(np.int32)
        for a, b in _STEPS:
            n = len(c) - a - b
            if n > 0:
                yield a + b, (c[:n] << 12) | (c[a:a + n] << 6) | c[a + b:], self.depth[a + b:] >= a + b, DECAY ** (a + b - 2)

    def score(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Value of every word under a weight for each triple."""
        total = np.zeros(len(self.codes), np.float32)
        for at, triple, inside, weight in self.triples():
            total[at:] += weights[triple] * (inside * np.float32(weight))
        return np.add.reduceat(total, self.starts) / _NORMS[np.minimum(self.lengths, len(_NORMS) - 1)] + bias


def _word_list(words: list[str]) -> Words:
    return Words.of(letters([" ".join(words)])[0])


def _similarities(words: list[str], marks: list[str]) -> np.ndarray:
    """Kernel values of ``words`` (rows) with ``marks`` (columns)."""
    m = _word_list(marks)
    which = np.repeat(np.arange(len(marks)), m.lengths + 1)
    known = np.unique(np.concatenate([t[ok] for _, t, ok, _ in m.triples()] or [np.zeros(0, np.int32)]))
    row = np.full(1 << 18, len(known), np.int32)
    row[known] = np.arange(len(known))
    table = np.zeros((len(known) + 1, len(marks)), np.float32)
    for at, triple, ok, weight in m.triples():
        np.add.at(table, (row[triple[ok]], which[at:][ok]), weight)
    table /= _NORMS[np.minimum(m.lengths, len(_NORMS) - 1)]
    out = []
    for i in range(0, len(words), 4000):
        w = _word_list(words[i:i + 4000])
        total = np.zeros((len(w.codes), len(marks)), np.float32)
        for at, triple, ok, weight in w.triples():
            total[at:] += table[np.where(ok, row[triple], len(known))] * np.float32(weight)
        out.append(np.add.reduceat(total, w.starts, axis=0) / _NORMS[np.minimum(w.lengths, len(_NORMS) - 1)][:, None])
    return np.concatenate(out) if out else np.zeros((0, len(marks)), np.float32)


def _triple_weights(marks: list[str], alpha: np.ndarray) -> np.ndarray:
    """The machine's weight of every triple: landmarks weighted by ``alpha`` and added up."""
    m = _word_list(marks)
    share = np.repeat(alpha / _NORMS[np.minimum(m.lengths, len(_NORMS) - 1)], m.lengths + 1)
    weights = np.zeros(1 << 18)
    for at, triple, ok, weight in m.triples():
        np.add.at(weights, triple[ok], share[at:][ok] * weight)
    return weights.astype(np.float32)


def _fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(12):
        active = y * (x @ w) < 1
        xa = x[active] * weight[active][:, None]
        new = np.linalg.solve(xa.T @ x[active] + penalty, xa.T @ y[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-4])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def _distinct_words(text: str) -> list[str]:
    return sorted({w for part in text.lower().split() if len(w := re.sub(r"[\W\d_]+", "", part)) > 1})


@dataclass
class Model:
    """Weights of the letter triples, and how a text's highest word scores become a probability."""
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def top_scores(self, texts: list[str]) -> np.ndarray:
        """The ``TOP_WORDS`` highest word scores of each text, highest first; missing words count as harmless."""
        out = np.full((len(texts), TOP_WORDS), _FLOOR)
        at = 0
        while at < len(texts):  # about two million characters at a time, or one longer text
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) < 2_000_000):
                size += len(texts[end])
                end += 1
            codes, counts = letters(texts[at:end])
            words = Words.of(codes)
            scores = np.maximum(words.score(self.weights, self.bias), _FLOOR)
            scores[words.lengths < 2] = _FLOOR
            ends = np.searchsorted(words.starts, np.cumsum(counts))
            for i, (a, b) in enumerate(zip(np.concatenate(([0], ends[:-1])), ends), at):
                best = np.sort(np.partition(scores[a:b], -TOP_WORDS)[-TOP_WORDS:] if b - a > TOP_WORDS else scores[a:b])[::-1]
                out[i, :len(best)] = best
            at = end
        return out

    def probabilities(self, texts: list[str]) -> np.ndarray:
        x = np.column_stack((self.top_scores(texts), np.ones(len(texts))))
        return 1 / (1 + np.exp(-np.clip(x @ self.calibration, -30, 30)))


def _fit_words(words: list[list[str]], toxic: np.ndarray) -> Model:
    """The machine over the distinct words of each text, not calibrated yet."""
    used = [Counter(w for ws, t in zip(words, toxic) if t == label for w in ws) for label in (0, 1)]
    share = max(1, int((toxic == 0).sum())) / max(1, int(toxic.sum()))
    stems = [Counter(s for ws, t in zip(words, toxic) if t == label for s in {w[:STEM] for w in ws}) for label in (0, 1)]

    def suspicion_of(word: str, counts: list[Counter]) -> float:
        """Toxic texts per clean text that use the word, doubting words seen only once or twice."""
        n = counts[1][word]
        return n * share / (counts[0][word] + 1) * (1 if n > 2 else 0.3 if n == 2 else 0.05)

    suspicion = {w: max(suspicion_of(w, used), suspicion_of(w[:STEM], stems)) for w in used[1]}
    ordinary = sorted(used[0], key=lambda w: (-used[0][w], w))
    index = {w: i for i, w in enumerate(sorted(suspicion.keys() | used[0].keys()))}
    names = list(index)
    clean = np.array([used[0][w] for w in names], float)
    scores = np.array([suspicion.get(w, 0.0) for w in names])
    per_text = [np.array([index[w] for w in ws], int) for ws, t in zip(words, toxic) if t and ws]
    model = Model(np.zeros(1 << 18, np.float32), _FLOOR, np.zeros(TOP_WORDS + 1))
    for _ in range(3):
        # Each toxic text's most suspicious words are the examples of toxic words.
        chosen = Counter(int(i) for own in per_text for i in own[np.argsort(-scores[own], kind="stable")[:2]])
        marks = [names[i] for i, _ in sorted(chosen.items(), key=lambda x: (-x[1], names[x[0]]))[:LANDMARKS[0]]]
        marks += [w for w in ordinary[:: max(1, len(ordinary) // LANDMARKS[1])][:LANDMARKS[1]] if w not in set(marks)]
        if not chosen or len(marks) < 2:
            return model
        values, vectors = np.linalg.eigh(_similarities(marks, marks).astype(float))
        root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
        positive = np.array(sorted(chosen))
        negative = np.flatnonzero(clean > 0)
        negative = negative[np.argsort(-scores[negative], kind="stable")[:8_000]]  # the hardest ones decide the border
        rows = np.concatenate((positive, negative))
        x = np.column_stack((_similarities([names[i] for i in rows], marks) @ root, np.ones(len(rows))))
        y = np.repeat((1.0, -1.0), (len(positive), len(negative)))
        weight = np.concatenate(([float(chosen[i]) for i in positive], np.minimum(clean[negative], 20)))
        w = _fit_svm(x, y, weight)
        model = Model(_triple_weights(marks, root @ w[:-1]), float(w[-1]), model.calibration)
        scores = _word_list(names).score(model.weights, model.bias)
    return model


def fit(texts: list[str], toxic: np.ndarray, folds: int = 3) -> Model:
    """Train on labelled texts; the calibration uses texts that the words' scores were not learned from.

    Without a toxic example nothing is known to be toxic, and every score is next to 0.
    """
    toxic = np.asarray(toxic, int)
    if not toxic.any():
        return Model(np.zeros(1 << 18, np.float32), _FLOOR, np.append(np.zeros(TOP_WORDS), -30.0))
    words = [_distinct_words(t) for t in texts]
    fold = np.arange(len(texts)) % folds
    tops = np.full((len(texts), TOP_WORDS), _FLOOR)
    for k in range(folds):
        rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        if len(own) and len(rest):
            tops[own] = _fit_words([words[i] for i in rest], toxic[rest]).top_scores([texts[i] for i in own])
    model = _fit_words(words, toxic)
    model.calibration = _fit_logistic(tops, toxic)
    return model


def training_sample(documents: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of up to ``rows`` labelled documents that ``usable`` (of ``doc_id``) admits.

    Rows are picked by hashed id: up to half of them toxic, then clean ones. A
    document with several labels counts as toxic if any of them says so.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).where(usable)
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    bad = known.where("toxic = 1").orderBy(*order).limit(rows // 2)
    good = known.where("toxic = 0").orderBy(*order).limit(rows - rows // 2)
    picked = F.broadcast(bad.union(good))  # at most ``rows`` rows
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(picked, "doc_id")


def probability(model: Model, text: Column) -> Column:
    """Probability that each text is toxic; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities([t or "" for t in texts]))
    return score(text)


#: Remainder of crc32(doc_id) by 4 that marks the rows kept for measuring.
HELD_OUT = 2


def is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT


def train(spark: SparkSession, root: str, documents: DataFrame) -> Model:
    """Fit on the labelled ``documents`` outside the held-out part; ``labels`` lie under ``root``.

    A task fits the model to the bounded sample, so that the session's own process gets the weights only, not the texts.
    """
    def fit_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}, dtype=object), *batches])
        sample = sample.sort_values(["doc_id", "text"]).drop_duplicates("doc_id")
        model = fit(list(sample["text"]), sample["toxic"].to_numpy(int))
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias], "calibration": [model.calibration.tobytes()]})

    sample = training_sample(documents, spark.read.parquet(f"{root}/labels.parquet"), ~is_held_out())
    fitted = sample.repartition(1).mapInPandas(fit_sample, "weights binary, bias double, calibration binary").first()
    if fitted is None:  # no labelled document, so no task
        return fit([], np.zeros(0))
    return Model(np.frombuffer(fitted["weights"], np.float32), fitted["bias"], np.frombuffer(fitted["calibration"]))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from a score of 0.3 on."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(spark, root, documents)
    return documents.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
                            probability(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
