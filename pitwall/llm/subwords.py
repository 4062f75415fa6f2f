"""SentencePiece encoding with sampled segmentations, and decoding.

A text can be cut into vocabulary pieces in many ways. Each way has a
probability, the product of its pieces' probabilities. ``Sampler.sample`` draws
``k`` different ways without replacement by the Gumbel top-k method: every way
gets its log probability plus Gumbel noise, and the ``k`` greatest are wanted.
They are found best first (A*): a node stands for all ways that begin alike, its
bound is the greatest noisy value among them, drawn from the exact distribution
of that maximum, and the node with the greatest bound is opened next.

Pieces don't cross the start of a word, so the lattice is worked out once for
each distinct word of a batch. Random numbers are hashes of the row's key and
the place in the text, so a row's samples don't depend on its neighbours.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: After so many characters of a word its running sums are brought back to 1, to stay in range.
RESCALE_AFTER = 64
#: Characters and rows worked on together. The more there are, the more words repeat, and each distinct one is worked out once.
BATCH_CHARACTERS, BATCH_ROWS = 600_000, 4000

SEGMENTATION = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("n_pieces", T.IntegerType()), T.StructField("log_probability", T.DoubleType()),
    T.StructField("log_inclusion", T.DoubleType()), T.StructField("decodes", T.BooleanType()),
    T.StructField("ids", T.ArrayType(T.IntegerType())),
])

_SPACE = ord("▁")
_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def _times(n: int, factor: np.uint64) -> np.ndarray:
    return np.array([n * int(factor) % 2**64], np.uint64)


def _uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """Numbers between 0 and 1, both left out."""
    return ((_mix(seed + _times(step, _M1)) >> np.uint64(12)).astype(float) + 0.5) / 2.0**52


class Vocabulary:
    """The pieces of a SentencePiece model, as a prefix tree for many positions at once.

    A piece's probability falls with its rank in the vocabulary (Zipf's law),
    raised to the power ``alpha``: 0 makes all pieces alike, larger values favour
    the pieces learned first.
    """

    def __init__(self, model_file: str, alpha: float = 1.0) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.byte_ids = np.zeros(256, np.int32)
        self.texts: list[bytes] = []
        pieces: list[tuple[str, int]] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.texts.append(b"")
            else:
                self.texts.append(piece.replace("▁", " ").encode())
                pieces.append((piece, i))
        if any("▁" in p.lstrip("▁") for p, _ in pieces):
            raise ValueError("a piece of this vocabulary reaches over the start of a word")
        self.longest = max(len(p) for p, _ in pieces)
        ranks = np.array([-model.get_score(i) for _, i in pieces])
        order = np.empty(len(ranks), int)
        order[np.argsort(ranks, kind="stable")] = np.arange(len(ranks))
        weights = (order + 2.0) ** -alpha
        weights /= weights.sum()
        # An unknown character is spelled in bytes and weighs less than any piece.
        self.unknown_weight = float(weights.min()) / 2

        nodes: dict[str, int] = {"": 0}
        edges: dict[int, int] = {}
        ids, node_weights = {}, {}
        for (piece, i), weight in zip(pieces, weights):
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(nodes)
                    edges[nodes[piece[:n - 1]] << 21 | ord(piece[n - 1])] = nodes[piece[:n]]
            ids[nodes[piece]], node_weights[nodes[piece]] = i, weight
        self.node_ids = np.full(len(nodes), -1, np.int32)
        self.node_ids[list(ids)] = list(ids.values())
        self.node_weights = np.zeros(len(nodes))
        self.node_weights[list(node_weights)] = list(node_weights.values())

        # Edges in hash tables; those whose place is taken go to the next table.
        self.tables = []
        keys, values = np.array(list(edges), np.uint64), np.array(list(edges.values()), np.int32)
        while len(keys):
            bits = max(8, int(len(keys)).bit_length() + 2)
            salt = _times(2 * len(self.tables) + 1, _M1)[0]
            table = np.full(1 << bits, 2**64 - 1, np.uint64), np.full(1 << bits, -1, np.int32)
            at = (keys * salt) >> np.uint64(64 - bits)
            _, first = np.unique(at, return_index=True)
            table[0][at[first]], table[1][at[first]] = keys[first], values[first]
            self.tables.append((np.uint64(64 - bits), salt, *table))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]

    def step(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The node that each character leads to, or -1."""
        keys = nodes.astype(np.uint64) << np.uint64(21) | characters
        found = np.full(len(keys), -1, np.int32)
        open_ = np.arange(len(keys))
        for shift, salt, known, values in self.tables:
            at = (keys[open_] * salt) >> shift
            hit = known[at] == keys[open_]
            found[open_[hit]] = values[at[hit]]
            open_ = open_[~hit & (known[at] != np.uint64(2**64 - 1))]
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell; the blank put before every text is taken off."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


class Lattice:
    """All pieces that fit into some words, with the probability of each as the next one at its place.

    ``chars`` holds the words one after another, ``left`` the characters up to
    the end of the word. Pieces are sorted by start, longer ones first; those at place ``i`` are
    ``begin[i]`` to ``begin[i + 1] - 1``.
    """

    def __init__(self, vocabulary: Vocabulary, chars: np.ndarray, left: np.ndarray) -> None:
        at, node = np.arange(len(chars)), np.zeros(len(chars), np.int32)
        starts, lengths, nodes = [], [], []
        for n in range(1, vocabulary.longest + 1):
            node = vocabulary.step(node, chars[at + n - 1])
            fits = node >= 0
            at, node = at[fits], node[fits]
            whole = vocabulary.node_ids[node] >= 0
            starts.append(at[whole])
            lengths.append(np.full(int(whole.sum()), n))
            nodes.append(node[whole])
            if n == 1:
                known = np.zeros(len(chars), bool)
                known[starts[0]] = True
            more = left[at] > n
            at, node = at[more], node[more]
        unknown = np.flatnonzero(~known)
        starts = np.concatenate((*starts[::-1], unknown))
        lengths = np.concatenate((*lengths[::-1], np.ones(len(unknown), int)))
        nodes = np.concatenate(nodes[::-1])
        ids = np.concatenate((vocabulary.node_ids[nodes], -1 - chars[unknown].astype(np.int32)))
        ascii_ = (ids < 0) & (ids >= -128)
        ids[ascii_] = vocabulary.byte_ids[-1 - ids[ascii_]]
        # Every character's share is the same in all ways to cut a word; it keeps the sums near 1.
        weights = np.concatenate((vocabulary.node_weights[nodes], np.full(len(unknown), vocabulary.unknown_weight))) * 12.0 ** lengths

        order = np.argsort(starts, kind="stable")
        self.start, self.length, self.ids, weights = starts[order], lengths[order], ids[order], weights[order]
        self.begin = np.concatenate(([0], np.cumsum(np.bincount(self.start, minlength=len(chars)))))
        self.last = left[self.start] == self.length  # ends its word
        # From the ends of the words backwards: what all ways from a place weigh together; nothing follows a last piece.
        total = np.ones(len(chars) + 1)
        own = np.ones(len(chars))  # the same at the scale of the place's own pieces
        room = left.astype(np.min_scalar_type(left.max(initial=0)))[self.start]  # short numbers sort faster
        by_room = np.argsort(room, kind="stable")
        start, after = self.start[by_room], np.where(self.last, len(chars), self.start + self.length)[by_room]
        first = np.flatnonzero(np.concatenate(([True], start[1:] != start[:-1])))
        sorted_weights, places = weights[by_room], start[first]
        cuts = np.searchsorted(room[by_room], np.arange(1, int(left.max(initial=0)) + 2))
        firsts = np.searchsorted(first, cuts)
        every, reach = max(RESCALE_AFTER, vocabulary.longest), np.arange(vocabulary.longest)
        for n, (a, b, c, d) in enumerate(zip(cuts, cuts[1:], firsts, firsts[1:]), 1):
            sorted_weights[a:b] *= total[after[a:b]]
            sums = np.add.reduceat(sorted_weights[a:b], first[c:d] - a)
            own[places[c:d]] = total[places[c:d]] = sums
            if n % every == 0:  # only these places can be reached from the characters before
                total[places[c:d, None] + reach] /= sums[:, None]
        weights[by_room] = sorted_weights
        self.probability = weights / own[self.start]
        self.log = np.log(self.probability)
        self.log_others = np.log(np.maximum(1 - self.probability, 1e-300))
        self.choice = (self.begin[1:] - self.begin[:-1] > 1)[self.start]  # other pieces fit there too
        # Running sums of the probabilities at each place; the last one is above any random number.
        sums = np.cumsum(self.probability)
        self.sums = sums - np.concatenate(([0.0], sums))[self.begin[self.start]]
        self.sums[self.begin[1:] - 1] = 2.0

    def draw(self, places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut each word from its place in ``places`` to its end: the pieces in order, and which word each belongs to."""
        who, pieces, words, step = np.arange(len(places)), [], [], 0
        while len(who):
            m = self.begin[places]
            wanted = _uniform(seeds[who], step)
            later = np.flatnonzero(wanted >= self.sums[m])
            while len(later):  # the longest piece comes first and is the likeliest, so few go on
                m[later] += 1
                later = later[wanted[later] >= self.sums[m[later]]]
            pieces.append(m)
            words.append(who)
            more = ~self.last[m]
            who, places, step = who[more], (places + self.length[m])[more], step + 1
        if not pieces:
            return np.zeros(0, int), np.zeros(0, int)
        words = np.concatenate(words)
        order = np.argsort(words, kind="stable")
        return np.concatenate(pieces)[order], words[order]


class Text:
    """One text's search: the ways found so far and the open nodes."""

    def __init__(self, seed: int, words: np.ndarray) -> None:
        self.seed, self.words = np.uint64(seed), words  # where each word starts in the lattice
        self.paths: list[tuple[np.ndarray, np.ndarray]] = []  # pieces, and the word of each
        self.open: list[tuple] = []  # minus the bound, path, step, pieces ruled out there
        self.draws = 0
        self.bound = float(-np.log(-np.log(self.number())))
        self.prefix = (np.zeros(0, int), np.zeros(0, int))

    def number(self) -> float:
        self.draws += 1
        x = (int(self.seed) - self.draws * int(_M1)) % 2**64
        x = (x ^ x >> 30) * int(_M2) % 2**64
        x = (x ^ x >> 27) * int(_M3) % 2**64
        return (((x ^ x >> 31) >> 12) + 0.5) / 2.0**52

    def wanted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places from which words are still to be cut, which words these are, and their seeds."""
        return self.rest, self.rest_words, _mix(self.seed + (self.rest_words + 1).astype(np.uint64) * _M3
                                                 + _times(len(self.paths), _M2))

    def begin(self) -> None:
        self.rest, self.rest_words = self.words, np.arange(len(self.words))

    def add(self, lattice: Lattice, pieces: np.ndarray, words: np.ndarray, keep: int) -> None:
        """Complete the path being followed, and open the nodes of all ways that leave it."""
        kept = len(self.prefix[0])
        pieces, words = np.concatenate((self.prefix[0], pieces)), np.concatenate((self.prefix[1], words))
        self.paths.append((pieces, words))
        logs = lattice.log[pieces]
        before = np.cumsum(logs) - logs
        steps = kept + np.flatnonzero(lattice.choice[pieces[kept:]])
        if len(steps):
            mass = before[steps] + lattice.log_others[pieces[steps]]
            noise = -np.log(_uniform(_mix(self.seed + _times(len(self.paths), _M1)) + steps.astype(np.uint64) * _M2, 7))
            bounds = mass - np.log(np.exp(np.minimum(mass - self.bound, 700)) + noise)
            # No more than ``keep`` of these can be opened.
            best = np.argpartition(-bounds, keep)[:keep] if len(bounds) > keep else np.arange(len(bounds))
            for i in best:
                heapq.heappush(self.open, (-float(bounds[i]), len(self.paths) - 1, int(steps[i]), (int(pieces[steps[i]]),)))

    def follow(self, lattice: Lattice) -> bool:
        """Open the best node and choose its next piece; False if no way is left."""
        if not self.open:
            return False
        bound, path, step, ruled_out = heapq.heappop(self.open)
        self.bound = -bound
        pieces, words = self.paths[path]
        place = int(lattice.start[pieces[step]])
        choice = np.array([m for m in range(lattice.begin[place], lattice.begin[place + 1]) if m not in ruled_out])
        p = lattice.probability[choice]
        m = int(choice[min(np.searchsorted(np.cumsum(p), self.number() * p.sum(), side="right"), len(choice) - 1)])
        if len(choice) > 1:
            mass = float(lattice.log[pieces[:step]].sum() + np.log(max(p.sum() - lattice.probability[m], 1e-300)))
            other = mass - np.log(np.exp(min(mass - self.bound, 700)) - np.log(self.number()))
            heapq.heappush(self.open, (-float(other), path, step, (*ruled_out, m)))
        word = int(words[step])
        self.prefix = np.append(pieces[:step], m), np.append(words[:step], word)
        later = np.arange(word + 1, len(self.words))
        if lattice.last[m]:
            self.rest, self.rest_words = self.words[later], later
        else:
            self.rest = np.append(place + lattice.length[m], self.words[later])
            self.rest_words = np.append(word, later)
        return True


class Sampler:
    """Draws different segmentations of texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def sample(self, texts: list[str], seeds: list[int], k: int) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text up to ``k`` different ways, best first: ids, log probability, log inclusion probability.

        The last is the chance, by its logarithm, that a way is among the ``k``
        given the noise threshold; dividing by it makes averages over the sample unbiased.
        """
        out, at = [], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) < BATCH_CHARACTERS):
                size += len(texts[end])
                end += 1
            out += self._batch(texts[at:end], seeds[at:end], k)
            at = end
        return out

    def _batch(self, texts: list[str], seeds: list[int], k: int) -> list[list[tuple[np.ndarray, float, float]]]:
        texts = [(" " + t).replace(" ", "▁") for t in texts]
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        # Words start at a blank after something else, and at the start of a text.
        blank = chars == _SPACE
        new = blank & ~np.concatenate(([False], blank[:-1]))
        new[np.concatenate(([0], ends[:-1]))] = True
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(chars)))
        place = np.arange(len(chars)) - np.repeat(starts, sizes)
        hashes = np.add.reduceat(_mix((chars.astype(np.uint64) << np.uint64(8)) + place.astype(np.uint64) * _M1), starts)
        _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        unique_sizes = sizes[first]
        offsets = np.concatenate(([0], np.cumsum(unique_sizes)))
        inner = np.arange(offsets[-1]) - np.repeat(offsets[:-1], unique_sizes)
        lattice = Lattice(self.vocabulary, chars[np.repeat(starts[first], unique_sizes) + inner],
                          np.repeat(unique_sizes, unique_sizes) - inner)

        cuts = np.concatenate(([0], np.searchsorted(starts, ends)))
        own = [Text(seed % 2**64, offsets[word[a:b]]) for seed, a, b in zip(seeds, cuts, cuts[1:])]
        for text in own:
            text.begin()
        active = own
        for round_ in range(k):
            asked = [text.wanted() for text in active]
            pieces, words = lattice.draw(np.concatenate([a[0] for a in asked]) if asked else np.zeros(0, int),
                                         np.concatenate([a[2] for a in asked]) if asked else np.zeros(0, np.uint64))
            borders = np.cumsum([0] + [len(a[0]) for a in asked])
            places = np.searchsorted(words, borders)
            for i, text in enumerate(active):
                a, b = places[i], places[i + 1]
                text.add(lattice, pieces[a:b], asked[i][1][words[a:b] - borders[i]], k - round_)
            if round_ < k - 1:
                active = [text for text in active if text.follow(lattice)]

        out = []
        for text in own:
            threshold = -text.open[0][0] if text.open else -np.inf
            ways = []
            for pieces, _ in text.paths:
                score = float(lattice.log[pieces].sum())
                gap = score - threshold
                inclusion = gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 700)))))
                ways.append((self._spelled(lattice.ids[pieces]), score, min(inclusion, 0.0)))
            out.append(ways)
        return out

    def _spelled(self, ids: np.ndarray) -> np.ndarray:
        """Unknown characters, held as minus one minus the code point, spelled in bytes."""
        if not len(ids) or ids.min() >= 0:
            return ids
        return np.concatenate([[i] if i >= 0 else self.vocabulary.byte_ids[list(chr(-1 - i).encode())] for i in ids]).astype(np.int32)


def sampled_segmentations(df: DataFrame, text: str, key: str, vocabulary: Vocabulary, k: int = 2) -> DataFrame:
    """Up to ``k`` different segmentations of each row's text, one row each, with the other columns of ``df``.

    ``rank`` counts a row's samples from 1, best first; ``ids`` are the pieces and
    ``n_pieces`` their number; ``decodes`` tells whether they spell the text again. A text
    that holds the mark for blanks (U+2581) itself decodes to a blank there.

    A null text counts as empty and is one blank. Samples are seeded by the hash
    of ``key``: rows with the same key and text get the same ones. A text with
    fewer than ``k`` segmentations gets all of them. Columns of ``df`` that are
    named like the new ones are replaced; an empty table gives an empty result.
    """
    sampler, seed, clean = Sampler(vocabulary), "seed_of_samples", "text_of_samples"
    kept = [c for c in df.columns if c not in (text, *SEGMENTATION.fieldNames())]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, at = pc.utf8_length(batch.column(clean)).to_numpy(), 0
            while at < len(batch):
                # Rows up to the size that is worked on together, or one longer text.
                n = max(1, int(np.searchsorted(np.cumsum(sizes[at:at + BATCH_ROWS]), BATCH_CHARACTERS)))
                rows = batch.slice(at, n)
                texts = rows.column(clean).to_pylist()
                at += n
                ways = [(i, rank, *way) for i, own in enumerate(sampler.sample(texts, rows.column(seed).to_pylist(), k))
                        for rank, way in enumerate(own, 1)]
                row, rank, ids, probability, inclusion = zip(*ways)
                lengths = np.array([len(x) for x in ids], np.int32)
                same = [vocabulary.decode(x) == texts[i].replace("▁", " ") for i, x in zip(row, ids)]
                pieces = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), np.concatenate(ids).astype(np.int32))
                new = [pa.array(rank, pa.int32()), pa.array(lengths), pa.array(probability), pa.array(inclusion), pa.array(same), pieces]
                old = rows.select(kept).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*old.columns, *new], [*kept, *SEGMENTATION.fieldNames()])

    rows = df.select(*kept, F.coalesce(F.col(text), F.lit("")).alias(clean), F.xxhash64(key).alias(seed))
    return rows.mapInArrow(sample, T.StructType([*df.select(*kept).schema.fields, *SEGMENTATION.fields]))


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document: one row each, with its rank and whether it decodes to the text."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return sampled_segmentations(documents, "text", "doc_id", Vocabulary(model_file or default_model()))
