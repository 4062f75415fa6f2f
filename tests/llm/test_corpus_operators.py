"""Operators over whole tables against brute-force versions. All rows here are made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import near_duplicates, neighbours, repeats, warc
from pitwall.llm.suffix_array import suffix_array

DOCS = "doc_id long, text string"


def _components(docs, width, percent):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[j:j + width]) for j in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_jaccard_components_match_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices([f"w{i}" for i in range(400)], k=rng.randint(1, 300))) for _ in range(12)]
    docs = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "É x"), (6, "é x")]
    for text in base:  # chains of ever more changed copies
        words = text.split()
        for _ in range(8):
            docs.append((len(docs), " ".join(words)))
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
    df = spark.createDataFrame(docs, DOCS).withColumn("n", F.lit("x")).withColumn("label", F.lit(0)).repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.components(df).collect()}
    assert got == _components(docs, 4, 85)
    expected = {c for n, c in _components(docs, 5, 80).values() if n} | {0, 1, 2}
    assert {r["doc_id"] for r in near_duplicates.one_per_group(df).collect()} == expected
    assert near_duplicates.components(df.limit(0)).count() == 0


def test_forests_name_every_set_that_is_near_another():
    # Later rounds compare the texts fetched for the forests of the first.
    rng = np.random.default_rng(5)
    for size in (2, 8, 9, 60):
        tokens = [np.unique(rng.integers(0, 2**64, 100, dtype=np.uint64)) for _ in range(size // 3 + 1)]
        sets = [t[rng.random(len(t)) > 0.04] for t in (tokens[i] for i in rng.integers(0, len(tokens), size))]
        table = pd.DataFrame({"block": 1, "set_key": range(size), "n": [len(t) for t in sets], "label": range(size),
                              "sketch": [near_duplicates.sketch(t, 85).tobytes() for t in sets]})
        forest, every = (near_duplicates.close_pairs(table, 85, kind) for kind in (True, False))
        assert set(forest["a"]) | set(forest["b"]) == set(every["a"]) | set(every["b"])


def test_texts_of_near_documents_are_fetched_once(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    df = spark.createDataFrame([(i, " ".join(words[i:] if i < 3 else [f"x{i}{w}" for w in words])) for i in range(6)], "doc_id long, text string")
    read, similar = [], near_duplicates._similar

    def watched(pairs, sets, percent):
        read.append(sorted(sets.inputFiles()))
        return similar(pairs, sets, percent)
    monkeypatch.setattr(near_duplicates, "_similar", watched)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.components(df).collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5}
    assert len(read) > 1 and all(files == read[0] for files in read)


def test_suffix_array_matches_sorting():
    rng = random.Random(5)
    for size in [*range(12), 100, 700]:
        for letters in (b"a", b"ab", bytes(range(256))):
            text = bytes(rng.choices(letters, k=size)) * rng.choice((1, 3))
            assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_grouped_windows_match_brute_force():
    for seed in range(60):
        rng = random.Random(seed)
        length, letters = rng.choice((8, 11, 20)), "ab" if seed % 3 == 0 else "abcdefgh"

        def text(n):
            return "".join(rng.choices(letters, k=n))
        shared = [text(rng.randint(length - 2, 4 * length)) for _ in range(4)] + ["a" * 3 * length]
        docs = ["".join((text(rng.randint(0, length)), rng.choice(shared), text(rng.randint(0, 3)), rng.choice(shared))).encode() for _ in range(7)]
        groups, wholes = collections.defaultdict(dict), collections.defaultdict(list)
        for k, t in enumerate(docs):
            if len(t) >= length:
                for least, a, b, _ in zip(*repeats.runs(repeats.Hashes(np.frombuffer(t, np.uint8)), length)):
                    groups[least][t[a:b + length]] = k, a
                    wholes[t[a:b + length]].append([(k, i) for i in range(a, b + 1)])
        got = {x for same in wholes.values() if len(same) > 1 for run in same for x in run}
        for own in groups.values():
            for (k, a), (offset, found) in zip(own.values(), repeats.repeated_in_group(list(own), length)):
                got |= {(k, a + offset + i) for i in np.flatnonzero(found)}
        starts = collections.defaultdict(list)
        for k, t in enumerate(docs):
            for i in range(len(t) - length + 1):
                starts[t[i:i + length]].append((k, i))
        assert got == {x for same in starts.values() if len(same) > 1 for x in same}


def test_repeats_match_brute_force(spark):
    rng = random.Random(9)
    words = [rng.choice(["ab", "é", "cde", "日"]) + str(rng.randrange(50)) for _ in range(400)]
    part = " ".join(words)
    docs = [(0, None), (1, ""), (2, "short"), (3, part), (4, "x" + part[50:900]), (5, part[400:] + " own end"), (6, "ab " * 300), (7, part),
            (7, part), (None, "tail " + part[700:1300]), (8, " ".join(str(rng.random()) for _ in range(300)))]
    got = repeats.remove_repeats(spark.createDataFrame(docs, DOCS).withColumn("ranges", F.lit(1))).collect()
    raw = [(i, (t or "").encode()) for i, t in docs]
    seen = collections.Counter(t[j:j + 400] for _, t in raw for j in range(len(t) - 399))
    expected = []
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        starts = [j for j in range(len(t) - 399) if seen[t[j:j + 400]] > 1]
        for j in starts:
            gone[j:j + 400] = True
        runs = sum(1 for k, j in enumerate(starts) if k == 0 or j > starts[k - 1] + 400)
        expected.append((i, len(t), int(gone.sum()), bytes(b for b, g in zip(t, gone) if not g), runs))
    found = [(r["doc_id"], r["repeats"]["n_bytes"], r["repeats"]["n_removed"], bytes(r["repeats"]["kept"]), r["repeats"]["n_spans"]) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_pipeline_cuts_repeated_passages_of_over_fifty_words(spark):
    rng = random.Random(12)

    def words(n, letters):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=letters)) for _ in range(n))
    tiny, short, few, unspaced = words(51, 1), words(51, 3), words(30, 5), "".join(chr(0x4e00 + rng.randrange(5000)) for _ in range(60))
    docs = [(10 * i + k, f"{words(40, 6)}. {part} .{words(40, 6)}") for i, part in enumerate((tiny, short, few, unspaced)) for k in (0, 1)]
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, spark.createDataFrame(docs, DOCS), "").collect()}
    for i, part in enumerate((tiny, short, few, unspaced)):
        for k in (0, 1):
            whole = dict(docs)[10 * i + k]
            assert got[10 * i + k] == (whole if part is few else whole.replace(f". {part} .", ""))


def test_repeats_of_a_passage_in_many_surroundings_are_counted_over_all_tasks(spark, monkeypatch):
    rng = random.Random(11)

    def text(n):
        return "".join(rng.choices("abcdefgh ", k=n))
    passage, longer = text(300), text(450)
    docs = [(i, text(500) + (longer if i % 10 == 0 else passage) + text(500)) for i in range(60)]
    docs += [(100 + i, docs[i][1][350:] + text(90)) for i in range(5)]
    df = spark.createDataFrame(docs, DOCS)

    def removed():
        return sorted((r["doc_id"], r["repeats"]["n_spans"], bytes(r["repeats"]["kept"])) for r in repeats.remove_repeats(df).collect())
    expected, sizes, compared = removed(), [], repeats._compared

    def watched(pieces, length):
        sizes.extend(r["size"] for r in pieces.groupBy("least").agg(F.sum(F.octet_length("piece")).alias("size")).collect())
        return compared(pieces, length)
    monkeypatch.setattr(repeats, "_compared", watched)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 5000, raising=False)
    assert removed() == expected and sum(n > 0 for _, n, _ in expected) == 15
    assert max(sizes, default=0) <= 5000


def test_neighbours_find_nine_in_ten_and_score_exactly(spark, sf):
    df = spark.read.parquet(f"{sf}/embeddings.parquet")
    rows = {r["vec_id"]: np.array(r["embedding"], float) for r in df.collect()}
    ids = sorted(rows)
    unit = np.stack([rows[i] / np.linalg.norm(rows[i]) for i in ids])
    got = neighbours.nearest(df, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for q in [i for i in ids if i % 50 == 0]:
        cosine = {i: s for i, s in zip(ids, unit @ unit[ids.index(q)]) if i != q}
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[i] - s) < 1e-12 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(sorted(cosine, key=lambda i: (-cosine[i], i))[:5]))
    assert hits >= 0.9 * len(got)


def test_neighbours_with_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(40)] + [(50, [1.0, 2.0, 0.5]), (51, None), (52, [0.0, 0.0, 0.0]), (53, [1.0, None, 1.0]),
                                                         (54, [float("nan"), 1.0, 1.0]), (55, [1.0]), (None, [1.0, 2.0, 0.5]), (50, [1.0, 2.0, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("bucket", F.lit(1))
    got = sorted(tuple(r)[:3] for r in neighbours.nearest(df, F.col("vec_id").isin(2, 50, 55)).collect())
    assert got == [(2, r, i) for r, i in zip(range(1, 6), (0, 1, 3, 4, 5))] + [(50, r, r - 1) for r in range(1, 6)]


def test_archives_round_trip_and_do_not_depend_on_partitioning(spark, scratch):
    long = "<p>é</p>" * 40
    pages = [(5, "http://example.com/a b", long), (3, None, long), (9, "u", "short"), (8, "u", "short"), (3, None, long), (None, "u", long),
             (1, "u", None), (2, "u", "z" * 300_000)] + [(100 + i, f"http://example.com/{i}", f"page {i} " * 30) for i in range(200)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    first = warc.write_archives(df.repartition(1), f"{scratch}/one", shard_bytes=50_000, roll_bytes=2_000)
    assert len(first) > 5 and first == warc.write_archives(df.repartition(7), f"{scratch}/two", shard_bytes=50_000, roll_bytes=2_000)
    got = warc.read_archives(spark, f"{scratch}/one").collect()
    expected = []
    for i, (page, _, html) in enumerate(pages):
        data = (html or "").encode()
        revisit = html == long and i != 1
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert warc.write_archives(df.limit(0), f"{scratch}/none") == [] and warc.read_archives(spark, f"{scratch}/none").count() == 0
