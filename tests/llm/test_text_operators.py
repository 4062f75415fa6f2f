"""Row-wise and native operators against brute-force versions and round trips. All texts here are made up for the tests."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import chat, decontamination, licenses, sharding, subwords, toxicity


def test_chat_turns_read_back_whatever_they_hold(spark):
    turns = [
        (1, 0, "user", "<|end|> &lt;| &amp; <"), (1, 1, "user", "|role|>"), (1, 2, "assistant", None), (1, 3, "assistant", "<<|text|>\n"),
        (2, 1, "assistant", "b"), (2, 0, None, ""), (2, 1, "assistant", "b"), (None, 5, "user", "x" * 50_000), (3, None, "tool", "é"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("conversation", F.lit(1))
    got = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    assert set(got) == {1, 2, 3, None}
    for key, row in got.items():
        own = sorted(((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in turns if t[0] == key))
        lines = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(loss))
        assert row["turns_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert row["formatted_chars"] == len(row["formatted"])
    assert got[1]["formatted"].count(chat.ROLE) == 2  # adjacent turns of one role share a block
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_shards_are_even_gapless_and_move_few_rows(spark):
    rows = [(i,) for i in range(3000)] + [(7,)] * 2000 + [(None,)] * 5
    df = spark.createDataFrame(rows, "k long").withColumn("shard", F.lit("x"))

    def dealt(n, slack=0.0):
        return sharding.shard_rows(df, ["k"], n, slack).collect()

    got = dealt(16)
    assert collections.Counter(r["k"] for r in got) == collections.Counter(k for k, in rows)
    sizes = collections.Counter(r["shard"] for r in got)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n))
    assert sharding.shard_rows(df.limit(0), ["k"], 16).count() == 0
    single = spark.range(4000).withColumnRenamed("id", "k")
    before, after = ({r["k"]: r["shard"] for r in sharding.shard_rows(single, ["k"], n, 0.25).collect()} for n in (16, 17))
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)


def test_license_scan_finds_exact_and_misspelt_notices():
    n, phrases, notices, score = licenses.scan_text("Under the GNU General  Public-License, or cc.by; see MIT License")
    assert n == 12 and score == 1.0
    assert [(p[0], p[1]) for p in phrases] == [("gpl", 2), ("cc-by", 7), ("mit", 10)]
    _, phrases, notices, score = licenses.scan_text("terms: gnu genral publik license here")
    assert not phrases and notices == [("gpl", 1, 5, 2)] and 0.9 < score < 1
    assert licenses.scan_text("") == (0, [], [], 0.0)
    assert licenses.scan_text("public domain license of the gnu herd " * 2000)[2] == []


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_license_scan_against_every_run_of_words():
    rng = random.Random(5)
    stock = " ".join([*licenses.PHRASES, *(n[0] for n in licenses.NOTICES)]).split()
    for _ in range(25):
        # Made-up text: wordings with letters changed, among loose words of them.
        words = []
        for _ in range(5):
            letters = list(rng.choice(licenses.NOTICES)[0])
            for _ in range(rng.randrange(5)):
                letters[rng.randrange(len(letters))] = rng.choice("aeiz")
            words += "".join(letters).split() + rng.choices(stock, k=3)
        n, phrases, notices, _ = licenses.scan_text("\n".join(words).upper())
        assert n == len(words)
        assert sorted(phrases) == sorted((label, i, i + len(p.split()), 0) for p, label in licenses.PHRASES.items()
                                         for i in range(n) if words[i:i + len(p.split())] == p.split())
        runs = {(i, j): " ".join(words[i:j]) for i in range(n) for j in range(i + 1, min(n, i + 16) + 1)}
        wordings = collections.defaultdict(list)
        for wording, label, errors in licenses.NOTICES:
            wordings[label].append((wording, errors))
        for label, first, end, errors in notices:
            assert errors <= max(most for _, most in wordings[label])
            assert errors >= min(_edit_distance(runs[first, end], w) for w, _ in wordings[label])
        for wording, label, errors in licenses.NOTICES:
            if wording not in licenses.NAMES and any(abs(len(run) - len(wording)) <= errors and _edit_distance(run, wording) <= errors
                                                     for run in runs.values()):
                assert label in {m[0] for m in notices}


def test_license_scan_does_not_take_one_license_for_another():
    def labels(text):
        return [m[0] for m in licenses.scan_text(f"code {text} here")[2]]
    for other in ("released under the bsd license", "released under the gpl license", "released under the isc license",
                  "released under the permit license", "licensed under cc by nd", "licensed under the same license"):
        assert labels(other) == []
    assert labels("relaesed under the mit licence") == labels("released under themit license") == ["mit"]
    assert labels("licensed under the apahce license") == ["apache"]
    assert labels("licenced under cc by nc") == ["cc-by-nc"] and labels("licensed under cc by sa") == ["cc-by-sa"]


def test_decontamination_tolerates_changed_words_and_spares_clean_texts():
    passage = " ".join(f"word{i}" for i in range(30))
    seeds = decontamination.Seeds([(5, passage), (6, "one two three four"), (7, ""), (None, passage)])
    changed = passage.replace("word9 ", "other ").replace("word20 ", "another ")
    found = {o[0]: o for o in seeds.overlaps("Intro text. " + changed.upper() + " end")}
    assert found[5] == (5, 2, 0, 30, 28) and None in found
    assert seeds.overlaps("word1 word9 word3 word12 " * 50) == [] and seeds.overlaps("") == []
    assert [o[0] for o in seeds.overlaps("so one two three four five")] == [6]


def test_decontamination_finds_short_passages_with_several_changed_words():
    rng = np.random.default_rng(3)
    for words, changed in ((12, 0), (14, 2), (15, 3), (16, 2), (20, 3), (20, 4), (30, 6)):
        passage = [f"word{i}" for i in range(words)]
        seeds = decontamination.Seeds([(1, " ".join(passage))])
        for _ in range(60):
            copy = list(passage)
            for i in rng.choice(words, changed, replace=False):
                copy[i] = "other"
            assert [o[4] for o in seeds.overlaps(f"before {' '.join(copy)} after")] == [words - changed]
    apart = " ".join(w if i % 3 else "other" for i, w in enumerate(passage))  # two in three agree
    assert seeds.overlaps(apart) == []


def test_best_stretch_matches_all_stretches():
    rng = np.random.default_rng(4)
    for _ in range(200):
        same = rng.random(rng.integers(1, 40)) < 0.75
        most = max(int(same[a:b].sum()) for b in range(len(same) + 1) for a in range(b + 1) if same[a:b].sum() * 5 >= (b - a) * 4)
        begin, end, matched = decontamination.best_stretch(same)
        assert matched == most == same[begin:end].sum() and matched * 5 >= (end - begin) * 4


def test_toxicity_separates_held_out_texts(sf, spark):
    rows = toxicity.score_documents(spark, sf).join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id").where("held_out").collect()
    bad, good = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    assert np.mean([x > y for x in bad for y in good]) > 0.9
    assert np.mean([x >= 0.3 for x in good]) < 0.05


def test_toxicity_training_brings_no_texts_to_the_session(spark, tmp_path, monkeypatch):
    rows = [(i, f"the {'nincompoop' if i % 3 == 0 else 'river'} went along number {'abcdefghij'[i % 10] * 3}", int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    used = [rows[r[0]] for r in docs.where(~toxicity.is_held_out()).orderBy("doc_id").collect()]

    def refuse(self):
        raise AssertionError("texts were collected")
    monkeypatch.setattr(type(docs), "toPandas", refuse)
    model, same = toxicity.train(spark, str(tmp_path), docs), toxicity.fit([r[1] for r in used], np.array([r[2] for r in used]))
    texts = [r[1] for r in rows]
    assert model.probabilities(texts) == pytest.approx(same.probabilities(texts), abs=1e-9)
    assert toxicity.train(spark, str(tmp_path), docs.where("doc_id < 0")).probabilities(["any text"]).max() < 0.01


def test_toxicity_sees_through_inserted_characters():
    filler = ["the house on the hill was green and quiet", "we walked along the river for an hour", "a long letter came from the north"]
    texts = [f"{filler[i % 3]} you {'blockhead' if i % 2 else 'nincompoop'} {filler[(i + 1) % 3]}" if i % 4 == 0 or i % 4 == 1
             else f"{filler[i % 3]} and {filler[(i + 1) % 3]}" for i in range(120)]
    model = toxicity.fit(texts, np.array([i % 4 < 2 for i in range(120)], int))
    plain, dotted, gapped, clean, empty = model.probabilities(
        ["you blockhead", "you b.l.o.c.k.h.e.a.d", "you blockxhead", "the river was green", ""])
    assert min(plain, dotted, gapped) > 0.5 > max(clean, empty)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return subwords.Vocabulary(subwords.default_model())


def test_segmentations_are_distinct_and_decode(vocabulary):
    texts = ["", " two  blanks\n", "naïve 日本 \U0001f600 text", "x" * 300, "the quick brown fox " * 500]
    sampler = subwords.Sampler(vocabulary)
    found = sampler.sample(texts, [1, 2, 3, 4, 5], 4)
    for text, ways in zip(texts, found):
        assert len({tuple(ids) for ids, _, _ in ways}) == len(ways) == (1 if text == "" else 4)
        assert all(vocabulary.decode(ids) == text for ids, _, _ in ways)
    alone = sampler.sample(texts[2:3], [3], 4)[0]  # samples don't depend on the rows around
    assert [tuple(w[0]) for w in alone] == [tuple(w[0]) for w in found[2]]


def test_repeated_words_are_worked_out_once_for_many_texts(vocabulary, monkeypatch):
    worked_out = []

    class Counted(subwords.Lattice):
        def __init__(self, vocabulary, chars, left):
            worked_out.append(len(chars))
            super().__init__(vocabulary, chars, left)

    monkeypatch.setattr(subwords, "Lattice", Counted)
    subwords.Sampler(vocabulary).sample(["some words come again " * 1000] * 20, list(range(20)), 1)
    assert worked_out == [len(" some words come again ")]


def test_pieces_of_long_words_are_weighed_over_the_whole_word(vocabulary):
    text = "internationalisation日本" * 150
    weight = {int(i): float(np.log(w)) for i, w in zip(vocabulary.node_ids, vocabulary.node_weights) if i >= 0}
    pieces = collections.defaultdict(list)
    for i, w in weight.items():
        piece = vocabulary.texts[i].decode()
        pieces[piece[0]].append((piece, w))
    spaced = " " + text
    total = [-np.inf] * len(spaced) + [0.0]  # logarithms of what all ways from a place weigh
    for at in reversed(range(len(spaced))):
        ways = [w + total[at + len(piece)] for piece, w in pieces[spaced[at]] if spaced.startswith(piece, at)]
        total[at] = np.logaddexp.reduce(ways)
    for ids, probability, _ in subwords.Sampler(vocabulary).sample([text], [9], 3)[0]:
        assert vocabulary.decode(ids) == text
        assert probability == pytest.approx(sum(weight[i] for i in ids.tolist()) - total[0], abs=1e-6)


def test_segmentations_follow_sampling_without_replacement(vocabulary):
    sampler, n = subwords.Sampler(vocabulary), 8000
    every = {tuple(ids): p for ids, p, _ in sampler.sample(["then"], [0], 50)[0]}
    assert abs(sum(np.exp(list(every.values()))) - 1) < 1e-9
    drawn = sampler.sample(["then"] * n, list(range(n)), 2)
    noisy = np.array(list(every.values())) + np.random.default_rng(1).gumbel(size=(n, len(every)))
    expected = np.bincount(np.argsort(-noisy, axis=1)[:, :2].ravel(), minlength=len(every)) / n
    counted = collections.Counter(tuple(ids) for ways in drawn for ids, _, _ in ways)
    assert np.allclose(expected, [counted[w] / n for w in every], atol=0.03)
    assert abs(np.mean([sum(np.exp(p - q) for _, p, q in ways) for ways in drawn]) - 1) < 0.01
