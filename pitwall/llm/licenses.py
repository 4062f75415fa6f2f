"""License scan: short notices found with a bounded number of typing errors.

A notice with at most ``k`` errors holds one of ``k + 1`` parts of its wording
unchanged. Those parts are looked up exactly; around each hit the ``regex``
library's bounded-error matching checks the whole notice and counts the errors.
Where only a short name tells a license from others with the same wording, the
errors must lie outside of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a license, looked for word by word and without errors.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices: wording, label, errors allowed (letters put in, left out or changed).
NOTICES = [
    ("gnu general public license", "gpl", 3),
    ("gnu lesser general public license", "lgpl", 3),
    ("gnu affero general public license", "agpl", 3),
    ("licensed under the apache license", "apache", 4),
    ("released under the mit license", "mit", 3),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 7),
    ("redistribution and use in source and binary forms", "bsd", 5),
    ("mozilla public license", "mpl", 2),
    ("eclipse public license", "epl", 2),
    ("creative commons attribution", "cc-by", 3),
    ("licensed under cc by nc", "cc-by-nc", 1),
    ("licensed under cc by sa", "cc-by-sa", 1),
    ("this is free and unencumbered software released into the public domain", "unlicense", 7),
]

#: Names that tell notices of the same wording apart, and the errors allowed in them.
NAMES = {"released under the mit license": ("mit", 0), "licensed under the apache license": ("apache", 2),
         "licensed under cc by nc": ("nc", 0), "licensed under cc by sa": ("sa", 0)}

MATCH = "struct<label:string,first_word:long,end_word:long,errors:int>"
SCAN = f"n_words long, phrases array<{MATCH}>, notices array<{MATCH}>, score double"

#: UTF-8 bytes as words see them: A-Z in lower case; letters, digits and all beyond ASCII kept; the rest blank.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _name(wording: str) -> regex.Pattern | None:
    """The name that a notice must hold as a word, blanks beside it left out or not."""
    if wording not in NAMES:
        return None
    name, errors = NAMES[wording]
    words = wording.split()
    at = words.index(name)
    before, after = words[at - 1], "".join(words[at + 1:at + 2])
    return regex.compile(f"(?<= |^)(?:{before})?(?:{name}){{e<={errors}}}(?:{after})?(?= |$)".encode())


@cache
def _searches() -> list[tuple[str, int, int, list[tuple[int, bytes]], regex.Pattern, regex.Pattern | None]]:
    found = []
    for wording, label, errors in NOTICES:
        text = wording.encode()
        cuts = [i * len(text) // (errors + 1) for i in range(errors + 2)]
        seeds = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
        found.append((label, errors, len(text), seeds, regex.compile(b"(?e)(?<= )(?:" + text + b"){e<=%d}(?= )" % errors), _name(wording)))
    return found


def _positions(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def scan_text(text: str) -> tuple[int, list[tuple], list[tuple], float]:
    """Words, exact phrases, notices with errors, and the score of one text; spans are word positions."""
    words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)  # word n stands between blanks n and n + 1
    phrases = [(label, n := int(blanks.searchsorted(at)), n + phrase.count(" ") + 1, 0)
               for phrase, label in PHRASES.items() for at in _positions(line, b" " + phrase.encode() + b" ")]
    notices, score = [], 1.0 if phrases else 0.0
    for label, errors, length, seeds, pattern, name in _searches():
        # Where a notice may lie; neighbouring places are searched together, so a repeated seed costs no more.
        windows: list[list[int]] = []
        for a, b in sorted((at - offset - errors - 1, at - offset + length + errors + 1)
                           for offset, seed in seeds for at in _positions(line, seed)):
            if windows and a <= windows[-1][1]:
                windows[-1][1] = max(b, windows[-1][1])
            else:
                windows.append([max(0, a), b])
        for a, b in windows:
            for m in pattern.finditer(line, a, min(b, len(line))):
                if name and not name.search(m[0]):
                    continue
                first = int(blanks.searchsorted(m.start())) - 1
                wrong = sum(m.fuzzy_counts)
                notices.append((label, first, first + m[0].count(b" ") + 1, wrong))
                score = max(score, 1 - wrong / length)
    return len(words), phrases, notices, score


def scan(text: Column) -> Column:
    """A struct per text: ``n_words``, ``phrases``, ``notices`` (label, first word, end word, errors) and ``score``.

    ``score`` is the share of letters right in the best match: 1 for an exact
    one, 0 without a match. A null text counts as empty.
    """
    @F.pandas_udf(SCAN)
    def scan_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan_text(t or "") for t in texts], columns=["n_words", "phrases", "notices", "score"])
    return scan_batch(text)


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """License phrases, labels and score of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    exact phrases, ``labels`` adds what the search with errors finds.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", scan(F.col("text")).alias("scan"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    phrases, notices = F.col("scan.phrases"), F.col("scan.notices")
    return docs.select(
        "doc_id", "scan.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"), F.array_max(phrases["first_word"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"), joined(F.concat(phrases["label"], notices["label"])).alias("labels"),
        "scan.score", notices.alias("notices"))
