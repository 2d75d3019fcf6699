"""Collocations against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storeledger.llm import collocations


def expected_phrases(rows: list[tuple], least: int, max_words: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        parts = {p: {p[i:j] for i in range(len(p)) for j in range(i + 1, len(p) + 1)} - {p} for p in frequent}
        covered = {part for p, a in frequent.items() for part in parts[p] if a >= own[part]}
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    words = ["the", "The", "of", "é", "New", "york ", "city", "x\x00", " ", "𝒳", "zz"]
    phrases = [pick.choices(words, k=pick.randint(1, 6)) for _ in range(25)]
    texts = ["".join(" ".join(p) + pick.choice([" ", "\t ", ". ", "\r\n", "?"]) for p in pick.choices(phrases, k=60)) for _ in range(40)]
    odd = [None, "", " ", "...", "the " * 3000, texts[0], texts[0]]
    return [(i, t, pick.choice(["en", "en", "fr", None])) for i, t in enumerate([*texts, *odd])]


@pytest.mark.parametrize("least, max_words, top", [(10, 5, 2000), (3, 3, 7), (100_000, 5, 10)])
def test_phrases_equal_those_of_a_full_count(spark, rows, least, max_words, top):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, lang string, next string, n long")
    found = collocations.find_collocations(docs.repartition(4), least, max_words, top).collect()
    assert sorted(map(tuple, found)) == expected_phrases(rows, least, max_words, top)


def test_stripes_count_next_words_within_pieces():
    seen = [(b"", ""), (b"a", "en"), (b"b", "en")]
    numbers = np.array([0, 1, 2, 1, 2, 0, 1, 2, 2, 0])
    every = collocations.Parts(1, np.full(1 << 21, 255, np.uint8), np.empty(0, np.int64))
    batch = collocations.merge_stripes(numbers, seen, every).to_pylist()
    stripes = {(row["prefix"], *x): n for row in batch for *x, n in zip(row["next"].split(), row["counts"])}
    assert stripes == {("a", "b"): 3, ("b", "a"): 1, ("b", "b"): 1}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.find_collocations(docs).collect() == []


def test_scores_beyond_64_bits_are_exact(spark):
    """Counts as a corpus of 10**14 words would have them; the product has 104 bits."""
    a, left, right, n = 1_234_567_890_123, 9_876_543_210_987, 8_765_432_109_876, 123_456_789_012_345
    words = spark.createDataFrame([("en", "", "p", left), ("en", "", "q", right)], "lang string, prefix string, phrase string, n long")
    pairs = spark.createDataFrame([("en", "p", "p q", a)], words.schema)
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    row = collocations.rank_phrases([words, pairs], totals, 10).first()
    assert row.score == 1000 * a * n // (left * right)
