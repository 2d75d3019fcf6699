"""Runs found by recompression against a search of all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storeledger.llm.periodic_runs import collapse_runs, common_lengths, find_runs, recompress


def all_runs(words: list, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, trying each period at each word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(least, repeats * period):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(pick: random.Random) -> list[int]:
    words: list[int] = []
    while len(words) < pick.choice([0, 1, 10, 60]):
        part = [pick.randrange(pick.choice([1, 2, 3, 6])) for _ in range(pick.randint(1, 7))]
        words += part * pick.choice([1, 1, 2, 3, 4, 5, 9]) + part[: pick.randrange(len(part))]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_those_of_a_search_of_all_periods(seed):
    pick = random.Random(seed)
    for _ in range(60):
        texts = [made_up_words(pick) for _ in range(pick.randint(1, 5))]
        least, repeats = pick.choice([(6, 4), (1, 2), (9, 3)])
        found = find_runs([np.array(t, np.int64) for t in texts], least, repeats).tolist()
        assert sorted(found) == [[i, *run] for i, t in enumerate(texts) for run in all_runs(t, least, repeats)]


def test_common_lengths_equal_those_counted_word_by_word():
    pick = random.Random(3)
    for _ in range(50):
        words = made_up_words(pick) + [0, 1]
        pairs = [(a, b) for a in range(len(words)) for b in range(a + 1, len(words))]
        expected = [next((i for i in range(len(words) - b) if words[a + i] != words[b + i]), len(words) - b) for a, b in pairs]
        levels = recompress(np.unique(words, return_inverse=True)[1])
        assert common_lengths(levels, *np.array(pairs).T).tolist() == expected


def test_collapsed_texts(spark):
    texts = {
        0: "so it goes on " + "and on " * 5 + "and stops",
        1: None,
        2: "",
        3: " \t\n",
        4: "a\vb " * 3,
        5: "ha " * 50_000,
        6: "x y x y x y x y z z z z z z",
    }
    rows = [(i, t, "clash", 1) for i, t in texts.items()] + [(6, texts[6], None, None), (None, "b " * 6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words long").repartition(3)
    found = sorted(((r.doc_id, r.n_words, r.collapsed, [tuple(x) for x in r.runs]) for r in collapse_runs(docs).collect()), key=str)
    expected = [
        (0, 15, "so it goes on and on stops", [(3, 11, 2)]),
        (1, 0, "", []),
        (2, 0, "", []),
        (3, 0, "", []),
        (4, 6, "a b a b a b", []),
        (5, 50_000, "ha", [(0, 50_000, 1)]),
        (6, 14, "x y z", [(0, 8, 2), (8, 6, 1)]),
        (6, 14, "x y z", [(0, 8, 2), (8, 6, 1)]),
        (None, 6, "b", [(0, 6, 1)]),
    ]
    assert found == sorted(expected, key=str)
    assert collapse_runs(docs.limit(0)).collect() == []
