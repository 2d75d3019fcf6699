"""Stretches of text that repeat a few words over and over, found by recompression.

The words of many documents become one sequence, which is compressed level by
level: first stretches of one symbol become blocks, then neighbouring symbols
become pairs.  Equal parts are compressed alike wherever they stand, but for their
edges, so two positions are compared by climbing the levels while both agree and
descending where they differ.  A run with period q that repeats often enough covers
a position of a grid with spacing in proportion to q; from there, the comparison
with the position q words on tells how far the run reaches on either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
#: Words compressed together, and positions compared at once; they bound the memory beside the longest text.
CHUNK_WORDS, CHUNK_POSITIONS = 250_000, 500_000


@dataclass
class Level:
    """Symbols of one level and how they join to those of the next; each list ends with a symbol like no other."""

    names: np.ndarray
    parents: np.ndarray  # by symbol, the one of the next level that holds it
    first: np.ndarray  # by symbol of the next level, its first part
    blocks: bool  # whether joined symbols are all equal

    def inside(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether either symbol follows others in the one that holds it."""
        return (self.first[self.parents[a]] != a) | (self.first[self.parents[b]] != b)

    def left_in_parent(self, a: np.ndarray) -> np.ndarray:
        """How many symbols are left in the one that holds it, itself included."""
        return self.first[self.parents[a] + 1] - a

    def reversed(self) -> Level:
        """The same level read from the end."""
        size, joined = len(self.names) - 1, len(self.first) - 2
        names = np.append(self.names[-2::-1], -1)
        parents = np.append(joined - 1 - self.parents[-2::-1], joined)
        return Level(names, parents, np.append(size - self.first[-2::-1], size + 1), self.blocks)


def recompress(names: np.ndarray) -> list[Level]:
    """Levels of a sequence of small numbers, up to one where all symbols differ."""
    levels: list[Level] = []
    chance, blocks = np.random.default_rng(0), True
    while (kinds := int(names.max(initial=-1)) + 1) < len(names):
        if blocks:
            starts = np.append(True, names[1:] != names[:-1])
        else:
            # A symbol of one half followed by one of the other half: such pairs never overlap.
            half = chance.integers(0, 2, kinds, np.int8)[names]
            starts = np.append(True, half[1:] <= half[:-1])
        if not starts.all():
            first = np.flatnonzero(starts)
            lengths = np.diff(first, append=len(names))
            rest = lengths if blocks else np.where(lengths == 2, names[np.minimum(first + 1, len(names) - 1)] + 1, 0)
            parents, ends = np.append(np.cumsum(starts) - 1, len(first)), [len(names), len(names) + 1]
            levels.append(Level(np.append(names, -1), parents, np.append(first, ends), blocks))
            names = pd.factorize(names[first] * (len(names) + 1) + rest)[0]
        blocks = not blocks
    return levels


def common_lengths(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many symbols are equal from each position of ``left`` and its different partner in ``right`` on."""
    rows, a, b = np.arange(len(left)), left, right
    differing: list[list[tuple[np.ndarray, ...]]] = []
    for level in levels:
        same = level.names[a] == level.names[b]
        stopped = [(rows[~same], a[~same], b[~same])]
        rows, a, b = rows[same], a[same], b[same]
        # One step is enough to leave joined symbols, unless what follows differs.
        step = level.inside(a, b) * np.minimum(level.left_in_parent(a), level.left_in_parent(b))
        a, b = a + step, b + step
        inside = level.inside(a, b)
        stopped.append((rows[inside], a[inside], b[inside]))
        differing.append(stopped)
        rows, a, b = rows[~inside], level.parents[a[~inside]], level.parents[b[~inside]]
    for level, stopped in zip(reversed(levels), reversed(differing)):
        sizes = np.minimum(level.first[a + 1] - level.first[a], level.first[b + 1] - level.first[b])
        a, b = level.first[a], level.first[b]
        step = (level.names[a] == level.names[b]) * (sizes if level.blocks else 1)
        rows, a, b = (np.concatenate(x) for x in zip((rows, a + step, b + step), *stopped))
    lengths = np.empty(len(left), np.int64)
    lengths[rows] = a - left[rows]
    return lengths


def grid(words: np.ndarray, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunks of positions and periods where a run with ``repeats`` periods or more may pass."""
    found, size = [], 0
    for period in range(1, longest // repeats + 1):
        spacing = (repeats - 1) * period
        at = np.flatnonzero(words[:-period:spacing] == words[period::spacing]) * spacing
        found.append((at, np.full(len(at), period)))
        size += len(at)
        if size >= CHUNK_POSITIONS:
            yield tuple(map(np.concatenate, zip(*found)))
            found, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*found)))


def find_runs(texts: list[np.ndarray], least_words: int = 6, repeats: int = 4) -> np.ndarray:
    """(text, start, length, period) of every run in texts of numbered words, in this order.

    A run has its smallest period, can't be extended, and is at least ``least_words``
    words and ``repeats`` periods long.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    words, owner = np.concatenate([*texts, np.empty(0, np.int64)]), np.repeat(np.arange(len(texts)), sizes)
    levels = recompress(pd.factorize(words)[0])
    backward = [level.reversed() for level in levels]
    runs = [np.empty((0, 4), np.int64)]
    for at, period in grid(words, int(sizes.max(initial=0)), repeats):
        inside = owner[at] == owner[at + period]
        at, period = at[inside], period[inside]
        text = owner[at]
        after = np.minimum(common_lengths(levels, at, at + period), ends[text] - at - period)
        before = common_lengths(backward, len(words) - at, len(words) - at - period)
        before = np.minimum(before, at - ends[text] + sizes[text])
        length = before + period + after
        long = length >= np.maximum(least_words, repeats * period)
        start = at - before - ends[text] + sizes[text]
        runs.append(np.unique(np.stack([text, start, length, period], 1)[long], axis=0))
    # The same stretch is also found with multiples of its period.
    found = np.unique(np.concatenate(runs), axis=0)
    return found[np.append(True, (found[1:, :3] != found[:-1, :3]).any(axis=1))[: len(found)]]


def _in_order(runs: np.ndarray) -> np.ndarray:
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least_words: int = 6, repeats: int = 4) -> DataFrame:
    """(doc_id, n_words, runs, collapsed): the runs of each document, and its text without their repeats.

    Words are what ASCII white space separates, numbered from 0.  ``collapsed``
    joins the words by one space and keeps of each run only its first period,
    unless another run covers that too.  A null or empty text has no words.  Other
    columns are left out; repeated rows and null ids are kept.
    """

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, texts = batch["doc_id"].astype("Int64"), batch["text"]
            split: list[list[bytes]] = []
            size = done = 0
            for i, text in enumerate(texts, 1):
                split.append((text or "").encode().split())
                size += len(split[-1])
                if size >= CHUNK_WORDS or i == len(texts):
                    yield pd.DataFrame({"doc_id": names.iloc[done:i].array, **collapsed(split)})
                    split, size, done = [], 0, i

    def collapsed(split: list[list[bytes]]) -> dict[str, list]:
        known: dict[bytes, int] = {}
        numbered = [np.array([known.setdefault(w, len(known)) for w in words], np.int64) for words in split]
        runs = find_runs(numbered, least_words, repeats)
        bounds = np.searchsorted(runs[:, 0], np.arange(len(split) + 1))
        listed = [[] for _ in split]
        for i in np.flatnonzero(np.diff(bounds)):
            own = _in_order(runs[bounds[i] : bounds[i + 1], 1:])
            listed[i] = [dict(zip(("start", "length", "period"), r)) for r in own.tolist()]
            cover = np.zeros(len(split[i]) + 1, np.int64)
            np.add.at(cover, own[:, 0] + own[:, 2], 1)
            np.add.at(cover, own[:, 0] + own[:, 1], -1)
            kept = np.cumsum(cover[:-1]) == 0
            split[i] = [word for word, keep in zip(split[i], kept) if keep]
        texts = [b" ".join(words).decode() for words in split]
        return {"n_words": [len(n) for n in numbered], "runs": listed, "collapsed": texts}

    return docs.select("doc_id", "text").mapInPandas(collapse, RUNS)
