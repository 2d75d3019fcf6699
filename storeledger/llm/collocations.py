"""Phrases whose words occur together more often than chance, by merging stripes.

A stripe belongs to a prefix and counts the words that follow it.  Each task sends
the stripes of its documents, which are then merged word by word.  Merged stripes
say how often each phrase occurs, and the greatest count of a phrase's own stripe
says whether a longer phrase occurs just as often.

Phrases grow by one word at a time: only those whose two shorter parts are frequent
are counted.  Tasks look parts up in a bitmap of fixed size; where two phrases share
a bit, some rare phrases are counted in vain, but no frequent one is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.workspace import Workspace

#: ``next`` holds the next words of a stripe, separated by spaces.
STRIPES = "lang string, prefix string, segment int, next string, counts array<int>"
#: Ends a piece; no UTF-8 text holds this byte.
BREAK = b"\xff"
PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
#: Words whose stripes a task merges before sending them.
CHUNK_WORDS = 2_000_000
FILTER_BITS = 24
MIX = np.uint64(0x9E3779B97F4A7C15)
#: The stripe of a crowded prefix is dealt out by its next words, so several tasks merge it.  A prefix is
#: crowded with one in so many of all words.
SEGMENTS, CROWDED = 512, 1000


def hash_word(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def phrase_slots(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each phrase of ``length`` words in a row of word hashes, its bit in the filter."""
    count = max(len(hashes) - length + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i : i + count]) * MIX
        mixed ^= mixed >> np.uint64(32)
    return (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


@dataclass
class Parts:
    """The frequent phrases of one length, by their slots."""

    length: int
    bits: np.ndarray
    crowded: np.ndarray

    @staticmethod
    def of(phrases: DataFrame, length: int, all_words: int) -> Parts:
        """Of (phrase, n) rows; at most 2**FILTER_BITS bits and CROWDED slots reach the driver."""

        def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hashes = [hash_word(word) for phrase in batch["phrase"] for word in phrase.encode().split(b" ")]
                yield pd.DataFrame({"slot": phrase_slots(np.array(hashes, np.uint64), length)[::length], "n": batch["n"]})

        found = phrases.select("phrase", "n").mapInPandas(slots, "slot long, n long")
        crowded = found.where(F.col("n") * CROWDED >= all_words).select("slot").collect()
        # Spark's bitmaps number their bits from 1.
        slot = F.col("slot") + 1
        buckets = found.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
        for row in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect():
            start = (row.bucket - 1) * len(row.bits)
            bits[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
        return Parts(length, bits, np.array([row.slot for row in crowded], np.int64))

    def holds(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


class Words(dict):
    """Numbers the words of one language; all languages share the numbers."""

    def __init__(self, lang: str, seen: list[tuple[bytes, str]]):
        super().__init__({BREAK: 0})
        self.lang, self.seen = lang, seen

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self.seen)
        self.seen.append((word, self.lang))
        return len(self.seen) - 1


def merge_stripes(words: np.ndarray, seen: list[tuple[bytes, str]], parts: Parts | None) -> pa.RecordBatch:
    """Stripes of all phrases one word longer than the frequent ``parts`` they are made of; 0 is a break."""
    length = parts.length + 1 if parts else 1
    names = pa.array([word for word, _ in seen]).cast(pa.string())
    hashes = np.array([hash_word(word) for word, _ in seen], np.uint64)
    whole = words > 0
    for i in range(1, length):
        whole = whole[:-1] & (words[i:] > 0)
    if parts:
        slots = phrase_slots(hashes[words], parts.length)
        frequent = parts.holds(slots)
        whole &= frequent[:-1] & frequent[1:]
    at = np.flatnonzero(whole)
    prefix = np.zeros(len(at), np.int64)
    for i in range(length - 1):
        prefix = pd.factorize(prefix * len(seen) + words[at + i])[0]
    codes, phrases = pd.factorize(prefix * len(seen) + words[at + length - 1])
    counts, example = np.bincount(codes, minlength=len(phrases)), np.empty(len(phrases), np.int64)
    example[codes] = at
    last = words[example + length - 1]
    langs = pa.array([lang for _, lang in seen]).dictionary_encode()
    lang = langs.indices.to_numpy()[last].astype(np.int64)
    segment = (hashes[last] % np.uint64(SEGMENTS)).astype(np.int64)
    if parts:
        segment *= np.isin(slots[example], parts.crowded)
    group = (phrases // len(seen) * len(langs.dictionary) + lang) * SEGMENTS + segment
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    bounds, owner = pa.array(np.append(first, len(order)), pa.int32()), order[first]
    following = pa.ListArray.from_arrays(bounds, names.take(pa.array(last[order])))
    prefixes = [names.take(pa.array(words[example[owner] + i])) for i in range(length - 1)]
    columns = {
        "lang": langs.dictionary.take(pa.array(lang[owner])),
        "prefix": pc.binary_join_element_wise(*prefixes, " ") if parts else pa.array([""] * len(owner), pa.string()),
        "segment": pa.array(segment[owner], pa.int32()),
        "next": pc.binary_join(following, " "),
        "counts": pa.ListArray.from_arrays(bounds, pa.array(counts[order], pa.int32())),
    }
    return pa.RecordBatch.from_pydict(columns)


def count_phrases(docs: DataFrame, parts: Parts | None = None) -> DataFrame:
    """(lang, prefix, next, n) of all words, or of the phrases one word longer than ``parts``."""
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[tuple[bytes, str]] = [(b"", "")]
        languages: dict[str, Words] = {}
        texts: list[np.ndarray] = [np.zeros(1, np.int64)]
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                numbers = languages.get(lang) or languages.setdefault(lang, Words(lang, seen))
                split = (text.translate(PREPARED) + BREAK).replace(BREAK, b" " + BREAK + b" ").split()
                texts.append(np.fromiter(map(numbers.__getitem__, split), np.int64, len(split)))
                size += len(split)
                if size >= CHUNK_WORDS:
                    yield merge_stripes(np.concatenate(texts), seen, shared.value)
                    seen, languages, texts, size = [(b"", "")], {}, texts[:1], 0
        yield merge_stripes(np.concatenate(texts), seen, shared.value)

    lang, text = F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    sent = docs.select(lang, text).mapInArrow(stripes, STRIPES).repartition("lang", "prefix", "segment")
    entries = F.inline(F.arrays_zip(F.split("next", " "), "counts")).alias("next", "n")
    merged = sent.select("lang", "prefix", "segment", entries).groupBy("lang", "prefix", "segment", "next")
    return merged.agg(F.sum("n").alias("n")).drop("segment")


def find_collocations(docs: DataFrame, least: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are separated by spaces and tabs, and phrases never cross punctuation or
    line ends.  A phrase of 2 to ``max_words`` words that occurs ``a`` times, at
    least ``least``, is cut in two parts that occur ``l`` and ``r`` times; ``score``
    is 1000 * a * n / (l * r), with ``n`` words in all, at the cut where that is
    lowest.  Phrases that a longer one contains each time are left out.  A null
    language is ``und``; repeated rows count as often as they appear.
    """
    work = Workspace(docs.sparkSession, "collocations")
    words = work.keep(count_phrases(docs))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    all_words = totals.agg(F.sum("n")).first()[0] or 0
    levels = [words.where(F.col("n") >= least).select("lang", "prefix", F.col("next").alias("phrase"), "n")]
    for length in range(2, max_words + 1):
        counts = count_phrases(docs, Parts.of(levels[-1], length - 1, all_words)).where(F.col("n") >= least)
        levels.append(work.keep(counts.select("lang", "prefix", F.concat_ws(" ", "prefix", "next").alias("phrase"), "n")))
    return rank_phrases(levels, totals, top)


def rank_phrases(levels: list[DataFrame], totals: DataFrame, top: int) -> DataFrame:
    """Scores the frequent phrases (lang, prefix, phrase, n) of 1, 2, ... words."""
    counts = levels[0].select("lang", "phrase", "n", F.lit(1).alias("words"))
    longer = levels[0].select("lang", "phrase", "n").limit(0)
    for length, level in enumerate(levels[1:], 2):
        counts = counts.union(level.select("lang", "phrase", "n", F.lit(length)))
        if length > 2:
            rest = F.substring_index("phrase", " ", 1 - length)
            longer = longer.union(level.select("lang", "prefix", "n")).union(level.select("lang", rest, "n"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    candidates = counts.where("words > 1").withColumnRenamed("n", "a").join(longer, ["lang", "phrase"], "left")
    cuts = candidates.where("most is null or most < a").select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    parts = counts.drop("words")
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "anlr"}
    score = F.expr("(1000 * {a} * {n}) div ({l} * {r})".format(**exact))
    cuts = cuts.join(totals, "lang").withColumn("score", score)
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "best.*").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
