"""Benchmark passages in documents, found despite edits.

A random walk turns a text into a row of characters: each step writes down the
character it stands on, and a coin that depends on the step and on the character
decides whether to move on.  Two walks over texts that differ by an edit soon fall
into step again, so edited texts give rows that differ in few places (the embedding
of Chakraborty, Goldenberg and Koucky).  Keys are characters sampled from such rows.

Items and documents are walked from the start of every word, and where a document
shares a key with an item, the exact edit distance decides.  Long items have long
walks; those under ``SPARSE_CHARS`` characters have short ones, from every character.

Keys of items are a table that is joined with those of the documents.  A bitmap of
fixed size keeps most document keys without a partner out of that join.  Texts also
share keys by chance, far more often than they share passages, so each key carries
the letters around it: only where these are alike is the whole passage compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from storeledger.functions.workspace import Workspace
from storeledger.llm.substrings import MIX

#: Starts walked at a time, few enough for the processor's cache.
BLOCK = 1 << 13
#: Characters of text put in one array, unless a single text is longer.
CHUNK_CHARS = 500_000
#: The bitmap has 2 to this power bits (8 MiB), whatever the benchmark's size.
BITMAP_BITS = 26
SMALL_BITS = 23
SPARSE_CHARS = 20
#: From this code on, scripts may be written without spaces.
UNSPACED = 0x2E80
#: Letters are told apart by their last five bits: all of a-z and the space differ.
CLASSES = 32
#: Stands for no letter and matches none.
FILLER = CLASSES
#: Steps looked up at once; their letters make up 15 bits.
STRIDE = 3
#: Steps whose letters fit into one number.
PART = 4 * STRIDE
#: Letters of an item compared around a shared key, and how far those of a document may be shifted.
BEFORE, AFTER, SHIFT = 20, 44, 12
#: Around a shared key the share of edits may be so many times that of the whole item.
UNEVEN = 1.75


@dataclass(frozen=True)
class WalkPlan:
    """How items from ``least`` characters on are walked, up to the next plan's."""

    least: int
    steps: int
    advance: float  # the chance that a step moves on
    sampled: int
    walks: int
    keys_a_walk: int


PLANS = [
    WalkPlan(64, steps=24, advance=0.7, sampled=10, walks=2, keys_a_walk=8),
    WalkPlan(SPARSE_CHARS, steps=12, advance=0.7, sampled=8, walks=8, keys_a_walk=2),
    WalkPlan(10, steps=4, advance=0.7, sampled=3, walks=4, keys_a_walk=1),
    WalkPlan(2, steps=2, advance=0.7, sampled=2, walks=2, keys_a_walk=1),
    WalkPlan(1, steps=1, advance=0.7, sampled=1, walks=1, keys_a_walk=1),
]
#: Keys must be shared from one start, or from one for so many characters of a longer item.
CHARS_A_START = 200


def plain(text: Column) -> Column:
    """The lower-case words of a text with single spaces between them."""
    return F.btrim(F.regexp_replace(F.lower(text), r"(?U)\W+", " "))


class Walks:
    """The coins and samples of one plan, and the keys they give.

    A table for each few steps says, for all letters that may follow, which ones
    the walk writes down and how far it gets.
    """

    def __init__(self, plan: WalkPlan):
        self.plan = plan
        chance = np.random.default_rng(plan.least)
        ahead = np.arange(CLASSES**STRIDE)
        letters = np.stack([ahead >> 5 * n & 31 for n in range(STRIDE)])
        self.tables, self.samples = [], []
        for _ in range(plan.walks):
            tables = []
            for _ in range(0, plan.steps, STRIDE):
                at, written = np.zeros_like(ahead), np.zeros_like(ahead)
                for n in range(STRIDE):
                    letter = letters[np.minimum(at, STRIDE - 1), ahead]
                    written |= letter << 5 * n
                    at += (chance.random(CLASSES) < plan.advance)[letter]
                tables.append(written << 2 | at)
            self.tables.append(tables)
            self.samples.append([self.sample(chance) for _ in range(plan.keys_a_walk)])

    def sample(self, chance: np.random.Generator) -> tuple[np.int64, list[tuple[np.int64, np.int64]]]:
        """A number that tells keys apart, and for each part of the steps a mask of the sampled ones and an odd factor."""
        masks = [0] * -(-self.plan.steps // PART)
        for step in chance.choice(self.plan.steps, self.plan.sampled, replace=False).tolist():
            masks[step // PART] |= 31 << 5 * (step % PART)
        first, *factors = chance.integers(-(2**63), 2**63 - 1, len(masks) + 1) | 1
        return first, [(np.int64(mask), factor) for mask, factor in zip(masks, factors, strict=True)]

    def starts(self, codes: np.ndarray) -> np.ndarray:
        """Where walks begin in a text given as code points."""
        if self.plan.least < SPARSE_CHARS:
            return np.arange(len(codes))
        begins = codes >= UNSPACED
        begins[:1] = True
        begins[1:] |= codes[:-1] <= 32
        return np.flatnonzero(begins)

    def keys(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(starts, their keys), for each sample and block of starts."""
        letters = np.zeros(len(codes) + self.plan.steps + STRIDE, np.uint16)
        letters[: len(codes)] = codes
        letters &= 31
        ahead = (letters[:-2] | letters[1:-1] << 5 | letters[2:] << 10).astype(np.int64)
        every = self.starts(codes)
        for begin in range(0, len(every), BLOCK):
            starts = every[begin : begin + BLOCK]
            for tables, samples in zip(self.tables, self.samples, strict=True):
                at, written = starts.copy(), []
                for n, table in enumerate(tables):
                    # Nothing is out of range; "clip" only saves a slow check.
                    found = table.take(ahead.take(at, mode="clip"), mode="clip")
                    at += found & 3
                    found >>= 2
                    if n % 4:
                        found <<= 15 * (n % 4)
                        written[-1] |= found
                    else:
                        written.append(found)
                for key, parts in samples:
                    for row, (mask, factor) in zip(written, parts, strict=True):
                        key = key + (row & mask) * factor
                    yield starts, key


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def edit_distance_within(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (bit-parallel)."""
    if item in text:
        return 0
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        match = masks.get(c, 0) | down
        across = (((match & up) + up) ^ up) | match
        gain, loss = down | ~(across | up) & full, up & across
        score += bool(gain & top) - bool(loss & top)
        best = min(best, score)
        gain, loss = gain << 1 & full, loss << 1 & full
        up, down = loss | ~(match | gain) & full, gain & match
    return best


def plan_of(size: Column) -> Column:
    """The ``least`` of the plan for items of a size."""
    return F.coalesce(*[F.when(size >= plan.least, plan.least) for plan in PLANS])


def binary(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as binary values."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def byte_rows(values: pa.Array, width: int) -> np.ndarray:
    """The reverse of ``binary`` for values of one width."""
    values = values.cast(pa.binary())
    ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset :]
    return np.frombuffer(values.buffers()[2], np.uint8, len(values) * width, int(ends[0])).reshape(-1, width)


def letters_around(codes: np.ndarray, at: np.ndarray, before: int, after: int) -> np.ndarray:
    """A row of letters from ``before`` to ``after`` each place; fillers where the text has ended."""
    letters = np.full(len(codes) + before + after, FILLER, np.uint8)
    letters[before : before + len(codes)] = codes & 31
    return np.lib.stride_tricks.sliding_window_view(letters, before + after)[at]


def item_keys(items: DataFrame, plans: list[Walks]) -> DataFrame:
    """(item, size, offset, key, own) for every key of every item; ``own`` are the letters around it."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_least = {walks.plan.least: walks for walks in plans}
        for batch in batches:
            for row in batch.to_pylist():
                codes = code_points(row["plain"])
                for starts, keys in by_least[row["least"]].keys(codes):
                    item, size = np.full(len(keys), row["item"]), np.full(len(keys), len(codes))
                    own = binary(letters_around(codes, starts, BEFORE, AFTER))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item), pa.array(size), pa.array(starts), pa.array(keys), own],
                        ["item", "size", "offset", "key", "own"],
                    )

    rows = items.select("item", plan_of(F.length("plain")).alias("least"), "plain").distinct()
    return rows.mapInArrow(walk, "item long, size long, offset long, key long, own binary")


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for the leading bits of every key; its size doesn't depend on the number of keys."""
    slot = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    parts = keys.groupBy(F.shiftright(slot, 15).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits")
    )
    bitmap = np.zeros((1 << BITMAP_BITS - 15, 4096), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def in_bitmap(bitmap: np.ndarray, bits: int, keys: np.ndarray) -> np.ndarray:
    """Whether the leading ``bits`` of each key are set."""
    slots = (keys.view(np.uint64) >> np.uint64(64 - bits)).view(np.int64)
    found = bitmap.take(slots >> 3, mode="clip")
    found >>= slots.astype(np.uint8) & 7
    return (found & 1).view(bool)


def document_keys(texts: DataFrame, plans: list[Walks], bitmap: np.ndarray) -> DataFrame:
    """(digest, at, key, around) for the keys of documents that items may have."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A smaller bitmap, which fits into the processor's cache, leaves few keys for the other.
        small = np.packbits(bitmap.reshape(-1, 1 << BITMAP_BITS - SMALL_BITS >> 3).any(axis=1), bitorder="little")
        for batch in batches:
            every, digests = pd.Series(batch.column("plain").to_pylist(), dtype=object), batch.column("digest").to_numpy()
            sizes = every.map(len).astype("int64")
            for _, part in every.groupby(sizes.cumsum() // CHUNK_CHARS):
                begins = np.cumsum([0, *(sizes[part.index] + 1)])
                codes, found = code_points(" ".join(part)), []
                for walks in plans:
                    for starts, keys in walks.keys(codes):
                        likely = np.flatnonzero(in_bitmap(small, SMALL_BITS, keys))
                        known = likely[in_bitmap(bitmap, BITMAP_BITS, keys[likely])]
                        found.append((starts[known], keys[known]))
                if found:
                    starts, keys = map(np.concatenate, zip(*found, strict=True))
                    text = np.searchsorted(begins, starts, "right") - 1
                    around = binary(letters_around(codes, starts, BEFORE + SHIFT, AFTER + SHIFT))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(digests[part.index[text]]), pa.array(starts - begins[text]), pa.array(keys), around],
                        ["digest", "at", "key", "around"],
                    )

    return texts.select("digest", "plain").mapInArrow(walk, "digest long, at long, key long, around binary")


def fewest_edits(items: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Fewest edits that turn an item into some part of a text, for many pairs at once.

    ``items`` has a row of letters for each item, ``rows`` says which item each pair
    has, and ``columns`` holds the first letters of all texts, the second ones, and so
    on.  Fillers in an item are left out.  Columns of the distance table are kept as
    differences in 64-bit words.
    """
    one, high = np.uint64(1), np.uint64(63)
    words = -(-items.shape[1] // 64)
    # Fillers match everything, at no cost, once they stand before the letters.
    items = np.take_along_axis(items, np.argsort(items != FILLER, axis=1, kind="stable"), axis=1)
    spare = words * 64 - items.shape[1]
    masks = np.zeros((words, len(items), CLASSES + 1), np.uint64)
    free = np.zeros((words, len(items)), np.uint64)
    free[0] = (1 << spare) - 1
    every = np.arange(len(items))
    for at, letters in enumerate(items.T, spare):
        bit = one << np.uint64(at & 63)
        masks[at >> 6, every, letters] |= bit
        free[at >> 6] |= np.where(letters == FILLER, bit, np.uint64(0))
    masks[:, :, FILLER] = 0
    masks |= free[:, :, None]
    masks = masks.reshape(words, -1)

    up = ~free[:, rows]
    down = np.zeros_like(up)
    score = (items != FILLER).sum(axis=1)[rows]
    best = score.copy()
    first = rows * (CLASSES + 1)
    for column in columns:
        at = first + column
        more = less = np.uint64(0)
        for word in range(words):
            rise, fall = up[word], down[word]
            match = masks[word].take(at, mode="clip")
            steady = match | fall
            match |= less
            across = (((match & rise) + rise) ^ rise) | match
            gain, loss = fall | ~(across | rise), rise & across
            gain, more = gain << one | more, gain >> high
            loss, less = loss << one | less, loss >> high
            up[word], down[word] = loss | ~(steady | gain), gain & steady
        score += more.view(np.int64)
        score -= less.view(np.int64)
        np.minimum(best, score, out=best)
    return best


def least_edits(items: list[str], parts: list[str]) -> np.ndarray:
    """A lower bound of ``edit_distance_within`` for each pair: letters of one class count as equal."""

    def letters(texts: list[str]) -> np.ndarray:
        rows = np.full((len(texts), max(map(len, texts))), FILLER, np.uint8)
        for row, text in zip(rows, texts, strict=True):
            row[: len(text)] = code_points(text) & 31
        return rows

    known = {item: n for n, item in enumerate(dict.fromkeys(items))}
    return fewest_edits(letters(list(known)), np.array([known[i] for i in items]), letters(parts).T)


def alike_around_keys(shared: DataFrame, max_share: float) -> DataFrame:
    """Rows of ``shared`` whose letters around the key are alike, without these letters."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own = byte_rows(batch.column("own"), BEFORE + AFTER)
            around = byte_rows(batch.column("around"), BEFORE + AFTER + 2 * SHIFT)
            # One number for each place of an item; the factor keeps those of different items apart.
            places = batch.column("item").to_numpy() * MIX.view(np.int64) + batch.column("offset").to_numpy()
            _, firsts, rows = np.unique(places, return_index=True, return_inverse=True)
            edits = fewest_edits(own[firsts], rows, np.ascontiguousarray(around.T))
            alike = edits <= UNEVEN * max_share * (own != FILLER).sum(axis=1)
            yield batch.select(kept).filter(pa.array(alike))

    kept = ["digest", "at", "item", "size", "offset"]
    return shared.select(*kept, "own", "around").mapInArrow(compare, "digest long, at long, item long, size long, offset long")


def edits_between(max_share: float):
    """A function of columns: the edits between an item and part of a text, null if more than ``max_share``."""

    @F.pandas_udf(IntegerType())
    def edits(items: pd.Series, parts: pd.Series) -> pd.Series:
        found = np.full(len(items), None, object)
        sizes = items.str.len().to_numpy()
        order = np.argsort(-sizes, kind="stable")
        begin = 0
        while begin < len(order):
            # From the longest items down; fewer pairs at a time if they are long.
            rows = order[begin : begin + max(1, min(2048, 400_000 // int(sizes[order[begin]])))]
            begin += len(rows)
            own, text = items.iloc[rows].tolist(), parts.iloc[rows].tolist()
            near = least_edits(own, text) <= max_share * sizes[rows] if len(rows) > 100 else np.ones(len(rows), bool)
            for n in np.flatnonzero(near):
                exact = edit_distance_within(own[n], text[n])
                if exact <= max_share * len(own[n]):
                    found[rows[n]] = exact
        return pd.Series(found, dtype="Int32")

    return edits


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.2) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark item that a document holds.

    Both tables have a text; case and punctuation don't count.  An item is held
    if at most ``max_share`` of its characters must be edited to find it in the
    document.  Items without words match nothing, and neither do null texts.
    Rows with the same doc_id count as one document, and so do those without one;
    the fewest edits are given.  Other columns don't matter.
    """
    work = Workspace(docs.sparkSession, "benchmark-items")
    items = benchmark.select("item_id", plain(F.col("text")).alias("plain")).where("plain != ''")
    items = work.keep(items.withColumn("item", F.xxhash64("plain")))
    used = {row.least for row in items.select(plan_of(F.length("plain")).alias("least")).distinct().collect()}
    plans = [Walks(plan) for plan in PLANS if plan.least in used]
    keys = work.keep(item_keys(items, plans))

    texts = docs.where("text != ''").select("doc_id", "text", F.xxhash64("text").alias("digest"))
    hits = document_keys(texts.select("digest", plain(F.col("text")).alias("plain")), plans, key_bitmap(keys))
    begin = F.col("at") - F.col("offset")
    places = (
        alike_around_keys(hits.join(keys, "key"), max_share)
        .groupBy("digest", "item", "size", F.floor(begin / F.col("size")).alias("place"))
        .agg(F.min(begin).alias("low"), F.max(begin).alias("high"), F.collect_set("at").alias("starts"))
        .where(F.size("starts") >= F.floor(F.col("size") / CHARS_A_START))
    )
    places = work.keep(places.drop("place", "starts"))

    held = texts.join(places.select("digest").distinct(), "digest", "left_semi")
    edits = F.floor(F.col("size") * max_share)
    first = F.greatest(F.col("low") - edits, F.lit(0))
    part = F.substring("text", (first + 1).cast("int"), (F.col("high") + F.col("size") + edits - first).cast("int"))
    return (
        held.select("doc_id", "digest", plain(F.col("text")).alias("text"))
        .join(places, "digest")
        .select("doc_id", "item", part.alias("part"))
        .join(items, "item")
        .groupBy("doc_id", "item_id")
        .agg(F.min(edits_between(max_share)("plain", "part")).alias("edits"))
        .where("edits is not null")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without doc_id stay."""
    held = find_benchmark_items(docs, benchmark, **options).select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)
