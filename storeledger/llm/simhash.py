"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

A fingerprint of 64 bits is cut into blocks of 23, 23 and 15 bits.  Each block
has a perfect code (two binary Golay codes, one Hamming code), so every block
lies within the code's covering radius of exactly one codeword.  The three
codewords together are the fingerprint's anchor; the last three bits take no
part in it.

Two fingerprints that differ in at most ``max_bits`` bits have a point between
them that is at most half of that, rounded up, away from either.  So each
fingerprint is sent to the anchor of every point that near: these are the
anchors within covering radius plus threshold that a partner can share.
Fingerprints are compared only with others at the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.workspace import Workspace
from storeledger.operators.components import smallest_reachable

#: Bits, generator polynomial and covering radius of each block's perfect code.
BLOCKS = ((23, 0b110001110101, 3), (23, 0b110001110101, 3), (15, 0b10011, 1))
SEED = 42


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the 64-bit values."""
    counts = np.zeros((8, 8), np.int64)
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    for bit in range(8):
        # One counter per byte; 255 values can't overflow it.
        ones = (padded >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = ones.reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = np.packbits((counts * 2 > len(hashes)).ravel(), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    shingles = map(joined.__getitem__, map(slice, starts, ends[min(shingle_words, len(words)) - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    return _majority(hashes)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) for every document; a null text counts as empty."""

    @F.pandas_udf("long")
    def bits(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in text], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def _remainder(values: np.ndarray, width: int, generator: int) -> np.ndarray:
    """Syndromes: the values as polynomials over GF(2), modulo the generator."""
    degree = generator.bit_length() - 1
    rest = values.copy()
    for bit in range(width - 1, degree - 1, -1):
        rest ^= ((rest >> bit) & 1) * (generator << (bit - degree))
    return rest


def _patterns(width: int, weights: range) -> np.ndarray:
    """All values of ``width`` bits with one of the given numbers of set bits."""
    return np.array([sum(1 << b for b in c) for w in weights for c in combinations(range(width), w)], np.int64)


@lru_cache
def _steps(width: int, generator: int, radius: int, reach: int) -> list[np.ndarray]:
    """For 0..reach flipped bits: by syndrome, what turns a value into each anchor first reached then.

    Rows are filled up with -1.
    """
    leaders = np.zeros(1 << (generator.bit_length() - 1), np.int64)
    errors = _patterns(width, range(radius + 1))
    leaders[_remainder(errors, width, generator)] = errors
    found: list[list[list[int]]] = [[] for _ in range(reach + 1)]
    flips = [_patterns(width, range(n, n + 1)) for n in range(reach + 1)]
    syndromes = [_remainder(f, width, generator) for f in flips]
    for own in range(len(leaders)):
        known: set[int] = set()
        for n in range(reach + 1):
            fresh = set((flips[n] ^ leaders[own ^ syndromes[n]]).tolist()) - known
            known |= fresh
            found[n].append(sorted(fresh))
    tables = []
    for rows in found:
        table = np.full((len(rows), max(map(len, rows))), -1, np.int64)
        for i, row in enumerate(rows):
            table[i, : len(row)] = row
        tables.append(table)
    return tables


def anchors(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``bits``, anchor) for every anchor of every fingerprint."""
    reach = (max_bits + 1) // 2
    shifts = np.cumsum([0, *(width for width, _, _ in BLOCKS)])
    parts, ways = [], []
    for (width, generator, radius), shift in zip(BLOCKS, shifts, strict=False):
        part = (bits >> shift) & ((1 << width) - 1)
        syndrome = _remainder(part, width, generator)
        parts.append(part[:, None])
        ways.append([table[syndrome] for table in _steps(width, generator, radius, reach)])
    rows, found = [], []
    for flips in product(range(reach + 1), repeat=len(BLOCKS)):
        if sum(flips) > reach:
            continue
        anchor, valid = np.zeros((len(bits), 1), np.int64), np.ones((len(bits), 1), bool)
        for part, way, n, shift in zip(parts, ways, flips, shifts, strict=False):
            codeword = (part ^ way[n]) << shift
            anchor = (anchor[:, :, None] | codeword[:, None, :]).reshape(len(bits), -1)
            valid = (valid[:, :, None] & (way[n] >= 0)[:, None, :]).reshape(len(bits), -1)
        rows.append(np.nonzero(valid)[0])
        found.append(anchor[valid])
    return np.concatenate(rows), np.concatenate(found)


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    at = parent[nodes]
    while not np.array_equal(at, up := parent[at]):
        at = up
    return at


def links(anchor: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that tie together all fingerprints linked at an anchor.

    Rows are sorted by anchor.  All fingerprints of an anchor are compared, but
    a pair is returned only if it joins two parts not yet joined there, so a
    dense group yields fewer pairs than members.
    """
    parent = np.arange(len(anchor))
    left, right = [], []
    gap, at = 1, np.flatnonzero(anchor[1:] == anchor[:-1])
    while len(at):
        near = at[np.bitwise_count(bits[at] ^ bits[at + gap]) <= max_bits]
        apart = near[_roots(parent, near) != _roots(parent, near + gap)]
        for i in apart.tolist():
            a, b = _roots(parent, np.array([i, i + gap])).tolist()
            if a != b:
                parent[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + gap)
        gap += 1
        at = at[at + gap < len(anchor)]
        at = at[anchor[at] == anchor[at + gap]]
    return np.array(left, np.int64), np.array(right, np.int64)


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) pairs of fingerprints whose components are those of all links."""

    def to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["bits"].to_numpy()
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                rows, anchor = anchors(part, max_bits)
                yield pd.DataFrame({"anchor": anchor, "bits": part[rows]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, bits = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            anchor = np.concatenate([anchor, batch["anchor"].to_numpy()])
            bits = np.concatenate([bits, batch["bits"].to_numpy()])
            # The last anchor may go on in the next batch.
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            a, b = links(anchor[:whole], bits[:whole], max_bits)
            yield pd.DataFrame({"a": bits[a], "b": bits[b]})
            anchor, bits = anchor[whole:], bits[whole:]
        a, b = links(anchor, bits, max_bits)
        yield pd.DataFrame({"a": bits[a], "b": bits[b]})

    return (
        distinct.select("bits")
        .mapInPandas(to_anchors, "anchor long, bits long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(compare, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``fingerprint`` is written as 16 hexadecimal digits.  ``component_id`` is
    the smallest doc_id that can be reached over links of at most ``max_bits``
    differing bits.  Texts without words share the fingerprint zero and are
    linked like any other; a document without doc_id gets the component of its
    fingerprint.  Other columns are ignored; an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "simhash")
    found = work.keep(fingerprints(docs, shingle_words))
    groups = work.keep(found.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    pairs = linked_fingerprints(groups, max_bits)
    for end in ("a", "b"):
        own = groups.select(F.col("bits").alias(end), F.col("first_id").alias(f"{end}_id"))
        pairs = pairs.join(own, end)
    reached = smallest_reachable(pairs, "a_id", "b_id").withColumnRenamed("node", "first_id")
    classes = groups.join(reached, "first_id", "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    return found.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near duplicates.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    extra = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id")
    return docs.join(extra.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
