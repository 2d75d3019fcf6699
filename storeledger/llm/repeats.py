"""Removal of long passages that an earlier document already holds.

Every string of ``size`` bytes has one anchor: its smallest hashed k-gram.  Equal
strings have equal anchors, so the surroundings of equal anchors are brought
together and all else is left out.  Surroundings that are equal as a whole are
settled by their hashes, without moving text; of the others, the first document
with each sends its own, and these are compared through Burrows-Wheeler transforms.

The surroundings form shards.  Each shard is sorted alone, to ``size`` bytes, and
keeps only its transform: the bytes before each suffix, in order.  The shards are
merged by refining an interleave, which says from which shard each row comes.  A
round sorts its rows by the next symbols of the transforms, so the merged order
grows deeper from round to round and no suffix is sorted again.  Where a border
between rows never appears, they share ``size`` bytes: these are the repeated
intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.substrings import SubstringHashes

GRAM = 20
#: Text scanned for anchors, and surroundings merged, at a time.  Sorting is fastest within the processor's cache.
SCAN_BYTES, MERGE_BYTES, SHARDS = 4_000_000, 200_000, 4
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xBF58476D1CE4E5B9))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(texts: list[bytes], size: int, hashes: SubstringHashes) -> pd.DataFrame:
    """(anchor, near, text, start, end): bytes around each anchor, and their hash.

    They are those of all neighbouring ``size``-byte strings with the same anchor.
    """
    codes = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    if len(codes) < size:
        return pd.DataFrame({c: np.empty(0, np.int64) for c in ("anchor", "near", "text", "start", "end")})
    four = codes[:-3] << np.uint64(24) | codes[1:-2] << np.uint64(16) | codes[2:-1] << np.uint64(8) | codes[3:]
    eight = four[:-4] << np.uint64(32) | four[4:]
    grams = len(codes) - GRAM + 1
    value = np.zeros(grams, np.uint64)
    for at, factor in zip((0, 8, GRAM - 8), MIX, strict=True):
        value = (value ^ (value >> np.uint64(31)) ^ eight[at : at + grams]) * factor
    found = _least(value ^ (value >> np.uint64(32)), size - GRAM + 1)
    lengths = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    # Strings that run into the next text begin the runs that are left out.
    whole = text[: len(found)] == text[size - 1 :]
    border = np.concatenate([[True], (found[1:] != found[:-1]) | (text[1 : len(found)] != text[: len(found) - 1])])
    border[1:] |= whole[1:] != whole[:-1]
    starts = np.flatnonzero(border)
    ends = np.append(starts[1:], len(found)) + size - 1
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    near, owner = hashes.of(codes, starts, ends), text[starts]
    first = (np.cumsum(lengths) - lengths)[owner]
    return pd.DataFrame(
        {
            "anchor": found[starts].view(np.int64),
            "near": near.view(np.int64),
            "text": owner,
            "start": starts - first,
            "end": ends - first,
        }
    )


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows whose texts are at most about ``SCAN_BYTES`` long together, and those texts."""
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"]]
        parts = np.cumsum([len(t) for t in texts]) // SCAN_BYTES
        for part in np.unique(parts):
            low, high = np.searchsorted(parts, [part, part + 1])
            yield batch.iloc[low:high], texts[low:high]


def _by_text(lists: pd.Series) -> pd.DataFrame:
    """(text, near) of each row's list, with texts numbered from 0."""
    rows = lists.reset_index(drop=True).dropna()
    near = np.concatenate([np.empty(0, np.int64), *rows])
    return pd.DataFrame({"text": np.repeat(rows.index.to_numpy(np.int32), rows.map(len)), "near": near})


class Shard:
    """Strings sorted by their first ``size`` bytes from every position, read round and round."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, size: int):
        ends = np.cumsum(lengths)
        first = np.repeat(ends - lengths, lengths)
        length = np.repeat(lengths, lengths)
        places = np.arange(len(codes))
        before = (first + (places - first - 2) % length).astype(np.int32)
        one_before = first + (places - first - 1) % length
        pairs = codes[before].astype(np.uint16) << 8 | codes[one_before]
        order = places.astype(np.int32)
        for _ in range(size // 2):
            order = before[order[np.argsort(pairs[order], kind="stable")]]
        self.order = order
        self.transform = pairs[order]


def merge(shards: list[Shard], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(interleave, interval): each row's shard, and a number shared by rows with equal strings."""
    interleave = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s.order) for s in shards])
    interval = np.zeros(len(interleave), np.int32)
    symbols = np.empty(len(interleave), np.uint16)
    transforms = np.concatenate([s.transform for s in shards])
    for _ in range(size // 2):
        symbols[np.argsort(interleave, kind="stable")] = transforms
        rows = np.argsort(symbols, kind="stable")
        interleave, interval, ordered = interleave[rows], interval[rows], symbols[rows]
        border = (interval[1:] != interval[:-1]) | (ordered[1:] != ordered[:-1])
        interval = np.concatenate([[0], np.cumsum(border, dtype=np.int32)])
    return interleave, interval


def first_holders(strings: list[bytes], owners: np.ndarray, size: int) -> list[np.ndarray]:
    """For each string, the smallest owner of the ``size`` bytes from each position on.

    ``size`` is even.  Positions nearer to the end than that have no meaning.
    """
    lengths = np.array([len(s) for s in strings])
    cuts = np.searchsorted(np.cumsum(lengths), np.arange(1, SHARDS) * (lengths.sum() / SHARDS)).tolist()
    shards, bases, parts = [], [], []
    for low, high in zip([0, *cuts], [*cuts, len(strings)], strict=True):
        if high > low:
            bases.append(int(lengths[:low].sum()))
            shards.append(Shard(np.frombuffer(b"".join(strings[low:high]), np.uint8), lengths[low:high], size))
    interleave, interval = merge(shards, size)
    places = np.empty(len(interleave), np.int64)
    for number, (shard, base) in enumerate(zip(shards, bases, strict=True)):
        places[interleave == number] = shard.order + base
    # Strings are read as rings; what runs over the end is nobody's.
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum())
    owner = np.where(left >= size, np.repeat(owners, lengths), np.iinfo(np.int64).max)
    starts = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]]))
    least = np.empty(len(owner), np.int64)
    least[places] = np.minimum.reduceat(owner[places], starts)[interval]
    return np.split(least, np.cumsum(lengths)[:-1])


def _runs(marked: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the bytes covered from marked positions."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    for low, high in edges.reshape(-1, 2).tolist():
        yield low, high + size - 1


class Surroundings:
    """Collects surroundings by anchor, each from the first document that holds it, and says which bytes repeat."""

    def __init__(self, size: int):
        self.size = size
        self.anchor: int | None = None
        self.group: dict[bytes, tuple[int, list[int]]] = {}
        self.waiting: list[tuple[bytes, tuple[int, list[int]]]] = []
        self.bytes = 0

    def add(self, anchor: int, doc_id: int, start: int, text: bytes) -> Iterator[tuple[int, int, int]]:
        if anchor != self.anchor:
            yield from self.close_group()
            self.anchor = anchor
        self.group.setdefault(text, (doc_id, []))[1].append(start)

    def close_group(self) -> Iterator[tuple[int, int, int]]:
        self.waiting += self.group.items()
        self.bytes += sum(map(len, self.group))
        self.group = {}
        if self.bytes >= MERGE_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[tuple[int, int, int]]:
        """Compares what waits; each text is new in its document, but parts of it may not be."""
        if not self.waiting:
            return
        owners = np.array([doc_id for _, (doc_id, _) in self.waiting])
        holders = first_holders([text for text, _ in self.waiting], owners, self.size)
        for (text, (doc_id, starts)), first in zip(self.waiting, holders, strict=True):
            for low, high in _runs(first[: len(text) - self.size + 1] < doc_id, self.size):
                for start in starts:
                    yield doc_id, start + low, start + high
        self.waiting, self.bytes = [], 0


def joined(runs: pd.DataFrame) -> pd.DataFrame:
    """Overlapping runs of each text, in order, made one; the first gives the anchor."""
    gap = (runs["text"] != runs["text"].shift()) | (runs["start"] > runs["end"].shift())
    return runs.groupby(gap.cumsum()).agg({"anchor": "first", "text": "first", "start": "first", "end": "last"})


def by_id(docs: DataFrame) -> DataFrame:
    """Texts dealt out by doc_id, the same way each time, so Spark shuffles them once for several joins."""
    return docs.select("doc_id", "text").repartition("doc_id")


def repeated_spans(docs: DataFrame, size: int = 50) -> DataFrame:
    """(doc_id, spans): byte ranges [start, end) of each document that an earlier one holds.

    Ranges may overlap.  Earlier means a smaller doc_id.  Documents without any
    such range, without doc_id or without text have no row.
    """

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = SubstringHashes()
        for rows, texts in _chunks(batches):
            found = anchors(texts, size, hashes)[["anchor", "near", "text"]].drop_duplicates()
            doc_ids = rows["doc_id"].to_numpy()[found["text"]]
            yield pd.DataFrame({"anchor": found["anchor"].array, "near": found["near"].array, "doc_id": doc_ids})

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = SubstringHashes()
        for rows, texts in _chunks(batches):
            # Surroundings may be new in one document and held by another, so both are looked up by document.
            found = anchors(texts, size, hashes)
            held, new = (found.merge(_by_text(rows[column]), on=["text", "near"]) for column in ("held", "new"))
            near = [texts[t][s:e] for t, s, e in zip(new["text"], new["start"], new["end"], strict=True)]
            for part, text in ((joined(held), None), (new, near)):
                doc_ids = rows["doc_id"].to_numpy()[part["text"]].astype(np.int64)
                yield part[["anchor", "start", "end"]].assign(doc_id=doc_ids, near=text)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near = Surroundings(size)
        names = ["doc_id", "start", "end"]
        for batch in batches:
            settled = batch["near"].isna()
            yield batch.loc[settled, names]
            rows = zip(*(batch.loc[~settled, c].tolist() for c in ("anchor", "doc_id", "start", "near")), strict=True)
            yield pd.DataFrame([span for row in rows for span in near.add(*row)], columns=names)
        yield pd.DataFrame([*near.close_group(), *near.flush()], columns=names)

    same_anchor, same_near = Window.partitionBy("anchor"), Window.partitionBy("anchor", "near")
    shared = (
        docs.where("doc_id is not null")
        .select("doc_id", "text")
        .mapInPandas(find_anchors, "anchor long, near long, doc_id long")
        .repartition("anchor")
        .withColumn("first", F.min("doc_id").over(same_near))
        .withColumns({"low": F.min("first").over(same_anchor), "high": F.max("first").over(same_anchor)})
        .where("first < doc_id or low < high")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("first") < F.col("doc_id"), F.col("near"))).alias("held"),
            F.collect_list(F.when(F.col("first") == F.col("doc_id"), F.col("near"))).alias("new"),
        )
    )
    return (
        by_id(docs)
        .join(shared, "doc_id", "left")
        .mapInPandas(cut_out, "anchor long, start int, end int, doc_id long, near binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(compare, "doc_id long, start int, end int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def remove_spans(text: str | None, spans: list | None) -> tuple[bytes, int, int]:
    """(remaining bytes, bytes removed, separate ranges removed)."""
    data = (text or "").encode()
    kept, at, removed, count = [], 0, 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if start > at or not count:
            kept.append(data[at:start])
            count += 1
            at = start
        removed += max(0, end - at)
        at = max(at, end)
    return b"".join([*kept, data[at:]]), removed, count


def drop_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every document.

    ``kept`` is what is left of the text's UTF-8 bytes after removing every byte
    covered by a ``size``-byte string that a document with a smaller doc_id holds
    too.  A null text counts as empty; documents without doc_id stay whole; rows
    that share a doc_id count as one document.  Characters may be cut.
    """

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [remove_spans(t, s) for t, s in zip(batch["text"], batch["spans"], strict=True)]
            table = pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])
            table.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            table.insert(2, "n_bytes", table["kept"].map(len) + table["n_removed"])
            yield table

    return (
        by_id(docs)
        .join(repeated_spans(docs, size), "doc_id", "left")
        .mapInPandas(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    )
