"""Packing of documents into training sequences of related texts.

All documents are put in order of the shared tokens that tell most about them, so
related ones from anywhere in the corpus come together, and are taken in shards.
Each shard gets an inverted index over its tokens, with BM25 weights whose
frequencies and mean length are those of the whole corpus.  A seed document is placed first, then the unused
documents that are lexically nearest to it follow until its window is full.
The document that is cut at the window's end goes on in the next one and is its
seed.  Only the last window of a partition can stay partly empty; it is cut into
sequences whose lengths are powers of two, so no padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.workspace import Workspace
from storeledger.llm.encoding import TextEncoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def read_ids(data: bytes) -> np.ndarray:
    """Tokens as ``tokenize`` stores them."""
    return np.frombuffer(data, "<u2").astype(np.uint32)


class TokenCounter:
    """Counts the tokens of one document after another without sorting them."""

    def __init__(self, vocabulary: int):
        self.last = np.zeros(vocabulary, np.int32)

    def count(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different tokens of a document and how often each occurs."""
        at = np.arange(len(ids), dtype=np.int32)
        self.last[ids] = at
        last = self.last[ids]
        return ids[last == at], np.bincount(last, minlength=len(ids))[last == at]


def tokenize(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """(doc_id, ids, counts): each document's tokens and a closing 0 in two bytes each, which the vocabulary fits.

    Each task adds a row with ``counts`` alone: by token, how many of its documents
    hold it, then the number of documents and that of all their tokens.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_dir)
        counter, counts = TokenCounter(encoder.vocabulary), np.zeros(encoder.vocabulary + 2, np.int64)
        for batch in batches:
            encoded = [encoder.encode(text).astype("<u2").tobytes() + bytes(2) for text in batch["text"]]
            # Counted after the batch: both steps fill the processor's cache.
            for ids in encoded:
                counts[counter.count(read_ids(ids))[0]] += 1
            counts[-2:] += len(encoded), sum(map(len, encoded)) // 2
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": encoded, "counts": None})
        yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "ids": None, "counts": [counts.tobytes()]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, counts binary")


@dataclass
class CorpusStatistics:
    """What BM25 needs to know of all documents."""

    holders: np.ndarray  # by token, the documents that hold it
    rarity: np.ndarray  # by token; not positive if half of the documents or more hold it
    mean_tokens: float

    @cached_property
    def shared_rarity(self) -> np.ndarray:
        """The rarity of tokens that more than one document holds."""
        return np.where(self.holders > 1, self.rarity, 0)

    @staticmethod
    def of(tokens: DataFrame, vocabulary: int) -> CorpusStatistics:
        """Sums the counts of ``tokenize``; only one number for each token leaves the executors."""

        def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for counts in batch["counts"]:
                    counts = np.frombuffer(counts, np.int64)
                    yield pd.DataFrame({"token": np.flatnonzero(counts), "n": counts[counts > 0]})

        counts = np.zeros(vocabulary + 2, np.int64)
        found = tokens.where("counts is not null").select("counts").mapInPandas(listed, "token long, n long")
        for row in found.groupBy("token").agg(F.sum("n").alias("n")).collect():
            counts[row.token] = row.n
        holders, docs = counts[:-2], counts[-2]
        return CorpusStatistics(holders, np.log((docs - holders + 0.5) / (holders + 0.5)), counts[-1] / max(docs, 1))

    def topic(self, own: np.ndarray, counts: np.ndarray, terms: int = 3, k1: float = 1.2) -> list[int]:
        """The shared tokens with most weight in a document, heaviest first; -1 where there are too few."""
        weights = self.shared_rarity[own] * (counts / (counts + k1))
        least = np.partition(weights, -terms)[-terms] if len(own) > terms else 0
        heavy = np.flatnonzero((weights >= least) & (weights > 0))
        best = [token for _, token in sorted(zip((-weights[heavy]).tolist(), own[heavy].tolist()))[:terms]]
        return best + [-1] * (terms - len(best))


class NeighbourIndex:
    """BM25 inverted index over the tokens of a shard's documents."""

    def __init__(self, docs: list[np.ndarray], corpus: CorpusStatistics, k1: float = 1.2, b: float = 0.75):
        sizes = np.array([len(d) for d in docs])
        pairs = np.concatenate(docs).astype(np.int64) * len(docs) + np.repeat(np.arange(len(docs)), sizes)
        pairs, counts = np.unique(pairs, return_counts=True)
        terms, owners = np.divmod(pairs, len(docs))
        tokens, first, inverse, df = np.unique(terms, return_index=True, return_inverse=True, return_counts=True)
        # A token in half of the documents or more has no positive weight.
        rarity = corpus.rarity[tokens]
        length = k1 * (1 - b + b * sizes[owners] / corpus.mean_tokens)
        self.owners = owners
        self.weights = np.maximum(rarity, 0)[inverse] * counts * (k1 + 1) / (counts + length)
        self.first, self.df = first, df
        by_doc = np.flatnonzero(((df > 1) & (rarity > 0))[inverse])
        by_doc = by_doc[np.argsort(owners[by_doc], kind="stable")]
        self.terms = inverse[by_doc]
        self.bounds = np.searchsorted(owners[by_doc], np.arange(len(docs) + 1))

    def ranked(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents, nearest to the seed first; ties in order."""
        terms = self.terms[self.bounds[seed] : self.bounds[seed + 1]]
        df = self.df[terms]
        at = np.repeat(self.first[terms] - np.cumsum(df) + df, df) + np.arange(df.sum())
        scores = np.bincount(self.owners[at], self.weights[at], len(unused))
        rest = np.flatnonzero(unused)
        return rest[np.argsort(-scores[rest], kind="stable")]


def retrieval_order(docs: list[np.ndarray], window: int, corpus: CorpusStatistics) -> Iterator[int]:
    """The order in which the shard's documents fill windows of ``window`` tokens."""
    index, unused = NeighbourIndex(docs, corpus), np.ones(len(docs), bool)
    seed = room = 0
    while True:
        unused[seed] = False
        yield seed
        room = (room - len(docs[seed])) % window
        if not unused.any():
            return
        for near in index.ranked(seed, unused):
            unused[near] = False
            seed = int(near)
            if len(docs[near]) >= room:
                break
            yield seed
            room -= len(docs[near])
        else:
            return


class Packer:
    """Cuts a stream of documents into sequences of ``window`` tokens."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.offset = window, first_sequence, 0
        self.open: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.window - self.offset]
            self.open.append((doc_id, start, len(part), part, len(ids), self.sequence, self.offset))
            start += len(part)
            self.offset += len(part)
            if self.offset == self.window:
                yield from self.open
                self.open, self.offset = [], 0
                self.sequence += 1

    def finish(self) -> Iterator[tuple]:
        """The unfilled sequence, cut into sequences with a power of two tokens each."""
        rest, total = self.open, self.offset
        while total:
            size, at = 1 << (total.bit_length() - 1), 0
            total -= size
            while at < size:
                doc_id, start, length, part, doc_tokens, _, _ = rest.pop(0)
                taken = min(length, size - at)
                yield doc_id, start, taken, part[:taken], doc_tokens, self.sequence, at
                if taken < length:
                    rest.insert(0, (doc_id, start + taken, length - taken, part[taken:], doc_tokens, 0, 0))
                at += taken
            self.sequence += 1


def _table(pieces: Iterator[tuple]) -> pd.DataFrame:
    rows = [(*p[:3], p[3].astype("<u4").tobytes(), *p[4:]) for p in pieces]
    table = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
    return table.astype({"doc_id": "Int64"})


def pack_documents(docs: DataFrame, tokenizer_dir: str, window: int = 1024, shard_docs: int = 1000) -> DataFrame:
    """One row per piece of a document: its place in the document and in a sequence.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers.
    Each document is its tokens and a closing 0; a null or empty text is just that
    0.  ``start`` counts the document's tokens before the piece, ``offset`` those
    of its sequence.  Repeated rows are packed as often as they appear, and a null
    doc_id stays null.  Shards never span partitions, and partitions share no
    sequence, so a lost task is redone alone.  Documents are tokenized once, when
    this is called, into a table in the shared folder.
    """
    work = Workspace(docs.sparkSession, "packing")
    tokens = work.keep(tokenize(docs, tokenizer_dir))
    corpus = CorpusStatistics.of(tokens, TextEncoder(tokenizer_dir).vocabulary)

    @F.pandas_udf("array<int>")
    def topic(ids: pd.Series) -> pd.Series:
        counter = TokenCounter(len(corpus.holders))
        return pd.Series([corpus.topic(*counter.count(read_ids(i))) for i in ids], dtype=object)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, len(batch), shard_docs):
                part = batch.iloc[at : at + shard_docs]
                ids = [read_ids(i) for i in part["ids"]]
                names = part["doc_id"].astype("Int64").tolist()
                names = [None if pd.isna(n) else n for n in names]
                yield _table(p for i in retrieval_order(ids, window, corpus) for p in packer.add(names[i], ids[i]))
        yield _table(packer.finish())

    # Topics are written, since the ranges are sampled before rows are sent.  The id splits topics with very many documents.
    order = ["topic", "doc_id"]
    topics = work.keep(tokens.where("ids is not null").select("doc_id", "ids", topic("ids").alias("topic")))
    work.discard(tokens)
    related = topics.repartitionByRange(*order).sortWithinPartitions(*order)
    return related.select("doc_id", "ids").mapInPandas(pack, PIECES)
