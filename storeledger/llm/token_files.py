"""Token ids in files, compressed by grammars that allow reading any part.

Documents are ordered by id and their tokens written in shards.  Each shard is
compressed as Re-Pair does: frequent pairs of neighbouring symbols become one new
symbol, again and again.  A row holds a shard's remaining symbols, its rules and
how many tokens each rule stands for, so a part is found by adding up lengths and
only the rules below it are expanded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.encoding import TextEncoder

SHARDS = """part int, shard int, tokens long, doc_ids array<long>, doc_tokens array<long>,
    terminals int, symbols binary, rules binary, lengths binary"""
#: Pairs are counted in 2**SLOT_BITS hashed slots, up to MOST; the bits below a count settle ties.
SLOT_BITS, TIE_BITS = 20, 12
MOST = (1 << 32 - TIE_BITS) - 1
MIX = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)


def to_bytes(values: np.ndarray) -> bytes:
    """Numbers below 2**32 with as many little-endian bytes as the greatest needs; the first byte says how many."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    digits = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return bytes([width]) + digits[:, :width].tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    """What ``to_bytes`` wrote."""
    stored = np.frombuffer(data, np.uint8, offset=1).reshape(-1, data[0])
    digits = np.zeros((len(stored), 4), np.uint8)
    digits[:, : data[0]] = stored
    return digits.view("<u4").ravel()


@dataclass
class Grammar:
    """A sequence of tokens as symbols; those from ``terminals`` on stand for the two symbols of a rule."""

    terminals: int
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, terminals: int, least_uses: int = 4, least_gain: float = 0.03) -> Grammar:
        """Replaces pairs used ``least_uses`` times or more until a pass saves less than ``least_gain`` of the symbols.

        A pass replaces many pairs at once.  Where two of them overlap, the more
        frequent one is replaced.
        """
        symbols, rules, lengths = ids.astype(np.uint32), [np.empty((0, 2), np.uint32)], np.ones(terminals, np.int64)
        while len(symbols) > 1:
            left, right = symbols[:-1], symbols[1:]
            slots = left * MIX[0] + right * MIX[1] >> np.uint32(32 - SLOT_BITS)
            counts = np.minimum(np.bincount(slots, minlength=1 << SLOT_BITS), MOST).astype(np.uint32)
            # Ties between pairs go by slot, those within a stretch of one symbol by position.
            weights = np.zeros(len(slots) + 2, np.uint32)
            own = weights[1:-1]
            np.bitwise_or((counts << TIE_BITS)[slots], slots << np.uint32(1) & np.uint32((1 << TIE_BITS) - 1), out=own)
            own[::2] += np.uint32(1)
            at = np.flatnonzero((own > weights[:-2]) & (own > weights[2:]) & (own >= least_uses << TIE_BITS))
            codes, found = pd.factorize(left[at].astype(np.uint64) << np.uint64(32) | right[at])
            useful = np.bincount(codes, minlength=len(found)) >= least_uses
            names = len(lengths) + np.cumsum(useful) - 1
            used = useful[codes]
            at, codes = at[used], codes[used]
            if len(at) <= least_gain * len(symbols):
                break
            new = found[useful].view(np.uint32).reshape(-1, 2)[:, ::-1]
            rules.append(new)
            lengths = np.append(lengths, lengths[new].sum(axis=1))
            symbols[at] = names[codes]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols = symbols[kept]
        return Grammar(terminals, symbols, np.concatenate(rules), lengths[terminals:])

    @cached_property
    def ends(self) -> np.ndarray:
        """By symbol, the number of tokens up to its end."""
        return np.cumsum(np.append(np.ones(self.terminals, np.int64), self.lengths)[self.symbols])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The tokens that some symbols stand for."""
        while (joined := symbols >= self.terminals).any():
            at = np.flatnonzero(joined)
            pairs = self.rules[symbols[at] - self.terminals]
            symbols = np.repeat(symbols, joined + 1)
            at += np.arange(len(at))
            symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
        return symbols

    def part(self, start: int, stop: int) -> np.ndarray:
        """The tokens from ``start`` up to ``stop``, without expanding the rest."""
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right")
        before = self.ends[first - 1] if first else 0
        return self.expand(self.symbols[first : last + 1])[start - before : stop - before]

    def tokens(self) -> np.ndarray:
        """All tokens; each rule is expanded once."""
        lengths = np.append(np.ones(self.terminals, np.int64), self.lengths)
        rules = np.arange(self.terminals, len(lengths), dtype=np.uint32)
        expanded = np.append(np.arange(self.terminals, dtype=np.uint32), self.expand(rules))
        starts = np.cumsum(lengths) - lengths
        size = lengths[self.symbols]
        return expanded[np.repeat(starts[self.symbols] - self.ends + size, size) + np.arange(size.sum())]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_dir: str, end_id: int, shard_tokens: int = 1_000_000
) -> None:
    """Writes the tokens of all documents, each closed by ``end_id``, in ascending order of doc_id.

    A null or empty text is just the closing id.  Rows without doc_id come first,
    and repeated rows are written as often as they appear.  A shard holds whole
    documents, so one with more than ``shard_tokens`` tokens has a longer shard.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, shard = TextEncoder(tokenizer_dir), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        ids: list[np.ndarray] = []
        size = 0

        def closed() -> pd.DataFrame:
            g = Grammar.of(np.concatenate(ids), encoder.vocabulary)
            binary = to_bytes(g.symbols), to_bytes(g.rules.ravel()), to_bytes(g.lengths)
            row = part, shard, size, names, [len(i) for i in ids], g.terminals, *binary
            return pd.DataFrame([row], columns=[c.split()[0] for c in SHARDS.split(",")])

        for batch in batches:
            for name, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                names.append(None if name is pd.NA else name)
                ids.append(np.append(encoder.encode(text), np.uint32(end_id)))
                size += len(ids[-1])
                if size >= shard_tokens:
                    yield closed()
                    names, ids, size, shard = [], [], 0, shard + 1
        if ids:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(shards, SHARDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): each document's tokens in four little-endian bytes each.

    ``start`` counts the tokens of all documents before it.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                rules = from_bytes(row.rules).reshape(-1, 2)
                tokens = Grammar(row.terminals, from_bytes(row.symbols), rules, from_bytes(row.lengths)).tokens()
                data, ends = tokens.astype("<u4").tobytes(), np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                ids = [data[4 * a : 4 * b] for a, b in zip(starts, ends)]
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + starts, "ids": ids})

    files = spark.read.schema(SHARDS).parquet(path)
    # One row for each written file, then one for each shard of a file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "shard", F.coalesce(F.sum("tokens").over(within), F.lit(0)).alias("shard_start"))
    starts = starts.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start"))
    return files.join(starts, ["part", "shard"]).mapInPandas(decode, "doc_id long, start long, ids binary")
