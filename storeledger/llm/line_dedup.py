"""Removal of lines that many documents share, by levelled runs of line hashes.

Each batch of documents adds one sorted run: a row per line key with the number
of documents holding it and the largest doc_id among them.  When a level holds
``fan_in`` runs, they are merged into one run of the next level, so each key is
rewritten only a logarithmic number of times.  To clean a batch, its lines are
merge-joined against the runs.

A line's key is the line without white space at both ends, with A to Z lower-cased;
two 64-bit hashes stand for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.workspace import Workspace

KEY = ["key_1", "key_2"]
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, pos, key_1, key_2) for every line whose key has ``min_chars`` code points."""
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    # Read as Latin-1, each byte is a character, and lower() leaves different
    # byte sequences of UTF-8 different while it folds A to Z.
    folded = F.lower(F.decode(F.col("stripped").cast("binary"), "ISO-8859-1"))
    return (
        docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "pos", stripped.alias("stripped"))
        .where(F.length("stripped") >= min_chars)
        .select("doc_id", "pos", folded.alias("folded"))
        .select("doc_id", "pos", F.xxhash64("folded").alias("key_1"), F.xxhash64(F.lit(1), "folded").alias("key_2"))
    )


class LineRuns:
    """Sorted runs of line keys in the shared folder, grouped by level."""

    def __init__(self, spark: SparkSession, min_chars: int = 40, fan_in: int = 3):
        self.work = Workspace(spark, "line-runs")
        self.min_chars = min_chars
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def _write(self, keys: DataFrame) -> DataFrame:
        return self.work.keep(keys.sortWithinPartitions(*KEY))

    @staticmethod
    def merged(runs: list[DataFrame]) -> DataFrame:
        """One row per key over several runs."""
        rows = reduce(DataFrame.union, runs)
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))

    def add(self, docs: DataFrame) -> None:
        """Adds a run for new documents; their ids must not have been added before."""
        each = long_lines(docs, self.min_chars).where("doc_id is not null").select("doc_id", *KEY).distinct()
        run = self._write(each.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id")))
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_in:
                return
            full, self.levels[level] = self.levels[level], []
            run = self._write(self.merged(full))
            self.work.discard(*full)
            level += 1

    def shared(self, min_docs: int) -> DataFrame:
        """Keys that at least ``min_docs`` of the added documents hold."""
        every = self.merged([run for level in self.levels for run in level])
        # Written first, so that a join with it can split the rows of a very common line.
        return self.work.keep(every.where(F.col("n_docs") >= min_docs))


def drop_shared_lines(docs: DataFrame, runs: LineRuns, min_docs: int = 5) -> DataFrame:
    """``docs`` with shared lines left only in the last document that holds them.

    Adds ``n_lines`` (before dropping) and ``n_dropped``.  The other lines stay
    in order, joined by line feeds; a null or empty text is one empty line.
    Documents without doc_id keep all their lines, and rows that share a doc_id
    count as one document.  Other columns are passed on.
    """
    surplus = (
        long_lines(docs, runs.min_chars)
        .join(runs.shared(min_docs), KEY)
        .where("doc_id < last_id")
        .groupBy("doc_id")
        .agg(F.collect_set("pos").alias("_surplus"))
    )
    lines = _lines(F.col("text"))
    own = F.filter("_surplus", lambda i: i < F.size(lines))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), own)
    text = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    return (
        docs.drop("n_lines", "n_dropped")
        .join(surplus, "doc_id", "left")
        .withColumn("_lines", lines)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", F.when(F.col("_surplus").isNull(), 0).otherwise(F.size(own)).cast("long"))
        .withColumn("text", F.when(F.col("_surplus").isNull(), F.coalesce("text", F.lit(""))).otherwise(text))
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
    )


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Loads ``docs`` as batches of rising doc_id, then drops the lines they share."""
    runs = LineRuns(docs.sparkSession, min_chars)
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    bounds = [None, *sorted({int(c) for c in cuts}), None]
    for low, high in zip(bounds, bounds[1:], strict=False):
        batch = docs if low is None else docs.where(F.col("doc_id") >= low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") < high))
    return drop_shared_lines(docs, runs, min_docs)
