"""Tables with one row per key that take small changes without a full rewrite.

Keys that differ only in their last characters share a block.  A merge reads and
writes the blocks of the changed keys alone, into a new folder, and then lists where
the newest copy of every block lies.  That list is what makes a merge count: readers
go by the newest finished one, so a merge that stopped half-way changes nothing, and
one that is repeated is recognised by its name.  One merge runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.ordering import last_per_key

BLOCKS = "block string, folder string"


class KeyedTable:
    """The table at ``path``: per ``key``, the row that is greatest in ``version_cols``.

    Rows equal in these are copies.  Up to ``10 ** digits`` consecutive numbers at
    the end of a key share a block.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, version_cols: Sequence[str] = (), digits: int = 5):
        self.spark, self.path, self.key, self.digits = spark, path, key, digits
        self.version_cols = list(version_cols) or [key]

    def block(self) -> Column:
        """The block of a row, as text that is safe in a path."""
        start = F.substring(self.key, F.lit(1), F.greatest(F.length(self.key) - self.digits, F.lit(0)))
        return F.concat(F.lit("b"), F.coalesce(F.regexp_replace(start, "[^0-9A-Za-z]+", "-"), F.lit("")))

    def merges(self) -> dict[int, str]:
        """The names of all finished merges by their number."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_merges/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        names = [file.getPath().getParent().getName() for file in found]
        return {int(name.split(".")[0]): name for name in names}

    def blocks(self) -> dict[str, str]:
        """By block, the folder of its newest copy."""
        merges = self.merges()
        if not merges:
            return {}
        newest = self.spark.read.schema(BLOCKS).parquet(f"{self.path}/_merges/{merges[max(merges)]}")
        return {row.block: row.folder for row in newest.collect()}

    def _read(self, blocks: dict[str, str]) -> DataFrame:
        folders = [f"{self.path}/{folder}/block={block}" for block, folder in sorted(blocks.items())]
        return self.spark.read.parquet(*folders)

    def read(self) -> DataFrame:
        """The current rows."""
        blocks = self.blocks()
        if not blocks:
            raise ValueError(f"nothing was merged into {self.path} yet")
        return self._read(blocks)

    def merge(self, rows: DataFrame, name: str) -> None:
        """Takes in new rows, once for each ``name``; older ones than those stored change nothing."""
        merges = self.merges()
        if name in {merge.split(".")[1] for merge in merges.values()}:
            return
        rows = last_per_key(rows, [self.key], self.version_cols).persist()
        changed = [row.block for row in rows.select(self.block().alias("block")).distinct().collect()]
        blocks = self.blocks()
        old = {block: blocks[block] for block in changed if block in blocks}
        merged = last_per_key(rows.unionByName(self._read(old)), [self.key], self.version_cols) if old else rows
        folder = f"data-{uuid.uuid4().hex}"
        merged.withColumn("block", self.block()).repartition("block").write.partitionBy("block").parquet(f"{self.path}/{folder}")
        rows.unpersist()
        listed = self.spark.createDataFrame(list({**blocks, **dict.fromkeys(changed, folder)}.items()), BLOCKS)
        number = max(merges, default=-1) + 1
        listed.coalesce(1).write.parquet(f"{self.path}/_merges/{number}.{name}.{uuid.uuid4().hex}")
