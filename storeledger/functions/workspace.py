"""Intermediate tables in the folder that all executors share.

Iterative jobs write each step there and read it back: that cuts the lineage
and lets the job survive lost executors.  The folder is the one named by
``spark.checkpoint.dir``; only a local-mode session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="storeledger-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that nothing else uses."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


class Workspace:
    """Tables written by one run; ``discard`` removes those no longer read."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = fresh_folder(spark, name)
        self.written: list[tuple[DataFrame, str]] = []
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` and returns the written table."""
        path = f"{self.folder}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.written.append((table, path))
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Removes tables that this workspace wrote; others are left alone."""
        for table, path in [x for x in self.written if any(x[0] is t for t in tables)]:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self.written.remove((table, path))
