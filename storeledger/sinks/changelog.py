"""Batch logs: each micro-batch of a stream has its own folder.

A batch writes to ``<path>/stream=<id>/batch_id=<n>``.  Writing it again replaces
that folder, so a micro-batch replayed after a stop counts once.  The id is that of
the stream's checkpoint: a stream that starts afresh over older output numbers its
batches from 0 again, but never meets the folders of the one before.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a running stream keeps in its checkpoint."""
    return json.loads(spark.read.text(os.path.join(checkpoint, "metadata")).first()["value"])["id"]


def batch_folder(path: str, stream: str, batch_id: int) -> str:
    return os.path.join(path, f"stream={stream}", f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, stream: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(path, stream, batch_id))


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batches of all streams; adds stream and batch_id."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
