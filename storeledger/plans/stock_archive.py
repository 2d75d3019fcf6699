"""The archive of raw on-hand files, loaded as whole drops.

The ERP writes an on-hand drop as one file or as several that share a time.  Each
line is kept with its drop, its file and its position, so a split drop reads like
one that came in a single file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sinks.files import write_quarantine
from storeledger.sources.stock_feed import parse_feed_lines, rejected_lines


def drop_quantities(feed: DataFrame) -> DataFrame:
    """(file_time, barcode, quantity): what each drop says last about each barcode that isn't empty."""
    accepted = parse_feed_lines(feed).where("accepted and barcode != ''")
    last = F.max_by("quantity", F.struct("file_name", "line_no")).alias("quantity")
    return accepted.groupBy("file_time", "barcode").agg(last)


def archive_summary(feed: DataFrame) -> DataFrame:
    """One row for each drop of the feed lines: its files, lines, barcodes and units, and whether it is the newest."""
    lines = parse_feed_lines(feed).groupBy("file_time", "file_name")
    lines = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if("accepted").alias("accepted_lines"))
    drops = lines.groupBy("file_time").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("accepted_lines").alias("accepted_lines"),
    )
    stock = drop_quantities(feed).groupBy("file_time")
    stock = stock.agg(F.count(F.lit(1)).alias("barcodes"), F.sum("quantity").alias("units"))
    return drops.join(stock, "file_time", "left").select(
        "file_time",
        "files",
        "lines",
        "accepted_lines",
        (F.col("lines") - F.col("accepted_lines")).alias("rejected_lines"),
        F.coalesce("barcodes", F.lit(0)).alias("barcodes"),
        F.coalesce("units", F.lit(0)).alias("units"),
        (F.col("file_time") == feed.select(F.max("file_time")).scalar()).alias("newest"),
    )


def load_stock_archive(feed: DataFrame, out_path: str) -> DataFrame:
    """Writes all lines by drop and the rejected ones apart; returns the summary of what was written.

    ``feed`` holds the lines of raw files (file_name, file_time, line_no, line), as
    ``read_feed_files`` gives them.  An archive without lines is an error.
    """
    lines = os.path.join(out_path, "lines")
    feed.select("file_time", "file_name", "line_no", "line").write.mode("overwrite").parquet(lines)
    loaded = feed.sparkSession.read.schema("file_time timestamp, file_name string, line_no int, line string").parquet(lines)
    if loaded.isEmpty():
        raise ValueError("the stock archive is empty")
    write_quarantine(rejected_lines(loaded), os.path.join(out_path, "rejects"))
    return archive_summary(loaded)
