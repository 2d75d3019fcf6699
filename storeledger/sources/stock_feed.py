"""On-hand stock feed: headerless ``barcode,quantity`` lines from the ERP.

Feed files land as lines (``file_name``, ``file_time``, ``line_no``,
``line``).  A drop is all files sharing one ``file_time``.  Parsing rejects
lines row by row with a reason instead of failing the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import strip_ws
from storeledger.functions.params import as_of_col
from storeledger.functions.workspace import Workspace

TOO_FEW_FIELDS = "too_few_fields"
BAD_QUANTITY = "bad_quantity"

# Whole-field integer: optional sign, then digits.
_INTEGER = r"^[+-]?[0-9]+$"


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Adds barcode, quantity, accepted and reason to each feed line.

    The line splits on commas; barcode is the first field trimmed (null for an
    empty line); a line is accepted with two or more fields whose second,
    trimmed, is an integer.  Extra fields are ignored.
    """
    fields = F.when(F.col("line") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("line"), ",", -1)
    )
    staged = feed.withColumn("_f", fields)
    qty_text = strip_ws(F.get(F.col("_f"), 1))
    is_int = qty_text.rlike(_INTEGER)
    quantity = F.when(is_int, qty_text.try_cast("int"))
    enough = F.size("_f") >= 2
    accepted = enough & F.coalesce(quantity.isNotNull(), F.lit(False))
    reason = F.when(~enough, F.lit(TOO_FEW_FIELDS)).when(~accepted, F.lit(BAD_QUANTITY))
    return (
        staged.withColumn("barcode", strip_ws(F.get(F.col("_f"), 0)))
        .withColumn("quantity", F.when(accepted, quantity))
        .withColumn("accepted", accepted)
        .withColumn("reason", reason)
        .drop("_f")
    )


def parse_stock_feed(feed: DataFrame) -> DataFrame:
    """One row per feed line: file_name, line_no, barcode, quantity, accepted, reason."""
    return parse_feed_lines(feed).select(
        "file_name", "line_no", "barcode", "quantity", "accepted", "reason"
    )


def accepted_lines(feed: DataFrame) -> DataFrame:
    """Accepted lines with file_name, file_time, line_no, barcode, quantity."""
    return (
        parse_feed_lines(feed)
        .filter("accepted")
        .select("file_name", "file_time", "line_no", "barcode", "quantity")
    )


def rejected_lines(feed: DataFrame) -> DataFrame:
    """The quarantine: lines that were not accepted, with their reason."""
    return parse_feed_lines(feed).filter(~F.col("accepted")).select(
        "file_name", "file_time", "line_no", "line", "barcode", "reason"
    )


def feed_barcodes(feed: DataFrame) -> DataFrame:
    """First comma field, trimmed, of every non-empty line; quantity ignored."""
    return (
        feed.filter(F.col("line") != "")
        .select(strip_ws(F.get(F.split(F.col("line"), ",", -1), 0)).alias("barcode"))
        .distinct()
    )


def newest_drop_time(feed: DataFrame):
    """The greatest ``file_time``; raises when the feed holds no file."""
    row = feed.agg(F.max("file_time").alias("t"), F.unix_micros(F.max("file_time")).alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("no stock feed file to read")
    return int(row["m"])


def drop_lines(feed: DataFrame, drop) -> DataFrame:
    """Lines of the files of one drop (a file time: epoch microseconds, text or datetime)."""
    return feed.filter(F.col("file_time") == as_of_col(drop))


def latest_snapshot(feed: DataFrame) -> DataFrame:
    """Lines of the newest drop; an empty feed is an error."""
    return drop_lines(feed, newest_drop_time(feed)).select(
        "file_name", "file_time", "line_no", "line"
    )


def list_feed_files(spark: SparkSession, folder: str, glob: str = "*.csv", apart: int = 600) -> DataFrame:
    """(path, location, file_time): the raw on-hand files in a folder, without reading them.

    The parts of a split drop are written one after another.  A file modified at
    most ``apart`` seconds after the one before it belongs to the same drop, and
    all files of a drop get the modification time of its first one.  ``path`` is
    written as in the files' metadata, ``location`` as readers take it.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    files = files.select("_metadata.file_path", "path", "modificationTime").toDF("path", "location", "modified")
    in_order = Window.orderBy("modified", "path")
    seconds = F.unix_millis("modified") / 1000
    new = F.coalesce(seconds - F.lag(seconds).over(in_order) > apart, F.lit(True))
    files = files.withColumn("first", F.when(new, F.col("modified")))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return files.select("path", "location", F.last("first", ignorenulls=True).over(so_far).alias("file_time"))


def read_feed_files(spark: SparkSession, folder: str, glob: str = "*.csv", apart: int = 600) -> DataFrame:
    """The lines of all raw on-hand files in a folder, with the drops of ``list_feed_files``."""
    files = list_feed_files(spark, folder, glob, apart)
    lines = number_lines(spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(folder))
    return lines.join(files, "path").select("file_name", "file_time", "line_no", "line")


def number_lines(files: DataFrame) -> DataFrame:
    """Lines of text files with their position: path, file_name, line_no and line, then the columns of their folders.

    ``files`` is a text table that Spark may read in any number of splits.  A line
    first gets its position in its split, and the lines of earlier splits of the
    file are added.  The lines are written to the shared folder in between: a
    second read of the files could be cut into other splits.
    """
    folders = [c for c in files.columns if c != "value"]
    split = {"path": "_metadata.file_path", "file_name": "_metadata.file_name", "split": "_metadata.file_block_start"}
    line = F.regexp_replace("value", "\r$", "").alias("line")
    read = files.select(*[F.col(c).alias(n) for n, c in split.items()], F.monotonically_increasing_id().alias("row"), line, *folders)
    lines = Workspace(files.sparkSession, "feed-lines").keep(read)
    splits = lines.groupBy("path", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "split", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = lines.join(splits, ["path", "split"])
    line_no = (F.col("before") + F.col("row") - F.col("first") + 1).cast("int").alias("line_no")
    return numbered.select("path", "file_name", line_no, "line", *folders)


def numbered_lines(files: DataFrame) -> DataFrame:
    """Whole-file text rows (file_name, file_time, value) to numbered lines."""
    body = F.regexp_replace("value", "\r?\n\\z", "")
    lines = files.select("file_name", "file_time", F.posexplode(F.split(body, "\r?\n", -1)).alias("pos", "line"))
    return lines.select("file_name", "file_time", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def latest_feed_files(spark: SparkSession, folder: str, glob: str = "*.csv", apart: int = 600) -> DataFrame:
    """Lines of the newest drop in a folder of raw files; only its own files are read.

    Fails when the folder holds no feed file.
    """
    drops = list_feed_files(spark, folder, glob, apart).groupBy(F.unix_micros("file_time").alias("drop"))
    newest = drops.agg(F.collect_list("location").alias("files")).orderBy(F.desc("drop")).first()
    if newest is None:
        raise ValueError("no stock feed file to read")
    lines = number_lines(spark.read.option("lineSep", "\n").text(newest["files"]))
    return lines.select("file_name", as_of_col(newest["drop"]).alias("file_time"), "line_no", "line")
