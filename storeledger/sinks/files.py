"""Writers for exports, dumps, reports, keyed tables and change sets.

All writes go through Spark's file commit protocol, so a lost executor only
retries its task and a failed job leaves no partial output in the target.
Exports keep each order's lines together and in order by hash-partitioning
on the order and sorting within partitions; nothing is coalesced into a
single task.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, MapType, StructType

from storeledger.sources.tables import read_parquet_if_present


def as_text(df: DataFrame, layout) -> DataFrame:
    """Layout columns in order, renamed to their labels; nested values as JSON."""
    cols = []
    for name, label in layout:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        cols.append(c.cast("string").alias(label))
    return df.select(*cols)


def lines_in_order(df: DataFrame, order_key: str = "order_id", line_key: str | None = "line_pos") -> DataFrame:
    """Each order's rows together and in line order; rows without a line number, such as headers, come last."""
    lines = [F.col(line_key).asc_nulls_last()] if line_key and line_key in df.columns else []
    return df.repartition(order_key).sortWithinPartitions(order_key, *lines)


def write_export_csv(
    df: DataFrame,
    layout,
    path: str,
    run_ts: str | None = None,
    header: bool = True,
    order_key: str | None = "order_id",
    line_key: str | None = "line_pos",
    skip_empty: bool = False,
) -> bool:
    """Write an export with a fixed column layout as UTF-8, LF-terminated CSV.

    Writes ``path/current`` (replaced each run) and, when ``run_ts`` is given,
    an archived copy under ``path/archive/run_ts=<run_ts>``.  Null cells are
    blank.  With ``skip_empty`` nothing is written when there are no rows.
    Returns whether anything was written.
    """
    if skip_empty and df.isEmpty():
        return False
    staged = df
    if order_key and order_key in df.columns:
        staged = lines_in_order(df, order_key, line_key)
    text = as_text(staged, layout)
    opts = {"header": str(header).lower(), "emptyValue": "", "nullValue": "", "lineSep": "\n", "encoding": "UTF-8"}
    text.write.mode("overwrite").options(**opts).csv(os.path.join(path, "current"))
    if run_ts is not None:
        text.write.mode("overwrite").options(**opts).csv(
            os.path.join(path, "archive", f"run_ts={run_ts}")
        )
    return True


def run_stamp(now: dt.datetime | None = None) -> str:
    """A run stamp ``yyyyMMdd-HHmmss`` for archive folders (pass the run time in)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%d-%H%M%S")


def write_raw_dump(df: DataFrame, path: str) -> None:
    """The same order rows, in order, as flat CSV (nested values as JSON text) and as nested JSON."""
    df = lines_in_order(df)
    layout = [(c, c) for c in df.columns]
    as_text(df, layout).write.mode("overwrite").option("header", "true").csv(
        os.path.join(path, "csv")
    )
    df.write.mode("overwrite").json(os.path.join(path, "json"))


def write_sheet(
    df: DataFrame, labels, path: str, per: str | None = None, date_format: str | None = None
) -> None:
    """One report sheet as CSV with header labels; ``per`` splits it into folders.

    Rows are balanced before they are written: a folder with few rows mostly gets
    one file, and one with very many is shared out between several tasks.
    ``date_format`` renders date columns (for example ``MM/dd/yyyy``).
    """
    staged = df
    if date_format is not None:
        for field in df.schema.fields:
            if isinstance(field.dataType, DateType):
                staged = staged.withColumn(field.name, F.date_format(field.name, date_format))
    writer_opts = {"header": "true", "nullValue": "", "emptyValue": ""}
    if per is not None:
        staged = staged.withColumn("_part", F.col(per))
        layout = list(labels) + [("_part", "_part")]
        text = as_text(staged, layout).withColumnRenamed("_part", per)
        text = text.hint("rebalance", F.col(per))
        text.write.mode("overwrite").partitionBy(per).options(**writer_opts).csv(path)
    else:
        as_text(staged, labels).write.mode("overwrite").options(**writer_opts).csv(path)


def write_keyed_table(df: DataFrame, path: str, key: str, mode: str = "overwrite") -> None:
    """A Parquet table hash-partitioned and sorted by ``key``."""
    df.repartition(key).sortWithinPartitions(key).write.mode(mode).parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Rejected rows with their reason, for people to fix at the source."""
    df.write.mode("overwrite").parquet(path)


def conform_layout(df: DataFrame, layout, filler: str = "0.00") -> DataFrame:
    """Text columns in layout order; absent columns hold ``filler``, nulls are blank.

    Used when an export must keep its full column set even for sources that
    lack some columns (or when there are no rows at all).
    """
    cols = []
    for name, label in layout:
        if name in df.columns:
            cols.append(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(label))
        else:
            cols.append(F.lit(filler).alias(label))
    return df.select(*cols)


def append_new_rows(new: DataFrame, path: str, key_cols, spark=None) -> DataFrame:
    """Append rows of ``new`` whose key is not yet in the table at ``path``.

    Returns the whole table after the append.  The table is written with ``mode=append`` so
    earlier files stay untouched; a rerun appends nothing.
    """
    session = spark or new.sparkSession
    existing = read_parquet_if_present(session, path)
    fresh = new if existing is None else new.join(existing.select(*key_cols), list(key_cols), "left_anti")
    fresh = fresh.dropDuplicates(list(key_cols))
    fresh.write.mode("append").parquet(path)
    return session.read.parquet(path)
