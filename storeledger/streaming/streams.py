"""Incremental jobs on Structured Streaming.

Sources are landing folders: Parquet files of landed rows (orders, ledger
rows, feed lines) or raw on-hand CSV drops.  Every stream runs micro-batches
through ``foreachBatch``.  Batches are named by their stream and number, so one
replayed after a restart counts once, and a stream with a fresh checkpoint can go
on over older output.  State goes into keyed tables (``storeledger.sinks.keyed_table``),
which keep the latest row per key whatever the batch boundaries and arrival order;
everything else goes into batch logs (``storeledger.sinks.changelog``).

Checkpoints live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); only a local-mode session may fall back to a
fresh temporary folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.columns import instant
from storeledger.operators.ordering import first_per_key, last_per_key
from storeledger.plans import inventory, orders
from storeledger.sinks.changelog import batch_folder, read_log, stream_id, write_batch
from storeledger.sinks.keyed_table import KeyedTable
from storeledger.sources.stock_feed import accepted_lines, numbered_lines, rejected_lines
from storeledger.sources.tables import read_parquet_if_present


def landed_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (schema from the files)."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    return stream.parquet(folder)


def raw_feed_stream(
    spark: SparkSession, drop_dir: str, archive_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Headerless on-hand CSV files dropped into ``drop_dir``, as feed lines.

    Each file is read whole and split into numbered lines, so "last line
    wins" keeps the file's own order; consumed files are moved to
    ``archive_dir`` when one is given.
    """
    stream = spark.readStream
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    if archive_dir:
        stream = stream.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    files = stream.text(drop_dir, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        "value",
    )
    return numbered_lines(files)


def run_available_now(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    return q


def merge_stream(stream: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Merges every micro-batch of a stream into a keyed table; the stream itself keeps no state."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"{stream_id(batch.sparkSession, checkpoint)}-{batch_id}")

    run_available_now(stream.writeStream.foreachBatch(merge), checkpoint)


# --------------------------------------------------------------- order state


def order_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Per order id, the greatest landing seen."""
    return KeyedTable(spark, out_dir, "id", ["landed_at"])


def run_order_state(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Merge newer order versions from a landing stream into the keyed order table."""
    merge_stream(stream, order_table(stream.sparkSession, out_dir), checkpoint)


def order_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current order table: one row per id."""
    return order_table(spark, out_dir).read()


# -------------------------------------------------------------- ledger table


def ledger_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Ledger transactions by id; rows sharing an id are identical."""
    return KeyedTable(spark, out_dir, "id")


def run_payout_ledger(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Merge ledger transactions into the keyed ledger table."""
    merge_stream(stream, ledger_table(stream.sparkSession, out_dir), checkpoint)


def payout_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ledger: one row per transaction id."""
    return ledger_table(spark, out_dir).read()


# ---------------------------------------------------------------- stock sync


STOCK_ORDER = ["file_time", "file_name", "line_no"]


def settings_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Per inventory item, the setting of the last line that matched it."""
    return KeyedTable(spark, os.path.join(out_dir, "settings"), "inventory_item_id", STOCK_ORDER)


def run_stock_sync(
    stream: DataFrame,
    catalog: DataFrame,
    control_lists: DataFrame,
    out_dir: str,
    checkpoint: str,
) -> None:
    """Keep stock settings current from a stream of feed lines.

    Per batch: rejects and missing barcodes go to their own logs, and the
    last accepted line per matched item is merged into the settings table.
    """
    items = catalog.filter(F.col("barcode").isNotNull()).select("barcode", "inventory_item_id")
    known = items.select("barcode").distinct()

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = stream_id(batch.sparkSession, checkpoint)
        write_batch(rejected_lines(batch), os.path.join(out_dir, "rejects"), name, batch_id)
        accepted = accepted_lines(batch)
        missing = accepted.join(known, "barcode", "left_anti")
        write_batch(missing, os.path.join(out_dir, "missing"), name, batch_id)
        matched = accepted.join(items, "barcode")
        latest = last_per_key(matched, ["inventory_item_id"], STOCK_ORDER)
        settings = inventory.with_location(latest, control_lists)
        settings_table(batch.sparkSession, out_dir).merge(settings, f"{name}-{batch_id}")

    run_available_now(stream.writeStream.foreachBatch(apply), checkpoint)


def stock_settings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current stock setting of every item that a fed barcode matched."""
    table = settings_table(spark, out_dir).read()
    return table.select("inventory_item_id", "location_id", "barcode", "quantity", "file_name", "file_time")


# ----------------------------------------------------------- invoice export


INVOICE_TAG_ROWS = "order_id string, name string, tag string, tags_after array<string>"


def run_invoice_export(
    stream: DataFrame,
    holidays: DataFrame | None,
    out_dir: str,
    checkpoint: str,
    days: int = 6,
) -> None:
    """Export each order once, at its first qualifying landing.

    An order qualifies on a landing made within ``days`` of its creation
    (the look-back bounds lateness) and not on a holiday (UTC date of the
    landing); within a batch the earliest qualifying landing of an order is
    exported.  The tag change table is the lasting record: orders already in
    it are skipped (reading only creation days the batch can hold), and a
    batch's tags are written only after its export files commit.
    """
    tags_dir = os.path.join(out_dir, "tags")
    export_dir = os.path.join(out_dir, "export")

    def export(batch: DataFrame, batch_id: int) -> None:
        name = stream_id(batch.sparkSession, checkpoint)
        fresh = batch.filter(
            instant("created_at") > F.col("landed_at") - F.make_dt_interval(F.lit(days))
        )
        qualifying = orders.not_yet_tagged(orders.invoiceable(orders.exclude_tag_prefixes(fresh)))
        if holidays is not None:
            session_zone = batch.sparkSession.conf.get("spark.sql.session.timeZone")
            landed_day = F.to_date(F.to_utc_timestamp(F.col("landed_at"), session_zone))
            qualifying = qualifying.withColumn("_day", landed_day).join(
                holidays.select("day").withColumnRenamed("day", "_day"), "_day", "left_anti"
            ).drop("_day")
        picked = first_per_key(qualifying, ["id"], ["landed_at"]).withColumn(
            "created_day", F.substring("created_at", 1, 10)
        )
        first = picked = picked.cache()
        first_day = first.agg(F.min("created_day").alias("d")).first()["d"]
        done = read_parquet_if_present(batch.sparkSession, tags_dir)
        if done is not None and first_day is not None:
            # Tags are partitioned by the order's creation day, and an order can
            # only qualify within the look-back, so older partitions are pruned.
            # This batch's own tags don't count: it may be replayed after a stop.
            own = (F.col("stream") == name) & (F.col("batch_id") == batch_id)
            earlier = done.filter((F.col("created_day") >= F.lit(first_day)) & ~own).select(F.col("order_id").alias("id"))
            picked = picked.join(earlier, "id", "left_anti")
        lines = orders.export_lines(picked, orders.INVOICE)
        write_batch(lines, export_dir, name, batch_id)
        tags = picked.select(
            F.col("id").alias("order_id"),
            "name",
            F.lit(orders.INVOICE_TAG).alias("tag"),
            orders.tags_with(F.col("tags"), orders.INVOICE_TAG).alias("tags_after"),
            "created_day",
        )
        tags.write.mode("overwrite").partitionBy("created_day").parquet(batch_folder(tags_dir, name, batch_id))
        first.unpersist()

    run_available_now(stream.writeStream.foreachBatch(export), checkpoint)


def invoice_tags(spark: SparkSession, out_dir: str) -> DataFrame:
    tags = read_log(spark, os.path.join(out_dir, "tags"), INVOICE_TAG_ROWS)
    return tags.select("order_id", "name", "tag", "tags_after")


def invoice_export_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_log(spark, os.path.join(out_dir, "export")).drop("stream", "batch_id")
