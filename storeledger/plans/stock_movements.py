"""Stock changes between on-hand drops, explained by what was sold and returned.

Dated events are laid between the drops of their barcode in one sorted pass: running
sums at each drop, less those at the drop before, are what happened in the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import instant, strip_ws
from storeledger.plans.orders import current_orders_full
from storeledger.plans.refunds import listed_refunds
from storeledger.plans.stock_archive import drop_quantities


def units_sold(store_orders: DataFrame) -> DataFrame:
    """(barcode, time, sold) of the lines of all current orders that aren't voided."""
    current = current_orders_full(store_orders).where("financial_status is distinct from 'VOIDED'")
    lines = current.select(instant("created_at").alias("time"), F.explode("line_items").alias("line"))
    return lines.select(strip_ws("line.variant.barcode").alias("barcode"), "time", F.col("line.quantity").alias("sold"))


def units_returned(refund_docs: DataFrame) -> DataFrame:
    """(barcode, time, returned) of the lines of all dated refunds; each refund counts once, wherever it is listed."""
    refunds = listed_refunds(refund_docs).select("refund.id", instant("refund.created_at").alias("time"), "refund.lines").where("time is not null")
    lines = refunds.select("id", "time", F.posexplode("lines").alias("pos", "line"))
    lines = lines.select("id", "time", "pos", strip_ws("line.variant.barcode").alias("barcode"), F.col("line.quantity").alias("returned"))
    return lines.dropDuplicates(["id", "pos"]).select("barcode", "time", "returned")


def stock_movement_check(feed: DataFrame, store_orders: DataFrame, refund_docs: DataFrame) -> DataFrame:
    """Per barcode and drop: stock before and after, units sold and returned in between, and what they leave unexplained.

    A barcode has a row for each drop that feeds it, if the drop just before does
    too.  An event at the very time of a drop belongs to the span that ends there.
    """
    sold = units_sold(store_orders).withColumn("returned", F.lit(0))
    returned = units_returned(refund_docs).select("barcode", "time", F.lit(0).alias("sold"), "returned")
    # A barcode on many lines is reduced to one row for each second before it meets its drops.
    events = sold.unionByName(returned).where("barcode != ''").groupBy("barcode", "time")
    events = events.agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
    drops = drop_quantities(feed).withColumnRenamed("file_time", "time").withColumn("is_drop", F.lit(True))
    rows = events.withColumn("is_drop", F.lit(False)).unionByName(drops, allowMissingColumns=True)
    in_order = Window.partitionBy("barcode").orderBy("time", "is_drop")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    sums = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("sold", "returned")}
    at_drops = rows.withColumns(sums).where("is_drop")
    before = {f"{c}_before": F.lag(c).over(in_order) for c in ("time", "quantity", "sold", "returned")}
    spans = at_drops.withColumns(before).where("time_before is not null")
    calendar = feed.select(F.col("file_time").alias("time")).distinct()
    calendar = calendar.withColumn("drop_before", F.lag("time").over(Window.orderBy("time")))
    spans = spans.join(calendar, "time").where("time_before = drop_before")
    return spans.select(
        F.col("time").alias("file_time"),
        "barcode",
        F.col("quantity_before").alias("opening_quantity"),
        F.col("quantity").alias("closing_quantity"),
        (F.col("sold") - F.col("sold_before")).alias("units_sold"),
        (F.col("returned") - F.col("returned_before")).alias("units_returned"),
    ).withColumn("unexplained", F.expr("closing_quantity - (opening_quantity - units_sold + units_returned)"))
