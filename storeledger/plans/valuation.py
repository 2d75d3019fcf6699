"""Stock on hand valued at the unit costs of the cost sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import MONEY
from storeledger.plans.catalog import first_variant_per_barcode
from storeledger.plans.costing import match_costs, valid_cost_rows
from storeledger.plans.stock_archive import drop_quantities
from storeledger.sources.stock_feed import latest_snapshot


def unit_costs(cost_sheet: DataFrame, catalog: DataFrame) -> DataFrame:
    """(variant_id, unit_cost): the cost of the last sheet row that matches each variant, finished ones included."""
    last = F.max_by("cost", F.struct("sheet", "row_no")).alias("cost"), F.max(F.struct("sheet", "row_no")).alias("row")
    rows = valid_cost_rows(cost_sheet).groupBy("key", "dim").agg(*last)
    return match_costs(rows, catalog).groupBy("variant_id").agg(F.max_by("cost", "row").alias("unit_cost"))


def stock_valuation(feed: DataFrame, catalog: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """One row per barcode of the newest drop with its quantity, first variant, unit cost and value.

    ``status`` says what is missing: ``unknown_barcode``, ``no_cost``, or nothing
    (``valued``).  Negative quantities have negative values.
    """
    stock = drop_quantities(latest_snapshot(feed)).drop("file_time")
    variants = first_variant_per_barcode(catalog, ["variant_id"])
    valued = stock.join(variants, "barcode", "left").join(unit_costs(cost_sheet, catalog), "variant_id", "left")
    status = F.when(F.col("variant_id").isNull(), "unknown_barcode").when(F.col("unit_cost").isNull(), "no_cost")
    return valued.select(
        "barcode",
        "quantity",
        "variant_id",
        F.col("unit_cost").cast(MONEY).alias("unit_cost"),
        (F.col("quantity") * F.col("unit_cost")).cast(MONEY).alias("value"),
        status.otherwise("valued").alias("status"),
    )
