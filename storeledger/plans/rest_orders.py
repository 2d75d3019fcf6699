"""REST-shaped orders: normalisation, picking list, raw dump, accounting export.

The REST landing carries bare numeric ids, lower-case nullable statuses and
tags joined into one text; lines reference variants by bare number.  Line
barcodes come from the catalog: the first variant in catalog order whose id
ends with ``/`` plus the line's variant id (an equi join on the id's last
segment).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import (
    after_last_slash,
    instant,
    strip_ws,
    sum_money_array,
    written_date,
)
from storeledger.functions.params import as_of_col, lookback_start
from storeledger.operators.ordering import latest_version, latest_version_where, left_join_nullable_key
from storeledger.plans.catalog import CATALOG_ORDER

ORDER_GID_PREFIX = "gid://store/Order/"
PICKING_TAG = "Picking"
DOWNLOADED_TAG = "Downloaded"
ACCOUNTING_TAG = "Accounting"
UNAVAILABLE = "Unavailable"


def current_rest_orders(rest_orders: DataFrame, as_of=None) -> DataFrame:
    """Latest landed version of each REST order at or before ``as_of``."""
    cutoff = None if as_of is None else as_of_col(as_of)
    return latest_version(rest_orders, "id", "landed_at", cutoff)


# Header columns the REST filters look at.
REST_FILTER_COLUMNS = [
    "order_number",
    "name",
    "tags_text",
    "created_at",
    "cancelled_at",
    "financial_status",
    "fulfillment_status",
]


def current_rest_orders_where(rest_orders: DataFrame, as_of, keep) -> DataFrame:
    """Current versions of the REST orders ``keep`` selects (decided on header columns)."""
    cutoff = None if as_of is None else as_of_col(as_of)
    return latest_version_where(rest_orders, "id", "landed_at", REST_FILTER_COLUMNS, keep, cutoff)


def split_tags(tags_text):
    pieces = F.transform(F.split(F.coalesce(tags_text, F.lit("")), ",", -1), lambda p: strip_ws(p))
    return F.filter(pieces, lambda p: p != "")


def normalize_rest_orders(orders: DataFrame) -> DataFrame:
    """REST orders in the common header form."""
    fin = F.upper(F.col("financial_status"))
    ful = F.upper(F.col("fulfillment_status"))
    return orders.select(
        F.concat(F.lit(ORDER_GID_PREFIX), F.col("id")).alias("id"),
        "order_number",
        "name",
        split_tags(F.col("tags_text")).alias("tags"),
        "created_at",
        "cancelled_at",
        F.when(F.coalesce(fin, F.lit("")) == "", F.lit(None).cast("string")).otherwise(fin).alias(
            "financial_status"
        ),
        F.when(F.coalesce(ful, F.lit("")) == "", F.lit("UNFULFILLED")).otherwise(ful).alias(
            "fulfillment_status"
        ),
        "currency",
        "subtotal_price",
        "total_discounts",
        "total_tax",
        "total_shipping_price",
        F.coalesce(F.size("line_items"), F.lit(0)).cast("int").alias("line_count"),
    )


def catalog_barcodes_by_bare_id(catalog: DataFrame) -> DataFrame:
    """Bare variant number -> barcode of the first catalog variant with it."""
    order = F.struct(*[F.col(c) for c in CATALOG_ORDER])
    return (
        catalog.filter(F.col("variant_id").contains("/"))
        .groupBy(after_last_slash("variant_id").alias("_vid"))
        .agg(F.min_by(F.struct("barcode"), order).alias("_v"))
    )


def attach_barcode(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left lookup of a barcode by order_id and line_pos: no variant gives ``Unavailable``, a null barcode ''."""
    found = catalog_barcodes_by_bare_id(catalog)
    j = left_join_nullable_key(lines, found, "variant_id", "_vid", ["order_id", "line_pos"])
    sku = F.when(F.col("_v").isNull(), F.lit(UNAVAILABLE)).otherwise(
        F.coalesce(F.col("_v.barcode"), F.lit(""))
    )
    return j.withColumn("sku", sku).drop("_vid", "_v")


def created_within(orders: DataFrame, as_of, days: int | None) -> DataFrame:
    """Orders created in the last ``days``; all of them without a number."""
    if days is None:
        return orders
    return orders.filter(instant("created_at") > lookback_start(as_of_col(as_of), days))


def rest_eligible(orders: DataFrame, profile: str) -> DataFrame:
    """Not cancelled, paid (or no status) and, by profile, unfulfilled or fulfilled.

    ``picking`` wants unfulfilled orders, ``accounting`` fulfilled ones; a
    null or empty status passes either way.
    """
    want = "unfulfilled" if profile == "picking" else "fulfilled"
    fin = F.lower(F.coalesce(F.col("financial_status"), F.lit("")))
    ful = F.lower(F.coalesce(F.col("fulfillment_status"), F.lit("")))
    return orders.filter(
        F.col("cancelled_at").isNull()
        & fin.isin("", "paid")
        & ful.isin("", want)
    )


def not_tagged_text(orders: DataFrame, tag: str) -> DataFrame:
    """Tag test on the joined tag text: a substring match, as the REST filter does."""
    return orders.filter(~F.coalesce(F.col("tags_text"), F.lit("")).contains(tag))


def picking_orders(orders: DataFrame, as_of, days: int = 2) -> DataFrame:
    """Orders the picking list takes (works on header columns)."""
    return not_tagged_text(rest_eligible(created_within(orders, as_of, days), "picking"), PICKING_TAG)


def paid_dump_orders(orders: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Orders the raw dump takes (works on header columns)."""
    picked = created_within(orders, as_of, days).filter(F.col("financial_status") == "paid")
    return not_tagged_text(picked, DOWNLOADED_TAG)


def accounting_orders(orders: DataFrame, as_of, days: int = 3) -> DataFrame:
    """Orders the REST accounting export takes (works on header columns)."""
    return not_tagged_text(rest_eligible(created_within(orders, as_of, days), "accounting"), ACCOUNTING_TAG)


def picking_export(orders: DataFrame, catalog: DataFrame, as_of, days: int = 2) -> DataFrame:
    """Picking list rows: order number, barcode, quantity, order date."""
    picked = picking_orders(orders, as_of, days)
    lines = picked.select(
        F.col("id").alias("order_id"),
        "order_number",
        "created_at",
        F.posexplode("line_items").alias("line_pos", "li"),
    ).select(
        "order_id",
        "order_number",
        "created_at",
        "line_pos",
        F.col("li.variant_id").alias("variant_id"),
        F.col("li.quantity").alias("quantity"),
    )
    out = attach_barcode(lines, catalog)
    return out.select(
        F.col("order_number").cast("string").alias("order_number"),
        "sku",
        "quantity",
        written_date("created_at").alias("order_date"),
        F.col("line_pos").cast("int").alias("line_pos"),
        "order_id",
    )


PICKING_COLUMNS = ["order_number", "sku", "quantity", "order_date"]


def paid_order_dump(orders: DataFrame, catalog: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Each paid, not-downloaded order's line rows, then its header row.

    Both kinds of row come from one pass over the picked orders: each order
    becomes an array of row structs (its lines, then its header) that is
    exploded once; only line rows carry a variant id to look up.
    """
    picked = paid_dump_orders(orders, as_of, days)
    none = F.lit(None).cast("string")

    def line_row(li, i):
        return F.struct(
            none.alias("name"),
            F.lit("line").alias("row_kind"),
            none.alias("financial_status"),
            none.alias("fulfillment_status"),
            none.alias("created_at"),
            none.alias("tags_text"),
            i.cast("int").alias("line_pos"),
            li["variant_id"].alias("variant_id"),
            li["sku"].alias("sku"),
            li["quantity"].alias("quantity"),
            li["unit_price"].alias("unit_price"),
        )

    header = F.struct(
        F.col("name").alias("name"),
        F.lit("order").alias("row_kind"),
        F.col("financial_status").alias("financial_status"),
        F.col("fulfillment_status").alias("fulfillment_status"),
        F.col("created_at").alias("created_at"),
        F.col("tags_text").alias("tags_text"),
        F.lit(None).cast("int").alias("line_pos"),
        none.alias("variant_id"),
        none.alias("sku"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("decimal(18,2)").alias("unit_price"),
    )
    rows = picked.select(
        F.col("id").alias("order_id"),
        F.inline(F.concat(F.transform("line_items", line_row), F.array(header))),
    )
    found = catalog_barcodes_by_bare_id(catalog)
    return left_join_nullable_key(rows, found, "variant_id", "_vid", ["order_id", "line_pos"]).select(
        "order_id",
        "name",
        "row_kind",
        "financial_status",
        "fulfillment_status",
        "created_at",
        "tags_text",
        "line_pos",
        "variant_id",
        F.col("_v.barcode").alias("barcode"),
        "sku",
        "quantity",
        "unit_price",
    )


def accounting_export_rest(
    orders: DataFrame, catalog: DataFrame, as_of, days: int = 3, totals_on_first_row: bool = True, order_vat: bool = False
) -> DataFrame:
    """REST accounting export with VAT; header amounts on the first line only.

    VAT sums a line's tax lines titled ``vat`` in any case and its rate is the
    last such line's; the header columns show the first line's VAT.  With
    ``totals_on_first_row`` off, every line repeats the header amounts (and
    shows its own VAT).  With ``order_vat``, the VAT amount is that of all the
    order's lines.
    """

    def is_vat(tax):
        return F.lower(tax["title"]) == "vat"

    picked = accounting_orders(orders, as_of, days)
    ship_charged = sum_money_array(F.col("shipping_lines"), lambda s: s["price"])
    ship_tax = sum_money_array(
        F.flatten(F.transform(F.col("shipping_lines"), lambda s: F.coalesce(s["taxes"], F.array())))
    )
    all_taxes = F.flatten(F.transform("line_items", lambda line: F.coalesce(line["tax_lines"], F.array())))
    lines = picked.select(
        F.col("id").alias("order_id"),
        "order_number",
        "created_at",
        "financial_status",
        "fulfillment_status",
        "currency",
        "subtotal_price",
        "total_discounts",
        "total_tax",
        ship_charged.alias("_ship"),
        ship_tax.alias("_ship_tax"),
        sum_money_array(F.filter(all_taxes, is_vat), lambda t: t["price"]).alias("_order_vat"),
        F.posexplode("line_items").alias("line_pos", "li"),
    )
    vat_lines = F.filter(F.coalesce(F.col("li.tax_lines"), F.array()), is_vat)
    lines = lines.select(
        "*",
        F.col("li.variant_id").alias("variant_id"),
        sum_money_array(vat_lines, lambda t: t["price"]).alias("_vat"),
        F.try_element_at(vat_lines, F.lit(-1))["rate"].alias("_vat_rate"),
    )
    lines = attach_barcode(lines, catalog)
    first = (F.col("line_pos") == 0) if totals_on_first_row else F.lit(True)

    def header(c):
        return F.when(first, F.col(c))

    return lines.select(
        "order_id",
        F.col("line_pos").cast("int").alias("line_pos"),
        F.col("order_number").cast("string").alias("order_number"),
        written_date("created_at").alias("order_date"),
        "financial_status",
        "fulfillment_status",
        header("currency").alias("currency"),
        header("subtotal_price").alias("subtotal_price"),
        header("total_discounts").alias("total_discounts"),
        header("total_tax").alias("total_tax"),
        header("_ship").alias("total_shipping_charged"),
        header("_ship_tax").alias("total_shipping_tax"),
        header("_order_vat" if order_vat else "_vat").alias("total_vat_amount"),
        F.when(first, F.coalesce(F.col("_vat_rate"), F.lit(0)).cast("decimal(9,6)")).alias("vat_rate"),
        "sku",
        F.col("li.quantity").alias("quantity"),
        F.col("li.unit_price").alias("line_item_price"),
        sum_money_array(F.col("li.tax_lines"), lambda t: t["price"]).alias("line_item_tax"),
        sum_money_array(F.col("li.discounts")).alias("discount_allocations"),
        sum_money_array(F.col("li.duties")).alias("duties"),
    )

