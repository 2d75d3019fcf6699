"""Storefront orders: current state, line facts, invoice exports and checks.

Orders land as nested rows (lines, shipping lines and transactions are
arrays of structs) and may land several times: identical copies from
overlapping pages, and newer versions fetched days later.  Every job first
reduces the landing to one current row per order, then works on the nested
arrays with higher-order functions before exploding, so per-order totals are
computed once per order inside the JVM and no shuffle is needed beyond the
one that picks the current version.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import (
    MONEY,
    instant,
    money,
    strip_hash,
    strip_ws,
    sum_money_array,
    written_date,
    zero_money,
)
from storeledger.functions.params import as_of_col, lookback_start
from storeledger.operators.ordering import latest_version, latest_version_where

# Columns of an order header as landed, in landing order.
ORDER_HEADER_COLUMNS = [
    "id",
    "name",
    "tags",
    "created_at",
    "financial_status",
    "fulfillment_status",
    "currency",
    "subtotal_price",
    "total_discounts",
    "total_tax",
    "total_shipping_price",
    "landed_at",
]
NESTED_COLUMNS = ["shipping_lines", "line_items", "transactions"]

INVOICE_TAG = "Invoicing"
EXCLUDED_TAG_PREFIXES = ("reship",)
UNAVAILABLE = "Unavailable"


# --------------------------------------------------------------------------
# Current state
# --------------------------------------------------------------------------


def current_orders_full(store_orders: DataFrame, as_of=None) -> DataFrame:
    """Latest landed version of each order id at or before ``as_of``.

    Keeps every source column, nested lists unchanged and in order.
    """
    cutoff = None if as_of is None else as_of_col(as_of)
    return latest_version(store_orders, "id", "landed_at", cutoff)


# Header columns the order filters look at; the rest of a row (nested lists)
# is only needed for the orders a filter keeps.
FILTER_COLUMNS = ["name", "tags", "created_at", "financial_status", "fulfillment_status"]


def current_orders_where(store_orders: DataFrame, as_of, keep, by_row: bool = True) -> DataFrame:
    """Current versions of the orders that ``keep`` selects, all columns.

    ``keep`` sees only the narrow filter columns; full rows (with their nested
    lists) are fetched for the kept orders alone.  ``by_row`` says that it only
    filters rows, so it may also run on every landed version.
    """
    cutoff = None if as_of is None else as_of_col(as_of)
    return latest_version_where(store_orders, "id", "landed_at", FILTER_COLUMNS, keep, cutoff, by_row)


def current_orders(store_orders: DataFrame, as_of=None) -> DataFrame:
    """Header columns of the current version of each order."""
    return current_orders_full(store_orders, as_of).select(*ORDER_HEADER_COLUMNS)


# --------------------------------------------------------------------------
# Line-level amounts
# --------------------------------------------------------------------------


def _line_tax(line: Column) -> Column:
    return sum_money_array(line["tax_lines"], lambda t: t["price"])


def _line_discount(line: Column) -> Column:
    return sum_money_array(line["discounts"])


def _line_duties(line: Column) -> Column:
    return sum_money_array(line["duties"])


def _is_active(line: Column) -> Column:
    return F.coalesce(line["current_quantity"], F.lit(0)) > 0


def order_line_facts(orders: DataFrame) -> DataFrame:
    """One row per line item of each (current) order, removed lines included."""
    return orders.select(
        F.col("id").alias("order_id"),
        "name",
        F.posexplode("line_items").alias("line_pos", "line"),
    ).select(
        "order_id",
        "name",
        F.col("line_pos").cast("int").alias("line_pos"),
        F.col("line.variant_id").alias("variant_id"),
        F.col("line.variant.barcode").alias("barcode"),
        F.col("line.sku").alias("sku"),
        F.col("line.quantity").alias("quantity"),
        F.col("line.current_quantity").alias("current_quantity"),
        F.col("line.unit_price").alias("unit_price"),
        _line_tax(F.col("line")).alias("line_tax"),
        _line_discount(F.col("line")).alias("line_discount"),
        _line_duties(F.col("line")).alias("line_duties"),
        _is_active(F.col("line")).alias("active"),
    )


# --------------------------------------------------------------------------
# Order filters
# --------------------------------------------------------------------------


def created_within(orders: DataFrame, as_of, days: int) -> DataFrame:
    """Orders created strictly after ``as_of - days``."""
    return orders.filter(instant("created_at") > lookback_start(as_of_col(as_of), days))


def since_local_midnight(orders: DataFrame, as_of, days: int, offset_hours: int = -7) -> DataFrame:
    """Orders created at or after local midnight ``days`` before ``as_of``.

    Local time is a fixed UTC offset (the store's own, by default UTC-7).  The
    cut-off is computed on epoch microseconds, so it does not depend on the
    session time zone.
    """
    day = 86_400_000_000
    offset = offset_hours * 3_600_000_000
    local = F.unix_micros(as_of_col(as_of)) + F.lit(offset) - F.lit(days * day)
    start = F.floor(local / F.lit(day)) * F.lit(day) - F.lit(offset)
    return orders.filter(instant("created_at") > F.timestamp_micros(start.cast("bigint")))


def has_tag_prefix(tags: Column, prefixes) -> Column:
    """Any tag starting with one of ``prefixes`` (case-sensitive)."""

    def starts(prefix):
        return lambda t: t.startswith(prefix)

    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.exists(F.coalesce(tags, F.array().cast("array<string>")), starts(p))
    return cond


def exclude_tag_prefixes(orders: DataFrame, prefixes=EXCLUDED_TAG_PREFIXES) -> DataFrame:
    return orders.filter(~has_tag_prefix(F.col("tags"), prefixes))


def has_tag(tags: Column, tag: str) -> Column:
    return F.coalesce(F.array_contains(tags, tag), F.lit(False))


def not_yet_tagged(orders: DataFrame, tag: str = INVOICE_TAG) -> DataFrame:
    """Orders whose tag list does not hold ``tag`` exactly."""
    return orders.filter(~has_tag(F.col("tags"), tag))


def invoiceable(orders: DataFrame) -> DataFrame:
    """Paid and unfulfilled (an on-hold order is never unfulfilled)."""
    return orders.filter(
        (F.col("financial_status") == "PAID") & (F.col("fulfillment_status") == "UNFULFILLED")
    )


def skip_holidays(orders: DataFrame, holidays: DataFrame, run_date) -> DataFrame:
    """Nothing is exported when ``run_date`` is a holiday.

    The holiday test is an uncorrelated scalar subquery (the number of
    holiday rows on the run date), evaluated once; orders are only filtered.
    """
    run_day = F.lit(str(run_date)).cast("date")
    hits = holidays.filter(F.col("day") == run_day).select(F.count(F.lit(1))).scalar()
    return orders.filter(hits == 0)


def invoice_eligible(
    orders: DataFrame,
    holidays: DataFrame,
    as_of,
    run_date,
    days: int = 6,
) -> DataFrame:
    """Orders the flagship invoicing export picks (tags are not yet applied)."""
    picked = created_within(orders, as_of, days)
    picked = exclude_tag_prefixes(picked)
    picked = not_yet_tagged(invoiceable(picked))
    return skip_holidays(picked, holidays, run_date)


# --------------------------------------------------------------------------
# Invoice and accounting exports
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class ExportProfile:
    """How an export picks orders and fills its columns.

    ``days`` None means no look-back.  ``active_lines`` exports only lines
    with a current quantity above 0 and uses current quantities; otherwise all
    lines with their original quantities.  ``recompute_totals`` derives the
    header amounts from active lines; otherwise header amounts are copied.
    ``tax_includes_shipping`` adds shipping tax to Total Tax.  ``zero_filler``
    makes later lines of an order hold ``0.00`` in header columns (otherwise
    blank).  ``accounting_layout`` selects the 18-column accounting file and
    its midnight cut-off.
    """

    days: int | None = 6
    skip_holidays: bool = True
    exclude_prefixes: tuple[str, ...] = EXCLUDED_TAG_PREFIXES
    require_paid_unfulfilled: bool = True
    skip_tagged: bool = True
    active_lines: bool = True
    recompute_totals: bool = True
    tax_includes_shipping: bool = True
    include_fee: bool = True
    zero_filler: bool = True
    accounting_layout: bool = False


INVOICE = ExportProfile()
INVOICE_LINE_TAX = ExportProfile(
    days=1,
    skip_holidays=False,
    require_paid_unfulfilled=False,
    skip_tagged=False,
    tax_includes_shipping=False,
)
INVOICE_HEADER_TOTALS = ExportProfile(
    skip_holidays=False,
    exclude_prefixes=(),
    active_lines=False,
    recompute_totals=False,
    include_fee=False,
)
INVOICE_BACKFILL = replace(
    INVOICE_HEADER_TOTALS, days=14, require_paid_unfulfilled=False, skip_tagged=False
)
INVOICE_NAMED = ExportProfile(
    days=None,
    skip_holidays=False,
    exclude_prefixes=(),
    require_paid_unfulfilled=False,
    skip_tagged=False,
)
ACCOUNTING = ExportProfile(
    days=1,
    skip_holidays=False,
    exclude_prefixes=(),
    require_paid_unfulfilled=False,
    skip_tagged=False,
    active_lines=False,
    recompute_totals=False,
    include_fee=False,
    zero_filler=False,
    accounting_layout=True,
)

# Export layouts: output column -> file header label, in file order.
INVOICE_LAYOUT = [
    ("order_number", "Order Number"),
    ("order_date", "Order Date"),
    ("financial_status", "Financial Status"),
    ("fulfillment_status", "Fulfillment Status"),
    ("currency", "Currency"),
    ("subtotal_price", "Subtotal Price"),
    ("total_merchandise_discounts", "Total Merchandise Discounts"),
    ("total_tax", "Total Tax"),
    ("total_shipping_charged", "Total Shipping Charged"),
    ("total_shipping_discounts", "Total Shipping Discounts"),
    ("total_shipping_tax", "Total Shipping Tax"),
    ("total_vat_amount", "Total VAT Amount"),
    ("vat_rate", "VAT Rate"),
    ("sku", "SKU"),
    ("quantity", "Quantity"),
    ("line_item_price", "Line Item Price"),
    ("line_item_tax", "Line Item Tax"),
    ("discount_allocations", "Discount Allocations"),
    ("duties", "Duties"),
    ("transaction_fee", "Transaction Fee"),
]
INVOICE_LAYOUT_NO_FEE = INVOICE_LAYOUT[:-1]
ACCOUNTING_LAYOUT = [
    ("order_number", "Order Number"),
    ("order_date", "Order Date"),
    ("financial_status", "Financial Status"),
    ("fulfillment_status", "Fulfillment Status"),
    ("currency", "Currency"),
    ("subtotal_price", "Subtotal Price"),
    ("total_discounts", "Total Discounts"),
    ("total_tax", "Total Tax"),
    ("total_shipping_charged", "Total Shipping Charged"),
    ("total_shipping_tax", "Total Shipping Tax"),
    ("total_vat_amount", "Total VAT Amount"),
    ("vat_rate", "VAT Rate"),
    ("sku", "SKU"),
    ("quantity", "Quantity"),
    ("line_item_price", "Line Item Price"),
    ("line_item_tax", "Line Item Tax"),
    ("discount_allocations", "Discount Allocations"),
    ("duties", "Duties"),
]


def export_layout(profile: ExportProfile):
    if profile.accounting_layout:
        return ACCOUNTING_LAYOUT
    return INVOICE_LAYOUT if profile.include_fee else INVOICE_LAYOUT_NO_FEE


def select_for_export(
    orders: DataFrame, profile: ExportProfile, as_of=None, holidays=None, run_date=None
) -> DataFrame:
    """Apply the profile's order filters."""
    picked = orders
    if profile.days is not None:
        if profile.accounting_layout:
            picked = since_local_midnight(picked, as_of, profile.days)
        else:
            picked = created_within(picked, as_of, profile.days)
    if profile.exclude_prefixes:
        picked = exclude_tag_prefixes(picked, profile.exclude_prefixes)
    if profile.require_paid_unfulfilled:
        picked = invoiceable(picked)
    if profile.skip_tagged:
        picked = not_yet_tagged(picked)
    if profile.skip_holidays:
        picked = skip_holidays(picked, holidays, run_date)
    return picked


def _order_totals(profile: ExportProfile) -> dict[str, Column]:
    """Per-order amounts computed on the nested arrays, before exploding."""
    lines = F.col("_lines")
    shipping_tax = sum_money_array(
        F.flatten(F.transform(F.col("shipping_lines"), lambda s: F.coalesce(s["taxes"], F.array())))
    )
    shipping_discounts = sum_money_array(
        F.flatten(
            F.transform(F.col("shipping_lines"), lambda s: F.coalesce(s["discounts"], F.array()))
        )
    )
    fee = sum_money_array(
        F.flatten(
            F.transform(
                F.filter(F.col("transactions"), lambda t: t["status"] == "SUCCESS"),
                lambda t: F.coalesce(t["fees"], F.array()),
            )
        )
    )
    if profile.recompute_totals:
        discounts = sum_money_array(lines, _line_discount)
        subtotal = sum_money_array(
            lines,
            lambda li: (li["unit_price"] * li["current_quantity"] - _line_discount(li)).cast(MONEY),
        )
        line_tax = sum_money_array(lines, _line_tax)
        total_tax = (line_tax + shipping_tax).cast(MONEY) if profile.tax_includes_shipping else line_tax
    else:
        discounts = money("total_discounts")
        subtotal = money("subtotal_price")
        total_tax = money("total_tax")
    return {
        "_subtotal": subtotal,
        "_discounts": discounts,
        "_total_tax": total_tax,
        "_shipping_charged": money("total_shipping_price"),
        "_shipping_discounts": shipping_discounts,
        "_shipping_tax": shipping_tax,
        "_fee": fee,
    }


def export_lines(orders: DataFrame, profile: ExportProfile) -> DataFrame:
    """Turn picked orders into export rows, header amounts on the first row.

    Output has the profile's layout columns (typed) plus ``order_id`` and
    ``line_pos`` so writers can keep each order's lines together and in order.
    """
    if profile.active_lines:
        lines = F.filter(F.col("line_items"), _is_active)
    else:
        lines = F.coalesce(F.col("line_items"), F.array())
    staged = orders.withColumn("_lines", lines)
    staged = staged.withColumns(_order_totals(profile))
    exploded = staged.select(
        "*", F.posexplode("_lines").alias("line_pos", "line")
    )
    first = F.col("line_pos") == 0
    filler = zero_money() if profile.zero_filler else F.lit(None).cast(MONEY)

    def header(c: str | Column) -> Column:
        value = F.col(c) if isinstance(c, str) else c
        return F.when(first, value).otherwise(filler)

    qty_field = "current_quantity" if profile.active_lines else "quantity"
    variant = F.col("line.variant")
    sku = F.when(variant.isNull(), F.lit(UNAVAILABLE)).otherwise(variant["barcode"])
    out = {
        "order_id": F.col("id"),
        "line_pos": F.col("line_pos").cast("int"),
        "order_number": strip_hash("name"),
        "order_date": written_date("created_at"),
        "financial_status": F.col("financial_status"),
        "fulfillment_status": F.col("fulfillment_status"),
        "currency": F.when(first, F.col("currency")).otherwise(F.lit("")),
        "subtotal_price": header("_subtotal"),
        "total_merchandise_discounts": header("_discounts"),
        "total_discounts": header("_discounts"),
        "total_tax": header("_total_tax"),
        "total_shipping_charged": header("_shipping_charged"),
        "total_shipping_discounts": header("_shipping_discounts"),
        "total_shipping_tax": header("_shipping_tax"),
        "total_vat_amount": F.lit(None).cast(MONEY)
        if profile.accounting_layout
        else zero_money(),
        "vat_rate": F.lit(None).cast(MONEY) if profile.accounting_layout else zero_money(),
        "sku": sku,
        "quantity": F.col("line")[qty_field],
        "line_item_price": F.col("line.unit_price"),
        "line_item_tax": _line_tax(F.col("line")),
        "discount_allocations": _line_discount(F.col("line")),
        "duties": _line_duties(F.col("line")),
        "transaction_fee": header("_fee"),
    }
    layout = [c for c, _ in export_layout(profile)]
    return exploded.select(*[out[c].alias(c) for c in ["order_id", "line_pos", *layout]])


def invoice_export(
    store_orders: DataFrame,
    holidays: DataFrame,
    as_of,
    run_date,
    profile: ExportProfile = INVOICE,
) -> DataFrame:
    """Flagship invoicing export over the current orders as of ``as_of``.

    Orders are chosen on narrow columns, and their nested rows are fetched
    afterwards: only a small part of all orders awaits an invoice.
    """

    def pick(cur: DataFrame) -> DataFrame:
        return select_for_export(cur, profile, as_of, holidays, run_date)

    return export_lines(current_orders_where(store_orders, as_of, pick), profile)


def invoice_export_named(store_orders: DataFrame, names: DataFrame, as_of) -> DataFrame:
    """Flagship amounts for orders chosen by name, with no other filter."""
    picked = current_orders_where(store_orders, as_of, lambda cur: select_orders(cur, names), by_row=False)
    return export_lines(picked, INVOICE_NAMED)


def accounting_export(store_orders: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Accounting export of all statuses since local midnight ``days`` ago."""
    profile = replace(ACCOUNTING, days=days)
    picked = current_orders_where(store_orders, as_of, lambda cur: select_for_export(cur, profile, as_of))
    return export_lines(picked, profile)


def select_orders(orders: DataFrame, keys: DataFrame) -> DataFrame:
    """Orders whose name or id is listed in ``keys`` (column ``key``).

    ``orders`` holds one row per id.  Name and id become two rows of one key
    column, so a single semi join finds both, and each order is kept once.
    """
    by_key = orders.withColumn("_key", F.explode(F.array("name", "id")))
    listed = by_key.join(keys.select(F.col("key").alias("_key")), "_key", "left_semi")
    return listed.dropDuplicates(["id"]).select(*orders.columns)


# --------------------------------------------------------------------------
# Tag change set
# --------------------------------------------------------------------------


def tags_with(tags: Column, tag: str) -> Column:
    """The tag list with ``tag`` appended once, order kept."""
    tags = F.coalesce(tags, F.array().cast("array<string>"))
    return F.when(F.array_contains(tags, tag), tags).otherwise(F.concat(tags, F.array(F.lit(tag))))


def tag_changes(orders: DataFrame, tag: str = INVOICE_TAG) -> DataFrame:
    """Add ``tag`` once to each order's tag list, keeping its order."""
    return orders.select(
        F.col("id").alias("order_id"), "name", F.lit(tag).alias("tag"), tags_with(F.col("tags"), tag).alias("tags_after")
    )


def invoice_tag_changes(
    store_orders: DataFrame, holidays: DataFrame, as_of, run_date, days: int = 6
) -> DataFrame:
    """Orders the flagship export picks, with the invoicing tag appended.

    Orders without active lines are picked too: their tag marks them done.
    """
    picked = current_orders_where(
        store_orders, as_of, lambda cur: invoice_eligible(cur, holidays, as_of, run_date, days)
    )
    return tag_changes(picked)


# --------------------------------------------------------------------------
# Checks and reports over current orders
# --------------------------------------------------------------------------


def order_total_mismatches(orders: DataFrame) -> DataFrame:
    """Orders whose header subtotal or tax disagree with their lines.

    Line and shipping amounts are taken by field path, so the scan reads only
    prices, quantities, discounts and tax prices of the nested lists.
    """
    priced = line_fields(price="unit_price", qty="quantity", discounts="discounts")
    lines_subtotal = sum_money_array(
        priced, lambda li: (li["price"] * li["qty"] - sum_money_array(li["discounts"])).cast(MONEY)
    )
    tax_prices = F.transform(F.col("line_items.tax_lines"), lambda taxes: taxes["price"])
    line_taxes = sum_money_array(F.flatten(F.coalesce(tax_prices, F.array())))
    shipping_tax = sum_money_array(F.flatten(F.coalesce(F.col("shipping_lines.taxes"), F.array())))
    lines_tax = (line_taxes + shipping_tax).cast(MONEY)
    out = orders.select(
        F.col("id").alias("order_id"),
        "name",
        F.col("subtotal_price").alias("header_subtotal"),
        lines_subtotal.alias("lines_subtotal"),
        F.col("total_tax").alias("header_tax"),
        lines_tax.alias("lines_tax"),
    )
    return out.filter(
        ~F.col("lines_subtotal").eqNullSafe(F.col("header_subtotal"))
        | ~F.col("lines_tax").eqNullSafe(F.col("header_tax"))
    )


def missed_invoice_orders(orders: DataFrame, as_of, days: int = 6) -> DataFrame:
    """Paid, unfulfilled, untagged orders older than the look-back."""
    cutoff = as_of_col(as_of)
    created = instant("created_at")
    picked = not_yet_tagged(invoiceable(exclude_tag_prefixes(orders)))
    picked = picked.filter(created <= lookback_start(cutoff, days))
    seconds = F.unix_micros(cutoff) - F.unix_micros(created)
    return picked.select(
        F.col("id").alias("order_id"),
        "name",
        "created_at",
        F.floor(seconds / F.lit(86_400_000_000)).cast("int").alias("days_old"),
    )


def line_fields(**fields: str) -> Column:
    """Chosen fields of every line item, zipped into one array of structs.

    Fields are extracted by path (``line_items.<path>``) rather than inside a
    lambda, so Parquet reads only those nested fields of the line items.
    """
    return F.arrays_zip(*[F.col(f"line_items.{path}").alias(name) for name, path in fields.items()])


def unresolved_line_barcodes(orders: DataFrame) -> DataFrame:
    """Per order date, active lines exported without a usable barcode."""
    facts = orders.select(
        written_date("created_at").alias("order_date"),
        F.explode(line_fields(qty="current_quantity", variant="variant")).alias("line"),
    ).filter(F.coalesce(F.col("line.qty"), F.lit(0)) > 0)
    variant = F.col("line.variant")
    blank_barcode = variant.isNotNull() & F.coalesce(
        strip_ws(variant["barcode"]) == "", F.lit(True)
    )
    return facts.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("active_lines"),
        F.count_if(variant.isNull()).alias("unavailable_lines"),
        F.count_if(blank_barcode).alias("blank_barcode_lines"),
    )


def top_selling_barcodes(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` barcodes with most units on active lines.

    A global top-k: each task keeps its own best ``k`` before the single
    final sort, so the ranking step sees at most ``k`` rows per partition.
    """
    lines = (
        orders.select("id", F.explode(line_fields(qty="current_quantity", barcode="variant.barcode")).alias("line"))
        .filter(F.coalesce(F.col("line.qty"), F.lit(0)) > 0)
        .select("id", strip_ws("line.barcode").alias("barcode"), F.col("line.qty").alias("current_quantity"))
    )
    per_barcode = (
        lines.filter(F.col("barcode").isNotNull() & (F.col("barcode") != ""))
        .groupBy("barcode")
        .agg(
            F.sum("current_quantity").cast("bigint").alias("units"),
            F.count_distinct("id").alias("orders"),
        )
    )
    top = per_barcode.orderBy(F.col("units").desc(), F.col("barcode").asc()).limit(k)
    rank = Window.orderBy(F.col("units").desc(), F.col("barcode").asc())
    return top.select(
        F.row_number().over(rank).cast("int").alias("rank"),
        "barcode",
        "units",
        "orders",
    )


QUANTILES = (0.5, 0.9, 0.99)


def order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate value quantiles per currency (rank error about 1/accuracy)."""
    value = (
        F.coalesce(F.col("subtotal_price"), zero_money())
        + F.coalesce(F.col("total_tax"), zero_money())
        + F.coalesce(F.col("total_shipping_price"), zero_money())
    ).cast(MONEY)
    per_currency = orders.select("currency", value.alias("value")).groupBy("currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("values"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return per_currency.select(
        "currency",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("values").alias("v"))).alias("_p", "z"),
        "orders",
    ).select(
        "currency",
        F.col("z.q").cast("double").alias("q"),
        "orders",
        F.col("z.v").cast(MONEY).alias("value"),
    )


# --------------------------------------------------------------------------
# Inspection
# --------------------------------------------------------------------------


def flatten_record(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested structs become dotted columns; arrays stay whole, as JSON text."""

    def walk(dtype, path, name):
        from pyspark.sql.types import ArrayType, MapType, StructType

        if isinstance(dtype, StructType):
            out = []
            for f in dtype.fields:
                out += walk(f.dataType, path + [f.name], f"{name}{sep}{f.name}")
            return out
        c = F.col(path[0])
        for p in path[1:]:
            c = c[p]
        if isinstance(dtype, (ArrayType, MapType)):
            c = F.to_json(c)
        return [c.alias(name)]

    cols = []
    for f in df.schema.fields:
        cols += walk(f.dataType, [f.name], f.name)
    return df.select(*cols)


def order_record_flatten(store_orders: DataFrame, keys: DataFrame, as_of=None) -> DataFrame:
    """Chosen current orders, each flattened to one row of dotted columns."""
    listed = current_orders_where(store_orders, as_of, lambda cur: select_orders(cur, keys), by_row=False)
    return flatten_record(listed)
