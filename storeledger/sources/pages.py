"""Landed API pages: storefront responses saved as JSON, read into tables.

Extraction jobs save each API response page as it came (GraphQL pages wrap
rows in ``data.<root>.edges[].node``; REST pages hold a list under one key).
These readers declare the page schema, unwrap the wrappers with
``inline``/``transform`` and return the landed table layout used by every
job, with money as ``DECIMAL(18,2)``.  A page without the object that
holds its rows (an error page, or a truncated one) is an error, raised inside
the scan.  ``landed_at`` is the page file's
modification time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.columns import MONEY, RATE

_AMOUNT = "STRUCT<amount: STRING, currencyCode: STRING>"
_SHOP_MONEY = f"STRUCT<shopMoney: {_AMOUNT}, presentmentMoney: {_AMOUNT}>"

ORDER_NODE = f"""STRUCT<
  id: STRING, name: STRING, tags: ARRAY<STRING>, createdAt: STRING,
  displayFinancialStatus: STRING, displayFulfillmentStatus: STRING, currencyCode: STRING,
  subtotalPrice: STRING, totalDiscounts: STRING, totalTax: STRING, totalShippingPrice: STRING,
  shippingLines: STRUCT<nodes: ARRAY<STRUCT<
    originalPriceSet: {_SHOP_MONEY},
    discountAllocations: ARRAY<STRUCT<allocatedAmount: {_AMOUNT}>>,
    taxLines: ARRAY<STRUCT<price: STRING>>>>>,
  lineItems: STRUCT<edges: ARRAY<STRUCT<node: STRUCT<
    variant: STRUCT<id: STRING, barcode: STRING>, sku: STRING,
    quantity: INT, currentQuantity: INT, originalUnitPrice: STRING,
    taxLines: ARRAY<STRUCT<title: STRING, rate: STRING, price: STRING>>,
    discountAllocations: ARRAY<STRUCT<allocatedAmount: {_AMOUNT}>>,
    duties: ARRAY<STRUCT<price: {_SHOP_MONEY}>>>>>>,
  transactions: ARRAY<STRUCT<kind: STRING, status: STRING,
    amountSet: {_SHOP_MONEY},
    fees: ARRAY<STRUCT<amount: {_AMOUNT}>>>>
>"""

ORDER_PAGE = f"""data STRUCT<orders: STRUCT<
  edges: ARRAY<STRUCT<node: {ORDER_NODE}, cursor: STRING>>,
  pageInfo: STRUCT<hasNextPage: BOOLEAN>>>,
  errors STRING"""


def _read_pages(spark: SparkSession, path: str, ddl: str, multi_line: bool) -> DataFrame:
    reader = spark.read.schema(ddl)
    if multi_line:
        reader = reader.option("multiLine", "true")
    pages = reader.json(path)
    return pages.select("*", F.col("_metadata.file_modification_time").alias("_landed_at"))


def _require(pages: DataFrame, root: str, missing: Column | None = None) -> DataFrame:
    """``pages`` with an error raised in the scan where the object that holds the rows is missing."""
    errors = F.col("errors") if "errors" in pages.columns else F.lit(None)
    message = F.concat(F.lit(f"page without {root}: "), F.coalesce(errors, F.lit("")))
    top = root.split(".")[0]
    missing = F.col(root).isNull() if missing is None else missing
    return pages.withColumn(top, F.when(missing, F.raise_error(message)).otherwise(F.col(top)))


def _m(c: Column) -> Column:
    return c.cast(MONEY)


def _amounts(arr: Column, pick) -> Column:
    return F.transform(F.coalesce(arr, F.array()), lambda x: _m(pick(x)))


def read_order_pages(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """GraphQL order pages to landed ``store_orders`` rows."""
    pages = _require(_read_pages(spark, path, ORDER_PAGE, multi_line), "data.orders")
    nodes = pages.select(F.explode("data.orders.edges").alias("e"), "_landed_at").select(
        F.col("e.node").alias("o"), "_landed_at"
    )
    o = F.col("o")
    shipping = F.transform(
        F.coalesce(o["shippingLines"]["nodes"], F.array()),
        lambda s: F.struct(
            _m(s["originalPriceSet"]["shopMoney"]["amount"]).alias("price"),
            _amounts(s["discountAllocations"], lambda a: a["allocatedAmount"]["amount"]).alias("discounts"),
            _amounts(s["taxLines"], lambda t: t["price"]).alias("taxes"),
        ),
    )
    lines = F.transform(
        F.coalesce(o["lineItems"]["edges"], F.array()),
        lambda e: F.struct(
            e["node"]["variant"]["id"].alias("variant_id"),
            F.when(e["node"]["variant"].isNotNull(), F.struct(e["node"]["variant"]["barcode"].alias("barcode"))).alias(
                "variant"
            ),
            e["node"]["sku"].alias("sku"),
            e["node"]["quantity"].alias("quantity"),
            e["node"]["currentQuantity"].alias("current_quantity"),
            _m(e["node"]["originalUnitPrice"]).alias("unit_price"),
            F.transform(
                F.coalesce(e["node"]["taxLines"], F.array()),
                lambda t: F.struct(
                    t["title"].alias("title"), t["rate"].cast(RATE).alias("rate"), _m(t["price"]).alias("price")
                ),
            ).alias("tax_lines"),
            _amounts(e["node"]["discountAllocations"], lambda a: a["allocatedAmount"]["amount"]).alias("discounts"),
            _amounts(e["node"]["duties"], lambda d: d["price"]["shopMoney"]["amount"]).alias("duties"),
        ),
    )
    txns = F.transform(
        F.coalesce(o["transactions"], F.array()),
        lambda t: F.struct(
            t["kind"].alias("kind"),
            t["status"].alias("status"),
            _m(t["amountSet"]["shopMoney"]["amount"]).alias("amount"),
            _amounts(t["fees"], lambda f: f["amount"]["amount"]).alias("fees"),
        ),
    )
    return nodes.select(
        o["id"].alias("id"),
        o["name"].alias("name"),
        F.coalesce(o["tags"], F.array().cast("array<string>")).alias("tags"),
        o["createdAt"].alias("created_at"),
        o["displayFinancialStatus"].alias("financial_status"),
        o["displayFulfillmentStatus"].alias("fulfillment_status"),
        o["currencyCode"].alias("currency"),
        _m(o["subtotalPrice"]).alias("subtotal_price"),
        _m(o["totalDiscounts"]).alias("total_discounts"),
        _m(o["totalTax"]).alias("total_tax"),
        _m(o["totalShippingPrice"]).alias("total_shipping_price"),
        shipping.alias("shipping_lines"),
        lines.alias("line_items"),
        txns.alias("transactions"),
        F.col("_landed_at").alias("landed_at"),
    )


REST_ORDER_PAGE = """orders ARRAY<STRUCT<
  id: BIGINT, order_number: BIGINT, name: STRING, tags: STRING, created_at: STRING,
  cancelled_at: STRING, financial_status: STRING, fulfillment_status: STRING, currency: STRING,
  subtotal_price: STRING, total_discounts: STRING, total_tax: STRING, total_shipping_price: STRING,
  shipping_lines: ARRAY<STRUCT<price: STRING, discount_allocations: ARRAY<STRUCT<amount: STRING>>,
    tax_lines: ARRAY<STRUCT<price: STRING>>>>,
  line_items: ARRAY<STRUCT<variant_id: BIGINT, sku: STRING, quantity: INT, current_quantity: INT,
    price: STRING, tax_lines: ARRAY<STRUCT<title: STRING, rate: STRING, price: STRING>>,
    discount_allocations: ARRAY<STRUCT<amount: STRING>>, duties: ARRAY<STRUCT<price: STRING>>>>,
  transactions: ARRAY<STRUCT<kind: STRING, status: STRING, amount: STRING,
    fees: ARRAY<STRUCT<amount: STRING>>>>
>>"""


def read_rest_order_pages(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """REST order pages (``{"orders": [...]}``) to landed ``rest_orders`` rows."""
    pages = _require(_read_pages(spark, path, REST_ORDER_PAGE, multi_line), "orders")
    o = F.col("o")
    rows = pages.select(F.explode("orders").alias("o"), "_landed_at")
    return rows.select(
        o["id"].cast("string").alias("id"),
        o["order_number"].alias("order_number"),
        o["name"].alias("name"),
        F.coalesce(o["tags"], F.lit("")).alias("tags_text"),
        o["created_at"].alias("created_at"),
        o["cancelled_at"].alias("cancelled_at"),
        o["financial_status"].alias("financial_status"),
        o["fulfillment_status"].alias("fulfillment_status"),
        o["currency"].alias("currency"),
        _m(o["subtotal_price"]).alias("subtotal_price"),
        _m(o["total_discounts"]).alias("total_discounts"),
        _m(o["total_tax"]).alias("total_tax"),
        _m(o["total_shipping_price"]).alias("total_shipping_price"),
        F.transform(
            F.coalesce(o["shipping_lines"], F.array()),
            lambda s: F.struct(
                _m(s["price"]).alias("price"),
                _amounts(s["discount_allocations"], lambda a: a["amount"]).alias("discounts"),
                _amounts(s["tax_lines"], lambda t: t["price"]).alias("taxes"),
            ),
        ).alias("shipping_lines"),
        F.transform(
            F.coalesce(o["line_items"], F.array()),
            lambda li: F.struct(
                li["variant_id"].cast("string").alias("variant_id"),
                li["sku"].alias("sku"),
                li["quantity"].alias("quantity"),
                li["current_quantity"].alias("current_quantity"),
                _m(li["price"]).alias("unit_price"),
                F.transform(
                    F.coalesce(li["tax_lines"], F.array()),
                    lambda t: F.struct(
                        t["title"].alias("title"), t["rate"].cast(RATE).alias("rate"), _m(t["price"]).alias("price")
                    ),
                ).alias("tax_lines"),
                _amounts(li["discount_allocations"], lambda a: a["amount"]).alias("discounts"),
                _amounts(li["duties"], lambda d: d["price"]).alias("duties"),
            ),
        ).alias("line_items"),
        F.transform(
            F.coalesce(o["transactions"], F.array()),
            lambda t: F.struct(
                t["kind"].alias("kind"),
                t["status"].alias("status"),
                _m(t["amount"]).alias("amount"),
                _amounts(t["fees"], lambda f: f["amount"]).alias("fees"),
            ),
        ).alias("transactions"),
        F.col("_landed_at").alias("landed_at"),
    )


PRODUCT_PAGE = """data STRUCT<products: STRUCT<edges: ARRAY<STRUCT<node: STRUCT<
  id: STRING,
  variants: STRUCT<edges: ARRAY<STRUCT<node: STRUCT<
    id: STRING, sku: STRING, barcode: STRING, inventoryQuantity: INT, availableForSale: BOOLEAN,
    inventoryItem: STRUCT<id: STRING>>>>>>>>>>, errors STRING"""


def read_variant_pages(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Product pages flattened to one row per variant (the ``variants`` table)."""
    pages = _require(_read_pages(spark, path, PRODUCT_PAGE, multi_line), "data.products")
    products = pages.select(F.explode("data.products.edges.node").alias("p"))
    variants = products.select(
        F.col("p.id").alias("product_id"), F.explode("p.variants.edges.node").alias("v")
    )
    return variants.select(
        "product_id",
        F.col("v.id").alias("variant_id"),
        F.col("v.inventoryItem.id").alias("inventory_item_id"),
        F.col("v.sku").alias("sku"),
        F.col("v.barcode").alias("barcode"),
        F.col("v.inventoryQuantity").alias("inventory_quantity"),
        F.col("v.availableForSale").alias("available_for_sale"),
    )


PAYOUT_PAGE = f"""data STRUCT<shopifyPaymentsAccount: STRUCT<payouts: STRUCT<edges: ARRAY<STRUCT<node: STRUCT<
  id: STRING, issuedAt: STRING, status: STRING, net: {_AMOUNT}, gross: {_AMOUNT},
  summary: STRUCT<chargesGross: {_AMOUNT}, chargesFee: {_AMOUNT}, refundsFeeGross: {_AMOUNT},
    adjustmentsGross: {_AMOUNT}, reservedFundsGross: {_AMOUNT}, retriedPayoutsGross: {_AMOUNT}>>>>>>>,
  errors STRING"""


def read_payout_pages(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Payout pages to ``payouts`` rows; an absent summary amount stays null."""
    pages = _require(_read_pages(spark, path, PAYOUT_PAGE, multi_line), "data.shopifyPaymentsAccount.payouts")
    n = F.col("n")
    s = n["summary"]
    rows = pages.select(F.explode("data.shopifyPaymentsAccount.payouts.edges.node").alias("n"))
    return rows.select(
        n["id"].alias("id"),
        n["issuedAt"].alias("issued_at"),
        n["status"].alias("status"),
        n["net"]["currencyCode"].alias("currency"),
        _m(n["net"]["amount"]).alias("net"),
        _m(n["gross"]["amount"]).alias("gross"),
        _m(s["chargesGross"]["amount"]).alias("charges_gross"),
        _m(s["chargesFee"]["amount"]).alias("charges_fee"),
        _m(s["refundsFeeGross"]["amount"]).alias("refunds_fee_gross"),
        _m(s["adjustmentsGross"]["amount"]).alias("adjustments_gross"),
        _m(s["reservedFundsGross"]["amount"]).alias("reserved_funds_gross"),
        _m(s["retriedPayoutsGross"]["amount"]).alias("retried_payouts_gross"),
    )


LEDGER_PAGE = f"""data STRUCT<shopifyPaymentsAccount: STRUCT<balanceTransactions: STRUCT<edges: ARRAY<STRUCT<node: STRUCT<
  id: STRING, transactionDate: STRING, type: STRING,
  associatedOrder: STRUCT<name: STRING>, associatedPayout: STRUCT<id: STRING>,
  amount: {_AMOUNT}, fee: {_AMOUNT}, net: {_AMOUNT}>>>>>>,
  errors STRING"""


def read_ledger_pages(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Balance-ledger pages to ``balance_txns`` rows."""
    pages = _require(_read_pages(spark, path, LEDGER_PAGE, multi_line), "data.shopifyPaymentsAccount.balanceTransactions")
    n = F.col("n")
    rows = pages.select(F.explode("data.shopifyPaymentsAccount.balanceTransactions.edges.node").alias("n"))
    return rows.select(
        n["id"].alias("id"),
        n["transactionDate"].alias("transaction_date"),
        n["type"].alias("type"),
        n["associatedOrder"]["name"].alias("order_name"),
        n["associatedPayout"]["id"].alias("payout_id"),
        _m(n["amount"]["amount"]).alias("amount"),
        _m(n["fee"]["amount"]).alias("fee"),
        _m(n["net"]["amount"]).alias("net"),
    )


_REFUND_LINE_NODE = f"""STRUCT<node: STRUCT<
  lineItem: STRUCT<variant: STRUCT<barcode: STRING>, sku: STRING>, quantity: INT,
  subtotal: STRING, totalTax: STRING, subtotalSet: {_SHOP_MONEY}, totalTaxSet: {_SHOP_MONEY}>>"""
_REFUND_SHIPPING_NODE = f"""STRUCT<node: STRUCT<subtotalAmountSet: {_SHOP_MONEY}, taxAmountSet: {_SHOP_MONEY}>>"""
_REFUND_NODE = f"""STRUCT<
  id: STRING, createdAt: STRING, totalRefunded: {_AMOUNT}, totalRefundedSet: {_SHOP_MONEY},
  refundLineItems: STRUCT<edges: ARRAY<{_REFUND_LINE_NODE}>>,
  refundShippingLines: STRUCT<edges: ARRAY<{_REFUND_SHIPPING_NODE}>>>"""

REFUND_DOC_PAGE = f"""data STRUCT<order: STRUCT<
  id: STRING, name: STRING,
  returns: STRUCT<edges: ARRAY<STRUCT<node: STRUCT<
    id: STRING,
    returnShippingFees: ARRAY<STRUCT<amountSet: {_SHOP_MONEY}>>,
    refunds: STRUCT<edges: ARRAY<STRUCT<node: {_REFUND_NODE}>>>>>>>,
  refunds: ARRAY<{_REFUND_NODE}>,
  transactions: ARRAY<STRUCT<kind: STRING, status: STRING, amount: STRING>>>>,
  errors STRING"""


def _refund(r: Column) -> Column:
    """A refund node of either shape (under a return or direct) as a refund struct."""
    lines = F.transform(
        F.coalesce(r["refundLineItems"]["edges"], F.array()),
        lambda e: F.struct(
            F.when(
                e["node"]["lineItem"]["variant"].isNotNull(),
                F.struct(e["node"]["lineItem"]["variant"]["barcode"].alias("barcode")),
            ).alias("variant"),
            e["node"]["lineItem"]["sku"].alias("sku"),
            e["node"]["quantity"].alias("quantity"),
            _m(F.coalesce(e["node"]["subtotal"], e["node"]["subtotalSet"]["shopMoney"]["amount"])).alias("subtotal"),
            _m(F.coalesce(e["node"]["totalTax"], e["node"]["totalTaxSet"]["shopMoney"]["amount"])).alias("tax"),
        ),
    )
    shipping = F.transform(
        F.coalesce(r["refundShippingLines"]["edges"], F.array()),
        lambda e: F.struct(
            _m(e["node"]["subtotalAmountSet"]["shopMoney"]["amount"]).alias("subtotal"),
            _m(e["node"]["taxAmountSet"]["shopMoney"]["amount"]).alias("tax"),
        ),
    )
    total = F.coalesce(r["totalRefunded"]["amount"], r["totalRefundedSet"]["shopMoney"]["amount"])
    return F.struct(
        r["id"].alias("id"),
        r["createdAt"].alias("created_at"),
        _m(total).alias("total"),
        lines.alias("lines"),
        shipping.alias("shipping"),
    )


def read_refund_doc_pages(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Per-order refund responses to ``refund_docs`` rows, list order kept."""
    pages = _read_pages(spark, path, REFUND_DOC_PAGE, multi_line)
    # An order that is gone is null without errors.
    failed = F.col("data").isNull() | (F.col("data.order").isNull() & F.col("errors").isNotNull())
    pages = _require(pages, "data", failed)
    o = F.col("data.order")
    returns = F.transform(
        F.coalesce(o["returns"]["edges"], F.array()),
        lambda e: F.struct(
            e["node"]["id"].alias("id"),
            _amounts(e["node"]["returnShippingFees"], lambda f: f["amountSet"]["shopMoney"]["amount"]).alias(
                "shipping_fees"
            ),
            F.transform(F.coalesce(e["node"]["refunds"]["edges"], F.array()), lambda x: _refund(x["node"])).alias(
                "refunds"
            ),
        ),
    )
    return pages.filter(o.isNotNull()).select(
        o["id"].alias("order_id"),
        o["name"].alias("order_name"),
        returns.alias("returns"),
        F.transform(F.coalesce(o["refunds"], F.array()), _refund).alias("refunds"),
        F.transform(
            F.coalesce(o["transactions"], F.array()),
            lambda t: F.struct(t["kind"].alias("kind"), t["status"].alias("status"), _m(t["amount"]).alias("amount")),
        ).alias("transactions"),
    )
