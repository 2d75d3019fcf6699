"""Refund explanation: match ledger refunds to the order's refund documents.

Each REFUND ledger row is explained by the first rule that matches, in
three tiers:

1. a refund under one of the order's returns with the same total;
2. otherwise direct refunds with the same total: empty ones are manual
   refunds (each reported, scanning goes on) until the first one with lines
   or shipping, whose lines are reported;
3. otherwise the released part of an authorization (last successful
   authorization minus last successful capture).

The ledger row is joined to its order's document once (an equi join on the
order name); the tier search then runs on that row's nested arrays with
higher-order functions, so no candidate pairs are ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import (
    MONEY,
    after_last_slash,
    instant,
    last_chars,
    neg_abs,
    strip_hash,
    strip_ws,
    sum_money_array,
    written_date,
    zero_money,
)
from storeledger.operators.ordering import left_join_nullable_key
from storeledger.plans.orders import line_fields
from storeledger.plans.payouts import ledger, payout_txns

MANUAL_REFUND = "Manual Refund"
AUTH_RELEASE = "Auth Release"
NOT_AVAILABLE = "N/A"

REFUND_COLUMNS = [
    "order_number",
    "payout_id",
    "refund_date",
    "refund_amount_t",
    "upc",
    "sku",
    "qty",
    "subtotal",
    "tax",
    "shipping_t",
    "shipping_tax_t",
    "return_shipping_fee_t",
    "transaction_id",
]
REFUND_LABELS = [
    ("order_number", "Order Number"),
    ("payout_id", "Payout ID"),
    ("refund_date", "Refund Date"),
    ("refund_amount_t", "Refund Amount(T)"),
    ("upc", "UPC"),
    ("sku", "SKU"),
    ("qty", "QTY"),
    ("subtotal", "Subtotal"),
    ("tax", "Tax"),
    ("shipping_t", "Shipping(T)"),
    ("shipping_tax_t", "Shipping Tax(T)"),
    ("return_shipping_fee_t", "Return Shipping Fee(T)"),
    ("transaction_id", "Transaction ID"),
]


def _empty(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)) <= 0


def _is_manual(refund: Column) -> Column:
    return _empty(refund["lines"]) & _empty(refund["shipping"])


def _last_success(txns: Column, kind: str) -> Column:
    hits = F.filter(
        F.coalesce(txns, F.array()), lambda t: (t["kind"] == kind) & (t["status"] == "SUCCESS")
    )
    return F.try_element_at(hits, F.lit(-1))["amount"]


def explain_refunds(refund_txns: DataFrame, refund_docs: DataFrame, keep_all: bool = False) -> DataFrame:
    """Attach each REFUND row's tier decision and the refunds it points to.

    Input: ledger REFUND rows (any extra ordering columns are kept).  Rows
    whose order has no document are dropped (inner join), or kept with
    ``_has_doc`` null when ``keep_all`` (rows without an order name are
    spread rather than sent to one reducer).  Adds ``A``,
    ``return_hit`` (struct of refund and the return's shipping fees),
    ``direct_hits`` (matching direct refunds in order), ``manual_hits``,
    ``direct_real`` and ``tier`` (return, direct, auth or null).
    """
    docs = refund_docs.select(
        F.col("order_name").alias("_doc_order_name"),
        F.col("returns").alias("_returns"),
        F.col("refunds").alias("_refunds"),
        F.col("transactions").alias("_doc_txns"),
        F.lit(True).alias("_has_doc"),
    )
    if keep_all:
        c = left_join_nullable_key(refund_txns, docs, "order_name", "_doc_order_name", ["id"])
    else:
        c = refund_txns.join(docs, F.col("order_name") == F.col("_doc_order_name"))
    c = c.drop("_doc_order_name").withColumn("A", F.abs("amount").cast(MONEY))
    a = F.col("A")
    return_refunds = F.flatten(
        F.transform(
            F.coalesce(F.col("_returns"), F.array()),
            lambda r: F.transform(
                F.coalesce(r["refunds"], F.array()),
                lambda f: F.struct(f.alias("refund"), r["shipping_fees"].alias("fees")),
            ),
        )
    )
    c = c.withColumn(
        "return_hit", F.get(F.filter(return_refunds, lambda x: x["refund"]["total"] == a), 0)
    )
    c = c.withColumn(
        "direct_hits",
        F.filter(F.coalesce(F.col("_refunds"), F.array()), lambda f: f["total"] == a),
    )
    # 1-based position of the first matching direct refund with lines or shipping.
    first_real = F.array_position(F.transform("direct_hits", _is_manual), F.lit(False))
    c = c.withColumn(
        "manual_hits",
        F.when(first_real > 0, F.slice("direct_hits", F.lit(1), first_real - 1)).otherwise(
            F.col("direct_hits")
        ),
    ).withColumn(
        "direct_real", F.when(first_real > 0, F.element_at("direct_hits", first_real.cast("int")))
    )
    auth = _last_success(F.col("_doc_txns"), "AUTHORIZATION")
    capture = _last_success(F.col("_doc_txns"), "CAPTURE")
    tier = (
        F.when(F.col("return_hit").isNotNull(), "return")
        .when(F.size("direct_hits") > 0, "direct")
        .when(auth.isNotNull() & capture.isNotNull() & ((auth - capture) == a), "auth")
    )
    return c.withColumn("tier", tier).drop("_returns", "_refunds", "_doc_txns")


def refund_transactions(balance_txns: DataFrame) -> DataFrame:
    """REFUND rows of the ledger, each transaction once (filtered before deduplicating)."""
    return ledger(balance_txns.filter(F.col("type") == "REFUND"))


ROW_FIELDS = [
    "refund_date",
    "refund_amount_t",
    "upc",
    "sku",
    "qty",
    "subtotal",
    "tax",
    "shipping_t",
    "shipping_tax_t",
    "return_shipping_fee_t",
]


def _line_structs(refund: Column, date: Column, fee: Column) -> Column:
    """One row struct per line of ``refund``; refund totals on the first line."""
    a = F.col("A")
    ship = sum_money_array(refund["shipping"], lambda s: s["subtotal"])
    ship_tax = sum_money_array(refund["shipping"], lambda s: s["tax"])

    def row(line, i):
        first = i == 0
        return F.struct(
            date.alias("refund_date"),
            F.when(first, neg_abs(a)).otherwise(zero_money()).alias("refund_amount_t"),
            F.coalesce(line["variant"]["barcode"], F.lit(NOT_AVAILABLE)).alias("upc"),
            line["sku"].alias("sku"),
            line["quantity"].alias("qty"),
            neg_abs(line["subtotal"]).alias("subtotal"),
            neg_abs(line["tax"]).alias("tax"),
            F.when(first, neg_abs(ship)).otherwise(zero_money()).alias("shipping_t"),
            F.when(first, neg_abs(ship_tax)).otherwise(zero_money()).alias("shipping_tax_t"),
            F.when(first, fee.cast(MONEY)).otherwise(zero_money()).alias("return_shipping_fee_t"),
        )

    return F.transform(F.coalesce(refund["lines"], F.array()), row)


def _single_struct(upc: str, date: Column) -> Column:
    """Manual refund or authorization release: amount = subtotal = -A."""
    a = F.col("A")
    return F.struct(
        date.alias("refund_date"),
        neg_abs(a).alias("refund_amount_t"),
        F.lit(upc).alias("upc"),
        F.lit(NOT_AVAILABLE).alias("sku"),
        F.lit(0).alias("qty"),
        neg_abs(a).alias("subtotal"),
        zero_money().alias("tax"),
        zero_money().alias("shipping_t"),
        zero_money().alias("shipping_tax_t"),
        zero_money().alias("return_shipping_fee_t"),
    )


def _return_structs() -> Column:
    fee = F.coalesce(F.get(F.col("return_hit.fees"), 0), zero_money())
    return _line_structs(F.col("return_hit.refund"), written_date("transaction_date"), fee)


def _direct_structs() -> Column:
    manual = F.transform(
        F.col("manual_hits"), lambda m: _single_struct(MANUAL_REFUND, written_date(m["created_at"]))
    )
    real = _line_structs(
        F.col("direct_real"), written_date(F.col("direct_real.created_at")), zero_money()
    )
    return F.concat(manual, F.coalesce(real, F.array()))


def _auth_structs() -> Column:
    return F.array(_single_struct(AUTH_RELEASE, written_date("transaction_date")))


def _explode_rows(explained: DataFrame, rows: Column, extra) -> DataFrame:
    """Explode each transaction's row structs once into the report columns."""
    staged = explained.select(
        *extra,
        strip_hash("order_name").alias("order_number"),
        last_chars("payout_id", 10).alias("payout_id"),
        after_last_slash("id").alias("transaction_id"),
        F.inline(rows),
    )
    return staged.select(*extra, *REFUND_COLUMNS)


def return_match_rows(explained: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Tier 1 rows: the lines of the first matching return refund."""
    hits = explained.filter(F.col("tier") == "return")
    return _explode_rows(hits, _return_structs(), list(extra))


def direct_match_rows(explained: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Tier 2 rows: manual refunds met first, then the lines of the first real one."""
    hits = explained.filter(F.col("tier") == "direct")
    return _explode_rows(hits, _direct_structs(), list(extra))


def auth_release_rows(explained: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Tier 3 rows: one authorization release row per explained transaction."""
    hits = explained.filter(F.col("tier") == "auth")
    return _explode_rows(hits, _auth_structs(), list(extra))


def tier_rows(explained: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Rows of all three tiers in one pass over the explained transactions."""
    tier = F.col("tier")
    rows = (
        F.when(tier == "return", _return_structs())
        .when(tier == "direct", _direct_structs())
        .when(tier == "auth", _auth_structs())
    )
    return _explode_rows(explained.filter(tier.isNotNull()), rows, list(extra))


def refund_candidates(
    payouts: DataFrame, balance_txns: DataFrame, refund_docs: DataFrame
) -> DataFrame:
    """REFUND rows paid in the given payouts, explained against their documents.

    Carries ``_issued_at`` and ``_instant`` so later steps can order rows.
    """
    txns = payout_txns(payouts, refund_transactions(balance_txns)).withColumn(
        "_instant", instant("transaction_date")
    )
    return explain_refunds(txns, refund_docs)


def listed_refunds(refund_docs: DataFrame) -> DataFrame:
    """(order_id, refund): the refunds under returns and the direct ones; a refund listed twice has two rows."""
    under_returns = F.flatten(F.transform(F.coalesce("returns", F.array()), lambda r: F.coalesce(r["refunds"], F.array())))
    direct = F.coalesce("refunds", F.array())
    return refund_docs.select("order_id", F.explode(F.concat(under_returns, direct)).alias("refund"))


ORDER_KEYS = ["_issued_at", "_instant"]


def refund_details(
    payouts: DataFrame, balance_txns: DataFrame, refund_docs: DataFrame, keep_order_keys=False
) -> DataFrame:
    """All explanation rows of the three tiers for the given payouts."""
    explained = refund_candidates(payouts, balance_txns, refund_docs)
    return tier_rows(explained, ORDER_KEYS if keep_order_keys else [])


def unmatched_refunds(balance_txns: DataFrame, refund_docs: DataFrame) -> DataFrame:
    """REFUND transactions no tier explains, with the reason.

    Every REFUND row counts, whatever its payout (assigned or not).  One left
    join to the documents decides both the tier and the reason.
    """
    explained = explain_refunds(refund_transactions(balance_txns), refund_docs, keep_all=True)
    reason = (
        F.when(F.col("order_name").isNull(), "no_order")
        .when(F.col("_has_doc").isNull(), "no_document")
        .otherwise("no_match")
    )
    return explained.filter(F.col("tier").isNull()).select(
        after_last_slash("id").alias("transaction_id"),
        "order_name",
        "payout_id",
        F.col("amount").cast(MONEY).alias("amount"),
        reason.alias("reason"),
    )


def refund_rate_by_barcode(orders: DataFrame, refund_docs: DataFrame) -> DataFrame:
    """Units sold and refunded per trimmed barcode, and their ratio."""
    sold = (
        orders.select(F.explode(line_fields(barcode="variant.barcode", q="quantity")).alias("li"))
        .select(strip_ws("li.barcode").alias("barcode"), F.col("li.q").alias("q"))
        .filter(F.col("barcode").isNotNull() & (F.col("barcode") != ""))
        .groupBy("barcode")
        .agg(F.sum("q").cast("bigint").alias("units_sold"))
    )
    return_refunds = refund_docs.select(
        F.explode(
            F.flatten(
                F.transform(F.coalesce("returns", F.array()), lambda r: F.coalesce(r["refunds"], F.array()))
            )
        ).alias("r")
    )
    direct_refunds = refund_docs.select(F.explode(F.coalesce("refunds", F.array())).alias("r"))
    refunds = return_refunds.unionByName(direct_refunds)
    # Each refund id counts once even when it appears under a return and
    # directly: its lines are deduplicated on (refund id, line position).
    refund_lines = refunds.select(
        F.col("r.id").alias("rid"), F.posexplode(F.coalesce("r.lines", F.array())).alias("pos", "l")
    ).select(
        "rid", "pos", strip_ws("l.variant.barcode").alias("barcode"), F.col("l.quantity").alias("q")
    )
    refunded = (
        refund_lines.filter(F.col("barcode").isNotNull() & (F.col("barcode") != ""))
        .distinct()
        .groupBy("barcode")
        .agg(F.sum("q").cast("bigint").alias("units_refunded"))
    )
    j = sold.filter(F.col("units_sold") > 0).join(refunded, "barcode", "left")
    units_refunded = F.coalesce("units_refunded", F.lit(0)).cast("bigint")
    return j.select(
        "barcode",
        "units_sold",
        units_refunded.alias("units_refunded"),
        (units_refunded / F.col("units_sold")).cast("double").alias("refund_rate"),
    )
