"""Landed API pages read back into the same rows that produced them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storeledger.sources import pages
from storeledger.sources.tables import read_table


def _amount(c):
    return F.struct(c.cast("string").alias("amount"), F.lit(None).cast("string").alias("currencyCode"))


def _shop(c):
    return F.struct(_amount(c).alias("shopMoney"), _amount(F.lit(None)).alias("presentmentMoney"))


def _order_pages(orders):
    """Made-up GraphQL pages (one order per page) carrying the table's rows."""
    ship = F.transform(
        "shipping_lines",
        lambda s: F.struct(
            _shop(s["price"]).alias("originalPriceSet"),
            F.transform(s["discounts"], lambda d: F.struct(_amount(d).alias("allocatedAmount"))).alias("discountAllocations"),
            F.transform(s["taxes"], lambda t: F.struct(t.cast("string").alias("price"))).alias("taxLines"),
        ),
    )
    lines = F.transform(
        "line_items",
        lambda li: F.struct(
            F.struct(
                F.when(li["variant"].isNotNull(), F.struct(li["variant_id"].alias("id"), li["variant"]["barcode"].alias("barcode"))).alias("variant"),
                li["sku"].alias("sku"),
                li["quantity"].alias("quantity"),
                li["current_quantity"].alias("currentQuantity"),
                li["unit_price"].cast("string").alias("originalUnitPrice"),
                F.transform(li["tax_lines"], lambda t: F.struct(t["title"].alias("title"), t["rate"].cast("string").alias("rate"), t["price"].cast("string").alias("price"))).alias("taxLines"),
                F.transform(li["discounts"], lambda d: F.struct(_amount(d).alias("allocatedAmount"))).alias("discountAllocations"),
                F.transform(li["duties"], lambda d: F.struct(_shop(d).alias("price"))).alias("duties"),
            ).alias("node")
        ),
    )
    txns = F.transform(
        "transactions",
        lambda t: F.struct(
            t["kind"].alias("kind"),
            t["status"].alias("status"),
            _shop(t["amount"]).alias("amountSet"),
            F.transform(t["fees"], lambda f: F.struct(_amount(f).alias("amount"))).alias("fees"),
        ),
    )
    node = F.struct(
        F.col("id").alias("id"),
        F.col("name").alias("name"),
        F.col("tags").alias("tags"),
        F.col("created_at").alias("createdAt"),
        F.col("financial_status").alias("displayFinancialStatus"),
        F.col("fulfillment_status").alias("displayFulfillmentStatus"),
        F.col("currency").alias("currencyCode"),
        F.col("subtotal_price").cast("string").alias("subtotalPrice"),
        F.col("total_discounts").cast("string").alias("totalDiscounts"),
        F.col("total_tax").cast("string").alias("totalTax"),
        F.col("total_shipping_price").cast("string").alias("totalShippingPrice"),
        F.struct(ship.alias("nodes")).alias("shippingLines"),
        F.struct(lines.alias("edges")).alias("lineItems"),
        txns.alias("transactions"),
    )
    edge = F.struct(node.alias("node"), F.lit("c").alias("cursor"))
    page = F.struct(
        F.struct(F.array(edge).alias("edges"), F.struct(F.lit(False).alias("hasNextPage")).alias("pageInfo")).alias("orders")
    )
    return orders.select(F.to_json(F.struct(page.alias("data"))).alias("value"))


def test_order_pages_round_trip(spark, sf0001, scratch_dir):
    orders = read_table(spark, sf0001, "store_orders").dropDuplicates(["id", "landed_at"])
    orders = orders.withColumn(
        "line_items",
        F.transform("line_items", lambda li: li.withField("variant_id", F.when(li["variant"].isNotNull(), li["variant_id"]))),
    )
    _order_pages(orders).write.text(os.path.join(scratch_dir, "pages"))
    back = pages.read_order_pages(spark, os.path.join(scratch_dir, "pages")).drop("landed_at")
    want = orders.drop("landed_at")
    assert back.schema.simpleString() == want.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, want.collect()))


def test_page_without_data_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    # An invented error response.
    with open(os.path.join(path, "page.json"), "w") as f:
        f.write('{"errors": "throttled"}\n')
    with pytest.raises(Exception, match="page without data"):
        pages.read_order_pages(spark, path).collect()


def test_ledger_and_payout_pages(spark, sf0001, scratch_dir):
    bt = read_table(spark, sf0001, "balance_txns").distinct()
    node = F.struct(
        F.col("id").alias("id"),
        F.col("transaction_date").alias("transactionDate"),
        F.col("type").alias("type"),
        F.when(F.col("order_name").isNotNull(), F.struct(F.col("order_name").alias("name"))).alias("associatedOrder"),
        F.when(F.col("payout_id").isNotNull(), F.struct(F.col("payout_id").alias("id"))).alias("associatedPayout"),
        _amount(F.col("amount")).alias("amount"),
        _amount(F.col("fee")).alias("fee"),
        _amount(F.col("net")).alias("net"),
    )
    page = F.struct(F.struct(F.struct(F.array(F.struct(node.alias("node"))).alias("edges")).alias("balanceTransactions")).alias("shopifyPaymentsAccount"))
    bt.select(F.to_json(F.struct(page.alias("data")))).write.text(os.path.join(scratch_dir, "ledger"))
    back = pages.read_ledger_pages(spark, os.path.join(scratch_dir, "ledger"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, bt.collect()))


def _refund_node(r, under_return):
    def line(item):
        return F.struct(
            F.struct(
                F.when(item["variant"].isNotNull(), F.struct(item["variant"]["barcode"].alias("barcode"))).alias("variant"),
                item["sku"].alias("sku"),
            ).alias("lineItem"),
            item["quantity"].alias("quantity"),
            (item["subtotal"].cast("string") if under_return else F.lit(None).cast("string")).alias("subtotal"),
            (item["tax"].cast("string") if under_return else F.lit(None).cast("string")).alias("totalTax"),
            _shop(F.lit(None) if under_return else item["subtotal"]).alias("subtotalSet"),
            _shop(F.lit(None) if under_return else item["tax"]).alias("totalTaxSet"),
        )
    return F.struct(
        r["id"].alias("id"),
        r["created_at"].alias("createdAt"),
        _amount(r["total"] if under_return else F.lit(None)).alias("totalRefunded"),
        _shop(F.lit(None) if under_return else r["total"]).alias("totalRefundedSet"),
        F.struct(F.transform(r["lines"], lambda item: F.struct(line(item).alias("node"))).alias("edges")).alias("refundLineItems"),
        F.struct(
            F.transform(
                r["shipping"],
                lambda s: F.struct(F.struct(_shop(s["subtotal"]).alias("subtotalAmountSet"), _shop(s["tax"]).alias("taxAmountSet")).alias("node")),
            ).alias("edges")
        ).alias("refundShippingLines"),
    )


def test_refund_doc_pages_round_trip(spark, sf0001, scratch_dir):
    docs = read_table(spark, sf0001, "refund_docs")
    returns = F.transform(
        "returns",
        lambda r: F.struct(
            F.struct(
                r["id"].alias("id"),
                F.transform(r["shipping_fees"], lambda f: F.struct(_shop(f).alias("amountSet"))).alias("returnShippingFees"),
                F.struct(F.transform(r["refunds"], lambda x: F.struct(_refund_node(x, True).alias("node"))).alias("edges")).alias("refunds"),
            ).alias("node")
        ),
    )
    order = F.struct(
        F.col("order_id").alias("id"),
        F.col("order_name").alias("name"),
        F.struct(returns.alias("edges")).alias("returns"),
        F.transform("refunds", lambda x: _refund_node(x, False)).alias("refunds"),
        F.transform("transactions", lambda t: F.struct(t["kind"].alias("kind"), t["status"].alias("status"), t["amount"].cast("string").alias("amount"))).alias("transactions"),
    )
    docs.select(F.to_json(F.struct(F.struct(order.alias("order")).alias("data")))).write.text(os.path.join(scratch_dir, "docs"))
    back = pages.read_refund_doc_pages(spark, os.path.join(scratch_dir, "docs"))
    assert back.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, docs.collect()))


def test_variant_and_payout_pages(spark, sf0001, scratch_dir):
    variants = read_table(spark, sf0001, "variants").distinct()
    products = variants.groupBy("product_id").agg(
        F.collect_list(
            F.struct(
                F.struct(
                    F.col("variant_id").alias("id"),
                    F.col("sku").alias("sku"),
                    F.col("barcode").alias("barcode"),
                    F.col("inventory_quantity").alias("inventoryQuantity"),
                    F.col("available_for_sale").alias("availableForSale"),
                    F.struct(F.col("inventory_item_id").alias("id")).alias("inventoryItem"),
                ).alias("node")
            )
        ).alias("edges")
    )
    node = F.struct(F.col("product_id").alias("id"), F.struct(F.col("edges")).alias("variants"))
    page = F.struct(F.struct(F.array(F.struct(node.alias("node"))).alias("edges")).alias("products"))
    products.select(F.to_json(F.struct(page.alias("data")))).write.text(os.path.join(scratch_dir, "products"))
    back = pages.read_variant_pages(spark, os.path.join(scratch_dir, "products"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, variants.select(*back.columns).collect()))

    payouts = read_table(spark, sf0001, "payouts")

    def money(c):
        return F.struct(F.col(c).cast("string").alias("amount"), F.col("currency").alias("currencyCode"))

    pnode = F.struct(
        F.col("id").alias("id"),
        F.col("issued_at").alias("issuedAt"),
        F.col("status").alias("status"),
        money("net").alias("net"),
        money("gross").alias("gross"),
        F.struct(
            *[
                F.when(F.col(c).isNotNull(), money(c)).alias(k)
                for c, k in [
                    ("charges_gross", "chargesGross"),
                    ("charges_fee", "chargesFee"),
                    ("refunds_fee_gross", "refundsFeeGross"),
                    ("adjustments_gross", "adjustmentsGross"),
                    ("reserved_funds_gross", "reservedFundsGross"),
                    ("retried_payouts_gross", "retriedPayoutsGross"),
                ]
            ]
        ).alias("summary"),
    )
    ppage = F.struct(F.struct(F.struct(F.array(F.struct(pnode.alias("node"))).alias("edges")).alias("payouts")).alias("shopifyPaymentsAccount"))
    payouts.select(F.to_json(F.struct(ppage.alias("data")))).write.text(os.path.join(scratch_dir, "payouts"))
    pback = pages.read_payout_pages(spark, os.path.join(scratch_dir, "payouts"))
    assert sorted(map(repr, pback.collect())) == sorted(map(repr, payouts.select(*pback.columns).collect()))


def test_rest_order_pages_round_trip(spark, sf0001, scratch_dir):
    orders = read_table(spark, sf0001, "rest_orders").dropDuplicates(["id", "landed_at"])
    order = F.struct(
        F.col("id").cast("bigint").alias("id"),
        F.col("order_number").alias("order_number"),
        F.col("name").alias("name"),
        F.col("tags_text").alias("tags"),
        F.col("created_at").alias("created_at"),
        F.col("cancelled_at").alias("cancelled_at"),
        F.col("financial_status").alias("financial_status"),
        F.col("fulfillment_status").alias("fulfillment_status"),
        F.col("currency").alias("currency"),
        *[F.col(c).cast("string").alias(c) for c in ("subtotal_price", "total_discounts", "total_tax", "total_shipping_price")],
        F.transform(
            "shipping_lines",
            lambda s: F.struct(
                s["price"].cast("string").alias("price"),
                F.transform(s["discounts"], lambda d: F.struct(d.cast("string").alias("amount"))).alias("discount_allocations"),
                F.transform(s["taxes"], lambda t: F.struct(t.cast("string").alias("price"))).alias("tax_lines"),
            ),
        ).alias("shipping_lines"),
        F.transform(
            "line_items",
            lambda li: F.struct(
                li["variant_id"].cast("bigint").alias("variant_id"),
                li["sku"].alias("sku"),
                li["quantity"].alias("quantity"),
                li["current_quantity"].alias("current_quantity"),
                li["unit_price"].cast("string").alias("price"),
                F.transform(li["tax_lines"], lambda t: F.struct(t["title"].alias("title"), t["rate"].cast("string").alias("rate"), t["price"].cast("string").alias("price"))).alias("tax_lines"),
                F.transform(li["discounts"], lambda d: F.struct(d.cast("string").alias("amount"))).alias("discount_allocations"),
                F.transform(li["duties"], lambda d: F.struct(d.cast("string").alias("price"))).alias("duties"),
            ),
        ).alias("line_items"),
        F.transform(
            "transactions",
            lambda t: F.struct(
                t["kind"].alias("kind"),
                t["status"].alias("status"),
                t["amount"].cast("string").alias("amount"),
                F.transform(t["fees"], lambda f: F.struct(f.cast("string").alias("amount"))).alias("fees"),
            ),
        ).alias("transactions"),
    )
    orders.select(F.to_json(F.struct(F.array(order).alias("orders")))).write.text(os.path.join(scratch_dir, "rest"))
    back = pages.read_rest_order_pages(spark, os.path.join(scratch_dir, "rest")).drop("landed_at")
    want = orders.drop("landed_at")
    assert back.schema.simpleString() == want.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, want.collect()))
