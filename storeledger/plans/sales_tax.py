"""The monthly sales tax return: taxed sales less refunds.

Orders and refunds are each turned into tax entries inside their own row, so only
sums by month, currency, title and rate are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import MONEY, money_or_zero, strip_ws, sum_money_array
from storeledger.operators.ordering import latest_version_where
from storeledger.plans.refunds import listed_refunds

TAXED_STATUSES = ["PAID", "PARTIALLY_REFUNDED", "REFUNDED"]
GROUPS = ["month", "currency", "kind", "title", "rate"]


def _entry(kind: str, title: Column, rate: Column, taxable: Column, tax: Column) -> Column:
    columns = {"kind": F.lit(kind), "title": title, "rate": rate.cast("decimal(9,6)"), "taxable": taxable.cast(MONEY), "tax": tax.cast(MONEY)}
    return F.struct(*[value.alias(name) for name, value in columns.items()])


def _line_entries(line: Column) -> Column:
    amount = money_or_zero(line["unit_price"]) * F.coalesce(line["quantity"], F.lit(0)) - sum_money_array(line["discounts"])

    def entry(tax: Column) -> Column:
        title = F.coalesce(F.upper(strip_ws(tax["title"])), F.lit(""))
        return _entry("line", title, tax["rate"], amount, money_or_zero(tax["price"]))

    return F.transform(F.coalesce(line["tax_lines"], F.array()), entry)


def _shipping_entry(shipping: Column) -> Column:
    amount = money_or_zero(shipping["price"]) - sum_money_array(shipping["discounts"])
    return _entry("shipping", F.lit(""), F.lit(None), amount, sum_money_array(shipping["taxes"]))


def _refund_entry(part: Column) -> Column:
    return _entry("refund", F.lit(""), F.lit(None), -F.abs(money_or_zero(part["subtotal"])), -F.abs(money_or_zero(part["tax"])))


def sales_tax_return(store_orders: DataFrame, refund_docs: DataFrame) -> DataFrame:
    """Taxable amount and tax by month, currency, kind of entry, tax title and rate.

    Titles that differ only in case or outer white space are one tax.  Shipping and
    refunds have no title and no rate.  A refund counts in its own month, or in its
    order's if it has no date, and once however often it is listed.
    """
    columns = ["financial_status", "created_at", "currency"]
    orders = latest_version_where(store_orders, "id", "landed_at", columns, lambda o: o.where(F.col("financial_status").isin(TAXED_STATUSES)))
    orders = orders.withColumn("month", F.substring("created_at", 1, 7))
    lines = F.flatten(F.transform("line_items", _line_entries))
    taxed = F.filter("shipping_lines", lambda s: F.size(F.coalesce(s["taxes"], F.array())) > 0)
    sales = orders.select("month", "currency", F.inline(F.concat(lines, F.transform(taxed, _shipping_entry))))
    parts = [F.transform(F.coalesce(F.col(f"refund.{c}"), F.array()), _refund_entry) for c in ("lines", "shipping")]
    refunds = listed_refunds(refund_docs).select(
        "order_id", F.col("refund.id").alias("refund_id"), F.col("refund.created_at").alias("refunded_at"), F.concat(*parts).alias("entries")
    )
    refunds = refunds.dropDuplicates(["refund_id"]).join(orders.select(F.col("id").alias("order_id"), "month", "currency"), "order_id")
    month = F.coalesce(F.substring("refunded_at", 1, 7), "month").alias("month")
    refunded = refunds.select(month, "currency", F.inline("entries"))
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("taxable", "tax")]
    return sales.unionByName(refunded).groupBy(*GROUPS).agg(*sums)
