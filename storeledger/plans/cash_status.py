"""Where each order's money and paperwork stand, from sale to payout.

The facts about an order lie in several tables with any number of rows each.  They
are brought to one shape and summed together, so the orders are joined once and no
table multiplies the rows of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import MONEY, money_or_zero
from storeledger.operators.ordering import left_join_nullable_key
from storeledger.plans.orders import current_orders
from storeledger.plans.payouts import WEB_CUSTOMER, ledger, web_receivables


def ledger_facts(balance_txns: DataFrame, payouts: DataFrame) -> DataFrame:
    """What each ledger transaction adds to its order's sums."""
    paid = payouts.where("status = 'PAID'").select(F.col("id").alias("paid_payout")).distinct()
    txns = left_join_nullable_key(ledger(balance_txns.where("order_name is not null")), paid, "payout_id", "paid_payout", ["id"])
    is_charge, is_paid = F.col("type") == "CHARGE", F.col("paid_payout").isNotNull()
    return txns.select(
        F.col("order_name").alias("name"),
        F.when(is_charge, F.col("amount")).alias("charged"),
        F.when(F.col("type") == "REFUND", F.col("amount")).alias("refunded"),
        F.when(is_paid, F.col("net")).alias("paid_out"),
        is_charge.cast("int").alias("charges"),
        (is_charge & ~is_paid).cast("int").alias("open_charges"),
    )


def order_cash_status(
    store_orders: DataFrame, balance_txns: DataFrame, payouts: DataFrame, erp_receivables: DataFrame, customer: int = WEB_CUSTOMER
) -> DataFrame:
    """One row per current order with its value, sums by name, and the first stage that isn't done.

    Stages are ``not_charged``, ``not_invoiced``, ``awaiting_payout`` and
    ``settled``.  Orders that share a name each show that name's full sums.
    """
    invoices = web_receivables(erp_receivables, customer).select(
        F.concat(F.lit("#"), "order_ref").alias("name"), F.col("amount").alias("invoiced"), F.lit(1).alias("invoices")
    )
    facts = ledger_facts(balance_txns, payouts).unionByName(invoices, allowMissingColumns=True)
    sums = facts.groupBy("name").agg(*[F.sum(c).alias(c) for c in facts.columns if c != "name"])
    orders = current_orders(store_orders).withColumnRenamed("id", "order_id")
    value = money_or_zero("subtotal_price") + money_or_zero("total_tax") + money_or_zero("total_shipping_price")
    stage = (
        F.when(F.coalesce("charges", F.lit(0)) == 0, "not_charged")
        .when(F.col("invoices").isNull(), "not_invoiced")
        .when(F.col("open_charges") > 0, "awaiting_payout")
        .otherwise("settled")
    )
    return orders.join(sums, "name", "left").select(
        "order_id",
        "name",
        "currency",
        value.cast(MONEY).alias("order_value"),
        *[money_or_zero(c).alias(c) for c in ("charged", "refunded", "paid_out", "invoiced")],
        stage.alias("stage"),
    )
