"""Payouts: overview, breakdown, detail, ledger checks and ERP comparison.

Payouts are few (one per settlement); the ledger and ERP receivables are the
large inputs.  Joins between the ledger and payouts are left to the planner
(the payout side is small and is broadcast when its measured size allows);
ledger-to-ERP comparisons shuffle on the order reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import (
    MONEY,
    after_last_slash,
    instant,
    last_chars,
    money_or_zero,
    strip_hash,
    strip_ws,
    written_date,
    zero_money,
)

WEB_CUSTOMER = 120
NO_ORDER = "N/A"


def payouts_between(payouts: DataFrame, start=None, end=None) -> DataFrame:
    """Payouts issued from ``start`` to ``end`` inclusive (dates; None = open)."""
    day = written_date("issued_at")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(str(start)).cast("date"))
    if end is not None:
        cond = cond & (day <= F.lit(str(end)).cast("date"))
    return payouts.filter(cond)


def ledger(balance_txns: DataFrame) -> DataFrame:
    """The balance ledger with repeated page rows collapsed (equal ids are copies)."""
    return balance_txns.distinct()


def payout_overview(payouts: DataFrame) -> DataFrame:
    """One row per payout; absent summary amounts are 0."""
    return payouts.select(
        written_date("issued_at").alias("payout_date"),
        last_chars("id", 10).alias("payout_id"),
        "status",
        money_or_zero("charges_gross").alias("charges"),
        money_or_zero("refunds_fee_gross").alias("refunds"),
        money_or_zero("adjustments_gross").alias("adjustments"),
        money_or_zero("reserved_funds_gross").alias("reserved_funds"),
        money_or_zero("charges_fee").alias("fees"),
        money_or_zero("retried_payouts_gross").alias("retried_amount"),
        F.col("net").cast(MONEY).alias("total"),
        "currency",
    )


OVERVIEW_LABELS = [
    ("payout_date", "Payout Date"),
    ("payout_id", "Payout ID"),
    ("status", "Status"),
    ("charges", "Charges"),
    ("refunds", "Refunds"),
    ("adjustments", "Adjustments"),
    ("reserved_funds", "Reserved Funds"),
    ("fees", "Fees"),
    ("retried_amount", "Retired Amount"),
    ("total", "Total"),
    ("currency", "Currency"),
]


def payout_breakdown(payouts: DataFrame) -> DataFrame:
    """Charges, Refunds and Adjustments rows per payout; only Charges has fees."""
    charges = money_or_zero("charges_gross")
    fee = money_or_zero("charges_fee")
    refunds = money_or_zero("refunds_fee_gross")
    adjustments = money_or_zero("adjustments_gross")
    rows = F.array(
        F.struct(F.lit("Charges").alias("category"), charges.alias("gross"), fee.alias("fees"),
                 (charges - fee).cast(MONEY).alias("total")),
        F.struct(F.lit("Refunds").alias("category"), refunds.alias("gross"), zero_money().alias("fees"),
                 refunds.alias("total")),
        F.struct(F.lit("Adjustments").alias("category"), adjustments.alias("gross"),
                 zero_money().alias("fees"), adjustments.alias("total")),
    )
    return payouts.select(last_chars("id", 10).alias("payout_id"), F.inline(rows))


BREAKDOWN_LABELS = [
    ("payout_id", "Payout ID"),
    ("category", "Category"),
    ("gross", "Gross"),
    ("fees", "Fees"),
    ("total", "Total"),
]


def payout_txns(payouts: DataFrame, txns: DataFrame) -> DataFrame:
    """Ledger rows assigned to the given payouts (equi join on the full id)."""
    p = payouts.select(
        F.col("id").alias("payout_id"),
        F.col("issued_at").alias("_issued_at"),
        F.col("currency").alias("_payout_currency"),
    )
    return txns.join(p, "payout_id")


def payout_detail(payouts: DataFrame, balance_txns: DataFrame) -> DataFrame:
    """Ledger transactions paid out in the given payouts, transfers excluded."""
    rows = payout_txns(payouts, ledger(balance_txns.filter(F.col("type") != "TRANSFER")))
    return rows.select(
        last_chars("payout_id", 10).alias("payout_id"),
        written_date("transaction_date").alias("transaction_date"),
        "type",
        F.coalesce(strip_hash("order_name"), F.lit(NO_ORDER)).alias("order_ref"),
        money_or_zero("amount").alias("amount"),
        money_or_zero("fee").alias("fee"),
        money_or_zero("net").alias("net"),
        F.col("_payout_currency").alias("currency"),
        after_last_slash("id").alias("transaction_id"),
    )


DETAIL_LABELS = [
    ("payout_id", "Payout ID"),
    ("transaction_date", "Transaction Date"),
    ("type", "Type"),
    ("order_ref", "Order"),
    ("amount", "Amount"),
    ("fee", "Fee"),
    ("net", "Net"),
    ("currency", "Currency"),
    ("transaction_id", "Transaction ID"),
]


def payout_cashflow_monthly(payouts: DataFrame) -> DataFrame:
    """Cash per issue month and currency, split into paid and not yet paid."""
    return (
        payouts.select(
            F.substring("issued_at", 1, 7).alias("month"),
            "currency",
            "status",
            money_or_zero("net").alias("net"),
            money_or_zero("charges_gross").alias("charges_gross"),
            money_or_zero("charges_fee").alias("charges_fee"),
        )
        .groupBy("month", "currency")
        .agg(
            F.count(F.lit(1)).alias("payouts"),
            F.sum("net").cast(MONEY).alias("net"),
            F.coalesce(F.sum(F.when(F.col("status") == "PAID", F.col("net"))), F.lit(0))
            .cast(MONEY)
            .alias("paid_net"),
            F.sum("charges_gross").cast(MONEY).alias("charges_gross"),
            F.sum("charges_fee").cast(MONEY).alias("charges_fee"),
        )
    )


def payout_ledger_check(payouts: DataFrame, balance_txns: DataFrame) -> DataFrame:
    """Each payout's stated net and charges against its ledger rows."""
    sums = (
        ledger(balance_txns.filter((F.col("type") != "TRANSFER") & F.col("payout_id").isNotNull()))
        .groupBy("payout_id")
        .agg(
            F.sum("net").alias("_net"),
            F.sum(F.when(F.col("type") == "CHARGE", F.col("amount"))).alias("_charges"),
            F.count(F.lit(1)).alias("_count"),
        )
    )
    p = payouts.select(F.col("id").alias("payout_id"), "net", "charges_gross")
    j = p.join(sums, "payout_id", "left")
    ledger_net = F.coalesce(F.col("_net"), F.lit(0)).cast(MONEY)
    ledger_charges = F.coalesce(F.col("_charges"), F.lit(0)).cast(MONEY)
    charges = money_or_zero("charges_gross")
    return j.select(
        "payout_id",
        F.col("net").cast(MONEY).alias("net"),
        ledger_net.alias("ledger_net"),
        (F.col("net") - ledger_net).cast(MONEY).alias("net_difference"),
        charges.alias("charges_gross"),
        ledger_charges.alias("ledger_charges"),
        (charges - ledger_charges).cast(MONEY).alias("charges_difference"),
        F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias("txn_count"),
    )


# --------------------------------------------------------------------------
# ERP receivables
# --------------------------------------------------------------------------


def web_receivables(erp_receivables: DataFrame, customer: int = WEB_CUSTOMER) -> DataFrame:
    """One customer's ERP invoice rows with trimmed reference and invoice number."""
    return erp_receivables.filter(F.col("ADSLD") == F.lit(customer)).select(
        strip_ws("ADDEBR").alias("order_ref"),
        F.col("ADDEBA").cast(MONEY).alias("amount"),
        strip_ws("ADREFN").alias("invoice_no"),
    )


def duplicate_erp_invoices(erp_receivables: DataFrame, customer: int = WEB_CUSTOMER) -> DataFrame:
    """Web-store references carrying two or more ERP rows."""
    rows = web_receivables(erp_receivables, customer)
    grouped = rows.groupBy("order_ref").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("invoice_no")).alias("invoice_numbers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_amount"),
    )
    return grouped.filter(F.col("rows") >= 2)


def erp_invoice_gaps(
    balance_txns: DataFrame, erp_receivables: DataFrame, customer: int = WEB_CUSTOMER
) -> DataFrame:
    """Charged orders missing from the ERP and ERP invoices never charged."""
    charged = (
        ledger(balance_txns.filter((F.col("type") == "CHARGE") & F.col("order_name").isNotNull()))
        .select(strip_hash("order_name").alias("order_ref"), "amount")
        .groupBy("order_ref")
        .agg(F.sum("amount").cast(MONEY).alias("ledger_amount"))
    )
    erp = (
        web_receivables(erp_receivables, customer)
        .groupBy("order_ref")
        .agg(F.sum("amount").cast(MONEY).alias("erp_amount"), F.lit(True).alias("_in_erp"))
    )
    both = charged.join(erp, "order_ref", "full_outer")
    side = F.when(F.col("_in_erp").isNull(), "missing_in_erp").when(
        F.col("ledger_amount").isNull(), "not_in_ledger"
    )
    return (
        both.withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .select("order_ref", "side", "ledger_amount", "erp_amount")
    )


def last_charges(detail_with_order: DataFrame) -> DataFrame:
    """The last CHARGE per order reference (payout issue, instant, id order)."""
    order = F.struct("_issued_at", "_instant", "transaction_id")
    return (
        detail_with_order.filter(F.col("type") == "CHARGE")
        .groupBy("order_ref")
        .agg(F.max_by("amount", order).alias("original_amount"))
    )


def attach_invoice(charges: DataFrame, erp_receivables: DataFrame, customer: int = WEB_CUSTOMER) -> DataFrame:
    """First ERP row per order (lowest trimmed invoice number, then amount); none gives 0 and null."""
    erp = (
        web_receivables(erp_receivables, customer)
        .groupBy("order_ref")
        .agg(
            F.min_by(
                F.struct("invoice_no", "amount"),
                F.struct(F.col("invoice_no").isNull(), F.col("invoice_no"), F.col("amount")),
            ).alias("inv")
        )
    )
    j = charges.join(erp, "order_ref", "left")
    return j.select(
        "*",
        F.coalesce(F.col("inv.amount"), zero_money()).alias("erp_invoice_amount"),
        F.col("inv.invoice_no").alias("erp_invoice_no"),
    ).drop("inv")


def detail_for_comparison(payouts: DataFrame, balance_txns: DataFrame) -> DataFrame:
    """Charge rows of the payout detail with the ordering keys the comparison needs."""
    rows = payout_txns(payouts, ledger(balance_txns.filter(F.col("type") == "CHARGE")))
    return rows.select(
        F.coalesce(strip_hash("order_name"), F.lit(NO_ORDER)).alias("order_ref"),
        "type",
        money_or_zero("amount").alias("amount"),
        F.col("_issued_at"),
        instant("transaction_date").alias("_instant"),
        after_last_slash("id").alias("transaction_id"),
    )


def invoice_comparison(
    payouts: DataFrame,
    balance_txns: DataFrame,
    refund_rows: DataFrame,
    erp_receivables: DataFrame,
    customer: int = WEB_CUSTOMER,
) -> DataFrame:
    """What each charged order was finally paid against its ERP invoice.

    ``refund_rows`` are refund explanation rows carrying ``_issued_at`` and
    ``_instant`` ordering keys (see the refunds module).
    """
    charges = last_charges(detail_for_comparison(payouts, balance_txns))
    releases = (
        refund_rows.filter(F.col("upc") == "Auth Release")
        .groupBy(F.col("order_number").alias("order_ref"))
        .agg(
            F.max_by(
                "refund_amount_t", F.struct("_issued_at", "_instant", "transaction_id")
            ).alias("auth_release_amount")
        )
    )
    j = charges.join(releases, "order_ref", "left").withColumn(
        "auth_release_amount", F.coalesce("auth_release_amount", zero_money())
    )
    j = j.withColumn("total_amount", (F.col("original_amount") + F.col("auth_release_amount")).cast(MONEY))
    j = attach_invoice(j, erp_receivables, customer)
    return j.select(
        "order_ref",
        F.col("original_amount").cast(MONEY).alias("original_amount"),
        F.col("auth_release_amount").cast(MONEY).alias("auth_release_amount"),
        "total_amount",
        F.col("erp_invoice_amount").cast(MONEY).alias("erp_invoice_amount"),
        (F.col("total_amount") - F.col("erp_invoice_amount")).cast(MONEY).alias("difference"),
        "erp_invoice_no",
    )


COMPARISON_LABELS = [
    ("order_ref", "Order"),
    ("original_amount", "Original Amount"),
    ("auth_release_amount", "Auth Release Amount"),
    ("total_amount", "Total Amount"),
    ("erp_invoice_amount", "400 Invoice Amount"),
    ("difference", "Difference"),
    ("erp_invoice_no", "400 Invoice No."),
]
