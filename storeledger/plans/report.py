"""Payout reconciliation report: every sheet of one run, as tables.

The report for a date range holds the payout overview, a breakdown and a
detail sheet per payout, the refund explanations and the ERP comparison.
Each sheet is a DataFrame; ``write_payout_report`` writes them as CSV
folders (breakdown and detail split into one folder per payout), and
``report_summary`` states what the run contains per sheet and payout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.workspace import Workspace
from storeledger.plans import payouts as pay
from storeledger.plans import refunds
from storeledger.sinks.files import write_sheet


def payout_reconciliation_report(
    payouts: DataFrame,
    balance_txns: DataFrame,
    refund_docs: DataFrame,
    erp_receivables: DataFrame,
    start=None,
    end=None,
    stage_path: str | None = None,
) -> dict[str, DataFrame]:
    """Every sheet of one run as a DataFrame.

    With ``stage_path`` the deduplicated ledger is written there once
    and all sheets read it, instead of each sheet deduplicating the ledger again.
    """
    chosen = pay.payouts_between(payouts, start, end)
    if stage_path is not None:
        staged = os.path.join(stage_path, "ledger")
        pay.ledger(balance_txns).write.mode("overwrite").parquet(staged)
        balance_txns = balance_txns.sparkSession.read.parquet(staged)
    refund_rows = refunds.refund_details(chosen, balance_txns, refund_docs, keep_order_keys=True)
    return {
        "overview": pay.payout_overview(chosen),
        "breakdown": pay.payout_breakdown(chosen),
        "detail": pay.payout_detail(chosen, balance_txns),
        "refunds": refund_rows.drop(*refunds.ORDER_KEYS),
        "comparison": pay.invoice_comparison(chosen, balance_txns, refund_rows, erp_receivables),
    }


SHEET_LABELS = {
    "overview": pay.OVERVIEW_LABELS,
    "breakdown": pay.BREAKDOWN_LABELS,
    "detail": pay.DETAIL_LABELS,
    "refunds": refunds.REFUND_LABELS,
    "comparison": pay.COMPARISON_LABELS,
}
PER_PAYOUT = {"breakdown", "detail"}
# Dates in report sheets are written month first.
REPORT_DATE_FORMAT = "MM/dd/yyyy"


def write_payout_report(sheets: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Writes every sheet; returns them as tables that need no second look at the ledger."""
    written = {}
    for name, df in sheets.items():
        written[name] = Workspace(df.sparkSession, f"report-{name}").keep(df)
        write_sheet(
            written[name],
            SHEET_LABELS[name],
            os.path.join(path, name),
            per="payout_id" if name in PER_PAYOUT else None,
            date_format=REPORT_DATE_FORMAT,
        )
    return written


def report_summary(sheets: dict[str, DataFrame]) -> DataFrame:
    """Rows and money total per sheet and payout (comparison rows have no payout)."""
    amount_col = {
        "overview": "total",
        "breakdown": "total",
        "detail": "net",
        "refunds": "refund_amount_t",
        "comparison": "difference",
    }
    parts = []
    for name, df in sheets.items():
        payout = F.col("payout_id") if "payout_id" in df.columns else F.lit(None).cast("string")
        parts.append(
            df.select(
                F.lit(name).alias("sheet"),
                payout.alias("payout_id"),
                F.col(amount_col[name]).cast("decimal(18,2)").alias("amount"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("sheet", "payout_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(18,2)").alias("amount_total")
    )
