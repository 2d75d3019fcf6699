"""Plan checks: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from storeledger import jobs

BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith(("_", "stream_"))
    and name not in {"refund_propensity", "payout_reconciliation_report"}
)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_cartesian(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_current_orders_pushes_filter_and_limits_before_shuffle(spark, sf0001):
    text = plan_text(jobs.current_orders(spark, sf0001))
    assert "PushedFilters: [IsNotNull(landed_at), LessThanOrEqual(landed_at" in text
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.web_receivables(spark, sf0001))
    assert "ReadSchema: struct<ADDEBR:string,ADSLD:int,ADDEBA:decimal(18,2),ADREFN:string>" in text
    assert "PushedFilters: [IsNotNull(ADSLD), EqualTo(ADSLD,120)]" in text
    text = plan_text(jobs.payout_cashflow_monthly(spark, sf0001))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert ",gross:" not in schema and "<gross:" not in schema and "refunds_fee_gross" not in schema


def test_invoice_export_filters_orders_before_shuffling_their_lines(spark, sf0001):
    text = plan_text(jobs.invoice_export(spark, sf0001))
    wide = [scan for scan in text.split("Scan parquet")[1:] if "line_items:" in scan.split("ReadSchema:")[-1][:2000]]
    assert wide and all("EqualTo(financial_status,PAID)" in scan for scan in wide)
