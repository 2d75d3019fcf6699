"""Writers round-trip: what is written reads back as the same rows."""

from __future__ import annotations

import glob
import os

from storeledger import jobs
from storeledger.plans import orders, report, rest_orders
from storeledger.sinks.files import write_export_csv, write_keyed_table, write_raw_dump, write_sheet
from storeledger.sources.tables import read_table


def _csv_lines(folder):
    out = []
    for p in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(p, encoding="utf-8") as f:
            out.append(f.read())
    return out


def test_invoice_export_csv_round_trip(spark, sf001, scratch_dir):
    df = jobs.invoice_export(spark, sf001)
    wrote = write_export_csv(df, orders.INVOICE_LAYOUT, scratch_dir, run_ts="20250101-000000")
    assert wrote
    back = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "current"))
    assert back.columns == [label for _, label in orders.INVOICE_LAYOUT]
    assert back.count() == df.count()
    texts = _csv_lines(os.path.join(scratch_dir, "current"))
    assert all("\r" not in t for t in texts)
    # Each order's lines are contiguous and in order inside one file.
    for t in texts:
        rows = [r.split(",") for r in t.strip().split("\n")[1:] if r]
        seen = []
        for r in rows:
            if not seen or seen[-1] != r[0]:
                assert r[0] not in seen
                seen.append(r[0])
    amounts = back.select("Subtotal Price").collect()
    assert all("." in r[0] and len(r[0].split(".")[1]) == 2 for r in amounts)
    assert os.path.isdir(os.path.join(scratch_dir, "archive", "run_ts=20250101-000000"))


def test_picking_writes_no_file_when_empty(spark, sf001, scratch_dir):
    df = jobs.picking_export(spark, sf001, days=0)
    assert df.count() == 0
    layout = [(c, c) for c in rest_orders.PICKING_COLUMNS]
    assert write_export_csv(df, layout, scratch_dir, header=False, order_key=None, skip_empty=True) is False
    assert not os.path.exists(os.path.join(scratch_dir, "current"))


def test_picking_csv_is_headerless(spark, sf001, scratch_dir):
    df = jobs.picking_export(spark, sf001, days=30)
    layout = [(c, c) for c in rest_orders.PICKING_COLUMNS]
    write_export_csv(df, layout, scratch_dir, header=False, order_key="order_number", skip_empty=True)
    back = spark.read.csv(os.path.join(scratch_dir, "current"))
    assert back.count() == df.count() > 0
    assert len(back.columns) == 4


def test_raw_dump_round_trip(spark, sf001, scratch_dir):
    df = jobs.paid_order_dump(spark, sf001, days=30)
    write_raw_dump(df, scratch_dir)
    back = spark.read.schema(df.schema).json(os.path.join(scratch_dir, "json"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    flat = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "csv"))
    assert flat.count() == df.count()


def test_keyed_table_round_trip(spark, sf001, scratch_dir):
    full = orders.current_orders_full(read_table(spark, sf001, "store_orders"))
    write_keyed_table(full, scratch_dir, "id")
    back = spark.read.parquet(scratch_dir)
    assert back.columns == full.columns
    assert back.count() == full.count() == back.select("id").distinct().count()


def test_payout_report_sheets(spark, sf001, scratch_dir):
    t = {n: read_table(spark, sf001, n) for n in ("payouts", "balance_txns", "refund_docs", "erp_receivables")}
    sheets = report.payout_reconciliation_report(t["payouts"], t["balance_txns"], t["refund_docs"], t["erp_receivables"])
    report.write_payout_report(sheets, scratch_dir)
    detail_dirs = glob.glob(os.path.join(scratch_dir, "detail", "payout_id=*"))
    assert len(detail_dirs) == t["payouts"].count()
    head = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "comparison"))
    assert head.columns == [label for _, label in report.SHEET_LABELS["comparison"]]


def test_files_of_a_sheet_depend_on_its_rows(spark, scratch_dir):
    """A payout gets one file however many tasks hold its rows; a large one and those sent along with it get several."""
    rows = spark.range(60_000).selectExpr("if(id < 59000, 'big', concat('p', id % 20)) as payout", "uuid() as note").repartition(40)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "500k")
    try:
        write_sheet(rows, [("note", "Note")], scratch_dir, per="payout")
    finally:
        spark.conf.set(size, before)
    files = {d: len(glob.glob(os.path.join(scratch_dir, f"payout={d}", "part-*"))) for d in ("big", *(f"p{i}" for i in range(20)))}
    assert 1 < files["big"] < 20 and sorted(files.values())[-5] == 1
    assert spark.read.option("header", "true").csv(scratch_dir).count() == 60_000


def test_report_dates_are_month_first(spark, sf001, scratch_dir):
    t = {n: read_table(spark, sf001, n) for n in ("payouts", "balance_txns", "refund_docs", "erp_receivables")}
    sheets = report.payout_reconciliation_report(t["payouts"], t["balance_txns"], t["refund_docs"], t["erp_receivables"])
    report.write_payout_report({"overview": sheets["overview"]}, scratch_dir)
    dates = [r[0] for r in spark.read.option("header", "true").csv(os.path.join(scratch_dir, "overview")).select("Payout Date").collect()]
    assert dates and all(len(d) == 10 and d[2] == "/" and d[5] == "/" for d in dates)


def test_staged_report_matches_unstaged(spark, sf001, scratch_dir):
    t = {n: read_table(spark, sf001, n) for n in ("payouts", "balance_txns", "refund_docs", "erp_receivables")}
    args = (t["payouts"], t["balance_txns"], t["refund_docs"], t["erp_receivables"])
    plain = report.report_summary(report.payout_reconciliation_report(*args))
    staged = report.report_summary(report.payout_reconciliation_report(*args, stage_path=scratch_dir))
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, staged.collect()))
