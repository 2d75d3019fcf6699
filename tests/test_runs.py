"""Whole runs: outputs land, reruns skip finished work, bad CSV lines are handled."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from storeledger import jobs
from storeledger.plans import catalog, runs
from storeledger.sources.control_lists import holiday_dates
from storeledger.sources.legacy_csv import read_legacy_csv
from storeledger.sources.stock_feed import drop_lines, newest_drop_time
from storeledger.sources.tables import read_table

AS_OF = "2025-12-20T12:00:00Z"


def test_invoice_run_then_rerun_with_tags_exports_nothing(spark, sf001, scratch_dir):
    so = read_table(spark, sf001, "store_orders")
    holidays = holiday_dates(read_table(spark, sf001, "control_lists"))
    out = runs.invoice_run(so, holidays, AS_OF, "2025-12-20", scratch_dir, "run1", days=30)
    tagged = spark.read.parquet(os.path.join(scratch_dir, "tags", "run_ts=run1"))
    n = tagged.count()
    assert n > 0 and n == out["export"].select("order_id").distinct().count() + (
        tagged.join(out["export"].select("order_id").distinct(), "order_id", "left_anti").count()
    )
    # The storefront applies the tags; the next landing carries them.
    applied = (
        so.join(tagged.select(F.col("order_id").alias("id"), "tags_after"), "id")
        .withColumn("tags", F.col("tags_after"))
        .withColumn("landed_at", F.lit(dt.datetime(2025, 12, 20, 11, 0, 0)))
        .drop("tags_after")
        .dropDuplicates(["id"])
    )
    again = runs.invoice_run(so.unionByName(applied), holidays, AS_OF, "2025-12-20", scratch_dir, "run2", days=30)
    assert again["export"].count() == 0


def test_stock_sync_run_is_repeatable(spark, sf001, scratch_dir):
    feed = read_table(spark, sf001, "stock_feed")
    drop = drop_lines(feed, newest_drop_time(feed))
    cat = catalog.variant_dimension(read_table(spark, sf001, "variants"))
    cl = read_table(spark, sf001, "control_lists")
    runs.stock_sync_run(drop, cat, cl, scratch_dir)
    first = sorted(map(repr, spark.read.parquet(os.path.join(scratch_dir, "changes")).collect()))
    runs.stock_sync_run(drop, cat, cl, scratch_dir)
    second = sorted(map(repr, spark.read.parquet(os.path.join(scratch_dir, "changes")).collect()))
    assert first == second and len(first) == jobs.stock_sync(spark, sf001).count()
    archived = spark.read.parquet(os.path.join(scratch_dir, "archive"))
    assert archived.count() == drop.count()
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects"))
    assert rejects.count() == drop.count() - jobs.parse_stock_feed(spark, sf001).join(
        drop.select("file_name", "line_no"), ["file_name", "line_no"]
    ).filter("accepted").count()


def test_cost_import_run_resumes(spark, sf001, scratch_dir):
    sheet = read_table(spark, sf001, "cost_sheet")
    cat = catalog.variant_dimension(read_table(spark, sf001, "variants"))
    cl = read_table(spark, sf001, "control_lists")
    progress = os.path.join(scratch_dir, "progress")
    first = runs.cost_import_run(sheet, cat, cl, progress, os.path.join(scratch_dir, "r1"))
    assert first["changes"].count() == jobs.cost_import(spark, sf001).count() > 0
    saved = spark.read.parquet(progress)
    assert saved.count() == saved.distinct().count() == jobs.cost_progress_next(spark, sf001).count()
    second = runs.cost_import_run(sheet, cat, cl, progress, os.path.join(scratch_dir, "r2"))
    assert second["changes"].count() == 0
    assert spark.read.parquet(progress).count() == saved.count()


def test_stock_audit_run_outputs(spark, sf001, scratch_dir):
    feed = read_table(spark, sf001, "stock_feed")
    drop = drop_lines(feed, newest_drop_time(feed))
    cat = catalog.variant_dimension(read_table(spark, sf001, "variants"))
    cl = read_table(spark, sf001, "control_lists")
    out = runs.stock_audit_run(drop, cat, cl, scratch_dir)
    summary = out["summary"].first()
    assert summary["zeroed_count"] == out["report"].count()
    assert summary["priority"] == ("high" if summary["zeroed_count"] > 0 else "normal")
    report = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "missing_stock"))
    assert report.columns == ["SKU", "Barcode", "Original Inventory Quantity"]


def test_legacy_csv_skips_long_lines_keeps_short(spark, scratch_dir):
    # An invented legacy export with one short and one over-long line.
    with open(os.path.join(scratch_dir, "sales_order.csv"), "w") as f:
        f.write('entity_id,increment_id,grand_total\n1,100000001,10.5000\n2,100000002\n3,100000003,1.0,extra\n4,"1000,4",2.0\n')
    rows = sorted(tuple(r) for r in read_legacy_csv(spark, scratch_dir).collect())
    assert rows == [("1", "100000001", "10.5000"), ("2", "100000002", None), ("4", "1000,4", "2.0")]


def test_barcode_index_run_versions(spark, sf001, scratch_dir):
    cat = catalog.variant_dimension(read_table(spark, sf001, "variants"))
    first = runs.barcode_index_run(cat, scratch_dir)
    assert first.filter("change = 'inserted'").count() == first.count() > 0
    second = runs.barcode_index_run(cat, scratch_dir)
    assert second.filter("change != 'unchanged'").count() == 0
    # A barcode moves to another item in a later catalog: the entry changes.
    row = cat.filter("barcode is not null and trim(barcode) != ''").orderBy("variant_id").first()
    moved = cat.withColumn(
        "inventory_item_id",
        F.when(F.col("variant_id") == row["variant_id"], F.lit("gid://store/InventoryItem/1")).otherwise(F.col("inventory_item_id")),
    )
    third = runs.barcode_index_run(moved, scratch_dir)
    assert third.filter("change = 'changed'").count() >= 1
    assert third.count() == first.count()


def test_cached_stock_sync_run(spark, sf001, scratch_dir):
    feed = read_table(spark, sf001, "stock_feed")
    drop = drop_lines(feed, newest_drop_time(feed))
    cat = catalog.variant_dimension(read_table(spark, sf001, "variants"))
    cl = read_table(spark, sf001, "control_lists")
    runs.stock_sync_run(drop, cat, cl, scratch_dir, through_index=True)
    got = spark.read.parquet(os.path.join(scratch_dir, "changes"))
    assert got.count() == jobs.stock_sync_cached(spark, sf001).count()
    assert got.count() == got.select("barcode").distinct().count()


def test_latest_feed_files_by_modification_time(spark, scratch_dir):
    import time

    from storeledger.sources.stock_feed import latest_feed_files

    # Invented archived feed files; the second is written later.
    older = os.path.join(scratch_dir, "onhand_1.csv")
    newer = os.path.join(scratch_dir, "onhand_2.csv")
    with open(older, "w") as f:
        f.write("001,1\n")
    os.utime(older, (time.time() - 3600, time.time() - 3600))
    with open(newer, "w") as f:
        f.write("002,2\n003,x\n")
    rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in latest_feed_files(spark, scratch_dir).collect())
    assert rows == [("onhand_2.csv", 1, "002,2"), ("onhand_2.csv", 2, "003,x")]
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with open(os.path.join(empty, "notes.txt"), "w") as f:
        f.write("not a feed\n")
    import pytest

    with pytest.raises(Exception):
        latest_feed_files(spark, empty).collect()


def test_order_reports_run_matches_jobs(spark, sf001, scratch_dir):
    so = read_table(spark, sf001, "store_orders")
    as_of = so.agg(F.max("landed_at")).first()[0]
    out = runs.order_reports_run(so, as_of, scratch_dir)
    for name in ("order_line_facts", "order_total_mismatches", "unresolved_line_barcodes", "top_selling_barcodes"):
        written = spark.read.parquet(os.path.join(scratch_dir, name))
        assert sorted(map(repr, written.collect())) == sorted(map(repr, getattr(jobs, name)(spark, sf001).collect())), name
    assert out["current_orders"].count() == jobs.current_orders(spark, sf001).count()


def test_order_files_keep_lines_in_order(spark, sf001, scratch_dir):
    """Files are read back with a shuffled catalog join; counts match the rows of the exports."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        report = jobs.order_export_run(spark, sf001, out_path=scratch_dir, run_ts="20260301-000000").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    counts = {r["export"]: r for r in report}
    as_of = "2026-03-01T00:00:00Z"
    for name, job in (
        ("picking", jobs.picking_export),
        ("accounting", jobs.accounting_export_rest),
        ("dump", jobs.paid_order_dump),
    ):
        rows = job(spark, sf001, as_of=as_of, days=None).collect()
        key = "order_id" if name == "dump" else "order_number"
        assert counts[name]["file_rows"] == len(rows) > 0
        assert counts[name]["orders"] == len({r[key] for r in rows})
        assert counts[name]["units"] == sum(r["quantity"] or 0 for r in rows)
    expected = {}
    orders = spark.read.parquet(os.path.join(sf001, "rest_orders.parquet"))
    for row in orders.orderBy("landed_at").select("order_number", "line_items").collect():
        expected[str(row["order_number"])] = [str(line["quantity"]) for line in row["line_items"]]
    seen = {}
    for path in glob.glob(os.path.join(scratch_dir, "picking", "current", "part-*")):
        last = None
        with open(path, encoding="utf-8") as lines:
            for number, _, quantity, _ in csv.reader(lines):
                assert number == last or number not in seen
                seen.setdefault(number, []).append(quantity)
                last = number
    assert seen == {number: expected[number] for number in seen}
    for path in glob.glob(os.path.join(scratch_dir, "dump", "archive", "*", "json", "part-*")):
        with open(path, encoding="utf-8") as lines:
            rows = [json.loads(line) for line in lines]
        for row, after in zip(rows, rows[1:], strict=False):
            same = row["order_id"] == after["order_id"]
            assert same != (row["row_kind"] == "order")
            assert not same or after["row_kind"] == "order" or after["line_pos"] == row["line_pos"] + 1
