"""Whole runs: the jobs plus the files and change sets they leave behind.

Each run writes its outputs in a safe order: export files commit first and
change sets that mark work as done (tags, progress) are written after, so a
failure can only cause a rerun, never a lost export.  Reruns are harmless:
tags and progress make the next run skip finished work, and stock settings
are absolute quantities.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.workspace import Workspace
from storeledger.plans import catalog as catalog_plans
from storeledger.plans import costing, inventory, orders
from storeledger.plans import rest_orders as rest
from storeledger.sinks.files import (
    append_new_rows,
    write_export_csv,
    write_keyed_table,
    write_quarantine,
    write_raw_dump,
    write_sheet,
)
from storeledger.sources.stock_feed import rejected_lines
from storeledger.sources.tables import read_parquet_if_present


def invoice_run(
    store_orders: DataFrame,
    holidays: DataFrame,
    as_of,
    run_date,
    out_path: str,
    run_ts: str,
    days: int = 6,
) -> dict[str, DataFrame]:
    """Write the invoicing export, then the tag change set for its orders."""
    picked = orders.current_orders_where(
        store_orders, as_of, lambda cur: orders.invoice_eligible(cur, holidays, as_of, run_date, days)
    ).cache()
    export = orders.export_lines(picked, orders.INVOICE)
    write_export_csv(export, orders.INVOICE_LAYOUT, os.path.join(out_path, "export"), run_ts=run_ts)
    tags = orders.tag_changes(picked)
    tags.write.mode("overwrite").parquet(os.path.join(out_path, "tags", f"run_ts={run_ts}"))
    picked.unpersist()
    return {"export": export, "tags": tags}


def order_export_run(
    rest_orders: DataFrame,
    catalog: DataFrame,
    as_of,
    out_path: str,
    run_ts: str,
    picking_days: int | None = 2,
    accounting_days: int | None = 3,
    dump_days: int | None = 7,
) -> DataFrame:
    """Write the picking, accounting and raw dump files of REST orders; report what each holds.

    Every export has a current file and a copy stamped ``run_ts``; one without
    rows writes no file.  The report has a row per export with the orders, rows
    and units counted in the current file as read back.
    """
    spark = rest_orders.sparkSession
    work = Workspace(spark, "order-exports")

    def export(name: str, plan, picks, days: int | None, write) -> DataFrame:
        picked = rest.current_rest_orders_where(rest_orders, as_of, lambda c: picks(c, as_of, days))
        rows = work.keep(plan(picked, catalog, as_of, days))
        written = None if rows.isEmpty() else write(rows, os.path.join(out_path, name))
        work.discard(rows)
        if written is None:
            written = spark.createDataFrame([], "order_key string, quantity int")
        return written.agg(
            F.lit(name).alias("export"),
            F.count_distinct("order_key").alias("orders"),
            F.count(F.lit(1)).alias("file_rows"),
            F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("units"),
        )

    def layout_file(layout, header: bool):
        def write(rows: DataFrame, path: str) -> DataFrame:
            write_export_csv(rows, layout, path, run_ts=run_ts, header=header)
            schema = ", ".join(f"{name} string" for name, _ in layout)
            back = spark.read.schema(schema).option("header", header).csv(os.path.join(path, "current"))
            return back.withColumnRenamed("order_number", "order_key")

        return write

    def dump_files(rows: DataFrame, path: str) -> DataFrame:
        for folder in ("current", os.path.join("archive", f"run_ts={run_ts}")):
            write_raw_dump(rows, os.path.join(path, folder))
        back = spark.read.schema(rows.schema).json(os.path.join(path, "current", "json"))
        return back.withColumnRenamed("order_id", "order_key")

    picking = layout_file([(c, c) for c in rest.PICKING_COLUMNS], header=False)
    accounting = layout_file(orders.ACCOUNTING_LAYOUT, header=True)
    return (
        export("picking", rest.picking_export, rest.picking_orders, picking_days, picking)
        .union(export("accounting", rest.accounting_export_rest, rest.accounting_orders, accounting_days, accounting))
        .union(export("dump", rest.paid_order_dump, rest.paid_dump_orders, dump_days, dump_files))
    )


def stock_sync_run(
    drop: DataFrame,
    catalog: DataFrame,
    control_lists: DataFrame,
    out_path: str,
    through_index: bool = False,
) -> dict[str, DataFrame]:
    """Quarantine rejects, write settings, missing barcodes and summary, archive the drop.

    ``through_index`` resolves each barcode to the single item the barcode
    index holds instead of every item carrying it.
    """
    write_quarantine(rejected_lines(drop), os.path.join(out_path, "rejects"))
    if through_index:
        changes = inventory.cached_stock_changes(drop, catalog, control_lists)
    else:
        changes = inventory.stock_changes(drop, catalog, control_lists)
    changes.write.mode("overwrite").parquet(os.path.join(out_path, "changes"))
    missing = inventory.missing_barcodes(drop, catalog)
    write_sheet(
        missing.repartition("file_name").sortWithinPartitions("file_name", "line_no"),
        [("file_name", "file_name"), ("line_no", "line_no"), ("barcode", "barcode")],
        os.path.join(out_path, "missing"),
    )
    summary = inventory.stock_run_summary(drop, catalog)
    summary.write.mode("overwrite").json(os.path.join(out_path, "summary"))
    (
        drop.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(os.path.join(out_path, "archive"))
    )
    return {"changes": changes, "missing": missing, "summary": summary}


def stock_audit_run(
    drop: DataFrame, catalog: DataFrame, control_lists: DataFrame, out_path: str
) -> dict[str, DataFrame]:
    """Missing-stock report, zero-out change set and the audit summary."""
    if drop.isEmpty():
        raise ValueError("the on-hand drop is empty; refusing to zero out stock against it")
    audit = inventory.stale_stock(drop, catalog, control_lists).cache()
    report = inventory.missing_stock_report(audit)
    report.write.mode("overwrite").option("header", "true").csv(os.path.join(out_path, "missing_stock"))
    zero = inventory.zero_out_changes(drop, catalog, control_lists)
    zero.write.mode("overwrite").parquet(os.path.join(out_path, "zero_out"))
    summary = inventory.audit_summary(audit, drop)
    summary.write.mode("overwrite").json(os.path.join(out_path, "summary"))
    inventory.audit_item_lines(audit).write.mode("overwrite").json(os.path.join(out_path, "items"))
    audit.unpersist()
    return {"audit": audit, "report": report, "zero_out": zero, "summary": summary}


def cost_import_run(
    cost_sheet: DataFrame,
    catalog: DataFrame,
    control_lists: DataFrame,
    progress_path: str,
    out_path: str,
) -> dict[str, DataFrame]:
    """Cost change set and not-found sheet, then the progress list is extended.

    Keys finished in earlier runs (the hand-kept list plus the progress table
    at ``progress_path``) are skipped, so a rerun after a stop resumes.
    """
    stored = read_parquet_if_present(cost_sheet.sparkSession, progress_path)
    lists = control_lists
    if stored is not None:
        lists = control_lists.unionByName(
            stored.select(
                F.lit(costing.COST_PROGRESS).alias("list_name"),
                F.lit(0).alias("line_no"),
                F.concat_ws(",", "style", "colour").alias("line"),
            )
        )
    parsed = costing.parse_cost_sheet(cost_sheet)
    write_quarantine(parsed.filter(~F.col("valid")), os.path.join(out_path, "quarantine"))
    changes = costing.cost_import(cost_sheet, catalog, lists)
    changes.write.mode("overwrite").parquet(os.path.join(out_path, "changes"))
    not_found = costing.cost_not_found(cost_sheet, catalog, lists)
    not_found.write.mode("overwrite").option("header", "true").csv(os.path.join(out_path, "not_found"))
    done = costing.cost_progress_next(cost_sheet, catalog, lists)
    progress = append_new_rows(done, progress_path, ["style", "colour"])
    return {"changes": changes, "not_found": not_found, "progress": progress}


def barcode_index_run(catalog: DataFrame, index_path: str) -> DataFrame:
    """Merge the catalog into the persistent barcode index.

    The index is kept as numbered versions (``index_path/version=<n>``); a
    run reads the newest version, upserts the catalog and writes the next
    version with a ``change`` flag per entry (inserted, changed, unchanged).
    Entries are never deleted, and older versions stay readable.
    """
    session = catalog.sparkSession
    versions = read_parquet_if_present(session, index_path)
    newest = None if versions is None else versions.agg(F.max("version").alias("v")).first()["v"]
    if newest is None:
        merged = catalog_plans.upsert_barcode_index(None, catalog)
        version = 1
    else:
        current = versions.filter(F.col("version") == newest).drop("version", "change")
        merged = catalog_plans.upsert_barcode_index(current, catalog)
        version = int(newest) + 1
    merged.write.mode("overwrite").parquet(os.path.join(index_path, f"version={version}"))
    return session.read.parquet(os.path.join(index_path, f"version={version}"))


def order_reports_run(store_orders: DataFrame, as_of, out_path: str, k: int = 20) -> dict[str, DataFrame]:
    """Current order state written once, then every order report read from it.

    The latest-version shuffle runs a single time: the current orders are
    written as a table keyed by id (nested lists included) and the line
    facts, total checks, unresolved-barcode counts, top sellers and value
    quantiles are all computed from that table.
    """
    state_path = os.path.join(out_path, "current_orders")
    write_keyed_table(orders.current_orders_full(store_orders, as_of), state_path, "id")
    current = store_orders.sparkSession.read.parquet(state_path)
    reports = {
        "order_line_facts": orders.order_line_facts(current),
        "order_total_mismatches": orders.order_total_mismatches(current),
        "unresolved_line_barcodes": orders.unresolved_line_barcodes(current),
        "top_selling_barcodes": orders.top_selling_barcodes(current, k),
        "order_value_quantiles": orders.order_value_quantiles(current),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(os.path.join(out_path, name))
    return {"current_orders": current, **reports}
