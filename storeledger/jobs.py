"""Runnable jobs: each takes a Spark session and a table folder.

Every job reads the landed tables it needs from ``base_dir`` and returns the
result DataFrame (nothing is collected).  Run parameters have defaults
derived from the data itself, so a job can be pointed at any folder:

* ``as_of`` for state and look-back jobs is the newest order creation
  instant of the landing ("a run at the moment of the newest order"); jobs
  that describe the full current state use the newest landing instead.
* ``run_date`` is the UTC date of ``as_of``.
* payout jobs cover every payout (``start``/``end`` open).
* feed jobs use the newest drop.
* the product for ``product_variants`` is the first product in catalog order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.workspace import fresh_folder
from storeledger.functions.params import (
    newest_created_micros,
    newest_landing_micros,
    utc_date_of,
)
from storeledger.plans import catalog as cat
from storeledger.plans import cash_status, costing, inventory, migration, orders, payouts, refunds, rest_orders
from storeledger.plans import sales_tax, stock_movements, valuation
from storeledger.plans import requests as reqs
from storeledger.sources import control_lists as ctl
from storeledger.sources import stock_feed as feed
from storeledger.sources.tables import LandedTables, with_position


def _t(spark: SparkSession, base_dir: str) -> LandedTables:
    return LandedTables(spark, base_dir)


def _catalog(t: LandedTables) -> DataFrame:
    return cat.variant_dimension(t.variants)


def _store_as_of(t: LandedTables, as_of):
    return newest_created_micros(t.store_orders) if as_of is None else as_of


def _store_state_as_of(t: LandedTables, as_of):
    return newest_landing_micros(t.store_orders) if as_of is None else as_of


def _rest_as_of(t: LandedTables, as_of):
    return newest_created_micros(t.rest_orders) if as_of is None else as_of


def _run_date(as_of, run_date):
    """The given run date, else the UTC date of ``as_of``."""
    if run_date is not None:
        return run_date
    if isinstance(as_of, int):
        return utc_date_of(as_of)
    when = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return when.astimezone(dt.timezone.utc).date().isoformat()


def _drop(t: LandedTables, drop):
    return feed.newest_drop_time(t.stock_feed) if drop is None else drop


# ---------------------------------------------------------------- orders


def current_orders(spark, base_dir, as_of=None) -> DataFrame:
    """Current state of every storefront order: the latest landing per id at ``as_of``."""
    t = _t(spark, base_dir)
    return orders.current_orders(t.store_orders, _store_state_as_of(t, as_of))


def order_line_facts(spark, base_dir, as_of=None) -> DataFrame:
    """One row per line item of each current order, with its tax, discount and duty sums."""
    t = _t(spark, base_dir)
    cur = orders.current_orders_full(t.store_orders, _store_state_as_of(t, as_of))
    return orders.order_line_facts(cur)


def invoice_export(spark, base_dir, as_of=None, run_date=None, days=None) -> DataFrame:
    """Flagship invoicing export.

    Without arguments it is a backfill as of the newest landing with no
    look-back bound (``days=None``), so every eligible order is exported.
    """
    t = _t(spark, base_dir)
    so = t.store_orders
    if as_of is None:
        as_of = newest_landing_micros(so)
    profile = replace(orders.INVOICE, days=days)
    return orders.invoice_export(
        so, ctl.holiday_dates(t.control_lists), as_of, _run_date(as_of, run_date), profile
    )


def invoice_export_line_tax(spark, base_dir, as_of=None) -> DataFrame:
    """Invoicing export whose Total Tax leaves out shipping tax (one-day look-back)."""
    t = _t(spark, base_dir)
    a = _store_as_of(t, as_of)
    return orders.invoice_export(t.store_orders, None, a, None, orders.INVOICE_LINE_TAX)


def invoice_export_header_totals(spark, base_dir, as_of=None) -> DataFrame:
    """Invoicing export copying header totals, all lines with original quantities."""
    t = _t(spark, base_dir)
    a = _store_as_of(t, as_of)
    return orders.invoice_export(t.store_orders, None, a, None, orders.INVOICE_HEADER_TOTALS)


def invoice_export_header_backfill(spark, base_dir, as_of=None) -> DataFrame:
    """Header-totals export over two weeks with no status or tag filter (a re-send)."""
    t = _t(spark, base_dir)
    a = _store_as_of(t, as_of)
    return orders.invoice_export(t.store_orders, None, a, None, orders.INVOICE_BACKFILL)


def _named_keys(spark, t: LandedTables, names):
    """Order names or ids to pick: given as text ("#1001, #1002") or a list, else the valid requests."""
    if names is None:
        return reqs.requested_order_names(t.control_lists)
    if isinstance(names, str):
        names = [n.strip() for n in names.split(",") if n.strip()]
    return spark.createDataFrame([(n,) for n in names], "key string")


def invoice_export_named(spark, base_dir, as_of=None, names=None) -> DataFrame:
    """Flagship amounts for the orders named in the valid export requests (or ``names``)."""
    t = _t(spark, base_dir)
    names = _named_keys(spark, t, names)
    return orders.invoice_export_named(t.store_orders, names, _store_state_as_of(t, as_of))


def accounting_export(spark, base_dir, as_of=None, days=1) -> DataFrame:
    """Accounting export of every status since local midnight ``days`` back."""
    t = _t(spark, base_dir)
    return orders.accounting_export(t.store_orders, _store_as_of(t, as_of), days)


def invoice_tag_changes(spark, base_dir, as_of=None, run_date=None, days=6) -> DataFrame:
    """Tag change set for the orders the invoicing export picks."""
    t = _t(spark, base_dir)
    a = _store_as_of(t, as_of)
    return orders.invoice_tag_changes(
        t.store_orders, ctl.holiday_dates(t.control_lists), a, _run_date(a, run_date), days
    )


def order_total_mismatches(spark, base_dir, as_of=None) -> DataFrame:
    """Current orders whose header subtotal or tax disagree with their lines."""
    t = _t(spark, base_dir)
    cur = orders.current_orders_full(t.store_orders, _store_state_as_of(t, as_of))
    return orders.order_total_mismatches(cur)


def missed_invoice_orders(spark, base_dir, as_of=None, days=6) -> DataFrame:
    """Paid, unfulfilled, untagged orders already older than the look-back."""
    t = _t(spark, base_dir)
    a = _store_as_of(t, as_of)
    cur = orders.current_orders_full(t.store_orders, a)
    return orders.missed_invoice_orders(cur, a, days)


def unresolved_line_barcodes(spark, base_dir, as_of=None) -> DataFrame:
    """Per order date, active lines without a usable barcode, by cause."""
    t = _t(spark, base_dir)
    cur = orders.current_orders_full(t.store_orders, _store_state_as_of(t, as_of))
    return orders.unresolved_line_barcodes(cur)


def top_selling_barcodes(spark, base_dir, as_of=None, k=20) -> DataFrame:
    """The ``k`` barcodes with most units on active lines of current orders."""
    t = _t(spark, base_dir)
    cur = orders.current_orders_full(t.store_orders, _store_state_as_of(t, as_of))
    return orders.top_selling_barcodes(cur, k)


def order_value_quantiles(spark, base_dir, as_of=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per currency."""
    t = _t(spark, base_dir)
    cur = orders.current_orders_full(t.store_orders, _store_state_as_of(t, as_of))
    return orders.order_value_quantiles(cur)


def order_record_flatten(spark, base_dir, as_of=None, names=None) -> DataFrame:
    """The orders named in valid export requests (or ``names``), flattened for inspection."""
    t = _t(spark, base_dir)
    names = _named_keys(spark, t, names)
    return orders.order_record_flatten(t.store_orders, names, _store_state_as_of(t, as_of))


def order_name_requests(spark, base_dir) -> DataFrame:
    """Validate order-name requests typed into the export form."""
    return reqs.order_name_requests(_t(spark, base_dir).control_lists)


# ----------------------------------------------------------- rest orders


def normalize_rest_orders(spark, base_dir, as_of=None) -> DataFrame:
    """REST orders in the common order header form, one current row each."""
    t = _t(spark, base_dir)
    a = newest_landing_micros(t.rest_orders) if as_of is None else as_of
    return rest_orders.normalize_rest_orders(rest_orders.current_rest_orders(t.rest_orders, a))


def picking_export(spark, base_dir, as_of=None, days=2) -> DataFrame:
    """Warehouse picking list of recent paid, unfulfilled REST orders not yet picked."""
    t = _t(spark, base_dir)
    a = _rest_as_of(t, as_of)
    cur = rest_orders.current_rest_orders_where(
        t.rest_orders, a, lambda c: rest_orders.picking_orders(c, a, days)
    )
    return rest_orders.picking_export(cur, _catalog(t), a, days).select(*rest_orders.PICKING_COLUMNS)


def paid_order_dump(spark, base_dir, as_of=None, days=7) -> DataFrame:
    """Raw dump of last week's paid, not-downloaded REST orders: line rows and header rows."""
    t = _t(spark, base_dir)
    a = _rest_as_of(t, as_of)
    cur = rest_orders.current_rest_orders_where(
        t.rest_orders, a, lambda c: rest_orders.paid_dump_orders(c, a, days)
    )
    return rest_orders.paid_order_dump(cur, _catalog(t), a, days)


def accounting_export_rest(spark, base_dir, as_of=None, days=3, order_vat=False) -> DataFrame:
    """REST accounting export with VAT amount and rate."""
    t = _t(spark, base_dir)
    a = _rest_as_of(t, as_of)
    cur = rest_orders.current_rest_orders_where(
        t.rest_orders, a, lambda c: rest_orders.accounting_orders(c, a, days)
    )
    return rest_orders.accounting_export_rest(cur, _catalog(t), a, days, order_vat=order_vat)


def order_export_run(
    spark, base_dir, as_of="2026-03-01T00:00:00Z", out_path=None, run_ts=None, days=(None, None, None)
) -> DataFrame:
    """Write the picking, accounting and dump files of REST orders; one report row per export.

    ``days`` are the look-backs of the three exports; without them all orders
    count.  Files go to ``out_path``, or to a fresh folder of the shared workspace.
    """
    from storeledger.plans import runs
    from storeledger.sinks.files import run_stamp

    t = _t(spark, base_dir)
    out_path = out_path or fresh_folder(spark, "order-export")
    return runs.order_export_run(t.rest_orders, _catalog(t), as_of, out_path, run_ts or run_stamp(), *days)


# --------------------------------------------------------------- catalog


def variant_dimension(spark, base_dir) -> DataFrame:
    """Clean variant dimension: one row per catalog variant."""
    return _catalog(_t(spark, base_dir))


def barcode_census(spark, base_dir) -> DataFrame:
    """Distinct catalog barcodes and how many variants carry each."""
    return cat.barcode_census(_catalog(_t(spark, base_dir)))


def barcode_index_upsert(spark, base_dir) -> DataFrame:
    """Barcode index built from the catalog: last variant in catalog order per barcode."""
    return cat.upsert_barcode_index(None, _catalog(_t(spark, base_dir))).drop("change")


def find_by_barcode(spark, base_dir, drop=None) -> DataFrame:
    """First catalog product and variant for each barcode of an on-hand drop."""
    t = _t(spark, base_dir)
    lines = feed.drop_lines(t.stock_feed, _drop(t, drop))
    return cat.find_by_barcode(_catalog(t), feed.feed_barcodes(lines))


def product_variants(spark, base_dir, product_id=None) -> DataFrame:
    """Variant ids and barcodes of one product."""
    t = _t(spark, base_dir)
    c = _catalog(t)
    if product_id is None:
        product_id = c.agg(F.min("product_id").alias("p")).first()["p"]
    return cat.product_variants(c, product_id)


def shared_barcodes(spark, base_dir) -> DataFrame:
    """Barcodes carried by more than one variant (stock updates fan out)."""
    return cat.shared_barcodes(_catalog(_t(spark, base_dir)))


def shared_barcode_groups(spark, base_dir) -> DataFrame:
    """Variants linked through shared barcodes or SKUs, as duplicate-entry groups."""
    return cat.shared_barcode_groups(_catalog(_t(spark, base_dir)))


def sku_shape_exceptions(spark, base_dir) -> DataFrame:
    """Variants whose SKU cannot take part in style-colour cost matching."""
    return cat.sku_shape_exceptions(_catalog(_t(spark, base_dir)))


# ---------------------------------------------------------------- stock


def parse_stock_feed(spark, base_dir) -> DataFrame:
    """Feed lines parsed into barcode and quantity, rejects with a reason."""
    return feed.parse_stock_feed(_t(spark, base_dir).stock_feed)


def latest_stock_snapshot(spark, base_dir) -> DataFrame:
    """Lines of the newest on-hand drop; an empty feed is an error."""
    return feed.latest_snapshot(_t(spark, base_dir).stock_feed)


def stock_sync(spark, base_dir, drop=None) -> DataFrame:
    """Absolute stock settings for every item carrying each fed barcode of a drop."""
    t = _t(spark, base_dir)
    lines = feed.drop_lines(t.stock_feed, _drop(t, drop))
    return inventory.stock_changes(lines, _catalog(t), t.control_lists)


def stock_missing_barcodes(spark, base_dir, drop=None) -> DataFrame:
    """Accepted feed lines of a drop whose barcode no variant carries."""
    t = _t(spark, base_dir)
    lines = feed.drop_lines(t.stock_feed, _drop(t, drop))
    return inventory.missing_barcodes(lines, _catalog(t))


def stock_run_summary(spark, base_dir, drop=None) -> DataFrame:
    """Per drop: file names, missing count and rejected count."""
    t = _t(spark, base_dir)
    lines = feed.drop_lines(t.stock_feed, _drop(t, drop))
    return inventory.stock_run_summary(lines, _catalog(t))


def stock_sync_cached(spark, base_dir, drop=None) -> DataFrame:
    """Stock settings resolved through the barcode index (one item per barcode)."""
    t = _t(spark, base_dir)
    lines = feed.drop_lines(t.stock_feed, _drop(t, drop))
    return inventory.cached_stock_changes(lines, _catalog(t), t.control_lists)


def _nonempty_drop(t: LandedTables, drop):
    lines = feed.drop_lines(t.stock_feed, _drop(t, drop))
    if lines.isEmpty():
        raise ValueError("the on-hand drop is empty; refusing to audit against it")
    return lines


def stock_audit(spark, base_dir, drop=None) -> DataFrame:
    """Sellable variants absent from a drop, flagged when whitelisted."""
    t = _t(spark, base_dir)
    return inventory.stale_stock(_nonempty_drop(t, drop), _catalog(t), t.control_lists)


def stock_audit_summary(spark, base_dir, drop=None) -> DataFrame:
    """Files, zeroed and whitelisted counts and priority of a stale-stock audit."""
    t = _t(spark, base_dir)
    lines = _nonempty_drop(t, drop)
    audit = inventory.stale_stock(lines, _catalog(t), t.control_lists)
    return inventory.audit_summary(audit, lines)


def stock_zero_out_changes(spark, base_dir, drop=None) -> DataFrame:
    """Zero-stock settings for stale, non-whitelisted barcodes."""
    t = _t(spark, base_dir)
    return inventory.zero_out_changes(_nonempty_drop(t, drop), _catalog(t), t.control_lists)


def feed_quantity_changes(spark, base_dir) -> DataFrame:
    """Each barcode's fed quantity against the preceding drop."""
    return inventory.feed_quantity_changes(_t(spark, base_dir).stock_feed)


def persistent_unknown_barcodes(spark, base_dir) -> DataFrame:
    """Fed barcodes no catalog variant carries, with how long they persist."""
    t = _t(spark, base_dir)
    return inventory.persistent_unknown_barcodes(t.stock_feed, _catalog(t))


def approx_feed_barcode_count(spark, base_dir) -> DataFrame:
    """Accepted lines and approximate distinct barcodes per drop."""
    return inventory.approx_feed_barcode_count(_t(spark, base_dir).stock_feed)


def stock_movement_check(spark, base_dir) -> DataFrame:
    """Stock changes between drops that sales and returns don't explain."""
    t = _t(spark, base_dir)
    return stock_movements.stock_movement_check(t.stock_feed, t.store_orders, t.refund_docs)


def stock_valuation(spark, base_dir) -> DataFrame:
    """Stock of the newest drop at the cost sheets' unit costs, with what has no cost."""
    t = _t(spark, base_dir)
    return valuation.stock_valuation(t.stock_feed, _catalog(t), t.cost_sheet)


def stock_demand_forecast(spark, base_dir, as_of=None) -> DataFrame:
    """The running month's units per barcode, from the complete months before, and the replenishment they imply."""
    t = _t(spark, base_dir)
    a = _store_state_as_of(t, as_of)
    cur = orders.current_orders_full(t.store_orders, a)
    return inventory.stock_demand_forecast(cur, t.stock_feed, _catalog(t), _run_date(a, None))


def load_control_list(spark, base_dir) -> DataFrame:
    """Clean distinct values of the hand-kept lists."""
    return ctl.load_control_list(_t(spark, base_dir).control_lists)


# -------------------------------------------------------------- costing


def parse_cost_sheet(spark, base_dir) -> DataFrame:
    """Cost sheet rows normalised and validated."""
    return costing.parse_cost_sheet(_t(spark, base_dir).cost_sheet)


def cost_style_keys(spark, base_dir) -> DataFrame:
    """Catalog style-colour key and dimension of each cost sheet row."""
    return costing.cost_style_keys(_t(spark, base_dir).cost_sheet)


def cost_import(spark, base_dir) -> DataFrame:
    """Unit-cost change set for catalog items, skipping finished style-colours."""
    t = _t(spark, base_dir)
    return costing.cost_import(t.cost_sheet, _catalog(t), t.control_lists)


def cost_not_found(spark, base_dir) -> DataFrame:
    """Valid, unfinished cost rows matching no variant, in the sheet layout."""
    t = _t(spark, base_dir)
    return costing.cost_not_found(t.cost_sheet, _catalog(t), t.control_lists)


def cost_progress_next(spark, base_dir) -> DataFrame:
    """Finished style-colours after a cost import run."""
    t = _t(spark, base_dir)
    return costing.cost_progress_next(t.cost_sheet, _catalog(t), t.control_lists)


# -------------------------------------------------------------- payouts


def _payouts(t: LandedTables, start, end) -> DataFrame:
    return payouts.payouts_between(t.payouts, start, end)


def payout_overview(spark, base_dir, start=None, end=None) -> DataFrame:
    """One row per payout with its summary amounts."""
    return payouts.payout_overview(_payouts(_t(spark, base_dir), start, end))


def payout_breakdown(spark, base_dir, start=None, end=None) -> DataFrame:
    """Charges, Refunds and Adjustments rows per payout."""
    return payouts.payout_breakdown(_payouts(_t(spark, base_dir), start, end))


def payout_detail(spark, base_dir, start=None, end=None) -> DataFrame:
    """Ledger transactions paid out in each payout, transfers excluded."""
    t = _t(spark, base_dir)
    return payouts.payout_detail(_payouts(t, start, end), t.balance_txns)


def payout_cashflow_monthly(spark, base_dir) -> DataFrame:
    """Payout cash per issue month and currency, paid and not yet paid."""
    return payouts.payout_cashflow_monthly(_t(spark, base_dir).payouts)


def payout_ledger_check(spark, base_dir) -> DataFrame:
    """Each payout's stated net and charges against its ledger rows."""
    t = _t(spark, base_dir)
    return payouts.payout_ledger_check(t.payouts, t.balance_txns)


def web_receivables(spark, base_dir, customer=payouts.WEB_CUSTOMER) -> DataFrame:
    """ERP receivables of the web-store customer, references trimmed."""
    return payouts.web_receivables(_t(spark, base_dir).erp_receivables, customer)


def duplicate_erp_invoices(spark, base_dir) -> DataFrame:
    """Web-store order references with more than one ERP invoice row."""
    return payouts.duplicate_erp_invoices(_t(spark, base_dir).erp_receivables)


def erp_invoice_gaps(spark, base_dir) -> DataFrame:
    """Charged orders missing from the ERP and ERP invoices never charged."""
    t = _t(spark, base_dir)
    return payouts.erp_invoice_gaps(t.balance_txns, t.erp_receivables)


def _explained(t: LandedTables, start, end) -> DataFrame:
    return refunds.refund_candidates(_payouts(t, start, end), t.balance_txns, t.refund_docs)


def refund_return_matches(spark, base_dir, start=None, end=None) -> DataFrame:
    """Refund transactions explained by a return refund of the same amount."""
    return refunds.return_match_rows(_explained(_t(spark, base_dir), start, end))


def refund_direct_matches(spark, base_dir, start=None, end=None) -> DataFrame:
    """Refund transactions explained by direct refunds, manual ones included."""
    return refunds.direct_match_rows(_explained(_t(spark, base_dir), start, end))


def refund_auth_releases(spark, base_dir, start=None, end=None) -> DataFrame:
    """Refund transactions explained as a released part of an authorization."""
    return refunds.auth_release_rows(_explained(_t(spark, base_dir), start, end))


def refund_details(spark, base_dir, start=None, end=None) -> DataFrame:
    """All refund explanation rows of the three tiers."""
    t = _t(spark, base_dir)
    return refunds.refund_details(_payouts(t, start, end), t.balance_txns, t.refund_docs)


def unmatched_refunds(spark, base_dir) -> DataFrame:
    """Refund transactions no tier explains, with the reason."""
    t = _t(spark, base_dir)
    return refunds.unmatched_refunds(t.balance_txns, t.refund_docs)


def refund_rate_by_barcode(spark, base_dir, as_of=None) -> DataFrame:
    """Units sold and refunded per barcode and the refund rate."""
    t = _t(spark, base_dir)
    cur = orders.current_orders_full(t.store_orders, _store_state_as_of(t, as_of))
    return refunds.refund_rate_by_barcode(cur, t.refund_docs)


def invoice_comparison(spark, base_dir, start=None, end=None) -> DataFrame:
    """What each charged order was finally paid against its ERP invoice."""
    t = _t(spark, base_dir)
    p = _payouts(t, start, end)
    rows = refunds.auth_release_rows(refunds.refund_candidates(p, t.balance_txns, t.refund_docs), refunds.ORDER_KEYS)
    return payouts.invoice_comparison(p, t.balance_txns, rows, t.erp_receivables)


def sales_tax_return(spark, base_dir) -> DataFrame:
    """Monthly sales tax by title and rate, with shipping tax, less refunds."""
    t = _t(spark, base_dir)
    return sales_tax.sales_tax_return(t.store_orders, t.refund_docs)


def order_cash_status(spark, base_dir) -> DataFrame:
    """Follows every order from sale through charge and ERP invoice to payout."""
    t = _t(spark, base_dir)
    return cash_status.order_cash_status(t.store_orders, t.balance_txns, t.payouts, t.erp_receivables)


# ------------------------------------------------------------ migration


def migrate_orders(spark, base_dir, n=-1, names=True) -> DataFrame:
    """Legacy shop orders joined to addresses, in the storefront import layout."""
    t = _t(spark, base_dir)
    return migration.migrate_first(with_position(t.legacy_orders), with_position(t.legacy_addresses), n, names)


# ------------------------------------------------------------- streaming


def _landing_stream(spark, base_dir, table):
    """Stream the landed files of a table: its folder, or the single file itself."""
    from storeledger.sources.tables import table_path
    from storeledger.streaming import streams

    path = table_path(base_dir, table)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    if single_file:
        return streams.landed_stream(spark, base_dir, glob=f"{table}.parquet")
    return streams.landed_stream(spark, path)


def stream_order_state(spark, base_dir) -> DataFrame:
    """Run the order-state stream over the landed orders; return the state table."""
    from storeledger.streaming import streams

    work = fresh_folder(spark, "order-state")
    stream = _landing_stream(spark, base_dir, "store_orders")
    streams.run_order_state(stream, f"{work}/table", f"{work}/checkpoint")
    return streams.order_state(spark, f"{work}/table").select(*orders.ORDER_HEADER_COLUMNS)


def stream_payout_ledger(spark, base_dir) -> DataFrame:
    """Run the ledger stream over the landed ledger; return the deduplicated table."""
    from storeledger.streaming import streams

    work = fresh_folder(spark, "payout-ledger")
    stream = _landing_stream(spark, base_dir, "balance_txns")
    streams.run_payout_ledger(stream, f"{work}/table", f"{work}/checkpoint")
    return streams.payout_ledger(spark, f"{work}/table").select(
        "id", "transaction_date", "type", "order_name", "payout_id", "amount", "fee", "net"
    )


def stream_stock_sync(spark, base_dir) -> DataFrame:
    """Run the stock stream over the landed feed lines; return current settings."""
    from storeledger.streaming import streams

    t = _t(spark, base_dir)
    work = fresh_folder(spark, "stock-sync")
    stream = _landing_stream(spark, base_dir, "stock_feed")
    streams.run_stock_sync(stream, _catalog(t), t.control_lists, f"{work}/out", f"{work}/checkpoint")
    return streams.stock_settings(spark, f"{work}/out")


def stream_invoice_export(spark, base_dir, days=6) -> DataFrame:
    """Run the incremental invoicing export; return the tag change set it wrote."""
    from storeledger.streaming import streams

    t = _t(spark, base_dir)
    work = fresh_folder(spark, "invoice-export")
    stream = _landing_stream(spark, base_dir, "store_orders")
    holidays = ctl.holiday_dates(t.control_lists)
    streams.run_invoice_export(stream, holidays, f"{work}/out", f"{work}/checkpoint", days)
    return streams.invoice_tags(spark, f"{work}/out")


def refund_propensity(spark, base_dir, as_of=None, holdout_months=2) -> DataFrame:
    """Refund chance of the newest orders' lines, learned from older orders."""
    from storeledger.plans import propensity

    t = _t(spark, base_dir)
    cur = orders.current_orders_full(propensity.needed_columns(t.store_orders), _store_state_as_of(t, as_of))
    return propensity.refund_propensity(cur, t.refund_docs, holdout_months)


def payout_reconciliation_report(spark, base_dir, start=None, end=None, out_path=None) -> DataFrame:
    """Build the whole payout report; write it when ``out_path`` is given.

    Returns the per-sheet, per-payout summary of the run.
    """
    from storeledger.plans import report

    t = _t(spark, base_dir)
    sheets = report.payout_reconciliation_report(
        t.payouts, t.balance_txns, t.refund_docs, t.erp_receivables, start, end, stage_path=out_path
    )
    if out_path is not None:
        sheets = report.write_payout_report(sheets, out_path)
    return report.report_summary(sheets)
