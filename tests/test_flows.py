"""Hand-worked cases of the jobs that follow stock, money and legacy orders through several tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from storeledger import jobs
from storeledger.plans.cash_status import order_cash_status
from storeledger.plans.stock_movements import stock_movement_check
from storeledger.sources.tables import read_table
from tests.builders import frame, line, store_order

UTC = dt.timezone.utc
DROPS = [dt.datetime(2025, month, 1, 6, tzinfo=UTC) for month in (1, 2, 3)]


def refund(name: str, created: str | None, *lines: tuple[str, int]) -> dict:
    rows = [{"variant": {"barcode": barcode}, "sku": None, "quantity": n, "subtotal": None, "tax": None} for barcode, n in lines]
    return {"id": name, "created_at": created, "total": None, "lines": rows, "shipping": []}


def test_events_at_a_drop_belong_to_the_span_before_it(spark):
    # Invented feed lines: B is missing from the second drop, and the first is split in two files.
    rows = [("f1", DROPS[0], 1, "A,10"), ("f2", DROPS[0], 1, " A ,12"), ("f1", DROPS[0], 2, "B,5")]
    rows += [("g", DROPS[1], 1, "A,7"), ("h", DROPS[2], 1, "A,9"), ("h", DROPS[2], 2, "B,5"), ("h", DROPS[2], 3, ",3")]
    feed = spark.createDataFrame(rows, "file_name string, file_time timestamp, line_no int, line string")
    sold = {
        "2025-01-01T06:00:00Z": 100,  # at the first drop: before any span
        "2025-01-01T07:00:01+01:00": 1,
        "2025-02-01T06:00:00Z": 2,  # at the second drop: in the first span
        "2025-02-01T06:00:01Z": 4,
        "2025-03-01T06:00:01Z": 100,
    }
    orders = [store_order(i, f"#{i}", [line(" A", n), line("A", None)], created=t) for i, (t, n) in enumerate(sold.items())]
    orders.append(store_order(90, "#90", [line("A", 50)], created="2025-01-15T00:00:00Z", fin="VOIDED"))
    again = refund("r1", "2025-02-01T06:00:00Z", ("A", 1), ("A", 1))
    docs = [
        {"order_id": "1", "order_name": "#1", "returns": [{"id": "x", "shipping_fees": [], "refunds": [again]}],
         "refunds": [again, refund("r2", None, ("A", 30)), refund("r3", "2025-02-02T00:00:00Z", ("A", 3))], "transactions": []}
    ]
    found = stock_movement_check(feed, frame(spark, "store_orders", orders), frame(spark, "refund_docs", docs))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("A", 7, 9, 4, 3, 3), ("A", 12, 7, 3, 2, -4)]


def test_order_sums_are_not_multiplied_by_other_tables(spark):
    # Invented orders; two share a name.
    names = {1: "#1", 2: "#2", 3: "#3", 4: "#4", 5: "#1"}
    orders = [store_order(i, name, [], subtotal=10, tax=1, shipping_price=2) for i, name in names.items()]
    txn = "id string, type string, order_name string, payout_id string, amount decimal(18,2), fee decimal(18,2), net decimal(18,2)"
    rows = [
        ("a", "CHARGE", "#1", "paid", 13, 1, 12),
        ("a", "CHARGE", "#1", "paid", 13, 1, 12),
        ("b", "CHARGE", "#1", "paid", 5, 0, 5),
        ("c", "REFUND", "#1", "open", -3, 0, -3),
        ("d", "CHARGE", "#2", "open", 13, 0, 13),
        ("e", "CHARGE", "#2", "paid", 13, 0, 13),
        ("f", "REFUND", "#3", "paid", -1, 0, -1),
        ("g", "CHARGE", "#4", None, 13, 0, 13),
        ("h", "TRANSFER", None, "paid", -99, 0, -99),
    ]
    ledger = spark.createDataFrame([(*r[:4], *map(Decimal, r[4:])) for r in rows], txn)
    payouts = spark.createDataFrame([("paid", "PAID"), ("open", "IN_TRANSIT")], "id string, status string")
    invoices = [("1 ", 120, 6), ("1", 120, 6), ("2", 120, None), ("4", 7, 13)]
    erp = spark.createDataFrame(
        [(ref, customer, amount and Decimal(amount), "n") for ref, customer, amount in invoices],
        "ADDEBR string, ADSLD int, ADDEBA decimal(18,2), ADREFN string",
    )
    found = order_cash_status(frame(spark, "store_orders", orders), ledger, payouts, erp).collect()
    rows = {r.order_id[-1]: tuple(int(x) for x in r[3:8]) + (r.stage,) for r in found}
    assert rows == {
        "1": (13, 18, -3, 17, 12, "settled"),
        "5": (13, 18, -3, 17, 12, "settled"),
        "2": (13, 26, 0, 13, 0, "awaiting_payout"),
        "3": (13, 0, -1, -1, 0, "not_charged"),
        "4": (13, 13, 0, 0, 0, "not_invoiced"),
    }


@pytest.mark.parametrize("n, expected", [(0, []), (3, ["10", "2", "2"]), (4, ["10", "2", "2", "33"]), (-1, ["10", "1", "2", "2", "33"])])
def test_limited_migrations_keep_the_input_order(spark, sf0001, scratch_dir, n, expected):
    """Order 10 comes before order 2 in the files, order 2 has two addresses, and its export row is repeated."""
    for table, ids in (("legacy_orders", ["10", "2", "2", "33", "1"]), ("legacy_addresses", ["2", "1", "2", "10"])):
        schema = read_table(spark, sf0001, table).schema
        rows = [[i if f.name == "entity_id" else f"p{pos}" if f.name == "city" else None for f in schema] for pos, i in enumerate(ids)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    found = jobs.migrate_orders(spark, scratch_dir, n).collect()
    assert [r.entity_id for r in found] == expected or n == -1 and sorted(r.entity_id for r in found) == sorted(expected)
    assert n == -1 or [r.city for r in found if r.entity_id == "2"] == ["p0", "p2"][: expected.count("2")]


def test_names_of_legacy_orders_are_optional(spark, sf0001):
    with_names, without = (jobs.migrate_orders(spark, sf0001, names=names) for names in (True, False))
    assert with_names.where("`Billing Name` is not null").count() > without.where("`Billing Name` is not null").count()
    assert with_names.count() == without.count() and with_names.columns == without.columns


def test_migrated_orders_can_be_saved(spark, sf0001, scratch_dir):
    """The order's ``Email`` and the address's own email are two columns of the saved table."""
    migrated = jobs.migrate_orders(spark, sf0001)
    path = os.path.join(scratch_dir, "migrated")
    migrated.write.parquet(path)
    saved = spark.read.parquet(path)
    assert {"Email", "email_y"} <= set(saved.columns)
    assert sorted(map(str, saved.collect())) == sorted(map(str, migrated.collect()))


def test_vat_of_the_whole_order(spark, sf0001):
    def total(order_vat):
        rows = jobs.accounting_export_rest(spark, sf0001, days=None, order_vat=order_vat).where("line_pos = 0").collect()
        return {r.order_id: r.total_vat_amount for r in rows}

    expected = {
        row.id: sum(tax.price for item in row.line_items for tax in item.tax_lines if tax.title.lower() == "vat")
        for row in read_table(spark, sf0001, "rest_orders").collect()
    }
    whole, first = total(True), total(False)
    assert whole == {i: expected[i] for i in whole} and sum(whole.values()) > sum(first.values())


@pytest.mark.parametrize("name", ["invoice_export", "current_orders", "accounting_export_rest", "order_cash_status", "stock_movement_check"])
def test_empty_tables_give_empty_results(spark, sf0001, scratch_dir, name):
    for path in os.listdir(sf0001):
        table = path.removesuffix(".parquet")
        if table in ("store_orders", "rest_orders", "variants", "control_lists", "payouts", "balance_txns", "erp_receivables", "refund_docs", "stock_feed"):
            read_table(spark, sf0001, table).limit(0).write.parquet(os.path.join(scratch_dir, path))
    found = getattr(jobs, name)(spark, scratch_dir)
    assert found.collect() == [] and found.columns == getattr(jobs, name)(spark, sf0001).columns
