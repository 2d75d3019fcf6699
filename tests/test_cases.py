"""Hand-worked cases for the business rules, on small invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storeledger.functions.style import sheet_colour, sheet_style, style_colour_key
from storeledger.plans import costing, orders, payouts, propensity, refunds, rest_orders
from storeledger.plans.requests import order_name_requests
from storeledger.sources.stock_feed import parse_stock_feed
from tests.builders import LANDED, d, frame, line, store_order

AS_OF = "2025-02-01T12:00:00Z"


def _holidays(spark, days=()):
    return spark.createDataFrame([(dt.date.fromisoformat(x),) for x in days], "day date")


def _totals_order():
    lines = [
        line(barcode="000000000999", qty=3, current=0, price=50, taxes=[5]),
        line(barcode="000000000101", qty=2, price=10, taxes=[1.52], discounts=[1.00]),
        line(barcode="000000000102", qty=1, price=5, taxes=[0.40]),
    ]
    return store_order(1, "#1001", lines, shipping_taxes=[0.48], fees=[0.30, 0.20])


def test_invoice_totals_on_first_active_line(spark):
    so = frame(spark, "store_orders", [_totals_order()])
    out = orders.invoice_export(so, _holidays(spark), AS_OF, "2025-02-01")
    rows = out.orderBy("line_pos").collect()
    assert len(rows) == 2
    first, second = rows
    assert first["subtotal_price"] == Decimal("24.00")
    assert first["total_merchandise_discounts"] == Decimal("1.00")
    assert first["total_tax"] == Decimal("2.40")
    assert first["total_shipping_tax"] == Decimal("0.48")
    assert first["transaction_fee"] == Decimal("0.50")
    assert first["currency"] == "USD" and second["currency"] == ""
    assert second["subtotal_price"] == Decimal("0.00") and second["total_tax"] == Decimal("0.00")
    assert [r["quantity"] for r in rows] == [2, 1]
    assert first["order_number"] == "1001"
    assert first["order_date"] == dt.date(2025, 1, 31)


def test_line_tax_profile_leaves_out_shipping_tax(spark):
    so = frame(spark, "store_orders", [_totals_order()])
    profile = orders.replace(orders.INVOICE_LINE_TAX, days=6)
    out = orders.invoice_export(so, None, AS_OF, None, profile)
    first = out.filter("line_pos = 0").first()
    assert first["total_tax"] == Decimal("1.92")


def test_holiday_run_date_exports_nothing(spark):
    so = frame(spark, "store_orders", [_totals_order()])
    assert orders.invoice_export(so, _holidays(spark, ["2025-02-01"]), AS_OF, "2025-02-01").count() == 0
    assert orders.invoice_export(so, _holidays(spark, ["2025-02-02"]), AS_OF, "2025-02-01").count() == 2


def test_tag_prefix_is_case_sensitive_and_tag_is_exact(spark):
    rows = [
        store_order(1, "#1", [line()], tags=["reship-2"]),
        store_order(2, "#2", [line()], tags=["Reship"]),
        store_order(3, "#3", [line()], tags=[" Invoicing", "invoicing"]),
        store_order(4, "#4", [line()], tags=["Invoicing"]),
        store_order(5, "#5", [line(current=0)], tags=[]),
    ]
    so = frame(spark, "store_orders", rows)
    changes = {r["name"]: r["tags_after"] for r in orders.invoice_tag_changes(so, _holidays(spark), AS_OF, "2025-02-01").collect()}
    assert set(changes) == {"#2", "#3", "#5"}
    assert changes["#3"] == [" Invoicing", "invoicing", "Invoicing"]
    assert changes["#5"] == ["Invoicing"]


def test_barcode_unavailable_versus_blank(spark):
    rows = [store_order(1, "#1", [line(variant=False), line(barcode=None)])]
    out = orders.invoice_export(frame(spark, "store_orders", rows), _holidays(spark), AS_OF, "2025-02-01")
    skus = [r["sku"] for r in out.orderBy("line_pos").collect()]
    assert skus == ["Unavailable", None]


def test_latest_landing_wins_and_copies_collapse(spark):
    old = store_order(1, "#1", [line()], fin="PAID", landed=LANDED - dt.timedelta(days=2))
    new = store_order(1, "#1", [line()], fin="REFUNDED", landed=LANDED)
    later = store_order(1, "#1", [line()], fin="VOIDED", landed=LANDED + dt.timedelta(days=5))
    so = frame(spark, "store_orders", [old, new, new, later])
    cur = orders.current_orders(so, AS_OF).collect()
    assert len(cur) == 1 and cur[0]["financial_status"] == "REFUNDED"


def test_order_name_requests(spark):
    cl = spark.createDataFrame(
        [("order_requests", 1, "#1, #2,"), ("order_requests", 2, "#1,2"), ("order_requests", 3, ""),
         ("order_requests", 4, " #7 ,, #7 "), ("holidays", 1, "2025-01-01")],
        "list_name string, line_no int, line string",
    )
    got = {r["line_no"]: (r["valid"], r["names"]) for r in order_name_requests(cl).collect()}
    assert got == {1: (True, "#1, #2"), 2: (False, None), 3: (False, None), 4: (True, "#7, #7")}


def test_feed_rows(spark):
    feed = spark.createDataFrame(
        [("f.csv", LANDED, 1, "001, 5"), ("f.csv", LANDED, 2, "002,x"), ("f.csv", LANDED, 3, "003"),
         ("f.csv", LANDED, 4, ""), ("f.csv", LANDED, 5, "\t004\t,\t-2\t,extra"), ("f.csv", LANDED, 6, "005,5.0"),
         ("f.csv", LANDED, 7, "006,")],
        "file_name string, file_time timestamp, line_no int, line string",
    )
    got = {r["line_no"]: (r["barcode"], r["quantity"], r["accepted"], r["reason"]) for r in parse_stock_feed(feed).collect()}
    assert got[1] == ("001", 5, True, None)
    assert got[2] == ("002", None, False, "bad_quantity")
    assert got[3] == ("003", None, False, "too_few_fields")
    assert got[4] == (None, None, False, "too_few_fields")
    assert got[5] == ("004", -2, True, None)
    assert got[6] == ("005", None, False, "bad_quantity")
    assert got[7] == ("006", None, False, "bad_quantity")


def test_style_colour_rules(spark):
    df = spark.createDataFrame(
        [("W123W", "7"), ("123WC", "1234"), ("123-1F", "07"), ("123-2", "007"), ("123-1W", "12"), (" W10078-TK ", " 5 ")],
        "s string, c string",
    )
    got = [(r[0], r[1], r[2]) for r in df.select(sheet_style("s"), sheet_colour("c"), style_colour_key("s", "c")).collect()]
    assert got == [
        ("123", "007", "123-007"),
        ("123", "1234", "123-1234"),
        ("123-5", "007", "123-5-007"),
        ("123", "007", "123-007"),
        ("123", "012", "123-012"),
        ("10078-TK", "005", "10078-TK-005"),
    ]


def test_dimension_suffix_match(spark):
    sheet = spark.createDataFrame(
        [("s", 1, "", "", "123", "7", "", "D", "1.00", "", ""),
         ("s", 2, "", "", "123", "7", "", "", "2.00", "", ""),
         ("s", 3, "", "", "123", "7", "", "D", "N/A", "", "")],
        "sheet string, row_no bigint, CUSTNO string, CUSTNM string, STYLE string, CLRCDE string, SIZE string, DIM string, COST string, GSELL string, NSELL string",
    )
    cat = spark.createDataFrame(
        [("v1", "p", "i1", "123-007-34D", "b1", 1, True), ("v2", "p", "i2", "123-007-34DD", "b2", 1, True),
         ("v3", "p", "i3", "123-007", "b3", 1, True), ("v4", "p", "i4", "1234-007-34D", "b4", 1, True)],
        "variant_id string, product_id string, inventory_item_id string, sku string, barcode string, inventory_quantity int, available_for_sale boolean",
    )
    cl = spark.createDataFrame([], "list_name string, line_no int, line string")
    got = {r["inventory_item_id"]: (r["cost"], r["row_no"]) for r in costing.cost_import(sheet, cat, cl).collect()}
    # Row 2 (empty dimension) matches both sized SKUs and, being later, wins both.
    assert got == {"i1": (Decimal("2.00"), 2), "i2": (Decimal("2.00"), 2)}
    done = spark.createDataFrame([("cost_progress", 1, " 123 , 007 ")], "list_name string, line_no int, line string")
    assert costing.cost_import(sheet, cat, done).count() == 0
    assert {tuple(r) for r in costing.cost_progress_next(sheet, cat, done).collect()} == {("123", "007")}


def _refund(rid, total, lines=(), shipping=(), created="2025-03-01T10:00:00-07:00"):
    return {
        "id": rid,
        "created_at": created,
        "total": d(total),
        "lines": [
            {"variant": {"barcode": b}, "sku": "S", "quantity": 1, "subtotal": d(s), "tax": d(t)} for b, s, t in lines
        ],
        "shipping": [{"subtotal": d(s), "tax": d(t)} for s, t in shipping],
    }


def _refund_case(spark, doc, amount=-20, order="#1001"):
    payouts_df = frame(spark, "payouts", [{
        "id": "gid://store/Payout/70000000009", "issued_at": "2025-03-05", "status": "PAID", "currency": "USD",
        "net": d(0), "gross": d(0)}])
    txns = frame(spark, "balance_txns", [{
        "id": "gid://store/BalanceTransaction/1", "transaction_date": "2025-03-02T09:00:00-07:00",
        "type": "REFUND", "order_name": order, "payout_id": "gid://store/Payout/70000000009",
        "amount": d(amount), "fee": d(0), "net": d(amount)}])
    docs = frame(spark, "refund_docs", [doc])
    return payouts_df, txns, docs


def _doc(returns=(), direct=(), txns=()):
    return {"order_id": "gid://store/Order/1", "order_name": "#1001", "returns": list(returns),
            "refunds": list(direct), "transactions": list(txns)}


def test_return_tier_wins_over_direct(spark):
    ret = {"id": "r1", "shipping_fees": [d(3)], "refunds": [_refund("a", 20, lines=[("111", 18, 2), ("112", 1, 0)], shipping=[(4, 1)])]}
    doc = _doc(returns=[ret], direct=[_refund("b", 20, lines=[("999", 20, 0)])])
    rows = refunds.refund_details(*_refund_case(spark, doc)).orderBy("upc").collect()
    assert [r["upc"] for r in rows] == ["111", "112"]
    first = [r for r in rows if r["upc"] == "111"][0]
    assert first["refund_amount_t"] == Decimal("-20.00") and first["shipping_t"] == Decimal("-4.00")
    assert first["shipping_tax_t"] == Decimal("-1.00") and first["return_shipping_fee_t"] == Decimal("3.00")
    assert first["refund_date"] == dt.date(2025, 3, 2) and first["payout_id"] == "0000000009"
    second = [r for r in rows if r["upc"] == "112"][0]
    assert second["refund_amount_t"] == Decimal("0.00") and second["return_shipping_fee_t"] == Decimal("0.00")


def test_manual_refunds_all_reported(spark):
    doc = _doc(direct=[_refund("a", 5), _refund("b", 5), _refund("c", 7)])
    rows = refunds.refund_details(*_refund_case(spark, doc, amount=-5)).collect()
    assert [r["upc"] for r in rows] == ["Manual Refund", "Manual Refund"]
    assert all(r["refund_amount_t"] == Decimal("-5.00") == r["subtotal"] for r in rows)


def test_shipping_only_refund_blocks_later_tiers(spark):
    txns = [{"kind": "AUTHORIZATION", "status": "SUCCESS", "amount": d(100)},
            {"kind": "CAPTURE", "status": "SUCCESS", "amount": d(80)}]
    doc = _doc(direct=[_refund("a", 20, shipping=[(20, 0)])], txns=txns)
    args = _refund_case(spark, doc)
    assert refunds.refund_details(*args).count() == 0
    assert refunds.unmatched_refunds(args[1], args[2]).count() == 0


def test_auth_release_and_comparison(spark):
    txns = [{"kind": "AUTHORIZATION", "status": "SUCCESS", "amount": d(100)},
            {"kind": "CAPTURE", "status": "SUCCESS", "amount": d(80)}]
    doc = _doc(txns=txns)
    p, t, docs = _refund_case(spark, doc)
    charge = frame(spark, "balance_txns", [{
        "id": "gid://store/BalanceTransaction/2", "transaction_date": "2025-03-01T09:00:00-07:00",
        "type": "CHARGE", "order_name": "#1001", "payout_id": "gid://store/Payout/70000000009",
        "amount": d(100), "fee": d(3), "net": d(97)}])
    ledger = t.unionByName(charge)
    rows = refunds.refund_details(p, ledger, docs, keep_order_keys=True)
    assert [(r["upc"], r["refund_amount_t"]) for r in rows.collect()] == [("Auth Release", Decimal("-20.00"))]
    erp = spark.createDataFrame([("1001  ", 120, d(80), "  INV1 "), ("1001", 7, d(5), "X")],
                                "ADDEBR string, ADSLD int, ADDEBA decimal(18,2), ADREFN string")
    cmp = payouts.invoice_comparison(p, ledger, rows, erp).collect()
    assert len(cmp) == 1
    r = cmp[0]
    assert (r["original_amount"], r["auth_release_amount"], r["total_amount"]) == (Decimal("100.00"), Decimal("-20.00"), Decimal("80.00"))
    assert (r["erp_invoice_amount"], r["difference"], r["erp_invoice_no"]) == (Decimal("80.00"), Decimal("0.00"), "INV1")


def test_last_of_two_charges(spark):
    p = frame(spark, "payouts", [{"id": "gid://store/Payout/70000000009", "issued_at": "2025-03-05", "status": "PAID",
                                  "currency": "USD", "net": d(0), "gross": d(0)}])
    t = frame(spark, "balance_txns", [
        {"id": "gid://x/1", "transaction_date": "2025-03-01T09:00:00-07:00", "type": "CHARGE", "order_name": "#9",
         "payout_id": "gid://store/Payout/70000000009", "amount": d(30), "fee": d(1), "net": d(29)},
        {"id": "gid://x/2", "transaction_date": "2025-03-02T09:00:00-07:00", "type": "CHARGE", "order_name": "#9",
         "payout_id": "gid://store/Payout/70000000009", "amount": d(40), "fee": d(1), "net": d(39)},
    ])
    empty_docs = frame(spark, "refund_docs", [])
    rows = refunds.refund_details(p, t, empty_docs, keep_order_keys=True)
    erp = spark.createDataFrame([], "ADDEBR string, ADSLD int, ADDEBA decimal(18,2), ADREFN string")
    r = payouts.invoice_comparison(p, t, rows, erp).collect()[0]
    assert r["original_amount"] == Decimal("40.00") and r["erp_invoice_amount"] == Decimal("0.00")
    assert r["erp_invoice_no"] is None


def test_picking_skips_not_picking_tag_and_cancelled(spark):
    base = {"order_number": 1, "name": "#1", "created_at": "2025-01-31T20:00:00-07:00", "cancelled_at": None,
            "financial_status": None, "fulfillment_status": "", "currency": "USD",
            "line_items": [{"variant_id": "41", "sku": "A-B-C", "quantity": 2, "current_quantity": 2,
                            "unit_price": d(1), "tax_lines": [], "discounts": [], "duties": []},
                           {"variant_id": "99", "sku": "A-B-D", "quantity": 1, "current_quantity": 1,
                            "unit_price": d(1), "tax_lines": [], "discounts": [], "duties": []}],
            "shipping_lines": [], "transactions": [], "landed_at": LANDED, "tags_text": ""}
    rows = [dict(base, id="1"), dict(base, id="2", order_number=2, tags_text="NotPicking"),
            dict(base, id="3", order_number=3, cancelled_at="2025-02-01T00:00:00Z")]
    ro = frame(spark, "rest_orders", rows)
    cat = spark.createDataFrame(
        [("gid://store/ProductVariant/41", "p", "i", "s", None, 1, True)],
        "variant_id string, product_id string, inventory_item_id string, sku string, barcode string, inventory_quantity int, available_for_sale boolean",
    )
    out = rest_orders.picking_export(ro, cat, AS_OF).orderBy("line_pos").collect()
    assert [(r["order_number"], r["sku"], r["quantity"]) for r in out] == [("1", "", 2), ("1", "Unavailable", 1)]


def test_money_is_exact(spark):
    lines = [line(qty=3, price=0.1, taxes=[0.01, 0.02]) for _ in range(3)]
    so = frame(spark, "store_orders", [store_order(1, "#1", lines, shipping_taxes=[])])
    first = orders.invoice_export(so, _holidays(spark), AS_OF, "2025-02-01").filter("line_pos = 0").first()
    assert first["subtotal_price"] == Decimal("0.90") and first["total_tax"] == Decimal("0.09")


def test_empty_input_keeps_schema(spark):
    so = frame(spark, "store_orders", [])
    out = orders.invoice_export(so, _holidays(spark), AS_OF, "2025-02-01")
    assert out.count() == 0 and len(out.columns) == 22


def test_accounting_rest_vat_is_first_lines(spark):
    base = {"order_number": 1, "name": "#1", "created_at": "2025-02-01T08:00:00-07:00", "cancelled_at": None,
            "financial_status": "paid", "fulfillment_status": "fulfilled", "currency": "EUR",
            "subtotal_price": d(30), "total_discounts": d(0), "total_tax": d(6), "total_shipping_price": d(5),
            "shipping_lines": [{"price": d(5), "discounts": [], "taxes": [d(1)]}],
            "transactions": [], "landed_at": LANDED, "tags_text": "", "id": "1"}
    base["line_items"] = [
        {"variant_id": "41", "sku": "A-B-C", "quantity": 1, "current_quantity": 1, "unit_price": d(10),
         "tax_lines": [{"title": "VAT", "rate": Decimal("0.100000"), "price": d(1)}, {"title": "Vat", "rate": Decimal("0.200000"), "price": d(2)}],
         "discounts": [], "duties": []},
        {"variant_id": "42", "sku": "A-B-D", "quantity": 2, "current_quantity": 2, "unit_price": d(10),
         "tax_lines": [{"title": "vat", "rate": Decimal("0.050000"), "price": d(3)}], "discounts": [], "duties": []},
    ]
    ro = frame(spark, "rest_orders", [base])
    cat = spark.createDataFrame([], "variant_id string, product_id string, inventory_item_id string, sku string, barcode string, inventory_quantity int, available_for_sale boolean")
    rows = rest_orders.accounting_export_rest(ro, cat, AS_OF).orderBy("line_pos").collect()
    first, second = rows
    # The header columns show the first line's VAT (sum) and its last VAT rate.
    assert first["total_vat_amount"] == Decimal("3.00") and first["vat_rate"] == Decimal("0.200000")
    assert second["total_vat_amount"] is None and second["sku"] == "Unavailable"
    assert first["total_shipping_charged"] == Decimal("5.00") and first["total_shipping_tax"] == Decimal("1.00")


def _catalog(spark, rows):
    return spark.createDataFrame(
        rows,
        "variant_id string, product_id string, inventory_item_id string, sku string, barcode string, inventory_quantity int, available_for_sale boolean",
    )


def test_migration_join_names_and_dates(spark):
    from storeledger.plans import migration

    # Invented legacy exports: order 2 has no address, order 3 two addresses.
    legacy = spark.createDataFrame(
        [("1", "100000001", "2019-03-10 02:30:00", "10.0000", None, "complete", "a@x.test"),
         ("2", "100000002", "2019-13-01 00:00:00", "5.0000", "5.0000", "pending", None),
         ("3", "100000003", "2020-01-01 10:00:00", "1.0000", "1.0000", "complete", None),
         ("3", "100000003", "2020-01-01 10:00:00", "1.0000", "1.0000", "complete", None)],
        "entity_id string, increment_id string, created_at string, base_grand_total string, base_total_paid string, status string, customer_email string",
    )
    addresses = spark.createDataFrame(
        [("1", "Zoë", "O'Neil", None, "Smith", "2019-03-10 02:31:00"),
         ("3", "A", "B", "C", "D", "x"), ("3", "E", "F", "G", "H", "y"), (None, "N", "M", "N", "M", "z")],
        "entity_id string, billing_firstname string, billing_lastname string, shipping_firstname string, shipping_lastname string, created_at string",
    )
    out = migration.migrate_orders(legacy, addresses)
    assert "created_at_y" in out.columns and "Created at" in out.columns
    rows = sorted((r["Name"], r["Created at"], r["Billing Name"], r["Shipping Name"], r["Financial Status"]) for r in out.collect())
    assert rows == [
        ("100000001", "2019-03-10T02:30:00Z", "Zoë O'Neil", None, None),
        ("100000002", None, None, None, "5.0000"),
        ("100000003", "2020-01-01T10:00:00Z", "A B", "C D", "1.0000"),
        ("100000003", "2020-01-01T10:00:00Z", "E F", "G H", "1.0000"),
    ]


def test_empty_export_keeps_its_layout(spark):
    from storeledger.sinks.files import conform_layout

    so = frame(spark, "store_orders", [])
    out = conform_layout(orders.invoice_export(so, _holidays(spark), AS_OF, "2025-02-01"), orders.INVOICE_LAYOUT)
    assert out.columns == [label for _, label in orders.INVOICE_LAYOUT] and out.count() == 0
    partial = spark.createDataFrame([("1", None)], "order_number string, sku string")
    row = conform_layout(partial, [("order_number", "Order Number"), ("sku", "SKU"), ("duties", "Duties")]).first()
    assert tuple(row) == ("1", "", "0.00")


def test_accounting_rest_can_repeat_totals(spark):
    base = {"order_number": 1, "name": "#1", "created_at": "2025-02-01T08:00:00-07:00", "cancelled_at": None,
            "financial_status": None, "fulfillment_status": None, "currency": "EUR",
            "subtotal_price": d(30), "total_discounts": d(0), "total_tax": d(6), "total_shipping_price": d(5),
            "shipping_lines": [], "transactions": [], "landed_at": LANDED, "tags_text": "", "id": "1",
            "line_items": [
                {"variant_id": None, "sku": "A", "quantity": 1, "current_quantity": 1, "unit_price": d(10),
                 "tax_lines": [], "discounts": [], "duties": []},
                {"variant_id": None, "sku": "B", "quantity": 1, "current_quantity": 1, "unit_price": d(20),
                 "tax_lines": [], "discounts": [], "duties": []},
            ]}
    ro = frame(spark, "rest_orders", [base])
    cat = spark.createDataFrame([], "variant_id string, product_id string, inventory_item_id string, sku string, barcode string, inventory_quantity int, available_for_sale boolean")
    repeated = rest_orders.accounting_export_rest(ro, cat, AS_OF, totals_on_first_row=False).collect()
    assert [r["subtotal_price"] for r in repeated] == [Decimal("30.00"), Decimal("30.00")]
    once = rest_orders.accounting_export_rest(ro, cat, AS_OF).orderBy("line_pos").collect()
    assert [r["subtotal_price"] for r in once] == [Decimal("30.00"), None]


def test_cost_not_found_layout_with_hyphenated_style(spark):
    sheet = spark.createDataFrame(
        [("s", 1, "9", "Name", "W10078-TK", "5", "M", None, " 3.50 ", "1", "2"),
         ("s", 2, "9", "Name", "10078-TK", "005", "M", "", "4.00", "1", "2")],
        "sheet string, row_no bigint, CUSTNO string, CUSTNM string, STYLE string, CLRCDE string, SIZE string, DIM string, COST string, GSELL string, NSELL string",
    )
    cat = _catalog(spark, [("v1", "p", "i1", "10078-TK-005-32D", "b", 1, True)])
    lists = spark.createDataFrame([], "list_name string, line_no int, line string")
    # Both rows reach the same key; an empty dimension matches the variant.
    assert costing.cost_not_found(sheet, cat, lists).count() == 0
    other = _catalog(spark, [("v1", "p", "i1", "10079-TK-005-32D", "b", 1, True)])
    rows = [tuple(r) for r in costing.cost_not_found(sheet, other, lists).orderBy("COST").collect()]
    assert rows == [("", "", "10078-TK", "005", "", "", "3.50", "", ""), ("", "", "10078-TK", "005", "", "", "4.00", "", "")]


def test_payout_checks_without_transactions(spark):
    p = frame(spark, "payouts", [
        {"id": "gid://store/Payout/70000000001", "issued_at": "2025-03-05", "status": "PAID", "currency": "USD",
         "net": d(10), "gross": d(10), "charges_gross": None},
        {"id": "gid://store/Payout/70000000002", "issued_at": "2025-03-06", "status": "SCHEDULED", "currency": "USD",
         "net": d(5), "gross": d(5), "charges_gross": d(7)},
    ])
    t = frame(spark, "balance_txns", [
        {"id": "gid://x/1", "transaction_date": "2025-03-01T09:00:00-07:00", "type": "CHARGE", "order_name": "#9",
         "payout_id": "gid://store/Payout/70000000002", "amount": d(7), "fee": d(1), "net": d(6)},
        {"id": "gid://x/1", "transaction_date": "2025-03-01T09:00:00-07:00", "type": "CHARGE", "order_name": "#9",
         "payout_id": "gid://store/Payout/70000000002", "amount": d(7), "fee": d(1), "net": d(6)},
        {"id": "gid://x/2", "transaction_date": "2025-03-01T10:00:00-07:00", "type": "TRANSFER", "order_name": None,
         "payout_id": "gid://store/Payout/70000000002", "amount": d(-6), "fee": d(0), "net": d(-6)},
    ])
    got = {r["payout_id"][-1]: (r["ledger_net"], r["net_difference"], r["charges_gross"], r["charges_difference"], r["txn_count"])
           for r in payouts.payout_ledger_check(p, t).collect()}
    assert got == {
        "1": (Decimal("0.00"), Decimal("10.00"), Decimal("0.00"), Decimal("0.00"), 0),
        "2": (Decimal("6.00"), Decimal("-1.00"), Decimal("7.00"), Decimal("0.00"), 1),
    }
    months = payouts.payout_cashflow_monthly(p).collect()
    assert [(r["month"], r["payouts"], r["net"], r["paid_net"]) for r in months] == [("2025-03", 2, Decimal("15.00"), Decimal("10.00"))]


def test_erp_gaps_and_duplicates(spark):
    t = frame(spark, "balance_txns", [
        {"id": "gid://x/1", "transaction_date": "2025-03-01T09:00:00-07:00", "type": "CHARGE", "order_name": "#1",
         "payout_id": None, "amount": d(7), "fee": d(1), "net": d(6)},
        {"id": "gid://x/2", "transaction_date": "2025-03-01T09:00:00-07:00", "type": "CHARGE", "order_name": "#2",
         "payout_id": None, "amount": d(3), "fee": d(0), "net": d(3)},
        {"id": "gid://x/3", "transaction_date": "2025-03-01T09:00:00-07:00", "type": "REFUND", "order_name": "#3",
         "payout_id": None, "amount": d(-3), "fee": d(0), "net": d(-3)},
    ])
    # Invented ERP rows: '2' only for another customer, '3' never charged, '1' twice.
    erp = spark.createDataFrame(
        [("1  ", 120, d(7), " A1 "), ("1", 120, None, None), ("2", 7, d(3), "B"), ("3", 120, None, "C")],
        "ADDEBR string, ADSLD int, ADDEBA decimal(18,2), ADREFN string",
    )
    gaps = {r["order_ref"]: (r["side"], r["ledger_amount"], r["erp_amount"]) for r in payouts.erp_invoice_gaps(t, erp).collect()}
    assert gaps == {"2": ("missing_in_erp", Decimal("3.00"), None), "3": ("not_in_ledger", None, None)}
    dups = [(r["order_ref"], r["rows"], r["invoice_numbers"], r["total_amount"]) for r in payouts.duplicate_erp_invoices(erp).collect()]
    assert dups == [("1", 2, ["A1"], Decimal("7.00"))]


def test_refund_rate_counts_each_refund_once(spark):
    orders_df = frame(spark, "store_orders", [store_order(1, "#1001", [line(barcode=" B ", qty=4), line(barcode="", qty=2)])])
    shared = _refund("r1", 5, lines=[("B", 5, 0)])
    doc = _doc(returns=[{"id": "ret", "shipping_fees": [], "refunds": [shared]}], direct=[shared])
    docs = frame(spark, "refund_docs", [doc])
    rows = [tuple(r) for r in refunds.refund_rate_by_barcode(orders_df, docs).collect()]
    # The refund id appears under a return and directly: its line counts once.
    assert rows == [("B", 4, 1, 0.25)]


def test_every_line_of_a_new_order_gets_a_refund_score(spark):
    odd = [line(barcode=None), line(barcode=" "), line(variant=False), line(qty=0)]
    assert propensity.sold_lines(frame(spark, "store_orders", [store_order(1, "#1", odd)])).count() == 4
