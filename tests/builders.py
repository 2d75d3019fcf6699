"""Small hand-built tables with the landed schemas, for worked cases.

Rows are made up for the tests; ids, names and amounts are invented.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tests.conftest import data_dir


def schema_of(spark, table: str):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).schema


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


LANDED = dt.datetime(2025, 2, 1, 12, 0, 0)


def line(barcode="000000000101", qty=1, current=None, price=10, taxes=(), discounts=(), duties=(),
         variant=True, variant_id="40000000000001", sku="10000-001-M", titles=None):
    tax_lines = [
        {"title": (titles[i] if titles else "Tax"), "rate": Decimal("0.100000"), "price": d(t)}
        for i, t in enumerate(taxes)
    ]
    return {
        "variant_id": variant_id,
        "variant": {"barcode": barcode} if variant else None,
        "sku": sku,
        "quantity": qty,
        "current_quantity": qty if current is None else current,
        "unit_price": d(price),
        "tax_lines": tax_lines,
        "discounts": [d(x) for x in discounts],
        "duties": [d(x) for x in duties],
    }


def store_order(oid, name, lines, created="2025-01-31T23:30:00-07:00", tags=(), fin="PAID",
                ful="UNFULFILLED", shipping_taxes=(), shipping_discounts=(), shipping_price=5,
                fees=(), landed=LANDED, currency="USD", subtotal=0, discounts=0, tax=0):
    return {
        "id": f"gid://store/Order/{oid}",
        "name": name,
        "tags": list(tags),
        "created_at": created,
        "financial_status": fin,
        "fulfillment_status": ful,
        "currency": currency,
        "subtotal_price": d(subtotal),
        "total_discounts": d(discounts),
        "total_tax": d(tax),
        "total_shipping_price": d(shipping_price),
        "shipping_lines": [
            {
                "price": d(shipping_price),
                "discounts": [d(x) for x in shipping_discounts],
                "taxes": [d(x) for x in shipping_taxes],
            }
        ],
        "line_items": lines,
        "transactions": [
            {"kind": "SALE", "status": "SUCCESS", "amount": d(100), "fees": [d(x) for x in fees]}
        ],
        "landed_at": landed,
    }


def frame(spark, table, rows):
    schema = schema_of(spark, table)
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
