"""Legacy shop migration: old order exports in the storefront's import layout.

Orders are joined to their addresses on ``entity_id`` (a left join where
null keys match each other, as the old export tool did), mapped columns are
renamed, dates rewritten as ISO with a literal ``Z`` and full names built
from their parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.tables import POSITION

# Old export column -> import column.
LEGACY_COLUMN_MAP = {
    "increment_id": "Name",
    "created_at": "Created at",
    "base_grand_total": "Total",
    "base_total_paid": "Financial Status",
    "status": "Fulfillment Status",
    "customer_email": "Email",
    "billing_name": "Billing Name",
    "shipping_name": "Shipping Name",
    "base_total_tax": "Taxes",
    "base_shipping_amount": "Shipping",
}


def join_addresses(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left join on entity_id; clashing columns get ``_x`` (order) and ``_y`` (address).

    A column clashes with one of the other table and with the import columns that the
    mapped ones become.  Case doesn't count, as tables can't hold both ``Email`` and ``email``.
    """
    present = {*orders.columns, *addresses.columns}
    imported = {new.lower() for old, new in LEGACY_COLUMN_MAP.items() if old in present}
    own, other = ({c.lower() for c in df.columns} for df in (orders, addresses))
    clash = {c for c in present if c.lower() in (own & other | imported)} - {"entity_id"}
    o = orders.select(
        *[F.col(c).alias(f"{c}_x" if c in clash else c) for c in orders.columns]
    )
    a = addresses.select(
        *[
            F.col(c).alias("_addr_entity_id" if c == "entity_id" else (f"{c}_y" if c in clash else c))
            for c in addresses.columns
        ]
    )
    joined = o.join(a, o["entity_id"].eqNullSafe(a["_addr_entity_id"]), "left")
    return joined.drop("_addr_entity_id")


def map_legacy_columns(df: DataFrame, mapping: dict[str, str] = LEGACY_COLUMN_MAP) -> DataFrame:
    """Rename mapped columns that are present; the rest are kept."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def full_name(first: str, last: str):
    """First name, space, last name; null when either part is null."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def iso_z(c: str):
    """``yyyy-MM-dd HH:mm:ss`` text rewritten as ISO with a literal ``Z``.

    The rewrite is textual (after checking the text is a valid date-time), so
    it does not depend on the session time zone; invalid text gives null.
    """
    text = F.col(c)
    valid = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$") & F.try_to_timestamp(
        text, F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()
    return F.when(valid, F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("Z")))


def migrate_orders(legacy_orders: DataFrame, legacy_addresses: DataFrame, names: bool = True) -> DataFrame:
    """The import table: one row per order and matching address.

    Repeated export rows of one order (equal ``entity_id``) are copies and
    are collapsed first so an order is never imported twice.  The order's own
    ``created_at`` feeds ``Created at``.  ``names`` builds the billing and
    shipping names from the address; without it the order's own names stay.
    """
    return _import_rows(legacy_orders.distinct(), legacy_addresses, names)


def _import_rows(orders: DataFrame, addresses: DataFrame, names: bool) -> DataFrame:
    joined = join_addresses(orders, addresses)
    if "created_at_x" in joined.columns:
        joined = joined.withColumnRenamed("created_at_x", "created_at")
    renamed = map_legacy_columns(joined)
    out = renamed.withColumn("Created at", iso_z("Created at"))
    for kind in ("billing", "shipping") if names else ():
        parts = f"{kind}_firstname", f"{kind}_lastname"
        if set(parts) <= set(out.columns):
            out = out.withColumn(f"{kind.capitalize()} Name", full_name(*parts))
    return out


def migrate_first(legacy_orders: DataFrame, legacy_addresses: DataFrame, n: int, names: bool = True) -> DataFrame:
    """The first ``n`` rows of the import table in the order of the input files; -1 gives all rows.

    Both tables carry the position that ``with_position`` adds when they are read.
    Every order has a row at least, so only the first ``n`` orders meet the addresses.
    """
    if n == -1:
        return migrate_orders(legacy_orders.drop(POSITION), legacy_addresses.drop(POSITION), names)
    columns = [c for c in legacy_orders.columns if c != POSITION]
    orders = legacy_orders.groupBy(*columns).agg(F.min(POSITION).alias(POSITION))
    rows = _import_rows(orders.orderBy(POSITION).limit(n), legacy_addresses, names)
    own, address = f"{POSITION}_x", f"{POSITION}_y"
    return rows.orderBy(own, address).limit(n).drop(own, address)
