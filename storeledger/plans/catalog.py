"""Product catalog: the variant dimension and barcode quality reports.

The catalog lands flattened to one row per variant; overlapping pages repeat
rows identically.  Catalog order is ``product_id`` then ``variant_id`` (both
equal-length digit texts), which decides "first" and "last" rules.
Barcodes are compared as stored unless a job says it trims them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import not_blank, strip_ws
from storeledger.operators.components import connected_components

VARIANT_COLUMNS = [
    "variant_id",
    "product_id",
    "inventory_item_id",
    "sku",
    "barcode",
    "inventory_quantity",
    "available_for_sale",
]

# Catalog order: product, then variant.
CATALOG_ORDER = ["product_id", "variant_id"]


def variant_dimension(variants: DataFrame) -> DataFrame:
    """One row per variant id.

    Rows sharing a variant id are identical copies, so a plain ``distinct``
    (a hash aggregate that combines map-side) collapses them.
    """
    return variants.select(*VARIANT_COLUMNS).distinct()


def catalog_key(c: str = "barcode"):
    """Barcode usable as a lookup key: as stored, not blank after trimming."""
    return F.col(c).isNotNull() & not_blank(c)


def barcode_census(catalog: DataFrame) -> DataFrame:
    """Distinct non-blank barcodes (as stored) and how many variants carry each."""
    return (
        catalog.filter(catalog_key())
        .groupBy("barcode")
        .agg(F.count_distinct("variant_id").alias("variants"))
    )


def distinct_barcode_total(catalog: DataFrame) -> DataFrame:
    """The distinct-barcode count as a one-row table."""
    return barcode_census(catalog).agg(F.count(F.lit(1)).alias("distinct_barcodes"))


def barcode_index_entries(catalog: DataFrame) -> DataFrame:
    """Index entries from one catalog: the last variant in catalog order per barcode."""
    order = F.struct(*[F.col(c) for c in CATALOG_ORDER])
    winner = F.max_by(F.struct("variant_id", "inventory_item_id", "product_id"), order)
    return (
        catalog.filter(catalog_key())
        .groupBy("barcode")
        .agg(winner.alias("w"))
        .select("barcode", "w.variant_id", "w.inventory_item_id", "w.product_id")
    )


def upsert_barcode_index(index: DataFrame | None, catalog: DataFrame) -> DataFrame:
    """Insert or overwrite entries from ``catalog``; never delete.

    Returns the full new index with ``change`` = inserted, changed or
    unchanged, so a run can report what it touched.
    """
    fresh = barcode_index_entries(catalog)
    if index is None:
        return fresh.withColumn("change", F.lit("inserted"))
    old = index.select(
        "barcode",
        F.col("variant_id").alias("_ov"),
        F.col("inventory_item_id").alias("_oi"),
        F.col("product_id").alias("_op"),
    )
    merged = old.join(fresh, "barcode", "full_outer")
    change = (
        F.when(F.col("_ov").isNull() & F.col("_oi").isNull() & F.col("_op").isNull(), "inserted")
        .when(F.col("variant_id").isNull() & F.col("inventory_item_id").isNull(), "unchanged")
        .when(
            F.col("_ov").eqNullSafe(F.col("variant_id"))
            & F.col("_oi").eqNullSafe(F.col("inventory_item_id"))
            & F.col("_op").eqNullSafe(F.col("product_id")),
            "unchanged",
        )
        .otherwise("changed")
    )
    is_new = F.col("variant_id").isNotNull() | F.col("inventory_item_id").isNotNull()
    return merged.select(
        "barcode",
        F.when(is_new, F.col("variant_id")).otherwise(F.col("_ov")).alias("variant_id"),
        F.when(is_new, F.col("inventory_item_id")).otherwise(F.col("_oi")).alias("inventory_item_id"),
        F.when(is_new, F.col("product_id")).otherwise(F.col("_op")).alias("product_id"),
        change.alias("change"),
    )


def first_variant_per_barcode(catalog: DataFrame, cols=("product_id", "variant_id")) -> DataFrame:
    """For each stored barcode, the first variant in catalog order."""
    order = F.struct(*[F.col(c) for c in CATALOG_ORDER])
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), order)
    return (
        catalog.filter(F.col("barcode").isNotNull())
        .groupBy("barcode")
        .agg(picked.alias("f"))
        .select("barcode", *[F.col(f"f.{c}").alias(c) for c in cols])
    )


def find_by_barcode(catalog: DataFrame, probes: DataFrame) -> DataFrame:
    """Look up each probe barcode (exact, as stored) in catalog order."""
    first = first_variant_per_barcode(catalog)
    p = probes.select("barcode").distinct()
    return p.join(first, "barcode", "left").select(
        "barcode",
        F.col("variant_id").isNotNull().alias("found"),
        "product_id",
        "variant_id",
    )


def product_variants(catalog: DataFrame, product_id: str) -> DataFrame:
    """Variant ids and stored barcodes of one product."""
    return (
        catalog.filter(F.col("product_id") == F.lit(product_id))
        .select("variant_id", "barcode")
        .dropDuplicates(["variant_id"])
    )


def shared_barcodes(catalog: DataFrame) -> DataFrame:
    """Trimmed barcodes held by two or more variants."""
    trimmed = strip_ws("barcode")
    rows = catalog.select(
        trimmed.alias("key"),
        "variant_id",
        (F.col("barcode") != trimmed).alias("_padded"),
    ).filter(F.col("key").isNotNull() & (F.col("key") != ""))
    grouped = rows.groupBy("key").agg(
        F.count_distinct("variant_id").alias("variants"),
        F.array_sort(F.collect_set("variant_id")).alias("variant_ids"),
        F.max(F.col("_padded").cast("int")).cast("boolean").alias("padded"),
    )
    return grouped.filter(F.col("variants") >= 2).select(
        F.col("key").alias("barcode"), "variants", "variant_ids", "padded"
    )


def shared_barcode_groups(catalog: DataFrame) -> DataFrame:
    """Variants linked through shared trimmed barcodes or SKUs, as groups.

    Links form a bipartite graph between variants and link keys; groups are
    its connected components, found by distributed min-label propagation.
    """
    base = catalog.select("variant_id", "barcode", "sku").distinct()
    by_barcode = base.select(
        "variant_id", F.concat(F.lit("b:"), strip_ws("barcode")).alias("link")
    ).filter(not_blank("barcode"))
    by_sku = base.select("variant_id", F.concat(F.lit("s:"), strip_ws("sku")).alias("link")).filter(
        not_blank("sku")
    )
    edges = by_barcode.unionByName(by_sku).distinct()
    # Only links shared by two or more variants can join a group; variants
    # whose links are all private stay alone and never enter propagation.
    shared = edges.groupBy("link").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("link")
    labels = connected_components(edges.join(shared, "link", "left_semi"), "variant_id", "link")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (
        labels.join(sizes, "component")
        .filter(F.col("size") >= 2)
        .select("variant_id", F.col("component").alias("group_id"), "size")
    )


def sku_shape_exceptions(catalog: DataFrame) -> DataFrame:
    """Variants whose SKU cannot take part in style-colour cost matching."""
    sku = F.col("sku")
    problem = (
        F.when(sku.isNull() | (sku == ""), "missing")
        .when(sku != strip_ws(sku), "white_space")
        .when(F.size(F.split(sku, "-", -1)) < 3, "too_few_parts")
    )
    return (
        catalog.select("variant_id", "sku", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
        .dropDuplicates(["variant_id"])
    )
