"""Cost import: unit costs from the cost workbook onto catalog items.

Sheet rows are matched to variants through their style-colour key: a variant
matches when its SKU starts with ``key-``, has three or more hyphen parts and
its last part ends with the row's dimension (an empty dimension matches
all).  The prefix test is an equi join against each SKU's hyphen prefixes,
so matching never pairs every row with every variant.  A progress list of
finished style-colours lets a stopped run resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import MONEY, strip_ws
from storeledger.functions.style import key_colour, key_style, sku_prefixes, style_colour_key
from storeledger.sources.control_lists import COST_PROGRESS

# Decimal text: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

NOT_FOUND_COLUMNS = ["CUSTNO", "CUSTNM", "STYLE", "CLRCDE", "SIZE", "DIM", "COST", "GSELL", "NSELL"]


def _cost_value():
    text = strip_ws("COST")
    return F.when(text.rlike(_DECIMAL), text.try_cast(MONEY))


def parse_cost_sheet(cost_sheet: DataFrame) -> DataFrame:
    """Normalised sheet rows with a validity flag (invalid rows are the quarantine)."""
    style = strip_ws("STYLE")
    colour = strip_ws("CLRCDE")
    cost = _cost_value()
    valid = (
        F.coalesce(style != "", F.lit(False))
        & F.coalesce(colour != "", F.lit(False))
        & cost.isNotNull()
    )
    return cost_sheet.select(
        "sheet",
        "row_no",
        style.alias("style"),
        colour.alias("colour"),
        F.coalesce(strip_ws("DIM"), F.lit("")).alias("dim"),
        cost.alias("cost"),
        valid.alias("valid"),
    )


def cost_style_keys(cost_sheet: DataFrame) -> DataFrame:
    """Catalog key and dimension of each row with a style and a colour."""
    has_codes = (strip_ws("STYLE") != "") & (strip_ws("CLRCDE") != "")
    return cost_sheet.filter(has_codes).select(
        "sheet",
        "row_no",
        style_colour_key("STYLE", "CLRCDE").alias("key"),
        F.coalesce(strip_ws("DIM"), F.lit("")).alias("dim"),
    )


def valid_cost_rows(cost_sheet: DataFrame) -> DataFrame:
    """Rows with style, colour and a decimal cost: sheet, row_no, key, dim, cost, cost_text."""
    has_codes = (strip_ws("STYLE") != "") & (strip_ws("CLRCDE") != "")
    return cost_sheet.filter(has_codes & _cost_value().isNotNull()).select(
        "sheet",
        "row_no",
        style_colour_key("STYLE", "CLRCDE").alias("key"),
        F.coalesce(strip_ws("DIM"), F.lit("")).alias("dim"),
        _cost_value().alias("cost"),
        strip_ws("COST").alias("cost_text"),
    )


def finished_keys(control_lists: DataFrame) -> DataFrame:
    """Style-colour keys already done, from the progress list."""
    lines = control_lists.filter(F.col("list_name") == COST_PROGRESS).select(
        strip_ws("line").alias("line")
    )
    with_comma = lines.filter((F.col("line") != "") & F.col("line").contains(","))
    style = strip_ws(F.substring_index("line", ",", 1))
    colour = strip_ws(F.expr("substring(line, instr(line, ',') + 1)"))
    return with_comma.select(F.concat(style, F.lit("-"), colour).alias("key")).distinct()


def skip_processed(rows: DataFrame, done: DataFrame) -> DataFrame:
    return rows.join(done, "key", "left_anti")


def match_costs(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of (key, dim) and matching variant (equi join on SKU prefixes).

    The match depends only on a row's key and dimension, so callers reduce
    sheet rows to distinct (key, dim) pairs (or to the winning row of each)
    before joining; repeated sheet rows never multiply the join.
    """
    skus = catalog.select("variant_id", "inventory_item_id", "sku").filter(
        F.col("sku").isNotNull() & (F.size(F.split("sku", "-", -1)) >= 3)
    )
    prefixed = skus.select(
        "variant_id",
        "inventory_item_id",
        F.substring_index("sku", "-", -1).alias("_last"),
        F.explode(sku_prefixes("sku")).alias("key"),
    )
    return rows.join(prefixed, "key").filter(F.col("_last").endswith(F.col("dim"))).drop("_last")


def matched_key_dims(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (key, dim) pairs of ``rows`` that match at least one variant."""
    pairs = rows.select("key", "dim").distinct()
    return match_costs(pairs, catalog).select("key", "dim").distinct()


def cost_import(cost_sheet: DataFrame, catalog: DataFrame, control_lists: DataFrame) -> DataFrame:
    """Unit cost per inventory item; the last row by sheet, row_no wins.

    Rows sharing (key, dim) reach the same items, so only the last of them can
    win any item: rows are first reduced to that winner per (key, dim).
    """
    rows = skip_processed(valid_cost_rows(cost_sheet), finished_keys(control_lists))
    order = F.struct("sheet", "row_no")
    winners = rows.groupBy("key", "dim").agg(
        F.max_by(F.struct("cost", "sheet", "row_no"), order).alias("w")
    ).select("key", "dim", "w.cost", "w.sheet", "w.row_no")
    matched = match_costs(winners, catalog)
    return (
        matched.groupBy("inventory_item_id")
        .agg(F.max_by(F.struct("cost", "key", "sheet", "row_no"), order).alias("w"))
        .select("inventory_item_id", "w.cost", "w.key", "w.sheet", "w.row_no")
    )


def cost_not_found(cost_sheet: DataFrame, catalog: DataFrame, control_lists: DataFrame) -> DataFrame:
    """Valid, unfinished rows that match no variant, in the sheet layout."""
    rows = skip_processed(valid_cost_rows(cost_sheet), finished_keys(control_lists))
    missing = rows.join(matched_key_dims(rows, catalog), ["key", "dim"], "left_anti")
    blank = F.lit("")
    return missing.select(
        blank.alias("CUSTNO"),
        blank.alias("CUSTNM"),
        key_style("key").alias("STYLE"),
        key_colour("key").alias("CLRCDE"),
        blank.alias("SIZE"),
        F.col("dim").alias("DIM"),
        F.col("cost_text").alias("COST"),
        blank.alias("GSELL"),
        blank.alias("NSELL"),
    )


def cost_progress_next(cost_sheet: DataFrame, catalog: DataFrame, control_lists: DataFrame) -> DataFrame:
    """Finished style-colours so far plus the ones this run matched."""
    done = finished_keys(control_lists)
    rows = skip_processed(valid_cost_rows(cost_sheet), done)
    touched = matched_key_dims(rows, catalog).select("key")
    keys = done.unionByName(touched).distinct()
    return keys.select(key_style("key").alias("style"), key_colour("key").alias("colour")).distinct()
