"""Style-colour keys that link cost sheet rows to catalog SKUs.

Catalog SKUs are ``STYLE-COLOUR-SIZEDIM``.  Cost sheets spell the style with
workbook decorations that are removed in a fixed order: a leading ``W``, a
trailing ``W``, a trailing ``WC``; then a trailing ``-1F``/``-2F`` becomes
``-5``, otherwise a trailing ``-1``/``-2`` is dropped.  Colours are padded to
three digits but never cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.functions.columns import col_, strip_ws


def sheet_style(style: str | Column) -> Column:
    s = strip_ws(col_(style))
    s = F.regexp_replace(s, "^W", "")
    s = F.regexp_replace(s, "W$", "")
    s = F.regexp_replace(s, "WC$", "")
    return F.when(s.rlike("-[12]F$"), F.regexp_replace(s, "-[12]F$", "-5")).otherwise(
        F.regexp_replace(s, "-[12]$", "")
    )


def sheet_colour(colour: str | Column) -> Column:
    c = strip_ws(col_(colour))
    return F.when(F.length(c) < 3, F.lpad(c, 3, "0")).otherwise(c)


def style_colour_key(style: str | Column, colour: str | Column) -> Column:
    return F.concat(sheet_style(style), F.lit("-"), sheet_colour(colour))


def key_style(key: str | Column) -> Column:
    """The style part of a key: text before its last hyphen."""
    return F.regexp_extract(col_(key), r"^(.*)-[^-]*$", 1)


def key_colour(key: str | Column) -> Column:
    """The colour part of a key: text after its last hyphen."""
    return F.substring_index(col_(key), "-", -1)


def sku_prefixes(sku: str | Column) -> Column:
    """Every hyphen prefix of a SKU that is followed by another part.

    ``A-B-C-D`` gives ``A``, ``A-B``, ``A-B-C``.  Joining cost keys against
    these prefixes turns the "SKU starts with key-" test into an equi join.
    """
    parts = F.split(col_(sku), "-", -1)
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda k: F.array_join(F.slice(parts, 1, k), "-"),
    )
