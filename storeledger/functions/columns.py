"""Column expressions shared by every job.

All helpers return ``Column`` objects built from ``pyspark.sql.functions`` so
they stay inside the JVM and whole-stage code generation.  Money is exact
``DECIMAL(18,2)`` throughout; text cleaning follows the conventions of the
landed storefront and ERP data (padding may be spaces or tabs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(9,6)"

# Leading or trailing white space of any kind (spaces, tabs, line breaks).
_EDGE_WS = r"^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim all surrounding white space, not only spaces as ``trim`` does."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def is_blank(c: str | Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def not_blank(c: str | Column) -> Column:
    return ~is_blank(c)


def money(c: str | Column) -> Column:
    return col_(c).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def money_or_zero(c: str | Column) -> Column:
    return F.coalesce(money(c), zero_money())


def sum_money_array(arr: str | Column, value=None) -> Column:
    """Sum an array of money (or of structs via ``value``); empty or null is 0.

    Each step is cast back to ``DECIMAL(18,2)`` so the accumulator type is
    stable, which ``aggregate`` requires.
    """
    pick = value if value is not None else (lambda x: x)
    return F.aggregate(
        F.coalesce(col_(arr), F.array()),
        zero_money(),
        lambda acc, x: (acc + F.coalesce(pick(x), zero_money())).cast(MONEY),
    )


def neg_abs(c: str | Column) -> Column:
    """Refund amounts are reported as negative magnitudes."""
    return (-F.abs(col_(c))).cast(MONEY)


def strip_hash(c: str | Column) -> Column:
    """Order names carry a ``#``; exports and the ERP use the bare number."""
    return F.regexp_replace(col_(c), "#", "")


def last_chars(c: str | Column, n: int) -> Column:
    return F.substring(col_(c), -n, n)


def after_last_slash(c: str | Column) -> Column:
    """Trailing segment of a ``gid://`` style id."""
    return F.substring_index(col_(c), "/", -1)


def written_date(c: str | Column) -> Column:
    """The calendar date as written in an ISO text, in its own offset."""
    return F.try_to_date(F.substring(col_(c), 1, 10), "yyyy-MM-dd")


def instant(c: str | Column) -> Column:
    """ISO text with an offset or ``Z`` to a UTC instant."""
    return F.try_to_timestamp(col_(c))


def ts_lit(value) -> Column:
    """A timestamp parameter given as text, datetime or Column."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")
