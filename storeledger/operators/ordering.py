"""Order-dependent selections written as distributed operators.

Many rules are "the latest version wins", "the first in catalog order" or
"the last line wins".  They are expressed either as a ranked window, which
Spark plans with a partial per-key limit before the shuffle, or as
``min_by``/``max_by`` aggregates, which combine map-side.  Either way a hot
key is reduced inside each map task before it reaches a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key under ``order`` (ascending unless given)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row of each key under the ascending ``order`` columns."""
    return first_per_key(df, keys, [F.col(c).desc_nulls_last() for c in order])


def latest_version(df: DataFrame, key: str, version_col: str, as_of=None) -> DataFrame:
    """Current version of each entity: greatest ``version_col`` at or before ``as_of``.

    Rows equal in key and version are identical copies, so ties are harmless.
    """
    if as_of is not None:
        df = df.filter(F.col(version_col) <= as_of)
    return last_per_key(df, [key], [version_col])


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse repeated copies sharing ``key`` (they are identical)."""
    return df.dropDuplicates([key])


def attach_single_row(df: DataFrame, single: DataFrame) -> DataFrame:
    """Add the columns of a table that holds at most one row (a global aggregate).

    Each column becomes an uncorrelated scalar subquery, computed once and
    used as a constant: no join, no broadcast of ``df``.  Values are null
    when ``single`` is empty.
    """
    return df.withColumns({c: single.select(c).scalar() for c in single.columns})


def left_join_nullable_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str, row_key: Sequence[str]) -> DataFrame:
    """Left join that spreads rows with a null key instead of piling them up.

    Null keys never match, but a plain left join still sends every such row
    to the one reducer that owns the null hash; when a large share of rows
    has no key, that reducer becomes the bottleneck.  Null keys are replaced
    by values that cannot match (a control character prefix and a hash of
    ``row_key``, the columns that tell rows apart) so they hash evenly, in the
    same single pass over ``left``.  A retried task gives its rows the same
    values, so none is lost or doubled.
    """
    spread = F.coalesce(
        F.col(left_key),
        F.concat(F.lit("\u0000"), F.xxhash64(*row_key).cast("string")),
    )
    keyed = left.withColumn("_join_key", spread)
    joined = keyed.join(right, keyed["_join_key"] == right[right_key], "left")
    return joined.drop("_join_key")


def latest_version_where(
    df: DataFrame, key: str, version_col: str, narrow_cols, keep, cutoff=None, by_row: bool = False
) -> DataFrame:
    """Current versions of the entities ``keep`` selects, with all columns.

    The latest version per key is found on ``narrow_cols`` only; full rows are
    then fetched for the kept (key, version) pairs with a semi join, which the
    planner broadcasts when the kept set is small, so wide rows of entities
    that are not kept are never shuffled.  Rows equal in key and version must
    be identical copies.  With ``by_row``, ``keep`` is a plain row filter: full
    rows pass it before the semi join too, so even a shuffled join moves only
    rows that may be kept.
    """
    landed = df if cutoff is None else df.filter(F.col(version_col) <= cutoff)
    narrow = latest_version(landed.select(key, version_col, *narrow_cols), key, version_col)
    wanted = keep(narrow).select(key, version_col)
    rows = keep(landed) if by_row else landed
    rows = rows.join(wanted, [key, version_col], "left_semi")
    return latest_version(rows, key, version_col)
