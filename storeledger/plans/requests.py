"""Order-name requests typed into the export form.

A request line lists order names separated by commas.  Pieces are trimmed
and blanks dropped; a request is valid when at least one name remains and
every name starts with ``#``.  Valid requests are normalised to one
``, ``-separated list, which is what the named invoice export consumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import strip_ws
from storeledger.sources.control_lists import ORDER_REQUESTS


def validate_order_names(requests: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``valid`` and ``names`` to each request row."""
    pieces = F.filter(
        F.transform(F.split(F.coalesce(F.col(line_col), F.lit("")), ","), lambda p: strip_ws(p)),
        lambda p: p != "",
    )
    staged = requests.withColumn("_names", pieces)
    valid = (F.size("_names") > 0) & F.forall("_names", lambda n: n.startswith("#"))
    return staged.withColumn("valid", valid).withColumn(
        "names", F.when(F.col("valid"), F.array_join("_names", ", "))
    ).drop("_names")


def order_name_requests(control_lists: DataFrame) -> DataFrame:
    """One row per request line: line_no, valid, names."""
    reqs = control_lists.filter(F.col("list_name") == ORDER_REQUESTS)
    return validate_order_names(reqs).select("line_no", "valid", "names")


def requested_order_names(control_lists: DataFrame) -> DataFrame:
    """Distinct order names of all valid requests, as a ``key`` column."""
    reqs = control_lists.filter(F.col("list_name") == ORDER_REQUESTS)
    pieces = F.filter(
        F.transform(F.split(F.coalesce(F.col("line"), F.lit("")), ","), lambda p: strip_ws(p)),
        lambda p: p != "",
    )
    staged = reqs.select(pieces.alias("names"))
    valid = staged.filter((F.size("names") > 0) & F.forall("names", lambda n: n.startswith("#")))
    return valid.select(F.explode("names").alias("key")).distinct()
