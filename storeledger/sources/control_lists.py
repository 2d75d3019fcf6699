"""Hand-kept lists: holidays, whitelist, cost progress, locations, requests.

The lists arrive as one table of lines (``list_name``, ``line_no``, ``line``).
Values are trimmed of white space, blanks dropped and repeats collapsed; an
absent list simply yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import strip_ws

HOLIDAYS = "holidays"
WHITELIST = "whitelist"
COST_PROGRESS = "cost_progress"
LOCATIONS = "locations"
ORDER_REQUESTS = "order_requests"


def load_control_list(control_lists: DataFrame) -> DataFrame:
    """One row per list and distinct trimmed non-empty value.

    Columns: list_name, value, first_line_no (smallest line giving it).
    """
    return (
        control_lists.select("list_name", "line_no", strip_ws("line").alias("value"))
        .filter(F.col("value") != "")
        .groupBy("list_name", "value")
        .agg(F.min("line_no").alias("first_line_no"))
    )


def list_values(control_lists: DataFrame, name: str) -> DataFrame:
    """Clean distinct values of one list: value, first_line_no."""
    return load_control_list(control_lists.filter(F.col("list_name") == name)).drop("list_name")


def holiday_dates(control_lists: DataFrame) -> DataFrame:
    """Valid holiday dates (``yyyy-MM-dd``); malformed lines are ignored."""
    return (
        list_values(control_lists, HOLIDAYS)
        .select(F.try_to_date("value", "yyyy-MM-dd").alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
    )


def default_location(control_lists: DataFrame) -> DataFrame:
    """The first non-blank location line by line number: one row, location_id."""
    locs = list_values(control_lists, LOCATIONS)
    return locs.groupBy().agg(F.min_by("value", "first_line_no").alias("location_id")).filter(
        F.col("location_id").isNotNull()
    )
