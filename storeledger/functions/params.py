"""Run parameters: instants, dates and defaults derived from the data.

Jobs never read the clock.  An ``as_of`` instant or a date range is passed
in; when a caller has none, the helpers here derive one from the landed data
with a single small aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import instant


def as_of_col(value) -> Column:
    """An instant as a timestamp Column.

    Accepts epoch microseconds, an aware ``datetime``, ISO text with an offset
    or a Column.  Naive datetimes are read as UTC.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        micros = int(value.timestamp()) * 1_000_000 + value.microsecond
        return F.timestamp_micros(F.lit(micros))
    return F.lit(str(value)).cast("timestamp")


def micros_to_utc(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def newest_created_micros(orders: DataFrame) -> int:
    """Epoch microseconds of the newest ``created_at`` among landed orders; 0 without orders."""
    row = orders.select(F.unix_micros(F.max(instant("created_at"))).alias("m")).first()
    return int(row["m"] or 0)


def newest_landing_micros(orders: DataFrame) -> int:
    """Epoch microseconds of the newest landing; 0 without orders."""
    row = orders.select(F.unix_micros(F.max("landed_at")).alias("m")).first()
    return int(row["m"] or 0)


def utc_date_of(micros: int) -> str:
    return micros_to_utc(micros).date().isoformat()


def lookback_start(as_of: Column, days: int) -> Column:
    return as_of - F.make_dt_interval(F.lit(days))
