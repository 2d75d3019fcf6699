"""The reference SQL states the same rows whatever DuckDB's time zone is."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from storeledger.oracles import oracle_queries
from tests.oracle_compare import TABLES


def _rows(base, zone, sql):
    con = duckdb.connect()
    con.execute(f"SET TimeZone='{zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")

    def norm(v):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc)
        return v

    return sorted(repr(tuple(norm(x) for x in r)) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_sql_is_zone_independent(sf001, name):
    sql = oracle_queries()[name]
    assert _rows(sf001, "UTC", sql) == _rows(sf001, "Asia/Kolkata", sql)
