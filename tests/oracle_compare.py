"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "store_orders",
    "rest_orders",
    "payouts",
    "balance_txns",
    "refund_docs",
    "erp_receivables",
    "variants",
    "stock_feed",
    "cost_sheet",
    "legacy_orders",
    "legacy_addresses",
    "control_lists",
]


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", round(v, 6))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("s", tuple((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return ("s", tuple((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def _key(row):
    return repr(row)


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, base_dir: str, sql: str, check_names: bool = True):
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(base_dir, sql)
    if check_names:
        assert s_names == d_names, (s_names, d_names)
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    if s != d:
        only_s = [r for r in s if r not in d][:5]
        only_d = [r for r in d if r not in s][:5]
        raise AssertionError(
            f"row sets differ: spark={len(s)} duckdb={len(d)}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )
    return len(s)
