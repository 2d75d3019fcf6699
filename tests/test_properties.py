"""Text rules checked against plain-Python versions on generated inputs."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storeledger.functions.style import sheet_colour, sheet_style
from storeledger.plans.requests import order_name_requests
from storeledger.sources.stock_feed import parse_stock_feed

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

_PIECES = st.sampled_from(["", " ", "\t", ",", "001", "0007", "x", "5", "-2", "+3", "5.0", " 12 ", "#1", "#", "W", "-1", "-2F", "WC"])
_TEXT = st.lists(_PIECES, max_size=6).map("".join)


def _python_feed(line):
    if line == "":
        return (None, None, False, "too_few_fields")
    fields = line.split(",")
    barcode = fields[0].strip()
    if len(fields) < 2:
        return (barcode, None, False, "too_few_fields")
    q = fields[1].strip()
    if re.fullmatch(r"[+-]?[0-9]+", q) and -(2**31) <= int(q) < 2**31:
        return (barcode, int(q), True, None)
    return (barcode, None, False, "bad_quantity")


@SETTINGS
@given(st.lists(_TEXT, min_size=1, max_size=40))
def test_feed_parsing_matches_python(spark, lines):
    import datetime as dt

    rows = [("f", dt.datetime(2025, 1, 1), i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, file_time timestamp, line_no int, line string")
    got = {r["line_no"]: (r["barcode"], r["quantity"], r["accepted"], r["reason"]) for r in parse_stock_feed(df).collect()}
    assert got == {i + 1: _python_feed(line) for i, line in enumerate(lines)}


def _python_style(s):
    s = s.strip()
    s = re.sub(r"^W", "", s)
    s = re.sub(r"W$", "", s)
    s = re.sub(r"WC$", "", s)
    if re.search(r"-[12]F$", s):
        return re.sub(r"-[12]F$", "-5", s)
    return re.sub(r"-[12]$", "", s)


def _python_colour(c):
    c = c.strip()
    return c.rjust(3, "0") if len(c) < 3 else c


@SETTINGS
@given(st.lists(st.tuples(_TEXT, _TEXT), min_size=1, max_size=40))
def test_style_keys_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "s string, c string")
    got = [tuple(r) for r in df.select(sheet_style("s"), sheet_colour("c")).collect()]
    assert got == [(_python_style(s), _python_colour(c)) for s, c in pairs]


def _python_request(line):
    names = [p.strip() for p in line.split(",")]
    names = [n for n in names if n]
    valid = bool(names) and all(n.startswith("#") for n in names)
    return (valid, ", ".join(names) if valid else None)


@SETTINGS
@given(st.lists(_TEXT, min_size=1, max_size=40))
def test_order_requests_match_python(spark, lines):
    rows = [("order_requests", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "list_name string, line_no int, line string")
    got = {r["line_no"]: (r["valid"], r["names"]) for r in order_name_requests(df).collect()}
    assert got == {i + 1: _python_request(line) for i, line in enumerate(lines)}
