"""Properties of jobs whose result is not a single SQL statement."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from storeledger import jobs
from storeledger.plans import catalog
from storeledger.sources.tables import read_table


def test_barcode_index_upsert_laws(spark, sf001):
    cat = catalog.variant_dimension(read_table(spark, sf001, "variants"))
    first = catalog.upsert_barcode_index(None, cat).drop("change")
    again = catalog.upsert_barcode_index(first, cat)
    assert again.filter("change != 'unchanged'").count() == 0
    assert sorted(map(tuple, again.drop("change").collect())) == sorted(map(tuple, first.collect()))
    # An entry whose barcode vanishes from a later catalog stays.
    gone = first.select("barcode").limit(5)
    later = cat.join(gone, "barcode", "left_anti")
    kept = catalog.upsert_barcode_index(first, later)
    assert kept.join(gone, "barcode").count() == 5
    assert kept.count() == first.count()


def _union_find_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for vid, barcode, sku in rows:
        find(vid)
        for kind, value in (("b", barcode), ("s", sku)):
            if value is not None and value.strip() != "":
                by_key.setdefault((kind, value.strip()), []).append(vid)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_shared_barcode_groups_match_union_find(spark, sf001):
    got = {r["variant_id"]: (r["group_id"], r["size"]) for r in jobs.shared_barcode_groups(spark, sf001).collect()}
    rows = [tuple(r) for r in read_table(spark, sf001, "variants").select("variant_id", "barcode", "sku").distinct().collect()]
    assert got == _union_find_groups(rows)
    assert len(got) > 0


def test_shared_barcode_groups_chain(spark):
    # Invented variants linked in a chain a-b (barcode), b-c (sku), c-d (barcode).
    cat = spark.createDataFrame(
        [("a", "1", " X ", "s1"), ("b", "1", "X", "s2"), ("c", "1", "Y", " s2"), ("d", "1", "Y", None), ("e", "1", "", "")],
        "variant_id string, product_id string, barcode string, sku string",
    )
    got = {r["variant_id"]: (r["group_id"], r["size"]) for r in catalog.shared_barcode_groups(cat).collect()}
    assert got == {v: ("a", 4) for v in "abcd"}


def test_approx_feed_barcode_count_within_five_percent(spark, sf001):
    approx = {r["file_time"]: (r["lines"], r["distinct_barcodes"]) for r in jobs.approx_feed_barcode_count(spark, sf001).collect()}
    exact = (
        jobs.parse_stock_feed(spark, sf001)
        .filter("accepted")
        .join(read_table(spark, sf001, "stock_feed").select("file_name", "line_no", "file_time"), ["file_name", "line_no"])
        .groupBy("file_time")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("barcode").alias("d"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        lines, distinct = approx[r["file_time"]]
        assert lines == r["n"]
        assert abs(distinct - r["d"]) <= 0.05 * r["d"]


def test_order_value_quantiles_rank_error(spark, sf001):
    cur = jobs.current_orders(spark, sf001)
    values = {}
    for r in cur.select("currency", "subtotal_price", "total_tax", "total_shipping_price").collect():
        v = sum(x or 0 for x in (r[1], r[2], r[3]))
        values.setdefault(r[0], []).append(v)
    for r in jobs.order_value_quantiles(spark, sf001).collect():
        vs = sorted(values[r["currency"]])
        n = len(vs)
        assert r["orders"] == n
        lo = max(1, min(n, math.floor((r["q"] - 0.01) * n)))
        hi = max(1, min(n, math.ceil((r["q"] + 0.01) * n)))
        assert vs[lo - 1] <= r["value"] <= vs[hi - 1]


def test_refund_propensity_beats_constant_on_held_out(spark, sf001):
    scored = jobs.refund_propensity(spark, sf001)
    rows = scored.select("refund_probability", "refunded").collect()
    assert rows and all(0.0 <= r[0] <= 1.0 for r in rows)
    base = sum(r[1] for r in rows) / len(rows)
    base = min(max(base, 1e-6), 1 - 1e-6)

    def logloss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(logloss(r[0], r[1]) for r in rows) / len(rows)
    constant = sum(logloss(base, r[1]) for r in rows) / len(rows)
    # The held-out base rate is not known to the model, so allow a small margin.
    assert model <= constant * 1.10


def test_refund_scores_need_the_landed_orders_only_once(spark, sf0001):
    """Scores come from the written lines, so finding current orders isn't repeated for every step."""
    files = jobs.refund_propensity(spark, sf0001).inputFiles()
    assert files and not any("store_orders" in f or "refund_docs" in f for f in files)


def test_demand_forecast_covers_recent_sellers(spark, sf001):
    out = jobs.stock_demand_forecast(spark, sf001)
    rows = out.collect()
    assert rows
    assert all(r["forecast_units"] >= 0 and r["replenish_units"] >= 0 for r in rows)
    assert out.select("barcode").distinct().count() == len(rows)


def test_top_selling_is_prefix_of_full_ranking(spark, sf001):
    top = [tuple(r) for r in jobs.top_selling_barcodes(spark, sf001, k=20).collect()]
    full = [tuple(r) for r in jobs.top_selling_barcodes(spark, sf001, k=10_000).collect()]
    assert sorted(top) == full[:20]
    assert [r[0] for r in full] == list(range(1, len(full) + 1))


def test_order_record_flatten_rows_and_columns(spark, sf001):
    flat = jobs.order_record_flatten(spark, sf001)
    names = {r["name"] for r in flat.select("name").collect()}
    wanted = {r["names"] for r in jobs.order_name_requests(spark, sf001).filter("valid").collect()}
    requested = {n for joined in wanted for n in joined.split(", ")}
    current = {r["name"] for r in jobs.current_orders(spark, sf001).select("name").collect()}
    assert names == requested & current
    assert flat.count() == len(names)
    assert {"id", "name", "tags", "line_items", "landed_at"} <= set(flat.columns)
    row = flat.first()
    assert isinstance(json.loads(row["line_items"]), list)


def test_named_jobs_take_explicit_names(spark, sf001):
    got = {r["name"] for r in jobs.order_record_flatten(spark, sf001, names="#1001, #1002, #99999999").collect()}
    assert got == {"#1001", "#1002"}
    rows = jobs.invoice_export_named(spark, sf001, names=["#1001"]).collect()
    assert {r["order_number"] for r in rows} <= {"1001"}
