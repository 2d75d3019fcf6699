"""Streams agree with the batch jobs whatever the batch boundaries, and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storeledger import jobs
from storeledger.oracles import oracle_queries
from storeledger.plans import catalog, orders
from storeledger.sinks.keyed_table import KeyedTable
from storeledger.sources.control_lists import holiday_dates
from storeledger.sources.tables import read_table
from storeledger.streaming import streams
from tests.oracle_compare import assert_same_rows


def _land(df, folder, parts, seed):
    """Write a table as several files in random row order (arrival order)."""
    df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r").repartition(parts).write.mode(
        "append"
    ).parquet(folder)


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_order_state_matches_current_orders(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    so = read_table(spark, sf001, "store_orders")
    _land(so, landing, 6, 1)
    stream = streams.landed_stream(spark, landing, max_files=1)
    streams.run_order_state(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    got = streams.order_state(spark, f"{scratch_dir}/table").select(*orders.ORDER_HEADER_COLUMNS)
    assert _rows(got) == _rows(jobs.current_orders(spark, sf001))


def test_order_state_survives_restart(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    so = read_table(spark, sf001, "store_orders")
    first, second = so.randomSplit([0.5, 0.5], seed=7)
    _land(first, landing, 3, 2)
    stream = streams.landed_stream(spark, landing, max_files=2)
    streams.run_order_state(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    _land(second, landing, 3, 3)
    stream = streams.landed_stream(spark, landing, max_files=2)
    streams.run_order_state(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    got = streams.order_state(spark, f"{scratch_dir}/table").select(*orders.ORDER_HEADER_COLUMNS)
    assert _rows(got) == _rows(jobs.current_orders(spark, sf001))


def test_ledger_stores_each_transaction_once(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    bt = read_table(spark, sf001, "balance_txns")
    _land(bt, landing, 4, 4)
    _land(bt.sample(0.3, seed=5), landing, 2, 5)
    stream = streams.landed_stream(spark, landing, max_files=1)
    streams.run_payout_ledger(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    got = streams.payout_ledger(spark, f"{scratch_dir}/table")
    assert got.count() == got.select("id").distinct().count() == bt.select("id").distinct().count()
    assert_same_rows(got.select(*bt.columns), sf001, oracle_queries()["stream_payout_ledger"])


def test_stock_stream_matches_reference(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    feed = read_table(spark, sf001, "stock_feed")
    _land(feed, landing, 5, 6)
    cat = catalog.variant_dimension(read_table(spark, sf001, "variants"))
    cl = read_table(spark, sf001, "control_lists")
    stream = streams.landed_stream(spark, landing, max_files=1)
    streams.run_stock_sync(stream, cat, cl, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    got = streams.stock_settings(spark, f"{scratch_dir}/out")
    assert_same_rows(got, sf001, oracle_queries()["stream_stock_sync"])
    rejects = spark.read.parquet(f"{scratch_dir}/out/rejects")
    assert rejects.count() == jobs.parse_stock_feed(spark, sf001).filter("not accepted").count()


def test_invoice_stream_exports_each_order_once(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    so = read_table(spark, sf001, "store_orders")
    _land(so, landing, 4, 8)
    holidays = holiday_dates(read_table(spark, sf001, "control_lists"))
    stream = streams.landed_stream(spark, landing, max_files=1)
    streams.run_invoice_export(stream, holidays, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    tags = streams.invoice_tags(spark, f"{scratch_dir}/out")
    n = tags.count()
    assert n > 0 and tags.select("order_id").distinct().count() == n
    # Whatever the arrival order, the exported orders are those with any
    # qualifying landing, as stated for a single batch.
    from tests.oracle_compare import duckdb_rows

    _, expected = duckdb_rows(sf001, oracle_queries()["stream_invoice_export"])
    assert {r["order_id"] for r in tags.collect()} == {r[0] for r in expected}
    exported = streams.invoice_export_rows(spark, f"{scratch_dir}/out")
    assert exported.select("order_id").distinct().join(tags.select("order_id"), "order_id", "left_anti").count() == 0
    # New copies of already exported orders arrive: nothing is exported again.
    _land(so.sample(0.5, seed=9), landing, 2, 10)
    stream = streams.landed_stream(spark, landing, max_files=1)
    streams.run_invoice_export(stream, holidays, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    again = streams.invoice_tags(spark, f"{scratch_dir}/out")
    assert again.count() == again.select("order_id").distinct().count() == n


def test_raw_feed_files_keep_their_line_order(spark, scratch_dir):
    drops = os.path.join(scratch_dir, "drops")
    archive = os.path.join(scratch_dir, "archive")
    os.makedirs(drops)
    # Invented feed files.
    with open(os.path.join(drops, "onhand_a.csv"), "w") as f:
        f.write("001,5\n002,x\n001,7\n\n")
    with open(os.path.join(drops, "onhand_b.csv"), "w") as f:
        f.write("003, 4 \n")
    lines = streams.raw_feed_stream(spark, drops, archive_dir=archive, max_files=1)
    out = os.path.join(scratch_dir, "lines")

    def keep(batch, batch_id):
        from storeledger.sinks.changelog import write_batch

        write_batch(batch, out, "feed", batch_id)

    streams.run_available_now(lines.writeStream.foreachBatch(keep), os.path.join(scratch_dir, "ckpt"))
    got = spark.read.parquet(out).select("file_name", "line_no", "line").collect()
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in got)
    assert got == [
        ("onhand_a.csv", 1, "001,5"),
        ("onhand_a.csv", 2, "002,x"),
        ("onhand_a.csv", 3, "001,7"),
        ("onhand_a.csv", 4, ""),
        ("onhand_b.csv", 1, "003, 4 "),
    ]


def test_a_small_merge_rewrites_a_small_part(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/table", "id", ["version"], digits=2)
    schema = "id string, version int, note string"
    rows = {f"no/{i:06d}": 1 for i in range(2000)} | {None: 1, "x": 1, "7": 1}
    table.merge(spark.createDataFrame([(i, v, "old") for i, v in rows.items()], schema), "a-0")
    before = table.blocks()
    changes = [("no/000150", 2, "new"), ("no/000150", 3, "newest"), ("no/000151", 0, "late"), ("no/009999", 1, "new")]
    table.merge(spark.createDataFrame(changes, schema), "a-1")
    after = table.blocks()
    assert {block for block in after if after[block] != before.get(block)} == {"bno-0001", "bno-0099"}
    found = {r.id: (r.version, r.note) for r in table.read().collect()}
    expected = {i: (v, "old") for i, v in rows.items()} | {"no/000150": (3, "newest"), "no/009999": (1, "new")}
    assert found == expected and table.read().count() == len(expected)
    # A merge that is repeated under its name, and one that stopped before it was listed, change nothing.
    table.merge(spark.createDataFrame([("x", 9, "again")], schema), "a-1")
    spark.createDataFrame([("x", 9, "lost")], schema).write.parquet(f"{scratch_dir}/table/data-lost/block=b")
    assert {r.id: (r.version, r.note) for r in table.read().collect()} == expected


def test_streams_with_fresh_checkpoints_go_on_over_old_output(spark, sf001, scratch_dir):
    """Each stream runs over half of its landing, then over the rest with a new checkpoint."""
    variants = catalog.variant_dimension(read_table(spark, sf001, "variants"))
    lists = read_table(spark, sf001, "control_lists")
    holidays = holiday_dates(lists)
    runs = {
        "orders": ("store_orders", streams.run_order_state),
        "ledger": ("balance_txns", streams.run_payout_ledger),
        "stock": ("stock_feed", lambda s, out, ckpt: streams.run_stock_sync(s, variants, lists, out, ckpt)),
        "export": ("store_orders", lambda s, out, ckpt: streams.run_invoice_export(s, holidays, out, ckpt)),
    }
    for name, (source, run) in runs.items():
        for part, rows in enumerate(read_table(spark, sf001, source).randomSplit([0.5, 0.5], seed=21)):
            _land(rows, f"{scratch_dir}/{name}/landing-{part}", 2, 22)
            stream = streams.landed_stream(spark, f"{scratch_dir}/{name}/landing-{part}", max_files=1)
            run(stream, f"{scratch_dir}/{name}/out", f"{scratch_dir}/{name}/checkpoint-{part}")
    state = streams.order_state(spark, f"{scratch_dir}/orders/out").select(*orders.ORDER_HEADER_COLUMNS)
    assert _rows(state) == _rows(jobs.current_orders(spark, sf001))
    ledger = streams.payout_ledger(spark, f"{scratch_dir}/ledger/out")
    assert_same_rows(ledger.select(*read_table(spark, sf001, "balance_txns").columns), sf001, oracle_queries()["stream_payout_ledger"])
    assert_same_rows(streams.stock_settings(spark, f"{scratch_dir}/stock/out"), sf001, oracle_queries()["stream_stock_sync"])
    rejects = spark.read.parquet(f"{scratch_dir}/stock/out/rejects")
    assert rejects.count() == jobs.parse_stock_feed(spark, sf001).filter("not accepted").count()
    tags = [r.order_id for r in streams.invoice_tags(spark, f"{scratch_dir}/export/out").collect()]
    expected = [r.order_id for r in jobs.stream_invoice_export(spark, sf001).collect()]
    assert sorted(tags) == sorted(expected)
    batches = spark.read.parquet(f"{scratch_dir}/export/out/export").select("order_id", "stream", "batch_id").distinct()
    assert batches.count() == batches.select("order_id").distinct().count() > 0


def test_stock_sync_from_dropped_files(spark, sf001, scratch_dir):
    drops = os.path.join(scratch_dir, "drops")
    archive = os.path.join(scratch_dir, "archive")
    os.makedirs(drops)
    cat = catalog.variant_dimension(read_table(spark, sf001, "variants"))
    cl = read_table(spark, sf001, "control_lists")
    plain = cat.filter("barcode rlike '^[0-9]{12}$'").select("barcode").distinct().orderBy("barcode")
    known = [r["barcode"] for r in plain.limit(3).collect()]
    # Invented on-hand files: the second repeats a barcode with a new quantity.
    with open(os.path.join(drops, "onhand_1.csv"), "w") as f:
        f.write(f"{known[0]},5\n{known[1]},x\n{known[2]},7\n999999999999,1\n")
    with open(os.path.join(drops, "onhand_2.csv"), "w") as f:
        f.write(f" {known[0]} , 9 \n")
    stream = streams.raw_feed_stream(spark, drops, archive_dir=archive, max_files=1)
    streams.run_stock_sync(stream, cat, cl, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    got = {r["barcode"]: r["quantity"] for r in streams.stock_settings(spark, f"{scratch_dir}/out").collect()}
    assert got[known[0]] == 9 and got[known[2]] == 7 and known[1] not in got
    missing = [r["barcode"] for r in spark.read.parquet(f"{scratch_dir}/out/missing").collect()]
    assert missing == ["999999999999"]
    assert spark.read.parquet(f"{scratch_dir}/out/rejects").count() == 1
    # Consumed files are moved to the archive folder (at least the first,
    # whose batch has been committed).
    archived = [f for _, _, files in os.walk(archive) for f in files if f.endswith(".csv")]
    assert "onhand_1.csv" in archived


def test_ledger_stream_survives_restart(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    bt = read_table(spark, sf001, "balance_txns")
    first, second = bt.randomSplit([0.6, 0.4], seed=12)
    _land(first, landing, 2, 13)
    streams.run_payout_ledger(streams.landed_stream(spark, landing, max_files=1), f"{scratch_dir}/t", f"{scratch_dir}/c")
    # The second landing overlaps the first (repeated ledger pages).
    _land(second.unionByName(first.sample(0.2, seed=14)), landing, 2, 15)
    streams.run_payout_ledger(streams.landed_stream(spark, landing, max_files=1), f"{scratch_dir}/t", f"{scratch_dir}/c")
    got = streams.payout_ledger(spark, f"{scratch_dir}/t")
    assert got.count() == got.select("id").distinct().count() == bt.select("id").distinct().count()
