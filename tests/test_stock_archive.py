"""Raw on-hand files: line positions across splits, and drops that came in several files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storeledger.plans.stock_archive import archive_summary, load_stock_archive
from storeledger.sources.stock_feed import latest_feed_files, read_feed_files

HOUR = 3600


def drop_file(folder: str, name: str, lines: list[str], modified: int, end: str = "\n") -> None:
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as file:
        file.write("".join(line + end for line in lines))
    os.utime(path, (modified, modified))


@pytest.fixture()
def small_splits(spark):
    """Files are cut every few hundred bytes."""
    sizes = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    yield
    for name, size in before.items():
        spark.conf.set(name, size)


def test_lines_keep_their_position_across_splits(spark, scratch_dir, small_splits):
    # Invented feed files.
    long = [f"{i:012d},{i % 7}" if i % 5 else "" for i in range(900)]
    drop_file(scratch_dir, "a b+1%.csv", long, 50 * HOUR)
    drop_file(scratch_dir, "windows.csv", long[:300], 90 * HOUR, end="\r\n")
    feed = read_feed_files(spark, scratch_dir)
    found = {(r.file_name, r.line_no): r.line for r in feed.collect()}
    expected = {("a%20b+1%25.csv", i): line for i, line in enumerate(long, 1)}
    assert {(name.replace("a b+1%", "a%20b+1%25"), i): line for (name, i), line in found.items()} == expected | {
        ("windows.csv", i): line for i, line in enumerate(long[:300], 1)
    }


def test_a_split_drop_comes_back_whole(spark, scratch_dir, small_splits):
    # Invented feed files: the first drop came in one file, the second in three within minutes.
    lines = [f"{i % 400:012d},{i}" for i in range(600)] + ["bad", "x,y", ""]
    drop_file(scratch_dir, "old.csv", lines, 10 * HOUR)
    for part, start in enumerate(range(0, 603, 201)):
        drop_file(scratch_dir, f"new_{part}.csv", lines[start : start + 201], 800 * HOUR + 300 * part)
    newest = latest_feed_files(spark, scratch_dir)
    assert [r.line for r in newest.orderBy("file_name", "line_no").collect()] == lines
    old, new = archive_summary(read_feed_files(spark, scratch_dir)).orderBy("file_time").collect()
    assert (old.files, new.files, old.newest, new.newest) == (1, 3, False, True)
    assert old[2:7] == new[2:7] == (603, 600, 3, 400, sum(range(200, 600)))


def test_loading_writes_lines_and_rejects(spark, scratch_dir):
    # Invented feed lines.
    rows = [("f", 1, "1,2"), ("f", 2, " 1 , 5 "), ("f", 3, ""), ("f", 4, ",9"), ("g", 1, "2,x")]
    feed = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    feed = feed.withColumn("file_time", F.timestamp_micros(F.lit(0)))
    (drop,) = load_stock_archive(feed, scratch_dir).collect()
    assert drop[1:] == (2, 5, 3, 2, 1, 5, True)
    assert spark.read.parquet(f"{scratch_dir}/lines").count() == 5
    rejects = spark.read.parquet(f"{scratch_dir}/rejects").collect()
    assert {(r.file_name, r.line_no, r.reason) for r in rejects} == {("f", 3, "too_few_fields"), ("g", 1, "bad_quantity")}


def test_an_empty_archive_is_an_error(spark, scratch_dir):
    feed = spark.createDataFrame([], "file_name string, file_time timestamp, line_no int, line string")
    with pytest.raises(ValueError):
        load_stock_archive(feed, scratch_dir)
