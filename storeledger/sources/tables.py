"""Access to the landed tables of one data folder.

Each table is one Parquet dataset named ``<table>.parquet`` under a base
folder.  Readers return lazy DataFrames; Catalyst prunes columns and pushes
filters into the Parquet scan, so callers simply select what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_ORDERS = "store_orders"
REST_ORDERS = "rest_orders"
PAYOUTS = "payouts"
BALANCE_TXNS = "balance_txns"
REFUND_DOCS = "refund_docs"
ERP_RECEIVABLES = "erp_receivables"
VARIANTS = "variants"
STOCK_FEED = "stock_feed"
COST_SHEET = "cost_sheet"
LEGACY_ORDERS = "legacy_orders"
LEGACY_ADDRESSES = "legacy_addresses"
CONTROL_LISTS = "control_lists"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


POSITION = "_position"


def with_position(df: DataFrame) -> DataFrame:
    """Adds where each row stands in the files that ``df`` reads; sorting by it gives the input order back."""
    file = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    return df.select("*", file.alias(POSITION))


class LandedTables:
    """Named access to the tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table that may not have been written yet; None when absent or empty."""
    try:
        return spark.read.parquet(path)
    except Exception as error:
        text = str(error)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise
