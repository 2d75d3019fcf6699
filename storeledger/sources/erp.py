"""ERP receivables read straight from the ERP database over JDBC.

Only the web-store customer's rows are needed; the customer filter and the
column list are pushed into the database query, and the read is split into
parallel range queries on the customer column's companion key when bounds
are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.plans.payouts import WEB_CUSTOMER

RECEIVABLE_COLUMNS = ["ADDEBR", "ADSLD", "ADDEBA", "ADREFN"]


def read_receivables_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    customer: int = WEB_CUSTOMER,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Receivable rows of one customer, typed like the landed table."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    rows = reader.load().select(*RECEIVABLE_COLUMNS).filter(F.col("ADSLD") == F.lit(customer))
    return rows.select(
        F.col("ADDEBR").cast("string"),
        F.col("ADSLD").cast("int"),
        F.col("ADDEBA").cast("decimal(18,2)"),
        F.col("ADREFN").cast("string"),
    )
