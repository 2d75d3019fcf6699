"""Legacy shop exports: headed CSV files read with every column as text.

Values keep their exact text (no type inference).  A line with more fields
than the header is skipped as a bad line; a short line keeps nulls in its
missing fields, as the old export tool's readers did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT = "_bad_line"
# A comma outside double quotes.
_FIELD_SEP = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def read_legacy_csv(spark: SparkSession, path: str) -> DataFrame:
    header = spark.read.option("header", "true").csv(path).columns
    schema = StructType([StructField(c, StringType()) for c in header] + [StructField(_CORRUPT, StringType())])
    rows = (
        spark.read.option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .schema(schema)
        .csv(path)
    )
    fields = F.size(F.split(F.col(_CORRUPT), _FIELD_SEP, -1))
    keep = F.col(_CORRUPT).isNull() | (fields <= F.lit(len(header)))
    return rows.filter(keep).drop(_CORRUPT)
