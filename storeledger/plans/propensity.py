"""Refund propensity: the chance that a sold order line comes back.

Sold lines are the lines of current orders; a line counts as refunded when a
refund of its order (under a return or direct, each refund id once) holds a
line with the same trimmed barcode.  Orders are split by creation month:
older months train, the newest ``holdout_months`` are scored as "new"
orders.  Every line is scored; one without a barcode has the overall rate.
Features are the barcode's smoothed refund rate learned on the training months
(a training line's own outcome is left out of its rate), the price, quantity, a discount flag and the currency; a
logistic regression from Spark MLlib is fitted on the training lines, all
of it distributed.  The lines and their outcomes are written once, and all later
steps read them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import strip_ws, sum_money_array
from storeledger.functions.workspace import Workspace
from storeledger.operators.ordering import attach_single_row
from storeledger.plans.orders import line_fields

# Weight of the overall rate when smoothing a barcode's own refund rate.
PRIOR_LINES = 20.0


def needed_columns(store_orders: DataFrame) -> DataFrame:
    """Landed orders with only what the scores depend on, so that little is moved to find current ones."""
    items = line_fields(variant="variant", quantity="quantity", unit_price="unit_price", discounts="discounts")
    return store_orders.select("id", "landed_at", "name", "currency", "created_at", items.alias("line_items"))


def sold_lines(orders: DataFrame) -> DataFrame:
    lines = orders.select(
        F.col("id").alias("order_id"),
        "name",
        "currency",
        F.substring("created_at", 1, 7).alias("month"),
        F.posexplode("line_items").alias("line_pos", "li"),
    )
    return lines.select(
        "order_id",
        "name",
        "currency",
        "month",
        F.col("line_pos").cast("int").alias("line_pos"),
        F.nullif(strip_ws("li.variant.barcode"), F.lit("")).alias("barcode"),
        F.coalesce(F.col("li.quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.col("li.unit_price").cast("double").alias("unit_price"),
        F.coalesce((sum_money_array(F.col("li.discounts")) > 0).cast("double"), F.lit(0.0)).alias("discounted"),
    )


def refunded_keys(refund_docs: DataFrame) -> DataFrame:
    """(order name, trimmed barcode) pairs that appear on some refund."""
    under_returns = refund_docs.select(
        "order_name",
        F.explode(
            F.flatten(F.transform(F.col("returns"), lambda r: F.coalesce(r["refunds"], F.array())))
        ).alias("r"),
    )
    direct = refund_docs.select("order_name", F.explode("refunds").alias("r"))
    refunds = under_returns.unionByName(direct)
    lines = refunds.select("order_name", F.explode(F.coalesce("r.lines", F.array())).alias("l"))
    return (
        lines.select(F.col("order_name").alias("name"), strip_ws("l.variant.barcode").alias("barcode"))
        .filter(F.col("barcode").isNotNull() & (F.col("barcode") != ""))
        .distinct()
        .withColumn("refunded", F.lit(1.0))
    )


def labelled_lines(orders: DataFrame, refund_docs: DataFrame) -> DataFrame:
    keys = refunded_keys(refund_docs)
    return sold_lines(orders).join(keys, ["name", "barcode"], "left").withColumn(
        "refunded", F.coalesce("refunded", F.lit(0.0))
    )


def split_by_month(lines: DataFrame, holdout_months: int) -> tuple[DataFrame, DataFrame]:
    months = lines.select("month").distinct()
    cut = months.orderBy(F.col("month").desc()).limit(holdout_months).agg(F.min("month").alias("cut"))
    tagged = attach_single_row(lines, cut)
    train = tagged.filter(F.col("month") < F.col("cut")).drop("cut")
    test = tagged.filter(F.col("month") >= F.col("cut")).drop("cut")
    return train, test


def barcode_counts(train: DataFrame) -> DataFrame:
    """Refunded and sold training lines per barcode."""
    known = train.filter(F.col("barcode").isNotNull())
    return known.groupBy("barcode").agg(F.sum("refunded").alias("k"), F.count(F.lit(1)).alias("n"))


def _features(lines: DataFrame, counts: DataFrame, overall: DataFrame, counted: bool) -> DataFrame:
    """Adds the features; ``counted`` lines are part of ``counts`` and leave themselves out."""
    j = attach_single_row(lines.join(counts, "barcode", "left"), overall)
    own = F.when(F.col("n").isNotNull(), F.lit(int(counted))).otherwise(0)
    k = F.coalesce("k", F.lit(0.0)) - own * F.col("refunded")
    n = F.coalesce("n", F.lit(0)) - own
    rate = (k + F.lit(PRIOR_LINES) * F.col("p0")) / (n + F.lit(PRIOR_LINES))
    price = F.log1p(F.greatest(F.col("unit_price"), F.lit(0.0)))
    return j.withColumns({"barcode_rate": rate, "log_price": price}).drop("p0", "k", "n")


def refund_propensity(orders: DataFrame, refund_docs: DataFrame, holdout_months: int = 2) -> DataFrame:
    """Scores for the held-out (newest) orders' lines.

    Columns: order_id, line_pos, barcode, refund_probability, refunded (the
    observed outcome, for evaluation).
    """
    lines = Workspace(orders.sparkSession, "refund-propensity").keep(labelled_lines(orders, refund_docs))
    train, test = split_by_month(lines, holdout_months)
    counts, overall = barcode_counts(train), train.agg(F.avg("refunded").alias("p0"))
    train_f = _features(train, counts, overall, counted=True)
    test_f = _features(test, counts, overall, counted=False)
    stages = [
        StringIndexer(inputCol="currency", outputCol="currency_ix", handleInvalid="keep").fit(train),
        OneHotEncoder(inputCols=["currency_ix"], outputCols=["currency_vec"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["barcode_rate", "log_price", "quantity", "discounted", "currency_vec"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="refunded", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train_f)
    scored = model.transform(test_f)
    return scored.select(
        "order_id",
        "line_pos",
        "barcode",
        vector_to_array("probability")[1].alias("refund_probability"),
        "refunded",
    )
