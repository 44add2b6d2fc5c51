"""Churn propensity: the chance that a customer places no order in the next 90 days.

Features describe each customer's order history up to a cutoff date; the
label says whether the customer ordered in the ``horizon_days`` after it.
A logistic regression from Spark ML is trained on one split of customers
and measured on the rest, then applied to the features as of the latest
order date to score every customer.  Feature building, training and scoring
all run as Spark jobs over the silver table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.enrich import CustomerOrders, per_customer, revenue
from orderlake.operators.ordering import materialize

FEATURES = [
    "recency_days",
    "tenure_days",
    "orders",
    "log_revenue",
    "avg_gap_days",
    "return_rate",
    "orders_last_90",
    "is_b2b",
]
ORDER_COLUMNS = ["customer_id", "order_id", "order_date", "is_returned", "quantity", "unit_price", "discount_pct"]


def _orders(silver: DataFrame | CustomerOrders) -> DataFrame:
    return silver.orders if isinstance(silver, CustomerOrders) else silver


def _stored_orders(silver: DataFrame | CustomerOrders) -> DataFrame | CustomerOrders:
    """The same rows with the columns that features need, worked out once."""
    in_parts = isinstance(silver, CustomerOrders)
    rows = materialize(_orders(silver).select(*ORDER_COLUMNS, *([] if in_parts else ["segment"])), "churn-orders")
    return replace(silver, orders=rows) if in_parts else rows


def _latest(silver: DataFrame | CustomerOrders) -> DataFrame:
    """One row: the latest order date (``last``) of any known customer."""
    return per_customer(silver, {"rows": F.count(F.lit(1))}, {"last": F.max("order_date")}).agg(F.max("last").alias("last"))


def history_features(silver: DataFrame | CustomerOrders, cutoff: DataFrame) -> DataFrame:
    """Per customer, features from dated orders on or before the one-row ``cutoff`` date."""
    rows = _orders(silver).crossJoin(F.broadcast(cutoff)).where(F.col("order_date") <= F.col("cutoff"))
    by_segment = per_customer(
        replace(silver, orders=rows) if isinstance(silver, CustomerOrders) else rows,
        {
            "_rows": F.count(F.lit(1)),
            "_returned": F.count_if(F.col("is_returned")),
            "_rev": F.sum(revenue()),
            "orders_last_90": F.count_if(F.datediff("cutoff", "order_date") < 90),
        },
        {"cutoff": F.max("cutoff"), "_first": F.min("order_date"), "_last": F.max("order_date"), "orders": F.countDistinct("order_id")},
        ["segment"],
    )
    # A customer listed with several segments has the same orders under each.
    g = by_segment.groupBy("customer_id").agg(
        F.max("cutoff").alias("cutoff"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max("orders").alias("orders"),
        F.sum("_rev").cast("double").alias("_rev"),
        (F.sum("_returned") / F.sum("_rows")).alias("return_rate"),
        F.sum("orders_last_90").alias("orders_last_90"),
        F.max((F.upper(F.trim("segment")) == "B2B").cast("double")).alias("is_b2b"),
    )
    return g.select(
        "customer_id",
        "cutoff",
        F.datediff("cutoff", "_last").cast("double").alias("recency_days"),
        F.datediff("cutoff", "_first").cast("double").alias("tenure_days"),
        F.col("orders").cast("double"),
        F.log1p(F.greatest(F.coalesce("_rev", F.lit(0.0)), F.lit(0.0))).alias("log_revenue"),
        F.when(F.col("orders") > 1, F.datediff("_last", "_first") / (F.col("orders") - 1))
        .otherwise(F.lit(0.0))
        .alias("avg_gap_days"),
        F.coalesce("return_rate", F.lit(0.0)).alias("return_rate"),
        F.col("orders_last_90").cast("double"),
        F.coalesce("is_b2b", F.lit(0.0)).alias("is_b2b"),
    )


def labelled_history(silver: DataFrame | CustomerOrders, horizon_days: int = 90) -> DataFrame:
    """Features at ``latest date - horizon`` with label 1 when no order follows within the horizon."""
    cutoff = _latest(silver).select(F.date_sub("last", horizon_days).alias("cutoff"))
    feats = history_features(silver, cutoff)
    later = (
        _orders(silver)
        .crossJoin(F.broadcast(cutoff))
        .where((F.col("order_date") > F.col("cutoff")) & (F.col("order_date") <= F.date_add("cutoff", horizon_days)))
        .select("customer_id")
        .distinct()
        .withColumn("_ordered", F.lit(1.0))
    )
    return feats.join(later, "customer_id", "left").withColumn(
        "label", F.when(F.col("_ordered").isNull(), 1.0).otherwise(0.0)
    ).drop("_ordered")


def train_churn_model(labelled: DataFrame, seed: int = 7, test_fraction: float = 0.25):
    """Fit the pipeline on a seeded split; returns (model, held-out area under ROC)."""
    train, test = labelled.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return model, auc


def churn_scores(silver: DataFrame | CustomerOrders, horizon_days: int = 90, seed: int = 7) -> DataFrame:
    """Every customer's churn probability from its history up to the latest order date.

    Carries the held-out area under the ROC curve of the model that scored it.
    Orders and training rows are stored once, as training and scoring read them many times.
    """
    silver = _stored_orders(silver)
    model, auc = train_churn_model(materialize(labelled_history(silver, horizon_days), "churn-history"), seed)
    now = _latest(silver).withColumnRenamed("last", "cutoff")
    scored = model.transform(history_features(silver, now))
    return scored.select(
        "customer_id",
        F.col("cutoff").alias("as_of"),
        *FEATURES,
        vector_to_array("probability")[1].alias("churn_probability"),
        F.lit(float(auc)).alias("holdout_auc"),
    )
