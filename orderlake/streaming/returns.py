"""Streaming enrichment of the returns feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RETURNS_STREAM_SCHEMA = (
    "return_id string, order_id string, return_date string, reason_code string, refund_amount double, "
    "landed_at timestamp_ntz"
)


def read_return_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RETURNS_STREAM_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def order_lookup(silver: DataFrame) -> DataFrame:
    """One row per order id of the silver table with the values returns need."""
    return silver.select("order_id", "customer_id", "category", "order_revenue").dropDuplicates(["order_id"])


def enrich_returns(
    stream: DataFrame, silver: DataFrame, sink: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Each arriving return with its order's customer, category and revenue.

    A stream-static left join against the silver table: unmatched returns
    pass with NULLs and ``matched`` false.
    """
    lookup = order_lookup(silver).withColumn("matched", F.lit(True))
    out = stream.join(lookup, "order_id", "left").select(
        "return_id",
        "order_id",
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
        "customer_id",
        "category",
        "order_revenue",
    )
    return (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start(sink)
    )
