"""Ready-to-run streams over a folder's tables: each takes in all that has landed, stops, and returns its result.

Results and checkpoints lie in ``store_root``, or in a new folder.  Running a job
again with the same ``store_root`` goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.storage import TableStore
from orderlake.session import new_work_dir
from orderlake.sources.tables import read_table, stream_pattern, table_path
from orderlake.streaming import orders, returns


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.read_order_stream(spark, stream_pattern(table_path(root, "shop_orders")))


def bronze_orders(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    work = store_root or new_work_dir(spark, "stream-bronze")
    orders.bronze_orders(_orders(spark, root), f"{work}/orders", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/orders")


def dedup_orders(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    work = store_root or new_work_dir(spark, "stream-dedup")
    orders.dedup_orders(_orders(spark, root), f"{work}/orders", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/orders")


def late_order_quarantine(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    work = store_root or new_work_dir(spark, "stream-quarantine")
    for query in orders.quarantine_late_orders(_orders(spark, root), f"{work}/main", f"{work}/quarantine", f"{work}/checkpoint"):
        query.awaitTermination()
    return spark.read.parquet(f"{work}/main").unionByName(spark.read.parquet(f"{work}/quarantine"))


def landing_counts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    store = TableStore(spark, store_root or new_work_dir(spark, "stream-counts"))
    orders.landing_counts(_orders(spark, root), store, "landing_counts", f"{store.root}/checkpoint").awaitTermination()
    return orders.landing_counts_result(store, "landing_counts")


def payment_counts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    store = TableStore(spark, store_root or new_work_dir(spark, "stream-payments"))
    orders.payment_counts(_orders(spark, root), store, "payment_counts", f"{store.root}/checkpoint").awaitTermination()
    return store.read("payment_counts")


def silver_upsert(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    store = TableStore(spark, store_root or new_work_dir(spark, "stream-upsert"))
    orders.upsert_orders(_orders(spark, root), store, "orders", f"{store.root}/checkpoint").awaitTermination()
    return orders.upserted_orders(store, "orders")


def revenue_by_order_date(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    work = store_root or new_work_dir(spark, "stream-revenue")
    products = read_table(spark, root, "shop_products")
    orders.revenue_by_order_date(_orders(spark, root), products, f"{work}/revenue", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/revenue")


def returns_enrich(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    from orderlake.jobs import silver_orders

    work = store_root or new_work_dir(spark, "stream-returns")
    stream = returns.read_return_stream(spark, stream_pattern(table_path(root, "shop_returns")))
    returns.enrich_returns(stream, silver_orders(spark, root), f"{work}/returns", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/returns")
