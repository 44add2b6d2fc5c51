"""Laws of order histories and restatements that hold for any feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.operators.cleaning import clean_orders
from orderlake.operators.history import order_history, revenue_restatements
from orderlake.sources.tables import ShopData


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_copies_and_row_order_change_nothing(spark, sf0001):
    orders = ShopData(spark, sf0001).orders
    again = orders.union(orders.where("landed_at < '2024-01-01'")).orderBy(F.rand(3))
    assert _rows(order_history(again)) == _rows(order_history(orders))


def test_one_open_version_and_no_gaps(spark, sf0001):
    versions = order_history(ShopData(spark, sf0001).orders)
    ends = versions.groupBy("order_id").agg(F.count_if(F.col("valid_to").isNull()).alias("open"), F.max("version").alias("last"), F.count("*").alias("n"))
    assert ends.where("open <> 1 OR last <> n").count() == 0


def test_a_state_that_comes_back_is_a_new_version(spark):
    row = "'o' AS order_id, 'c' AS customer_id, 'p' AS product_id, 1 AS quantity, '2024-01-01' AS order_date, NULL AS payment_method, double('NaN') AS discount_pct, NULL AS shipped_date, 'f' AS source_file"
    times = [("2024-01-01", "Pending"), ("2024-01-02", "Pending"), ("2024-02-03", "Pending"), ("2024-02-04", "Shipped"), ("2024-03-05", "Pending")]
    feed = " UNION ALL ".join(f"SELECT {row}, '{status}' AS status, timestamp_ntz'{day}' AS landed_at" for day, status in times)
    found = order_history(spark.sql(feed)).orderBy("version").collect()
    assert [(r.version, r.status, str(r.valid_from.date())) for r in found] == [(1, "Pending", "2024-01-01"), (2, "Shipped", "2024-02-04"), (3, "Pending", "2024-03-05")]


def test_restatements_sum_to_the_final_orders(spark, sf001):
    data = ShopData(spark, sf001)
    changes = revenue_restatements(data.orders, data.products, data.customers)
    summed = {r.order_date: r.n for r in changes.groupBy("order_date").agg(F.sum("orders_change").alias("n")).collect() if r.n}
    known = clean_orders(data.orders).join(data.products, "product_id", "left_semi").join(data.customers, "customer_id", "left_semi")
    assert summed == {r.order_date: r["count"] for r in known.groupBy("order_date").count().collect()}
