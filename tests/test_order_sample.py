"""The order sample is drawn before the customer join and takes what a draw after the join would."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators.enrich import CUSTOMER_COLUMNS, SILVER_COLUMNS, CustomerOrders
from orderlake.operators.quality import order_sample


def test_sample_with_customers_listed_often(spark, sf0001):
    orders = jobs._customer_orders(spark, sf0001)
    times = F.when(F.col("customer_id") == "CUS-0000000001", 7).otherwise(2)
    listed = orders.customers.withColumn("_i", F.explode(F.sequence(F.lit(1), times))).withColumn("name", F.concat("name", F.col("_i").cast("string"))).drop("_i")
    others = [F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS if c != "customer_id"]
    entries = listed.withColumn("_entry", F.row_number().over(Window.partitionBy("customer_id").orderBy(*others)))
    place = F.pmod(F.xxhash64(F.lit(42), "order_id", "product_id", "_entry"), F.lit(1 << 32)) / float(1 << 32)
    plain = orders.orders.join(entries, "customer_id").where(place < 0.2).select(*SILVER_COLUMNS)
    sample = order_sample(CustomerOrders(orders.orders, listed), 0.2)
    columns = ["order_id", "product_id", "name", "email"]
    assert sorted(map(str, sample.select(*columns).collect())) == sorted(map(str, plain.select(*columns).collect()))


def test_orders_are_drawn_before_the_join(spark, sf0001):
    text = jobs.order_sample(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in text.splitlines() if "Join Inner" in line and "customer_id" in line]
    assert joins and "_entry" in joins[0]
