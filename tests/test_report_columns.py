"""Reports sort and shuffle only the order columns that they read, with the same rows as over the whole silver table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from orderlake import jobs
from orderlake.operators import marts
from orderlake.operators.enrich import hash_if_large
from orderlake.session import session_settings

REPORTS = ["product_monthly_revenue", "product_performance", "daily_active_customers"]


@pytest.mark.parametrize("name", REPORTS)
def test_same_rows_as_over_the_whole_silver_table(spark, odd, name):
    got = getattr(jobs, name)(spark, odd)
    expected = getattr(marts, name)(jobs._silver(spark, odd))
    assert got.columns == expected.columns
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()]) == []


def test_columns_no_report_reads_are_not_scanned(spark, sf0001):
    silver = jobs._silver(spark, sf0001, marts.PRODUCT_MONTH_COLUMNS)
    active = jobs.daily_active_customers(spark, sf0001)
    for frame, unread in ((silver, ["source_file", "payment_method"]), (active, ["source_file", "quantity"])):
        text = frame._jdf.queryExecution().optimizedPlan().toString()
        assert not [c for c in unread if any(c in line for line in text.splitlines() if "Relation" not in line)]


def test_active_customers_listed_twice(spark):
    rows = [("c1", "o1", 1), ("c1", "o1", 1), ("c1", "o2", 1), ("c2", "o3", 1), ("c2", "o4", 2), ("c2", "o5", None)]
    silver = spark.createDataFrame(rows, "customer_id string, order_id string, day int")
    silver = silver.withColumn("order_date", F.expr("date_add(date'2024-01-01', day)"))
    got = {r.order_date.day: (r.customers, r.orders, r.rows) for r in marts.daily_active_customers(silver).collect()}
    assert got == {2: (2, 3, 4), 3: (1, 1, 1)}


def test_large_customer_tables_are_hashed_and_orders_not_sorted(spark, sf0001):
    customers = spark.read.parquet(f"{sf0001}/shop_customers.parquet")
    assert hash_if_large(customers) is None
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert hash_if_large(customers) == "shuffle_hash"
        text = jobs._silver(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin [customer_id" in text
