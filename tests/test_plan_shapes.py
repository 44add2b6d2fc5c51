"""Physical plans: no Python in the hot path, map-side limits, pruning and distributed windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake import jobs


def job_plan(name):
    """The job itself, or what it computes if it writes its result to a table."""
    return getattr(jobs, {"silver_orders": "_silver"}.get(name, f"_{name}"), None) or getattr(jobs, name)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    "silver_orders", "daily_sales", "product_performance", "cohort_activity", "rolling_revenue",
    "order_funnel", "payment_mix", "weekly_sales", "geo_sales", "net_revenue_after_refunds",
    "duplicate_order_versions", "orders_quality_profile", "customer_analytics", "loyalty_tiers",
    "abc_classes", "customer_rfm", "purchase_gaps",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udfs(spark, sf0001, name):
    text = plan(job_plan(name)(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_dedup_limits_before_the_shuffle(spark, sf0001):
    df = jobs.clean_orders(spark, sf0001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_key_filters_reach_the_scan(spark, sf0001):
    text = plan(jobs.clean_orders(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in text


def test_whole_table_windows_are_partitioned(spark, sf0001):
    """Rank and ntile run windows partitioned by sort partition, never one window over all customers."""
    for name in ("customer_analytics", "loyalty_tiers", "customer_rfm"):
        df = job_plan(name)(spark, sf0001)
        text = df._jdf.queryExecution().optimizedPlan().toString()
        for line in text.splitlines():
            if "Window [" in line and "windowspecdefinition(" in line:
                spec = line.split("windowspecdefinition(", 1)[1]
                assert spec.startswith("_part") or spec.startswith("customer_id"), line


def test_join_strategies(spark, sf0001):
    from orderlake.operators.cleaning import clean_orders
    from orderlake.operators.enrich import enrich_orders
    from orderlake.sources.tables import ShopData

    d = ShopData(spark, sf0001)
    merged = enrich_orders(clean_orders(d.orders), d.customers, d.products, d.returns, customer_strategy="merge")
    text = merged._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in text
    small = enrich_orders(clean_orders(d.orders), d.customers, d.products, d.returns, broadcast_max_bytes=10**9)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().sparkPlan().toString()
    assert merged.count() == small.count()


@pytest.mark.parametrize("grouping", [{}, {"attributes": ["name", "segment"]}, {"keys": ["subcategory"]}])
def test_orders_are_summed_before_the_customer_join(spark, sf0001, grouping):
    """With every join shuffled, each shuffle by customer_id gets sums, so a hot customer is a few rows a task."""
    from orderlake.operators.enrich import per_customer, revenue
    from orderlake.session import session_settings

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        grouping = {k: {c: F.col(c) for c in v} if k == "keys" else v for k, v in grouping.items()}
        found = per_customer(jobs._customer_orders(spark, sf0001), {"r": F.sum(revenue())}, {"last": F.max("order_date")}, **grouping)
        lines = [line.lstrip(" :+-*()0123456789") for line in plan(found).splitlines()]
    shuffles = [i for i, line in enumerate(lines) if line.startswith("Exchange hashpartitioning(customer_id")]
    assert len(shuffles) >= 2
    below = [next(line for line in lines[i + 1 :] if not line.startswith(("Project", "Filter"))) for i in shuffles]
    assert all("Aggregate(" in line for line in below), below


def test_reports_per_customer_join_customers_last(spark, sf0001, monkeypatch):
    """No report per customer builds the joined order rows, unless a customer is listed under several names."""
    monkeypatch.setattr(jobs, "_silver", None)
    for name in ("top_customers", "churn_by_segment", "customer_abc", "loyalty_tiers", "customer_rfm", "cohort_activity", "cohort_retention",
                 "cohort_revenue", "repeat_purchase_rate", "new_vs_returning_revenue", "cross_sell_subcategories"):
        assert getattr(jobs, name)(spark, sf0001).columns


def test_products_are_joined_after_customers(spark, sf0001):
    """The shuffle by customer carries no product names: the last join of the silver rows is the one with products."""
    text = jobs._silver(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "product_id" in next(line for line in text.splitlines() if "Join Inner" in line)
