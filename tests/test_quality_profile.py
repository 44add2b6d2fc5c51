"""Profiles and repeated orders: equal values count once, and no wide row is shuffled for each column."""

from __future__ import annotations

from orderlake import jobs
from orderlake.operators.quality import orders_quality_profile


def test_equal_numbers_count_once(spark):
    rows = spark.createDataFrame([("a", 0.0), ("b", -0.0), ("b", float("nan")), (None, float("nan")), ("c", None)], "order_id string, discount_pct double")
    found = {r.column_name: (r.total_rows, r.null_count, r.distinct_values, r.bad_values) for r in orders_quality_profile(rows).collect()}
    assert found == {"order_id": (5, 1, 3, 0), "discount_pct": (5, 1, 2, 2)}
    assert [r.distinct_values for r in orders_quality_profile(rows.limit(0)).collect()] == [0, 0]


def test_profile_keeps_one_value_a_row(spark, sf0001):
    assert "Expand" not in jobs.orders_quality_profile(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
