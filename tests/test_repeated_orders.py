"""Repeated orders: equal rows are counted before they are grouped by order."""

from __future__ import annotations

from orderlake import jobs


def test_versions_are_shuffled_once(spark, sf0001):
    text = jobs.duplicate_order_versions(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "distinct" not in text.lower().replace("distinct_versions", "")
