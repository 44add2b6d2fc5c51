"""Daily sales brought up to date in runs equal those computed at once."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff_rows, duckdb_over
from orderlake import jobs
from orderlake.operators.marts import DAILY_SALES_SQL
from orderlake.operators.cleaning import parse_order_dates
from orderlake.plans.gold import  latest_on_dates


@pytest.mark.parametrize("which,days_back", [("sf001", (400, 7, 0)), ("odd", (900, 300, 300, 0))])
def test_any_split_gives_daily_sales(spark, request, scratch, which, days_back):
    root = request.getfixturevalue(which)
    got = jobs.gold_incremental_refresh(spark, root, scratch, days_back).collect()
    assert diff_rows(got, duckdb_over(root).execute(DAILY_SALES_SQL).fetchall()) == []


ORDER = "order_id string, customer_id string, product_id string, quantity int, order_date string, status string, payment_method string, discount_pct double, shipped_date string, source_file string, landed_at timestamp_ntz"


def _order(order_id, order_date, landed, quantity=1):
    return (order_id, "c", "p", quantity, order_date, "Pending", "Card", 0.0, None, "f", dt.datetime(2024, 5, landed))


def test_orders_are_selected_by_date_before_they_are_shuffled(spark):
    """Only orders on the wanted dates are shuffled whole, and one whose latest version has another date is left out."""
    feed = [_order("a", "2024-05-01", 1), _order("a", "2024-05-04", 9), _order("b", "2024-05-01", 1), _order("b", "2024-04-01", 9),
            _order("c", "2024-05-02", 1), _order("d", None, 1), _order("e", None, 9), _order("e", "2024-05-02", 1)]
    orders = parse_order_dates(spark.createDataFrame(feed, ORDER))
    dates = spark.sql("SELECT DATE'2024-05-01' AS order_date UNION ALL SELECT NULL").coalesce(1)
    found = latest_on_dates(orders, dates.hint("broadcast"))
    assert {(r.order_id, str(r.order_date)) for r in found.collect()} == {("b", "2024-05-01"), ("d", "None")}
    lines = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    assert any("Join LeftSemi" in line for line in lines[window:])
