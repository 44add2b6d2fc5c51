"""Tests of independence and revenue forecasts."""

from __future__ import annotations

import math

import pytest

from compare import diff_rows, duckdb_over
from orderlake import jobs
from orderlake.operators.drivers import CONVERSION_DRIVERS_SQL, chi_squared_tail, conversion_drivers
from orderlake.operators.forecast import revenue_forecast


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_conversion_drivers_match_check_sql(spark, request, which):
    root = request.getfixturevalue(which)
    rows = jobs.conversion_drivers(spark, root).collect()
    assert len(rows) == 8
    got = [(r.attribute, r.outcome, r.order_count, r.levels, r.chi_square, r.cramers_v) for r in rows]
    assert diff_rows(got, duckdb_over(root).execute(CONVERSION_DRIVERS_SQL).fetchall()) == []
    for r in rows:
        assert (r.p_value is None) == (r.chi_square is None)
        if r.p_value is not None:
            assert math.isclose(r.p_value, chi_squared_tail(r.chi_square, r.levels - 1))


def test_chi_squared_tail_of_known_quantiles():
    # The 95 % points of the distribution, as statistical tables print them.
    for freedom, point in ((1, 3.841459), (2, 5.991465), (3, 7.814728), (10, 18.307038), (25, 37.652484)):
        assert math.isclose(chi_squared_tail(point, freedom), 0.05, rel_tol=1e-6)
    assert chi_squared_tail(0.0, 4) == 1.0
    assert 0 <= chi_squared_tail(1e6, 5) < 1e-12


def test_conversion_drivers_without_orders(spark, odd):
    rows = conversion_drivers(jobs.silver_orders(spark, odd).limit(0)).collect()
    assert len(rows) == 8
    assert {(r.order_count, r.levels, r.chi_square, r.p_value, r.cramers_v) for r in rows} == {(0, 0, None, None, None)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecast_beats_the_same_month_a_year_ago(spark, request, which):
    root = request.getfixturevalue(which)
    con = duckdb_over(root)
    con.register("found", jobs.revenue_forecast(spark, root).toArrow())
    con.register("silver", jobs.silver_orders(spark, root).where("order_date IS NOT NULL").select("category", "order_date", "order_revenue").toArrow())
    assert con.execute("SELECT COUNT(*) FROM found WHERE forecast IS NULL").fetchone()[0] == 0
    error, naive, size, wrong, missing = con.execute("""
        WITH monthly AS (SELECT category, date_trunc('month', order_date) AS m, SUM(order_revenue) AS r FROM silver GROUP BY ALL)
        SELECT SUM(abs(forecast - revenue)), SUM(abs(coalesce(b.r, 0) - revenue)), SUM(abs(revenue)),
               COUNT(*) FILTER (abs(revenue - coalesce(a.r, 0)) > 0.0051), COUNT(*) FILTER (revenue IS NULL)
        FROM found f
        LEFT JOIN monthly a ON a.category IS NOT DISTINCT FROM f.category AND a.m = f.month_start
        LEFT JOIN monthly b ON b.category IS NOT DISTINCT FROM f.category AND b.m = f.month_start - INTERVAL 12 MONTH
    """).fetchone()
    print(f"error {error / size:.3f}, a year ago {naive / size:.3f}")
    assert wrong == 0
    assert missing == con.execute("SELECT COUNT(*) FROM (SELECT DISTINCT category FROM silver)").fetchone()[0]
    assert error <= naive + 0.02 * size


def test_later_orders_change_no_forecast(spark, sf001):
    silver = jobs.silver_orders(spark, sf001)
    until = revenue_forecast(silver.where("order_date < '2024-07-01'")).where("month_start <= '2024-07-01'")
    full = {(r.category, r.month_start): r.forecast for r in revenue_forecast(silver).collect()}
    rows = until.collect()
    assert rows and all(math.isclose(full[r.category, r.month_start], r.forecast, rel_tol=1e-9) for r in rows)


def test_forecast_without_orders(spark, odd):
    assert revenue_forecast(jobs.silver_orders(spark, odd).limit(0)).count() == 0
