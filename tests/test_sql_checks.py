"""Every exact report equals its check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import diff_rows, duckdb_over
from orderlake import jobs
from orderlake.operators import cleaning, cohorts, enrich, funnel, history, marts, pareto, quality, returns, timeseries

CHECKS = {
    "clean_orders": cleaning.CLEAN_ORDERS_SQL,
    "silver_orders": enrich.SILVER_ORDERS_SQL,
    "daily_sales": marts.DAILY_SALES_SQL,
    "customer_analytics": marts.CUSTOMER_ANALYTICS_SQL,
    "top_customers": marts.TOP_CUSTOMERS_SQL,
    "churn_by_segment": marts.CHURN_BY_SEGMENT_SQL,
    "product_monthly_revenue": marts.PRODUCT_MONTHLY_REVENUE_SQL,
    "product_performance": marts.PRODUCT_PERFORMANCE_SQL,
    "top_products": marts.TOP_PRODUCTS_SQL,
    "category_monthly_change": marts.CATEGORY_MONTHLY_CHANGE_SQL,
    "category_margin_monthly": marts.CATEGORY_MARGIN_MONTHLY_SQL,
    "ship_time_by_month": marts.SHIP_TIME_BY_MONTH_SQL,
    "segment_monthly_sales": marts.SEGMENT_MONTHLY_SALES_SQL,
    "geo_sales": marts.GEO_SALES_SQL,
    "supplier_performance": marts.SUPPLIER_PERFORMANCE_SQL,
    "category_return_rate": marts.CATEGORY_RETURN_RATE_SQL,
    "weekly_sales": marts.WEEKLY_SALES_SQL,
    "daily_active_customers": marts.DAILY_ACTIVE_CUSTOMERS_SQL,
    "discount_level_sales": marts.DISCOUNT_LEVEL_SALES_SQL,
    "status_mix_by_month": marts.STATUS_MIX_BY_MONTH_SQL,
    "purchase_gaps": marts.PURCHASE_GAPS_SQL,
    "cohort_activity": cohorts.COHORT_ACTIVITY_SQL,
    "cohort_retention": cohorts.COHORT_RETENTION_SQL,
    "cohort_revenue": cohorts.COHORT_REVENUE_SQL,
    "repeat_purchase_rate": cohorts.REPEAT_PURCHASE_RATE_SQL,
    "new_vs_returning_revenue": cohorts.NEW_VS_RETURNING_REVENUE_SQL,
    "rolling_revenue": timeseries.ROLLING_REVENUE_SQL,
    "rolling_revenue_by_category": timeseries.ROLLING_REVENUE_BY_CATEGORY_SQL,
    "abc_classes": pareto.ABC_CLASSES_SQL,
    "customer_abc": pareto.CUSTOMER_ABC_SQL,
    "abc_by_category": pareto.ABC_BY_CATEGORY_SQL,
    "revenue_concentration": pareto.REVENUE_CONCENTRATION_SQL,
    "loyalty_tiers": pareto.LOYALTY_TIERS_SQL,
    "customer_rfm": pareto.CUSTOMER_RFM_SQL,
    "order_funnel": funnel.ORDER_FUNNEL_SQL,
    "funnel_by_payment": funnel.FUNNEL_BY_PAYMENT_SQL,
    "payment_mix": funnel.PAYMENT_MIX_SQL,
    "refund_by_reason": returns.REFUND_BY_REASON_SQL,
    "returns_without_order": returns.RETURNS_WITHOUT_ORDER_SQL,
    "return_lag_by_category": returns.RETURN_LAG_BY_CATEGORY_SQL,
    "net_revenue_after_refunds": returns.NET_REVENUE_AFTER_REFUNDS_SQL,
    "median_discount": quality.MEDIAN_DISCOUNT_SQL,
    "orders_quality_profile": quality.ORDERS_QUALITY_PROFILE_SQL,
    "duplicate_order_versions": quality.DUPLICATE_ORDER_VERSIONS_SQL,
    "late_arriving_orders": quality.LATE_ARRIVING_ORDERS_SQL,
    "orphan_orders": quality.ORPHAN_ORDERS_SQL,
    "order_history": history.ORDER_HISTORY_SQL,
    "revenue_restatements": history.REVENUE_RESTATEMENTS_SQL,
    "discount_outliers": history.DISCOUNT_OUTLIERS_SQL,
    "silver_reconciliation": quality.SILVER_RECONCILIATION_SQL,
    "cross_sell_subcategories": marts.CROSS_SELL_SUBCATEGORIES_SQL,
}


@pytest.mark.parametrize("name", sorted(CHECKS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_check_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    expected = duckdb_over(root).execute(CHECKS[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert diff_rows(got, expected) == []
