"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the shop tables as Parquet (``shop_orders.parquet`` and so
on).  Jobs are lazy: nothing runs until the caller collects or writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import cohorts, drivers, forecast, funnel, history, marts, pareto, quality, returns, timeseries
from orderlake.operators.cleaning import clean_orders as _clean_orders
from orderlake.operators.enrich import CustomerOrders, enrich_orders, order_facts, order_inputs
from orderlake.sources.tables import ShopData


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return _clean_orders(ShopData(spark, root).orders)


def _written(frame: DataFrame, name: str, store_root: str | None = None, **layout) -> DataFrame:
    """Publish ``frame`` as table ``name``, below ``store_root`` or a folder of its own, and return the table."""
    from orderlake.plans.storage import TableStore
    from orderlake.session import new_work_dir

    store = TableStore(frame.sparkSession, store_root or new_work_dir(frame.sparkSession, name))
    store.write(frame, name, **layout)
    return store.read(name)


def _silver(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The enriched orders, for a report with only the ``columns`` that it reads."""
    data = ShopData(spark, root)
    clean = _clean_orders(data.orders, columns=order_inputs(columns) if columns else None)
    return enrich_orders(clean, data.customers, data.products, data.returns, columns=columns)


def _customer_orders(spark: SparkSession, root: str, columns: list[str] | None = None) -> CustomerOrders:
    """The same rows for reports per customer, which join the customers after aggregating."""
    data = ShopData(spark, root)
    clean = _clean_orders(data.orders, columns=order_inputs(columns) if columns else None)
    facts = order_facts(clean, data.products, data.returns)
    return CustomerOrders(facts.select(*columns) if columns else facts, data.customers)


def silver_orders(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the enriched order table, partitioned by order year and month, and return it."""
    silver = _written(_silver(spark, root), "silver_orders", store_root, partition_by=["order_year", "order_month"])
    return silver.select(*_silver(spark, root).columns)


def _daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_sales(_silver(spark, root))


def _customer_analytics(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_analytics(_customer_orders(spark, root))


def _product_performance(spark: SparkSession, root: str) -> DataFrame:
    return marts.product_performance(_silver(spark, root, marts.PRODUCT_MONTH_COLUMNS))


def daily_sales(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the daily sales gold table and return it."""
    return _written(_daily_sales(spark, root), "gold_daily_sales", store_root)


def customer_analytics(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the customer gold table and return it."""
    return _written(_customer_analytics(spark, root), "gold_customer_analytics", store_root)


def product_performance(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the product gold table and return it."""
    return _written(_product_performance(spark, root), "gold_product_performance", store_root)


def product_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return marts.product_monthly_revenue(_silver(spark, root, marts.PRODUCT_MONTH_COLUMNS))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_customers_by_value(_customer_orders(spark, root))


def churn_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return marts.churn_by_segment(_customer_analytics(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_products(_silver(spark, root))


def category_monthly_change(spark: SparkSession, root: str) -> DataFrame:
    return marts.category_monthly_change(_silver(spark, root))


def category_margin_monthly(spark: SparkSession, root: str) -> DataFrame:
    return marts.category_margin_monthly(_silver(spark, root))


def ship_time_by_month(spark: SparkSession, root: str) -> DataFrame:
    return marts.ship_time_by_month(_silver(spark, root))


def segment_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.segment_monthly_sales(_silver(spark, root))


def geo_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.geo_sales(_silver(spark, root))


def cross_sell_subcategories(spark: SparkSession, root: str) -> DataFrame:
    return marts.cross_sell_subcategories(_customer_orders(spark, root))


def supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    return marts.supplier_performance(_silver(spark, root))


def category_return_rate(spark: SparkSession, root: str) -> DataFrame:
    return marts.category_return_rate(_silver(spark, root))


def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.weekly_sales(_silver(spark, root))


def daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_active_customers(_customer_orders(spark, root, ["customer_id", "order_date"]))


def monthly_active_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_active_customers_approx(_silver(spark, root))


def discount_level_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.discount_level_sales(_silver(spark, root))


def status_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return marts.status_mix_by_month(_silver(spark, root))


def order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return marts.order_value_quantiles(_silver(spark, root))


def purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return marts.purchase_gaps(_silver(spark, root))


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_activity(_customer_orders(spark, root))


def cohort_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_matrix_wide(_customer_orders(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_retention(_customer_orders(spark, root))


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_revenue(_customer_orders(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.repeat_purchase_rate(_customer_orders(spark, root))


def new_vs_returning_revenue(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.new_vs_returning_revenue(_customer_orders(spark, root))


def rolling_revenue(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.rolling_revenue(_silver(spark, root))


def rolling_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.rolling_revenue_by_category(_silver(spark, root))


def abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return pareto.abc_classes(_silver(spark, root))


def customer_abc(spark: SparkSession, root: str) -> DataFrame:
    return pareto.customer_abc(_customer_orders(spark, root))


def abc_by_category(spark: SparkSession, root: str) -> DataFrame:
    return pareto.abc_by_category(_silver(spark, root))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    return pareto.revenue_concentration(_silver(spark, root))


def loyalty_tiers(spark: SparkSession, root: str) -> DataFrame:
    return pareto.loyalty_tiers(_customer_orders(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return pareto.customer_rfm(_customer_orders(spark, root))


def order_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.order_funnel(_silver(spark, root))


def funnel_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_by_payment(_silver(spark, root))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return funnel.payment_mix(_silver(spark, root))


def refund_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return returns.refund_by_reason(ShopData(spark, root).returns)


def returns_without_order(spark: SparkSession, root: str) -> DataFrame:
    data = ShopData(spark, root)
    return returns.returns_without_order(data.returns, data.orders)


def return_lag_by_category(spark: SparkSession, root: str) -> DataFrame:
    return returns.return_lag_by_category(_silver(spark, root), ShopData(spark, root).returns)


def net_revenue_after_refunds(spark: SparkSession, root: str) -> DataFrame:
    return returns.net_revenue_after_refunds(_silver(spark, root), ShopData(spark, root).returns)


def median_discount(spark: SparkSession, root: str) -> DataFrame:
    return quality.median_discount(ShopData(spark, root).orders)


def orders_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.orders_quality_profile(ShopData(spark, root).orders)


def orphan_orders(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write orders without a known product or customer to a quarantine table and return it."""
    data = ShopData(spark, root)
    dropped = quality.orphan_orders(_clean_orders(data.orders), data.products, data.customers)
    return _written(dropped, "orphan_orders", store_root)


def silver_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    data = ShopData(spark, root)
    return quality.silver_reconciliation(data.orders, _clean_orders(data.orders), data.products, data.customers)


def duplicate_order_versions(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_order_versions(ShopData(spark, root).orders)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return history.order_history(ShopData(spark, root).orders)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    data = ShopData(spark, root)
    return history.revenue_restatements(data.orders, data.products, data.customers)


def discount_outliers(spark: SparkSession, root: str) -> DataFrame:
    data = ShopData(spark, root)
    return history.discount_outliers(data.orders, data.products)


def late_arriving_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arriving_orders(ShopData(spark, root).orders)


def customer_dimension_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_dimension_unique(ShopData(spark, root).customers)


def order_sample(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_sample(_customer_orders(spark, root))


# -- landing files and bronze ------------------------------------------------

def bronze_ingest_audit(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load every landing dataset into its bronze table and return the audit rows."""
    from orderlake.plans.medallion import ingest_bronze
    from orderlake.plans.storage import TableStore
    from orderlake.session import new_work_dir

    store = TableStore(spark, store_root or new_work_dir(spark, "bronze"))
    return ingest_bronze(store, ShopData(spark, root).landing_lines)


def bronze_json_ingest(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the JSON order lines into a bronze table, next to an audit table of its counts, and return the table."""
    from orderlake.plans.medallion import ingest_json_orders
    from orderlake.plans.storage import TableStore
    from orderlake.session import new_work_dir

    store = TableStore(spark, store_root or new_work_dir(spark, "bronze-json"))
    ingest_json_orders(store, ShopData(spark, root).landing_json)
    return store.read("bronze_orders_json")


def corrupt_record_quarantine(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write every malformed landing line to a quarantine table and return it."""
    from orderlake.plans.storage import TableStore
    from orderlake.session import new_work_dir
    from orderlake.sources.landing import corrupt_lines

    store = TableStore(spark, store_root or new_work_dir(spark, "quarantine"))
    store.write(corrupt_lines(ShopData(spark, root).landing_lines), "bronze_quarantine")
    return store.read("bronze_quarantine")


def landing_as_text_columns(spark: SparkSession, root: str) -> DataFrame:
    from orderlake.sources.landing import text_columns

    return text_columns(ShopData(spark, root).landing_lines, "orders")


def csv_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    from orderlake.sources.landing import inferred_schema_table

    return inferred_schema_table(ShopData(spark, root).landing_lines)


# -- refresh and incremental loads ---------------------------------------------

def _refresh(spark: SparkSession, root: str, store_root: str):
    from orderlake.plans.medallion import refresh

    data = ShopData(spark, root)
    return refresh(
        spark, data.landing_lines, data.orders, data.customers, data.products, data.returns, store_root
    )


def medallion_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Run landing-to-gold and return the row count of every table written."""
    from orderlake.session import new_work_dir

    return _refresh(spark, root, store_root or new_work_dir(spark, "refresh"))


def silver_month_extract(
    spark: SparkSession, root: str, year: int = 2025, month: int = 12, store_root: str | None = None
) -> DataFrame:
    """Publish the partitioned silver table, then read back one month of it."""
    from orderlake.plans.medallion import build_silver, silver_month
    from orderlake.plans.storage import TableStore
    from orderlake.session import new_work_dir

    data = ShopData(spark, root)
    store = TableStore(spark, store_root or new_work_dir(spark, "silver"))
    build_silver(store, data.orders, data.customers, data.products, data.returns)
    return silver_month(store, year, month)


def sql_over_layers(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Refresh all layers, register them under their names and query them with SQL."""
    from orderlake.plans.sql import LAYER_SUMMARY_SQL, register_layers
    from orderlake.session import new_work_dir

    store_root = store_root or new_work_dir(spark, "layers")
    _refresh(spark, root, store_root)
    register_layers(spark, store_root)
    return spark.sql(LAYER_SUMMARY_SQL.format(namespace="shop"))


def silver_upsert_merge(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge the order feed into an order table by landing day."""
    from orderlake.plans.incremental import merge_by_landing_day
    from orderlake.plans.storage import TableStore
    from orderlake.session import new_work_dir

    store = TableStore(spark, store_root or new_work_dir(spark, "upsert"))
    return merge_by_landing_day(store, ShopData(spark, root).orders)


def gold_incremental_refresh(
    spark: SparkSession, root: str, store_root: str | None = None, days_back: tuple[int, ...] = (14, 7, 0)
) -> DataFrame:
    """Load daily sales up to some days before the latest landing, then bring them up to date run by run."""
    from datetime import date, timedelta

    from orderlake.operators.cleaning import approx_median, drop_null_keys
    from orderlake.plans.gold import TABLE, refresh_daily_sales
    from orderlake.plans.storage import TableStore
    from orderlake.session import new_work_dir

    data = ShopData(spark, root)
    store = TableStore(spark, store_root or new_work_dir(spark, "gold"))
    landings = data.orders.select("landed_at").union(data.returns.select("landed_at"))
    latest = landings.selectExpr("to_date(max(landed_at))").first()[0] or date(1970, 1, 1)
    fill = approx_median(drop_null_keys(data.orders, ["order_id", "customer_id"]), "discount_pct").first()["median_value"]
    for days in days_back:
        until = latest - timedelta(days=days)
        refresh_daily_sales(store, data.orders, data.customers, data.products, data.returns, until, fill)
    return store.read(TABLE)


def star_schema(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the order facts with their customer, product and date dimensions and return the facts."""
    from orderlake.plans.star import build_star
    from orderlake.plans.storage import TableStore
    from orderlake.session import new_work_dir

    data = ShopData(spark, root)
    store = TableStore(spark, store_root or new_work_dir(spark, "star"))
    return build_star(store, data.orders, data.customers, data.products, data.returns)


def conversion_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Test how payment method, category, segment and country relate to shipping and returns."""
    return drivers.conversion_drivers(_customer_orders(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast next month's revenue per category, and past months the same way."""
    return forecast.revenue_forecast(_customer_orders(spark, root))


def churn_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the churn model on the silver table and score every customer."""
    from orderlake.operators.churn import churn_scores

    return churn_scores(_customer_orders(spark, root))
