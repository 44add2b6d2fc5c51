"""Cohort reports: customers grouped by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_label, month_start, months_between_starts
from orderlake.functions.money import REVENUE_SCALE, ratio_half_up, round_money
from orderlake.operators.enrich import CustomerOrders, per_customer, revenue
from orderlake.operators.ordering import materialize


def customer_months(silver: DataFrame | CustomerOrders, dated_only: bool = False) -> DataFrame:
    """One row per (customer_id, order month) with the customer's cohort month.

    The orders collapse to customer-month rows first (partial aggregation on
    the map side), so a customer with a large share of all orders becomes at
    most one row per month before anything is shuffled; the cohort is the
    earliest of those few rows.  ``month`` is NULL for undated rows.
    """
    pairs = per_customer(
        silver,
        {"rows": F.count(F.lit(1)), "revenue": F.sum(revenue())},
        keys={"month": month_start("order_date")},
        dated_only=dated_only,
    )
    return pairs.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))


def cohort_activity(silver: DataFrame | CustomerOrders) -> DataFrame:
    """Distinct active customers per cohort month and calendar month (long form)."""
    months = customer_months(silver)
    return months.groupBy("cohort_month", month_label("month").alias("calendar_month")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )


def cohort_matrix_wide(silver: DataFrame | CustomerOrders) -> DataFrame:
    """Cohort-by-month matrix: one ``yyyy-MM`` column per month with orders, newest first.

    Cells are distinct active customers; empty cells are NULL.  The month
    list comes from the small long-form result, so the pivot needs no extra
    pass over the orders.
    """
    long = materialize(cohort_activity(silver), "cohort-long")
    months = [
        r[0]
        for r in long.where(F.col("calendar_month").isNotNull())
        .select("calendar_month")
        .distinct()
        .orderBy(F.col("calendar_month").desc())
        .collect()
    ]
    wide = (
        long.groupBy("cohort_month")
        .pivot("calendar_month", months)
        .agg(F.first("active_customers"))
    )
    return wide.select("cohort_month", *months).orderBy(F.col("cohort_month").desc_nulls_last())


def cohort_retention(silver: DataFrame | CustomerOrders) -> DataFrame:
    """Share of each cohort still ordering N calendar months after its first month."""
    months = customer_months(silver)
    dated = months.where(F.col("month").isNotNull() & F.col("cohort_month").isNotNull())
    active = dated.groupBy(
        "cohort_month", months_between_starts(F.col("month"), F.col("cohort_month")).alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer of a cohort is active in the cohort's own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    out = active.withColumn("cohort_size", size)
    return out.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers").cast("double") / F.col("cohort_size").cast("double")).alias("retention_rate"),
    )


def repeat_purchase_rate(silver: DataFrame | CustomerOrders) -> DataFrame:
    """Per first-order cohort, how many customers placed two or more distinct orders."""
    customers = per_customer(silver, {}, {"_first": F.min("order_date"), "_orders": F.countDistinct("order_id")})
    g = customers.groupBy(month_start("_first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customers"),
    )
    return g.withColumn(
        "repeat_rate",
        F.when(
            F.col("cohort_size") != 0,
            F.col("repeat_customers").cast("double") / F.col("cohort_size").cast("double"),
        ),
    )


def new_vs_returning_revenue(silver: DataFrame | CustomerOrders) -> DataFrame:
    """Monthly customers and revenue from customers in their first order month versus returning ones."""
    months = customer_months(silver, dated_only=True)
    is_new = F.col("month") == F.col("cohort_month")
    g = months.groupBy(F.col("month").alias("month_start")).agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("revenue"))).alias("_new_rev"),
        F.sum(F.when(~is_new, F.col("revenue"))).alias("_ret_rev"),
    )
    return g.select(
        "month_start",
        "new_customers",
        "returning_customers",
        F.when(F.col("new_customers") == 0, F.lit(0.0)).otherwise(round_money("_new_rev")).alias("new_revenue"),
        F.when(F.col("returning_customers") == 0, F.lit(0.0))
        .otherwise(round_money("_ret_rev"))
        .alias("returning_revenue"),
    )


def cohort_revenue(silver: DataFrame | CustomerOrders) -> DataFrame:
    """Revenue of each first-order cohort by months since its first month.

    ``revenue`` is the cohort's revenue in that month, ``cumulative_revenue``
    the running total from month 0, and ``revenue_per_customer`` that total
    over the cohort's size, so cohorts compare by value rather than head
    count.  Rows with a NULL order date are left out.
    """
    months = customer_months(silver, dated_only=True)
    g = months.groupBy(
        "cohort_month", months_between_starts(F.col("month"), F.col("cohort_month")).alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("_rev"))
    cohort = Window.partitionBy("cohort_month")
    running = cohort.orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumns(
        {
            "cohort_size": F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(cohort),
            "_cum": F.sum("_rev").over(running),
        }
    )
    return g.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        round_money("_rev").alias("revenue"),
        round_money("_cum").alias("cumulative_revenue"),
        ratio_half_up(F.col("_cum"), F.col("cohort_size"), 2, num_scale=REVENUE_SCALE).alias("revenue_per_customer"),
    )


def _sql():
    from orderlake.functions.money import sql_money as m
    from orderlake.functions.money import sql_ratio_half_up
    from orderlake.operators.enrich import with_silver_sql as w

    coh = "SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cm FROM silver_orders GROUP BY customer_id"
    return {
        "cohort_activity": w(f"""
SELECT coh.cm AS cohort_month, strftime(s.order_date, '%Y-%m') AS calendar_month,
       COUNT(DISTINCT s.customer_id) AS active_customers
FROM silver_orders s JOIN ({coh}) coh USING (customer_id) GROUP BY 1, 2"""),
        "cohort_retention": w(f"""
WITH coh AS ({coh}),
r AS (SELECT s.customer_id, coh.cm AS cohort_month,
             (year(s.order_date) - year(coh.cm)) * 12 + (month(s.order_date) - month(coh.cm)) AS months_since
      FROM silver_orders s JOIN coh USING (customer_id)
      WHERE s.order_date IS NOT NULL AND coh.cm IS NOT NULL),
sz AS (SELECT cm AS cohort_month, COUNT(*) AS cohort_size FROM coh WHERE cm IS NOT NULL GROUP BY cm)
SELECT r.cohort_month, CAST(months_since AS INTEGER) AS months_since,
       COUNT(DISTINCT customer_id) AS active_customers, sz.cohort_size,
       CAST(COUNT(DISTINCT customer_id) AS DOUBLE) / CAST(sz.cohort_size AS DOUBLE) AS retention_rate
FROM r JOIN sz USING (cohort_month) GROUP BY r.cohort_month, months_since, sz.cohort_size"""),
        "repeat_purchase_rate": w("""
SELECT cohort_month, COUNT(*) AS cohort_size, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS repeat_rate
FROM (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month,
             COUNT(DISTINCT order_id) AS n FROM silver_orders GROUP BY customer_id) pc
GROUP BY cohort_month"""),
        "cohort_revenue": w(f"""
WITH coh AS ({coh}),
r AS (SELECT coh.cm AS cohort_month,
             CAST((year(s.order_date) - year(coh.cm)) * 12 + (month(s.order_date) - month(coh.cm)) AS INTEGER)
               AS months_since,
             s.customer_id, s.rev
      FROM silver_orders s JOIN coh USING (customer_id) WHERE s.order_date IS NOT NULL),
g AS (SELECT cohort_month, months_since, COUNT(DISTINCT customer_id) AS active_customers, SUM(rev) AS rv
      FROM r GROUP BY ALL),
c AS (SELECT *, MAX(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month)
                  AS cohort_size,
             SUM(rv) OVER (PARTITION BY cohort_month ORDER BY months_since
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM g)
SELECT cohort_month, months_since, active_customers, cohort_size, {m('rv')} AS revenue,
       {m('cum')} AS cumulative_revenue, {sql_ratio_half_up('cum', 'cohort_size', 2, 6)} AS revenue_per_customer
FROM c"""),
        "new_vs_returning_revenue": w(f"""
SELECT month_start,
       COUNT(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
       COUNT(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
       CASE WHEN COUNT(*) FILTER (WHERE is_new) = 0 THEN 0.0
            ELSE {m('SUM(rev) FILTER (WHERE is_new)')} END AS new_revenue,
       CASE WHEN COUNT(*) FILTER (WHERE NOT is_new) = 0 THEN 0.0
            ELSE {m('SUM(rev) FILTER (WHERE NOT is_new)')} END AS returning_revenue
FROM (SELECT s.customer_id, CAST(date_trunc('month', s.order_date) AS DATE) AS month_start, s.rev,
             (CAST(date_trunc('month', s.order_date) AS DATE) = coh.cm) AS is_new
      FROM silver_orders s JOIN ({coh}) coh USING (customer_id) WHERE s.order_date IS NOT NULL) x
GROUP BY month_start"""),
    }


_SQL = _sql()
COHORT_ACTIVITY_SQL = _SQL["cohort_activity"]
COHORT_RETENTION_SQL = _SQL["cohort_retention"]
REPEAT_PURCHASE_RATE_SQL = _SQL["repeat_purchase_rate"]
NEW_VS_RETURNING_REVENUE_SQL = _SQL["new_vs_returning_revenue"]
COHORT_REVENUE_SQL = _SQL["cohort_revenue"]
