"""Gold marts and grouped reports over the silver order table.

Every money column is summed exactly as a decimal and rounded half-up at the
end; see :mod:`orderlake.functions.money`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start, week_start
from orderlake.functions.money import (
    REVENUE_SCALE,
    line_cost,
    ratio_half_up,
    round_money,
)
from orderlake.operators.enrich import CustomerOrders, per_customer, revenue, with_silver_sql
from orderlake.operators.ordering import (
    dense_rank_in_groups,
    materialize,
    previous_in_group,
    rank_desc,
    top_rank,
)

SHIPPED_STATUSES = ("Shipped", "Delivered")


def cross_sell_subcategories(silver: DataFrame | CustomerOrders) -> DataFrame:
    """Pairs of subcategories that the same customers buy, with how much more often than by chance (``lift``).

    Orders collapse to one row per customer and subcategory first, so a customer
    brings at most as many rows to the join as the catalogue has subcategories.
    """
    bought = per_customer(silver, {"orders": F.count(F.lit(1))}, keys={"subcategory": F.col("subcategory")})
    bought = materialize(bought.where(F.col("subcategory").isNotNull()).drop("orders"), "cross-sell")
    buyers = bought.groupBy("subcategory").agg(F.count(F.lit(1)).alias("customers"))
    everyone = bought.agg(F.count_distinct("customer_id").alias("n"))
    first = bought.withColumnRenamed("subcategory", "subcategory_a")
    second = bought.withColumnRenamed("subcategory", "subcategory_b")
    pairs = first.join(second, "customer_id").where("subcategory_a < subcategory_b")
    pairs = pairs.groupBy("subcategory_a", "subcategory_b").agg(F.count(F.lit(1)).alias("customers_both"))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.toDF(f"subcategory_{side}", f"customers_{side}"), f"subcategory_{side}")
    lift = (F.col("customers_both") * F.col("n")).cast("double") / (F.col("customers_a") * F.col("customers_b")).cast("double")
    return pairs.crossJoin(F.broadcast(everyone)).select(
        "subcategory_a", "subcategory_b", "customers_a", "customers_b", "customers_both", lift.alias("lift")
    )


def _rev() -> Column:
    return revenue()


def mean_half_up(sum_col: Column, count_col: Column, places: int, scale: int = REVENUE_SCALE) -> Column:
    """Half-up mean of exact values from their sum and count."""
    return ratio_half_up(sum_col, count_col, places, num_scale=scale)


def is_shipped(status: Column | str = "status") -> Column:
    """Status exactly 'Shipped' or 'Delivered'; NULL is not shipped."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c.isin(*SHIPPED_STATUSES), F.lit(False))


def daily_sales(silver: DataFrame) -> DataFrame:
    """Revenue, order count, units, mean order value and return rate per day and category."""
    g = silver.groupBy("order_date", "category").agg(
        F.sum(_rev()).alias("_rev_sum"),
        F.count(_rev()).alias("_rev_n"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        F.count_if(F.col("is_returned")).alias("_returned"),
    )
    return g.select(
        "order_date",
        "category",
        round_money("_rev_sum").alias("total_revenue"),
        "order_count",
        F.col("units_sold").cast("long").alias("units_sold"),
        mean_half_up(F.col("_rev_sum"), F.col("_rev_n"), 2).alias("avg_order_value"),
        ratio_half_up(F.col("_returned"), F.col("order_count"), 4).alias("return_rate"),
    )


def latest_order_date(silver: DataFrame) -> DataFrame:
    """One row: the latest order date in the table, used as "today"."""
    return silver.agg(F.max("order_date").alias("as_of"))


def _gap_tie_break() -> list[Column]:
    return [
        F.col("order_date").asc_nulls_first(),
        F.col("order_id").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("segment").asc_nulls_last(),
        F.col("email").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("signup_date").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
    ]


def purchase_gaps(silver: DataFrame) -> DataFrame:
    """Each silver row with the same customer's previous order date and the days since it.

    Rows are ordered by order date (NULL first) and then by order id, so the
    result is fixed; rows on the same day get a gap of 0.
    """
    cols = ["order_id", "customer_id", "order_date", "name", "segment", "email", "city", "state",
            "country", "signup_date", "product_id"]
    prev = previous_in_group(materialize(silver.select(*cols), "gap-input"), "customer_id", _gap_tie_break(),
                             ["order_date"])
    return prev.select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("prev_order_date"),
        F.datediff("order_date", "prev_order_date").alias("days_since_prev"),
    )


def customer_analytics(silver: DataFrame | CustomerOrders, churn_days: int = 90) -> DataFrame:
    """Lifetime value, last order, mean purchase gap, value rank, recency and churn per customer.

    The mean gap of a customer whose rows all fall in one group telescopes to
    ``(last - first) / (dated orders - 1)``, a plain aggregate that a hot
    customer cannot skew.  Only customer ids split over several name or
    segment values need the row-by-row gaps.
    """
    keys = ["customer_id", "name", "segment"]
    groups = per_customer(
        silver,
        {"_rev": F.sum(_rev()), "_dated": F.count("order_date")},
        {"last_order_date": F.max("order_date"), "_first": F.min("order_date")},
        keys[1:],
    ).withColumn("_clv", F.round("_rev", 2))
    groups = materialize(
        groups.withColumn("_groups", F.count(F.lit(1)).over(Window.partitionBy("customer_id"))),
        "customer-groups",
    )
    split_ids = groups.where("_groups > 1").select("customer_id").distinct()
    gap_schema = "customer_id string, name string, segment string, _split_gap double"
    if split_ids.limit(1).count() == 0:
        split_gaps = groups.sparkSession.createDataFrame([], gap_schema)
    else:
        in_parts = isinstance(silver, CustomerOrders)
        split_rows = silver.rows(split_ids) if in_parts else silver.join(split_ids, "customer_id", "left_semi")
        gap_rows = previous_in_group(
            split_rows.select("order_id", "customer_id", "order_date", "name", "segment", "email", "city",
                              "state", "country", "signup_date", "product_id"),
            "customer_id",
            _gap_tie_break(),
            ["order_date"],
        ).withColumn("_gap", F.datediff("order_date", "prev_order_date"))
        split_gaps = gap_rows.groupBy(*keys).agg(
            ratio_half_up(F.sum("_gap"), F.count("_gap"), 1).alias("_split_gap")
        )
    telescoped = ratio_half_up(F.datediff("last_order_date", "_first"), F.col("_dated") - 1, 1)
    # The latest order date overall is the latest of the customers' last dates.
    as_of = groups.agg(F.max("last_order_date").alias("as_of"))
    split_gaps = split_gaps.withColumnsRenamed({k: f"_s_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]
    joined = (
        groups.join(split_gaps, cond, "left")
        .drop(*[f"_s_{k}" for k in keys])
        .crossJoin(F.broadcast(as_of))
    )
    scored = joined.select(
        *keys,
        F.col("_clv"),
        F.col("_clv").cast("double").alias("customer_lifetime_value"),
        "last_order_date",
        F.when(F.col("_groups") > 1, F.col("_split_gap"))
        .otherwise(F.when(F.col("_dated") >= 2, telescoped))
        .alias("avg_days_between_purchases"),
        F.datediff("as_of", "last_order_date").alias("days_since_last_order"),
    )
    ranked = rank_desc(scored, "_clv", "purchase_rank")
    return ranked.select(
        *keys,
        "customer_lifetime_value",
        "last_order_date",
        "avg_days_between_purchases",
        "purchase_rank",
        "days_since_last_order",
        F.when(F.col("days_since_last_order") >= churn_days, F.lit("At Risk"))
        .otherwise(F.lit("Active"))
        .alias("churn_signal"),
    )


def top_customers(customer_table: DataFrame, k: int = 10) -> DataFrame:
    """Customers ranked at most ``k`` by lifetime value; boundary ties are all kept."""
    return customer_table.where(F.col("purchase_rank") <= k).select(
        "customer_id", "name", "segment", "customer_lifetime_value", "purchase_rank"
    )


def top_customers_by_value(silver: DataFrame | CustomerOrders, k: int = 10) -> DataFrame:
    """The same rows as :func:`top_customers` over :func:`customer_analytics`, computed
    directly: lifetime value per (customer_id, name, segment) and a bounded top-k."""
    g = per_customer(silver, {"_rev": F.sum(_rev())}, attributes=["name", "segment"])
    g = g.withColumn("_clv", F.round("_rev", 2)).drop("_rev")
    ranked = top_rank(g, "_clv", k, "purchase_rank")
    return ranked.select(
        "customer_id", "name", "segment", F.col("_clv").cast("double").alias("customer_lifetime_value"),
        "purchase_rank",
    )


def churn_by_segment(customer_table: DataFrame) -> DataFrame:
    """Customer count and summed (already rounded) lifetime value per segment and churn flag."""
    return customer_table.groupBy("segment", "churn_signal").agg(
        F.count(F.lit(1)).alias("customers"),
        round_money(F.sum(F.col("customer_lifetime_value").cast("decimal(38,2)"))).alias("lifetime_value"),
    )


PRODUCT_MONTH_KEYS = ["order_year", "order_month", "category", "product_id", "product_name"]
# All that the product reports read of the silver rows.
PRODUCT_MONTH_COLUMNS = [*PRODUCT_MONTH_KEYS, "quantity", "unit_price", "discount_pct"]


def product_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Revenue of every product per month with category share, previous month with orders,
    change and dense rank within the category and month."""
    g = silver.groupBy(*PRODUCT_MONTH_KEYS).agg(F.round(F.sum(_rev()), 2).alias("_pr"))
    product = Window.partitionBy("product_id", "product_name", "category").orderBy(
        F.col("order_year").asc_nulls_first(), F.col("order_month").asc_nulls_first()
    )
    g = g.withColumn("_prev", F.lag("_pr").over(product))
    w = dense_rank_in_groups(g, PRODUCT_MONTH_KEYS[:3], "_pr", PRODUCT_MONTH_KEYS[3:], "category_rank", "_cat")
    return w.select(
        *PRODUCT_MONTH_KEYS,
        F.col("_pr").cast("double").alias("product_revenue"),
        F.col("_cat").cast("double").alias("category_monthly_revenue"),
        ratio_half_up(F.col("_pr"), F.col("_cat"), 2, num_scale=2, den_scale=2, multiplier=100).alias(
            "percent_of_total_revenue"
        ),
        F.col("_prev").cast("double").alias("prev_month_revenue"),
        F.round(F.col("_pr") - F.col("_prev"), 2).cast("double").alias("mom_revenue_change"),
        "category_rank",
    )


def product_performance(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """The top ``top_n`` products by dense rank per category and month; totals see all products."""
    return product_monthly_revenue(silver).where(F.col("category_rank") <= top_n)


def top_products(silver: DataFrame, k: int = 20) -> DataFrame:
    """Products ranked at most ``k`` by all-time revenue; boundary ties are all kept."""
    g = silver.groupBy("product_id", "product_name", "category").agg(
        F.round(F.sum(_rev()), 2).alias("_tr"), F.count(F.lit(1)).alias("order_count")
    )
    ranked = top_rank(g, "_tr", k, "revenue_rank")
    return ranked.select(
        "product_id",
        "product_name",
        "category",
        F.col("_tr").cast("double").alias("total_revenue"),
        "order_count",
        "revenue_rank",
    )


def category_monthly_change(silver: DataFrame) -> DataFrame:
    """Monthly category revenue against the category's previous month with orders."""
    g = (
        silver.where(F.col("order_year").isNotNull())
        .groupBy("order_year", "order_month", "category")
        .agg(F.round(F.sum(_rev()), 2).alias("_r"))
    )
    w = Window.partitionBy("category").orderBy(
        F.col("order_year").asc_nulls_first(), F.col("order_month").asc_nulls_first()
    )
    g = g.withColumn("_p", F.lag("_r").over(w)).withColumn("_c", F.col("_r") - F.col("_p"))
    return g.select(
        "order_year",
        "order_month",
        "category",
        F.col("_r").cast("double").alias("revenue"),
        F.col("_p").cast("double").alias("prev_revenue"),
        F.round("_c", 2).cast("double").alias("change"),
        ratio_half_up(F.col("_c"), F.col("_p"), 2, num_scale=2, den_scale=2, multiplier=100).alias("change_pct"),
    )


def category_margin_monthly(silver: DataFrame) -> DataFrame:
    """Monthly revenue, product cost and gross margin per category."""
    g = silver.groupBy("order_year", "order_month", "category").agg(
        F.sum(_rev()).alias("_r"), F.sum(line_cost("quantity", "cost_price")).alias("_c")
    )
    margin = F.col("_r") - F.col("_c")
    return g.select(
        "order_year",
        "order_month",
        "category",
        round_money("_r").alias("revenue"),
        round_money("_c").alias("cost"),
        round_money(margin).alias("gross_margin"),
        ratio_half_up(margin, F.col("_r"), 2, num_scale=REVENUE_SCALE, den_scale=REVENUE_SCALE, multiplier=100)
        .alias("margin_pct"),
    )


def ship_time_by_month(silver: DataFrame) -> DataFrame:
    """Shipped orders, mean and maximum days to ship, and negative ship times per order month."""
    g = silver.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("days_to_ship").alias("shipped_rows"),
        F.sum("days_to_ship").alias("_s"),
        F.max("days_to_ship").alias("max_days_to_ship"),
        F.count_if(F.col("days_to_ship") < 0).alias("negative_ship_rows"),
    )
    return g.select(
        "order_year",
        "order_month",
        "order_count",
        "shipped_rows",
        ratio_half_up(F.col("_s"), F.col("shipped_rows"), 1).alias("avg_days_to_ship"),
        F.col("max_days_to_ship").cast("int"),
        "negative_ship_rows",
    )


def _orders_customers_revenue(silver: DataFrame, keys: list[str], with_avg: bool) -> DataFrame:
    g = silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum(_rev()).alias("_r"),
        F.count(_rev()).alias("_n"),
    )
    cols = [*keys, "order_count", "customers", round_money("_r").alias("revenue")]
    if with_avg:
        cols.append(mean_half_up(F.col("_r"), F.col("_n"), 2).alias("avg_order_value"))
    return g.select(*cols)


def segment_monthly_sales(silver: DataFrame) -> DataFrame:
    """Monthly orders, distinct customers and revenue per customer segment."""
    return _orders_customers_revenue(silver, ["order_year", "order_month", "segment"], with_avg=False)


def geo_sales(silver: DataFrame) -> DataFrame:
    """Orders, customers, revenue and mean order value per country and state."""
    return _orders_customers_revenue(silver, ["country", "state"], with_avg=True)


def supplier_performance(silver: DataFrame) -> DataFrame:
    """Products sold, orders, revenue and return rate per supplier."""
    g = silver.groupBy("supplier_id").agg(
        F.countDistinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum(_rev()).alias("_r"),
        F.count_if(F.col("is_returned")).alias("returned_orders"),
    )
    return g.select(
        "supplier_id",
        "products",
        "order_count",
        round_money("_r").alias("revenue"),
        "returned_orders",
        ratio_half_up(F.col("returned_orders"), F.col("order_count"), 4).alias("return_rate"),
    )


def category_return_rate(silver: DataFrame) -> DataFrame:
    """Return rate per product category over all time."""
    g = silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if(F.col("is_returned")).alias("returned_orders")
    )
    return g.select(
        "category",
        "order_count",
        "returned_orders",
        ratio_half_up(F.col("returned_orders"), F.col("order_count"), 4).alias("return_rate"),
    )


def weekly_sales(silver: DataFrame) -> DataFrame:
    """Orders, units, customers and revenue per calendar week starting Monday."""
    g = (
        silver.where(F.col("order_date").isNotNull())
        .groupBy(week_start("order_date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("quantity").alias("units_sold"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum(_rev()).alias("_r"),
        )
    )
    return g.select(
        "week_start",
        "order_count",
        F.col("units_sold").cast("long"),
        "customers",
        round_money("_r").alias("revenue"),
    )


def daily_active_customers(silver: DataFrame | CustomerOrders) -> DataFrame:
    """Exact distinct customers and orders, and silver rows, per order date.

    An order has one customer and one date, so orders are counted per customer
    and day, and these rows are then counted and summed per day; no task keeps
    a list of order ids.
    """
    once = isinstance(silver, CustomerOrders)
    found = per_customer(
        silver,
        {"rows": F.count(F.lit(1))},
        {"orders": F.count(F.lit(1)) if once else F.count_distinct("order_id")},
        keys={"order_date": F.col("order_date")},
        dated_only=True,
    )
    return found.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("rows").alias("rows")
    )


def monthly_active_customers_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++), with exact order counts."""
    return (
        silver.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"),
        )
    )


def discount_level_sales(silver: DataFrame) -> DataFrame:
    """Orders, units, revenue and mean order value at each discount level."""
    g = silver.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum(_rev()).alias("_r"),
        F.count(_rev()).alias("_n"),
    )
    return g.select(
        "discount_pct",
        "order_count",
        F.col("units_sold").cast("long"),
        round_money("_r").alias("revenue"),
        mean_half_up(F.col("_r"), F.col("_n"), 2).alias("avg_order_value"),
    )


def status_mix_by_month(silver: DataFrame) -> DataFrame:
    """Monthly order count per status as delivered, with whether it counts as shipped."""
    g = silver.groupBy("order_year", "order_month", "status").agg(F.count(F.lit(1)).alias("order_count"))
    return g.withColumn("shipped_flag", is_shipped("status"))


def order_value_quantiles(silver: DataFrame, rel_error: float = 0.001) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per category."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    g = silver.groupBy("category").agg(
        F.count("order_revenue").alias("order_count"),
        F.percentile_approx("order_revenue", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "category",
        "order_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# Check SQL (DuckDB) of the reports above.  Each reads the raw tables by
# name through the silver CTEs, where ``rev`` is the exact order revenue.
def _sql():
    from orderlake.functions.money import sql_money as m
    from orderlake.functions.money import sql_ratio_half_up as r
    from orderlake.operators.enrich import with_silver_sql as w

    gap_order = ", ".join(
        ["order_date ASC NULLS FIRST"]
        + [f"{c} ASC NULLS LAST" for c in ["order_id", "name", "segment", "email", "city", "state", "country",
                                           "signup_date", "product_id"]]
    )
    customers = f"""
SELECT customer_id, name, segment, CAST(clv AS DOUBLE) AS customer_lifetime_value, last_order_date,
       avg_gap AS avg_days_between_purchases,
       CAST(rank() OVER (ORDER BY clv DESC NULLS LAST) AS INTEGER) AS purchase_rank,
       CAST(datediff('day', last_order_date, ao.d) AS INTEGER) AS days_since_last_order,
       CASE WHEN datediff('day', last_order_date, ao.d) >= 90 THEN 'At Risk' ELSE 'Active' END AS churn_signal
FROM (
  SELECT customer_id, name, segment, ROUND(SUM(rev), 2) AS clv, max(order_date) AS last_order_date,
         {r('SUM(gap)', 'COUNT(gap)', 1)} AS avg_gap
  FROM (SELECT *, datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY {gap_order}), order_date)
               AS gap FROM silver_orders) g
  GROUP BY customer_id, name, segment
) c CROSS JOIN (SELECT max(order_date) AS d FROM silver_orders) ao
"""
    product_months = f"""
SELECT order_year, order_month, category, product_id, product_name,
       CAST(pr AS DOUBLE) AS product_revenue, CAST(cat AS DOUBLE) AS category_monthly_revenue,
       {r('pr', 'cat', 2, 2, 2, 100)} AS percent_of_total_revenue,
       CAST(prev AS DOUBLE) AS prev_month_revenue, {m('pr - prev')} AS mom_revenue_change,
       CAST(rk AS INTEGER) AS category_rank
FROM (
  SELECT *, SUM(pr) OVER (PARTITION BY order_year, order_month, category) AS cat,
         lag(pr) OVER (PARTITION BY product_id, product_name, category
                       ORDER BY order_year ASC NULLS FIRST, order_month ASC NULLS FIRST) AS prev,
         dense_rank() OVER (PARTITION BY order_year, order_month, category ORDER BY pr DESC NULLS LAST) AS rk
  FROM (SELECT order_year, order_month, category, product_id, product_name, ROUND(SUM(rev), 2) AS pr
        FROM silver_orders GROUP BY ALL) g
) x
"""
    out = {
        "daily_sales": w(f"""
SELECT order_date, category, {m('SUM(rev)')} AS total_revenue, COUNT(*) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS units_sold, {r('SUM(rev)', 'COUNT(rev)', 2, 6)} AS avg_order_value,
       {r('COUNT(*) FILTER (WHERE is_returned)', 'COUNT(*)', 4)} AS return_rate
FROM silver_orders GROUP BY order_date, category"""),
        "customer_analytics": w(customers),
        "top_customers": w(f"""
SELECT customer_id, name, segment, customer_lifetime_value, purchase_rank FROM ({customers}) t
WHERE purchase_rank <= 10"""),
        "churn_by_segment": w(f"""
SELECT segment, churn_signal, COUNT(*) AS customers,
       {m('SUM(CAST(customer_lifetime_value AS DECIMAL(18,2)))')} AS lifetime_value
FROM ({customers}) t GROUP BY segment, churn_signal"""),
        "product_monthly_revenue": w(product_months),
        "product_performance": w(f"SELECT * FROM ({product_months}) t WHERE category_rank <= 3"),
        "top_products": w(f"""
SELECT product_id, product_name, category, CAST(tr AS DOUBLE) AS total_revenue, order_count, revenue_rank
FROM (SELECT *, CAST(rank() OVER (ORDER BY tr DESC NULLS LAST) AS INTEGER) AS revenue_rank
      FROM (SELECT product_id, product_name, category, ROUND(SUM(rev), 2) AS tr, COUNT(*) AS order_count
            FROM silver_orders GROUP BY ALL) g) x
WHERE revenue_rank <= 20"""),
        "category_monthly_change": w(f"""
SELECT order_year, order_month, category, CAST(rv AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_revenue,
       {m('rv - prev')} AS change, {r('rv - prev', 'prev', 2, 2, 2, 100)} AS change_pct
FROM (SELECT *, lag(rv) OVER (PARTITION BY category ORDER BY order_year ASC NULLS FIRST,
                              order_month ASC NULLS FIRST) AS prev
      FROM (SELECT order_year, order_month, category, ROUND(SUM(rev), 2) AS rv FROM silver_orders
            WHERE order_year IS NOT NULL GROUP BY ALL) g) x"""),
        "category_margin_monthly": w(f"""
SELECT order_year, order_month, category, {m('SUM(rev)')} AS revenue, {m('SUM(cost)')} AS cost,
       {m('SUM(rev) - SUM(cost)')} AS gross_margin, {r('SUM(rev) - SUM(cost)', 'SUM(rev)', 2, 6, 6, 100)} AS margin_pct
FROM (SELECT *, CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(cost_price AS DECIMAL(12,2)) AS cost FROM silver_orders) s
GROUP BY order_year, order_month, category"""),
        "ship_time_by_month": w(f"""
SELECT order_year, order_month, COUNT(*) AS order_count, COUNT(days_to_ship) AS shipped_rows,
       {r('SUM(days_to_ship)', 'COUNT(days_to_ship)', 1)} AS avg_days_to_ship,
       MAX(days_to_ship) AS max_days_to_ship, COUNT(*) FILTER (WHERE days_to_ship < 0) AS negative_ship_rows
FROM silver_orders GROUP BY order_year, order_month"""),
        "segment_monthly_sales": w(f"""
SELECT order_year, order_month, segment, COUNT(*) AS order_count, COUNT(DISTINCT customer_id) AS customers,
       {m('SUM(rev)')} AS revenue
FROM silver_orders GROUP BY order_year, order_month, segment"""),
        "geo_sales": w(f"""
SELECT country, state, COUNT(*) AS order_count, COUNT(DISTINCT customer_id) AS customers,
       {m('SUM(rev)')} AS revenue, {r('SUM(rev)', 'COUNT(rev)', 2, 6)} AS avg_order_value
FROM silver_orders GROUP BY country, state"""),
        "supplier_performance": w(f"""
SELECT supplier_id, COUNT(DISTINCT product_id) AS products, COUNT(*) AS order_count, {m('SUM(rev)')} AS revenue,
       COUNT(*) FILTER (WHERE is_returned) AS returned_orders,
       {r('COUNT(*) FILTER (WHERE is_returned)', 'COUNT(*)', 4)} AS return_rate
FROM silver_orders GROUP BY supplier_id"""),
        "category_return_rate": w(f"""
SELECT category, COUNT(*) AS order_count, COUNT(*) FILTER (WHERE is_returned) AS returned_orders,
       {r('COUNT(*) FILTER (WHERE is_returned)', 'COUNT(*)', 4)} AS return_rate
FROM silver_orders GROUP BY category"""),
        "weekly_sales": w(f"""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, COUNT(*) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS units_sold, COUNT(DISTINCT customer_id) AS customers,
       {m('SUM(rev)')} AS revenue
FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1"""),
        "daily_active_customers": w("""
SELECT order_date, COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS rows
FROM silver_orders WHERE order_date IS NOT NULL GROUP BY order_date"""),
        "discount_level_sales": w(f"""
SELECT discount_pct, COUNT(*) AS order_count, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       {m('SUM(rev)')} AS revenue, {r('SUM(rev)', 'COUNT(rev)', 2, 6)} AS avg_order_value
FROM silver_orders GROUP BY discount_pct"""),
        "status_mix_by_month": w("""
SELECT order_year, order_month, status, COUNT(*) AS order_count,
       coalesce(status IN ('Shipped', 'Delivered'), false) AS shipped_flag
FROM silver_orders GROUP BY order_year, order_month, status"""),
        "purchase_gaps": w(f"""
SELECT order_id, customer_id, order_date, lag(order_date) OVER w AS prev_order_date,
       CAST(datediff('day', lag(order_date) OVER w, order_date) AS INTEGER) AS days_since_prev
FROM silver_orders WINDOW w AS (PARTITION BY customer_id ORDER BY {gap_order})"""),
    }
    return out


_SQL = _sql()
DAILY_SALES_SQL = _SQL["daily_sales"]
CUSTOMER_ANALYTICS_SQL = _SQL["customer_analytics"]
TOP_CUSTOMERS_SQL = _SQL["top_customers"]
CHURN_BY_SEGMENT_SQL = _SQL["churn_by_segment"]
PRODUCT_MONTHLY_REVENUE_SQL = _SQL["product_monthly_revenue"]
PRODUCT_PERFORMANCE_SQL = _SQL["product_performance"]
TOP_PRODUCTS_SQL = _SQL["top_products"]
CATEGORY_MONTHLY_CHANGE_SQL = _SQL["category_monthly_change"]
CATEGORY_MARGIN_MONTHLY_SQL = _SQL["category_margin_monthly"]
SHIP_TIME_BY_MONTH_SQL = _SQL["ship_time_by_month"]
SEGMENT_MONTHLY_SALES_SQL = _SQL["segment_monthly_sales"]
GEO_SALES_SQL = _SQL["geo_sales"]
SUPPLIER_PERFORMANCE_SQL = _SQL["supplier_performance"]
CATEGORY_RETURN_RATE_SQL = _SQL["category_return_rate"]
WEEKLY_SALES_SQL = _SQL["weekly_sales"]
DAILY_ACTIVE_CUSTOMERS_SQL = _SQL["daily_active_customers"]
DISCOUNT_LEVEL_SALES_SQL = _SQL["discount_level_sales"]
STATUS_MIX_BY_MONTH_SQL = _SQL["status_mix_by_month"]
PURCHASE_GAPS_SQL = _SQL["purchase_gaps"]
CROSS_SELL_SUBCATEGORIES_SQL = with_silver_sql("""
WITH bought AS (SELECT DISTINCT customer_id, subcategory FROM silver_orders WHERE subcategory IS NOT NULL),
buyers AS (SELECT subcategory, COUNT(*) AS customers FROM bought GROUP BY subcategory),
pairs AS (SELECT a.subcategory AS sa, b.subcategory AS sb, COUNT(*) AS both_buy
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.subcategory < b.subcategory GROUP BY 1, 2)
SELECT sa, sb, x.customers, y.customers, both_buy,
       CAST(both_buy * (SELECT COUNT(DISTINCT customer_id) FROM bought) AS DOUBLE) / CAST(x.customers * y.customers AS DOUBLE)
FROM pairs JOIN buyers x ON x.subcategory = sa JOIN buyers y ON y.subcategory = sb""")
