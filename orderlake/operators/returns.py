"""Return analytics: refunds, return lags and returns without an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import strict_date
from orderlake.functions.money import ratio_half_up, round_money, to_cents
from orderlake.operators.enrich import revenue

RETURN_COLUMNS = ["return_id", "order_id", "return_date", "reason_code", "refund_amount", "landed_at"]


def refund_by_reason(returns: DataFrame) -> DataFrame:
    """Return rows, distinct returned orders and refund total per reason code as given."""
    return returns.groupBy("reason_code").agg(
        F.count(F.lit(1)).alias("return_rows"),
        F.countDistinct("order_id").alias("returned_orders"),
        round_money(F.sum(to_cents("refund_amount"))).alias("refund_total"),
    )


def returns_without_order(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Return rows whose order_id is NULL or matches no order id in the feed (any version)."""
    known = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return returns.select(*RETURN_COLUMNS).join(known, "order_id", "left_anti").select(*RETURN_COLUMNS)


def return_lag_by_category(silver: DataFrame, returns: DataFrame) -> DataFrame:
    """Per category: order-return pairs, mean days from order to return and refund total."""
    r = returns.select(
        "order_id", strict_date("return_date").alias("_return_day"), to_cents("refund_amount").alias("_refund")
    )
    pairs = silver.select("order_id", "category", "order_date").join(r, "order_id", "inner")
    lag = F.datediff("_return_day", "order_date")
    g = pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("return_pairs"),
        F.sum(lag).alias("_lag_sum"),
        F.count(lag).alias("_lag_n"),
        F.sum("_refund").alias("_refunds"),
    )
    return g.select(
        "category",
        "return_pairs",
        ratio_half_up(F.col("_lag_sum"), F.col("_lag_n"), 1).alias("avg_return_days"),
        round_money("_refunds").alias("refund_total"),
    )


def net_revenue_after_refunds(silver: DataFrame, returns: DataFrame) -> DataFrame:
    """Monthly gross revenue, refunds of that month's orders and net revenue."""
    dated = silver.where(F.col("order_year").isNotNull())
    gross = dated.groupBy("order_year", "order_month").agg(F.sum(revenue()).alias("_gross"))
    month_orders = dated.select("order_id", "order_year", "order_month").distinct()
    refunds = (
        returns.select("order_id", to_cents("refund_amount").alias("_refund"))
        .join(month_orders, "order_id", "inner")
        .groupBy("order_year", "order_month")
        .agg(F.sum("_refund").alias("_refunds"))
    )
    out = gross.join(refunds, ["order_year", "order_month"], "left").withColumn(
        "_refunds", F.coalesce(F.col("_refunds"), F.lit(0).cast("decimal(38,2)"))
    )
    return out.select(
        "order_year",
        "order_month",
        round_money("_gross").alias("gross_revenue"),
        round_money("_refunds").alias("refunds"),
        round_money(F.col("_gross") - F.col("_refunds")).alias("net_revenue"),
    )


def _sql():
    from orderlake.functions.dates import sql_strict_date
    from orderlake.functions.money import sql_money as m
    from orderlake.functions.money import sql_ratio_half_up as r
    from orderlake.operators.enrich import with_silver_sql as w

    lag = "datediff('day', s.order_date, rt.rd)"
    return {
        "refund_by_reason": f"""
SELECT reason_code, COUNT(*) AS return_rows, COUNT(DISTINCT order_id) AS returned_orders,
       {m('SUM(TRY_CAST(refund_amount AS DECIMAL(12,2)))')} AS refund_total
FROM shop_returns GROUP BY reason_code""",
        "returns_without_order": """
SELECT return_id, order_id, return_date, reason_code, refund_amount, landed_at FROM shop_returns
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)""",
        "return_lag_by_category": w(f"""
SELECT s.category, COUNT(*) AS return_pairs, {r(f'SUM({lag})', f'COUNT({lag})', 1)} AS avg_return_days,
       {m('SUM(rt.refund)')} AS refund_total
FROM silver_orders s JOIN (SELECT order_id, {sql_strict_date('return_date')} AS rd,
                                  TRY_CAST(refund_amount AS DECIMAL(12,2)) AS refund FROM shop_returns) rt
  ON rt.order_id = s.order_id
GROUP BY s.category"""),
        "net_revenue_after_refunds": w(f"""
, d AS (SELECT * FROM silver_orders WHERE order_year IS NOT NULL),
g AS (SELECT order_year, order_month, SUM(rev) AS gross FROM d GROUP BY ALL),
mo AS (SELECT DISTINCT order_id, order_year, order_month FROM d),
rf AS (SELECT mo.order_year, mo.order_month, SUM(TRY_CAST(x.refund_amount AS DECIMAL(12,2))) AS refunds
       FROM shop_returns x JOIN mo ON x.order_id = mo.order_id GROUP BY ALL)
SELECT g.order_year, g.order_month, {m('gross')} AS gross_revenue, {m('coalesce(refunds, 0)')} AS refunds,
       {m('gross - coalesce(refunds, 0)')} AS net_revenue
FROM g LEFT JOIN rf USING (order_year, order_month)"""),
    }


_SQL = _sql()
REFUND_BY_REASON_SQL = _SQL["refund_by_reason"]
RETURNS_WITHOUT_ORDER_SQL = _SQL["returns_without_order"]
RETURN_LAG_BY_CATEGORY_SQL = _SQL["return_lag_by_category"]
NET_REVENUE_AFTER_REFUNDS_SQL = _SQL["net_revenue_after_refunds"]
