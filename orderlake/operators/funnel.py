"""Order funnel and payment mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import ratio, ratio_half_up
from orderlake.operators.marts import is_shipped

FUNNEL_COLUMNS = [
    "total_orders",
    "shipped_orders",
    "returned_orders",
    "shipped_returned_orders",
    "order_to_ship_pcent",
    "order_to_return_pcent",
    "shipped_return_pcent",
]


def _funnel(df: DataFrame, keys: list[str]) -> DataFrame:
    shipped = is_shipped("status")
    returned = F.coalesce(F.col("is_returned"), F.lit(False))
    aggs = [
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(shipped).alias("shipped_orders"),
        F.count_if(returned).alias("returned_orders"),
        F.count_if(shipped & returned).alias("shipped_returned_orders"),
    ]
    g = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return g.select(
        *keys,
        "total_orders",
        "shipped_orders",
        "returned_orders",
        "shipped_returned_orders",
        ratio(F.col("shipped_orders"), F.col("total_orders"), 100).alias("order_to_ship_pcent"),
        ratio(F.col("returned_orders"), F.col("total_orders"), 100).alias("order_to_return_pcent"),
        ratio(F.col("shipped_returned_orders"), F.col("shipped_orders"), 100).alias("shipped_return_pcent"),
    )


def order_funnel(silver: DataFrame) -> DataFrame:
    """One row: total, shipped and returned orders with conversion percentages.

    One aggregate pass computes all counts; shipped means status exactly
    'Shipped' or 'Delivered'; returns count whatever the status.
    """
    return _funnel(silver, [])


def funnel_by_payment(silver: DataFrame) -> DataFrame:
    """The order funnel per payment method."""
    return _funnel(silver, ["payment_method"])


def payment_mix(silver: DataFrame) -> DataFrame:
    """Order count and percentage share per payment method, largest first."""
    total = silver.agg(F.count(F.lit(1)).alias("_total"))
    g = silver.groupBy("payment_method").agg(F.count("order_id").alias("count"))
    out = g.crossJoin(F.broadcast(total)).select(
        "payment_method",
        "count",
        ratio_half_up(F.col("count"), F.col("_total"), 2, multiplier=100).alias("pcent_of_total"),
    )
    return out.orderBy(F.col("count").desc(), F.col("payment_method").asc_nulls_last())


def _sql():
    from orderlake.functions.money import sql_ratio_half_up as r
    from orderlake.operators.enrich import with_silver_sql as w

    def pct(a: str, b: str) -> str:
        return f"CASE WHEN {b} <> 0 THEN CAST(100 * {a} AS DOUBLE) / CAST({b} AS DOUBLE) END"

    def funnel(keys: str) -> str:
        sel = f"{keys}, " if keys else ""
        grp = f" GROUP BY {keys}" if keys else ""
        return f"""
SELECT {sel}total_orders, shipped_orders, returned_orders, shipped_returned_orders,
       {pct('shipped_orders', 'total_orders')} AS order_to_ship_pcent,
       {pct('returned_orders', 'total_orders')} AS order_to_return_pcent,
       {pct('shipped_returned_orders', 'shipped_orders')} AS shipped_return_pcent
FROM (SELECT {sel}COUNT(*) AS total_orders,
             COUNT(*) FILTER (WHERE status IN ('Shipped', 'Delivered')) AS shipped_orders,
             COUNT(*) FILTER (WHERE is_returned) AS returned_orders,
             COUNT(*) FILTER (WHERE status IN ('Shipped', 'Delivered') AND is_returned) AS shipped_returned_orders
      FROM silver_orders{grp}) c"""

    return {
        "order_funnel": w(funnel("")),
        "funnel_by_payment": w(funnel("payment_method")),
        "payment_mix": w(f"""
SELECT payment_method, COUNT(order_id) AS count,
       {r('COUNT(order_id)', 'MAX(t.total)', 2, multiplier=100)} AS pcent_of_total
FROM silver_orders CROSS JOIN (SELECT COUNT(*) AS total FROM silver_orders) t GROUP BY payment_method"""),
    }


_SQL = _sql()
ORDER_FUNNEL_SQL = _SQL["order_funnel"]
FUNNEL_BY_PAYMENT_SQL = _SQL["funnel_by_payment"]
PAYMENT_MIX_SQL = _SQL["payment_mix"]
