"""Trailing revenue over calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import day_number
from orderlake.functions.money import round_money
from orderlake.operators.enrich import revenue


def _trailing(daily: DataFrame, partition: list[str], windows: tuple[int, ...]) -> DataFrame:
    """Add trailing sums of ``_daily`` over ``[d - (days-1), d]`` calendar days.

    The frame is a RANGE over the day number, so days without orders add
    nothing and are not counted as rows.
    """
    day = day_number(F.col("order_date"))
    ordered = Window.partitionBy(*partition).orderBy(day) if partition else Window.orderBy(day)
    out = daily
    for days in windows:
        out = out.withColumn(f"_roll{days}", F.sum("_daily").over(ordered.rangeBetween(1 - days, 0)))
    return out


def rolling_revenue(silver: DataFrame, windows: tuple[int, int] = (7, 30)) -> DataFrame:
    """Daily revenue with trailing 7- and 30-day totals.

    The window runs over one row per calendar day, a size bounded by the
    calendar rather than by the data.  The NULL date forms its own row whose
    trailing totals are its own revenue.
    """
    daily = silver.groupBy("order_date").agg(F.sum(revenue()).alias("_daily"))
    dated = _trailing(daily.where(F.col("order_date").isNotNull()), [], windows)
    undated = daily.where(F.col("order_date").isNull())
    for days in windows:
        undated = undated.withColumn(f"_roll{days}", F.col("_daily"))
    both = dated.unionByName(undated)
    short, long = windows
    return both.select(
        "order_date",
        F.col("_daily").cast("double").alias("daily_revenue"),
        round_money(f"_roll{short}").alias(f"rolling_{short}d_rev"),
        round_money(f"_roll{long}").alias(f"rolling_{long}d_rev"),
    )


def rolling_revenue_by_category(silver: DataFrame, windows: tuple[int, int] = (7, 30)) -> DataFrame:
    """Trailing 7- and 30-day revenue per category on each date the category has orders."""
    daily = (
        silver.where(F.col("order_date").isNotNull())
        .groupBy("category", "order_date")
        .agg(F.sum(revenue()).alias("_daily"))
    )
    rolled = _trailing(daily, ["category"], windows)
    short, long = windows
    return rolled.select(
        "category",
        "order_date",
        F.col("_daily").cast("double").alias("daily_revenue"),
        round_money(f"_roll{short}").alias(f"rolling_{short}d_rev"),
        round_money(f"_roll{long}").alias(f"rolling_{long}d_rev"),
    )


def _sql():
    from orderlake.functions.money import sql_money as m
    from orderlake.operators.enrich import with_silver_sql as w

    def frame(days: int, part: str = "") -> str:
        p = f"PARTITION BY {part} " if part else ""
        return (f"SUM(daily) OVER ({p}ORDER BY order_date RANGE BETWEEN INTERVAL {days - 1} DAYS PRECEDING"
                " AND CURRENT ROW)")

    return {
        "rolling_revenue": w(f"""
SELECT order_date, CAST(daily AS DOUBLE) AS daily_revenue, {m(frame(7))} AS rolling_7d_rev,
       {m(frame(30))} AS rolling_30d_rev
FROM (SELECT order_date, SUM(rev) AS daily FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1) d
UNION ALL
SELECT order_date, CAST(daily AS DOUBLE), {m('daily')}, {m('daily')}
FROM (SELECT order_date, SUM(rev) AS daily FROM silver_orders WHERE order_date IS NULL GROUP BY 1) n"""),
        "rolling_revenue_by_category": w(f"""
SELECT category, order_date, CAST(daily AS DOUBLE) AS daily_revenue, {m(frame(7, 'category'))} AS rolling_7d_rev,
       {m(frame(30, 'category'))} AS rolling_30d_rev
FROM (SELECT category, order_date, SUM(rev) AS daily FROM silver_orders WHERE order_date IS NOT NULL
      GROUP BY 1, 2) d"""),
    }


_SQL = _sql()
ROLLING_REVENUE_SQL = _SQL["rolling_revenue"]
ROLLING_REVENUE_BY_CATEGORY_SQL = _SQL["rolling_revenue_by_category"]
