"""Next month's revenue per product category, with the forecasts the same method gives for past months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import REVENUE_TYPE, round_money
from orderlake.operators.enrich import CustomerOrders, per_customer, revenue

YEAR = 12


def revenue_forecast(silver: DataFrame | CustomerOrders) -> DataFrame:
    """Per category and month from the 13th on: revenue, and the forecast made from earlier months alone.

    The forecast is the revenue of all categories in the same month a year
    earlier, times the yearly growth seen so far, times the category's share of
    the last twelve months.  Season and growth come from all categories
    together, since one category's months vary too much by chance.

    The last month is the first incomplete one and has no revenue yet.  A month
    without orders counts as zero, and so does the forecast of a category
    without earlier orders.  Orders without a date are left out.
    """
    month = F.trunc("order_date", "month")
    parts = per_customer(silver, {"rev": F.sum(revenue())}, {"last": F.max("order_date")}, keys={"category": F.col("category"), "month_start": month}, dated_only=True)
    monthly = parts.groupBy("category", "month_start").agg(F.sum("rev").cast(REVENUE_TYPE).alias("rev"), F.max("last").alias("last"))
    span = monthly.agg(F.min("month_start").alias("first"), F.trunc(F.date_add(F.max("last"), 1), "month").alias("next"))
    calendar = F.explode(F.sequence("first", "next", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    empty = monthly.select("category").distinct().crossJoin(F.broadcast(span)).select("category", calendar, F.lit(0).cast(REVENUE_TYPE).alias("rev"))
    grid = monthly.select("category", "month_start", "rev").unionByName(empty).groupBy("category", "month_start").agg(F.sum("rev").alias("rev"))

    # One row per calendar month.
    by_month = Window.orderBy("month_start")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    year = by_month.rowsBetween(-YEAR, -1)
    totals = (
        grid.groupBy("month_start")
        .agg(F.sum("rev").cast("double").alias("total"))
        .withColumn("year_ago", F.lag("total", YEAR).over(by_month))
        .withColumn("year_total", F.sum("total").over(year))
        # Months with a counterpart a year earlier, at most twelve of them.
        .withColumn("compared", F.sum(F.when(F.col("year_ago").isNotNull(), F.col("total"))).over(year))
        .withColumn("compared_ago", F.sum("year_ago").over(year))
        .withColumn("month_no", F.row_number().over(by_month))
        .withColumn("typical", F.avg("total").over(before))
    )
    # Two typical months on both sides keep growth near one while few months can be compared.
    steady = 2 * F.col("typical")
    growth = F.try_divide(F.coalesce("compared", F.lit(0.0)) + steady, F.coalesce("compared_ago", F.lit(0.0)) + steady)
    expected = totals.where(F.col("month_no") > YEAR).select(
        "month_start", "year_total", (F.col("year_ago") * F.coalesce(growth, F.lit(1.0))).alias("expected")
    )
    past = Window.partitionBy("category").orderBy("month_start").rowsBetween(-YEAR, -1)
    shares = grid.withColumn("category_year", F.sum("rev").over(past).cast("double"))
    return (
        shares.join(expected, "month_start")
        .crossJoin(F.broadcast(span))
        .select(
            "category",
            "month_start",
            F.when(F.col("month_start") < F.col("next"), round_money("rev")).alias("revenue"),
            F.coalesce(F.try_divide(F.col("category_year"), F.col("year_total")) * F.col("expected"), F.lit(0.0)).alias("forecast"),
        )
    )
