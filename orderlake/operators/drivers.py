"""How strongly order attributes relate to shipping and returns: chi-squared tests of independence."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orderlake.operators.enrich import CustomerOrders, per_customer, with_silver_sql
from orderlake.operators.marts import is_shipped

ATTRIBUTES = ["payment_method", "category", "segment", "country"]
OUTCOMES = ["shipped", "returned"]


def chi_squared_tail(statistic: float, freedom: int) -> float:
    """Probability that a chi-squared variable with ``freedom`` degrees of freedom is at least ``statistic``."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    odd = freedom % 2
    terms = (odd / 2 + i for i in range(freedom // 2))
    tail = math.fsum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in terms)
    return min(1.0, tail + (math.erfc(math.sqrt(half)) if odd else 0.0))


@F.pandas_udf(DoubleType())
def _tail(statistic: pd.Series, freedom: pd.Series) -> pd.Series:
    known = statistic.notna()
    return pd.Series([chi_squared_tail(s, int(f)) if k else None for s, f, k in zip(statistic, freedom, known)], dtype="float64")


def conversion_drivers(silver: DataFrame | CustomerOrders) -> DataFrame:
    """One row per attribute and outcome with the chi-squared statistic, its p-value and Cramer's V.

    Rows without the attribute are left out of its tests.  The three figures
    are NULL if the attribute has one value only or all orders share the
    outcome.  Orders are counted per combination of values in one pass, before
    the customer join; the tests see those counts only.
    """
    counts = {
        "n": F.count(F.lit(1)),
        "shipped": F.count_if(is_shipped("status")),
        "returned": F.count_if(F.col("is_returned")),
    }
    grouped = per_customer(silver, counts, attributes=["segment", "country"], keys={"payment_method": F.col("payment_method"), "category": F.col("category")})
    cells = grouped.groupBy(*ATTRIBUTES).agg(*(F.sum(c).alias(c) for c in counts))
    each_value = F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES))
    each_outcome = F.array(*(F.struct(F.lit(o).alias("outcome"), F.col(o).alias("hits")) for o in OUTCOMES))
    by_value = (
        cells.select("n", "shipped", "returned", F.inline(each_value))
        .where(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(*(F.sum(c).alias(c) for c in counts))
        .select("attribute", "n", F.inline(each_outcome))
    )
    totals = by_value.groupBy("attribute", "outcome").agg(
        F.sum("n").alias("order_count"), F.count(F.lit(1)).alias("levels"), F.sum("hits").alias("all_hits")
    )
    # With two states, both deviations of a value are equal: the exact whole number below over order_count.
    whole = "decimal(19,0)"
    deviation = F.col("order_count").cast(whole) * F.col("hits").cast(whole) - F.col("n").cast(whole) * F.col("all_hits").cast(whole)
    spread = F.col("n").cast("double") * F.col("all_hits") * (F.col("order_count") - F.col("all_hits"))
    tested = (
        by_value.join(totals.where("levels > 1 AND all_hits BETWEEN 1 AND order_count - 1"), ["attribute", "outcome"])
        .groupBy("attribute", "outcome")
        .agg(F.sum(F.pow(deviation.cast("double"), F.lit(2)) / spread).alias("chi_square"))
    )
    names = F.array(*(F.struct(F.lit(a).alias("attribute"), F.lit(o).alias("outcome")) for a in ATTRIBUTES for o in OUTCOMES))
    tests = cells.sparkSession.range(1).select(F.inline(names))
    return (
        tests.join(totals, ["attribute", "outcome"], "left")
        .join(tested, ["attribute", "outcome"], "left")
        .select(
            "attribute",
            "outcome",
            F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
            F.coalesce("levels", F.lit(0)).cast("long").alias("levels"),
            "chi_square",
            _tail("chi_square", F.coalesce(F.col("levels") - 1, F.lit(0))).alias("p_value"),
            F.sqrt(F.col("chi_square") / F.col("order_count")).alias("cramers_v"),
        )
    )


# Check SQL (DuckDB) of the statistics from the textbook sum; it has no chi-squared distribution, so p_value is left out.
CONVERSION_DRIVERS_SQL = with_silver_sql("""
WITH named AS (
  SELECT a.attribute, o.outcome,
         CASE a.attribute WHEN 'payment_method' THEN payment_method WHEN 'category' THEN category
                          WHEN 'segment' THEN segment ELSE country END AS value,
         CASE o.outcome WHEN 'shipped' THEN coalesce(status IN ('Shipped', 'Delivered'), false) ELSE is_returned END AS state
  FROM silver_orders,
       (VALUES ('payment_method'), ('category'), ('segment'), ('country')) a(attribute),
       (VALUES ('shipped'), ('returned')) o(outcome)),
known AS (SELECT * FROM named WHERE value IS NOT NULL),
total AS (SELECT attribute, outcome, COUNT(*) AS n, COUNT(DISTINCT value) AS levels FROM known GROUP BY ALL),
states AS (SELECT attribute, outcome, state, COUNT(*) AS n FROM known GROUP BY ALL),
levels AS (SELECT attribute, outcome, value, COUNT(*) AS n FROM known GROUP BY ALL),
cells AS (SELECT attribute, outcome, value, state, COUNT(*) AS n FROM known GROUP BY ALL),
chi AS (
  SELECT l.attribute, l.outcome, COUNT(DISTINCT s.state) AS states,
         SUM(power(coalesce(c.n, 0) - l.n * s.n / t.n, 2) / (l.n * s.n / t.n)) AS chi_square
  FROM levels l JOIN states s USING (attribute, outcome) JOIN total t USING (attribute, outcome)
  LEFT JOIN cells c ON c.attribute = l.attribute AND c.outcome = l.outcome AND c.value = l.value AND c.state = s.state
  GROUP BY ALL)
SELECT attribute, outcome, n AS order_count, levels,
       CASE WHEN levels > 1 AND states = 2 THEN chi_square END AS chi_square,
       CASE WHEN levels > 1 AND states = 2 THEN sqrt(chi_square / n) END AS cramers_v
FROM total JOIN chi USING (attribute, outcome)""")
