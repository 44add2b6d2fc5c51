"""Pareto (ABC) classes, revenue concentration and equal-count tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.enrich import CustomerOrders, per_customer, revenue
from orderlake.operators.ordering import cumulative_share, materialize, ntile_by, running_totals

ABC_CUTS = (0.80, 0.95)
LOYALTY_LABELS = ("Platinum", "Gold", "Silver", "Bronze")


def _at_most(running: Column, total: Column, cut: float) -> Column:
    """Exact ``running / total <= cut`` for decimals, without dividing."""
    scaled_cut = F.lit(round(cut * 10000)).cast("decimal(10,0)")
    left = running * F.lit(10000)
    right = total * scaled_cut
    return F.when(total > 0, left <= right).when(total < 0, left >= right)


def abc_table(df: DataFrame, value: str, groups: list[str] | None = None, cuts=ABC_CUTS) -> DataFrame:
    """Add ``cum_pct`` and ``abc_class`` by cumulative share of ``value``, ties included.

    The row that crosses a cut takes the lower class, so class A can be empty.
    """
    shared = cumulative_share(df, value, groups)
    running, total = F.col("_running"), F.col("_total")
    a_cut, b_cut = cuts
    cls = (
        F.when(_at_most(running, total, a_cut), F.lit("A"))
        .when(_at_most(running, total, b_cut), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    cum = F.when(total != 0, running.cast("double") / total.cast("double"))
    return shared.withColumns({"cum_pct": cum, "abc_class": cls}).drop("_running", "_total")


def abc_classes(silver: DataFrame) -> DataFrame:
    """ABC classes of products by cumulative share of total revenue."""
    g = silver.groupBy("product_id", "product_name").agg(F.round(F.sum(revenue()), 2).alias("_tr"))
    out = abc_table(g, "_tr")
    return out.select(
        "product_id", "product_name", F.col("_tr").cast("double").alias("total_revenue"), "cum_pct", "abc_class"
    )


def customer_abc(silver: DataFrame | CustomerOrders) -> DataFrame:
    """ABC classes of customers by cumulative share of total revenue."""
    g = per_customer(silver, {"_tr": F.sum(revenue())}).withColumn("_tr", F.round("_tr", 2))
    out = abc_table(g, "_tr")
    return out.select("customer_id", F.col("_tr").cast("double").alias("total_revenue"), "cum_pct", "abc_class")


def abc_by_category(silver: DataFrame) -> DataFrame:
    """ABC classes of products within each category."""
    g = silver.groupBy("category", "product_id", "product_name").agg(F.round(F.sum(revenue()), 2).alias("_tr"))
    out = abc_table(g, "_tr", ["category"])
    return out.select(
        "category",
        "product_id",
        "product_name",
        F.col("_tr").cast("double").alias("total_revenue"),
        "cum_pct",
        "abc_class",
    )


def revenue_concentration(silver: DataFrame, top: float = 0.2) -> DataFrame:
    """Share of total revenue earned by the top ``top`` fraction of products (one row)."""
    per_product = (
        silver.groupBy("product_id").agg(F.sum(revenue()).alias("_r")).where(F.col("_r").isNotNull())
    )
    positioned = running_totals(
        per_product,
        [F.col("_r").desc(), F.col("product_id").asc()],
        {"_pos": F.lit(1).cast("long")},
        inclusive=False,
    )
    tenths = round(top * 1000)
    counts = per_product.agg(F.count(F.lit(1)).alias("product_count"), F.sum("_r").alias("_total"))
    # ceiling(top * n) with exact integer arithmetic
    top_count = F.call_function("div", F.col("product_count") * tenths + 999, F.lit(1000).cast("long"))
    counts = counts.withColumn("top_count", top_count.cast("long"))
    top_sum = (
        positioned.crossJoin(F.broadcast(counts.select("top_count")))
        .where(F.col("_pos") < F.col("top_count"))
        .agg(F.sum("_r").alias("_top"))
    )
    out = counts.crossJoin(top_sum)
    return out.select(
        "product_count",
        "top_count",
        F.col("_top").cast("double").alias("top_revenue"),
        F.col("_total").cast("double").alias("total_revenue"),
        F.when(F.col("_total") != 0, F.col("_top").cast("double") / F.col("_total").cast("double")).alias(
            "top_share"
        ),
    )


def loyalty_tiers(silver: DataFrame | CustomerOrders, labels: tuple[str, ...] = LOYALTY_LABELS) -> DataFrame:
    """Equal-count spend tiers by unrounded lifetime value, highest first; ties broken by id."""
    g = per_customer(silver, {"_clv": F.sum(revenue())}, attributes=["name"])
    tiled = ntile_by(
        g,
        [F.col("_clv").desc_nulls_last(), F.col("customer_id").asc_nulls_last(), F.col("name").asc_nulls_last()],
        len(labels),
        "_tile",
    )
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("_tile"))
    return tiled.select("customer_id", "name", F.col("_clv").cast("double").alias("clv"), label.alias("loyalty_tier"))


def customer_rfm(silver: DataFrame | CustomerOrders, tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    customers = materialize(
        per_customer(
            silver,
            {"_m": F.sum(revenue())},
            {"_last": F.max("order_date"), "frequency": F.countDistinct("order_id")},
        ),
        "rfm-input",
    )
    # The latest order date overall is the latest of the customers' last dates.
    as_of = customers.agg(F.max("_last").alias("_as_of"))
    g = customers.crossJoin(F.broadcast(as_of)).select(
        "customer_id",
        F.datediff("_as_of", "_last").alias("recency_days"),
        "frequency",
        "_m",
    )
    tie = F.col("customer_id").asc_nulls_last()
    scored = ntile_by(g, [F.col("recency_days").desc_nulls_first(), tie], tiles, "r_score")
    scored = ntile_by(scored, [F.col("frequency").asc_nulls_first(), tie], tiles, "f_score")
    scored = ntile_by(scored, [F.col("_m").asc_nulls_first(), tie], tiles, "m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        F.col("_m").cast("double").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
        .alias("rfm"),
    )


def _sql():
    from orderlake.operators.enrich import with_silver_sql as w

    def abc(keys: str, part: str = "") -> str:
        p = f"PARTITION BY {part} " if part else ""
        tot_join = (
            f"JOIN (SELECT {part} AS grp, coalesce(SUM(tr), 0) AS total FROM g GROUP BY {part}) t"
            f" ON t.grp IS NOT DISTINCT FROM rr.{part}"
            if part
            else "CROSS JOIN (SELECT coalesce(SUM(tr), 0) AS total FROM g) t"
        )
        def cut(c: int) -> str:
            return f"((total > 0 AND run * 10000 <= total * {c}) OR (total < 0 AND run * 10000 >= total * {c}))"
        return f"""
WITH g AS (SELECT {keys}, ROUND(SUM(rev), 2) AS tr FROM silver_orders GROUP BY ALL),
rr AS (SELECT g.*, coalesce(SUM(tr) OVER ({p}ORDER BY tr DESC NULLS LAST
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run FROM g)
SELECT {keys}, CAST(tr AS DOUBLE) AS total_revenue,
       CASE WHEN total <> 0 THEN CAST(run AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_pct,
       CASE WHEN {cut(8000)} THEN 'A' WHEN {cut(9500)} THEN 'B' ELSE 'C' END AS abc_class
FROM rr {tot_join}"""

    tie = "customer_id ASC NULLS LAST"
    return {
        "abc_classes": w(abc("product_id, product_name")),
        "customer_abc": w(abc("customer_id")),
        "abc_by_category": w(abc("category, product_id, product_name", "category")),
        "revenue_concentration": w("""
, p AS (SELECT product_id, SUM(rev) AS r FROM silver_orders GROUP BY product_id HAVING SUM(rev) IS NOT NULL),
c AS (SELECT COUNT(*) AS product_count, CAST((COUNT(*) * 200 + 999) // 1000 AS BIGINT) AS top_count,
             SUM(r) AS total FROM p),
tp AS (SELECT SUM(r) AS top FROM (SELECT r, row_number() OVER (ORDER BY r DESC, product_id) AS pos FROM p) x, c
       WHERE pos <= c.top_count)
SELECT product_count, top_count, CAST(tp.top AS DOUBLE) AS top_revenue, CAST(total AS DOUBLE) AS total_revenue,
       CASE WHEN total <> 0 THEN CAST(tp.top AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share
FROM c, tp""").replace("\n\n, p AS", ", p AS"),
        "loyalty_tiers": w(f"""
SELECT customer_id, name, CAST(clv AS DOUBLE) AS clv,
       CASE ntile(4) OVER (ORDER BY clv DESC NULLS LAST, {tie}, name ASC NULLS LAST)
            WHEN 1 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 3 THEN 'Silver' ELSE 'Bronze' END AS loyalty_tier
FROM (SELECT customer_id, name, SUM(rev) AS clv FROM silver_orders GROUP BY ALL) g"""),
        "customer_rfm": w(f"""
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       concat(r_score, f_score, m_score) AS rfm
FROM (
  SELECT customer_id, recency_days, frequency, CAST(m AS DOUBLE) AS monetary,
         CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, {tie}) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, {tie}) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY m ASC NULLS FIRST, {tie}) AS INTEGER) AS m_score
  FROM (SELECT customer_id, CAST(datediff('day', max(order_date), (SELECT max(order_date) FROM silver_orders))
                                 AS INTEGER) AS recency_days,
               COUNT(DISTINCT order_id) AS frequency, SUM(rev) AS m
        FROM silver_orders GROUP BY customer_id) g
) x"""),
    }


_SQL = _sql()
ABC_CLASSES_SQL = _SQL["abc_classes"]
CUSTOMER_ABC_SQL = _SQL["customer_abc"]
ABC_BY_CATEGORY_SQL = _SQL["abc_by_category"]
REVENUE_CONCENTRATION_SQL = _SQL["revenue_concentration"]
LOYALTY_TIERS_SQL = _SQL["loyalty_tiers"]
CUSTOMER_RFM_SQL = _SQL["customer_rfm"]
