"""Data-quality views of the raw feed: profiles, orphans, re-sent versions, late rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import strict_date
from orderlake.operators.cleaning import ORDER_COLUMNS, approx_median, DEFAULT_REL_ERROR
from orderlake.operators.enrich import CUSTOMER_COLUMNS, SILVER_COLUMNS, CustomerOrders, flag_exists

#: Up to so many entries of a customer, sampled orders are drawn before customers are joined.
FEW_ENTRIES = 4


def median_discount(orders: DataFrame, rel_error: float = DEFAULT_REL_ERROR) -> DataFrame:
    """The approximate median discount that fills missing discounts, and how many values it saw.

    Taken over rows with both keys, re-sent copies included, NULL and NaN ignored.
    """
    keyed = orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    m = approx_median(keyed, "discount_pct", rel_error)
    return m.select(F.col("median_value").alias("median_discount"), "value_count")


def _bad_value_rule(name: str):
    c = F.col(name)
    if name in ("order_date", "shipped_date"):
        return c.isNotNull() & strict_date(c).isNull()
    if name == "quantity":
        return c <= 0
    if name == "discount_pct":
        return F.isnan(c) | (c < 0) | (c > 1)
    return None


def orders_quality_profile(orders: DataFrame) -> DataFrame:
    """One row per column of the feed: rows, NULLs, distinct values and values that break its meaning.

    NULLs and bad values are counted in one pass.  For the distinct values each
    column's value is a row of its own, which holds nothing of the other columns.
    """
    cols = list(orders.columns)
    counts = [F.count(F.lit(1)).alias("total_rows")]
    for i, c in enumerate(cols):
        rule = _bad_value_rule(c)
        counts += [
            F.count_if(F.col(c).isNull()).alias(f"nulls_{i}"),
            (F.count_if(rule) if rule is not None else F.lit(0).cast("long")).alias(f"bad_{i}"),
        ]
    per_column = [
        F.struct(F.lit(i).alias("_no"), F.lit(c).alias("column_name"), F.col(f"nulls_{i}").alias("null_count"), F.col(f"bad_{i}").alias("bad_values"))
        for i, c in enumerate(cols)
    ]
    counted = orders.agg(*counts).select("total_rows", F.inline(F.array(*per_column)))
    values = [F.struct(F.lit(i).alias("_no"), _as_text(orders, c).alias("_value")) for i, c in enumerate(cols)]
    found = orders.select(F.inline(F.array(*values))).where("_value IS NOT NULL").distinct()
    distinct = found.groupBy("_no").agg(F.count(F.lit(1)).alias("_distinct"))
    return counted.join(F.broadcast(distinct), "_no", "left").select(
        "column_name", "total_rows", "null_count", F.coalesce("_distinct", F.lit(0)).alias("distinct_values"), "bad_values"
    )


def _as_text(df: DataFrame, name: str) -> Column:
    """The value as text that is equal for equal values only."""
    kind = df.schema[name].dataType.typeName()
    if kind in ("double", "float"):
        return (F.col(name) + F.lit(0.0).cast(kind)).cast("string")  # -0.0 equals 0.0
    return (F.unix_micros(name) if kind == "timestamp" else F.col(name)).cast("string")


def orphan_orders(clean: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned orders that the enrichment joins drop: unknown or missing product, unknown customer."""
    flagged = flag_exists(clean.select("order_id", "customer_id", "product_id"), products, "product_id", "_has_p")
    flagged = flag_exists(flagged, customers, "customer_id", "_has_c")
    out = flagged.select(
        "order_id",
        "customer_id",
        "product_id",
        (~F.col("_has_p")).alias("missing_product"),
        (~F.col("_has_c")).alias("missing_customer"),
    )
    return out.where(F.col("missing_product") | F.col("missing_customer"))


def duplicate_order_versions(orders: DataFrame) -> DataFrame:
    """Order ids delivered more than once, with row count, distinct versions and landing span.

    Versions compare every column, NULL equal to NULL and NaN to NaN.  Equal
    rows are counted first, so each column is shuffled once and an order needs
    only its counts and landing times after that.
    """
    versions = orders.where(F.col("order_id").isNotNull()).groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    g = versions.groupBy("order_id").agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return g.where(F.col("row_count") >= 2)


def late_arriving_orders(orders: DataFrame, late_days: int = 7) -> DataFrame:
    """Order rows that landed more than ``late_days`` calendar days after their order date."""
    day = strict_date("order_date")
    out = orders.select(
        "order_id",
        "source_file",
        day.alias("order_date"),
        "landed_at",
        F.datediff(F.to_date("landed_at"), day).alias("lateness_days"),
    )
    return out.where(F.col("lateness_days") > late_days)


def customer_dimension_unique(customers: DataFrame) -> DataFrame:
    """One row per customer_id, all columns taken together from one of its rows.

    The smallest row wins, so ids whose rows are all equal give that row;
    the partial group limit keeps a heavily repeated id off a single task.
    """
    others = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    w = Window.partitionBy("customer_id").orderBy(*[F.col(c).asc_nulls_last() for c in others])
    return (
        customers.select(*CUSTOMER_COLUMNS)
        .withColumn("_n", F.row_number().over(w))
        .where("_n = 1")
        .drop("_n")
    )


def order_sample(silver: CustomerOrders, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of silver rows, without replacement.

    Whether a row is taken depends on the seed, its order and which of the
    customer's entries it was joined to, and not on partitions or row order, so
    the same data always give the same sample.

    Orders are drawn before the customer join, for the first few entries that
    their customer may have.  Customers with more entries are rare; only for
    those all orders are joined first.
    """
    others = [F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS if c != "customer_id"]
    entry = F.row_number().over(Window.partitionBy("customer_id").orderBy(*others))
    customers = silver.customers.select(*CUSTOMER_COLUMNS).withColumn("_entry", entry)

    def drawn(entry: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "order_id", "product_id", entry), F.lit(1 << 32)) / float(1 << 32) < fraction

    entries = F.array(*[F.when(drawn(F.lit(i)), i) for i in range(1, FEW_ENTRIES + 1)])
    orders = silver.orders.withColumn("_entry", F.explode(F.array_compact(entries)))
    sample = orders.join(customers, ["customer_id", "_entry"]).select(*SILVER_COLUMNS)
    often = silver.customers.groupBy("customer_id").count().where(F.col("count") > FEW_ENTRIES).select("customer_id")
    if often.isEmpty():
        return sample
    further = customers.where(F.col("_entry") > FEW_ENTRIES)
    return sample.union(silver.orders.join(further, "customer_id").where(drawn(F.col("_entry"))).select(*SILVER_COLUMNS))


def _sql():
    from orderlake.functions.dates import sql_strict_date

    bad = {
        "order_date": f"COUNT(*) FILTER (WHERE order_date IS NOT NULL AND {sql_strict_date('order_date')} IS NULL)",
        "shipped_date": f"COUNT(*) FILTER (WHERE shipped_date IS NOT NULL AND {sql_strict_date('shipped_date')} IS NULL)",
        "quantity": "COUNT(*) FILTER (WHERE quantity <= 0)",
        "discount_pct": "COUNT(*) FILTER (WHERE isnan(discount_pct) OR discount_pct < 0 OR discount_pct > 1)",
    }
    profile = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT({c}) AS null_count, "
        f"COUNT(DISTINCT {c}) AS distinct_values, CAST({bad.get(c, '0')} AS BIGINT) AS bad_values FROM shop_orders"
        for c in ORDER_COLUMNS
    )
    cols = ", ".join(ORDER_COLUMNS)
    return {
        "median_discount": """
SELECT quantile_disc(discount_pct, 0.5) FILTER (WHERE NOT isnan(discount_pct)) AS median_discount,
       COUNT(discount_pct) FILTER (WHERE NOT isnan(discount_pct)) AS value_count
FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL""",
        "orders_quality_profile": profile,
        "duplicate_order_versions": f"""
SELECT order_id, CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS distinct_versions,
       MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
FROM (SELECT {cols}, COUNT(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL) v
GROUP BY order_id HAVING SUM(n) >= 2""",
        "late_arriving_orders": f"""
SELECT order_id, source_file, d AS order_date, landed_at,
       CAST(datediff('day', d, CAST(landed_at AS DATE)) AS INTEGER) AS lateness_days
FROM (SELECT *, {sql_strict_date('order_date')} AS d FROM shop_orders) x
WHERE datediff('day', d, CAST(landed_at AS DATE)) > 7""",
    }


def silver_reconciliation(orders: DataFrame, clean: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """How many rows each step from the order feed to the enriched table drops or adds: always six rows, in order.

    ``clean`` is the cleaned form of ``orders``.  Its rows are counted by
    customer and product before the joins, so a customer with many orders is
    one row per product there.
    """
    arrived = orders.agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).alias("missing_key"),
    )
    groups = clean.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    listed = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("times"))
    known = flag_exists(groups, products, "product_id", "known_product").join(listed, "customer_id", "left")

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    kept = known.agg(
        total(F.col("n")).alias("superseded"),
        total(F.when(F.col("known_product"), F.col("n"))).alias("unknown_product"),
        total(F.when(F.col("known_product") & F.col("times").isNotNull(), F.col("n"))).alias("unknown_customer"),
        total(F.when(F.col("known_product"), F.col("n") * F.col("times"))).alias("repeated_customer"),
    )
    steps = [*arrived.columns, *kept.columns]
    rows = [
        F.struct(
            F.lit(i).alias("step_no"),
            F.lit(step).alias("step"),
            (F.col(step) - (F.col(steps[i - 2]) if i > 1 else F.lit(0))).cast("long").alias("rows_change"),
            F.col(step).cast("long").alias("rows_left"),
        )
        for i, step in enumerate(steps, 1)
    ]
    return arrived.crossJoin(F.broadcast(kept)).select(F.inline(F.array(*rows)))


def _reconciliation_sql() -> str:
    from orderlake.operators.enrich import with_silver_sql

    return with_silver_sql("""
WITH steps AS (
  SELECT 1 AS step_no, 'delivered' AS step, (SELECT COUNT(*) FROM shop_orders) AS rows_left
  UNION ALL SELECT 2, 'missing_key', (SELECT COUNT(*) FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
  UNION ALL SELECT 3, 'superseded', (SELECT COUNT(*) FROM clean_orders)
  UNION ALL SELECT 4, 'unknown_product', (SELECT COUNT(*) FROM clean_orders WHERE product_id IN (SELECT product_id FROM shop_products))
  UNION ALL SELECT 5, 'unknown_customer', (SELECT COUNT(*) FROM clean_orders WHERE product_id IN (SELECT product_id FROM shop_products)
                                           AND customer_id IN (SELECT customer_id FROM shop_customers))
  UNION ALL SELECT 6, 'repeated_customer', (SELECT COUNT(*) FROM silver_orders)
)
SELECT step_no, step, rows_left - lag(rows_left, 1, 0) OVER (ORDER BY step_no) AS rows_change, rows_left FROM steps""")


def _orphan_sql():
    from orderlake.operators.cleaning import CLEAN_ORDERS_SQL

    return f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL})
SELECT c.order_id, c.customer_id, c.product_id, (p.product_id IS NULL) AS missing_product,
       (cu.customer_id IS NULL) AS missing_customer
FROM clean_orders c
LEFT JOIN (SELECT DISTINCT product_id FROM shop_products) p ON p.product_id = c.product_id
LEFT JOIN (SELECT DISTINCT customer_id FROM shop_customers) cu ON cu.customer_id = c.customer_id
WHERE p.product_id IS NULL OR cu.customer_id IS NULL"""


_SQL = _sql()
MEDIAN_DISCOUNT_SQL = _SQL["median_discount"]
ORDERS_QUALITY_PROFILE_SQL = _SQL["orders_quality_profile"]
DUPLICATE_ORDER_VERSIONS_SQL = _SQL["duplicate_order_versions"]
LATE_ARRIVING_ORDERS_SQL = _SQL["late_arriving_orders"]
ORPHAN_ORDERS_SQL = _orphan_sql()
SILVER_RECONCILIATION_SQL = _reconciliation_sql()
