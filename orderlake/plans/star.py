"""A star schema for BI tools: order facts with customer, product and date dimensions.

Keys are numbers that stay the same from run to run.  They live in append-only
tables of their own: a run adds keys for new ids only, and reads them back
before anything uses them, so a repeated task can't hand out other keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.cleaning import clean_orders
from orderlake.operators.enrich import PRODUCT_COLUMNS, flag_exists, revenue, with_silver_sql
from orderlake.operators.quality import customer_dimension_unique
from orderlake.plans.storage import AppendTable, TableStore

UNKNOWN = -1


def assign_keys(store: TableStore, ids: DataFrame, name: str) -> DataFrame:
    """The table ``name`` of (id, key) with one positive key for each id that any run has seen.

    ``ids`` has one column of distinct ids that aren't NULL.  New keys follow
    the largest one so far and may leave gaps.
    """
    column = ids.columns[0]
    table = AppendTable(store, name)
    known = table.read(f"{column} string, key long")
    start = known.agg(F.coalesce(F.max("key"), F.lit(0)).alias("start"))
    new = ids.join(known, column, "left_anti").withColumn("place", F.monotonically_increasing_id())
    table.append(new.crossJoin(F.broadcast(start)).select(column, (F.col("start") + F.col("place") + 1).alias("key")))
    return table.read()


def unique_products(products: DataFrame) -> DataFrame:
    """One row per product_id; of different rows with the same id, the smallest."""
    others = [F.col(c).asc_nulls_last() for c in PRODUCT_COLUMNS if c != "product_id"]
    w = Window.partitionBy("product_id").orderBy(*others)
    return products.select(*PRODUCT_COLUMNS).withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def _dimension(store: TableStore, rows: DataFrame, id_column: str, name: str) -> DataFrame:
    """Write the dimension ``name``: a key column, then the columns of ``rows``, and a row for unknown ids."""
    rows = rows.where(F.col(id_column).isNotNull())
    keys = assign_keys(store, rows.select(id_column), f"{name}_keys")
    key = f"{name}_key"
    keyed = rows.join(keys.withColumnRenamed("key", key), id_column).select(key, *rows.columns)
    unknown = keyed.sparkSession.range(1).select(F.lit(UNKNOWN).cast("long").alias(key))
    store.write(keyed.unionByName(unknown, allowMissingColumns=True), f"dim_{name}")
    return store.read(f"dim_{name}")


def _date_key(day: str):
    return F.coalesce(F.date_format(day, "yyyyMMdd").cast("int"), F.lit(UNKNOWN))


def date_dimension(orders: DataFrame) -> DataFrame:
    """Every calendar day from the first order to the last, and a row for unknown dates."""
    span = orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("date"))
    unknown = orders.sparkSession.range(1).select(F.lit(None).cast("date").alias("date"))
    return days.unionByName(unknown).select(
        _date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("iso_week"),
        (F.weekday("date") + 1).alias("iso_weekday"),
    )


def build_star(store: TableStore, orders: DataFrame, customers: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """Write ``dim_customer``, ``dim_product``, ``dim_date`` and ``fact_orders``; return the facts.

    The facts have one row per cleaned order.  Orders with a missing or unknown
    customer, product or date stay and point to the row with key -1, and repeated
    dimension records neither add nor change a fact.
    """
    customer = _dimension(store, customer_dimension_unique(customers), "customer_id", "customer")
    product = _dimension(store, unique_products(products), "product_id", "product")
    clean = clean_orders(orders)
    store.write(date_dimension(clean), "dim_date")
    facts = (
        flag_exists(clean, returns, "order_id", "is_returned")
        .join(product.select("product_id", "product_key", "unit_price"), "product_id", "left")
        .join(customer.select("customer_id", "customer_key"), "customer_id", "left")
        .select(
            "order_id",
            F.coalesce("customer_key", F.lit(UNKNOWN)).alias("customer_key"),
            F.coalesce("product_key", F.lit(UNKNOWN)).alias("product_key"),
            _date_key("order_date").alias("date_key"),
            "quantity",
            "status",
            "payment_method",
            "is_returned",
            revenue().cast("double").alias("order_revenue"),
        )
    )
    store.write(facts, "fact_orders")
    return store.read("fact_orders")


# Check SQL (DuckDB) of the facts with ids in place of keys, for products listed once.
FACTS_BY_ID_SQL = with_silver_sql("""
SELECT c.order_id, u.customer_id, p.product_id,
       coalesce(CAST(strftime(c.order_date, '%Y%m%d') AS INTEGER), -1) AS date_key,
       c.quantity, c.status, c.payment_method,
       c.order_id IN (SELECT order_id FROM shop_returns WHERE order_id IS NOT NULL) AS is_returned,
       CAST(CAST(c.quantity AS DECIMAL(10,0)) * TRY_CAST(p.unit_price AS DECIMAL(12,2))
            * (1 - TRY_CAST(c.discount_pct AS DECIMAL(10,4))) AS DOUBLE) AS order_revenue
FROM clean_orders c
LEFT JOIN shop_products p ON p.product_id = c.product_id
LEFT JOIN (SELECT DISTINCT customer_id FROM shop_customers) u ON u.customer_id = c.customer_id""")
