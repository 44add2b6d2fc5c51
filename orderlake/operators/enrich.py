"""The silver layer: cleaned orders flagged for returns and joined to dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import net_revenue

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "unit_price",
    "cost_price",
    "supplier_id",
]
CUSTOMER_COLUMNS = [
    "customer_id",
    "name",
    "email",
    "city",
    "state",
    "country",
    "signup_date",
    "segment",
]
SILVER_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "order_date",
    "status",
    "payment_method",
    "discount_pct",
    "shipped_date",
    "source_file",
    "landed_at",
    "is_returned",
    "product_name",
    "category",
    "subcategory",
    "unit_price",
    "cost_price",
    "supplier_id",
    "name",
    "email",
    "city",
    "state",
    "country",
    "signup_date",
    "segment",
    "order_revenue",
    "days_to_ship",
    "order_year",
    "order_month",
]

# Order columns behind the derived ones.
ORDER_INPUTS = {
    "order_revenue": ["quantity", "discount_pct"],
    "days_to_ship": ["order_date", "shipped_date"],
    "order_year": ["order_date"],
    "order_month": ["order_date"],
}


def order_inputs(columns: list[str]) -> list[str]:
    """Columns of the cleaned orders that decide these silver columns, the join keys included."""
    return ["customer_id", "product_id", *(c for name in columns for c in ORDER_INPUTS.get(name, [name]))]


def flag_exists(df: DataFrame, other: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: does ``other`` hold a row with this ``key``?

    ``other`` is reduced to its distinct keys first (partial aggregation on
    the map side), so the left join can never multiply rows.
    """
    keys = other.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def broadcast_if_small(dim: DataFrame, max_bytes: int | None) -> DataFrame:
    """Hint a broadcast only when the optimizer's size estimate is under ``max_bytes``.

    Without a bound the choice is left to Spark, which broadcasts sides under
    ``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution,
    switches a sort-merge join to a broadcast once the real size is known.
    """
    if max_bytes is None:
        return dim
    size = dim._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(dim) if int(str(size)) <= max_bytes else dim


def hash_if_large(dim: DataFrame) -> str | None:
    """Join strategy for a dimension: hashed once Spark would no longer broadcast it.

    A sort-merge join, Spark's choice then, sorts all orders of a partition, and
    a customer with a tenth of them fills one task.  A hash join keeps only the
    dimension's part in memory and lets the orders pass.
    """
    size = dim._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    limit = dim.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return "shuffle_hash" if int(str(size)) > limit else None


JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_max_bytes: int | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Equi-join on one key in USING form, so NULL keys never match.

    By default Spark picks the strategy from size estimates and adaptive
    execution revises it at runtime; ``strategy`` pins one with a join hint
    (``merge`` keeps a large dimension in a sort-merge join).
    """
    if strategy is not None:
        if strategy not in JOIN_STRATEGIES:
            raise ValueError(f"unknown join strategy {strategy!r}")
        return facts.join(dim.hint(strategy), key, how)
    return facts.join(broadcast_if_small(dim, broadcast_max_bytes), key, how)


def revenue() -> Column:
    """Exact revenue of a silver row, recomputed from its parts."""
    return net_revenue("quantity", "unit_price", "discount_pct")


def order_facts(
    clean: DataFrame, products: DataFrame, returns: DataFrame, broadcast_max_bytes: int | None = None
) -> DataFrame:
    """Every cleaned order that has a known product, with its revenue and dates but without customer columns."""
    return _with_products(flag_exists(clean, returns, "order_id", "is_returned"), products, broadcast_max_bytes)


def _with_products(orders: DataFrame, products: DataFrame, broadcast_max_bytes: int | None) -> DataFrame:
    """Orders that have a known product, with its columns, their revenue and dates."""
    known = join_dimension(orders, products.select(*PRODUCT_COLUMNS), "product_id", "inner", broadcast_max_bytes)
    return known.withColumns(
        {
            "order_revenue": revenue().cast("double"),
            "days_to_ship": F.datediff("shipped_date", "order_date"),
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
        }
    )


def enrich_orders(
    clean: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    broadcast_max_bytes: int | None = None,
    customer_strategy: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Silver rows: every cleaned order that has a known product and customer, with all columns or these.

    A dimension key listed k times yields k rows per order, by design of an
    inner join; use a unique dimension to avoid that.

    Customers, the larger dimension, come first: orders are then shuffled by
    customer without product names and categories.
    """
    columns = columns or SILVER_COLUMNS
    known = customers.select(*(c for c in CUSTOMER_COLUMNS if c == "customer_id" or c in columns))
    if broadcast_max_bytes is None:
        customer_strategy = customer_strategy or hash_if_large(known)
    with_customers = join_dimension(
        flag_exists(clean, returns, "order_id", "is_returned"),
        known,
        "customer_id",
        "inner",
        broadcast_max_bytes,
        customer_strategy,
    )
    return _with_products(with_customers, products, broadcast_max_bytes).select(*columns)


@dataclass(frozen=True)
class CustomerOrders:
    """Silver rows whose customers are still to be joined.

    Reports per customer aggregate the orders first and join the customer table
    to the sums.  A customer with a tenth of all orders then reaches the join as
    a few rows from each task, not as millions.
    """

    orders: DataFrame
    customers: DataFrame

    def rows(self, only: DataFrame | None = None) -> DataFrame:
        """The silver rows themselves, of all customers or of those in ``only``."""
        orders = self.orders if only is None else self.orders.join(only, "customer_id", "left_semi")
        return orders.join(self.customers.select(*CUSTOMER_COLUMNS), "customer_id").select(*SILVER_COLUMNS)


def per_customer(
    silver: DataFrame | CustomerOrders,
    sums: dict[str, Column],
    others: dict[str, Column] | None = None,
    attributes: list[str] | None = None,
    keys: dict[str, Column] | None = None,
    dated_only: bool = False,
) -> DataFrame:
    """Aggregate silver rows by customer_id, customer ``attributes`` and ``keys``.

    ``sums`` are sums and counts, which grow with every silver row; ``others``
    are aggregates that repeated rows don't change, such as min and max.  A
    customer listed k times has every order k times in silver, so its sums are
    multiplied by k.
    """
    attributes, keys = attributes or [], keys or {}
    found = {**sums, **(others or {})}
    rows = silver.orders if isinstance(silver, CustomerOrders) else silver
    if dated_only:
        rows = rows.where(F.col("order_date").isNotNull())
    aggregates = [c.alias(name) for name, c in found.items()]
    names = [c.alias(name) for name, c in keys.items()]
    if not isinstance(silver, CustomerOrders):
        return rows.groupBy("customer_id", *attributes, *names).agg(*aggregates)
    grouped = rows.groupBy("customer_id", *names).agg(*aggregates)
    listed = silver.customers.groupBy("customer_id", *attributes).agg(F.count(F.lit(1)).alias("_listed"))
    joined = grouped.join(listed, "customer_id")
    # A sum keeps its type: revenue stays a decimal of the same scale.
    times = {name: (F.col(name) * F.col("_listed").cast("decimal(10,0)")).cast(grouped.schema[name].dataType) for name in sums}
    return joined.withColumns(times).select("customer_id", *attributes, *keys, *found)


def _silver_orders_cte_sql() -> str:
    from orderlake.functions.money import SQL_REVENUE

    rev = SQL_REVENUE.replace("quantity", "c.quantity").replace("unit_price", "p.unit_price").replace(
        "discount_pct", "c.discount_pct"
    )
    return f"""
SELECT c.order_id, c.customer_id, c.product_id, c.quantity, c.order_date, c.status, c.payment_method,
       c.discount_pct, c.shipped_date, c.source_file, c.landed_at,
       (r.order_id IS NOT NULL) AS is_returned,
       p.product_name, p.category, p.subcategory, p.unit_price, p.cost_price, p.supplier_id,
       cu.name, cu.email, cu.city, cu.state, cu.country, cu.signup_date, cu.segment,
       CAST({rev} AS DOUBLE) AS order_revenue,
       CAST(datediff('day', c.order_date, c.shipped_date) AS INTEGER) AS days_to_ship,
       CAST(year(c.order_date) AS INTEGER) AS order_year,
       CAST(month(c.order_date) AS INTEGER) AS order_month,
       {rev} AS rev
FROM clean_orders c
LEFT JOIN (SELECT DISTINCT order_id FROM shop_returns WHERE order_id IS NOT NULL) r ON r.order_id = c.order_id
JOIN shop_products p ON p.product_id = c.product_id
JOIN shop_customers cu ON cu.customer_id = c.customer_id
"""


def with_silver_sql(body: str) -> str:
    """Prefix a check query over ``silver_orders`` (with exact revenue ``rev``)
    with the CTEs that build it from the raw tables."""
    from orderlake.operators.cleaning import CLEAN_ORDERS_SQL

    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        body = ",\n" + stripped[5:]
    return f"WITH clean_orders AS ({CLEAN_ORDERS_SQL}), silver_orders AS ({_silver_orders_cte_sql()})\n{body}"


# Check SQL (DuckDB) of the silver table.
SILVER_ORDERS_SQL = with_silver_sql("SELECT * EXCLUDE (rev) FROM silver_orders")
