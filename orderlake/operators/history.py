"""How orders changed as the feed delivered them: versions with time spans, and restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import sql_strict_date
from orderlake.functions.money import REVENUE_TYPE, SQL_REVENUE, net_revenue, round_money, sql_money
from orderlake.operators.cleaning import (
    CLEAN_ORDERS_SQL,
    ORDER_COLUMNS,
    approx_median,
    drop_null_keys,
    impute_median,
    latest_version,
    parse_order_dates,
)

#: The columns of an order whose change makes a new version.
STATE_COLUMNS = ["customer_id", "product_id", "quantity", "order_date", "status", "payment_method", "discount_pct", "shipped_date"]
#: Which row counts if several of one order land at the same time: the latest order date, then the smallest values.
SAME_TIME_COLUMNS = ["customer_id", "product_id", "quantity", "discount_pct", "status", "payment_method", "shipped_date"]


def _changes(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows whose state differs from the row before it with the same keys, and the first ones."""
    before = F.lag("state").over(Window.partitionBy(*keys).orderBy("landed_at"))
    return rows.withColumn("_before", before).where("_before IS NULL OR NOT (_before <=> state)").drop("_before")


def order_history(orders: DataFrame) -> DataFrame:
    """Every state of each order with the time span in which it was the latest known.

    Rows are first compared within each month, so that an order sent over and
    over is spread over many tasks and leaves one row a month and those that
    changed something.
    """
    parsed = parse_order_dates(orders.select(*ORDER_COLUMNS)).where(F.col("order_id").isNotNull())
    # Smallest first: days back from the order date, then the other columns, each with NULL after everything else.
    preference = [F.col("order_date").isNull(), -F.unix_date("order_date")]
    for c in SAME_TIME_COLUMNS:
        preference += [F.col(c).isNull(), F.col(c)]
    choice = F.struct(*(p.alias(f"p{i}") for i, p in enumerate(preference)), F.struct(*STATE_COLUMNS).alias("state"))
    rows = parsed.groupBy("order_id", "landed_at").agg(F.min(choice)["state"].alias("state"))
    monthly = _changes(rows.withColumn("month", F.trunc("landed_at", "month")), "order_id", "month")
    versions = _changes(monthly, "order_id")
    in_time = Window.partitionBy("order_id").orderBy("landed_at")
    return versions.select(
        "order_id",
        F.row_number().over(in_time).alias("version"),
        "state.*",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"),
    )


def revenue_restatements(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """How each landing day changed the orders and revenue known so far for every order date.

    Each order leaves one row per landing day, the day's best.  The best up to
    each day is a running maximum: a later order date wins, then a later
    landing.  Where it changes, the old state is taken back and the new one
    counts.  These entries are summed per customer before unknown customers are
    dropped, so a customer with a tenth of all orders is a few rows by then.
    """
    keyed = drop_null_keys(parse_order_dates(orders.select(*ORDER_COLUMNS)), ["order_id", "customer_id", "landed_at"])
    filled = impute_median(keyed, "discount_pct").withColumn("landed_date", F.to_date("landed_at"))
    daily = latest_version(filled, ["order_id", "landed_date"])
    by_day = Window.partitionBy("order_id").orderBy("landed_date")
    state = F.struct("order_date", "landed_date", "customer_id", "product_id", "quantity", "discount_pct")
    best = daily.select("order_id", "landed_date", F.max(state).over(by_day).alias("new"))
    changed = best.withColumn("old", F.lag("new").over(by_day)).where("old IS NULL OR NOT (old <=> new)")
    entries = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("s")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("s")))
    entries = changed.select(F.col("landed_date").alias("day"), F.inline(entries)).where("s IS NOT NULL").select("day", "sign", "s.*")
    priced = entries.join(products.select("product_id", "unit_price"), "product_id")
    amount = F.coalesce(net_revenue("quantity", "unit_price", "discount_pct"), F.lit(0).cast(REVENUE_TYPE))
    sums = [F.sum("sign").alias("orders_change"), F.sum(F.col("sign") * amount).alias("exact")]
    per_customer = priced.groupBy("day", "order_date", "customer_id").agg(*sums)
    known = per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
    total = known.groupBy("day", "order_date").agg(F.sum("orders_change").alias("orders_change"), F.sum("exact").alias("exact"))
    return total.where("orders_change <> 0 OR exact <> 0").select(
        F.col("day").alias("landed_date"), "order_date", "orders_change", round_money("exact").alias("revenue_change")
    )


def discount_outliers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose discount as delivered is no fraction from 0 to 1, with their revenue as delivered and with the fill value."""
    keyed = drop_null_keys(parse_order_dates(orders.select(*ORDER_COLUMNS)), ["order_id", "customer_id"])
    discount = F.col("discount_pct")
    # In Spark NaN is greater than any number.
    outside = latest_version(keyed).where((discount < 0) | (discount > 1))
    whole = discount.between(2, 100) & (discount == F.floor(discount))
    issue = F.when(F.isnan(discount), "nan").when(discount < 0, "negative").when(whole, "percent_style").otherwise("above_one")
    fill = approx_median(keyed, "discount_pct").select("median_value")
    priced = outside.join(products.select("product_id", "unit_price"), "product_id", "left").crossJoin(F.broadcast(fill))
    return priced.select(
        "order_id",
        "discount_pct",
        issue.alias("issue"),
        round_money(net_revenue("quantity", "unit_price", "discount_pct")).alias("revenue_as_delivered"),
        round_money(net_revenue("quantity", "unit_price", "median_value")).alias("revenue_if_filled"),
    )


_PARSED_SQL = f"""
SELECT * REPLACE ({sql_strict_date('order_date')} AS order_date, {sql_strict_date('shipped_date')} AS shipped_date)
FROM shop_orders WHERE order_id IS NOT NULL
"""
_STATE = ", ".join(STATE_COLUMNS)

# Check SQL (DuckDB) of the versions of each order.
ORDER_HISTORY_SQL = f"""
WITH parsed AS ({_PARSED_SQL}), one AS (
  SELECT order_id, landed_at, {_STATE} FROM parsed
  QUALIFY row_number() OVER (PARTITION BY order_id, landed_at ORDER BY order_date DESC NULLS LAST,
    {", ".join(f"{c} ASC NULLS LAST" for c in SAME_TIME_COLUMNS)}) = 1
), states AS (
  SELECT *, row({_STATE}) AS state FROM one
), changed AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY order_id ORDER BY landed_at)
  QUALIFY row_number() OVER w = 1 OR lag(state) OVER w IS DISTINCT FROM state
)
SELECT order_id, row_number() OVER w AS version, {_STATE}, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY order_id ORDER BY landed_at)
"""


def _as_of_sql() -> str:
    """The cleaned row of each order at the end of every day on which one of its rows landed, by comparing all rows up to then."""
    before, _, _ = CLEAN_ORDERS_SQL.partition(", ranked AS (")
    order = CLEAN_ORDERS_SQL.partition("PARTITION BY order_id ORDER BY ")[2].partition(") AS rn")[0]
    columns = ", ".join(f"f.{c}" for c in ORDER_COLUMNS)
    return f"""{before}, days AS (
  SELECT DISTINCT order_id AS id, CAST(landed_at AS DATE) AS landed_date FROM filled
), states AS (
  SELECT d.landed_date, {columns} FROM days d JOIN filled f ON f.order_id = d.id AND CAST(f.landed_at AS DATE) <= d.landed_date
  QUALIFY row_number() OVER (PARTITION BY order_id, landed_date ORDER BY {order}) = 1
)"""


# Check SQL (DuckDB) of the changes that each landing day made.
REVENUE_RESTATEMENTS_SQL = f"""
{_as_of_sql()}, valued AS (
  SELECT s.order_id, s.landed_date, s.order_date,
         CASE WHEN p.product_id IS NOT NULL AND s.customer_id IN (SELECT customer_id FROM shop_customers) THEN 1 ELSE 0 END AS counts,
         coalesce({SQL_REVENUE}, 0) AS revenue
  FROM states s LEFT JOIN shop_products p ON p.product_id = s.product_id
), entries AS (
  SELECT landed_date, order_date, counts AS n, counts * revenue AS revenue FROM valued
  UNION ALL
  SELECT * FROM (
    SELECT landed_date, lag(order_date) OVER w AS order_date, -lag(counts) OVER w AS n, -lag(counts * revenue) OVER w AS revenue
    FROM valued WINDOW w AS (PARTITION BY order_id ORDER BY landed_date)
  ) WHERE n IS NOT NULL
)
SELECT landed_date, order_date, CAST(SUM(n) AS BIGINT) AS orders_change, {sql_money("SUM(revenue)")} AS revenue_change
FROM entries GROUP BY landed_date, order_date HAVING SUM(n) <> 0 OR SUM(revenue) <> 0
"""

# Check SQL (DuckDB) of the orders with impossible discounts.
DISCOUNT_OUTLIERS_SQL = f"""
{CLEAN_ORDERS_SQL.partition(", filled AS (")[0]}, latest AS (
  SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
    {CLEAN_ORDERS_SQL.partition("PARTITION BY order_id ORDER BY ")[2].partition(") AS rn")[0]}) = 1
)
SELECT order_id, discount_pct,
       CASE WHEN isnan(discount_pct) THEN 'nan' WHEN discount_pct < 0 THEN 'negative'
            WHEN discount_pct BETWEEN 2 AND 100 AND discount_pct = floor(discount_pct) THEN 'percent_style'
            ELSE 'above_one' END AS issue,
       {sql_money(SQL_REVENUE)} AS revenue_as_delivered,
       {sql_money(SQL_REVENUE.replace("discount_pct", "m"))} AS revenue_if_filled
FROM latest LEFT JOIN (SELECT product_id, unit_price FROM shop_products) USING (product_id) CROSS JOIN fill
WHERE isnan(discount_pct) OR discount_pct < 0 OR discount_pct > 1
"""
