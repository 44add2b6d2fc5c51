"""Cleaning of the raw order feed.

The order of the steps matters: dates are parsed, rows without keys are
dropped, the median discount is taken while re-sent copies are still present,
missing discounts are filled, and only then is one version kept per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import strict_date

ORDER_COLUMNS = [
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
]

DEFAULT_REL_ERROR = 0.001


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """Order and ship dates become dates; malformed text becomes NULL and the row stays."""
    return orders.withColumns(
        {"order_date": strict_date("order_date"), "shipped_date": strict_date("shipped_date")}
    )


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows where any of the key columns is NULL.

    Written as ``IS NOT NULL`` filters, which reach the Parquet scan as
    pushed filters.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def not_nan(c: Column | str) -> Column:
    """The value, with NaN turned into NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def approx_median(df: DataFrame, column: str, rel_error: float = DEFAULT_REL_ERROR) -> DataFrame:
    """One-row frame: an observed median of ``column`` (NULL and NaN ignored) and the value count.

    The rank of the returned value is within ``rel_error * n`` of ``n / 2``.
    The result stays lazy, so it can be joined into a plan without a
    separate job on the driver.
    """
    accuracy = max(1, int(round(1.0 / rel_error)))
    value = not_nan(column)
    return df.agg(
        F.percentile_approx(value, 0.5, accuracy).alias("median_value"),
        F.count(value).alias("value_count"),
    )


def impute_median(df: DataFrame, column: str, rel_error: float = DEFAULT_REL_ERROR) -> DataFrame:
    """Fill NULL and NaN in ``column`` with its approximate median.

    With no values to take a median from, NaN and NULL both stay NULL.
    The one-row median is broadcast to every task.
    """
    median = approx_median(df, column, rel_error).select("median_value")
    filled = df.crossJoin(F.broadcast(median)).withColumn(
        column, F.coalesce(not_nan(column), F.col("median_value"))
    )
    return filled.drop("median_value")


# Order columns by their weight in choosing among versions of one order.
WINNER_COLUMNS = [
    "order_date",
    "landed_at",
    "customer_id",
    "product_id",
    "quantity",
    "discount_pct",
    "status",
    "payment_method",
    "shipped_date",
    "source_file",
]


def winner_order(columns: list[str] | None = None) -> list[Column]:
    """Preference among versions of one order: latest order date (NULL last),
    latest landing, then the smallest remaining values with NULLs last.

    With ``columns``, the preference ends at the last of them: versions that
    still tie are alike in all of these, so it doesn't matter which one stays.
    """
    last = len(WINNER_COLUMNS) if columns is None else max([1, *(i for i, c in enumerate(WINNER_COLUMNS, 1) if c in columns)])
    latest = {"order_date", "landed_at"}
    return [
        F.col(c).desc_nulls_last() if c in latest else F.col(c).asc_nulls_last() for c in WINNER_COLUMNS[:last]
    ]


def latest_version(df: DataFrame, key: str | list[str] = "order_id", order: list[Column] | None = None) -> DataFrame:
    """Keep one row per ``key``: the first under ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most one row per key and a key
    with millions of copies does not land whole on one reducer.
    """
    w = Window.partitionBy(key).orderBy(*(order or winner_order()))
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def clean_orders(
    orders: DataFrame, rel_error: float = DEFAULT_REL_ERROR, columns: list[str] | None = None
) -> DataFrame:
    """Parsed, keyed, discount-filled orders with one row per order_id.

    A report names the ``columns`` it goes on to read.  The choice among versions
    then looks no further than these, so Spark neither sorts nor shuffles the rest.
    """
    parsed = parse_order_dates(orders.select(*ORDER_COLUMNS))
    keyed = drop_null_keys(parsed, ["order_id", "customer_id"])
    filled = impute_median(keyed, "discount_pct", rel_error)
    return latest_version(filled, order=winner_order(columns)).select(*ORDER_COLUMNS)


def clean_order_batch(orders: DataFrame) -> DataFrame:
    """Dates, key drop and one row per order_id, without the discount fill.

    Used for incremental merges, where a fill value taken from one batch
    would differ from one taken over all rows.
    """
    parsed = parse_order_dates(orders.select(*ORDER_COLUMNS))
    return latest_version(drop_null_keys(parsed, ["order_id", "customer_id"])).select(*ORDER_COLUMNS)


def _clean_orders_sql() -> str:
    from orderlake.functions.dates import sql_strict_date

    order = ", ".join(
        [
            "order_date DESC NULLS LAST",
            "landed_at DESC NULLS LAST",
            *[
                f"{c} ASC NULLS LAST"
                for c in ["customer_id", "product_id", "quantity", "discount_pct", "status",
                          "payment_method", "shipped_date", "source_file"]
            ],
        ]
    )
    return f"""
WITH parsed AS (
  SELECT order_id, customer_id, product_id, quantity,
         {sql_strict_date('order_date')} AS order_date,
         status, payment_method, discount_pct,
         {sql_strict_date('shipped_date')} AS shipped_date,
         source_file, landed_at
  FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
), fill AS (
  SELECT quantile_disc(discount_pct, 0.5) AS m FROM parsed
  WHERE discount_pct IS NOT NULL AND NOT isnan(discount_pct)
), filled AS (
  SELECT p.* REPLACE (coalesce(CASE WHEN isnan(p.discount_pct) THEN NULL ELSE p.discount_pct END, fill.m)
                      AS discount_pct)
  FROM parsed p CROSS JOIN fill
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {order}) AS rn FROM filled
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""


# Check SQL (DuckDB, over the raw tables by name) of the cleaned orders;
# its median is an exact discrete median, which the approximate one matches
# wherever the values around the middle rank are flat.
CLEAN_ORDERS_SQL = _clean_orders_sql()
