"""Keep the daily sales table up to date as orders and returns land.

A run finds the order dates that newly landed rows can change and works out only
these again; all other dates are carried over as they are.  The result becomes the
table's new version, whose tag is the last landing day it knows.  Both appear at
once, so a run that stops half-way leaves the table as it was and is simply done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import ORDER_COLUMNS, drop_null_keys, latest_version, not_nan, parse_order_dates
from orderlake.operators.enrich import enrich_orders
from orderlake.operators.marts import daily_sales
from orderlake.operators.ordering import materialize
from orderlake.plans.storage import TableStore

TABLE = "gold_daily_sales_to_date"


def finished_until(store: TableStore) -> dt.date | None:
    """The last landing day of the last finished run."""
    path = store.current_path(TABLE)
    return dt.datetime.strptime(path.rsplit("-", 1)[-1], "%Y%m%d").date() if path else None


def refresh_daily_sales(
    store: TableStore,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    until: dt.date,
    discount_fill: float | None,
) -> None:
    """Bring the table to the state in which all rows landed by the day ``until`` are known.

    ``orders`` and ``returns`` are the feeds from the start; customers and
    products must not change between runs.  The last finished day is looked at
    again, for rows that landed on it since.  Rows without a landing time count
    as landed, and as new in every run.  ``discount_fill`` replaces missing discounts.
    """
    day = F.to_date("landed_at")
    landed = day.isNull() | (day <= F.lit(until))
    orders, returns = orders.where(landed), returns.where(landed)
    versions = parse_order_dates(orders.select(*ORDER_COLUMNS)).select("order_id", "order_date")
    since = finished_until(store)
    if since is not None:
        new = day.isNull() | (day >= F.lit(since))
        new_ids = orders.where(new).select("order_id").union(returns.where(new).select("order_id")).distinct()
        # An order counts on the date of one of its versions, before and after the new rows.
        changed = materialize(versions.join(new_ids, "order_id", "left_semi").select("order_date").distinct(), "changed-dates")
    keyed = drop_null_keys(parse_order_dates(orders.select(*ORDER_COLUMNS)), ["order_id", "customer_id"])
    filled = keyed.withColumn("discount_pct", F.coalesce(not_nan("discount_pct"), F.lit(discount_fill).cast("double")))
    current = latest_version(filled) if since is None else latest_on_dates(filled, changed)
    sales = daily_sales(enrich_orders(current, customers, products, returns))
    if since is not None:
        sales = sales.unionByName(_on_dates(store.read(TABLE), changed, "left_anti"))
    store.write(sales, TABLE, tag=until.strftime("%Y%m%d"))


def latest_on_dates(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """The latest version of every order that counts on one of ``dates``.

    The few dates select the rows before anything is shuffled.  Of all other rows
    only id and date are needed: an order with a later date among them counts there.
    """
    current = latest_version(_on_dates(orders, dates))
    elsewhere = _on_dates(orders.select("order_id", "order_date"), dates, "left_anti").toDF("_id", "_date")
    later = F.coalesce(F.col("_date") > F.col("order_date"), F.col("_date").isNotNull())
    return current.join(elsewhere, (F.col("order_id") == F.col("_id")) & later, "left_anti")


def _on_dates(rows: DataFrame, dates: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose order_date is among ``dates``, NULL included, or with ``left_anti`` the others."""
    wanted = dates.select(F.col("order_date").alias("_wanted"))
    return rows.join(wanted, F.col("order_date").eqNullSafe(F.col("_wanted")), how)
