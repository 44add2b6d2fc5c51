"""Incremental loads: append new landing files, merge order batches by landing day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import ORDER_COLUMNS, drop_null_keys, latest_version, parse_order_dates
from orderlake.plans.storage import AppendTable, TableStore
from orderlake.sources.landing import parse_dataset
from orderlake.sources.schemas import DATASETS

CLEAN_SCHEMA = (
    "order_id string, customer_id string, product_id string, quantity int, order_date date, status string, "
    "payment_method string, discount_pct double, shipped_date date, source_file string, landed_at timestamp_ntz"
)


def append_new_files(store: TableStore, lines: DataFrame, dataset: str) -> int:
    """Append the not yet loaded files of one dataset to its append-only bronze table.

    Each load first notes its files under a tag of its own and then publishes
    their rows under the same tag.  A file counts as loaded if its tag was
    published, so a stop at any point neither loses nor repeats one, and no load
    reads the table's own rows.  Returns the number of files loaded.
    """
    data = AppendTable(store, f"bronze_{dataset}_append")
    notes = AppendTable(store, f"bronze_{dataset}_loaded_files")
    published = data.tags()
    loaded = notes.read("file_name string", [b for b in notes.batches() if b.rsplit("-", 1)[-1] in published])
    pending = lines.where(F.col("dataset") == dataset).join(loaded, "file_name", "left_anti")
    files = pending.select("file_name").distinct()
    n = files.count()
    if n:
        tag = uuid.uuid4().hex
        notes.append(files, tag)
        data.append(parse_dataset(pending, dataset), tag)
    return n


def append_all(store: TableStore, lines: DataFrame) -> dict[str, int]:
    """Append newly landed files of every dataset; returns files loaded per dataset."""
    return {d: append_new_files(store, lines, d) for d in DATASETS}


def appended_bronze(store: TableStore, dataset: str) -> DataFrame | None:
    return AppendTable(store, f"bronze_{dataset}_append").read()


def merge_batches(store: TableStore, name: str, orders: DataFrame, batch: str) -> None:
    """Write cleaned orders, one per order_id and value of column ``batch``, as one partition for each value.

    A partition that is there already is replaced, so merging a batch again
    changes nothing.
    """
    rows = drop_null_keys(parse_order_dates(orders), ["order_id", "customer_id"])
    best = latest_version(rows, ["order_id", batch]).select(*ORDER_COLUMNS, batch)
    writer = best.repartitionByRange(batch, "order_id").write.partitionBy(batch)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store.table_path(name))


def merged_orders(store: TableStore, name: str) -> DataFrame:
    """The order table after all batches so far: the winning row of each order_id."""
    if not store._exists(store.table_path(name)):
        return store.spark.createDataFrame([], CLEAN_SCHEMA)
    rows = store.spark.read.schema(CLEAN_SCHEMA).parquet(store.table_path(name))
    return latest_version(rows).select(*ORDER_COLUMNS)


def merge_by_landing_day(store: TableStore, orders: DataFrame, name: str = "orders_merged") -> DataFrame:
    """Merge the order feed into a table keyed by order_id, with the rows of each landing day as one batch.

    The table is plain Parquet, one partition a landing day.  A later run writes
    the last day again, for rows that landed on it since, and the days after it.
    Rows without a landing time are a batch of their own, written every time.
    """
    dated = orders.withColumn("landed_date", F.to_date("landed_at"))
    path = store.table_path(name)
    days = [c.removeprefix("landed_date=") for c in store._children(path) if c.startswith("landed_date=2") or c.startswith("landed_date=1")]
    if days:
        dated = dated.where((F.col("landed_date") >= F.lit(max(days)).cast("date")) | F.col("landed_date").isNull())
    merge_batches(store, name, dated, "landed_date")
    return merged_orders(store, name)
