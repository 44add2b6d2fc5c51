"""Streaming jobs over the order feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import hour_start, instant_to_wall_clock, strict_date, wall_clock_to_instant
from orderlake.functions.money import net_revenue
from orderlake.operators.cleaning import ORDER_COLUMNS
from orderlake.plans.incremental import merge_batches, merged_orders
from orderlake.plans.storage import AppendTable, TableStore

DEFAULT_TRIGGER = {"availableNow": True}
ORDERS_STREAM_SCHEMA = (
    "order_id string, customer_id string, product_id string, quantity int, order_date string, status string, "
    "payment_method string, discount_pct double, shipped_date string, source_file string, landed_at timestamp_ntz"
)


def read_order_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Order rows landing as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(ORDERS_STREAM_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", trigger=None) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start(sink)
    )


def bronze_orders(stream: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append every landed order row unchanged to a bronze folder.

    The file sink's commit log and the checkpoint make each micro-batch land
    exactly once, also across restarts.
    """
    return _start(stream.select(*ORDER_COLUMNS), sink, checkpoint, trigger=trigger)


def is_late(order_date_text: Column, landed_at: Column, late_days: int) -> Column:
    """Valid order date more than ``late_days`` before the calendar day it landed."""
    return F.coalesce(F.datediff(F.to_date(landed_at), strict_date(order_date_text)) > late_days, F.lit(False))


def landing_counts(
    stream: DataFrame, store: TableStore, name: str, checkpoint: str, late_days: int = 7, trigger=None
) -> StreamingQuery:
    """Hourly windows of landed_at: rows, distinct orders and late rows.

    Spark keeps one count per window and order in its checkpointed state, for
    as long as the feed runs, so a row corrects its window however late it is
    read.  Each micro-batch appends the counts it changed to ``<name>`` once,
    under its batch id; :func:`landing_counts_result` takes the latest ones.
    """
    changes = AppendTable(store, name)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:012d}"
        if not any(b.endswith(tag) for b in changes.batches()):
            changes.append(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), tag=tag)

    counts = stream.groupBy(hour_start("landed_at").alias("window_start"), "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_late(F.col("order_date"), F.col("landed_at"), late_days)).alias("late_n"),
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(process)
        .start()
    )


def _window_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("window_start").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("order_id").cast("long").alias("orders"),
        F.sum("late_n").cast("long").alias("late_rows"),
    )


def landing_counts_result(store: TableStore, name: str) -> DataFrame:
    """The current counts of every window that has rows."""
    schema = "window_start timestamp_ntz, order_id string, n bigint, late_n bigint, batch_id bigint"
    latest = AppendTable(store, name).read(schema).groupBy("window_start", "order_id").agg(
        F.max_by(F.struct("n", "late_n"), "batch_id").alias("latest")
    )
    return _window_counts(latest.select("window_start", "order_id", "latest.*"))


def route_late_orders(stream: DataFrame, late_days: int = 7) -> DataFrame:
    """Every row with ``route``: 'quarantine' for an invalid or too-late order date, else 'main'."""
    bad = strict_date("order_date").isNull() | is_late(F.col("order_date"), F.col("landed_at"), late_days)
    return stream.select(*ORDER_COLUMNS, F.when(bad, F.lit("quarantine")).otherwise(F.lit("main")).alias("route"))


def quarantine_late_orders(
    stream: DataFrame, main_sink: str, quarantine_sink: str, checkpoint: str, late_days: int = 7, trigger=None
) -> list[StreamingQuery]:
    """Write main and quarantined rows to separate folders, each with its own checkpoint."""
    routed = route_late_orders(stream, late_days)
    return [
        _start(routed.where(F.col("route") == "main"), main_sink, f"{checkpoint}/main", trigger=trigger),
        _start(routed.where(F.col("route") == "quarantine"), quarantine_sink, f"{checkpoint}/quarantine",
               trigger=trigger),
    ]


def dedup_orders(stream: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Pass each distinct row once; re-sent exact copies are dropped, however late they come.

    The checkpointed state remembers every distinct row, so it grows with the
    feed; a state store on disk, such as Spark's RocksDB provider, holds it.
    """
    return _start(stream.select(*ORDER_COLUMNS).dropDuplicates(), sink, checkpoint, trigger=trigger)


def payment_counts(stream: DataFrame, store: TableStore, name: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running row counts per landing day and payment method.

    The aggregation state lives in the checkpoint; each micro-batch publishes
    the full, small result as a new table version tagged with its batch id,
    so a replayed batch rewrites identical content.
    """
    counts = stream.groupBy(F.to_date("landed_at").alias("landed_date"), "payment_method").agg(
        F.count(F.lit(1)).alias("rows")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, name, tag=f"b{batch_id:012d}")

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(publish)
        .start()
    )


def upsert_orders(stream: DataFrame, store: TableStore, name: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Merge each micro-batch into an order table keyed by order_id.

    A micro-batch is one partition of the table, named by its id.  A replay
    after a stop writes the same partition again, and any batch boundaries give
    the same orders.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batches(store, name, batch.withColumn("batch_id", F.lit(batch_id).cast("long")), "batch_id")

    return (
        stream.select(*ORDER_COLUMNS)
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(merge)
        .start()
    )


def upserted_orders(store: TableStore, name: str) -> DataFrame:
    """The current content of a table kept by :func:`upsert_orders`."""
    return merged_orders(store, name)


def revenue_by_order_date(
    stream: DataFrame, products: DataFrame, sink: str, checkpoint: str, delay: str = "3 days", trigger=None
) -> StreamingQuery:
    """Revenue per order date, closed by a watermark on the order date.

    Rows are priced by a stream-static join to the product table.  A day is
    written once the watermark passes its end; rows that arrive after their
    day is closed are dropped, which is the point of the watermark.
    """
    day = strict_date("order_date")
    priced = (
        stream.where(day.isNotNull())
        .join(products.select("product_id", "unit_price"), "product_id", "inner")
        .withColumn("_event", F.timestamp_micros(F.unix_date(day).cast("long") * 86_400_000_000))
        .withWatermark("_event", delay)
    )
    g = priced.groupBy(F.window("_event", "1 day").alias("_d")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum(net_revenue("quantity", "unit_price", "discount_pct")).alias("_rev"),
    )
    out = g.select(
        F.to_date(instant_to_wall_clock(F.col("_d.start"))).alias("order_date"),
        "order_rows",
        F.round("_rev", 2).cast("double").alias("revenue"),
    )
    return _start(out, sink, checkpoint, trigger=trigger)
