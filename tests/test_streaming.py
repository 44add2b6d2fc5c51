"""Streaming jobs over small feeds written by the tests, with a restart in between."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from orderlake.streaming import orders as so
from orderlake.streaming import returns as sr

BASE = dt.datetime(2024, 3, 1, 8, 0, 0)


def _rows():
    """Made-up feed rows: re-sent copies, a newer version, bad and late dates, NULLs and NaN."""
    rows = []
    for i in range(40):
        landed = BASE + dt.timedelta(minutes=37 * i)
        day = (landed.date() - dt.timedelta(days=(i % 11))).isoformat()
        rows.append((f"o{i % 30}", f"c{i % 5}", f"p{i % 3}", i % 4, day, "Shipped", ["Card", None][i % 2],
                     float("nan") if i == 7 else 0.1, None, f"f{i // 10}", landed))
    rows.append(rows[3])
    rows.append(rows[4])
    rows.append(("o99", "c1", "p1", 1, "03/04/2024", None, "Cash", None, None, "f9", BASE + dt.timedelta(days=2)))
    rows.append((None, "c1", "p1", 1, "2024-03-02", None, "Cash", None, None, "f9", BASE + dt.timedelta(days=2)))
    # The feed arrives in landing order.
    return sorted(rows, key=lambda r: r[-1])


@pytest.fixture()
def feed(spark, scratch):
    rows = _rows()
    df = spark.createDataFrame(rows, so.ORDERS_STREAM_SCHEMA)
    folder = f"{scratch}/in"
    halves = [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return df, folder, halves


def _as_list(q):
    return q if isinstance(q, list) else [q]


def _feed(spark, folder, halves, start):
    for i, part in enumerate(halves):
        spark.createDataFrame(part, so.ORDERS_STREAM_SCHEMA).coalesce(1).write.parquet(f"{folder}/chunk={i}")
        for q in _as_list(start()):
            q.awaitTermination()


def _bag(df):
    return [tuple(r) for r in df.collect()]


def test_bronze_keeps_every_row(spark, scratch, feed):
    df, folder, halves = feed
    _feed(spark, folder, halves, lambda: so.bronze_orders(so.read_order_stream(spark, folder, 1),
                                                         f"{scratch}/out", f"{scratch}/ck"))
    assert diff_rows(_bag(spark.read.parquet(f"{scratch}/out")), _bag(df)) == []


def test_dedup_passes_each_distinct_row_once(spark, scratch, feed):
    df, folder, halves = feed
    _feed(spark, folder, halves, lambda: so.dedup_orders(so.read_order_stream(spark, folder, 1),
                                                        f"{scratch}/out", f"{scratch}/ck"))
    assert diff_rows(_bag(spark.read.parquet(f"{scratch}/out")), _bag(df.dropDuplicates())) == []


def test_quarantine_routes_by_row(spark, scratch, feed):
    df, folder, halves = feed
    _feed(spark, folder, halves, lambda: so.quarantine_late_orders(
        so.read_order_stream(spark, folder, 1), f"{scratch}/main", f"{scratch}/q", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/main").unionByName(spark.read.parquet(f"{scratch}/q"))
    assert diff_rows(_bag(got), _bag(so.route_late_orders(df))) == []
    assert spark.read.parquet(f"{scratch}/q").where("route != 'quarantine'").count() == 0


def test_returns_enrichment(spark, scratch):
    silver = spark.createDataFrame(
        [("o1", "c1", "Home", 10.0), ("o1", "c1", "Home", 10.0), ("o2", "c2", "Tech", 5.0)],
        "order_id string, customer_id string, category string, order_revenue double",
    )
    rows = [("r1", "o1", "2024-01-01", "x", 1.0, BASE), ("r2", "o3", None, None, None, BASE),
            ("r1", "o1", "2024-01-01", "x", 1.0, BASE), ("r4", None, None, None, None, BASE)]
    folder = f"{scratch}/in"
    spark.createDataFrame(rows, sr.RETURNS_STREAM_SCHEMA).write.parquet(f"{folder}/chunk=0")
    sr.enrich_returns(sr.read_return_stream(spark, folder), silver, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sorted(_bag(spark.read.parquet(f"{scratch}/out")), key=str)
    assert got == sorted([("r1", "o1", True, "c1", "Home", 10.0), ("r1", "o1", True, "c1", "Home", 10.0),
                          ("r2", "o3", False, None, None, None), ("r4", None, False, None, None, None)], key=str)


def test_revenue_by_order_date_closes_days_behind_the_watermark(spark, scratch):
    # A made-up feed in order-date order: each order lands the day it is placed.
    products = spark.createDataFrame([("p1", 10.0), ("p2", 2.5)], "product_id string, unit_price double")
    rows = []
    for i in range(30):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i // 3)
        landed = dt.datetime.combine(day, dt.time(9 + i % 3))
        rows.append((f"o{i}", "c1", f"p{1 + i % 2}", 1 + i % 4, day.isoformat(), "Shipped", "Card", 0.1, None,
                     "f", landed))
    rows.append(("bad", "c1", "p1", 1, "01/02/2024", "Shipped", "Card", 0.0, None, "f", BASE))
    df = spark.createDataFrame(rows, so.ORDERS_STREAM_SCHEMA)
    folder = f"{scratch}/in"
    halves = [rows[:15], rows[15:]]
    _feed(spark, folder, halves, lambda: so.revenue_by_order_date(
        so.read_order_stream(spark, folder, 1), products, f"{scratch}/out", f"{scratch}/ck"))
    got = {r.order_date: (r.order_rows, r.revenue) for r in spark.read.parquet(f"{scratch}/out").collect()}
    priced = df.join(products, "product_id").withColumn("d", F.try_to_date("order_date", "yyyy-MM-dd"))
    expected = {
        r.d: (r.n, r.rev)
        for r in priced.where("d is not null").groupBy("d").agg(
            F.count(F.lit(1)).alias("n"),
            F.round(F.sum(F.col("quantity") * F.col("unit_price") * (1 - F.col("discount_pct"))), 2).alias("rev"),
        ).collect()
    }
    last = max(expected)
    assert got, "closed days are written"
    assert all(d <= last - dt.timedelta(days=3) for d in got), "open days are not written yet"
    assert {d: expected[d] for d in got} == got
