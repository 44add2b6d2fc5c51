"""Queries without check SQL: bounds, brute-force answers and laws."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.session import session_settings


def test_monthly_active_customers_within_bound(spark, sf001):
    got = {r.month_start: (r.order_count, r.approx_customers) for r in jobs.monthly_active_customers_approx(spark, sf001).collect()}
    silver = jobs.silver_orders(spark, sf001).where("order_date is not null")
    exact = silver.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c")
    )
    for r in exact.collect():
        n, approx = got[r.m]
        assert n == r.n
        assert abs(approx - r.c) <= (2 if r.c < 100 else 0.05 * r.c)
    assert len(got) == exact.count()


def test_order_value_quantiles_rank_bound(spark, sf001):
    silver = jobs.silver_orders(spark, sf001)
    values = {}
    for r in silver.select("category", "order_revenue").collect():
        if r.order_revenue is not None:
            values.setdefault(r.category, []).append(r.order_revenue)
    for r in jobs.order_value_quantiles(spark, sf001).collect():
        vals = sorted(values.get(r.category, []))
        n = len(vals)
        assert r.order_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n == 0:
                assert got is None
                continue
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * n
            assert got in vals and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_order_sample_is_a_seeded_sub_bag(spark, sf001):
    silver = Counter(tuple(r) for r in jobs.silver_orders(spark, sf001).collect())
    a = [tuple(r) for r in jobs.order_sample(spark, sf001).collect()]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxPartitionBytes": "100000"}):
        b = [tuple(r) for r in jobs.order_sample(spark, sf001).collect()]
    assert Counter(a) == Counter(b)
    picked = Counter(a)
    assert all(picked[k] <= silver[k] for k in picked)
    n = sum(silver.values())
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_customer_dimension_unique(spark, odd):
    customers = spark.read.parquet(f"{odd}/shop_customers.parquet")
    rows = [tuple(r) for r in jobs.customer_dimension_unique(spark, odd).collect()]
    ids = [r[0] for r in rows]
    assert len(ids) == len(set(ids)) == customers.select("customer_id").distinct().count()
    source = {}
    for r in customers.collect():
        source.setdefault(r[0], set()).add(tuple(r))
    for r in rows:
        assert r in source[r[0]]
        if len(source[r[0]]) == 1:
            assert r == next(iter(source[r[0]]))


def test_sql_over_layers_agrees_with_silver(spark, sf001, scratch):
    out = {r.category: r for r in jobs.sql_over_layers(spark, sf001, store_root=scratch).collect()}
    silver = {r.category: r["count"] for r in jobs.silver_orders(spark, sf001).groupBy("category").count().collect()}
    assert set(out) == set(silver)
    for cat, r in out.items():
        assert r.gold_orders == silver[cat] == r.silver_rows
