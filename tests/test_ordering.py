"""Distributed whole-table orderings equal Spark's single-partition windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.ordering import (
    cumulative_share,
    dense_rank_in_groups,
    ntile_by,
    previous_in_group,
    rank_desc,
    running_totals,
)
from orderlake.session import session_settings


def _values(n: int, seed: int):
    """Ties, NULLs and one value held by a third of all rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        if r < 0.33:
            v = 7
        elif r < 0.40:
            v = None
        else:
            v = rnd.randint(-20, 60)
        rows.append((f"id{i:05d}", rnd.choice(["a", "b", "c", None]), v))
    return rows


@pytest.fixture(scope="module")
def table(spark):
    df = spark.createDataFrame(_values(3000, 5), "id string, grp string, v int")
    return df.withColumn("v", F.col("v").cast("decimal(12,2)")).repartition(7)


def test_rank_matches_window(table):
    got = {r.id: r.rk for r in rank_desc(table, "v", "rk").collect()}
    plain = table.withColumn("rk", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert got == {r.id: r.rk for r in plain.collect()}


def test_ntile_matches_window(table):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    for tiles in (1, 3, 4, 10):
        got = {r.id: r.t for r in ntile_by(table, order, tiles, "t").collect()}
        plain = table.withColumn("t", F.ntile(tiles).over(Window.orderBy(*order)))
        assert got == {r.id: r.t for r in plain.collect()}


def test_ntile_small_inputs(spark):
    for n in range(0, 9):
        df = spark.createDataFrame([(i, i % 3) for i in range(n)], "id int, v int")
        order = [F.col("v").desc(), F.col("id").asc()]
        got = {r.id: r.t for r in ntile_by(df, order, 4, "t").collect()}
        plain = {r.id: r.t for r in df.withColumn("t", F.ntile(4).over(Window.orderBy(*order))).collect()}
        assert got == plain


def test_running_totals_match_window(table):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.run for r in running_totals(table, order, {"run": F.coalesce("v", F.lit(0))}).collect()}
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = table.withColumn("run", F.sum(F.coalesce("v", F.lit(0))).over(w))
    assert got == {r.id: r.run for r in plain.collect()}


@pytest.mark.parametrize("groups", [None, ["grp"]])
def test_cumulative_share_matches_range_window(table, groups):
    got = {r.id: (r._running, r._total) for r in cumulative_share(table, "v", groups).collect()}
    part = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(1))
    ordered = part.orderBy(F.col("v").desc_nulls_last()).rangeBetween(Window.unboundedPreceding, 0)
    plain = table.withColumns(
        {"_running": F.coalesce(F.sum("v").over(ordered), F.lit(0)), "_total": F.coalesce(F.sum("v").over(part), F.lit(0))}
    )
    assert got == {r.id: (r._running, r._total) for r in plain.collect()}


def test_previous_in_group_matches_lag(spark):
    rnd = random.Random(3)
    rows = [(f"k{rnd.choice([1, 1, 1, 2, 3, 4])}", i, rnd.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, seq int, v int").repartition(5)
    order = [F.col("v").asc(), F.col("seq").asc()]
    got = {r.seq: r.prev_v for r in previous_in_group(df, "k", order, ["v"]).collect()}
    plain = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy(*order)))
    assert got == {r.seq: r.prev_v for r in plain.collect()}


def test_results_do_not_depend_on_partitioning(table):
    a = {r.id: r.rk for r in rank_desc(table.repartition(1), "v", "rk").collect()}
    b = {r.id: r.rk for r in rank_desc(table.repartition(13), "v", "rk").collect()}
    assert a == b


@pytest.mark.parametrize("k", [1, 3, 10, 5000])
def test_top_rank_matches_filtered_rank(table, k):
    from orderlake.operators.ordering import top_rank

    got = {r.id: r.rk for r in top_rank(table, "v", k, "rk").collect()}
    plain = table.withColumn("rk", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).where(f"rk <= {k}")
    assert got == {r.id: r.rk for r in plain.collect()}


def test_top_rank_with_few_rows_and_nulls(spark):
    from orderlake.operators.ordering import top_rank

    df = spark.createDataFrame([("a", 5), ("b", None), ("c", None), ("d", 5)], "id string, v int")
    got = {r.id: r.rk for r in top_rank(df, "v", 3, "rk").collect()}
    assert got == {"a": 1, "d": 1, "b": 3, "c": 3}


def test_dense_rank_in_groups_equals_a_window(spark):
    """Few sort partitions' worth of ties, NULL groups and NULL values, spread over many partitions."""
    rows = [(g, None if i % 7 == 0 else i * i % 5, i) for i in range(400) for g in ("a", None, "b") if g or i % 2] + [("c", None, 1), ("d", 3, 1)]
    df = spark.createDataFrame(rows, "g string, v long, id long").repartition(9)
    w = Window.partitionBy("g")
    plain = df.withColumns({"rank": F.dense_rank().over(w.orderBy(F.col("v").desc_nulls_last())), "total": F.sum("v").over(w)})
    with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}):
        found = dense_rank_in_groups(df, ["g"], "v", ["id"])
    assert sorted(map(repr, found.select(plain.columns).collect())) == sorted(map(repr, plain.collect()))
