"""Whole-table orderings without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` sends every row to one task.
These operators get the same answers in a distributed way:

1. Sort the rows with ``orderBy``; Spark range-partitions them on sampled
   boundaries, so unique sort keys spread evenly over tasks.
2. In the same pass, stamp every row with its sort partition and its
   position inside it, and write the rows to a table in the shared folder
   named by ``spark.checkpoint.dir``.  The stamps are stored data, so they
   stay fixed however the table is read later, also after executor loss,
   and the input is computed once.
3. Sum each partition (one row per partition), prefix-sum those few rows and
   broadcast the offsets; a window partitioned by the sort partition finishes
   the running totals.

Rank and tie-inclusive running sums only depend on the value, so they are
computed over the distinct values: a value shared by a third of all rows
collapses to one row before anything is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import COMPRESSION, new_work_dir


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage for operators that read their input several times, so
    the upstream plan runs once instead of once per pass.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/data"
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


def _frozen_sort(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-sorted by ``order``, stamped with ``_part`` and ``_row``, written once."""
    stamped = df.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    return materialize(stamped, "sorted")


def running_totals(
    df: DataFrame,
    order: list[Column],
    measures: dict[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add a running sum of each measure over a total order of the rows.

    ``order`` must be total (unique keys), otherwise tied rows get an
    arbitrary but fixed order.  ``inclusive`` includes the row itself.
    """
    names = list(measures)
    base = df.withColumns({f"_m{i}": measures[n] for i, n in enumerate(names)})
    indexed = _frozen_sort(base, order)
    totals = indexed.groupBy("_part").agg(
        *[F.sum(f"_m{i}").alias(f"_t{i}") for i in range(len(names))]
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        *[F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0)).alias(f"_o{i}") for i in range(len(names))],
    )
    local = Window.partitionBy("_part").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    out = indexed.join(F.broadcast(offsets), "_part").withColumns(
        {
            n: F.col(f"_o{i}") + F.coalesce(F.sum(f"_m{i}").over(local), F.lit(0))
            for i, n in enumerate(names)
        }
    )
    helpers = ["_part", "_row"] + [f"_m{i}" for i in range(len(names))] + [f"_o{i}" for i in range(len(names))]
    return out.drop(*helpers)


def _join_on_values(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Join a per-value lookup back to the rows; NULL keys match NULL keys."""
    renamed = lookup.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """SQL ``rank()`` by ``value`` descending over all rows, NULLs last.

    Ties share a rank and leave gaps: the rank is one more than the number
    of rows with a strictly greater value.
    """
    df = materialize(df, "rank-input")
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    before = running_totals(counts, [F.col(value).desc_nulls_last()], {"_before": F.col("_n")}, inclusive=False)
    ranks = before.select(value, (F.col("_before") + 1).cast("int").alias(out))
    return _join_on_values(df, ranks, [value])


def cumulative_share(
    df: DataFrame,
    value: str,
    groups: list[str] | None = None,
    running: str = "_running",
    total: str = "_total",
) -> DataFrame:
    """Add, per row, the sum of ``value`` over rows of its group whose value is
    at least this one's (ties included) and the group's total.

    A NULL value sorts last, so its running sum is the whole group total.
    """
    groups = groups or []
    keys = groups + [value]
    df = materialize(df, "share-input")
    pairs = df.groupBy(*keys).agg(F.sum(value).alias("_pair_sum"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value).desc_nulls_last()]
    prefix = running_totals(pairs, order, {"_incl": F.coalesce(F.col("_pair_sum"), F.lit(0))})
    if groups:
        group_totals = pairs.groupBy(*groups).agg(F.coalesce(F.sum("_pair_sum"), F.lit(0)).alias(total))
        starts = running_totals(
            group_totals,
            [F.col(g).asc_nulls_first() for g in groups],
            {"_start": F.col(total)},
            inclusive=False,
        )
        prefix = _join_on_values(prefix, starts, groups).withColumn(running, F.col("_incl") - F.col("_start"))
        prefix = prefix.drop("_start")
    else:
        grand = pairs.agg(F.coalesce(F.sum("_pair_sum"), F.lit(0)).alias(total))
        prefix = prefix.crossJoin(F.broadcast(grand)).withColumn(running, F.col("_incl"))
    lookup = prefix.select(*keys, running, total)
    return _join_on_values(df, lookup, keys)


def ntile_by(df: DataFrame, order: list[Column], tiles: int, out: str = "tile") -> DataFrame:
    """SQL ``ntile(tiles)`` over a total order of all rows.

    Tile sizes differ by at most one and earlier tiles take the extra rows.
    """
    df = materialize(df, "ntile-input")
    positioned = materialize(
        running_totals(df, order, {"_pos": F.lit(1).cast("long")}, inclusive=False), "positions"
    )
    n = positioned.agg(F.count(F.lit(1)).alias("_rows"))
    with_n = positioned.crossJoin(F.broadcast(n))
    q = F.call_function("div", F.col("_rows"), F.lit(tiles).cast("long"))
    r = F.col("_rows") - q * tiles
    big = q + 1
    head_rows = r * big
    tile = F.when(
        F.col("_pos") < head_rows, F.call_function("div", F.col("_pos"), big) + 1
    ).otherwise(r + F.call_function("div", F.col("_pos") - head_rows, F.greatest(q, F.lit(1))) + 1)
    return with_n.withColumn(out, tile.cast("int")).drop("_pos", "_rows")


def previous_in_group(
    df: DataFrame, key: str, order: list[Column], values: list[str], prefix: str = "prev_"
) -> DataFrame:
    """For each row, ``values`` of the previous row with the same ``key`` under ``order``.

    Equivalent to ``lag(v) over (partition by key order by ...)`` but without
    sending a key's rows to one task: the rows are sorted by ``(key, order)``
    across the cluster, each sort partition takes its lags locally, and the
    first row of a partition takes them from the last row of the partition
    before it, which travels in a broadcast of one row per partition.
    """
    full_order = [F.col(key).asc_nulls_first()] + order
    indexed = _frozen_sort(df, full_order)
    last = indexed.groupBy("_part").agg(
        F.max_by(F.struct(F.col(key).alias("k"), *[F.col(v) for v in values]), F.col("_row")).alias("_last")
    )
    carry = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    w = Window.partitionBy("_part").orderBy("_row")
    joined = indexed.join(F.broadcast(carry), "_part", "left")
    first = F.row_number().over(w) == 1
    local_key = F.lag(key).over(w)
    cols = {}
    for v in values:
        from_carry = F.when(F.col("_carry.k").eqNullSafe(F.col(key)), F.col(f"_carry.{v}"))
        from_local = F.when(local_key.eqNullSafe(F.col(key)), F.lag(v).over(w))
        cols[f"{prefix}{v}"] = F.when(first, from_carry).otherwise(from_local)
    return joined.withColumns(cols).drop("_part", "_row", "_carry")


def dense_rank_in_groups(
    df: DataFrame, groups: list[str], value: str, tie_break: list[str], out: str = "rank", total: str = "total"
) -> DataFrame:
    """Add SQL ``dense_rank()`` by ``value`` descending (NULLs last) within ``groups``, and each group's sum of ``value``.

    No group has to fit one task: rows are sorted by group and value across the
    cluster and ranked within their sort partition.  A table of one row per
    sort partition and group tells how many different values came before, and
    whether the first of them is the last one of the partition before.
    """
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value).desc_nulls_last()]
    indexed = _frozen_sort(df, [*order, *(F.col(c).asc_nulls_last() for c in tie_break)])
    pieces = indexed.groupBy("_part", *groups).agg(
        (F.count_distinct(value) + F.max(F.col(value).isNull().cast("int"))).alias("_values"),
        F.sum(value).alias("_sum"),
        F.min_by(F.struct(value), "_row").alias("_first"),
        F.max_by(F.struct(value), "_row").alias("_last"),
    )
    w = Window.partitionBy(*groups).orderBy("_part")
    pieces = pieces.withColumn("_shared", F.coalesce(F.lag("_last").over(w).eqNullSafe(F.col("_first")), F.lit(False)).cast("int"))
    earlier = F.sum(F.col("_values") - F.col("_shared")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        F.col("_part").alias("_k_part"),
        *(F.col(g).alias(f"_k_{g}") for g in groups),
        (F.coalesce(earlier, F.lit(0)) - F.col("_shared")).alias("_before"),
        F.sum("_sum").over(Window.partitionBy(*groups)).alias(total),
    )
    same = F.col("_part") == F.col("_k_part")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_k_{g}"))
    local = F.dense_rank().over(Window.partitionBy("_part", *groups).orderBy(F.col(value).desc_nulls_last()))
    ranked = indexed.withColumn("_local", local).join(pieces, same).withColumn(out, (F.col("_before") + F.col("_local")).cast("int"))
    return ranked.drop("_part", "_row", "_local", "_before", "_k_part", *(f"_k_{g}" for g in groups))


def top_rank(df: DataFrame, value: str, k: int, out: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` by ``value`` descending (NULLs last) is at most ``k``, with that rank.

    No whole-table sort: a per-partition top-k (``orderBy().limit(k)``) finds
    the k-th largest value, every row at or above it is kept (ties at the
    edge included), and those rows hold at most ``k`` distinct values, so
    their ranks come from a table of at most ``k`` rows that is broadcast.
    """
    df = materialize(df, "top-input")
    head = df.select(value).orderBy(F.col(value).desc_nulls_last()).limit(k)
    edge = head.agg(
        F.min(value).alias("_kth"), F.count(F.lit(1)).alias("_taken"), F.count(value).alias("_valued")
    )
    # Everything qualifies when the head ran out of rows or reached the NULLs.
    keep_all = (F.col("_taken") < k) | (F.col("_valued") < F.col("_taken"))
    candidates = df.crossJoin(F.broadcast(edge)).where(keep_all | (F.col(value) >= F.col("_kth")))
    candidates = candidates.drop("_kth", "_taken", "_valued")
    values = candidates.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = values.select(
        value,
        (F.coalesce(
            F.sum("_n").over(
                Window.orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ) + 1).cast("int").alias(out),
    )
    renamed = ranked.withColumnRenamed(value, "_k_value")
    joined = candidates.join(F.broadcast(renamed), F.col(value).eqNullSafe(F.col("_k_value")), "inner")
    return joined.drop("_k_value").where(F.col(out) <= k)
