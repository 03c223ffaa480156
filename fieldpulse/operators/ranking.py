"""Exact ranks and order statistics within groups, without one task per group.

A window partitioned by group sends every row of a group to one task; for a
large group (a whole position, every route of a position) that task holds
the group alone. Here the distinct ``(group, value)`` pairs are instead
range-partitioned over many tasks, each task counts its own slice, and a
small table of per-slice totals turns those local counts into exact global
ones. The range-partitioned slice table is checkpointed so its partition
numbers are fixed before they are used twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.session import checkpoint_reliably


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    lk = left
    rk = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                      *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [lk[k].eqNullSafe(rk[f"_r_{k}"]) for k in keys])
    return lk.join(rk, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_ranks(df: DataFrame, group_cols, value_col: str, num_slices: int | None = None) -> DataFrame:
    """Distinct non-null values per group with their exact rank information.

    Returns ``group_cols..., value_col, cnt, lower, n`` where ``cnt`` is how
    often the value occurs, ``lower`` how many of the group's non-null values
    are strictly lower, and ``n`` the group's number of non-null values.
    Grouping keys compare NULL-safe.
    """
    g = list(group_cols)
    spark = df.sparkSession
    slices = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = (df.where(F.col(value_col).isNotNull())
                .groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("cnt")))
    sliced = checkpoint_reliably(
        distinct.repartitionByRange(slices, *g, value_col).withColumn("_slice", F.spark_partition_id()))
    before = Window.partitionBy("_slice", *g).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum("cnt").over(before), F.lit(0)))
    totals = sliced.groupBy("_slice", *g).agg(F.sum("cnt").alias("_slice_total"))
    earlier = Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals
               .withColumn("_offset", F.coalesce(F.sum("_slice_total").over(earlier), F.lit(0)))
               .withColumn("n", F.sum("_slice_total").over(Window.partitionBy(*g)))
               .drop("_slice_total"))
    joined = _null_safe_join(local, offsets, ["_slice", *g])
    return joined.select(*g, value_col, F.col("cnt").cast("long").alias("cnt"),
                         (F.col("_offset") + F.col("_local")).cast("long").alias("lower"),
                         F.col("n").cast("long").alias("n"))


def percent_rank_within(df: DataFrame, group_cols, value_col: str, out: str = "pct_rank") -> DataFrame:
    """Adds ``(rank − 1) / (n − 1)`` over the group's non-null values; ties share the lowest rank.

    NULL values get NULL and do not count in ``n``; a group with one non-null
    value gives NULL.
    """
    ranks = value_ranks(df, group_cols, value_col).select(*group_cols, value_col, "lower", "n")
    joined = _null_safe_join(df, ranks, [*group_cols, value_col], "left")
    return (joined.withColumn(out, F.try_divide(F.col("lower").cast("double"), (F.col("n") - 1).cast("double")))
            .drop("lower", "n"))


def exact_quantiles(df: DataFrame, group_cols, value_col: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact linear-interpolation quantiles per group (position ``q·(n−1)`` of the sorted values).

    Returns one row per group with a non-null value: ``group_cols...`` and one
    column per entry of ``quantiles``. Only the (at most two) values around
    each target position are looked up; the targets table has one row per
    group and quantile and is broadcast.
    """
    g = list(group_cols)
    ranks = value_ranks(df, g, value_col)
    sizes = ranks.select(*g, "n").distinct()
    targets = reduce(DataFrame.unionByName, [
        sizes.select(*g, F.lit(name).alias("_q"), (F.lit(q) * (F.col("n") - 1)).alias("_pos"))
        for name, q in quantiles.items()
    ])
    targets = targets.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    joined = _null_safe_join(ranks, F.broadcast(targets), g)
    hits = joined.where(
        ((F.col("lower") <= F.col("_lo")) & (F.col("_lo") < F.col("lower") + F.col("cnt")))
        | ((F.col("lower") <= F.col("_hi")) & (F.col("_hi") < F.col("lower") + F.col("cnt"))))
    in_lo = (F.col("lower") <= F.col("_lo")) & (F.col("_lo") < F.col("lower") + F.col("cnt"))
    in_hi = (F.col("lower") <= F.col("_hi")) & (F.col("_hi") < F.col("lower") + F.col("cnt"))
    per_q = (hits.groupBy(*g, "_q", "_pos", "_lo")
             .agg(F.max(F.when(in_lo, F.col(value_col))).alias("_v_lo"),
                  F.max(F.when(in_hi, F.col(value_col))).alias("_v_hi")))
    frac = F.col("_pos") - F.col("_lo")
    value = F.when(frac == 0, F.col("_v_lo")).otherwise(
        F.col("_v_lo") + frac * (F.col("_v_hi") - F.col("_v_lo")))
    per_q = per_q.select(*g, "_q", value.alias("_value"))
    return per_q.groupBy(*g).pivot("_q", list(quantiles)).agg(F.first("_value"))
