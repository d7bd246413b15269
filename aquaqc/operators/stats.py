"""Exact order statistics without gathering a group into one task.

Spark's exact ``median`` and ``percentile`` keep every distinct value of a group in one
aggregation buffer, so a group holding a large share of the data lands whole
in one task.  ``exact_quantiles`` instead collapses values to (value, multiplicity)
with a partial aggregate, range-partitions those rows so every task receives a
bounded slice of the global order, and finds each group's wanted ranks from
per-slice counts.  Only the per-slice counts, whose number is groups x slices,
are ever ranked together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquaqc.operators.joins import null_safe_join
from aquaqc.session import materialize


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 out_col: str = "median", slices: int | None = None) -> DataFrame:
    """Exact median of ``value_col`` per group, ignoring NULLs; mean of the two middle values
    for an even count.  Groups without a non-NULL value are absent from the result.
    """
    return exact_quantiles(df, group_cols, value_col, {out_col: 0.5}, slices=slices).select(*group_cols, out_col)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, shares: Mapping[str, float],
                    count_col: str | None = None, slices: int | None = None) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, named and given as shares from 0 to 1, and the count ``n``.

    The quantile of a share p lies at place 1 + (n - 1) p of the ascending values, between
    two places in proportion.  NULLs are ignored, and groups without other values are absent.
    ``count_col`` says how often a row counts.
    """
    spark = df.sparkSession
    g = list(group_cols)
    n_slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g, F.col(value_col).alias("__v"))
        .agg((F.sum(count_col) if count_col else F.count(F.lit(1))).alias("__m"))
    )
    # Slice ids come from a sampled range partitioner; materializing them makes
    # both uses below see the same slices.
    sliced = materialize(
        values.repartitionByRange(n_slices, *[F.col(c) for c in g], F.col("__v"))
        .withColumn("__slice", F.spark_partition_id()))
    per_slice = sliced.groupBy(*g, "__slice").agg(F.sum("__m").alias("__slice_n"))
    by_group = Window.partitionBy(*g) if g else Window.partitionBy()
    prior = by_group.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *g, "__slice",
        F.coalesce(F.sum("__slice_n").over(prior), F.lit(0)).alias("__before"),
        F.sum("__slice_n").over(by_group).alias("__n"),
    )
    within = Window.partitionBy(*g, "__slice").orderBy("__v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = null_safe_join(sliced, offsets, [*g, "__slice"], "inner") \
        .withColumn("__last", F.col("__before") + F.sum("__m").over(within)) \
        .withColumn("__first", F.col("__last") - F.col("__m") + F.lit(1))

    def covers(rank):
        return (F.col("__first") <= rank) & (rank <= F.col("__last"))

    # Between the values at two neighbouring places, which are one where the place is a whole number.
    places = {name: 1 + (F.col("__n") - 1) * F.lit(p) for name, p in shares.items()}
    ends = {(name, end): rank(place) for name, place in places.items() for end, rank in (("lo", F.floor), ("hi", F.ceil))}
    wanted = [covers(rank) for rank in ends.values()]
    found = ranked.where(reduce(or_, wanted)).groupBy(*g).agg(
        F.first("__n").alias("__n"),
        *[F.max(F.when(covers(rank), F.col("__v"))).alias(f"__{end}_{name}") for (name, end), rank in ends.items()])
    part = {name: place - F.floor(place) for name, place in places.items()}
    return found.select(*g, F.col("__n").alias("n"), *[
        (F.col(f"__lo_{name}") * (1 - part[name]) + F.col(f"__hi_{name}") * part[name]).alias(name) for name in shares])
