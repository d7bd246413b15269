"""Statistics of values of which many are known only to lie below a limit.

The product-limit estimate works down from the greatest value: a detected value takes its
share of what may still lie at or below it, and a limit only says that one more value
does.  No value is made up for a non-detect.

Results are reduced to counts by value, which merge across tasks.  The counts are cut into
ranges of values; what lies below and above a range comes from its totals, so no task needs
a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaqc.operators.joins import null_safe_join
from aquaqc.session import materialize


def _with_other_slices(rows: DataFrame, groups: Sequence[str], total: Column, merge, order: Column,
                       none: Column) -> DataFrame:
    """Add ``beyond``: the merged totals of the group's slices that come earlier in ``order``."""
    earlier = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*groups, "slice").agg(total.alias("total")).select(
        *groups, "slice", F.coalesce(merge("total").over(earlier), none).alias("beyond"))
    return null_safe_join(rows, totals, [*groups, "slice"], "inner")


def product_limit(values: DataFrame, groups: Sequence[str], slices: int | None = None) -> DataFrame:
    """``n``, ``nondetects``, ``mean`` and ``median`` of each group.

    ``values`` has a row for each result: ``x``, which is its value or the limit that it lies
    below, and whether it is ``detected``.  Both estimates are NULL without detects, and the
    median also where half of the values may lie below all detects.  What may lie below them
    counts for the mean as the least limit.
    """
    slices = slices or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy(*groups, "x").agg(F.count(F.lit(1)).alias("n"), F.count_if("detected").alias("detects"))
    # Written, because the ranges are drawn from a sample and must be the same for each use.
    sliced = materialize(counts.repartitionByRange(slices, *groups, "x").withColumn(
        "slice", F.spark_partition_id()), "values_by_range")
    by_range = Window.partitionBy(*groups, "slice")
    below = by_range.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.col("beyond") + F.sum("n").over(below)
    steps = _with_other_slices(sliced, groups, F.sum("n"), F.sum, F.asc("slice"), F.lit(0)).withColumn(
        "share", F.col("detects") / at_risk).drop("beyond")
    steps = materialize(steps, "product_limit_steps")
    above = by_range.orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce(F.product(1 - F.col("share")).over(above), F.lit(1.0))
    steps = _with_other_slices(steps, groups, F.product(1 - F.col("share")), F.product, F.desc("slice"), F.lit(1.0))
    steps = steps.withColumn("left", F.col("beyond") * left)  # how much lies at x or below
    is_detect = F.col("detects") > 0
    found = steps.groupBy(*groups).agg(
        F.sum("n").alias("n"), (F.sum("n") - F.sum("detects")).alias("nondetects"),
        F.sum(F.when(is_detect, F.col("x") * F.col("left") * F.col("share"))).alias("sum"),
        F.min(F.col("left") * (1 - F.col("share"))).alias("rest"),
        F.min(F.when(F.col("n") > F.col("detects"), F.col("x"))).alias("least_limit"),
        F.min(F.when(is_detect & (F.round("left", 9) >= 0.5), F.col("x"))).alias("middle"))
    below_all = F.when(F.col("rest") > 0, F.col("rest") * F.col("least_limit")).otherwise(F.lit(0.0))
    return found.select(*groups, "n", "nondetects", (F.col("sum") + below_all).alias("mean"),
                        F.when(F.round("rest", 9) < 0.5, F.col("middle")).alias("median"))
