"""Laboratories whose results drift away from those of others on the same samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FULL_HISTORY, DateWindow, QCRules
from aquaqc.functions.dates import sample_date
from aquaqc.functions.nulls import in_set
from aquaqc.plans.chemistry import screened_pairs

SLACK = 0.5  # standard deviations a day that don't count as drift
ALARM = 10.0  # summed standard deviations that do
DECIMALS = 9


def signed_differences(screened: DataFrame, rules: QCRules) -> DataFrame:
    """(lab_id, storet_num, day, diff): how far each lab was above the other on samples that both measured."""
    enough = rules.band_factor * F.col("qc_loq")
    q, f = F.abs("qc_value"), F.abs("field_value")
    a, b = F.col("qc_lab_id"), F.col("field_lab_id")
    compared = screened.where(
        in_set(F.col("qc_type"), rules.replicate_types) & (F.col("units_qc") == F.col("units_field"))
        & (q >= enough) & (f >= enough) & (a != b)
        & (F.upper(a) != rules.field_lab) & (F.upper(b) != rules.field_lab))
    diff = F.when(q < f, -F.col("rpd")).otherwise(F.col("rpd"))
    return compared.select("storet_num", sample_date(F.col("qc_sample")).alias("day"), F.inline(F.array(
        F.struct(a.alias("lab_id"), diff.alias("diff")), F.struct(b.alias("lab_id"), (-diff).alias("diff")))))


def first_alarm(days: Column, spread: Column) -> Column:
    """When a cumulative sum of daily differences first left its bounds, and on which side.

    ``days`` is an array of (day, x) in order.  The two sums begin at zero and never fall below it.
    """
    def state(high: Column, low: Column, day: Column, direction: Column) -> Column:
        return F.struct(high.alias("high"), low.alias("low"), day.alias("day"), direction.alias("direction"))

    def step(sums: Column, today: Column) -> Column:
        high = F.greatest(F.lit(0.0), sums["high"] + today["x"] / spread - SLACK)
        low = F.greatest(F.lit(0.0), sums["low"] - today["x"] / spread - SLACK)
        side = F.when(high > ALARM, "high").when(low > ALARM, "low")
        return F.when(sums["day"].isNotNull(), sums).otherwise(
            state(high, low, F.when(side.isNotNull(), today["day"]), side))

    none = F.lit(None)
    return F.aggregate(days, state(F.lit(0.0), F.lit(0.0), none.cast("date"), none.cast("string")), step)


def drifting(differences: DataFrame) -> DataFrame:
    """One row for each lab and analyte, from at most one difference for each day of the calendar."""
    by_day = differences.groupBy("lab_id", "storet_num", "day").agg(F.avg("diff").alias("x"))
    series = by_day.groupBy("lab_id", "storet_num").agg(
        F.count(F.lit(1)).alias("days"), F.round(F.avg("x"), DECIMALS).alias("mean_diff"),
        F.stddev_samp("x").alias("spread"), F.array_sort(F.collect_list(F.struct("day", "x"))).alias("by_day"))
    alarm = F.when(F.round("spread", DECIMALS) > 0, first_alarm(F.col("by_day"), F.col("spread")))
    return series.withColumn("alarm", alarm).select(
        "lab_id", "storet_num", "days", "mean_diff", F.col("alarm.day").alias("first_alarm"), "alarm.direction")


def lab_drift(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
              rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Labs that measure higher or lower than others, and the day on which that became certain."""
    return drifting(signed_differences(screened_pairs(spark, tables_dir, window, rules), rules))
