"""Long-term levels of water quality: statistics, trends, shifts, and stations that stand out.

Trends are found by the seasonal Kendall test: levels are compared within one calendar
month only, so the seasons do not pass for a trend.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FULL_HISTORY, DateWindow, QCRules
from aquaqc.functions.dates import sample_date
from aquaqc.functions.rules import impute_half_loq
from aquaqc.operators.joins import null_safe_join
from aquaqc.operators.neighbours import neighbours
from aquaqc.operators.nondetects import product_limit
from aquaqc.operators.stats import exact_median, exact_quantiles
from aquaqc.plans.audits import coordinates
from aquaqc.plans.chemistry import dedup_results
from aquaqc.session import materialize
from aquaqc.sources.tables import LabTables

SERIES = ("loc_id", "storet_num", "units")
SHIFT_CHANCE = 0.05  # at most this likely without a shift
DECIMALS = 9  # to which levels are rounded before they are compared


def nondetect_statistics(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                         rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Mean and median of every analyte at every station, with non-detects only known to lie below their LOQ."""
    is_micro = F.col("units") == rules.micro_unit
    x = F.coalesce("value", "pquant")
    rows = dedup_results(spark, tables_dir, window).select(
        "loc_id", "storet_num", F.when(is_micro, rules.milli_unit).otherwise(F.col("units")).alias("units"),
        F.round(F.when(is_micro, x / rules.unit_divisor).otherwise(x), DECIMALS).alias("x"),
        F.col("value").isNotNull().alias("detected")).where("loc_id is not null and x is not null")
    return product_limit(rows, SERIES)


def monthly_levels(results: DataFrame, rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """The median of each series in each sampling month, with non-detects at half their LOQ."""
    return exact_median(comparable_values(results, rules), [*SERIES, "year", "month"], "value", "level").withColumn(
        "level", F.round("level", DECIMALS))


def comparable_values(results: DataFrame, rules: QCRules, *more: str) -> DataFrame:
    """Series, year, month and ``value`` of each result, with non-detects at half their LOQ and one unit of mass."""
    day = sample_date(F.col("sample_num"))
    value = impute_half_loq(F.col("value"), F.col("pquant"), rules)
    is_micro = F.col("units") == rules.micro_unit
    return results.select(
        "loc_id", "storet_num", F.when(is_micro, rules.milli_unit).otherwise(F.col("units")).alias("units"),
        F.year(day).alias("year"), F.month(day).alias("month"),
        F.when(is_micro, value / rules.unit_divisor).otherwise(value).alias("value"), *more,
    ).where("loc_id is not null and value is not null")


def seasonal_kendall(levels: DataFrame) -> DataFrame:
    """Trend statistics of each series from its levels by ``year`` and ``month``.

    A list has one level for each year at most, so it stays short however many
    results a series has.
    """
    years = F.array_sort(F.collect_list(F.struct("year", "level")))
    months = levels.groupBy(*SERIES, "month").agg(years.alias("levels"))
    n = F.size("levels").cast("long")
    slopes = F.flatten(F.transform("levels", lambda a, i: F.transform(
        F.slice("levels", i + 2, F.size("levels")),
        lambda b: (b["level"] - a["level"]) / (b["year"] - a["year"]))))
    alike = F.transform("levels", lambda a: F.size(F.filter("levels", lambda b: b["level"] == a["level"])))
    zero = F.lit(0).cast("long")
    months = months.select(
        *SERIES, F.transform("levels", lambda a: a["year"]).alias("years"), slopes.alias("slopes"),
        (n * (n - 1) * (2 * n + 5) - F.aggregate(alike, zero, lambda sum_, t: sum_ + (t - 1) * (2 * t + 5))
         ).alias("spread"))
    rising = F.aggregate("slopes", zero, lambda sum_, x: sum_ + F.signum(x).cast("long"))
    series = months.groupBy(*SERIES).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("years")))).cast("long").alias("years"),
        F.sum(rising).alias("s"), (F.sum("spread") / 18).alias("variance"),
        F.array_sort(F.flatten(F.collect_list("slopes"))).alias("slopes"))
    pairs = F.size("slopes")
    middle = (F.get("slopes", F.floor((pairs - 1) / 2).cast("int"))
              + F.get("slopes", F.floor(pairs / 2).cast("int"))) / 2
    z = F.when(F.col("variance") > 0, (F.col("s") - F.signum("s")) / F.sqrt("variance"))
    return series.select(*SERIES, "years", "s", "variance", z.alias("z"),
                         F.round(middle, DECIMALS).alias("slope"))


def seasonal_trends(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                    rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Rising and falling trends of every analyte at every station, free of seasonal effects.

    ``s`` counts rises less falls between the same months of different years,
    ``z`` is its size against chance and ``slope`` the median change a year.
    """
    return seasonal_kendall(monthly_levels(dedup_results(spark, tables_dir, window), rules))


def split_at_shifts(months: np.ndarray, levels: np.ndarray) -> list[tuple[int, float, float, int, float]]:
    """(first month after, level before, level after, U, p) of each lasting change of a series.

    Pettitt's test finds the cut at which most later levels are on one side of the earlier ones.
    If chance hardly gives as many, the series is split there, and both parts are searched likewise.
    ``months`` count from any January.
    """
    seasons = months % 12
    usual = {s: np.median(levels[seasons == s]) for s in set(seasons.tolist())}
    x = np.round(levels - [usual[s] for s in seasons.tolist()], DECIMALS)
    found, runs = [], [(0, len(x))]
    while runs:
        start, end = runs.pop()
        n = end - start
        if n < 2:
            continue
        # rises less falls from each level to all others; those within a side cancel out
        balance = np.array([np.sign(x[start:end] - x[i]).sum() for i in range(start, end)])
        across = np.cumsum(balance)[:-1].astype(int)
        cut = int(np.abs(across).argmax())
        u = int(across[cut])
        p = 2 * math.exp(-6 * u * u / (n ** 3 + n ** 2))
        if p < SHIFT_CHANCE:
            cut += start + 1
            before, after = (round(float(np.median(part)), DECIMALS) for part in (levels[start:cut], levels[cut:end]))
            found.append((int(months[cut]), before, after, u, p))
            runs += [(start, cut), (cut, end)]
    return found


SHIFTS = "array<struct<month: int, level_before: double, level_after: double, u: bigint, p: double>>"


def find_shifts(months: pd.Series, levels: pd.Series) -> pd.Series:
    names = ("month", "level_before", "level_after", "u", "p")
    return pd.Series([[dict(zip(names, s)) for s in split_at_shifts(m, x)] for m, x in zip(months, levels)], dtype=object)


def level_shifts(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                 rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Months in which the level of an analyte at a station changed abruptly and lastingly.

    A series has at most one level for each month of the calendar, so it fits one row.
    """
    levels = monthly_levels(dedup_results(spark, tables_dir, window), rules)
    month = (F.col("year") * 12 + F.col("month") - 1).alias("month")
    series = levels.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct(month, "level"))).alias("levels"))
    shifts = series.select(*SERIES, F.inline(F.pandas_udf(find_shifts, SHIFTS)("levels.month", "levels.level")))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return shifts.select(*SERIES, first_day.alias("shift_month"), "level_before", "level_after", "u", "p")


def compare_neighbours(levels: DataFrame, near: DataFrame) -> DataFrame:
    """How often each series was above or below the median of the same months at neighbouring stations.

    ``near`` has pairs of loc_id and neighbour.  A median is taken over the neighbours of one
    station, however many results they have.
    """
    same = ["neighbour", "storet_num", "units", "year", "month"]
    others = levels.withColumnsRenamed({"loc_id": "neighbour", "level": "other"})
    met = null_safe_join(levels.join(near, "loc_id"), others, same, "inner")
    months = met.groupBy(*SERIES, "year", "month", "level").agg(
        F.round(F.median("other"), DECIMALS).alias("around"), F.collect_set("neighbour").alias("neighbours"))
    above, below = (F.count_if(test) for test in (F.col("level") > F.col("around"), F.col("level") < F.col("around")))
    apart = F.col("above") + F.col("below")
    return months.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("months"),
        F.size(F.array_distinct(F.flatten(F.collect_set("neighbours")))).cast("bigint").alias("neighbours"),
        above.alias("above"), below.alias("below"),
        F.round(F.median(F.col("level") - F.col("around")), DECIMALS).alias("median_difference")).withColumn(
        "z", F.when(apart > 0, (F.col("above") - F.col("below")) / F.sqrt(apart)))


def neighbour_disagreement(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                           rules: QCRules = DEFAULT_RULES, within_km: float = 25.0) -> DataFrame:
    """Stations whose levels are persistently higher or lower than those around them in the same months."""
    levels = materialize(monthly_levels(dedup_results(spark, tables_dir, window), rules), "monthly_levels")
    near = neighbours(coordinates(LabTables(spark, tables_dir).locations), within_km).drop("km")
    return compare_neighbours(levels, near)


def outside_history(values: DataFrame, least_history: int, fence: float) -> DataFrame:
    """Rows far outside the quartiles of their series in all earlier years.

    Values are counted by year first, and each count is listed for the later years in which
    the series has rows, so no year is compared row by row with those before.
    """
    counts = values.groupBy(*SERIES, "year", "value").agg(F.count(F.lit(1)).alias("rows"))
    years = values.groupBy(*SERIES).agg(F.collect_set("year").alias("years"))
    later = F.filter("years", lambda y: y > F.col("year"))
    history = null_safe_join(counts, years, SERIES, "inner").select(*SERIES, F.explode(later).alias("year"), "value", "rows")
    bounds = exact_quantiles(history, [*SERIES, "year"], "value", {"q1": 0.25, "q3": 0.75}, "rows").where(
        F.col("n") >= least_history)
    width = fence * (F.col("q3") - F.col("q1"))
    bounds = bounds.select(*SERIES, "year", F.col("n").alias("history"), F.round(F.col("q1") - width, DECIMALS).alias("low"),
                           F.round(F.col("q3") + width, DECIMALS).alias("high"))
    return null_safe_join(values, bounds, [*SERIES, "year"], "inner").where("value < low or value > high")


def unusual_results(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                    rules: QCRules = DEFAULT_RULES, least_history: int = 20, fence: float = 3.0) -> DataFrame:
    """Field results more than ``fence`` quartile distances outside everything usual at their station before.

    A series is judged from the year in which it has ``least_history`` results of earlier years.
    """
    results = dedup_results(spark, tables_dir, window)
    values = materialize(comparable_values(results, rules, "sample_num", "lab_id").withColumn(
        "value", F.round("value", DECIMALS)), "comparable_values")
    return outside_history(values, least_history, fence).select(
        "loc_id", "sample_num", "storet_num", "units", "lab_id", "value", "history", "low", "high")
