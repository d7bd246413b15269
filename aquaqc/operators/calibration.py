"""Sensor calibration tracking.

For every day with field sensor readings, each sensor whose codes were read
that day must have a calibration no older than its allowed age and not after
the day.  The lookup is a backward as-of join with a tolerance, written as an
equi-join: each required (day, sensor) expands to the candidate days inside
its tolerance, which are then matched exactly against the calibration events.
The expansion is bounded by the largest allowed age, so neither side needs to
be broadcast and no key gathers a whole sensor's history in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaqc.config import FAIL, PASS, PROFILE_CODES, QCRules, SensorRule
from aquaqc.functions.dates import sample_date
from aquaqc.functions.rules import trim_whitespace
from aquaqc.operators.joins import null_safe_join


def sensor_codes(rules: QCRules) -> list[str]:
    return [c for r in rules.sensors for c in r.codes]


def sensor_rule_table(spark: SparkSession, sensors: Sequence[SensorRule]) -> DataFrame:
    """(sensor, storet_num, max_age_days): one row per code, a fixed-size table."""
    schema = T.StructType([
        T.StructField("sensor", T.StringType(), False),
        T.StructField("storet_num", T.StringType(), False),
        T.StructField("max_age_days", T.LongType(), False),
    ])
    rows = [(r.sensor, c, r.max_age_days) for r in sensors for c in r.codes]
    return spark.createDataFrame(rows, schema)


def sensor_readings(field_results: DataFrame, rules: QCRules) -> DataFrame:
    """Field sonde readings (lab exactly 'FIELD') of the calibrated sensor codes, with their day."""
    return field_results.where(
        (F.col("lab_id") == rules.field_lab) & F.col("storet_num").isin(sensor_codes(rules))
    ).withColumn("sample_date", sample_date(F.col("sample_num")))


def _sorted_text(values: Column) -> Column:
    return F.array_join(F.array_sort(values), ", ")


def day_codes(readings: DataFrame) -> DataFrame:
    """Distinct (sample_date, storet_num) pairs read: at most calendar days times sensor codes."""
    return readings.select("sample_date", "storet_num").distinct()


def sampling_days(per_day: DataFrame, analytes: DataFrame) -> DataFrame:
    """One row per day: sorted distinct parameter names and codes read that day.

    ``per_day`` holds the distinct (sample_date, storet_num) pairs.  The sets
    are bounded by the number of sensor codes, so collecting them per day is
    safe; ``codes`` keeps the code set as an array for later tests.
    """
    names = analytes.select("storet_num", trim_whitespace(F.col("anl_short")).alias("name"))
    named = null_safe_join(per_day, names, ["storet_num"], "left")
    days = named.groupBy("sample_date").agg(
        F.collect_set("name").alias("names"), F.collect_set("storet_num").alias("codes"))
    return days.select(
        "sample_date",
        _sorted_text(F.col("names")).alias("collected_parameters"),
        _sorted_text(F.col("codes")).alias("storet_collected"),
        F.array_sort("codes").alias("codes"),
    )


def is_profile_day(codes: Column) -> Column:
    """True when every code read that day is a dissolved-oxygen code."""
    return F.size(F.array_except(codes, F.array(*[F.lit(c) for c in PROFILE_CODES]))) == 0


def required_sensors(per_day: DataFrame, rule_table: DataFrame) -> DataFrame:
    """(sample_date, sensor, max_age_days) for sensors with a reading that day."""
    return per_day.join(F.broadcast(rule_table), "storet_num").select(
        "sample_date", "sensor", "max_age_days").distinct()


def latest_calibration(required: DataFrame, events: DataFrame) -> DataFrame:
    """Latest calibration date within [day - max_age, day] per required (day, sensor)."""
    candidates = required.select(
        "sample_date", "sensor",
        F.explode(F.sequence(F.date_sub("sample_date", F.col("max_age_days").cast("int")),
                             F.col("sample_date"))).alias("cal_date"),
    )
    hits = candidates.join(events, ["sensor", "cal_date"]).groupBy("sample_date", "sensor").agg(
        F.max("cal_date").alias("cal_date"))
    found = required.join(hits, ["sample_date", "sensor"], "left")
    return found.select(
        "sample_date", "sensor", "cal_date",
        F.when(F.col("cal_date").isNotNull(), F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
    )


def calibration_sheet(days: DataFrame, latest: DataFrame, rules: QCRules) -> DataFrame:
    """One row per sampling day with each sensor's calibration date and status.

    Status is 'Pass' when a valid calibration was found, 'Fail' when the sensor
    was required and none was found, and NULL when the sensor was not used.
    """
    aggs = []
    for r in rules.sensors:
        is_s = F.col("sensor") == r.sensor
        aggs.append(F.max(F.when(is_s, F.col("cal_date"))).alias(f"{r.sensor}_cal_date"))
        aggs.append(F.max(is_s).alias(f"{r.sensor}_required"))
    per_day = latest.groupBy("sample_date").agg(*aggs)
    sheet = days.join(per_day, "sample_date", "left")
    cols = [F.col("sample_date"), F.col("collected_parameters"), F.col("storet_collected")]
    for r in rules.sensors:
        cal = F.col(f"{r.sensor}_cal_date")
        req = F.coalesce(F.col(f"{r.sensor}_required"), F.lit(False))
        cols.append(cal.alias(f"{r.sensor}_cal_date"))
        cols.append(
            F.when(cal.isNotNull(), F.lit(PASS)).when(req, F.lit(FAIL)).alias(f"{r.sensor}_status"))
    cols.append(is_profile_day(F.col("codes")).alias("is_profile"))
    return sheet.select(*cols)


def last_calibration_before(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Greatest calibration date strictly before each probe's day, per (sample_date, sensor).

    Probes and events stand in one row of days for each sensor, at most one row
    of each kind a day, along which the last calibration is carried forward.
    """
    days = probes.select("sensor", F.col("sample_date").alias("day"), F.lit(None).cast("date").alias("event")).union(
        events.select("sensor", F.col("cal_date").alias("day"), F.col("cal_date").alias("event")))
    earlier = Window.partitionBy("sensor").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("last_calibration", F.max("event").over(earlier))
    return carried.where(F.col("event").isNull()).select(
        F.col("day").alias("sample_date"), "sensor", "last_calibration")
