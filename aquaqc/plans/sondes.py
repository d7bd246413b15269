"""Field readings against the calibrations of the very sonde that took them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FAIL, FULL_HISTORY, PASS, DateWindow, QCRules
from aquaqc.operators.asof import last_before
from aquaqc.operators.calibration import sensor_rule_table
from aquaqc.operators.joins import null_safe_join
from aquaqc.plans.calibration import filter_sensor_readings
from aquaqc.session import fresh_folder
from aquaqc.sources.tables import LabTables
from aquaqc.sources.writers import read_written, write_table

SONDE_SENSOR = ["sonde_id", "sensor"]
SLICE_DAYS = 366
STATUS_COLUMNS = ["loc_id", "sample_num", "storet_num", "value", "sample_date", "sensor", "sonde_id", "cal_date",
                  "status", "next_cal_at", "next_drift_pct"]


def sonde_of_sample(visits: DataFrame) -> DataFrame:
    """The sonde of each (loc_id, sample_num), where the visits name exactly one."""
    return visits.groupBy("loc_id", "sample_num").agg(
        F.min("sonde_id").alias("sonde_id"), F.max("sonde_id").alias("other")).where("sonde_id = other").drop("other")


def around_days(probes: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Add the last calibration day up to ``sample_date`` and the first calibration of a later day.

    ``probes`` has one row for each sonde, sensor and day; the first calibration is
    the struct ``next`` of its time, id and readings.
    """
    day = F.unix_date(F.to_date("calibrated_at"))
    first = F.min(F.struct("calibrated_at", "cal_id", "initial_reading", "standard_value")).alias("first")
    by_day = calibrations.where(F.col("calibrated_at").isNotNull()).groupBy(*SONDE_SENSOR, day.alias("day")).agg(first)
    past = by_day.select(*SONDE_SENSOR, F.col("day").alias("at"), F.struct(F.col("day").alias("at")).alias("event"))
    future = by_day.select(*SONDE_SENSOR, (-F.col("day")).alias("at"),
                           F.struct((-F.col("day")).alias("at"), "first").alias("event"))
    probe_day = F.unix_date("sample_date")
    found = last_before(probes.withColumn("at", probe_day + 1), past, SONDE_SENSOR, SLICE_DAYS)
    found = found.withColumn("cal_date", F.date_from_unix_date("event.at")).drop("event", "at")
    found = last_before(found.withColumn("at", -probe_day), future, SONDE_SENSOR, SLICE_DAYS)
    return found.withColumn("next", F.col("event.first")).drop("event", "at")


def check_readings(readings: DataFrame, visits: DataFrame, calibrations: DataFrame, rules: QCRules) -> DataFrame:
    """Judge each reading by the last calibration of its sonde and sensor, and show how the next one went."""
    sensors = F.broadcast(sensor_rule_table(readings.sparkSession, rules.sensors))
    with_sonde = null_safe_join(readings, sonde_of_sample(visits), ["loc_id", "sample_num"]).join(sensors, "storet_num")
    probes = with_sonde.where(F.col("sonde_id").isNotNull()).select(*SONDE_SENSOR, "sample_date").distinct()
    found = around_days(probes, calibrations)
    current = F.col("cal_date") >= F.date_sub("sample_date", F.col("max_age_days").cast("int"))
    initial, standard = F.col("next.initial_reading"), F.col("next.standard_value")
    return (with_sonde.join(found, [*SONDE_SENSOR, "sample_date"], "left")
            .withColumn("cal_date", F.when(current, F.col("cal_date")))
            .withColumn("status", F.when(F.col("cal_date").isNotNull(), PASS).when(F.col("sonde_id").isNotNull(), FAIL))
            .withColumn("next_cal_at", F.col("next.calibrated_at"))
            .withColumn("next_drift_pct", F.when(standard != 0, 100 * (initial - standard) / standard))
            .select(*STATUS_COLUMNS))


def sonde_reading_calibration(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                              rules: QCRules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Every field reading with the calibrations of its sonde before and after it.

    ``status`` is 'Fail' where the sonde's sensor had no calibration of the allowed age; it is
    NULL where the visits don't tell which sonde was used.  The readings are written to
    ``out_dir``, those that failed to a folder of their own (``failed=true``).
    """
    t = LabTables(spark, tables_dir)
    readings = filter_sensor_readings(spark, tables_dir, window, rules)
    checked = check_readings(readings, t.sonde_visits, t.sonde_calibrations, rules).withColumn(
        "failed", F.coalesce(F.col("status") == FAIL, F.lit(False)))
    path = out_dir or fresh_folder(spark, "sonde_reading_calibration")
    write_table(checked, path, ["failed"])
    return read_written(spark, path, checked).select(*STATUS_COLUMNS)
