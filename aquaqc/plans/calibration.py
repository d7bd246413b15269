"""Calibration jobs: sampling days, required sensors, as-of calibration lookup and the sheet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FAIL, FULL_HISTORY, DateWindow, QCRules
from aquaqc.functions.dates import filter_window
from aquaqc.functions.rules import ratio
from aquaqc.operators import calibration as cal
from aquaqc.operators.chemistry import dedup_results
from aquaqc.operators.joins import null_safe_join
from aquaqc.sources.calibration_logs import calibration_checks, calibration_events, parse_sensor_logs, parse_standards
from aquaqc.session import fresh_folder, materialize
from aquaqc.sources.tables import LabTables
from aquaqc.sources.writers import read_written, write_table


@dataclass
class CalibrationRun:
    readings: DataFrame
    days: DataFrame
    required: DataFrame
    events: DataFrame
    latest: DataFrame
    sheet: DataFrame
    standards: DataFrame


def calibration_run(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                    rules: QCRules = DEFAULT_RULES) -> CalibrationRun:
    t = LabTables(spark, tables_dir)
    # The analyte code is part of the deduplication key, so keeping only sensor
    # codes before deduplicating is exact and shrinks the deduplicated set.
    sensor_rows = filter_window(t.results, "sample_num", window).where(
        F.col("storet_num").isin(cal.sensor_codes(rules)))
    # Written once, so that the readings are deduplicated once for all that reads them.
    readings = materialize(cal.sensor_readings(dedup_results(sensor_rows), rules), "readings")
    per_day = materialize(cal.day_codes(readings), "day_codes")
    days = cal.sampling_days(per_day, t.analytes)
    required = cal.required_sensors(per_day, cal.sensor_rule_table(spark, rules.sensors))
    lines = t.calibration_log_lines
    events = calibration_events(parse_sensor_logs(lines))
    latest = cal.latest_calibration(required, events)
    sheet = cal.calibration_sheet(days, latest, rules)
    return CalibrationRun(readings, days, required, events, latest, sheet, parse_standards(lines))


def scan_calibration_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the seven sensor calibration logs, headings skipped."""
    return parse_sensor_logs(LabTables(spark, tables_dir).calibration_log_lines)


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each sensor was from its standard when it was next calibrated.

    ``days_since_previous`` counts from the sensor's calibration day before.
    """
    lines = LabTables(spark, tables_dir).calibration_log_lines
    # At most one row for each sensor and calendar day.
    earlier = F.lag("cal_date").over(Window.partitionBy("sensor").orderBy("cal_date"))
    events = calibration_events(parse_sensor_logs(lines)).withColumn("previous", earlier)
    drift = F.col("initial") - F.col("standard")
    return calibration_checks(lines).join(events, ["sensor", "cal_date"]).select(
        "sensor", "line_no", "check", "cal_date", "initial", "standard", drift.alias("drift"),
        F.when(F.col("standard") != 0, 100 * drift / F.col("standard")).alias("drift_pct"),
        F.date_diff("cal_date", "previous").cast("bigint").alias("days_since_previous"))


def scan_standards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two standards sheets in long form, cells passed through unchanged."""
    return parse_standards(LabTables(spark, tables_dir).calibration_log_lines)


def calibration_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dated calibration events per sensor."""
    return calibration_events(scan_calibration_logs(spark, tables_dir))


def filter_sensor_readings(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                           rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicated field sonde readings of the calibrated sensor codes, with their day."""
    return calibration_run(spark, tables_dir, window, rules).readings


def sampling_days(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                  rules: QCRules = DEFAULT_RULES) -> DataFrame:
    return calibration_run(spark, tables_dir, window, rules).days.drop("codes")


def required_sensors(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                     rules: QCRules = DEFAULT_RULES) -> DataFrame:
    return calibration_run(spark, tables_dir, window, rules).required


def latest_calibration(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                       rules: QCRules = DEFAULT_RULES) -> DataFrame:
    return calibration_run(spark, tables_dir, window, rules).latest


def calibration_tracking(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                         rules: QCRules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """The calibration sheet: one row per sampling day with each sensor's date and status.

    Writes it to ``out_dir`` together with its parts: the main sheet, the lake profile days and
    the standards as they are in the logs.
    """
    run = calibration_run(spark, tables_dir, window, rules)
    root = (out_dir or fresh_folder(spark, "calibration_tracking")).rstrip("/")
    write_table(run.sheet, f"{root}/calibration_tracking")
    sheet = read_written(spark, f"{root}/calibration_tracking", run.sheet)
    for name, part in calibration_parts(sheet, run.standards).items():
        write_table(part, f"{root}/{name}")
    return sheet


def calibration_parts(sheet: DataFrame, standards: DataFrame) -> dict[str, DataFrame]:
    """The tables that go with the calibration sheet, by name."""
    return {
        "main_calibration_sheet": sheet.where("not is_profile"),
        "lake_profile_days": sheet.where("is_profile"),
        "scan_standards": standards,
    }


def lake_profile_days(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                      rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Sheet rows of days on which only dissolved oxygen was read."""
    return calibration_run(spark, tables_dir, window, rules).sheet.where("is_profile")


def calibration_compliance_by_sensor(spark: SparkSession, tables_dir: str,
                                     window: DateWindow = FULL_HISTORY,
                                     rules: QCRules = DEFAULT_RULES) -> DataFrame:
    latest = latest_calibration(spark, tables_dir, window, rules)
    agg = latest.groupBy("sensor", F.year("sample_date").cast("bigint").alias("year")).agg(
        F.count(F.lit(1)).alias("required"),
        F.count_if(F.col("status") == "Pass").alias("passed"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
    )
    return agg.withColumn("pass_ratio", ratio(F.col("passed"), F.col("required")))


def sensor_days_missing_calibration(spark: SparkSession, tables_dir: str,
                                    window: DateWindow = FULL_HISTORY,
                                    rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Stations and days whose sensor readings lack a valid calibration."""
    run = calibration_run(spark, tables_dir, window, rules)
    failed = run.latest.where(F.col("status") == FAIL).select("sample_date", "sensor")
    rule_table = cal.sensor_rule_table(spark, rules.sensors).select("storet_num", "sensor")
    per_sensor = run.readings.join(F.broadcast(rule_table), "storet_num").select(
        "sample_date", "sensor", "loc_id")
    hit = per_sensor.join(failed, ["sample_date", "sensor"], "left_semi")
    counts = hit.groupBy("sample_date", "sensor", "loc_id").agg(F.count(F.lit(1)).alias("readings"))
    last = cal.last_calibration_before(failed, run.events)
    return null_safe_join(counts, last, ["sample_date", "sensor"], "left").select(
        "sample_date", "sensor", "loc_id", "readings", "last_calibration")


def calibration_gaps(latest: DataFrame) -> DataFrame:
    """Runs of consecutive required sampling days without a valid calibration, per sensor and year.

    Islands are found with two row numbers over each sensor's days; a sensor's
    rows are one per sampling day, so a window holds at most the calendar days
    of the history.
    """
    year = F.year("sample_date")
    by_sensor = Window.partitionBy("sensor", year).orderBy("sample_date")
    by_status = Window.partitionBy("sensor", year, "status").orderBy("sample_date")
    islands = latest.select(
        "sensor", "sample_date", "status",
        (F.row_number().over(by_sensor) - F.row_number().over(by_status)).alias("island"))
    return islands.where(F.col("status") == FAIL).groupBy("sensor", year, "island").agg(
        F.min("sample_date").alias("run_start"), F.max("sample_date").alias("run_end"),
        F.count(F.lit(1)).alias("failed_days")).select("sensor", "run_start", "run_end", "failed_days")


def sensor_calibration_gaps(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                            rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Per sensor and year: failed sampling days, the number of runs of consecutive failed
    days, and the longest run with its first and last day.  A run ends with its year."""
    runs = calibration_gaps(latest_calibration(spark, tables_dir, window, rules)).withColumn(
        "year", F.year("run_start").cast("bigint"))
    longest = Window.partitionBy("sensor", "year").orderBy(
        F.desc("failed_days"), F.asc("run_start"))
    ranked = runs.withColumns({
        "rank": F.row_number().over(longest),
        "failed_total": F.sum("failed_days").over(Window.partitionBy("sensor", "year")),
        "runs": F.count(F.lit(1)).over(Window.partitionBy("sensor", "year")),
    })
    return ranked.where(F.col("rank") == 1).select(
        "sensor", "year", F.col("failed_total").alias("failed_days"), "runs",
        F.col("failed_days").alias("longest_run_days"),
        F.col("run_start").alias("longest_run_start"), F.col("run_end").alias("longest_run_end"))
