"""Field results with the quality-control evidence for or against them, and blanks that carry over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FAIL, FULL_HISTORY, PASS, DateWindow, QCRules
from aquaqc.functions.dates import filter_window, microseconds, sample_date
from aquaqc.functions.nulls import in_set
from aquaqc.functions.rules import impute_half_loq
from aquaqc.operators.asof import last_before
from aquaqc.operators.calibration import sensor_rule_table
from aquaqc.operators.chemistry import RESULT_KEYS, RESULT_TEXTS
from aquaqc.operators.dedup import keep_conflicts
from aquaqc.operators.joins import mark_matches, null_safe_join
from aquaqc.plans.calibration import latest_calibration
from aquaqc.plans.chemistry import screened_pairs
from aquaqc.session import fresh_folder, materialize
from aquaqc.sources.tables import LabTables
from aquaqc.sources.writers import read_written, write_table

QUALIFIED_COLUMNS = ["loc_id", "sample_num", "storet_num", "value", "text_value", "units", "lab_id", "pquant",
                     "entered_at", "replicate_status", "blank_status", "calibration_status", "conflicting", "qc_status"]


def worst(*verdicts: Column) -> Column:
    """'Fail' if any verdict is, else 'Pass' if any is, else NULL."""
    return F.least(*verdicts)  # 'Fail' sorts before 'Pass', and NULL is skipped


def replicate_evidence(screened: DataFrame, rules: QCRules) -> DataFrame:
    """The worst verdict of the replicates of each field result (loc_id, sample_num, storet_num)."""
    judged = screened.where(in_set(F.col("qc_type"), rules.replicate_types) & F.col("assoc_samp").isNotNull()
                            & F.col("qc_failed_overall").isin(PASS, FAIL))
    return judged.groupBy("loc_id", F.col("assoc_samp").alias("sample_num"), "storet_num").agg(
        F.min("qc_failed_overall").alias("replicate_status"))


def is_contaminated(rules: QCRules) -> Column:
    """Whether a blank's value reaches its LOQ; NULL without one."""
    return impute_half_loq(F.col("value"), F.col("pquant"), rules) >= F.col("pquant")


def blank_evidence(qc_results: DataFrame, rules: QCRules) -> DataFrame:
    """Whether the blanks of a station, analyte and day stayed below their LOQ."""
    blanks = qc_results.where(in_set(F.col("qc_type"), rules.blank_types) & F.col("pquant").isNotNull())
    return blanks.groupBy("loc_id", "storet_num", sample_date(F.col("qc_sample")).alias("sample_date")).agg(
        F.when(F.bool_or(is_contaminated(rules)), FAIL).otherwise(PASS).alias("blank_status"))


def calibration_evidence(latest: DataFrame, rules: QCRules) -> DataFrame:
    """The calibration status of each sampling day and sensor code."""
    codes = sensor_rule_table(latest.sparkSession, rules.sensors).select("sensor", "storet_num")
    return latest.join(F.broadcast(codes), "sensor").select(
        "sample_date", "storet_num", F.lit(rules.field_lab).alias("lab_id"), F.col("status").alias("calibration_status"))


def attach_sample_evidence(results: DataFrame, replicates: DataFrame, blanks: DataFrame) -> DataFrame:
    """Add the verdicts of replicates and blanks to field results, which have a ``sample_date``.

    Few station days have QC samples.  Only their results are moved to join the evidence; all
    others stay where they are.  Both tables of evidence are read twice, so they should be written.
    """
    day = ["loc_id", "storet_num", "sample_date"]
    days = replicates.withColumn("sample_date", sample_date(F.col("sample_num"))).select(*day).unionByName(
        blanks.select(*day))
    marked = mark_matches(results, days, day, "__near")
    near = null_safe_join(marked.where("__near"), replicates, RESULT_KEYS)
    near = null_safe_join(near, blanks, day)
    others = marked.where("not __near").withColumns(
        {verdict: F.lit(None).cast("string") for verdict in ("replicate_status", "blank_status")})
    return near.unionByName(others).drop("__near")


def qualified_field_results(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                            rules: QCRules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Every deduplicated field result with what its replicates, blanks and sensor calibration say of it.

    ``qc_status`` is 'Fail' if any of the three failed, and NULL where none was made.
    Each kind of evidence is reduced to one row for a key before it meets the results, so none
    multiplies them, and is written, so that Spark joins it by its size.  The result is
    written to ``out_dir``.
    """
    t = LabTables(spark, tables_dir)
    replicates = materialize(replicate_evidence(screened_pairs(spark, tables_dir, window, rules), rules), "replicates")
    blanks = materialize(blank_evidence(filter_window(t.qc_results, "qc_sample", window), rules), "blanks")
    calibrations = materialize(calibration_evidence(
        latest_calibration(spark, tables_dir, window, rules), rules), "calibrations")
    results = keep_conflicts(filter_window(t.results, "sample_num", window), RESULT_KEYS, RESULT_TEXTS,
                             flag="conflicting").withColumn("sample_date", sample_date(F.col("sample_num")))
    results = attach_sample_evidence(results, replicates, blanks)
    results = results.join(calibrations, ["sample_date", "storet_num", "lab_id"], "left")
    status = worst(F.col("replicate_status"), F.col("blank_status"), F.col("calibration_status"))
    qualified = results.withColumn("qc_status", status).select(*QUALIFIED_COLUMNS)
    path = out_dir or fresh_folder(spark, "qualified_field_results")
    write_table(qualified, path)
    return read_written(spark, path, qualified)


LAB_ANALYTE = ["lab_id", "storet_num"]
SLICE_MICROSECONDS = 30 * 86_400_000_000


def carried_over(qc_results: DataFrame, results: DataFrame, rules: QCRules) -> DataFrame:
    """Contaminated blanks whose lab last entered a high field result of the same analyte before them."""
    known = F.col("lab_id").isNotNull()
    at = microseconds(F.col("entered_at"))
    blanks = qc_results.where(known & in_set(F.col("qc_type"), rules.blank_types) & is_contaminated(rules)).groupBy(
        "loc_id", "qc_sample", "qc_type", *LAB_ANALYTE, "entered_at").agg(
        F.max(impute_half_loq(F.col("value"), F.col("pquant"), rules)).alias("blank_value")).withColumn("at", at)
    is_high = F.col("value") >= rules.band_factor * F.col("pquant")
    # The greatest high value, and of its samples the least.
    highest = F.min(F.when(is_high, F.struct((-F.col("value")).alias("less"), "sample_num"))).alias("high")
    entries = results.where(known).groupBy(*LAB_ANALYTE, "entered_at").agg(highest).select(
        *LAB_ANALYTE, at.alias("at"), F.struct(at.alias("at"), "entered_at", "high").alias("event"))
    found = last_before(blanks, entries, LAB_ANALYTE, SLICE_MICROSECONDS)
    return found.where(F.col("event.high").isNotNull()).select(
        "loc_id", "qc_sample", "qc_type", *LAB_ANALYTE, "entered_at", "blank_value",
        F.col("event.entered_at").alias("field_entered_at"), F.col("event.high.sample_num").alias("field_sample_num"),
        (-F.col("event.high.less")).alias("field_value"))


def blank_carryover(spark: SparkSession, tables_dir: str, rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Blanks that reach their LOQ right after a high field result of the same analyte at the same lab.

    The tables hold no time of analysis, so the order in which results were entered stands for it.
    """
    t = LabTables(spark, tables_dir)
    return carried_over(t.qc_results, t.results, rules)
