"""Chemistry QC jobs: from the lab tables to screened pairs and their summaries.

Every job takes a Spark session and the folder holding the lab tables, plus a
sampling-day window (default: the full monitoring history) and the rule set.
The pairs, which are as many as the QC results, are written once when a job is
built; the DataFrame that it returns reads them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquaqc.config import (
    DEFAULT_RULES, FAIL, FULL_HISTORY, PASS, REPORT_GROUPS, RPD_STAT_GROUPS, DateWindow, QCRules,
)
from aquaqc.functions.dates import filter_window, sample_date
from aquaqc.functions.nulls import in_set, nulls_last_key, value_identity
from aquaqc.functions.rules import ratio
from aquaqc.operators import chemistry as chem
from aquaqc.operators.joins import null_safe_join
from aquaqc.operators.stats import exact_median
from aquaqc.operators.summaries import (
    fail_rates, report_rows, status_distribution as verdict_shares, verdict_counts,
    with_fail_ratio, worst_first,
)
from aquaqc.session import materialize
from aquaqc.sources.tables import LabTables
from aquaqc.stage_counts import count_screened, count_stages, record_counts


@dataclass
class ChemistryRun:
    """The stages of one chemistry run."""

    qc_results: DataFrame
    qc_samples: DataFrame
    results: DataFrame
    analytes: DataFrame
    raw_pairs: DataFrame
    pairs: DataFrame
    graded: DataFrame
    screened: DataFrame


def build_chemistry(qc_results: DataFrame, qc_samples: DataFrame, results: DataFrame,
                    analytes: DataFrame, window: DateWindow = FULL_HISTORY,
                    rules: QCRules = DEFAULT_RULES) -> ChemistryRun:
    """The chemistry plan over given inputs: window, deduplicate, pair, screen."""
    qc = filter_window(qc_results, "qc_sample", window)
    res = filter_window(results, "sample_num", window)
    return pair_and_screen(qc, qc_samples, res, chem.partner_rows(res, qc, qc_samples), analytes, rules)


def pair_and_screen(qc: DataFrame, qc_samples: DataFrame, results: DataFrame, partner_rows: DataFrame,
                    analytes: DataFrame, rules: QCRules) -> ChemistryRun:
    """The chemistry plan over windowed rows, from the field results that ``qc`` may pair with.

    ``partner_rows`` may have more keys than ``qc`` looks up, so several runs can share them.
    """
    partners = chem.dedup_results(partner_rows)
    # The pairs are QC-sized and read several times by later stages, so they are written once.
    raw = materialize(chem.raw_pairs(qc, qc_samples, partners, analytes, rules), "raw_pairs")
    pairs = materialize(chem.dedup_pairs(raw, rules), "pairs")
    graded = chem.grade_pairs(pairs, rules)
    screened = chem.route_groups(chem.override_nitrogen(graded, rules), rules)
    return ChemistryRun(qc, qc_samples, results, analytes, raw, pairs, graded, screened)


def entered_by(rows: DataFrame, time: dt.datetime) -> DataFrame:
    """Lab rows entered at or before ``time``: the state of the database at that moment."""
    # As text, so that no time zone shifts it.
    return rows.where(F.col("entered_at") <= F.lit(time.isoformat(" ")).cast("timestamp_ntz"))


def chemistry_run(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                  rules: QCRules = DEFAULT_RULES, entered_before: dt.datetime | None = None
                  ) -> ChemistryRun:
    """Build the chemistry plan for one window over the lab tables in ``tables_dir``.

    ``entered_before`` keeps only lab rows entered at or before that time, to
    replay the state of the database at an earlier moment.
    """
    t = LabTables(spark, tables_dir)
    qc, res = t.qc_results, t.results
    if entered_before is not None:
        qc, res = entered_by(qc, entered_before), entered_by(res, entered_before)
    return build_chemistry(qc, t.qc_samples, res, t.analytes, window, rules)


# -- field results -------------------------------------------------------------------------

def filter_date_window(spark: SparkSession, tables_dir: str,
                       window: DateWindow = FULL_HISTORY) -> DataFrame:
    """Field results whose sample id date lies in the inclusive window, unchanged."""
    return filter_window(LabTables(spark, tables_dir).results, "sample_num", window)


def sample_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct field and QC sample id with the sampling date its prefix encodes."""
    t = LabTables(spark, tables_dir)
    ids = t.results.select(F.col("sample_num").alias("sample_id")).unionByName(
        t.qc_results.select(F.col("qc_sample").alias("sample_id")))
    return ids.distinct().select("sample_id", sample_date(F.col("sample_id")).alias("sample_date"))


def dedup_results(spark: SparkSession, tables_dir: str,
                  window: DateWindow = FULL_HISTORY) -> DataFrame:
    """Windowed field results with agreeing repeats collapsed and conflicts kept whole."""
    return chem.dedup_results(filter_date_window(spark, tables_dir, window))


def conflicting_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field result keys reported more than once with different text, over all history."""
    res = LabTables(spark, tables_dir).results
    return res.groupBy(*chem.RESULT_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(value_identity("text_value")).alias("n_texts"),
        F.min("entered_at").alias("first_entered"),
        F.max("entered_at").alias("last_entered"),
    ).where(F.col("n_texts") > 1)


# -- pairs -----------------------------------------------------------------------------------

def prepare_chemistry(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                      rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """QC results paired with field results, imputed, unit-reconciled and deduplicated.

    Records how many rows each stage has; see ``aquaqc.stage_counts``.
    """
    run = chemistry_run(spark, tables_dir, window, rules)
    record_counts("prepare_chemistry", pairing_counts(run))
    return run.pairs


def pairing_counts(run: ChemistryRun) -> DataFrame:
    return count_stages({
        "qc_results_in_window": run.qc_results, "qc_samples": run.qc_samples, "results_in_window": run.results,
        "analytes": run.analytes, "pairs_before_deduplication": run.raw_pairs, "chemistry_pairs": run.pairs})


def pair_conflicts(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                   rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Pair keys whose rows disagree on their texts and are therefore kept in full."""
    raw = chemistry_run(spark, tables_dir, window, rules).raw_pairs
    return raw.groupBy(*rules.pair_keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(value_identity("text_qc_value", "text_field_value")).alias("n_distinct_texts"),
        F.count_distinct(value_identity("qc_sample")).alias("n_qc_samples"),
    ).where(F.col("n_distinct_texts") > 1)


def collapsed_blank_pairs(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                          rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Agreeing pair keys that merge more than one distinct QC sample into the kept row."""
    raw = chemistry_run(spark, tables_dir, window, rules).raw_pairs
    keys = list(rules.pair_keys)
    order = [c for c in raw.columns if c not in keys]
    ident = value_identity("text_qc_value", "text_field_value")
    return raw.groupBy(*keys).agg(
        (F.min(ident) == F.max(ident)).alias("agree"),
        F.count_distinct(value_identity("qc_sample")).alias("n_qc_samples"),
        F.min(nulls_last_key(*order))["qc_sample"].alias("kept_qc_sample"),
    ).where(F.col("agree") & (F.col("n_qc_samples") > 1)).drop("agree")


def unpaired_replicates(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                        rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Replicate pairs without a field value, and why the partner is missing."""
    run = chemistry_run(spark, tables_dir, window, rules)
    reps = run.pairs.where(in_set(F.col("qc_type"), rules.replicate_types)
                           & F.col("field_value").isNull())
    # Deduplication never removes a key, so key existence is read from the windowed rows.
    keys = run.results.select(
        "loc_id", F.col("sample_num").alias("assoc_samp"), "storet_num").distinct() \
        .withColumn("has_field", F.lit(True))
    flagged = null_safe_join(reps, keys, ["loc_id", "assoc_samp", "storet_num"], "left")
    return flagged.select(
        "loc_id", "qc_sample", "storet_num", "assoc_samp",
        F.when(F.col("assoc_samp").isNull(), F.lit("no_header"))
        .when(F.col("has_field").isNull(), F.lit("no_field_result"))
        .otherwise(F.lit("field_value_missing")).alias("reason"),
    )


def unit_mismatch_pairs(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                        rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Unit pairs that still differ after reconciliation, with pair and analyte counts."""
    pairs = chemistry_run(spark, tables_dir, window, rules).pairs
    return pairs.where(~F.col("units_qc").eqNullSafe(F.col("units_field"))).groupBy(
        "units_qc", "units_field").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("storet_num").alias("analytes"))


# -- screening -------------------------------------------------------------------------------

def screened_pairs(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                   rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Screened pairs: RPD, the two-tier verdicts, the nitrogen override and the report group."""
    return chemistry_run(spark, tables_dir, window, rules).screened


def screen_chemistry(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                     rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """The screened pairs, written, with the rows of every stage recorded.

    Rows that belong to no report group are kept, and counted as ``ungrouped``.
    """
    run = chemistry_run(spark, tables_dir, window, rules)
    screened = materialize(run.screened, "screened")
    record_counts("screen_chemistry", pairing_counts(run).unionByName(count_screened(screened, rules)))
    return screened


def screen_chemistry_corrected(spark: SparkSession, tables_dir: str,
                               window: DateWindow = FULL_HISTORY) -> DataFrame:
    """Screening with every documented correction switched on."""
    return screen_chemistry(spark, tables_dir, window, DEFAULT_RULES.corrected())


def split_by_qc_group(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                      rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Rows per report group, including the rows that belong to no group."""
    return screened_pairs(spark, tables_dir, window, rules).groupBy("qc_group").agg(
        F.count(F.lit(1)).alias("rows"))


def total_nitrogen_status(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                          rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Per QC sample with a total nitrogen row: the component verdicts and the derived total."""
    graded = chemistry_run(spark, tables_dir, window, rules).graded
    return chem.nitrogen_components(graded, rules).select(
        "loc_id", "qc_sample", "kjeldahl_pass", "nitrate_pass", "nitrogen_status")


def nitrogen_missing_component(spark: SparkSession, tables_dir: str,
                               window: DateWindow = FULL_HISTORY,
                               rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """QC samples whose total nitrogen fails only because one component is absent."""
    graded = chemistry_run(spark, tables_dir, window, rules).graded
    comps = chem.nitrogen_components(graded, rules)
    k_only = (F.col("k_code") == 2) & ~F.col("n_present")
    n_only = (F.col("n_code") == 2) & ~F.col("k_present")
    return comps.where(k_only | n_only).select(
        "loc_id", "qc_sample",
        F.when(k_only, F.lit(rules.kjeldahl)).otherwise(F.lit(rules.nitrate)).alias("present_component"),
        F.when(k_only, F.lit(rules.nitrate)).otherwise(F.lit(rules.kjeldahl)).alias("missing_component"),
    )


def rescued_by_tier2(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                     rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Replicate pairs that failed the RPD limit but passed the concentration-band tier."""
    s = screened_pairs(spark, tables_dir, window, rules)
    return s.where(
        (F.col("qc_failed_criteria1") == FAIL) & (F.col("qc_failed_criteria2") == PASS)
        & ~F.col("parameter").eqNullSafe(F.lit(rules.total_nitrogen))
    ).select("loc_id", "qc_sample", "storet_num", "parameter", "qc_type", "qc_value",
             "field_value", "qc_loq", "rpd")


def symmetric_low_band_changes(spark: SparkSession, tables_dir: str,
                               window: DateWindow = FULL_HISTORY,
                               rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose overall verdict changes when the low band needs a large difference for
    either low value.  Both rule sets grade the same rows side by side."""
    run = chemistry_run(spark, tables_dir, window, rules)
    alt = replace(rules, symmetric_low_band=True)
    graded = chem.add_verdicts(run.graded, alt, "_sym")
    both = chem.override_nitrogen(graded, rules, {"": rules, "_sym": alt})
    return both.where(~F.col("qc_failed_overall").eqNullSafe(F.col("qc_failed_overall_sym"))).select(
        "loc_id", "qc_sample", "storet_num", "qc_type", "rpd",
        F.col("qc_failed_overall").alias("overall_default"),
        F.col("qc_failed_overall_sym").alias("overall_symmetric"),
    )


def late_entry_impact(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                      rules: QCRules = DEFAULT_RULES, days: int = 90) -> DataFrame:
    """Share of each report group's verdicts that late field results changed.

    A field result is late if it was entered more than ``days`` days after
    sampling.  A verdict (location, QC sample, analyte, type) has changed if
    screening without late results gives it another set of overall verdicts.
    """
    keys = ["loc_id", "qc_sample", "storet_num", "qc_type"]
    t = LabTables(spark, tables_dir)
    late = F.date_diff(F.to_date("entered_at"), sample_date(F.col("sample_num"))) > days
    qc, results = filter_window(t.qc_results, "qc_sample", window), filter_window(t.results, "sample_num", window)
    # Both screenings look up the same keys, so the field results are searched once.
    partners = chem.partner_rows(results, qc, t.qc_samples)

    def verdicts(rows: DataFrame, name: str, *more: Column) -> DataFrame:
        screened = pair_and_screen(qc, t.qc_samples, results, rows, t.analytes, rules).screened
        found = F.collect_set(F.coalesce("qc_failed_overall", F.lit("NULL")))
        return screened.groupBy(*keys).agg(F.array_sort(found).alias(name), *more)

    whole = verdicts(partners, "found", F.collect_set("qc_group").alias("groups"))
    timely = verdicts(partners.where(~F.coalesce(late, F.lit(False))), "found_in_time")
    changed = F.count_if(F.col("found") != F.col("found_in_time"))
    counts = (null_safe_join(whole, timely, keys, "left").withColumn("qc_group", F.explode("groups"))
              .where(F.col("qc_group").isin(*REPORT_GROUPS))
              .groupBy("qc_group").agg(F.count("*").alias("verdicts"), changed.alias("changed")))
    return counts.withColumn("changed_share", F.col("changed") / F.col("verdicts"))


def verdict_changes_between_cutoffs(
        spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
        t1: dt.datetime = dt.datetime(2023, 12, 31, 23, 59, 59),
        t2: dt.datetime = dt.datetime(2025, 12, 31, 23, 59, 59),
        rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Keys (location, QC sample, analyte, type) whose multiset of overall verdicts differs
    between two data-entry cutoffs, each written as its sorted verdict list.

    Verdicts are first counted per key and verdict, so each key's list is built
    from at most one row per distinct verdict.
    """
    keys = ["loc_id", "qc_sample", "storet_num", "qc_type"]
    t = LabTables(spark, tables_dir)
    qc, results = filter_window(t.qc_results, "qc_sample", window), filter_window(t.results, "sample_num", window)
    # The later state has every row of the earlier one, so the field results are searched once.
    partners = chem.partner_rows(entered_by(results, max(t1, t2)), entered_by(qc, max(t1, t2)), t.qc_samples)

    def verdict_list(cutoff: dt.datetime, name: str) -> DataFrame:
        s = pair_and_screen(entered_by(qc, cutoff), t.qc_samples, entered_by(results, cutoff),
                            entered_by(partners, cutoff), t.analytes, rules).screened
        v = F.coalesce(F.col("qc_failed_overall"), F.lit("NULL"))
        counts = s.groupBy(*keys, v.alias("v")).agg(F.count(F.lit(1)).cast("int").alias("n"))
        return counts.groupBy(*keys).agg(F.array_join(F.flatten(F.array_sort(
            F.collect_list(F.array_repeat("v", F.col("n"))))), ",").alias(name))

    a = verdict_list(t1, "verdicts_t1")
    b = verdict_list(t2, "verdicts_t2").withColumnsRenamed({k: f"b_{k}" for k in keys}) \
        .withColumn("b_present", F.lit(True))
    joined = null_safe_join(a.withColumn("a_present", F.lit(True)),
                            b, [(k, f"b_{k}") for k in keys], "full", keep_right_keys=True)
    return joined.select(
        *[F.when(F.col("a_present"), F.col(k)).otherwise(F.col(f"b_{k}")).alias(k) for k in keys],
        F.coalesce("verdicts_t1", F.lit("")).alias("verdicts_t1"),
        F.coalesce("verdicts_t2", F.lit("")).alias("verdicts_t2"),
    ).where(F.col("verdicts_t1") != F.col("verdicts_t2"))


def failed_rows_for_review(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                           rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Every failed pair with empty reviewer columns."""
    s = screened_pairs(spark, tables_dir, window, rules)
    return s.where(F.col("qc_failed_overall") == FAIL).withColumns({
        "notes": F.lit(None).cast("string"), "dont_use": F.lit(None).cast("string")})


# -- summaries -------------------------------------------------------------------------------

def fail_rate_by_location(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                          rules: QCRules = DEFAULT_RULES) -> DataFrame:
    return worst_first(fail_rates(screened_pairs(spark, tables_dir, window, rules), ["loc_id"]),
                       "loc_id")


def fail_rate_by_parameter(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                           rules: QCRules = DEFAULT_RULES) -> DataFrame:
    return worst_first(fail_rates(screened_pairs(spark, tables_dir, window, rules), ["parameter"]),
                       "parameter")


def fail_rate_by_year(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                      rules: QCRules = DEFAULT_RULES) -> DataFrame:
    s = screened_pairs(spark, tables_dir, window, rules)
    rates = fail_rates(s, [F.substring("qc_sample", 1, 4).alias("year")])
    return worst_first(rates, "year")


def status_distribution(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                        rules: QCRules = DEFAULT_RULES) -> DataFrame:
    return verdict_shares(screened_pairs(spark, tables_dir, window, rules))


def rpd_statistics(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                   rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Mean, exact median and count of non-NULL RPD for the replicate and sediment groups."""
    return rpd_summary(screened_pairs(spark, tables_dir, window, rules))


def rpd_summary(screened: DataFrame) -> DataFrame:
    rows = report_rows(screened, RPD_STAT_GROUPS)
    basic = rows.groupBy("qc_group").agg(
        F.avg("rpd").alias("mean_rpd"), F.count("rpd").alias("n_rpd"))
    med = exact_median(rows, ["qc_group"], "rpd", "median_rpd")
    return null_safe_join(basic, med, ["qc_group"], "left").select(
        "qc_group", "mean_rpd", "median_rpd", "n_rpd")


def worst_chem_dup_parameters(spark: SparkSession, tables_dir: str,
                              window: DateWindow = FULL_HISTORY,
                              rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Parameters of laboratory duplicates ranked by fail ratio, worst first."""
    s = screened_pairs(spark, tables_dir, window, rules)
    rates = fail_rates(s, ["parameter"], ("Chem_DUP",))
    # One row per parameter: the ranking window sees a table bounded by the analyte list.
    order = Window.orderBy(F.desc_nulls_last("fail_ratio"), F.col("parameter").asc_nulls_last())
    return rates.select(
        F.row_number().over(order).cast("bigint").alias("rank"),
        "parameter", "pass", "fail", "unscored", "total", "fail_ratio",
    )


def fail_rate_rollup(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                     rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Fail rates over grouping sets of (report group, location, parameter, year)."""
    rows = report_rows(screened_pairs(spark, tables_dir, window, rules)).withColumn(
        "year", F.substring("qc_sample", 1, 4))
    dims = ["qc_group", "loc_id", "parameter", "year"]
    grouping_sets = [
        [F.col(c) for c in dims],
        [F.col("qc_group"), F.col("loc_id")],
        [F.col("qc_group"), F.col("parameter")],
        [F.col("qc_group"), F.col("year")],
        [F.col("qc_group")],
        [],
    ]
    out = rows.groupingSets(grouping_sets, *dims).agg(
        *[(F.grouping(c) == 1).alias(f"all_{c}") for c in dims],
        *verdict_counts(F.col("qc_failed_overall")),
    )
    return with_fail_ratio(out)


def monthly_fail_trend(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                       rules: QCRules = DEFAULT_RULES) -> DataFrame:
    rows = report_rows(screened_pairs(spark, tables_dir, window, rules))
    month = F.trunc(sample_date(F.col("qc_sample")), "month")
    agg = rows.where(month.isNotNull()).groupBy("qc_group", month.alias("month")).agg(
        *verdict_counts(F.col("qc_failed_overall")))
    return with_fail_ratio(agg)


def lab_fail_rates(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                   rules: QCRules = DEFAULT_RULES) -> DataFrame:
    return fail_rates(screened_pairs(spark, tables_dir, window, rules),
                      ["qc_lab_id", "field_lab_id"])


def blank_contamination_by_analyte(spark: SparkSession, tables_dir: str,
                                   window: DateWindow = FULL_HISTORY,
                                   rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """How often field and rinse blanks reach their LOQ, per analyte and year."""
    s = screened_pairs(spark, tables_dir, window, rules)
    q, loq = F.col("qc_value"), F.col("qc_loq")
    return s.where(in_set(F.col("qc_type"), rules.blank_types)).groupBy(
        "qc_type", "storet_num", "parameter", F.substring("qc_sample", 1, 4).alias("year")).agg(
        F.count(F.lit(1)).alias("blanks"),
        F.count_if(q >= loq).alias("detected"),
        F.count_if(loq.isNull()).alias("no_loq"),
        F.max(F.when(loq > 0, q / loq)).alias("max_ratio"),
    )


def rpd_by_concentration_band(spark: SparkSession, tables_dir: str,
                              window: DateWindow = FULL_HISTORY,
                              rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Replicate agreement in the low and high concentration bands, per parameter."""
    s = screened_pairs(spark, tables_dir, window, rules)
    q, f, loq, r = F.col("qc_value"), F.col("field_value"), F.col("qc_loq"), F.col("rpd")
    band_limit = F.lit(rules.band_factor) * loq
    rows = s.where(in_set(F.col("qc_type"), rules.replicate_types) & r.isNotNull()
                   & loq.isNotNull() & (loq > 0))
    band = F.when((F.abs(q) < band_limit) | (F.abs(f) < band_limit), F.lit("low")).otherwise(F.lit("high"))
    agg = rows.groupBy("parameter", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean_rpd"),
        F.count_if(r > rules.rpd_limit).alias("n_over"))
    return agg.select("parameter", "band", "n", "mean_rpd",
                      ratio(F.col("n_over"), F.col("n")).alias("fail_share"))


def approx_rpd_quantiles(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                         rules: QCRules = DEFAULT_RULES, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile RPD per report group and parameter.

    ``percentile_approx`` keeps a bounded sketch per group, so the cost does not
    grow with a group's size; rank error is at most 1/accuracy of the count.
    """
    rows = report_rows(screened_pairs(spark, tables_dir, window, rules)).where(
        F.col("rpd").isNotNull())
    q = F.percentile_approx("rpd", [0.5, 0.9], accuracy)
    return rows.groupBy("qc_group", "parameter").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "qc_group", "parameter", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
