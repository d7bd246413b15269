"""Chemistry QC: pair QC results with field results and grade the pairs.

The order of work matters and is fixed: window both sides, deduplicate field
results, pair, impute non-detects, reconcile units, deduplicate pairs, then
screen.  Screening is row-wise except for total nitrogen, whose verdict is
derived from its two component verdicts within the same QC sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaqc.config import FAIL, PASS, QCRules
from aquaqc.functions.nulls import (
    FALSE_CODE, NULL_CODE, TRUE_CODE, code_truth, if_else, truth_code,
)
from aquaqc.functions.rules import (
    criteria1, criteria2, impute_half_loq, overall_status, qc_group, rpd, trim_whitespace,
)
from aquaqc.operators.dedup import keep_conflicts
from aquaqc.operators.joins import mark_matches, null_safe_join
from aquaqc.schemas import PAIR_COLUMNS
from aquaqc.session import materialize

RESULT_KEYS = ("loc_id", "sample_num", "storet_num")
RESULT_TEXTS = ("text_value",)


def dedup_results(results: DataFrame) -> DataFrame:
    """Field results with agreeing repeats collapsed and conflicting reports kept."""
    return keep_conflicts(results, RESULT_KEYS, RESULT_TEXTS)


def qc_side(qc_results: DataFrame) -> DataFrame:
    return qc_results.select(
        "loc_id", "qc_sample",
        F.col("lab_id").alias("qc_lab_id"),
        "storet_num",
        F.col("units").alias("units_qc"),
        F.col("value").alias("qc_value"),
        F.col("text_value").alias("text_qc_value"),
        F.col("pquant").alias("qc_loq"),
        "qc_type",
        F.col("lab_snum").alias("qc_lab_sample_num"),
    )


def field_side(results: DataFrame) -> DataFrame:
    return results.select(
        "loc_id",
        F.col("sample_num").alias("assoc_samp"),
        F.col("value").alias("field_value"),
        F.col("text_value").alias("text_field_value"),
        "storet_num",
        F.col("units").alias("units_field"),
        F.col("lab_snum").alias("field_lab_sample_num"),
        F.col("lab_id").alias("field_lab_id"),
        F.col("pquant").alias("field_loq"),
    )


def attach_qc_samples(qc: DataFrame, qc_samples: DataFrame) -> DataFrame:
    """Give each QC result its field sample id and sample type from the QC header."""
    headers = qc_samples.select("loc_id", "qc_sample", "qc_type", "assoc_samp", "sample_type")
    return null_safe_join(qc, headers, ["loc_id", "qc_sample", "qc_type"], "left")


def pair_field_results(qc: DataFrame, field: DataFrame) -> DataFrame:
    """Find the field result of each QC result on (location, field sample, analyte)."""
    return null_safe_join(qc, field, ["loc_id", "assoc_samp", "storet_num"], "left")


def attach_analytes(pairs: DataFrame, analytes: DataFrame) -> DataFrame:
    names = analytes.select("storet_num", F.col("anl_short").alias("parameter"))
    return null_safe_join(pairs, names, ["storet_num"], "left")


def impute_non_detects(pairs: DataFrame, rules: QCRules) -> DataFrame:
    return pairs.withColumns({
        "qc_value": impute_half_loq(F.col("qc_value"), F.col("qc_loq"), rules),
        "field_value": impute_half_loq(F.col("field_value"), F.col("field_loq"), rules),
    })


def harmonize_units(pairs: DataFrame, rules: QCRules) -> DataFrame:
    """Convert the micro-unit side when the other side is in milli-units.

    The QC side is converted first and the field side then sees the updated QC
    unit.  A NULL unit makes the test NULL, which erases the value and unit it
    would set, unless ``null_safe_units`` treats NULL as "not equal".
    """
    micro, milli, div = F.lit(rules.micro_unit), F.lit(rules.milli_unit), F.lit(rules.unit_divisor)

    def test(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)) if rules.null_safe_units else c

    qc_test = test((F.col("units_qc") == micro) & (F.col("units_field") == milli))
    converted = {
        "qc_value": if_else(qc_test, F.col("qc_value") / div, F.col("qc_value")),
        "units_qc": if_else(qc_test, milli, F.col("units_qc")),
    }
    if rules.convert_loq:
        converted["qc_loq"] = if_else(qc_test, F.col("qc_loq") / div, F.col("qc_loq"))
    step1 = pairs.withColumns(converted)
    field_test = test((F.col("units_qc") == milli) & (F.col("units_field") == micro))
    converted = {
        "field_value": if_else(field_test, F.col("field_value") / div, F.col("field_value")),
        "units_field": if_else(field_test, milli, F.col("units_field")),
    }
    if rules.convert_loq:
        converted["field_loq"] = if_else(field_test, F.col("field_loq") / div, F.col("field_loq"))
    return step1.withColumns(converted)


def partner_keys(qc_results: DataFrame, qc_samples: DataFrame) -> DataFrame:
    """Distinct (loc_id, sample_num, storet_num) keys that QC results look up in the field results."""
    with_header = attach_qc_samples(qc_side(qc_results), qc_samples)
    return with_header.select(
        "loc_id", F.col("assoc_samp").alias("sample_num"), "storet_num").distinct()


def partner_rows(results: DataFrame, qc_results: DataFrame, qc_samples: DataFrame) -> DataFrame:
    """Field results restricted to keys some QC result pairs with, written and not yet deduplicated.

    Deduplication works key by key, so dropping keys no QC result looks up
    before deduplicating gives exactly the rows a full deduplication would
    pair, while the expensive step only sees the keys that matter.
    """
    # The keys are written, so Spark knows their size and picks the join by it.
    keys = materialize(partner_keys(qc_results, qc_samples), "partner_keys")
    # Few samples have QC results, so the others' rows are left out before the join moves any.
    near = mark_matches(results, keys, ["loc_id", "sample_num"], "__near").where("__near").drop("__near")
    # The keys are distinct, so this keeps rows as a semi-join does, which Spark would carry out before the marking.
    wanted = null_safe_join(near, keys, list(RESULT_KEYS), "inner")
    # Deduplication reads its input twice; the QC-sized subset is written once so the
    # full field-results scan runs a single time.
    return materialize(wanted, "field_partners")


def raw_pairs(qc_results: DataFrame, qc_samples: DataFrame, field_results: DataFrame,
              analytes: DataFrame, rules: QCRules) -> DataFrame:
    """Pairs after imputation and unit reconciliation, before pair deduplication.

    ``qc_results`` and ``field_results`` are already windowed; ``field_results``
    is already deduplicated (at least on the keys QC results look up).
    """
    pairs = attach_qc_samples(qc_side(qc_results), qc_samples)
    pairs = pair_field_results(pairs, field_side(field_results))
    pairs = attach_analytes(pairs, analytes)
    pairs = harmonize_units(impute_non_detects(pairs, rules), rules)
    return pairs.select(*PAIR_COLUMNS)


def dedup_pairs(pairs: DataFrame, rules: QCRules) -> DataFrame:
    """Drop repeated pairs that agree on both texts; keep every row of a disputed key."""
    keys = list(rules.pair_keys)
    order = [c for c in PAIR_COLUMNS if c not in keys]
    return keep_conflicts(pairs, keys, ("text_qc_value", "text_field_value"), order)


VERDICTS = ("qc_failed_criteria1", "qc_failed_criteria2", "qc_failed_overall")


def add_verdicts(graded: DataFrame, rules: QCRules, suffix: str = "") -> DataFrame:
    """Add the criteria verdicts computed with ``rules`` as columns named with ``suffix``."""
    q, f, loq, r = F.col("qc_value"), F.col("field_value"), F.col("qc_loq"), F.col("rpd")
    c1n, c2n, on = (v + suffix for v in VERDICTS)
    df = graded.withColumn(c1n, criteria1(F.col("qc_type"), F.col("parameter"), q, loq, r, rules))
    df = df.withColumn(c2n, criteria2(F.col(c1n), F.col("qc_type"), q, f, loq, r, rules))
    return df.withColumn(on, overall_status(F.col(c1n), F.col(c2n)))


def grade_pairs(pairs: DataFrame, rules: QCRules) -> DataFrame:
    """Trim parameter names and add RPD and the criteria verdicts, before any override."""
    df = pairs.withColumn("parameter", trim_whitespace(F.col("parameter")))
    df = df.withColumn("rpd", rpd(F.col("qc_value"), F.col("field_value")))
    return add_verdicts(df, rules)


def _component_aggs(rules: QCRules, suffix: str) -> list[Column]:
    param = F.col("parameter")
    passed = F.col("qc_failed_overall" + suffix) == PASS
    return [
        F.max(truth_code((param == rules.kjeldahl) & passed)).alias("k_code" + suffix),
        F.max(truth_code((param == rules.nitrate) & passed)).alias("n_code" + suffix),
    ]


def _status(rules: QCRules, suffix: str) -> tuple[Column, Column, Column]:
    k, n = F.col("k_code" + suffix), F.col("n_code" + suffix)
    if rules.missing_component_passes:
        k = F.when(F.col("k_present"), k).otherwise(F.lit(TRUE_CODE))
        n = F.when(F.col("n_present"), n).otherwise(F.lit(TRUE_CODE))
    both = F.least(k, n)
    status = (
        F.when(both == TRUE_CODE, F.lit(PASS))
        .when(both == FALSE_CODE, F.lit(FAIL))
        .when(both == NULL_CODE, F.lit(None).cast("string"))
    )
    return k, n, status


def nitrogen_components(graded: DataFrame, rules: QCRules,
                        variants: dict[str, QCRules] | None = None) -> DataFrame:
    """Per (location, QC sample) with a total nitrogen row: three-valued component verdicts.

    ``kjeldahl_pass`` is the three-valued ``any`` of "the row is Kjeldahl
    nitrogen and passed overall": true if some row is true, else NULL if some
    row is NULL, else false; likewise ``nitrate_pass``.  The total passes when
    both are true, fails when either is false and is NULL otherwise.  A partial
    aggregate computes this, so a large QC sample is combined map-side.
    ``variants`` maps a verdict column suffix to the rules that produced it.
    """
    variants = variants or {"": rules}
    param = F.col("parameter")
    aggs: list[Column] = []
    for suffix, vr in variants.items():
        aggs += _component_aggs(vr, suffix)
    agg = graded.groupBy("loc_id", "qc_sample").agg(
        *aggs,
        F.max(F.coalesce(param == rules.kjeldahl, F.lit(False))).alias("k_present"),
        F.max(F.coalesce(param == rules.nitrate, F.lit(False))).alias("n_present"),
        F.max(F.coalesce(param == rules.total_nitrogen, F.lit(False))).alias("has_total"),
    ).where("has_total")
    out: list[Column] = [F.col("loc_id"), F.col("qc_sample"), F.col("k_present"), F.col("n_present")]
    for suffix, vr in variants.items():
        k, n, status = _status(vr, suffix)
        out += [
            code_truth(k).alias("kjeldahl_pass" + suffix),
            code_truth(n).alias("nitrate_pass" + suffix),
            status.alias("nitrogen_status" + suffix),
            F.col("k_code" + suffix), F.col("n_code" + suffix),
        ]
    return agg.select(*out)


def override_nitrogen(graded: DataFrame, rules: QCRules,
                      variants: dict[str, QCRules] | None = None) -> DataFrame:
    """Apply the derived nitrogen verdict and blank the verdicts of unknown analytes.

    Only total nitrogen rows are joined to the component verdicts; all other
    rows pass through without a shuffle.
    """
    variants = variants or {"": rules}
    is_total = F.coalesce(F.col("parameter") == rules.total_nitrogen, F.lit(False))
    known = F.col("parameter").isNotNull()
    null_str = F.lit(None).cast("string")
    blanked = {}
    for suffix in variants:
        for v in VERDICTS:
            blanked[v + suffix] = F.when(known, F.col(v + suffix))
    others = graded.where(~is_total).withColumns(blanked)
    comps = nitrogen_components(graded, rules, variants)
    status = comps.select("loc_id", "qc_sample", *[f"nitrogen_status{s}" for s in variants])
    totals = null_safe_join(graded.where(is_total), status, ["loc_id", "qc_sample"], "left")
    derived = {}
    for suffix in variants:
        derived["qc_failed_criteria1" + suffix] = null_str
        derived["qc_failed_criteria2" + suffix] = null_str
        derived["qc_failed_overall" + suffix] = F.col("nitrogen_status" + suffix)
    totals = totals.withColumns(derived)
    return others.unionByName(totals.select(*others.columns))


def split_sediment(screened: DataFrame, rules: QCRules) -> tuple[DataFrame, DataFrame]:
    """(water rows, sediment rows); rows without a sample type are in neither."""
    st = F.col("sample_type")
    return screened.where(st.isNotNull() & (st != rules.sediment_type)), screened.where(
        st == rules.sediment_type)


def route_groups(screened: DataFrame, rules: QCRules) -> DataFrame:
    return screened.withColumn(
        "qc_group",
        qc_group(F.col("sample_type"), F.col("qc_type"), F.col("field_lab_id"), rules))


def screen_pairs(pairs: DataFrame, rules: QCRules) -> DataFrame:
    """Grade deduplicated pairs, apply the nitrogen override and route to report groups."""
    graded = grade_pairs(pairs, rules)
    return route_groups(override_nitrogen(graded, rules), rules)
