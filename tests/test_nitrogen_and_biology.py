"""Total nitrogen derivation and Bray-Curtis scoring, on rows built here."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES
from aquaqc.operators import biology as bio
from aquaqc.operators import chemistry as chem
from aquaqc.schemas import PAIR_COLUMNS

GRADED = ", ".join(
    [f"{c} double" if c in ("qc_value", "qc_loq", "field_value", "field_loq") else f"{c} string"
     for c in PAIR_COLUMNS]
    + ["rpd double", "qc_failed_criteria1 string", "qc_failed_criteria2 string",
       "qc_failed_overall string"])


def graded(spark, samples):
    """samples: {qc_sample: [(parameter, overall verdict), ...]}."""
    rows = []
    for qc_sample, comps in samples.items():
        for i, (param, verdict) in enumerate(comps):
            rec = dict.fromkeys(PAIR_COLUMNS)
            rec.update(loc_id="L1", qc_sample=qc_sample, parameter=param, storet_num=f"{i:05d}",
                       qc_type="DUP", sample_type="W")
            rows.append(tuple(rec[c] for c in PAIR_COLUMNS) + (1.0, verdict, None, verdict))
    return spark.createDataFrame(rows, GRADED)


K, N, T = "Kjeldahl, Tot", "NO2+NO3, Tot", "Nitrogen, Tot"


def nitrogen(spark, samples, rules=DEFAULT_RULES):
    out = chem.override_nitrogen(graded(spark, samples), rules)
    return {r["qc_sample"]: r["qc_failed_overall"] for r in out.where(F.col("parameter") == T).collect()}


def test_total_nitrogen_from_components(spark):
    got = nitrogen(spark, {
        "s1": [(K, "Pass"), (N, "Pass"), (T, "Fail")],
        "s2": [(K, "Pass"), (N, "Fail"), (T, "Pass")],
        "s3": [(K, "Pass"), (N, None), (T, "Pass")],
        "s4": [(K, "Fail"), (N, None), (T, "Pass")],
    })
    assert got == {"s1": "Pass", "s2": "Fail", "s3": None, "s4": "Fail"}


def test_missing_component_fails_unless_option(spark):
    samples = {"s1": [(K, "Pass"), (T, "Pass")]}
    assert nitrogen(spark, samples) == {"s1": "Fail"}
    assert nitrogen(spark, samples, replace(DEFAULT_RULES, missing_component_passes=True)) == {"s1": "Pass"}


def test_unknown_parameter_blanks_its_verdicts_and_can_make_nitrogen_null(spark):
    samples = {"s1": [(K, "Pass"), (N, "Fail"), (None, "Pass"), (T, "Pass")]}
    out = chem.override_nitrogen(graded(spark, samples), DEFAULT_RULES).collect()
    by_param = {r["parameter"]: r for r in out}
    assert by_param[T]["qc_failed_overall"] is None
    assert by_param[None]["qc_failed_overall"] is None
    assert by_param[None]["qc_failed_criteria1"] is None
    samples = {"s1": [(K, "Pass"), (N, "Fail"), (None, "Fail"), (T, "Pass")]}
    assert nitrogen(spark, samples) == {"s1": "Fail"}


def bio_tables(spark, field, qc):
    headers = spark.createDataFrame(
        [("L1", "20240101Q1", "DUP", "PQN", "20240101F1")],
        "loc_id string, qc_sample string, qc_type string, sample_type string, assoc_samp string")
    qc_rows = spark.createDataFrame(
        [("L1", "20240101Q1", "LABQ", "PQN", t, 1.0, 1.0, d, "DUP", "u", "u", "m") for t, d in qc.items()],
        "loc_id string, qc_sample string, lab_id string, sample_type string, taxacode string, "
        "count double, biovolume double, density double, qc_type string, density_units string, "
        "bv_units string, anal_method string")
    field_rows = spark.createDataFrame(
        [("20240101F1", "L1", t, "LABF", "PQN", 1.0, 1.0, d, "m", "c", "u", "u") for t, d in field.items()],
        "sample_num string, loc_id string, taxacode string, lab_id string, sample_type string, "
        "count double, biovolume double, density double, anal_method string, count_units string, "
        "density_units string, bv_units string")
    return headers, qc_rows, field_rows


def score(spark, field, qc, rules=DEFAULT_RULES):
    headers, qc_rows, field_rows = bio_tables(spark, field, qc)
    taxa = spark.createDataFrame([], "taxacode string, sci_name string, com_name string, itis_tsn bigint")
    types = spark.createDataFrame([("PQN", "Phyto")], "sample_type string, type_name string")
    aligned = bio.align_taxa(qc_rows, headers, field_rows)
    pairs = bio.describe_pairs(aligned, taxa, types)
    rows = bio.scored_rows(pairs).select(*rules.bray_curtis_keys, "density_og", "density_qc")
    if rules.include_field_only_taxa:
        extra = bio.field_only_rows(headers, field_rows, qc_rows)
        rows = rows.unionByName(extra.select(*rules.bray_curtis_keys, "density_og", "density_qc"))
    return bio.bray_curtis_scores(rows, list(rules.bray_curtis_keys), rules).first()


def test_bray_curtis_drops_field_only_taxa_by_default(spark):
    r = score(spark, {"a": 10.0, "b": 20.0, "c": 70.0}, {"a": 8.0, "b": 25.0, "d": 7.0})
    assert (r["sum_a"], r["sum_b"], r["sum_c"]) == (30.0, 40.0, 28.0)
    assert r["bray_curtis_index"] == pytest.approx(0.2)
    assert r["bc_result"] == "Pass"


def test_bray_curtis_with_field_only_taxa(spark):
    rules = replace(DEFAULT_RULES, include_field_only_taxa=True)
    r = score(spark, {"a": 10.0, "b": 20.0, "c": 70.0}, {"a": 8.0, "b": 25.0, "d": 7.0}, rules)
    assert r["sum_a"] == 100.0
    assert r["bray_curtis_index"] == pytest.approx(0.6)
    assert r["bc_result"] == "Fail"


def test_bray_curtis_limit_is_inclusive_and_empty_scores_zero(spark):
    assert score(spark, {"a": 5.0}, {"a": 3.0})["bray_curtis_index"] == pytest.approx(0.25)
    assert score(spark, {"a": 5.0}, {"a": 3.0})["bc_result"] == "Pass"
    r = score(spark, {"a": None}, {"a": None})
    assert r["bray_curtis_index"] == 0.0 and r["bc_result"] == "Pass"
