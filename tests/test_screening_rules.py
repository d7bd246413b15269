"""Worked cases of the chemistry screening rules, on rows built here."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, NO_LOQ
from aquaqc.operators import chemistry as chem
from aquaqc.schemas import PAIR_COLUMNS

PAIR_SCHEMA = ", ".join(
    f"{c} double" if c in ("qc_value", "qc_loq", "field_value", "field_loq") else f"{c} string"
    for c in PAIR_COLUMNS)


def pairs(spark, rows):
    """rows: (case id, qc_type, parameter, q, f, loq)."""
    full = []
    for case, qc_type, parameter, q, f, loq in rows:
        rec = dict.fromkeys(PAIR_COLUMNS)
        rec.update(loc_id="L1", qc_sample=f"20240101{case:03d}Q", storet_num=f"{case:05d}",
                   parameter=parameter, sample_type="W", qc_value=q, field_value=f, qc_loq=loq,
                   qc_type=qc_type, assoc_samp=f"20240101{case:03d}", field_lab_id="LAB")
        full.append(tuple(rec[c] for c in PAIR_COLUMNS))
    return spark.createDataFrame(full, PAIR_SCHEMA)


# Case, type, parameter, QC value, field value, LOQ -> RPD, criteria 1, criteria 2, overall.
CASES = [
    (1, "DUP", "X", 11.0, 9.0, 1.0, 20.0, "Pass", None, "Pass"),
    (2, "DUP", "X", 1.1, 0.9, 0.1, 20.000000000000007, "Fail", "Fail", "Fail"),
    (3, "DUP", "X", 30.0, 20.0, 1.0, 40.0, "Fail", "Fail", "Fail"),
    (4, "DUP", "X", 2.0, 3.0, 1.0, 40.0, "Fail", "Fail", "Fail"),
    (5, "SPL", "X", 5.5, 4.0, 1.0, 31.57894736842105, "Fail", "Pass", "Pass"),
    (6, "SPL", "X", 4.0, 5.5, 1.0, 31.57894736842105, "Fail", "Fail", "Fail"),
    (7, "DDL", "X", 10.0, 2.0, 1.0, 133.33333333333331, "Fail", "Fail", "Fail"),
    (8, "DUP", "X", 30.0, 20.0, None, 40.0, "Fail", NO_LOQ, "Fail"),
    (9, "DUP", "X", 0.0, 0.0, 1.0, 0.0, "Pass", None, "Pass"),
    (10, "DUP", "X", 5.0, None, 1.0, None, "Pass", None, "Pass"),
    (11, "DUP", "ORP", -50.0, 50.0, 1.0, 0.0, "Pass", None, "Pass"),
    (12, "FBLK", "X", 1.0, None, 1.0, None, "Fail", "Fail", "Fail"),
    (13, "RNS", "X", 0.5, None, 1.0, None, "Pass", None, "Pass"),
    (14, "FBLK", "X", 9.0, None, None, None, None, NO_LOQ, None),
    (15, "TBLK", "X", 9.0, None, 1.0, None, "Pass", None, "Pass"),
    (16, "TBLK", "ORP", 30.0, 20.0, 40.0, 40.0, "Fail", "Fail", "Fail"),
    (17, "FBLK", "X", 0.0, None, 0.0, None, "Fail", "Fail", "Fail"),
    (18, None, "ORP", 5.5, 4.0, 1.0, 31.57894736842105, "Fail", "Fail", "Fail"),
]


def graded_by_case(spark, rules=DEFAULT_RULES, cases=CASES):
    df = pairs(spark, [c[:6] for c in cases])
    out = chem.grade_pairs(df, rules).collect()
    return {int(r["storet_num"]): r for r in out}


@pytest.mark.parametrize("case", CASES, ids=[f"case{c[0]}" for c in CASES])
def test_worked_case(spark, case):
    got = graded_by_case(spark, cases=[case])[case[0]]
    rpd, c1, c2, overall = case[6:]
    if rpd is None:
        assert got["rpd"] is None
    else:
        assert got["rpd"] == pytest.approx(rpd, rel=1e-15)
    assert (got["qc_failed_criteria1"], got["qc_failed_criteria2"], got["qc_failed_overall"]) == (c1, c2, overall)


def test_rpd_order_of_operations_decides_the_limit(spark):
    got = graded_by_case(spark)
    assert got[1]["rpd"] == 20.0 and got[1]["qc_failed_criteria1"] == "Pass"
    assert got[2]["rpd"] > 20.0 and got[2]["qc_failed_criteria1"] == "Fail"


def test_symmetric_low_band_option(spark):
    rules = replace(DEFAULT_RULES, symmetric_low_band=True)
    got = graded_by_case(spark, rules)
    assert got[4]["qc_failed_overall"] == "Pass"
    assert got[6]["qc_failed_overall"] == "Pass"
    assert got[7]["qc_failed_overall"] == "Fail"


def test_unpaired_is_null_option(spark):
    rules = replace(DEFAULT_RULES, unpaired_is_null=True)
    got = graded_by_case(spark, rules)
    assert got[10]["qc_failed_overall"] is None
    assert got[1]["qc_failed_overall"] == "Pass"


def test_blank_types_are_configurable(spark):
    rules = replace(DEFAULT_RULES, blank_types=("FBLK", "RNS", "TBLK"))
    assert graded_by_case(spark, rules)[15]["qc_failed_overall"] == "Fail"


def test_rpd_is_symmetric_and_bounded(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, width=64)

    @settings(max_examples=30, deadline=None)
    @given(st.lists(st.tuples(values, values), min_size=1, max_size=20))
    def check(rows):
        df = spark.createDataFrame(rows, "q double, f double")
        from aquaqc.functions.rules import rpd
        out = df.select(rpd(F.col("q"), F.col("f")).alias("a"), rpd(F.col("f"), F.col("q")).alias("b")).collect()
        for r in out:
            assert r["a"] == r["b"]
            assert 0.0 <= r["a"] <= 200.0 + 1e-9

    check()
