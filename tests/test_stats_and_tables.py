"""Exact median against a brute-force median, and the jobs against reference SQL."""

import os
import random
import statistics

import pytest

from aquaqc.operators.stats import exact_median
from aquaqc.plans import chemistry
from aquaqc.plans.compare import differences
from aquaqc.plans.oracle import reference_sql


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for g in ["a", "b", "c", None]:
        n = rnd.randrange(1, 60)
        for _ in range(n):
            rows.append((g, float(rnd.choice([rnd.randrange(10), rnd.random() * 100]))))
    rows.append(("a", None))
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", slices=5).collect()}
    for g in ["a", "b", "c", None]:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx(statistics.median(vals), rel=1e-12)
    assert "empty" not in got


def test_exact_median_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 3, 9, 8]], "v double")
    assert exact_median(df, [], "v").first()["median"] == 4.0


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def jobs():
    from aquaqc.plans import audits, biology, calibration, evidence, intake, sondes, trends

    named = {}
    for module in (chemistry, biology, calibration, audits, evidence, intake, sondes, trends):
        for name in dir(module):
            named.setdefault(name, getattr(module, name))
    named["sample_date"] = chemistry.sample_dates
    return {name: named[name] for name in reference_sql()}


CORE = ["dedup_results", "prepare_chemistry", "screen_chemistry", "total_nitrogen_status",
        "fail_rate_by_parameter", "rpd_statistics", "bray_curtis", "calibration_tracking",
        "sonde_reading_calibration", "qualified_field_results", "blank_carryover",
        "swapped_plankton_samples", "nondetect_statistics", "repaired_sample_ids", "neighbour_disagreement",
        "quarantine_results", "inconsistent_fractions", "samples_collected_vs_projected", "unusual_results"]


def test_every_reference_query_has_a_job():
    assert set(jobs()) == set(reference_sql())


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name):
    d = tables("sf0.001")
    assert differences(jobs()[name](spark, d), d, reference_sql()[name]) == []


@pytest.mark.parametrize("name", CORE)
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    d = tables("odd")
    assert differences(jobs()[name](spark, d), d, reference_sql()[name]) == []
