"""The failure risk model ranks held-out failures above passes."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FAIL, PASS
from aquaqc.plans import risk_model
from aquaqc.plans.chemistry import screen_chemistry
from aquaqc.session import materialize


def test_model_learns_a_failing_lab(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        lab = rnd.choice(["CL01", "CL02", "CL03"])
        fails = rnd.random() < (0.8 if lab == "CL03" else 0.1)
        day = dt.date(2022, 1, 1) + dt.timedelta(days=i)
        rows.append(("L1", f"{day:%Y%m%d}Q", "00010", "X", lab, "LAB", "DUP", "high", 1.0, day,
                     1.0 if fails else 0.0))
    df = spark.createDataFrame(
        rows, "loc_id string, qc_sample string, storet_num string, parameter string, qc_lab_id string, "
              "field_lab_id string, qc_type string, band string, log_level double, sampled_on date, label double")
    cut = dt.date(2023, 1, 1)
    model = risk_model.fit_risk_model(df, cut)
    assert risk_model.held_out_auc(model, df, cut) > 0.8
    scored = risk_model.score_pairs(model, df.where(F.col("sampled_on") > F.lit(cut)))
    by_lab = {r["qc_lab_id"]: r["p"] for r in scored.groupBy("qc_lab_id").agg(
        F.avg("fail_probability").alias("p")).collect()}
    assert by_lab["CL03"] > by_lab["CL01"] and by_lab["CL03"] > by_lab["CL02"]
    known = df.where(F.col("sampled_on") <= F.lit(cut))
    factors = {(r["feature"], r["level"]): r for r in risk_model.risk_factors(model, known).collect()}
    assert len(factors) == 8  # three labs, and one level of each other feature
    worst = max(factors.values(), key=lambda r: r["log_odds"])
    assert (worst["feature"], worst["level"]) == ("qc_lab_id", "CL03")
    assert worst["pairs"] == known.where("qc_lab_id = 'CL03'").count()
    assert worst["failed"] == known.where("qc_lab_id = 'CL03' and label = 1").count()
    assert factors["qc_lab_id", "CL01"]["log_odds"] < 0 < worst["log_odds"]


def test_replicates_without_a_field_value_are_no_evidence(spark):
    kind = sorted(DEFAULT_RULES.replicate_types)[0]
    screened = spark.createDataFrame(
        [("L1", "20240101Q", "00010", "X", kind, "CL01", "LAB", 1.0, field, 0.1, verdict)
         for field, verdict in ((1.0, PASS), (9.0, FAIL), (None, PASS))],
        "loc_id string, qc_sample string, storet_num string, parameter string, qc_type string, qc_lab_id string, "
        "field_lab_id string, qc_value double, field_value double, qc_loq double, qc_failed_overall string")
    assert sorted(r["label"] for r in risk_model.training_rows(screened).collect()) == [0.0, 1.0]


def test_held_out_ranking_beats_chance_on_lab_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = materialize(risk_model.training_rows(screen_chemistry(spark, tables)), "risk_test")
    model = risk_model.fit_risk_model(rows)
    assert risk_model.held_out_auc(model, rows) > 0.6
