"""Predict which replicate pairs are likely to fail QC before anyone reviews them.

A logistic regression, trained with Spark ML on screened replicate pairs,
learns how the QC lab, the field lab, the analyte, the station, the QC type
and the concentration band relative to the LOQ relate to a failing verdict.
Pairs sampled before ``train_until`` train the model; later pairs are scored
as if new, so the held-out score measures how well the model ranks real
failures.  Its coefficients tell which labs, analytes, stations and concentrations
carry the risk.  Every step is a distributed Spark ML stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FAIL, FULL_HISTORY, PASS, DateWindow, QCRules
from aquaqc.functions.dates import sample_date
from aquaqc.functions.nulls import in_set
from aquaqc.plans.chemistry import screened_pairs
from aquaqc.session import materialize

CATEGORICAL = ("qc_lab_id", "field_lab_id", "storet_num", "loc_id", "qc_type", "band")
DEFAULT_TRAIN_UNTIL = dt.date(2023, 12, 31)


def concentration_band(q: Column, f: Column, loq: Column, rules: QCRules) -> Column:
    limit = F.lit(rules.band_factor) * loq
    return (
        F.when(loq.isNull() | (loq <= 0), F.lit("no_loq"))
        .when((F.abs(q) < limit) | (F.abs(f) < limit), F.lit("low"))
        .otherwise(F.lit("high"))
    )


def training_rows(screened: DataFrame, rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Scored replicate pairs (not derived nitrogen) with a label and model features.

    A replicate without a field value is no pair: it passes for want of a
    comparison, which says nothing about its lab or analyte.
    """
    rows = screened.where(
        in_set(F.col("qc_type"), rules.replicate_types)
        & F.col("qc_failed_overall").isin(PASS, FAIL)
        & F.col("qc_value").isNotNull() & F.col("field_value").isNotNull()
        & ~F.col("parameter").eqNullSafe(F.lit(rules.total_nitrogen)))
    q, f, loq = F.col("qc_value"), F.col("field_value"), F.col("qc_loq")
    return rows.select(
        "loc_id", "qc_sample", "storet_num", "parameter",
        *[F.coalesce(F.col(c), F.lit("?")).alias(c)
          for c in ("qc_lab_id", "field_lab_id", "qc_type")],
        concentration_band(q, f, loq, rules).alias("band"),
        F.log1p(F.abs(F.coalesce(f, q, F.lit(0.0)))).alias("log_level"),
        sample_date(F.col("qc_sample")).alias("sampled_on"),
        (F.col("qc_failed_overall") == FAIL).cast("double").alias("label"),
    ).withColumns({"loc_id": F.coalesce("loc_id", F.lit("?")),
                   "storet_num": F.coalesce("storet_num", F.lit("?"))})


def risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    features = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["log_level"],
                               outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=50, family="binomial")
    return Pipeline(stages=[*idx, enc, features, lr])


def fit_risk_model(rows: DataFrame, train_until: dt.date = DEFAULT_TRAIN_UNTIL) -> PipelineModel:
    return risk_pipeline().fit(rows.where(F.col("sampled_on") <= F.lit(train_until)))


def score_pairs(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        "loc_id", "qc_sample", "storet_num", "parameter", "qc_type", "qc_lab_id", "field_lab_id",
        "band", (F.col("label") == 1.0).alias("failed"),
        vector_to_array("probability")[1].alias("fail_probability"),
        (F.col("prediction") == 1.0).alias("predicted_fail"),
    )


def risk_factors(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """How much each lab, analyte, station, QC type and concentration band adds to the risk.

    ``log_odds`` is the model's coefficient, with all other features held equal;
    ``pairs`` and ``failed`` are what ``rows`` show without that correction.
    """
    *indexers, encoder, _, regression = model.stages
    levels, start = [], 0
    for name, indexer, size in zip(CATEGORICAL, indexers, encoder.categorySizes):
        levels += [(name, level, float(regression.coefficients[start + i])) for i, level in enumerate(indexer.labels)]
        start += size
    effects = rows.sparkSession.createDataFrame(levels, "feature string, level string, log_odds double")
    seen = rows.unpivot("label", list(CATEGORICAL), "feature", "level").groupBy("feature", "level").agg(
        F.count("*").alias("pairs"), F.sum("label").cast("long").alias("failed"))
    return seen.join(effects, ["feature", "level"])


def held_out_auc(model: PipelineModel, rows: DataFrame, train_until: dt.date = DEFAULT_TRAIN_UNTIL) -> float:
    """Area under the ROC curve on pairs sampled after ``train_until``."""
    test = model.transform(rows.where(F.col("sampled_on") > F.lit(train_until)))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(test)


def qc_failure_risk_model(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                          rules: QCRules = DEFAULT_RULES,
                          train_until: dt.date = DEFAULT_TRAIN_UNTIL) -> DataFrame:
    """Held-out replicate pairs (sampled after ``train_until``) with their predicted failure risk."""
    # Model fitting passes over the rows many times; they are written once.
    rows = materialize(training_rows(screened_pairs(spark, tables_dir, window, rules), rules),
                       "risk_rows")
    model = fit_risk_model(rows, train_until)
    return score_pairs(model, rows.where(F.col("sampled_on") > F.lit(train_until)))


def qc_failure_risk_factors(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                            rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """What raises or lowers the risk that a replicate pair fails, learned from all pairs; highest risk first."""
    rows = materialize(training_rows(screened_pairs(spark, tables_dir, window, rules), rules), "risk_rows")
    factors = risk_factors(risk_pipeline().fit(rows), rows)
    return factors.orderBy(F.desc("log_odds"), "feature", "level")
