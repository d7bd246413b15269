"""Row counts of the stages of each run, kept as a table.

A job records its counts when it has written its stages; Parquet files hold their row
counts, so counting them reads no rows.  ``recorded_counts`` shows all runs.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.config import QCRules
from aquaqc.session import work_dir

SCHEMA = "job string, started_at timestamp, stage string, rows bigint"


def count_stages(stages: dict[str, DataFrame]) -> DataFrame:
    """(stage, rows) of each table."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
              for name, df in stages.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def count_screened(screened: DataFrame, rules: QCRules) -> DataFrame:
    """(stage, rows) of the screened rows and of the parts they are split into, in one pass."""
    parts = {
        "screened": F.lit(True),
        "water": F.col("sample_type") != rules.sediment_type,
        "sediment": F.col("sample_type") == rules.sediment_type,
        "ungrouped": F.col("qc_group").isNull(),
    }
    counted = screened.agg(*[F.count_if(test).alias(name) for name, test in parts.items()])
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(name).alias("rows")) for name in parts])))


def _folder(spark: SparkSession) -> str:
    return work_dir(spark, "stage_counts")


def record_counts(job: str, counts: DataFrame) -> None:
    """Add the (stage, rows) of one run of ``job`` to the table."""
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    counts.select(F.lit(job).alias("job"), now.alias("started_at"), "stage", "rows").coalesce(1).write.mode(
        "append").parquet(_folder(counts.sparkSession))


def recorded_counts(spark: SparkSession) -> DataFrame:
    """(job, started_at, stage, rows) of every run that wrote to the session's shared folder."""
    return spark.read.schema(SCHEMA).parquet(_folder(spark))
