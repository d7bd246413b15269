"""Report summaries: fail rates, verdict shares and exact statistics.

All summaries aggregate with partial (map-side) aggregation, so hot keys are
combined before the shuffle.  Window functions only run over already
aggregated rows, whose count is bounded by the number of report keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaqc.config import FAIL, PASS, REPORT_GROUPS
from aquaqc.functions.nulls import in_set
from aquaqc.functions.rules import ratio


def report_rows(screened: DataFrame, groups: Sequence[str] = REPORT_GROUPS) -> DataFrame:
    return screened.where(in_set(F.col("qc_group"), groups))


def verdict_counts(verdict: Column) -> list[Column]:
    """pass, fail and unscored counts of a verdict column (NULL and the sentinel are unscored)."""
    return [
        F.count_if(verdict == PASS).alias("pass"),
        F.count_if(verdict == FAIL).alias("fail"),
        (F.count(F.lit(1)) - F.count_if(verdict == PASS) - F.count_if(verdict == FAIL)).alias("unscored"),
    ]


def with_fail_ratio(df: DataFrame) -> DataFrame:
    total = F.col("pass") + F.col("fail")
    return df.withColumn("total", total).withColumn("fail_ratio", ratio(F.col("fail"), F.col("total")))


def fail_rates(screened: DataFrame, keys: Sequence[str | Column],
               groups: Sequence[str] = REPORT_GROUPS) -> DataFrame:
    """pass, fail, unscored, total and fail_ratio per (qc_group, *keys) over report rows."""
    agg = report_rows(screened, groups).groupBy("qc_group", *keys).agg(
        *verdict_counts(F.col("qc_failed_overall")))
    return with_fail_ratio(agg)


def worst_first(df: DataFrame, key: str) -> DataFrame:
    """Order by descending fail ratio, undefined ratios last, then by key."""
    return df.orderBy(F.col("qc_group").asc_nulls_last(), F.desc_nulls_last("fail_ratio"),
                      F.col(key).asc_nulls_last())


def share_of_total(counts: DataFrame, partition: Sequence[str], count_col: str = "count") -> DataFrame:
    """Add ``percentage``: each count as a percentage of its partition's total."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return counts.withColumn(
        "percentage", F.col(count_col).cast("double") / F.sum(count_col).over(w) * F.lit(100.0))


def status_distribution(screened: DataFrame, groups: Sequence[str] = REPORT_GROUPS) -> DataFrame:
    counts = report_rows(screened, groups).groupBy(
        "qc_group", F.col("qc_failed_overall").alias("verdict")).agg(F.count(F.lit(1)).alias("count"))
    return share_of_total(counts, ["qc_group"])
