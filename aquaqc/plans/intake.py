"""Checks of reported field results: rows that cannot be used, and results that contradict each other."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FULL_HISTORY, DateWindow, QCRules
from aquaqc.functions.dates import sample_date
from aquaqc.functions.rules import rpd, trim_whitespace
from aquaqc.plans.chemistry import dedup_results
from aquaqc.session import fresh_folder
from aquaqc.sources.tables import LabTables
from aquaqc.sources.writers import read_written, write_table


def text_differs(text: Column, value: Column) -> Column:
    """Whether the reported text is a plain number and the value is not that number."""
    trimmed = trim_whitespace(text)
    is_number = trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.coalesce(is_number, F.lit(False)) & ~trimmed.try_cast("double").eqNullSafe(value)


def find_problems(results: DataFrame, locations: DataFrame, analytes: DataFrame) -> DataFrame:
    """Add ``problems``: what makes a row unusable, joined by commas; empty for a good row.

    The lookups are reduced to their distinct codes, so that they neither add nor drop rows.
    """
    stations = locations.select("loc_id", F.lit(True).alias("has_location")).distinct()
    codes = analytes.select("storet_num", F.lit(True).alias("has_analyte")).distinct()
    looked_up = results.join(stations, "loc_id", "left").join(codes, "storet_num", "left")
    tests = {
        "bad_date": sample_date(F.col("sample_num")).isNull(),
        "unknown_location": F.col("has_location").isNull(),
        "unknown_analyte": F.col("has_analyte").isNull(),
        "no_units": F.col("units").isNull(),
        "no_result": F.col("value").isNull() & F.col("pquant").isNull(),
        "text_differs": text_differs(F.col("text_value"), F.col("value")),
    }
    return looked_up.select(*results.columns, F.concat_ws(",", *[
        F.when(test, F.lit(name)) for name, test in tests.items()]).alias("problems"))


def quarantine_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Field results that cannot be used, with the reasons.

    Writes every result to ``out_dir``: the usable ones to the folder ``rejected=false`` and the
    others to ``rejected=true``.
    """
    t = LabTables(spark, tables_dir)
    checked = find_problems(t.results, t.locations, t.analytes).withColumn("rejected", F.col("problems") != "")
    path = out_dir or fresh_folder(spark, "checked_results")
    write_table(checked, path, ["rejected"])
    return read_written(spark, path, checked).where("rejected").drop("rejected")


@dataclass(frozen=True)
class Fraction:
    """A part of a nutrient, which may be the sum of several analytes, and the analyte of its total."""

    name: str
    parts: tuple[str, ...]
    total: str


FRACTIONS = (
    Fraction("phosphorus", ("00671",), "00665"),
    Fraction("ammonia", ("00610",), "00625"),
    Fraction("nitrogen", ("00625", "00630"), "00600"),
)


def exceeding_parts(results: DataFrame, rules: QCRules) -> DataFrame:
    """Samples in which a part of a nutrient exceeds its total by more than replicates may differ.

    Doubt favours the sample: of repeated results the least counts for a part and the
    greatest for a total, and a non-detect as 0 in a part and as its LOQ in a total.
    """
    codes = sorted({c for f in FRACTIONS for c in (*f.parts, f.total)})
    scale = F.when(F.col("units") == rules.micro_unit, rules.unit_divisor).otherwise(1.0)
    usable = results.where(F.col("storet_num").isin(codes) & F.col("units").isin(rules.micro_unit, rules.milli_unit)
                           & F.coalesce("value", "pquant").isNotNull())

    def of_code(code: str, value: Column) -> Column:
        return F.when(F.col("storet_num") == code, value / scale)

    least = {c: F.min(of_code(c, F.coalesce("value", F.lit(0.0)))).alias(f"least_{c}") for c in codes}
    greatest = {c: F.max(of_code(c, F.coalesce("value", "pquant"))).alias(f"greatest_{c}") for c in codes}
    samples = usable.groupBy("loc_id", "sample_num").agg(*least.values(), *greatest.values())
    checks = F.array(*[F.struct(
        F.lit(f.name).alias("check"), sum((F.col(f"least_{c}") for c in f.parts[1:]), F.col(f"least_{f.parts[0]}")).alias("part"),
        F.col(f"greatest_{f.total}").alias("total")) for f in FRACTIONS])
    found = samples.select("loc_id", "sample_num", F.inline(checks)).withColumn(
        "rpd", F.round(rpd(F.col("part"), F.col("total")), 9))
    return found.where((F.col("part") > F.col("total")) & (F.col("rpd") > rules.rpd_limit))


def inconsistent_fractions(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                           rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Samples in which part of a nutrient exceeds its total, which shows a wrong or swapped result."""
    return exceeding_parts(dedup_results(spark, tables_dir, window), rules)
