"""Station coordinates and data-quality audits of the lab tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FULL_HISTORY, DateWindow, QCRules
from aquaqc.functions.dates import filter_window, id_year, sample_date
from aquaqc.functions.nulls import in_set
from aquaqc.functions.rules import dms_to_decimal, ratio, trim_whitespace
from aquaqc.operators.joins import null_safe_join
from aquaqc.operators.summaries import fail_rates, with_fail_ratio
from aquaqc.operators.typos import near_ids
from aquaqc.plans.chemistry import screened_pairs
from aquaqc.session import materialize
from aquaqc.sources.tables import LabTables


# -- stations --------------------------------------------------------------------------------

def coordinates(locations: DataFrame) -> DataFrame:
    """Decimal degrees from degree-minute-second parts; longitudes are stored unsigned, west."""
    return locations.select(
        "loc_id", "loc_desc",
        dms_to_decimal(F.col("lat_deg"), F.col("lat_min"), F.col("lat_sec")).alias("latitude_dd"),
        dms_to_decimal(F.col("long_deg"), F.col("long_min"), F.col("long_sec"), west=True)
        .alias("longitude_dd"),
    )


def location_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coordinates(LabTables(spark, tables_dir).locations)


def sampled_locations(spark: SparkSession, tables_dir: str,
                      window: DateWindow = FULL_HISTORY) -> DataFrame:
    """Stations with at least one field result in the window."""
    t = LabTables(spark, tables_dir)
    used = filter_window(t.results, "sample_num", window).select("loc_id").distinct()
    return coordinates(t.locations).join(used, "loc_id", "left_semi")


def location_fail_map(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                      rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Sampled stations with their fail counts summed over the report groups."""
    rates = fail_rates(screened_pairs(spark, tables_dir, window, rules), ["loc_id"])
    per_loc = with_fail_ratio(rates.groupBy("loc_id").agg(
        F.sum("pass").alias("pass"), F.sum("fail").alias("fail"),
        F.sum("unscored").alias("unscored")))
    stations = sampled_locations(spark, tables_dir, window)
    joined = stations.join(per_loc.select("loc_id", "pass", "fail", "unscored"), "loc_id", "left")
    zero = F.lit(0).cast("bigint")
    filled = joined.select(
        "loc_id", "loc_desc", "latitude_dd", "longitude_dd",
        F.coalesce("pass", zero).alias("pass"), F.coalesce("fail", zero).alias("fail"),
        F.coalesce("unscored", zero).alias("unscored"))
    return with_fail_ratio(filled)


# -- lookup and reference audits --------------------------------------------------------------

def analyte_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyte codes listed more than once in the lookup, with their distinct names."""
    a = LabTables(spark, tables_dir).analytes
    return a.groupBy("storet_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_join(F.array_sort(F.collect_set(trim_whitespace(F.col("anl_short")))), " | ")
        .alias("names"),
    ).where(F.col("rows") > 1)


def unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used in result tables that no lookup table defines, with row counts."""
    t = LabTables(spark, tables_dir)
    analytes = t.analytes.select("storet_num").distinct()
    taxa = t.taxa.select("taxacode").distinct()

    def missing(df: DataFrame, source: str, col: str, lookup: DataFrame) -> DataFrame:
        used = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("code")).agg(
            F.count(F.lit(1)).alias("rows"))
        return used.join(lookup.withColumnRenamed(col, "code"), "code", "left_anti").select(
            F.lit(source).alias("source"), "code", "rows")

    return (
        missing(t.results, "results", "storet_num", analytes)
        .unionByName(missing(t.qc_results, "qc_results", "storet_num", analytes))
        .unionByName(missing(t.bioresults, "bioresults", "taxacode", taxa))
        .unionByName(missing(t.qc_bioresults, "qc_bioresults", "taxacode", taxa))
    )


def orphan_qc_results(spark: SparkSession, tables_dir: str,
                      window: DateWindow = FULL_HISTORY) -> DataFrame:
    """QC results in the window with no header of the same location, QC sample and type."""
    t = LabTables(spark, tables_dir)
    keys = ["loc_id", "qc_sample", "qc_type"]
    qc = filter_window(t.qc_results, "qc_sample", window).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"))
    headers = t.qc_samples
    orphans = null_safe_join(qc, headers.select(*keys), keys, "left_anti")
    any_type = headers.select("loc_id", "qc_sample").distinct().withColumn("header_any_type", F.lit(True))
    flagged = null_safe_join(orphans, any_type, ["loc_id", "qc_sample"], "left")
    return flagged.select(*keys, "rows",
                          F.coalesce("header_any_type", F.lit(False)).alias("header_any_type"))


def repaired_sample_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample ids that lead nowhere, with the right id where one typing mistake explains them.

    QC results look for their header by ``qc_sample``, and headers for their field sample
    by ``assoc_samp``.  ``suggestion`` is the known id of the same station one mistake
    away, unless there are several ``candidates``.
    """
    t = LabTables(spark, tables_dir)

    def repaired(source: str, used: DataFrame, known: DataFrame) -> DataFrame:
        ids = ["loc_id", "sample_id"]
        known = known.distinct()
        counts = used.where("sample_id is not null").groupBy(*ids).agg(F.count(F.lit(1)).alias("rows"))
        # Written, so that Spark knows how few there are when it joins them.
        unknown = materialize(null_safe_join(counts, known, ids, "left_anti"), "unknown_ids")
        found = near_ids(unknown, known).groupBy(*ids).agg(
            F.count(F.lit(1)).alias("candidates"), F.min("candidate").alias("candidate"))
        return null_safe_join(unknown, found, ids).select(
            F.lit(source).alias("source"), *ids, "rows",
            F.coalesce("candidates", F.lit(0).cast("bigint")).alias("candidates"),
            F.when(F.col("candidates") == 1, F.col("candidate")).alias("suggestion"))

    def ids_of(table: DataFrame, column: str) -> DataFrame:
        return table.select("loc_id", F.col(column).alias("sample_id"))

    headers = ids_of(t.qc_samples, "qc_sample")
    return repaired("qc_sample", ids_of(t.qc_results, "qc_sample"), headers).unionByName(
        repaired("assoc_samp", ids_of(t.qc_samples, "assoc_samp"), ids_of(t.results, "sample_num")))


def qc_frequency_by_location_year(spark: SparkSession, tables_dir: str,
                                  rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """QC samples of each kind per field sample, per station and year."""
    t = LabTables(spark, tables_dir)
    field = t.results.select("loc_id", "sample_num", id_year(F.col("sample_num")).alias("year")) \
        .where(F.col("year").isNotNull()).groupBy("loc_id", "year").agg(
        F.count_distinct("sample_num").alias("field_samples"))
    qc = t.qc_samples.select("loc_id", "qc_sample", "qc_type",
                             id_year(F.col("qc_sample")).alias("year")) \
        .where(F.col("year").isNotNull()).distinct()
    qc_type = F.col("qc_type")
    blank_kinds = tuple(rules.blank_types) + ("TBLK",)
    per = qc.groupBy("loc_id", "year").agg(
        F.count_if(in_set(qc_type, rules.replicate_types)).alias("replicates"),
        F.count_if(in_set(qc_type, blank_kinds)).alias("blanks"),
        F.count_if(~in_set(qc_type, tuple(rules.replicate_types) + blank_kinds)).alias("other_qc"),
    )
    joined = null_safe_join(field, per, ["loc_id", "year"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "loc_id", "year", "field_samples",
        F.coalesce("replicates", zero).alias("replicates"),
        F.coalesce("blanks", zero).alias("blanks"),
        F.coalesce("other_qc", zero).alias("other_qc"),
        ratio(F.coalesce("replicates", zero), F.col("field_samples")).alias("replicate_ratio"),
    )


def samples_collected_vs_projected(spark: SparkSession, tables_dir: str,
                                   rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Samples of each kind that a station collected each month, against the same month of the year before.

    There is no sampling plan, so last year's samples are what was to be expected.  Months
    begin a year after the first one with any sample.
    """
    t = LabTables(spark, tables_dir)
    qc_type = F.col("qc_type")
    kind = F.when(in_set(qc_type, rules.replicate_types), "replicate").when(
        in_set(qc_type, (*rules.blank_types, "TBLK")), "blank")

    def samples(table: DataFrame, id_column: str, kind: Column) -> DataFrame:
        return table.select("loc_id", F.col(id_column).alias("sample_id"), kind.alias("kind")).distinct()

    field = samples(t.results, "sample_num", F.lit("field")).union(samples(t.bioresults, "sample_num", F.lit("field")))
    qc = samples(t.qc_samples, "qc_sample", kind).union(samples(t.qc_biosamples, "qc_sample", kind))
    month = F.trunc(sample_date(F.col("sample_id")), "month")
    collected = materialize(
        field.union(qc).distinct().withColumn("month", month)
        .where("loc_id is not null and month is not null and kind is not null")
        .groupBy("loc_id", "month", "kind").agg(F.count(F.lit(1)).alias("collected")), "samples_by_month")
    first, last = collected.agg(F.add_months(F.min("month"), 12), F.max("month")).first()
    projected = collected.select("loc_id", F.add_months("month", 12).alias("month"), "kind", F.col("collected").alias("projected"))
    zero = F.lit(0).cast("bigint")
    both = collected.join(projected, ["loc_id", "month", "kind"], "full").where(F.col("month").between(first, last))
    return both.select("loc_id", "month", "kind", F.coalesce("collected", zero).alias("collected"),
                       F.coalesce("projected", zero).alias("projected")).withColumn(
        "missing", F.greatest(F.col("projected") - F.col("collected"), zero))


def approx_distinct_field_samples(spark: SparkSession, tables_dir: str,
                                  rsd: float = 0.007) -> DataFrame:
    """Approximate distinct field samples per station and year, from a HyperLogLog++ sketch."""
    res = LabTables(spark, tables_dir).results
    year = F.year(sample_date(F.col("sample_num"))).cast("bigint")
    return res.where(year.isNotNull()).groupBy("loc_id", year.alias("year")).agg(
        F.approx_count_distinct("sample_num", rsd).alias("samples"),
        F.count(F.lit(1)).alias("rows"))


def station_sampling_gaps(spark: SparkSession, tables_dir: str,
                          window: DateWindow = FULL_HISTORY) -> DataFrame:
    """Sampling cadence per station: days sampled, first and last day, longest and mean gap.

    Results are first reduced to distinct (station, day) rows with a partial
    aggregate, so the per-station window holds at most the calendar days of
    the window, however many results a busy station has.
    """
    res = filter_window(LabTables(spark, tables_dir).results, "sample_num", window)
    days = res.select("loc_id", sample_date(F.col("sample_num")).alias("day")).distinct()
    prev = F.lag("day").over(Window.partitionBy("loc_id").orderBy("day"))
    gaps = days.withColumn("gap", F.datediff("day", prev))
    return gaps.groupBy("loc_id").agg(
        F.count(F.lit(1)).alias("sampling_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.max("gap").cast("bigint").alias("longest_gap_days"),
        F.avg("gap").alias("mean_gap_days"))
