"""Plankton QC jobs: replicate taxon pairs, Bray-Curtis scores and their summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FAIL, FULL_HISTORY, DateWindow, QCRules
from aquaqc.functions.dates import id_year, sample_date
from aquaqc.functions.nulls import in_set
from aquaqc.operators import biology as bio
from aquaqc.operators import communities
from aquaqc.operators.joins import null_safe_join
from aquaqc.operators.stats import exact_median
from aquaqc.operators.summaries import share_of_total
from aquaqc.session import materialize
from aquaqc.sources.tables import LabTables


@dataclass
class BiologyRun:
    headers: DataFrame
    qc_taxa: DataFrame
    field_taxa: DataFrame
    pairs: DataFrame


def biology_run(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                rules: QCRules = DEFAULT_RULES) -> BiologyRun:
    t = LabTables(spark, tables_dir)
    headers = bio.select_headers(t.qc_biosamples, window, rules)
    qc_taxa = bio.select_qc_taxa(t.qc_bioresults, headers, window, rules)
    field_taxa = bio.select_field_taxa(t.bioresults, headers)
    aligned = bio.align_taxa(qc_taxa, headers, field_taxa)
    pairs = bio.describe_pairs(aligned, t.taxa, t.sample_type_codes)
    return BiologyRun(headers, qc_taxa, field_taxa, pairs)


def prepare_biology(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                    rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Each QC taxon row aligned with its field taxon row, named and zero-filled."""
    return biology_run(spark, tables_dir, window, rules).pairs


def _scores(run: BiologyRun, rules: QCRules, keys) -> DataFrame:
    rows = bio.scored_rows(run.pairs).select(*keys, "density_og", "density_qc")
    if rules.include_field_only_taxa:
        extra = bio.field_only_rows(run.headers, run.field_taxa, run.qc_taxa)
        rows = rows.unionByName(bio.scored_rows(extra).select(*keys, "density_og", "density_qc"))
    return bio.bray_curtis_scores(rows, keys, rules)


def bray_curtis(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Bray-Curtis index and verdict per (location, field sample, QC type, sample type);
    replicates of one type are pooled."""
    return _scores(biology_run(spark, tables_dir, window, rules), rules, list(rules.bray_curtis_keys))


def bray_curtis_all_taxa(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                         rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Bray-Curtis scores that also count taxa seen only in the field sample."""
    from dataclasses import replace
    r = replace(rules, include_field_only_taxa=True)
    return _scores(biology_run(spark, tables_dir, window, r), r, list(r.bray_curtis_keys))


def bray_curtis_per_qc_sample(spark: SparkSession, tables_dir: str,
                              window: DateWindow = FULL_HISTORY,
                              rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Bray-Curtis scores per individual QC sample rather than pooled by type."""
    keys = ["loc_id", "og_sample", "qc_sample", "qc_type", "sample_type"]
    return _scores(biology_run(spark, tables_dir, window, rules), rules, keys)


def score_statistics(scores: DataFrame) -> DataFrame:
    """One row: number of scored groups, mean and exact median index (NULL without groups)."""
    keyed = scores.withColumn("__all", F.lit(1))
    basic = keyed.groupBy("__all").agg(
        F.count(F.lit(1)).alias("n"), F.avg("bray_curtis_index").alias("mean_index"))
    # A grouped aggregate yields no row for empty input; the union restores the one row.
    basic = basic.unionByName(
        scores.sparkSession.range(1).select(
            F.lit(1).alias("__all"), F.lit(0).cast("bigint").alias("n"),
            F.lit(None).cast("double").alias("mean_index"))
    ).groupBy("__all").agg(F.sum("n").alias("n"), F.max("mean_index").alias("mean_index"))
    med = exact_median(keyed, ["__all"], "bray_curtis_index", "median_index")
    return null_safe_join(basic, med, ["__all"], "left").select("n", "mean_index", "median_index")


def score_distribution(scores: DataFrame) -> DataFrame:
    counts = scores.groupBy("bc_result").agg(F.count(F.lit(1)).alias("count"))
    return share_of_total(counts, [])


def bray_curtis_statistics(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                           rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Number of scored groups with the mean and exact median index; one row always."""
    return score_statistics(bray_curtis(spark, tables_dir, window, rules))


def bray_curtis_distribution(spark: SparkSession, tables_dir: str,
                             window: DateWindow = FULL_HISTORY,
                             rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Count and percentage of passing and failing replicate groups."""
    return score_distribution(bray_curtis(spark, tables_dir, window, rules))


def unmatched_bio_qc_samples(spark: SparkSession, tables_dir: str,
                             window: DateWindow = FULL_HISTORY,
                             rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Plankton QC headers that cannot be scored properly, with the first reason that applies."""
    run = biology_run(spark, tables_dir, window, rules)
    keys = list(bio.HEADER_KEYS)
    hdr = run.headers.select(*keys, "assoc_samp")
    with_taxa = null_safe_join(
        hdr, run.qc_taxa.select(*keys).distinct().withColumn("has_qc_taxa", F.lit(True)), keys, "left")
    field_ids = run.field_taxa.select("loc_id", F.col("sample_num").alias("assoc_samp")).distinct() \
        .withColumn("has_field_taxa", F.lit(True))
    flagged = null_safe_join(with_taxa, field_ids, ["loc_id", "assoc_samp"], "left")
    reason = (
        F.when(F.col("has_qc_taxa").isNull(), F.lit("no_qc_taxa"))
        .when(F.col("assoc_samp").isNull(), F.lit("no_assoc_samp"))
        .when(F.col("has_field_taxa").isNull(), F.lit("no_field_taxa"))
    )
    # A header repeated with different field ids yields one row per distinct reason;
    # the first reason in rule order is kept.
    rank = F.when(reason == "no_qc_taxa", 0).when(reason == "no_assoc_samp", 1).otherwise(2)
    listed = flagged.select(*keys, reason.alias("reason"), rank.alias("rank")).where(
        F.col("reason").isNotNull())
    return listed.groupBy(*keys).agg(F.min(F.struct("rank", "reason"))["reason"].alias("reason"))


def pooled_bio_replicates(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                          rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Bray-Curtis groups that pool more than one QC sample of the same type."""
    rows = bio.scored_rows(prepare_biology(spark, tables_dir, window, rules))
    return rows.where(F.col("qc_sample").isNotNull()).groupBy(*rules.bray_curtis_keys).agg(
        F.count_distinct("qc_sample").alias("n_qc_samples")).where(F.col("n_qc_samples") > 1)


def failed_bio_pairs_for_review(spark: SparkSession, tables_dir: str,
                                window: DateWindow = FULL_HISTORY,
                                rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Taxon rows of every failing replicate group, with the group's index."""
    run = biology_run(spark, tables_dir, window, rules)
    keys = list(rules.bray_curtis_keys)
    scores = _scores(run, rules, keys).where(F.col("bc_result") == FAIL).select(
        *keys, "bray_curtis_index")
    return null_safe_join(run.pairs, scores, keys, "inner")


def approx_bray_curtis_median(spark: SparkSession, tables_dir: str,
                              window: DateWindow = FULL_HISTORY, rules: QCRules = DEFAULT_RULES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median index per sample type and year of the field sample date."""
    scores = bray_curtis(spark, tables_dir, window, rules)
    return scores.groupBy("sample_type", id_year(F.col("og_sample")).alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("bray_curtis_index", 0.5, accuracy).alias("median_index"))


def swapped_plankton_samples(spark: SparkSession, tables_dir: str, rules: QCRules = DEFAULT_RULES,
                             days: int = 7) -> DataFrame:
    """Plankton QC samples and the field sample of about the same time whose community is nearest.

    ``swapped`` is true where that is nearer than the sample's own field sample, which
    points to swapped or mislabelled bottles.
    """
    t = LabTables(spark, tables_dir)
    is_plankton = in_set(F.col("sample_type"), rules.plankton_types)
    keys = list(bio.HEADER_KEYS)
    # Written, so that a sample keeps its number.
    samples = materialize(
        t.qc_biosamples.where(is_plankton & F.col("assoc_samp").isNotNull()).distinct()
        .withColumn("day", sample_date(F.col("qc_sample"))).where("day is not null")
        .withColumn("qc", F.monotonically_increasing_id()), "plankton_qc_samples")
    found = communities.densities(t.qc_bioresults.where(is_plankton), keys)
    qc_taxa = null_safe_join(samples, found, keys, "inner").select("qc", "day", "loc_id", "assoc_samp", "taxacode", "density")
    qc_taxa = materialize(communities.with_totals(qc_taxa, ["qc"], "qc_total"), "qc_taxa")
    field = communities.densities(t.bioresults.where(is_plankton), communities.FIELD_KEYS)
    field = materialize(communities.with_totals(field, communities.FIELD_KEYS, "field_total").withColumn(
        "day", sample_date(F.col("sample_num"))), "field_taxa")
    nearest = communities.nearest_communities(qc_taxa, field, days)
    return samples.join(nearest, "qc").select(
        *keys, "assoc_samp", "own_index", "nearest_loc_id", "nearest_sample", "nearest_index",
        (F.col("nearest_index") < F.col("own_index")).alias("swapped"))
