"""Plankton QC: align replicate taxon lists with their field samples and score them.

A QC sample's taxa are matched with the taxa of the field sample named in its
header.  The community difference is the Bray-Curtis dissimilarity of the
densities, computed per replicate group with one partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaqc.config import DateWindow, QCRules
from aquaqc.functions.dates import filter_window
from aquaqc.functions.nulls import in_set
from aquaqc.functions.rules import bray_curtis_index, bray_curtis_result
from aquaqc.operators.joins import null_safe_join
from aquaqc.schemas import BIO_PAIR_COLUMNS

HEADER_KEYS = ("loc_id", "qc_sample", "qc_type", "sample_type")


def select_headers(qc_biosamples: DataFrame, window: DateWindow, rules: QCRules) -> DataFrame:
    """Plankton QC headers whose QC sample id falls in the window."""
    return filter_window(qc_biosamples, "qc_sample", window).where(
        in_set(F.col("sample_type"), rules.plankton_types))


def select_qc_taxa(qc_bioresults: DataFrame, headers: DataFrame, window: DateWindow,
                   rules: QCRules) -> DataFrame:
    """QC taxon rows of any selected header's QC sample id (matched on the id alone)."""
    rows = filter_window(qc_bioresults, "qc_sample", window).where(
        in_set(F.col("sample_type"), rules.plankton_types))
    ids = headers.select("qc_sample")
    return rows.join(ids, "qc_sample", "left_semi")


def select_field_taxa(bioresults: DataFrame, headers: DataFrame) -> DataFrame:
    """Field taxon rows of any selected header's field sample id (matched on the id alone)."""
    ids = headers.select(F.col("assoc_samp").alias("sample_num"))
    return bioresults.join(ids, "sample_num", "left_semi")


def align_taxa(qc_taxa: DataFrame, headers: DataFrame, field_taxa: DataFrame) -> DataFrame:
    """Each QC taxon row with its header's field sample id and the matching field taxon row.

    Taxa seen only in the field sample are not part of the result.
    """
    qc = qc_taxa.select(
        "loc_id", "qc_sample", "qc_type", "sample_type", "taxacode",
        F.col("lab_id").alias("qc_lab_id"),
        F.col("count").alias("count_qc"), F.col("density").alias("density_qc"),
        F.col("biovolume").alias("biovolume_qc"),
        F.col("density_units").alias("density_units_qc"), F.col("bv_units").alias("bv_units_qc"),
        F.col("anal_method").alias("method_qc"),
    )
    hdr = headers.select(*HEADER_KEYS, F.col("assoc_samp").alias("og_sample"))
    with_header = null_safe_join(qc, hdr, list(HEADER_KEYS), "left")
    field = field_taxa.select(
        "loc_id", F.col("sample_num").alias("og_sample"), "taxacode",
        F.col("lab_id").alias("field_lab_id"), F.col("sample_type").alias("sample_type_og"),
        F.col("count").alias("count_og"), F.col("density").alias("density_og"),
        F.col("biovolume").alias("biovolume_og"),
        F.col("density_units").alias("density_units_og"), F.col("bv_units").alias("bv_units_og"),
        F.col("anal_method").alias("method_og"),
    )
    return null_safe_join(with_header, field, ["loc_id", "og_sample", "taxacode"], "left")


def describe_pairs(aligned: DataFrame, taxa: DataFrame, sample_type_codes: DataFrame) -> DataFrame:
    """Take attributes from the QC side else the field side, add names, zero-fill abundances."""
    df = aligned.withColumns({
        "sample_type": F.coalesce("sample_type", "sample_type_og"),
        "analysis_method": F.coalesce("method_qc", "method_og"),
    })
    types = sample_type_codes.select("sample_type", "type_name")
    df = null_safe_join(df, types, ["sample_type"], "left")
    names = taxa.select("taxacode", "sci_name", F.col("com_name").alias("common_name"), "itis_tsn")
    df = null_safe_join(df, names, ["taxacode"], "left")
    zero = F.lit(0.0)
    df = df.withColumns({
        c: F.coalesce(F.col(c), zero)
        for c in ("count_og", "density_og", "biovolume_og", "count_qc", "density_qc", "biovolume_qc")
    })
    return df.select(*BIO_PAIR_COLUMNS)


def scored_rows(bio_pairs: DataFrame) -> DataFrame:
    """Pairs that can be scored: both the location and the field sample id are known."""
    return bio_pairs.where(F.col("loc_id").isNotNull() & F.col("og_sample").isNotNull())


def bray_curtis_scores(rows: DataFrame, keys: Sequence[str], rules: QCRules) -> DataFrame:
    """Sum field density (A), QC density (B) and their row-wise minimum (C) per group; score."""
    og, qc = F.col("density_og"), F.col("density_qc")
    sums = rows.groupBy(*keys).agg(
        F.sum(og).alias("sum_a"), F.sum(qc).alias("sum_b"),
        F.sum(F.least(og, qc)).alias("sum_c"),
    )
    idx = bray_curtis_index(F.col("sum_a"), F.col("sum_b"), F.col("sum_c"))
    return sums.withColumn("bray_curtis_index", idx).withColumn(
        "bc_result", bray_curtis_result(F.col("bray_curtis_index"), rules))


def field_only_rows(headers: DataFrame, field_taxa: DataFrame, qc_taxa: DataFrame) -> DataFrame:
    """Field taxon rows of each distinct header's field sample without a QC taxon row of that
    QC sample, as score rows with QC density 0."""
    hdr = headers.select(*HEADER_KEYS, F.col("assoc_samp").alias("og_sample")).distinct()
    field = field_taxa.select("loc_id", F.col("sample_num").alias("og_sample"), "taxacode",
                              F.col("density").alias("density_og"))
    per_header = null_safe_join(hdr, field, ["loc_id", "og_sample"], "inner")
    seen = qc_taxa.select(*HEADER_KEYS, "taxacode")
    missing = null_safe_join(per_header, seen, [*HEADER_KEYS, "taxacode"], "left_anti")
    return missing.select(
        "loc_id", "og_sample", "qc_sample", "qc_type", "sample_type",
        F.coalesce(F.col("density_og"), F.lit(0.0)).alias("density_og"),
        F.lit(0.0).alias("density_qc"),
    )
