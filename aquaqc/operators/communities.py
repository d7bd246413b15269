"""Exact search for the field sample whose plankton community is nearest to a QC sample's.

The Bray-Curtis index of two samples needs only the taxa that both have, so an index
from taxon and sampling day leads from a QC sample to the field samples that share a taxon
with it within some days.  Samples whose total densities differ too much for an index as
low as that of the QC sample's own field sample are left out before densities are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaqc.functions.nulls import nulls_last_key
from aquaqc.functions.rules import bray_curtis_index
from aquaqc.operators.joins import null_safe_join

FIELD_KEYS = ["loc_id", "sample_num"]


def densities(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Density of each taxon of each sample; fully repeated rows count once, and a missing density as 0."""
    return rows.distinct().groupBy(*keys, "taxacode").agg(F.sum(F.coalesce("density", F.lit(0.0))).alias("density"))


def with_totals(taxa: DataFrame, keys: Sequence[str], total: str) -> DataFrame:
    """Add each sample's total density; samples without any drop out."""
    totals = taxa.groupBy(*keys).agg(F.sum("density").alias(total)).where(F.col(total) > 0)
    return null_safe_join(taxa, totals, keys, "inner")


def least_possible_index(a: Column, b: Column) -> Column:
    """The index of samples with total densities ``a`` and ``b`` if one had all that the other has."""
    return F.abs(a - b) / (a + b)


def nearest_communities(qc_taxa: DataFrame, field_taxa: DataFrame, days: int) -> DataFrame:
    """The nearest field sample of each QC sample, and the index of its own one.

    ``qc_taxa``: qc (a number for each QC sample), day, loc_id, assoc_samp, taxacode, density,
    qc_total.  ``field_taxa``: loc_id, sample_num, day, taxacode, density, field_total.  Candidates
    are the own field sample and those of at most ``days`` days before or after.  Of equally near
    ones the first by loc_id and sample_num counts, NULLs last.
    """
    samples = qc_taxa.select("qc", "day", "loc_id", "assoc_samp", "qc_total").distinct()
    field = field_taxa.select(*FIELD_KEYS, F.col("day").alias("field_day"), "field_total").distinct()
    shared = F.sum(F.least("density", "field_density")).alias("shared")
    index = bray_curtis_index(F.col("qc_total"), F.col("field_total"), F.col("shared"))

    own_taxa = field_taxa.select("loc_id", F.col("sample_num").alias("assoc_samp"), "taxacode",
                                 F.col("density").alias("field_density"))
    own_shared = null_safe_join(qc_taxa, own_taxa, ["loc_id", "assoc_samp", "taxacode"], "inner").groupBy("qc").agg(shared)
    own = null_safe_join(samples, field.withColumnRenamed("sample_num", "assoc_samp"), ["loc_id", "assoc_samp"], "inner")
    own = own.join(own_shared, "qc", "left").withColumn("shared", F.coalesce("shared", F.lit(0.0)))
    own = own.select("qc", "loc_id", F.col("assoc_samp").alias("sample_num"), index.alias("index"))

    # The QC sample's taxa look up the field samples of each day around its own.
    around = F.explode(F.sequence(F.date_sub("day", days), F.date_add("day", days))).alias("day")
    asked = qc_taxa.join(own.select("qc", F.col("index").alias("own_index")), "qc", "left").select(
        "qc", around, "taxacode", "density", "qc_total", "own_index")
    listed = field_taxa.where("density > 0").select(*FIELD_KEYS, "day", "taxacode", "field_total",
                                                    F.col("density").alias("field_density"))
    may_be_nearer = least_possible_index(F.col("qc_total"), F.col("field_total")) <= F.coalesce("own_index", F.lit(1.0)) + 1e-9
    met = asked.where("density > 0").join(listed, ["day", "taxacode"]).where(may_be_nearer).groupBy(
        "qc", *FIELD_KEYS, "qc_total", "field_total").agg(shared).select("qc", *FIELD_KEYS, index.alias("index"))

    # Samples that share no taxon have index 1, so the first of each day stands for all of them.
    first = F.min(nulls_last_key(*FIELD_KEYS)).alias("first")
    first_of_day = field.where(F.col("field_day").isNotNull()).groupBy(F.col("field_day").alias("day")).agg(first)
    strangers = samples.select("qc", around).join(first_of_day, "day").groupBy("qc").agg(F.min("first").alias("first"))
    strangers = strangers.select("qc", *[F.col("first")[k].alias(k) for k in FIELD_KEYS], F.lit(1.0).alias("index"))

    ranked = own.unionByName(met).unionByName(strangers).groupBy("qc").agg(
        F.min(F.struct("index", nulls_last_key(*FIELD_KEYS).alias("key"))).alias("nearest"))
    return samples.select("qc").join(own.select("qc", F.col("index").alias("own_index")), "qc", "left").join(
        ranked, "qc", "left").select(
        "qc", "own_index", F.col("nearest.key.loc_id").alias("nearest_loc_id"),
        F.col("nearest.key.sample_num").alias("nearest_sample"), F.col("nearest.index").alias("nearest_index"))
