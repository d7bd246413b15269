"""Approximate summaries against their exact counterparts."""

import os

from pyspark.sql import functions as F

from aquaqc.functions.dates import sample_date
from aquaqc.plans.audits import approx_distinct_field_samples
from aquaqc.plans.chemistry import approx_rpd_quantiles, screen_chemistry
from aquaqc.sources.tables import read_table


def test_distinct_samples_within_two_percent_for_most_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    approx = {(r["loc_id"], r["year"]): r["samples"]
              for r in approx_distinct_field_samples(spark, tables).collect()}
    res = read_table(spark, tables, "results")
    year = F.year(sample_date(F.col("sample_num"))).cast("bigint")
    exact = {(r["loc_id"], r["year"]): r["n"] for r in res.where(year.isNotNull()).groupBy(
        "loc_id", year.alias("year")).agg(F.count_distinct("sample_num").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[k] - exact[k]) <= 0.02 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_rpd_quantiles_are_within_one_percent_of_rank(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {(r["qc_group"], r["parameter"]): r for r in approx_rpd_quantiles(spark, tables).collect()}
    rows = screen_chemistry(spark, tables).where(F.col("rpd").isNotNull()).select(
        "qc_group", "parameter", "rpd").collect()
    groups = {}
    for r in rows:
        if r["qc_group"] in ("Sediment", "Phys_DUP", "Chem_DUP", "SPL", "RNS", "FBLK", "TBLK", "DDL"):
            groups.setdefault((r["qc_group"], r["parameter"]), []).append(r["rpd"])
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[k][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n) + 1
