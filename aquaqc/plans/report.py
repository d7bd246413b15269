"""The whole QC job: screen, score, track calibration, summarise and write the report.

``run_qc`` writes each output table once and computes every summary from the
written screened and biology tables, so the expensive pairing plans run a
single time per job and later stages survive the loss of an executor.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquaqc.functions.dates import filter_window
from aquaqc.config import (
    DEFAULT_RULES, FAIL, FULL_HISTORY, DateWindow, QCRules,
)
from aquaqc.operators import biology as bio
from aquaqc.operators.chemistry import dedup_results
from aquaqc.operators.summaries import fail_rates, report_rows, status_distribution, worst_first
from aquaqc.plans.audits import coordinates
from aquaqc.plans.biology import biology_run, score_distribution, score_statistics
from aquaqc.plans.calibration import calibration_parts, calibration_run
from aquaqc.plans.chemistry import chemistry_run, rpd_summary
from aquaqc.schemas import LAB_TABLES
from aquaqc.session import fresh_folder, work_dir
from aquaqc.sources.tables import LabTables, read_table
from aquaqc.stage_counts import count_screened, count_stages
from aquaqc.sources.writers import fixed, publish_folder, read_written, row_counts, write_table


def with_review_columns(screened: DataFrame) -> DataFrame:
    """Empty reviewer columns and a failure flag for manual review."""
    return screened.withColumns({
        "notes": F.lit(None).cast("string"),
        "dont_use": F.lit(None).cast("string"),
        "failed": F.coalesce(F.col("qc_failed_overall") == FAIL, F.lit(False)),
    })


def write_detail(screened: DataFrame, path: str) -> DataFrame:
    """Write the report groups' rows, one folder per group, and count rows per folder."""
    detail = with_review_columns(report_rows(screened))
    write_table(detail, path, ["qc_group"])
    written = read_written(detail.sparkSession, path, detail)
    return written.groupBy("qc_group").agg(F.count(F.lit(1)).alias("rows"))


def new_report(spark: SparkSession, window: DateWindow, out_dir: str | None) -> str:
    """A new folder beside the window's report, for ``publish_folder`` to put in its place."""
    out = (out_dir or work_dir(spark, "qc_reports")).rstrip("/")
    return f"{out}/_new/{uuid.uuid4().hex}/{window.label}"


def write_detail_tables(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                        rules: QCRules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Write screened chemistry per report group under the window's report folder."""
    new = new_report(spark, window, out_dir)
    counts = fixed(write_detail(chemistry_run(spark, tables_dir, window, rules).screened, f"{new}/detail"))
    publish_folder(spark, f"{new}/detail", f"{report_folder(new)}/detail")
    return counts


def summaries(screened: DataFrame) -> dict[str, DataFrame]:
    """The chemistry report summaries, computed from one screened table."""
    return {
        "fail_rate_by_location": worst_first(fail_rates(screened, ["loc_id"]), "loc_id"),
        "fail_rate_by_parameter": worst_first(fail_rates(screened, ["parameter"]), "parameter"),
        "fail_rate_by_year": worst_first(
            fail_rates(screened, [F.substring("qc_sample", 1, 4).alias("year")]), "year"),
        "status_distribution": status_distribution(screened),
        "rpd_statistics": rpd_summary(screened),
    }


def bio_summaries(scores: DataFrame) -> dict[str, DataFrame]:
    return {
        "bray_curtis_distribution": score_distribution(scores),
        "bray_curtis_statistics": score_statistics(scores),
    }


def report_folder(new: str) -> str:
    """Where the report written to the folder ``new`` belongs."""
    out, _, rest = new.rpartition("/_new/")
    return f"{out}/{rest.partition('/')[2]}"


@dataclass
class ReportPaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def write_report(spark: SparkSession, tables_dir: str, window: DateWindow, rules: QCRules,
                 out_dir: str | None) -> dict[str, tuple[str, StructType]]:
    """Write every report table of one window; returns each table's path and schema.

    The tables are written to a new folder, which takes the report's place at the end.
    """
    out = ReportPaths(new_report(spark, window, out_dir))
    written: dict[str, tuple[str, StructType]] = {}

    def save(name: str, df: DataFrame, partition_by=()) -> DataFrame:
        path = out.table(name)
        write_table(df, path, partition_by)
        written[name] = (path, df.schema)
        return read_written(spark, path, df)

    # Chemistry: screened rows by report group, then summaries from the written table.
    screened = save("screen_chemistry", chemistry_run(spark, tables_dir, window, rules).screened,
                    ["qc_group"])
    for name, df in summaries(screened).items():
        save(name, df)

    # Biology: pairs and scores.
    b = biology_run(spark, tables_dir, window, rules)
    pairs = save("prepare_biology", b.pairs)
    keys = list(rules.bray_curtis_keys)
    rows = bio.scored_rows(pairs).select(*keys, "density_og", "density_qc")
    if rules.include_field_only_taxa:
        extra = bio.field_only_rows(b.headers, b.field_taxa, b.qc_taxa)
        rows = rows.unionByName(bio.scored_rows(extra).select(*keys, "density_og", "density_qc"))
    scores = save("bray_curtis", bio.bray_curtis_scores(rows, keys, rules))
    for name, df in bio_summaries(scores).items():
        save(name, df)

    # Calibration: the sheet, its lake profile days apart, and the standards passed through.
    c = calibration_run(spark, tables_dir, window, rules)
    for name, part in calibration_parts(save("calibration_tracking", c.sheet), c.standards).items():
        save(name, part)

    # Stations sampled in the window.
    t = LabTables(spark, tables_dir)
    used = filter_window(t.results, "sample_num", window).select("loc_id").distinct()
    save("sampled_locations", coordinates(t.locations).join(used, "loc_id", "left_semi"))
    return written


def run_qc(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
           rules: QCRules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Run every branch of the QC job for one window and write its tables.

    Tables go to ``<out_dir>/QC_Report_<start>_to_<end>/<table>``.  The folder
    is replaced as a whole once all are written, so it never mixes two runs, and
    an interrupted run leaves the earlier report as it was.  An empty branch writes empty
    tables with their full schema.  Returns rows written per output.
    """
    written = write_report(spark, tables_dir, window, rules, out_dir)
    counts = fixed(row_counts(spark, written))
    new = written["screen_chemistry"][0].rpartition("/")[0]
    publish_folder(spark, new, report_folder(new))
    return counts


def qc_report(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
              rules: QCRules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Publish the full report for a window: the written detail groups with their summaries,
    biology scores, the calibration sheet and sampled locations, as (output, rows)."""
    written = write_report(spark, tables_dir, window, rules, out_dir)
    path, schema = written["screen_chemistry"]
    screened = spark.read.schema(schema).parquet(path)
    detail = write_detail(screened, path.rsplit("/", 1)[0] + "/detail").select(
        F.concat(F.lit("detail/"), F.col("qc_group")).alias("output"), "rows")
    counts = fixed(row_counts(spark, written).unionByName(detail))
    new = path.rpartition("/")[0]
    publish_folder(spark, new, report_folder(new))
    return counts


def ingest_lab_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the ten lab tables with their declared schemas, write them for later stages,
    and report rows read and rows with a NULL first column per table."""
    root = (out_dir or fresh_folder(spark, "lab_tables")).rstrip("/")
    parts = []
    for name, schema in LAB_TABLES.items():
        df = read_table(spark, tables_dir, name)
        path = f"{root}/{name}.parquet"
        write_table(df, path)
        first = schema.fields[0].name
        parts.append(read_written(spark, path, df).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(first).isNull()).alias("null_first_key"),
        ).select(F.lit(name).alias("table_name"), "rows", "null_first_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return fixed(out)


def stage_row_counts(spark: SparkSession, tables_dir: str, window: DateWindow = FULL_HISTORY,
                     rules: QCRules = DEFAULT_RULES) -> DataFrame:
    """Rows surviving each load, window, deduplication and split stage of a run."""
    chem = chemistry_run(spark, tables_dir, window, rules)
    b = biology_run(spark, tables_dir, window, rules)
    t = LabTables(spark, tables_dir)
    stages = count_stages({
        "qc_results_in_window": chem.qc_results,
        "qc_samples": chem.qc_samples,
        "results_in_window": chem.results,
        "results_deduplicated": dedup_results(chem.results),
        "analytes": t.analytes,
        "qc_biosamples_in_window": b.headers,
        "qc_bioresults_loaded": b.qc_taxa,
        "bioresults_loaded": b.field_taxa,
        "sample_type_codes": t.sample_type_codes,
        "taxa": t.taxa,
        "locations": t.locations,
        "chemistry_pairs": chem.pairs,
    })
    return stages.unionByName(count_screened(chem.screened, rules))
