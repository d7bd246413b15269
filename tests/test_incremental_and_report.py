"""Batch merges of curated results, the report writer, and reruns."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aquaqc.config import FULL_HISTORY, DateWindow
from aquaqc.operators.chemistry import dedup_results
from aquaqc.plans import audits, biology, calibration, chemistry, report
from aquaqc.schemas import LAB_TABLES
from aquaqc.stage_counts import recorded_counts
from aquaqc.streaming.results_merge import backfill, curated_results, merge_batch, merged_years


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def rows(spark, items):
    """items: (sample suffix, text, value, entered day)."""
    data = [("L1", f"20240101{k}", v, t, "00010", "mg/L", None, "LAB", 1.0, dt.datetime(2024, 1, day))
            for k, t, v, day in items]
    return spark.createDataFrame(data, LAB_TABLES["results"])


def test_merge_equals_dedup_of_everything_entered_so_far(spark):
    batches = [
        [("a", "A", 1.0, 2), ("a", "A", 1.0, 2), ("b", "X", 2.0, 2)],
        [("a", "B", 3.0, 3), ("c", "Z", 4.0, 3)],
        [("b", "X", 0.5, 4), ("c", "Z", 4.0, 4)],
    ]
    store = curated_results(spark, tempfile.mkdtemp(prefix="aquaqc-merge-"))
    seen = []
    for i, b in enumerate(batches):
        seen += b
        merge_batch(store, rows(spark, b), i)
        assert multiset(store.current()) == multiset(dedup_results(rows(spark, seen)))
    # Re-applying a batch changes nothing.
    merge_batch(store, rows(spark, batches[1]), 1)
    assert multiset(store.current()) == multiset(dedup_results(rows(spark, seen)))
    # The conflict on key a restores both exact repeats of its first text.
    assert store.current().where(F.col("sample_num") == "20240101a").count() == 3


def test_run_qc_writes_tables_equal_to_the_jobs_and_reruns_identically(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="aquaqc-report-")
    first = {r["output"]: r["rows"] for r in report.run_qc(spark, tables, out_dir=out).collect()}
    second = {r["output"]: r["rows"] for r in report.run_qc(spark, tables, out_dir=out).collect()}
    assert first == second
    screened = chemistry.screen_chemistry(spark, tables)
    assert first["screen_chemistry"] == screened.count()
    root = os.path.join(out, FULL_HISTORY.label)
    written = spark.read.schema(screened.schema).parquet(os.path.join(root, "screen_chemistry"))
    assert multiset(written.select(*screened.columns)) == multiset(screened)
    jobs = {name: getattr(module, name) for module in (chemistry, biology, calibration, audits)
            for name in first if hasattr(module, name)}
    assert set(first) - set(jobs) == {"main_calibration_sheet"}
    for name, job in jobs.items():
        wanted = job(spark, tables)
        written = spark.read.schema(wanted.schema).parquet(os.path.join(root, name))
        assert multiset(written) == multiset(wanted), name


def test_calibration_parts_are_written_apart(spark, data_dir):
    out = tempfile.mkdtemp(prefix="aquaqc-calibration-")
    sheet = calibration.calibration_tracking(spark, os.path.join(data_dir, "sf0.001"), out_dir=out)
    parts = {name: spark.read.parquet(f"{out}/{name}") for name in os.listdir(out)}
    assert set(parts) == {"calibration_tracking", "main_calibration_sheet", "lake_profile_days", "scan_standards"}
    assert multiset(sheet) == multiset(parts["main_calibration_sheet"].union(parts["lake_profile_days"]))
    assert parts["lake_profile_days"].where("not is_profile").count() == 0 < parts["scan_standards"].count()


def test_runs_record_the_rows_of_their_stages(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    pairs = chemistry.prepare_chemistry(spark, tables)
    screened = chemistry.screen_chemistry(spark, tables)
    runs = {}
    for r in recorded_counts(spark).orderBy("started_at").collect():
        runs.setdefault(r["job"], {})[r["stage"]] = r["rows"]
    counts = {r["stage"]: r["rows"] for r in report.stage_row_counts(spark, tables).collect()}
    assert runs["prepare_chemistry"]["chemistry_pairs"] == pairs.count()
    assert runs["screen_chemistry"]["ungrouped"] == screened.where("qc_group is null").count() > 0
    for stages in runs.values():
        before = stages.pop("pairs_before_deduplication")
        assert before >= stages["chemistry_pairs"] and stages.items() <= counts.items()


def test_window_of_the_last_year():
    window = DateWindow.last_days(end=dt.date(2024, 12, 31))
    assert (window.start, window.end) == (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def test_detail_tables_write_one_folder_per_group(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="aquaqc-detail-")
    counts = {r["qc_group"]: r["rows"] for r in report.write_detail_tables(spark, tables, out_dir=out).collect()}
    folder = os.path.join(out, FULL_HISTORY.label, "detail")
    groups = sorted(n.split("=", 1)[1] for n in os.listdir(folder) if n.startswith("qc_group="))
    assert groups == sorted(counts)
    expected = {r["qc_group"]: r["rows"] for r in chemistry.split_by_qc_group(spark, tables).collect()
                if r["qc_group"] in counts}
    assert counts == expected


def test_empty_window_writes_empty_tables_with_full_schema(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    window = DateWindow(dt.date(1990, 1, 1), dt.date(1990, 12, 31))
    out = tempfile.mkdtemp(prefix="aquaqc-empty-")
    counts = {r["output"]: r["rows"] for r in report.run_qc(spark, tables, window, out_dir=out).collect()}
    assert counts.pop("bray_curtis_statistics") == 1
    assert counts.pop("scan_standards") > 0
    assert set(counts.values()) == {0}
    root = os.path.join(out, window.label)
    screened = chemistry.screen_chemistry(spark, tables, window)
    written = spark.read.schema(screened.schema).parquet(os.path.join(root, "screen_chemistry"))
    assert written.count() == 0 and written.columns == screened.columns


def test_a_new_stream_on_existing_state_loses_nothing(spark):
    store = curated_results(spark, tempfile.mkdtemp(prefix="aquaqc-merge-"))
    first, second = [("a", "A", 1.0, 2)], [("b", "B", 2.0, 3)]
    merge_batch(store, rows(spark, first), 0, "one checkpoint")
    merge_batch(store, rows(spark, second), 0, "another checkpoint")
    assert multiset(store.current()) == multiset(dedup_results(rows(spark, first + second)))


def test_backfill_merges_years_that_have_grown(spark):
    store = curated_results(spark, tempfile.mkdtemp(prefix="aquaqc-merge-"))
    early = rows(spark, [("a", "A", 1.0, 2), ("b", "B", 2.0, 3)])
    # New rows with the latest entry time so far, an earlier one, and none.
    late = rows(spark, [("a", "C", 3.0, 3), ("c", "D", 4.0, 1)])
    undated = rows(spark, [("d", "E", 5.0, 1)]).withColumn("entered_at", F.lit(None).cast("timestamp_ntz"))
    backfill(spark, early, store)
    whole = early.union(late).union(undated)
    assert multiset(backfill(spark, whole, store)) == multiset(dedup_results(whole))
    assert merged_years(store) == {2024: 4, None: 1}


def test_a_stopped_batch_is_repaired_by_its_repetition(spark):
    store = curated_results(spark, tempfile.mkdtemp(prefix="aquaqc-merge-"))
    first, second = [("a", "A", 1.0, 2)], [("x", "X", 1.0, 3), ("a", "B", 2.0, 3)]
    merge_batch(store, rows(spark, first), 0)

    def stop(received):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        store.apply(rows(spark, second), "batches", 1, stop)
    assert [r["sample_num"] for r in store.current().collect()] == ["20240101a"]
    merge_batch(store, rows(spark, second), 1)
    assert multiset(store.current()) == multiset(dedup_results(rows(spark, first + second)))


def test_a_batch_leaves_the_files_of_other_months(spark):
    root = tempfile.mkdtemp(prefix="aquaqc-merge-")
    store = curated_results(spark, root)
    january = rows(spark, [("a", "A", 1.0, 2)])
    march = january.withColumn("sample_num", F.lit("20240305b"))
    # An id without a real day, and no id at all.
    undated = january.withColumn("sample_num", F.lit("20249999c")).union(
        january.withColumn("sample_num", F.lit(None).cast("string")))

    def files():
        return {m: set(os.listdir(os.path.join(root, "current", m)))
                for m in os.listdir(os.path.join(root, "current")) if m.startswith("part=")}

    assert store.current().count() == 0
    merge_batch(store, january.union(march).union(undated), 0)
    before = files()
    merge_batch(store, march.withColumn("text_value", F.lit("B")), 1)
    changed = {m for m, names in files().items() if names != before[m]}
    assert len(before) == 3 and changed == {"part=202403"}
    assert store.current().count() == 5
    merge_batch(store, undated, 2)
    assert store.current().count() == 5


def test_merged_results_are_written_without_moving_rows(spark, capsys):
    store = curated_results(spark, tempfile.mkdtemp(prefix="aquaqc-merge-"))
    store._by_part(rows(spark, [("a", "A", 1.0, 2)])).explain("extended")
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Rebalance" not in plan and "Exchange" not in plan


def test_a_second_report_leaves_nothing_of_the_first(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="aquaqc-report-")
    report.write_detail_tables(spark, tables, out_dir=out)
    report.run_qc(spark, tables, out_dir=out)
    assert "detail" not in os.listdir(os.path.join(out, FULL_HISTORY.label))
