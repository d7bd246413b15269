"""Id dates, windowing, unit reconciliation and conflict-preserving deduplication."""

import datetime as dt

from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, DateWindow
from aquaqc.functions.dates import filter_window, sample_date
from aquaqc.operators import chemistry as chem
from aquaqc.operators.dedup import keep_conflicts
from aquaqc.operators.joins import mark_matches
from aquaqc.schemas import LAB_TABLES


def test_sample_date_reads_only_real_calendar_days(spark):
    ids = ["20240229A", "20230229A", "ABC", None, "20241301X", "2024-01-05", "2024010", "20240105"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["d"] for r in df.select("id", sample_date(F.col("id")).alias("d")).collect()}
    assert got["20240229A"] == dt.date(2024, 2, 29)
    assert got["20240105"] == dt.date(2024, 1, 5)
    for bad in ["20230229A", "ABC", None, "20241301X", "2024-01-05", "2024010"]:
        assert got[bad] is None


def test_window_is_inclusive_and_drops_invalid_ids(spark):
    ids = ["20240101a", "20240131b", "20231231c", "20240201d", "20240230e", "x20240115"]
    df = spark.createDataFrame([(i,) for i in ids], "sample_num string")
    w = DateWindow(dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    kept = sorted(r["sample_num"] for r in filter_window(df, "sample_num", w).collect())
    assert kept == ["20240101a", "20240131b"]


def results_rows(spark, rows):
    schema = LAB_TABLES["results"]
    full = []
    for key, text, value in rows:
        full.append(("L1", f"20240101{key}", value, text, "00010", "mg/L", None, "LAB", 1.0,
                     dt.datetime(2024, 1, 5)))
    return spark.createDataFrame(full, schema)


def test_dedup_keeps_one_agreeing_row_and_every_conflicting_row(spark):
    rows = [
        ("a", "A", 1.0),
        ("b", "A", 1.0), ("b", "A", 2.0),
        ("c", "A", 1.0), ("c", "A", 1.0), ("c", "B", 3.0),
        ("d", "A", 1.0), ("d", None, None),
        ("e", None, None), ("e", None, 5.0),
    ]
    out = chem.dedup_results(results_rows(spark, rows))
    counts = {r["sample_num"][-1]: r["count"] for r in out.groupBy("sample_num").count().collect()}
    assert counts == {"a": 1, "b": 1, "c": 3, "d": 2, "e": 1}
    kept_b = out.where(F.col("sample_num").endswith("b")).first()
    assert kept_b["value"] == 1.0
    kept_e = out.where(F.col("sample_num").endswith("e")).first()
    assert kept_e["value"] == 5.0


def test_dedup_is_idempotent_and_loses_no_text(spark):
    rows = [("a", "X", 1.0), ("a", "X", 1.0), ("b", "Y", 2.0), ("b", "Z", 2.0), ("b", "Z", 2.0)]
    once = chem.dedup_results(results_rows(spark, rows))
    twice = chem.dedup_results(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["text_value"] for r in once.collect()} == {"X", "Y", "Z"}


def test_dedup_matches_null_keys_together(spark):
    df = spark.createDataFrame(
        [(None, "k", "A"), (None, "k", "A"), (None, "k", "A")], "loc_id string, s string, t string")
    out = keep_conflicts(df, ["loc_id", "s"], ["t"])
    assert out.count() == 1


def test_marks_every_match_and_few_other_rows(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, null, string(id)) as k", "id")
    keys = spark.range(0, 20_000, 10).selectExpr("if(id = 0, null, string(id)) as k")
    marked = mark_matches(rows, keys, ["k"], "near")
    assert marked.columns == ["k", "id", "near"] and marked.count() == 20_000
    assert marked.where("id % 10 = 0 and near").count() == 2_000
    assert marked.where("id % 10 != 0 and near").count() < 2_000
    assert mark_matches(rows, keys.limit(0), ["k"], "near").where("near").count() == 0


def test_rows_of_unrepeated_keys_are_not_moved(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = spark.createDataFrame([("a", "X"), ("b", "Y"), ("b", "Y"), ("c", "Y"), ("c", "Z")], "k string, t string")
        out = keep_conflicts(df, ["k"], ["t"])
        assert "LeftAnti" not in out._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, out.collect())) == [("a", "X"), ("b", "Y"), ("c", "Y"), ("c", "Z")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def unit_pairs(spark, rows):
    schema = "units_qc string, units_field string, qc_value double, field_value double, qc_loq double, field_loq double"
    return spark.createDataFrame(rows, schema)


def test_unit_reconciliation_table(spark):
    rows = [
        ("ug/L", "mg/L", 500.0, 0.4, 10.0, 0.1),
        ("mg/L", "ug/L", 0.5, 400.0, 0.1, 10.0),
        ("ug/L", None, 500.0, 4.0, 10.0, 0.1),
        ("mg/L", None, 0.5, 4.0, 0.1, 0.1),
        (None, "mg/L", 0.5, 4.0, 0.1, 0.1),
        (None, "ug/L", 0.5, 4.0, 0.1, 0.1),
        (None, None, 0.5, 4.0, 0.1, 0.1),
        ("mg/L", "uS/cm", 0.5, 4.0, 0.1, 0.1),
    ]
    got = [tuple(r) for r in chem.harmonize_units(unit_pairs(spark, rows), DEFAULT_RULES).select(
        "units_qc", "units_field", "qc_value", "field_value", "qc_loq").collect()]
    assert got == [
        ("mg/L", "mg/L", 0.5, 0.4, 10.0),
        ("mg/L", "mg/L", 0.5, 0.4, 0.1),
        (None, None, None, None, 10.0),
        ("mg/L", None, 0.5, None, 0.1),
        (None, "mg/L", None, 4.0, 0.1),
        (None, None, 0.5, None, 0.1),
        (None, None, None, None, 0.1),
        ("mg/L", "uS/cm", 0.5, 4.0, 0.1),
    ]


def test_unit_options_keep_values_and_convert_loq(spark):
    from dataclasses import replace
    rules = replace(DEFAULT_RULES, null_safe_units=True, convert_loq=True)
    rows = [("ug/L", None, 500.0, None, 10.0, None), ("ug/L", "mg/L", 500.0, 0.4, 10.0, 0.1)]
    got = [tuple(r) for r in chem.harmonize_units(unit_pairs(spark, rows), rules).select(
        "units_qc", "qc_value", "qc_loq").collect()]
    assert got == [("ug/L", 500.0, 10.0), ("mg/L", 0.5, 0.01)]


def test_window_range_reaches_the_parquet_scan(spark, capsys):
    import os

    from aquaqc.plans.chemistry import filter_date_window

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    window = DateWindow(dt.date(2019, 1, 1), dt.date(2024, 12, 31))
    filter_date_window(spark, tables, window).select("loc_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(sample_num,20190101)" in plan
    assert "LessThan(sample_num,20250101)" in plan
    assert "ReadSchema: struct<loc_id:string,sample_num:string>" in plan


def test_conform_table_keeps_codes_as_text_and_matches_case(spark, tmp_path):
    from aquaqc.sources.tables import conform_table, read_csv_table

    raw = spark.createDataFrame([("00094", " Spec Cond"), ("00400", "pH")], "STORET_NUM string, Anl_Short string")
    out = conform_table(raw, "analytes")
    assert out.columns == ["storet_num", "anl_short"]
    assert [r["storet_num"] for r in out.collect()] == ["00094", "00400"]
    path = str(tmp_path / "analytes.csv")
    raw.coalesce(1).write.option("header", True).csv(path)
    assert sorted(r["storet_num"] for r in read_csv_table(spark, path, "analytes").collect()) == ["00094", "00400"]
    nan = spark.createDataFrame([("L1", float("nan"))], "LOC_ID string, lat_deg double")
    with_all = nan.selectExpr("LOC_ID", "lat_deg", "1.0 AS lat_min", "2.0 AS lat_sec", "3.0 AS long_deg",
                              "4.0 AS long_min", "5.0 AS long_sec", "'x' AS loc_desc")
    assert conform_table(with_all, "locations").first()["lat_deg"] is None


def test_dedup_is_exact_when_one_key_holds_a_third_of_the_rows(spark):
    hot_agree = [("h", "A", float(v % 7) + 1.0) for v in range(1500)]
    hot_conflict = [("x", "B" if v % 500 == 0 else "C", 1.0) for v in range(1500)]
    others = [(f"k{i}", "Z", 1.0) for i in range(1500)]
    out = chem.dedup_results(results_rows(spark, hot_agree + hot_conflict + others))
    counts = {r["sample_num"]: r["count"] for r in out.groupBy("sample_num").count().collect()}
    assert counts["20240101h"] == 1
    assert counts["20240101x"] == 1500
    assert sum(v for k, v in counts.items() if k not in ("20240101h", "20240101x")) == 1500
    assert out.where(F.col("sample_num") == "20240101h").first()["value"] == 1.0


def test_conform_table_names_missing_columns(spark):
    import pytest

    from aquaqc.sources.tables import conform_table

    with pytest.raises(ValueError, match="anl_short"):
        conform_table(spark.createDataFrame([("00094",)], "storet_num string"), "analytes")


def test_without_a_window_every_valid_day_counts(spark):
    from aquaqc.config import FULL_HISTORY
    from aquaqc.functions.dates import filter_window

    ids = spark.createDataFrame([("20260314-1",), ("19991231x",), ("20240230a",), ("x",), (None,)], "id string")
    assert {r["id"] for r in filter_window(ids, "id", FULL_HISTORY).collect()} == {"20260314-1", "19991231x"}
