"""Calibration log parsing, the as-of lookup with tolerance, and the sheet."""

import datetime as dt

from pyspark.sql import functions as F

from aquaqc.config import DEFAULT_RULES, FULL_HISTORY
from aquaqc.operators import calibration as cal
from aquaqc.schemas import LAB_TABLES
from aquaqc.sources.calibration_logs import calibration_events, parse_sensor_logs, parse_standards
from aquaqc.streaming.calibration_stream import build_sheet

D = dt.date


def log_lines(spark, sheet, data_lines):
    head = [f"{sheet} Calibration Log", "subtitle", "note,,,", "", "Analyst,Date,Time,a,b"]
    rows = [(sheet, i + 1, line) for i, line in enumerate(head + data_lines)]
    return spark.createDataFrame(rows, "sheet string, line_no bigint, line string")


def test_sensor_log_parsing_skips_headings_and_names_cells_by_position(spark):
    lines = log_lines(spark, "ORP", [
        "AB,2024-06-03 00:00:00,09:15,2024-08-01 00:00:00,1.0,,2.0",
        "",
        ",,,,",
        "CD,not a date,10:00,,3.0",
    ])
    got = {r["line_no"]: r for r in parse_sensor_logs(lines).collect()}
    assert sorted(got) == [6, 7, 8, 9]
    assert got[6]["analyst"] == "AB" and got[6]["cal_date"] == D(2024, 6, 3)
    assert got[6]["next_cal_date"] == D(2024, 8, 1) and got[6]["n_readings"] == 2
    assert got[7]["analyst"] is None and got[7]["n_readings"] == 0
    assert got[8]["cal_date"] is None and got[8]["n_readings"] == 0
    assert got[9]["cal_date"] is None and got[9]["time"] == "10:00"


def test_date_sheets_have_no_next_date_and_events_are_distinct(spark):
    lines = log_lines(spark, "pH", [
        "AB,2024-06-03 00:00:00,09:15,7.0,7.1",
        "AB,2024-06-03 00:00:00,09:15,7.0,7.1",
        "AB,,09:15,7.0",
    ])
    parsed = parse_sensor_logs(lines)
    assert {r["next_cal_date"] for r in parsed.collect()} == {None}
    assert [tuple(r) for r in calibration_events(parsed).collect()] == [("ph", D(2024, 6, 3))]


def test_standards_keep_quoted_commas(spark):
    rows = [("Standards", 1, "Standard,Lot,Comment"),
            ("Standards", 2, 'pH 7,LOT1,"opened, stored cold"'),
            ("Standards", 3, "pH 4,LOT2,")]
    df = spark.createDataFrame(rows, "sheet string, line_no bigint, line string")
    got = {(r["line_no"], r["column_name"]): r["value"] for r in parse_standards(df).collect()}
    assert got[(2, "Comment")] == "opened, stored cold"
    assert got[(3, "Comment")] is None
    assert got[(3, "Lot")] == "LOT2"


def latest(spark, sensor, max_age, day, cal_dates):
    required = spark.createDataFrame([(day, sensor, max_age)],
                                     "sample_date date, sensor string, max_age_days bigint")
    events = spark.createDataFrame([(sensor, d) for d in cal_dates], "sensor string, cal_date date")
    r = cal.latest_calibration(required, events).first()
    return r["cal_date"], r["status"]


def test_as_of_lookup_respects_age_and_never_looks_ahead(spark):
    day = D(2024, 6, 10)
    assert latest(spark, "ph", 7, day, [D(2024, 6, 3)]) == (D(2024, 6, 3), "Pass")
    assert latest(spark, "ph", 7, day, [D(2024, 6, 2)]) == (None, "Fail")
    assert latest(spark, "ph", 7, day, [D(2024, 6, 11)]) == (None, "Fail")
    assert latest(spark, "ph", 7, day, [D(2024, 6, 4), D(2024, 6, 9)]) == (D(2024, 6, 9), "Pass")
    assert latest(spark, "do", 0, day, [D(2024, 6, 9)]) == (None, "Fail")
    assert latest(spark, "do", 0, day, [D(2024, 6, 10)]) == (D(2024, 6, 10), "Pass")


def test_as_of_lookup_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    base = D(2024, 1, 1)
    days = sorted({base + dt.timedelta(days=rnd.randrange(200)) for _ in range(60)})
    cals = sorted({base + dt.timedelta(days=rnd.randrange(200)) for _ in range(25)})
    required = spark.createDataFrame([(d, "orp", 60) for d in days],
                                     "sample_date date, sensor string, max_age_days bigint")
    events = spark.createDataFrame([("orp", d) for d in cals], "sensor string, cal_date date")
    got = {r["sample_date"]: r["cal_date"] for r in cal.latest_calibration(required, events).collect()}
    for d in days:
        window = [c for c in cals if d - dt.timedelta(days=60) <= c <= d]
        assert got[d] == (max(window) if window else None)


def test_sheet_statuses_and_profile_days(spark):
    days = spark.createDataFrame(
        [(D(2024, 6, 10), "DO", "00299", ["00299"]), (D(2024, 6, 11), "DO, pH", "00299, 00400", ["00299", "00400"])],
        "sample_date date, collected_parameters string, storet_collected string, codes array<string>")
    latest_rows = spark.createDataFrame(
        [(D(2024, 6, 10), "do", D(2024, 6, 10), "Pass"), (D(2024, 6, 11), "do", None, "Fail"),
         (D(2024, 6, 11), "ph", D(2024, 6, 5), "Pass")],
        "sample_date date, sensor string, cal_date date, status string")
    sheet = {r["sample_date"]: r for r in cal.calibration_sheet(days, latest_rows, DEFAULT_RULES).collect()}
    a, b = sheet[D(2024, 6, 10)], sheet[D(2024, 6, 11)]
    assert a["is_profile"] and not b["is_profile"]
    assert a["do_status"] == "Pass" and a["turb_status"] is None and a["turb_cal_date"] is None
    assert b["do_status"] == "Fail" and b["do_cal_date"] is None
    assert b["ph_status"] == "Pass" and b["ph_cal_date"] == D(2024, 6, 5)


def test_profile_rule(spark):
    df = spark.createDataFrame([(["00299"],), (["00299", "00301"],), (["00299", "00400"],)], "codes array<string>")
    got = [r[0] for r in df.select(cal.is_profile_day(F.col("codes"))).collect()]
    assert got == [True, True, False]


def test_calibration_gap_runs_match_brute_force(spark):
    import random

    from aquaqc.plans.calibration import calibration_gaps

    rnd = random.Random(5)
    rows = []
    for sensor in ["ph", "do"]:
        day = D(2024, 1, 1)
        for _ in range(80):
            day += dt.timedelta(days=rnd.randrange(1, 4))
            rows.append((day, sensor, None, rnd.choice(["Pass", "Fail", "Fail"])))
    latest_rows = spark.createDataFrame(rows, "sample_date date, sensor string, cal_date date, status string")
    got = sorted((r["sensor"], r["run_start"], r["run_end"], r["failed_days"])
                 for r in calibration_gaps(latest_rows).collect())
    want = []
    for sensor in ["ph", "do"]:
        seq = sorted((d, s) for d, sn, _, s in rows if sn == sensor)
        run = []
        for d, s in seq + [(None, "Pass")]:
            if s == "Fail":
                run.append(d)
            elif run:
                want.append((sensor, run[0], run[-1], len(run)))
                run = []
    assert got == sorted(want)


def test_the_sheet_of_a_batch_compares_its_readings_once(spark):
    reading = ("L1", "20240105A", 7.5, "7.5", "00400", "SU", None, "FIELD", None, dt.datetime(2024, 1, 6))
    analytes = spark.createDataFrame([{"storet_num": "00400", "anl_short": "pH"}], LAB_TABLES["analytes"])
    events = spark.createDataFrame([("ph", dt.date(2024, 1, 5))], "sensor string, cal_date date")
    sheet = build_sheet(spark.createDataFrame([reading, reading], LAB_TABLES["results"]), analytes, events,
                        FULL_HISTORY, DEFAULT_RULES)
    assert [(r["collected_parameters"], r["ph_status"]) for r in sheet.collect()] == [("pH", "Pass")]
    assert not [f for f in sheet.inputFiles() if "rows_of_repeated_keys" in f]
