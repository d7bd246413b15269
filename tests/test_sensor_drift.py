"""Drift of sensors between calibrations, on log lines made up for the test."""

import datetime as dt

from aquaqc.plans import calibration

LINES = [
    ("DO", 5, "Analyst,Date,Time,Initial_DO_mgL,Calibrated_DO_mgL"),
    ("DO", 6, "AS,2024-01-02 00:00:00,08:00,9.5,10"),
    ("DO", 7, "AS,2024-01-02 00:00:00,08:00,9.5,10"),  # a repeated line
    ("DO", 8, "AS,,08:00,9.5,10"),  # no date
    ("DO", 9, "AS,2024-01-12 00:00:00,08:00, 8. ,10"),
    ("DO", 10, "AS,2024-01-13 00:00:00,08:00,n/a,10"),
    ("Turbidity", 5, "Analyst,Cal_Date,Time,Next_Cal_Date,Turb_0_Initial,Turb_124_Initial"),
    ("Turbidity", 6, "RB,2024-02-01 00:00:00,09:00,,0.5,155"),
    ("Turbidity", 7, "RB,2024-02-03 00:00:00"),  # cut short
]


def test_drift_against_each_standard(spark, tmp_path):
    spark.createDataFrame(LINES, "sheet string, line_no long, line string").write.parquet(
        f"{tmp_path}/calibration_log_lines.parquet")
    rows = calibration.sensor_drift(spark, str(tmp_path)).orderBy("line_no", "check").collect()
    found = [(r["line_no"], r["check"], r["cal_date"], r["drift"], r["drift_pct"], r["days_since_previous"])
             for r in rows]
    assert found == [
        (6, "Initial_DO_mgL", dt.date(2024, 1, 2), -0.5, -5.0, None),
        (6, "Turb_0_Initial", dt.date(2024, 2, 1), 0.5, None, None),
        (6, "Turb_124_Initial", dt.date(2024, 2, 1), 31.0, 25.0, None),
        (9, "Initial_DO_mgL", dt.date(2024, 1, 12), -2.0, -20.0, 10),
    ]
