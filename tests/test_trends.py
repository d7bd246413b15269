"""Seasonal trends on results made up for the test."""

import math

import pytest

from aquaqc.plans import trends
from aquaqc.schemas import LAB_TABLES


def result(loc_id, day, value, units="mg/L", pquant=None):
    return (loc_id, f"{day}-1", value, str(value), "00665", units, "s", "lab", pquant, None)


def test_trend_within_one_calendar_month(spark, tmp_path):
    rows = [
        result("A", "20010105", 1.0), result("A", "20010125", 3.0),  # median 2
        result("A", "20010105", 1.0),  # a repeated row
        result("A", "20020110", 3000.0, "ug/L"),
        result("A", "20030110", None, pquant=6.0),  # counts as 3
        result("A", "20040110", 6.0),
        result("A", "20040710", 100.0),  # the only July
        result("A", "20050110", None),
        result(None, "20010110", 1.0),
        result("B", "20010110", 1.0, None),
    ]
    spark.createDataFrame(rows, LAB_TABLES["results"]).write.parquet(f"{tmp_path}/results.parquet")
    found = {r["loc_id"]: r for r in trends.seasonal_trends(spark, str(tmp_path)).collect()}
    assert set(found) == {"A", "B"}
    a, b = found["A"], found["B"]
    # Levels 2, 3, 3, 6: five rises, one tie; slopes 0, 1/2, 1, 4/3, 3/2, 3.
    assert (a["units"], a["years"], a["s"]) == ("mg/L", 4, 5)
    assert a["variance"] == pytest.approx((4 * 3 * 13 - 2 * 9) / 18)
    assert a["z"] == pytest.approx(4 / math.sqrt(138 / 18))
    assert a["slope"] == pytest.approx(7 / 6, abs=1e-8)
    assert tuple(b)[2:] == (None, 1, 0, 0.0, None, None)
