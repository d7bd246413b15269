"""Station sampling cadence against a direct computation on the smallest tables."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from aquaqc.plans.audits import station_sampling_gaps
from aquaqc.sources.tables import read_table


def test_station_gaps_match_direct_computation(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {r["loc_id"]: r for r in station_sampling_gaps(spark, tables).collect()}
    days = defaultdict(set)
    for r in read_table(spark, tables, "results").select("loc_id", "sample_num").collect():
        s = r["sample_num"]
        try:
            d = dt.datetime.strptime(s[:8], "%Y%m%d").date() if s[:8].isdigit() and len(s) >= 8 else None
        except ValueError:
            d = None
        if d is not None and dt.date(2019, 1, 1) <= d <= dt.date(2024, 12, 31):
            days[r["loc_id"]].add(d)
    assert set(got) == set(days)
    for loc, ds in days.items():
        ds = sorted(ds)
        gaps = [(b - a).days for a, b in zip(ds, ds[1:])]
        row = got[loc]
        assert row["sampling_days"] == len(ds)
        assert (row["first_day"], row["last_day"]) == (ds[0], ds[-1])
        assert row["longest_gap_days"] == (max(gaps) if gaps else None)
        if gaps:
            assert row["mean_gap_days"] == pytest.approx(sum(gaps) / len(gaps))
        else:
            assert row["mean_gap_days"] is None
