"""Verdicts that change when late field results are left out."""

import datetime as dt
import os

import pytest

from aquaqc.config import FAIL, PASS
from aquaqc.operators import chemistry as chem
from aquaqc.plans import chemistry
from aquaqc.schemas import LAB_TABLES


def test_only_late_results_change_verdicts(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    found = {r["qc_group"]: r for r in chemistry.late_entry_impact(spark, tables).collect()}
    assert sum(r["changed"] for r in found.values()) > 0
    never_late = chemistry.late_entry_impact(spark, tables, days=100_000).collect()
    assert {r["qc_group"]: r["verdicts"] for r in never_late} == {g: r["verdicts"] for g, r in found.items()}
    assert all(r["changed"] == 0 for r in never_late)


@pytest.fixture
def late_partner(spark, tmp_path):
    """Tables of one duplicate, whose field result disagrees and was entered five months later."""
    common = {"loc_id": "L1", "storet_num": "00010", "units": "mg/L", "lab_id": "LAB", "pquant": 1.0}
    header = {"loc_id": "L1", "qc_sample": "20240101Q", "qc_type": "DUP"}
    rows = {
        "results": {**common, "sample_num": "20240101A", "value": 100.0, "text_value": "100",
                    "entered_at": dt.datetime(2024, 6, 1)},
        "qc_results": {**common, **header, "value": 10.0, "text_value": "10", "entered_at": dt.datetime(2024, 1, 5)},
        "qc_samples": {**header, "assoc_samp": "20240101A", "sample_type": "W"},
        "analytes": {"storet_num": "00010", "anl_short": "Iron"},
    }
    for name, row in rows.items():
        spark.createDataFrame([row], LAB_TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def searches(monkeypatch):
    """One entry for each search of the field results."""
    found, search = [], chem.partner_keys
    monkeypatch.setattr(chem, "partner_keys", lambda *tables: found.append(1) or search(*tables))
    return found


def test_screening_with_and_without_late_results_searches_them_once(spark, late_partner, searches):
    changed = chemistry.late_entry_impact(spark, late_partner).collect()
    assert [(r["verdicts"], r["changed"]) for r in changed] == [(1, 1)]
    assert len(searches) == 1


@pytest.mark.parametrize("swapped", [False, True])
def test_comparing_two_cutoffs_searches_field_results_once(spark, late_partner, searches, swapped):
    cutoffs = [(dt.datetime(2024, 3, 1), PASS), (dt.datetime(2024, 12, 31), FAIL)]
    (t1, before), (t2, after) = reversed(cutoffs) if swapped else cutoffs
    changed = chemistry.verdict_changes_between_cutoffs(spark, late_partner, t1=t1, t2=t2).collect()
    assert [(r["verdicts_t1"], r["verdicts_t2"]) for r in changed] == [(before, after)]
    assert len(searches) == 1
