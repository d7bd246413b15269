"""Quality-control evidence beside field results."""

import datetime as dt

from aquaqc.plans.evidence import attach_sample_evidence

RESULTS = "loc_id string, sample_num string, storet_num string, sample_date date"


def test_only_results_of_days_with_qc_samples_are_joined(spark):
    day, later = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    results = spark.createDataFrame([
        ("A", "2024050100000001", "1", day), ("A", "2024050100000002", "1", day), (None, "2024050100000003", "1", day),
        ("A", "2024050200000001", "1", later), ("A", "unknown", "1", None), ("B", "unknown", "1", None)], RESULTS)
    replicates = spark.createDataFrame(
        [("A", "2024050100000001", "1", "Fail"), (None, "2024050100000003", "1", "Pass")],
        "loc_id string, sample_num string, storet_num string, replicate_status string")
    blanks = spark.createDataFrame(
        [("A", "1", day, "Pass"), ("A", "1", None, "Fail")],
        "loc_id string, storet_num string, sample_date date, blank_status string")
    found = attach_sample_evidence(results, replicates, blanks)
    verdicts = {(r.loc_id, r.sample_num): (r.replicate_status, r.blank_status) for r in found.collect()}
    assert found.count() == 6 and verdicts == {
        ("A", "2024050100000001"): ("Fail", "Pass"), ("A", "2024050100000002"): (None, "Pass"),
        (None, "2024050100000003"): ("Pass", None), ("A", "2024050200000001"): (None, None),
        ("A", "unknown"): (None, "Fail"), ("B", "unknown"): (None, None)}
    # The rows of other days have a branch of their own, without the joins.
    assert "Union" in found._jdf.queryExecution().optimizedPlan().toString()
