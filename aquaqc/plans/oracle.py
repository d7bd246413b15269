"""Reference SQL per query name, for checking the Spark jobs against DuckDB."""

from __future__ import annotations

from aquaqc.plans import audits_sql as aud
from aquaqc.plans import biology_sql as bio
from aquaqc.plans import calibration_sql as cal
from aquaqc.plans import chemistry_sql as chem
from aquaqc.plans import evidence_sql as evi
from aquaqc.plans import intake_sql as int_
from aquaqc.plans import trends_sql as tre


def reference_sql() -> dict[str, str]:
    return {
        "filter_date_window": chem.FILTER_DATE_WINDOW_SQL,
        "sample_date": chem.SAMPLE_DATE_SQL,
        "dedup_results": chem.DEDUP_RESULTS_SQL,
        "conflicting_results": chem.CONFLICTING_RESULTS_SQL,
        "prepare_chemistry": chem.PREPARE_CHEMISTRY_SQL,
        "pair_conflicts": chem.PAIR_CONFLICTS_SQL,
        "collapsed_blank_pairs": chem.COLLAPSED_BLANK_PAIRS_SQL,
        "unpaired_replicates": chem.UNPAIRED_REPLICATES_SQL,
        "unit_mismatch_pairs": chem.UNIT_MISMATCH_PAIRS_SQL,
        "screen_chemistry": chem.SCREEN_CHEMISTRY_SQL,
        "split_by_qc_group": chem.SPLIT_BY_QC_GROUP_SQL,
        "total_nitrogen_status": chem.TOTAL_NITROGEN_STATUS_SQL,
        "nitrogen_missing_component": chem.NITROGEN_MISSING_COMPONENT_SQL,
        "rescued_by_tier2": chem.RESCUED_BY_TIER2_SQL,
        "failed_rows_for_review": chem.FAILED_ROWS_FOR_REVIEW_SQL,
        "fail_rate_by_location": chem.FAIL_RATE_BY_LOCATION_SQL,
        "fail_rate_by_parameter": chem.FAIL_RATE_BY_PARAMETER_SQL,
        "fail_rate_by_year": chem.FAIL_RATE_BY_YEAR_SQL,
        "status_distribution": chem.STATUS_DISTRIBUTION_SQL,
        "rpd_statistics": chem.RPD_STATISTICS_SQL,
        "worst_chem_dup_parameters": chem.WORST_CHEM_DUP_PARAMETERS_SQL,
        "monthly_fail_trend": chem.MONTHLY_FAIL_TREND_SQL,
        "lab_fail_rates": chem.LAB_FAIL_RATES_SQL,
        "fail_rate_rollup": chem.FAIL_RATE_ROLLUP_SQL,
        "blank_contamination_by_analyte": chem.BLANK_CONTAMINATION_BY_ANALYTE_SQL,
        "rpd_by_concentration_band": chem.RPD_BY_CONCENTRATION_BAND_SQL,
        "location_fail_map": chem.LOCATION_FAIL_MAP_SQL,
        "prepare_biology": bio.PREPARE_BIOLOGY_SQL,
        "bray_curtis": bio.BRAY_CURTIS_SQL,
        "bray_curtis_per_qc_sample": bio.BRAY_CURTIS_PER_QC_SAMPLE_SQL,
        "bray_curtis_all_taxa": bio.BRAY_CURTIS_ALL_TAXA_SQL,
        "bray_curtis_distribution": bio.BRAY_CURTIS_DISTRIBUTION_SQL,
        "bray_curtis_statistics": bio.BRAY_CURTIS_STATISTICS_SQL,
        "pooled_bio_replicates": bio.POOLED_BIO_REPLICATES_SQL,
        "failed_bio_pairs_for_review": bio.FAILED_BIO_PAIRS_FOR_REVIEW_SQL,
        "unmatched_bio_qc_samples": bio.UNMATCHED_BIO_QC_SAMPLES_SQL,
        "swapped_plankton_samples": bio.SWAPPED_PLANKTON_SAMPLES_SQL,
        "scan_calibration_logs": cal.SCAN_CALIBRATION_LOGS_SQL,
        "calibration_dates": cal.CALIBRATION_DATES_SQL,
        "filter_sensor_readings": cal.FILTER_SENSOR_READINGS_SQL,
        "sampling_days": cal.SAMPLING_DAYS_SQL,
        "required_sensors": cal.REQUIRED_SENSORS_SQL,
        "latest_calibration": cal.LATEST_CALIBRATION_SQL,
        "calibration_tracking": cal.CALIBRATION_TRACKING_SQL,
        "lake_profile_days": cal.LAKE_PROFILE_DAYS_SQL,
        "calibration_compliance_by_sensor": cal.CALIBRATION_COMPLIANCE_BY_SENSOR_SQL,
        "sensor_days_missing_calibration": cal.SENSOR_DAYS_MISSING_CALIBRATION_SQL,
        "sonde_reading_calibration": evi.SONDE_READING_CALIBRATION_SQL,
        "qualified_field_results": evi.QUALIFIED_FIELD_RESULTS_SQL,
        "blank_carryover": evi.BLANK_CARRYOVER_SQL,
        "nondetect_statistics": tre.NONDETECT_STATISTICS_SQL,
        "neighbour_disagreement": tre.NEIGHBOUR_DISAGREEMENT_SQL,
        "unusual_results": tre.UNUSUAL_RESULTS_SQL,
        "quarantine_results": int_.QUARANTINE_RESULTS_SQL,
        "inconsistent_fractions": int_.INCONSISTENT_FRACTIONS_SQL,
        "samples_collected_vs_projected": aud.SAMPLES_COLLECTED_VS_PROJECTED_SQL,
        "repaired_sample_ids": aud.REPAIRED_SAMPLE_IDS_SQL,
        "location_coordinates": aud.LOCATION_COORDINATES_SQL,
        "sampled_locations": aud.SAMPLED_LOCATIONS_SQL,
        "analyte_name_conflicts": aud.ANALYTE_NAME_CONFLICTS_SQL,
        "unknown_codes": aud.UNKNOWN_CODES_SQL,
        "orphan_qc_results": aud.ORPHAN_QC_RESULTS_SQL,
        "qc_frequency_by_location_year": aud.QC_FREQUENCY_BY_LOCATION_YEAR_SQL,
    }
