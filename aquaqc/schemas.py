"""Declared input schemas.

Codes such as analyte numbers keep their leading zeros, so every input column
has an explicit type and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
LONG = T.LongType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LAB_TABLES: dict[str, T.StructType] = {
    "results": _schema(
        ("loc_id", S), ("sample_num", S), ("value", D), ("text_value", S), ("storet_num", S),
        ("units", S), ("lab_snum", S), ("lab_id", S), ("pquant", D), ("entered_at", TS),
    ),
    "qc_results": _schema(
        ("loc_id", S), ("qc_sample", S), ("lab_id", S), ("storet_num", S), ("units", S),
        ("value", D), ("text_value", S), ("pquant", D), ("qc_type", S), ("lab_snum", S),
        ("entered_at", TS),
    ),
    "qc_samples": _schema(
        ("loc_id", S), ("qc_sample", S), ("qc_type", S), ("assoc_samp", S), ("sample_type", S),
    ),
    "analytes": _schema(("storet_num", S), ("anl_short", S)),
    "qc_biosamples": _schema(
        ("loc_id", S), ("qc_sample", S), ("sample_type", S), ("qc_type", S), ("assoc_samp", S),
    ),
    "qc_bioresults": _schema(
        ("loc_id", S), ("qc_sample", S), ("lab_id", S), ("sample_type", S), ("taxacode", S),
        ("count", D), ("biovolume", D), ("density", D), ("qc_type", S), ("density_units", S),
        ("bv_units", S), ("anal_method", S),
    ),
    "bioresults": _schema(
        ("sample_num", S), ("loc_id", S), ("taxacode", S), ("lab_id", S), ("sample_type", S),
        ("count", D), ("biovolume", D), ("density", D), ("anal_method", S), ("count_units", S),
        ("density_units", S), ("bv_units", S),
    ),
    "sample_type_codes": _schema(("sample_type", S), ("type_name", S)),
    "taxa": _schema(("taxacode", S), ("sci_name", S), ("com_name", S), ("itis_tsn", LONG)),
    "locations": _schema(
        ("loc_id", S), ("lat_deg", D), ("lat_min", D), ("lat_sec", D), ("long_deg", D),
        ("long_min", D), ("long_sec", D), ("loc_desc", S),
    ),
}

# Which sonde took which field sample's readings, and when each sonde's sensors were calibrated.
SONDE_TABLES: dict[str, T.StructType] = {
    "sonde_visits": _schema(("visit_id", LONG), ("sonde_id", LONG), ("loc_id", S), ("sample_num", S)),
    "sonde_calibrations": _schema(
        ("cal_id", LONG), ("sonde_id", LONG), ("sensor", S), ("calibrated_at", TS),
        ("initial_reading", D), ("standard_value", D),
    ),
}

CALIBRATION_LOG_LINES = _schema(("sheet", S), ("line_no", LONG), ("line", S))

# Lookup tables of fixed size: small enough to broadcast once their row count is checked.
LOOKUP_TABLES = ("analytes", "sample_type_codes", "taxa", "locations", "calibration_log_lines")

PAIR_COLUMNS: tuple[str, ...] = (
    "loc_id", "qc_sample", "qc_lab_id", "storet_num", "parameter", "sample_type", "qc_value",
    "text_qc_value", "units_qc", "qc_loq", "qc_type", "qc_lab_sample_num", "field_lab_id",
    "assoc_samp", "field_value", "text_field_value", "units_field", "field_loq",
    "field_lab_sample_num",
)

BIO_PAIR_COLUMNS: tuple[str, ...] = (
    "loc_id", "og_sample", "qc_sample", "sample_type", "type_name", "qc_type", "field_lab_id",
    "qc_lab_id", "sci_name", "common_name", "itis_tsn", "taxacode", "count_og", "density_og",
    "density_units_og", "biovolume_og", "bv_units_og", "count_qc", "density_qc",
    "density_units_qc", "biovolume_qc", "bv_units_qc", "analysis_method",
)
