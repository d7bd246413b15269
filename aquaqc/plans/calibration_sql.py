"""Reference SQL (DuckDB dialect) for the calibration jobs over the full monitoring history."""

from __future__ import annotations

from aquaqc.plans.chemistry_sql import DEDUPED_RESULTS_CTE, id_date_sql

# Sensor sheets and the sensor each one records.
SHEET_SENSORS_SQL = """(VALUES ('DO', 'do'), ('Specific Conductance', 'spec_cond'), ('pH', 'ph'),
    ('ORP', 'orp'), ('Turbidity', 'turb'), ('Phycocyanin', 'phyco'), ('Chlorophyll', 'chl'))
    AS s(sheet, sensor)"""

# Sensor, analyte code and the days a calibration stays valid.
SENSOR_RULES_SQL = """(VALUES ('spec_cond', '00094', 7), ('ph', '00400', 7), ('do', '00299', 0),
    ('do', '00301', 0), ('orp', '00090', 60), ('chl', '32241', 60), ('chl', '32244', 60),
    ('phyco', '32242', 60), ('turb', '00076', 60)) AS r(sensor, storet_num, max_age_days)"""

SENSOR_ORDER = ["spec_cond", "ph", "do", "orp", "chl", "phyco", "turb"]

SCAN_CALIBRATION_LOGS_SQL = """
WITH lines AS (
    SELECT sheet, line_no, string_split(line, ',') AS cells,
           CASE WHEN sheet IN ('ORP', 'Turbidity', 'Phycocyanin', 'Chlorophyll') THEN 4 ELSE 3 END AS lead
    FROM calibration_log_lines
    WHERE sheet IN ('DO', 'Specific Conductance', 'pH', 'ORP', 'Turbidity', 'Phycocyanin', 'Chlorophyll')
      AND line_no > 5)
SELECT sheet, line_no,
    nullif(cells[1], '') AS analyst,
    CAST(try_strptime(nullif(cells[2], ''), '%Y-%m-%d %H:%M:%S') AS DATE) AS cal_date,
    nullif(cells[3], '') AS time,
    CASE WHEN lead = 4 THEN CAST(try_strptime(nullif(cells[4], ''), '%Y-%m-%d %H:%M:%S') AS DATE) END
        AS next_cal_date,
    len(list_filter(list_slice(cells, lead + 1, len(cells)), lambda x: x <> ''))::BIGINT AS n_readings
FROM lines"""

EVENTS_CTE = f"""
logs AS ({SCAN_CALIBRATION_LOGS_SQL}),
events AS (
    SELECT DISTINCT s.sensor, l.cal_date FROM logs l JOIN {SHEET_SENSORS_SQL} ON l.sheet = s.sheet
    WHERE l.cal_date IS NOT NULL)"""

CALIBRATION_DATES_SQL = f"WITH {EVENTS_CTE} SELECT sensor, cal_date FROM events"

READINGS_CTE = f"""
{DEDUPED_RESULTS_CTE},
readings AS (
    SELECT *, {id_date_sql('sample_num')} AS sample_date FROM results_d
    WHERE lab_id = 'FIELD'
      AND storet_num IN ('00094', '00400', '00299', '00301', '00090', '00076', '32241', '32244', '32242'))"""

FILTER_SENSOR_READINGS_SQL = f"WITH {READINGS_CTE} SELECT * FROM readings"

DAYS_CTE = f"""
{READINGS_CTE},
day_codes AS (SELECT DISTINCT sample_date, storet_num FROM readings),
days AS (
    SELECT d.sample_date,
        array_to_string(list_sort(list_distinct(list(regexp_replace(a.anl_short, '^\\s+|\\s+$', '', 'g')))), ', ')
            AS collected_parameters,
        array_to_string(list_sort(list_distinct(list(d.storet_num))), ', ') AS storet_collected,
        bool_and(d.storet_num IN ('00299', '00301')) AS is_profile
    FROM day_codes d LEFT JOIN analytes a ON d.storet_num IS NOT DISTINCT FROM a.storet_num
    GROUP BY d.sample_date),
required AS (
    SELECT DISTINCT d.sample_date, r.sensor, r.max_age_days::BIGINT AS max_age_days
    FROM day_codes d JOIN {SENSOR_RULES_SQL} ON d.storet_num = r.storet_num),
{EVENTS_CTE},
latest AS (
    SELECT q.sample_date, q.sensor, max(e.cal_date) AS cal_date,
           CASE WHEN max(e.cal_date) IS NULL THEN 'Fail' ELSE 'Pass' END AS status
    FROM required q LEFT JOIN events e ON e.sensor = q.sensor
        AND e.cal_date BETWEEN q.sample_date - CAST(q.max_age_days AS INTEGER) AND q.sample_date
    GROUP BY q.sample_date, q.sensor)"""

SAMPLING_DAYS_SQL = f"WITH {DAYS_CTE} SELECT sample_date, collected_parameters, storet_collected FROM days"

REQUIRED_SENSORS_SQL = f"WITH {DAYS_CTE} SELECT * FROM required"

LATEST_CALIBRATION_SQL = f"WITH {DAYS_CTE} SELECT * FROM latest"


def _sheet_columns() -> str:
    cols = []
    for s in SENSOR_ORDER:
        cols.append(f"max(l.cal_date) FILTER (WHERE l.sensor = '{s}') AS {s}_cal_date")
        cols.append(f"CASE WHEN max(l.cal_date) FILTER (WHERE l.sensor = '{s}') IS NOT NULL THEN 'Pass' "
                    f"WHEN count(l.sensor) FILTER (WHERE l.sensor = '{s}') > 0 THEN 'Fail' END AS {s}_status")
    return ",\n        ".join(cols)


SHEET_CTE = f"""
{DAYS_CTE},
sheet AS (
    SELECT d.sample_date, any_value(d.collected_parameters) AS collected_parameters,
        any_value(d.storet_collected) AS storet_collected,
        {_sheet_columns()},
        any_value(d.is_profile) AS is_profile
    FROM days d LEFT JOIN latest l ON d.sample_date = l.sample_date
    GROUP BY d.sample_date)"""

CALIBRATION_TRACKING_SQL = f"WITH {SHEET_CTE} SELECT * FROM sheet"

LAKE_PROFILE_DAYS_SQL = f"WITH {SHEET_CTE} SELECT * FROM sheet WHERE is_profile"

CALIBRATION_COMPLIANCE_BY_SENSOR_SQL = f"""
WITH {DAYS_CTE}
SELECT sensor, year(sample_date)::BIGINT AS year, count(*)::BIGINT AS required,
       count(*) FILTER (WHERE status = 'Pass')::BIGINT AS passed,
       count(*) FILTER (WHERE status = 'Fail')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'Pass')::DOUBLE / count(*)::DOUBLE AS pass_ratio
FROM latest GROUP BY sensor, year(sample_date)"""

SENSOR_DAYS_MISSING_CALIBRATION_SQL = f"""
WITH {DAYS_CTE},
failed AS (SELECT sample_date, sensor FROM latest WHERE status = 'Fail'),
hits AS (
    SELECT f.sample_date, f.sensor, rd.loc_id, count(*)::BIGINT AS readings
    FROM failed f
    JOIN {SENSOR_RULES_SQL} ON r.sensor = f.sensor
    JOIN readings rd ON rd.sample_date = f.sample_date AND rd.storet_num = r.storet_num
    GROUP BY f.sample_date, f.sensor, rd.loc_id)
SELECT h.sample_date, h.sensor, h.loc_id, h.readings,
       (SELECT max(e.cal_date) FROM events e WHERE e.sensor = h.sensor AND e.cal_date < h.sample_date)
           AS last_calibration
FROM hits h"""
