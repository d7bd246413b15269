"""Reference SQL (DuckDB dialect) for field results with their evidence, over the full monitoring history."""

from __future__ import annotations

from aquaqc.plans.calibration_sql import DAYS_CTE, READINGS_CTE, SENSOR_RULES_SQL
from aquaqc.plans.chemistry_sql import SCREEN_CHEMISTRY_SQL, id_date_sql, in_history_sql

SONDE_READING_CALIBRATION_SQL = f"""
WITH {READINGS_CTE},
sondes AS (
    SELECT loc_id, sample_num, min(sonde_id) AS sonde_id FROM sonde_visits
    GROUP BY loc_id, sample_num HAVING count(DISTINCT sonde_id) = 1),
asked AS (
    SELECT rd.*, r.sensor, r.max_age_days, s.sonde_id FROM readings rd
    JOIN {SENSOR_RULES_SQL} ON r.storet_num = rd.storet_num
    LEFT JOIN sondes s ON s.loc_id IS NOT DISTINCT FROM rd.loc_id AND s.sample_num = rd.sample_num),
probes AS (SELECT DISTINCT sonde_id, sensor, max_age_days, sample_date FROM asked WHERE sonde_id IS NOT NULL),
near AS (
    SELECT p.sonde_id, p.sensor, p.sample_date,
        max(CAST(c.calibrated_at AS DATE)) FILTER (WHERE CAST(c.calibrated_at AS DATE)
            BETWEEN p.sample_date - CAST(p.max_age_days AS INTEGER) AND p.sample_date) AS cal_date,
        min({{'t': c.calibrated_at, 'id': c.cal_id, 'i': c.initial_reading, 's': c.standard_value}})
            FILTER (WHERE CAST(c.calibrated_at AS DATE) > p.sample_date) AS later
    FROM probes p JOIN sonde_calibrations c ON c.sonde_id = p.sonde_id AND c.sensor = p.sensor
    GROUP BY p.sonde_id, p.sensor, p.sample_date)
SELECT a.loc_id, a.sample_num, a.storet_num, a.value, a.sample_date, a.sensor, a.sonde_id, n.cal_date,
    CASE WHEN n.cal_date IS NOT NULL THEN 'Pass' WHEN a.sonde_id IS NOT NULL THEN 'Fail' END AS status,
    n.later.t AS next_cal_at,
    CASE WHEN n.later.s <> 0 THEN 100 * (n.later.i - n.later.s) / n.later.s END AS next_drift_pct
FROM asked a LEFT JOIN near n ON n.sonde_id = a.sonde_id AND n.sensor = a.sensor AND n.sample_date = a.sample_date"""

QUALIFIED_FIELD_RESULTS_SQL = f"""
WITH screened AS ({SCREEN_CHEMISTRY_SQL}),
{DAYS_CTE},
replicates AS (
    SELECT loc_id, assoc_samp, storet_num,
        CASE WHEN bool_or(qc_failed_overall = 'Fail') THEN 'Fail'
             WHEN bool_or(qc_failed_overall = 'Pass') THEN 'Pass' END AS status
    FROM screened WHERE qc_type IN ('DUP', 'SPL', 'DDL') GROUP BY ALL),
blanks AS (
    SELECT loc_id, storet_num, {id_date_sql('qc_sample')} AS day,
        CASE WHEN bool_or(coalesce(value, pquant / 2) >= pquant) THEN 'Fail' ELSE 'Pass' END AS status
    FROM qc_results WHERE qc_type IN ('FBLK', 'RNS') AND pquant IS NOT NULL AND {in_history_sql('qc_sample')}
    GROUP BY ALL),
sensors AS (SELECT l.sample_date, r.storet_num, l.status FROM latest l JOIN {SENSOR_RULES_SQL} ON r.sensor = l.sensor),
found AS (
    SELECT d.*, r.status AS replicate_status, b.status AS blank_status, s.status AS calibration_status,
        count(*) OVER (PARTITION BY d.loc_id, d.sample_num, d.storet_num) > 1 AS conflicting
    FROM results_d d
    LEFT JOIN replicates r ON r.loc_id IS NOT DISTINCT FROM d.loc_id AND r.assoc_samp = d.sample_num
        AND r.storet_num = d.storet_num
    LEFT JOIN blanks b ON b.loc_id IS NOT DISTINCT FROM d.loc_id AND b.storet_num = d.storet_num
        AND b.day = {id_date_sql('d.sample_num')}
    LEFT JOIN sensors s ON d.lab_id = 'FIELD' AND s.storet_num = d.storet_num
        AND s.sample_date = {id_date_sql('d.sample_num')})
SELECT loc_id, sample_num, storet_num, value, text_value, units, lab_id, pquant, entered_at,
    replicate_status, blank_status, calibration_status, conflicting,
    CASE WHEN 'Fail' IN (coalesce(replicate_status, ''), coalesce(blank_status, ''), coalesce(calibration_status, ''))
         THEN 'Fail' ELSE coalesce(replicate_status, blank_status, calibration_status) END AS qc_status
FROM found"""

BLANK_CARRYOVER_SQL = """
WITH blanks AS (
    SELECT loc_id, qc_sample, qc_type, lab_id, storet_num, entered_at, max(coalesce(value, pquant / 2)) AS blank_value
    FROM qc_results WHERE qc_type IN ('FBLK', 'RNS') AND coalesce(value, pquant / 2) >= pquant GROUP BY ALL),
before AS (
    SELECT b.*, (SELECT max(r.entered_at) FROM results r WHERE r.lab_id = b.lab_id AND r.storet_num = b.storet_num
                 AND r.entered_at < b.entered_at) AS field_entered_at
    FROM blanks b),
high AS (
    SELECT DISTINCT lab_id, storet_num, entered_at, sample_num, value FROM results WHERE value >= 5 * pquant),
ranked AS (
    SELECT b.*, h.sample_num AS field_sample_num, h.value AS field_value,
        row_number() OVER (PARTITION BY b.loc_id, b.qc_sample, b.qc_type, b.lab_id, b.storet_num, b.entered_at
                           ORDER BY h.value DESC, h.sample_num) AS place
    FROM before b JOIN high h ON h.lab_id = b.lab_id AND h.storet_num = b.storet_num
        AND h.entered_at = b.field_entered_at)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1"""
