"""Reference SQL (DuckDB dialect) for the checks of reported field results."""

from __future__ import annotations

from aquaqc.plans.chemistry_sql import DEDUPED_RESULTS_CTE, id_date_sql

QUARANTINE_RESULTS_SQL = f"""
SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN {id_date_sql('sample_num')} IS NULL THEN 'bad_date' END,
        CASE WHEN loc_id IS NULL OR loc_id NOT IN (SELECT loc_id FROM locations) THEN 'unknown_location' END,
        CASE WHEN storet_num NOT IN (SELECT storet_num FROM analytes) THEN 'unknown_analyte' END,
        CASE WHEN units IS NULL THEN 'no_units' END,
        CASE WHEN value IS NULL AND pquant IS NULL THEN 'no_result' END,
        CASE WHEN regexp_full_match(trim(text_value, E' \\t\\n\\r'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
            AND try_cast(trim(text_value, E' \\t\\n\\r') AS DOUBLE) IS DISTINCT FROM value THEN 'text_differs' END) AS problems
    FROM results)
WHERE problems <> ''"""

INCONSISTENT_FRACTIONS_SQL = f"""
WITH {DEDUPED_RESULTS_CTE},
v AS (
    SELECT loc_id, sample_num, storet_num,
        min(coalesce(value, 0) / CASE WHEN units = 'ug/L' THEN 1000 ELSE 1 END) AS low,
        max(coalesce(value, pquant) / CASE WHEN units = 'ug/L' THEN 1000 ELSE 1 END) AS high
    FROM results_d WHERE units IN ('mg/L', 'ug/L') AND coalesce(value, pquant) IS NOT NULL GROUP BY ALL),
checks AS (
    SELECT p.loc_id, p.sample_num, c.name AS "check", p.low + coalesce(q.low, 0) AS part, t.high AS total
    FROM (VALUES ('phosphorus', '00671', NULL, '00665'), ('ammonia', '00610', NULL, '00625'),
                 ('nitrogen', '00625', '00630', '00600')) c(name, part, more, total)
    JOIN v p ON p.storet_num = c.part
    JOIN v t ON t.storet_num = c.total AND t.sample_num = p.sample_num AND t.loc_id IS NOT DISTINCT FROM p.loc_id
    LEFT JOIN v q ON q.storet_num = c.more AND q.sample_num = p.sample_num AND q.loc_id IS NOT DISTINCT FROM p.loc_id
    WHERE c.more IS NULL OR q.low IS NOT NULL)
SELECT *, round(abs(abs(part) - abs(total)) / ((abs(part) + abs(total)) / 2) * 100, 9) AS rpd FROM checks
WHERE part > total AND abs(abs(part) - abs(total)) / ((abs(part) + abs(total)) / 2) * 100 > 20"""
