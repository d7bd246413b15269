"""Reference SQL (DuckDB dialect) for long-term statistics of field results, over the full monitoring history."""

from __future__ import annotations

from aquaqc.plans.chemistry_sql import DEDUPED_RESULTS_CTE

NONDETECT_STATISTICS_SQL = f"""
WITH {DEDUPED_RESULTS_CTE},
v AS (
    SELECT loc_id, storet_num, CASE WHEN units = 'ug/L' THEN 'mg/L' ELSE units END AS units, value IS NOT NULL AS hit,
        round(coalesce(value, pquant) / CASE WHEN units = 'ug/L' THEN 1000 ELSE 1 END, 9) AS x
    FROM results_d WHERE loc_id IS NOT NULL AND coalesce(value, pquant) IS NOT NULL),
c AS (SELECT loc_id, storet_num, units, x, count(*) AS n, count(*) FILTER (WHERE hit) AS d FROM v GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY loc_id, storet_num, units ORDER BY x) AS r FROM c),
f AS (
    SELECT *, coalesce(product(1 - d / r) OVER (PARTITION BY loc_id, storet_num, units ORDER BY x DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS f FROM r),
g AS (
    SELECT loc_id, storet_num, units, sum(n)::BIGINT AS n, sum(n - d)::BIGINT AS nondetects, product(1 - d / r) AS rest,
        sum(x * f * d / r) FILTER (WHERE d > 0) AS total, min(x) FILTER (WHERE n > d) AS least,
        min(x) FILTER (WHERE d > 0 AND round(f, 9) >= 0.5) AS middle
    FROM f GROUP BY ALL)
SELECT loc_id, storet_num, units, n, nondetects, total + CASE WHEN rest > 0 THEN rest * least ELSE 0 END AS mean,
    CASE WHEN round(rest, 9) < 0.5 THEN middle END AS median
FROM g"""

MONTHLY_LEVELS_CTE = f"""
{DEDUPED_RESULTS_CTE},
levels AS (
    SELECT loc_id, storet_num, CASE WHEN units = 'ug/L' THEN 'mg/L' ELSE units END AS units,
        substr(sample_num, 1, 6) AS month,
        round(median(coalesce(value, 0.5 * pquant) / CASE WHEN units = 'ug/L' THEN 1000 ELSE 1 END), 9) AS m
    FROM results_d WHERE loc_id IS NOT NULL AND coalesce(value, pquant) IS NOT NULL GROUP BY ALL)"""

NEIGHBOUR_DISAGREEMENT_SQL = f"""
WITH {MONTHLY_LEVELS_CTE},
places AS (
    SELECT loc_id, radians(lat_deg + lat_min / 60 + lat_sec / 3600) AS lat,
        -radians(long_deg + long_min / 60 + long_sec / 3600) AS lon
    FROM locations),
near AS (
    SELECT a.loc_id, b.loc_id AS neighbour FROM places a JOIN places b ON a.loc_id <> b.loc_id
    WHERE 2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= 25),
met AS (
    SELECT l.*, o.m AS other, n.neighbour FROM levels l JOIN near n ON n.loc_id = l.loc_id
    JOIN levels o ON o.loc_id = n.neighbour AND o.storet_num = l.storet_num AND o.month = l.month
        AND o.units IS NOT DISTINCT FROM l.units),
months AS (
    SELECT loc_id, storet_num, units, month, m, round(median(other), 9) AS around FROM met GROUP BY ALL),
counts AS (
    SELECT loc_id, storet_num, units, count(*) AS months, count(*) FILTER (WHERE m > around) AS above,
        count(*) FILTER (WHERE m < around) AS below, round(median(m - around), 9) AS median_difference
    FROM months GROUP BY ALL),
others AS (SELECT loc_id, storet_num, units, count(DISTINCT neighbour) AS neighbours FROM met GROUP BY ALL)
SELECT c.loc_id, c.storet_num, c.units, months, neighbours, above, below, median_difference,
    CASE WHEN above + below > 0 THEN (above - below) / sqrt(above + below) END AS z
FROM counts c JOIN others o ON o.loc_id = c.loc_id AND o.storet_num = c.storet_num
    AND o.units IS NOT DISTINCT FROM c.units"""

UNUSUAL_RESULTS_SQL = f"""
WITH {DEDUPED_RESULTS_CTE},
v AS (
    SELECT loc_id, sample_num, storet_num, CASE WHEN units = 'ug/L' THEN 'mg/L' ELSE units END AS units, lab_id,
        substr(sample_num, 1, 4) AS year,
        round(coalesce(value, 0.5 * pquant) / CASE WHEN units = 'ug/L' THEN 1000 ELSE 1 END, 9) AS value
    FROM results_d WHERE loc_id IS NOT NULL AND coalesce(value, pquant) IS NOT NULL),
years AS (SELECT DISTINCT loc_id, storet_num, units, year FROM v),
q AS (
    SELECT y.*, count(*) AS history, quantile_cont(v.value, 0.25) AS q1, quantile_cont(v.value, 0.75) AS q3
    FROM years y JOIN v ON v.loc_id = y.loc_id AND v.storet_num = y.storet_num
        AND v.units IS NOT DISTINCT FROM y.units AND v.year < y.year
    GROUP BY ALL HAVING count(*) >= 20),
b AS (SELECT *, round(q1 - 3 * (q3 - q1), 9) AS low, round(q3 + 3 * (q3 - q1), 9) AS high FROM q)
SELECT v.loc_id, v.sample_num, v.storet_num, v.units, v.lab_id, v.value, b.history, b.low, b.high
FROM v JOIN b ON b.loc_id = v.loc_id AND b.storet_num = v.storet_num AND b.units IS NOT DISTINCT FROM v.units
    AND b.year = v.year
WHERE v.value < b.low OR v.value > b.high"""
