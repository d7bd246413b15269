"""Reference SQL (DuckDB dialect) for station coordinates and data audits."""

from __future__ import annotations

from aquaqc.plans.chemistry_sql import id_date_sql, in_history_sql

COORDINATES_SQL = """
SELECT loc_id, loc_desc,
       lat_deg + lat_min / 60.0 + lat_sec / 3600.0 AS latitude_dd,
       -(long_deg + long_min / 60.0 + long_sec / 3600.0) AS longitude_dd
FROM locations"""

LOCATION_COORDINATES_SQL = COORDINATES_SQL

SAMPLED_LOCATIONS_SQL = f"""
SELECT * FROM ({COORDINATES_SQL}) c
WHERE c.loc_id IN (SELECT loc_id FROM results WHERE {in_history_sql('sample_num')})"""

ANALYTE_NAME_CONFLICTS_SQL = """
SELECT storet_num, count(*)::BIGINT AS rows,
       array_to_string(list_sort(list_distinct(list(regexp_replace(anl_short, '^\\s+|\\s+$', '', 'g')))), ' | ')
           AS names
FROM analytes GROUP BY storet_num HAVING count(*) > 1"""

UNKNOWN_CODES_SQL = """
SELECT 'results' AS source, storet_num AS code, count(*)::BIGINT AS rows FROM results
WHERE storet_num IS NOT NULL AND storet_num NOT IN (SELECT storet_num FROM analytes) GROUP BY storet_num
UNION ALL
SELECT 'qc_results', storet_num, count(*)::BIGINT FROM qc_results
WHERE storet_num IS NOT NULL AND storet_num NOT IN (SELECT storet_num FROM analytes) GROUP BY storet_num
UNION ALL
SELECT 'bioresults', taxacode, count(*)::BIGINT FROM bioresults
WHERE taxacode IS NOT NULL AND taxacode NOT IN (SELECT taxacode FROM taxa) GROUP BY taxacode
UNION ALL
SELECT 'qc_bioresults', taxacode, count(*)::BIGINT FROM qc_bioresults
WHERE taxacode IS NOT NULL AND taxacode NOT IN (SELECT taxacode FROM taxa) GROUP BY taxacode"""

ORPHAN_QC_RESULTS_SQL = f"""
SELECT q.loc_id, q.qc_sample, q.qc_type, count(*)::BIGINT AS rows,
       EXISTS (SELECT 1 FROM qc_samples h WHERE h.loc_id IS NOT DISTINCT FROM q.loc_id
               AND h.qc_sample IS NOT DISTINCT FROM q.qc_sample) AS header_any_type
FROM qc_results q
WHERE {in_history_sql('q.qc_sample')}
  AND NOT EXISTS (SELECT 1 FROM qc_samples h WHERE h.loc_id IS NOT DISTINCT FROM q.loc_id
                  AND h.qc_sample IS NOT DISTINCT FROM q.qc_sample
                  AND h.qc_type IS NOT DISTINCT FROM q.qc_type)
GROUP BY q.loc_id, q.qc_sample, q.qc_type"""

QC_FREQUENCY_BY_LOCATION_YEAR_SQL = f"""
WITH field AS (
    SELECT loc_id, year({id_date_sql('sample_num')})::BIGINT AS year,
           count(DISTINCT sample_num)::BIGINT AS field_samples
    FROM results WHERE {id_date_sql('sample_num')} IS NOT NULL GROUP BY ALL),
qc AS (
    SELECT DISTINCT loc_id, qc_sample, qc_type, year({id_date_sql('qc_sample')})::BIGINT AS year
    FROM qc_samples WHERE {id_date_sql('qc_sample')} IS NOT NULL),
per AS (
    SELECT loc_id, year,
        count(*) FILTER (WHERE qc_type IN ('DUP', 'SPL', 'DDL'))::BIGINT AS replicates,
        count(*) FILTER (WHERE qc_type IN ('FBLK', 'RNS', 'TBLK'))::BIGINT AS blanks,
        count(*) FILTER (WHERE qc_type IS NULL
                         OR qc_type NOT IN ('DUP', 'SPL', 'DDL', 'FBLK', 'RNS', 'TBLK'))::BIGINT AS other_qc
    FROM qc GROUP BY ALL)
SELECT f.loc_id, f.year, f.field_samples, coalesce(p.replicates, 0) AS replicates,
       coalesce(p.blanks, 0) AS blanks, coalesce(p.other_qc, 0) AS other_qc,
       coalesce(p.replicates, 0)::DOUBLE / f.field_samples::DOUBLE AS replicate_ratio
FROM field f LEFT JOIN per p ON f.loc_id IS NOT DISTINCT FROM p.loc_id AND f.year = p.year"""

REPAIRED_SAMPLE_IDS_SQL = """
WITH used AS (
    SELECT 'qc_sample' AS source, loc_id, qc_sample AS sample_id FROM qc_results
    UNION ALL SELECT 'assoc_samp', loc_id, assoc_samp FROM qc_samples WHERE assoc_samp IS NOT NULL),
known AS (
    SELECT DISTINCT 'qc_sample' AS source, loc_id, qc_sample AS sample_id FROM qc_samples
    UNION SELECT DISTINCT 'assoc_samp', loc_id, sample_num FROM results),
unknown AS (
    SELECT source, loc_id, sample_id, count(*) AS rows FROM used u
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.source = u.source AND k.loc_id IS NOT DISTINCT FROM u.loc_id
                      AND k.sample_id = u.sample_id)
    GROUP BY ALL)
SELECT u.source, u.loc_id, u.sample_id, u.rows, count(k.sample_id) AS candidates,
    CASE WHEN count(k.sample_id) = 1 THEN min(k.sample_id) END AS suggestion
FROM unknown u LEFT JOIN known k ON k.source = u.source AND k.loc_id IS NOT DISTINCT FROM u.loc_id
    AND damerau_levenshtein(k.sample_id, u.sample_id) = 1
GROUP BY ALL"""

SAMPLES_COLLECTED_VS_PROJECTED_SQL = f"""
WITH samples AS (
    SELECT loc_id, sample_num AS id, 'field' AS kind FROM results UNION SELECT loc_id, sample_num, 'field' FROM bioresults
    UNION SELECT loc_id, qc_sample, CASE WHEN qc_type IN ('DUP', 'SPL', 'DDL') THEN 'replicate' ELSE 'blank' END
    FROM (SELECT loc_id, qc_sample, qc_type FROM qc_samples UNION SELECT loc_id, qc_sample, qc_type FROM qc_biosamples)
    WHERE qc_type IN ('DUP', 'SPL', 'DDL', 'FBLK', 'RNS', 'TBLK')),
months AS (
    SELECT loc_id, CAST(date_trunc('month', {id_date_sql('id')}) AS DATE) AS month, kind, count(*) AS n
    FROM samples WHERE loc_id IS NOT NULL AND {id_date_sql('id')} IS NOT NULL GROUP BY ALL),
listed AS (SELECT loc_id, month, kind FROM months
    UNION SELECT loc_id, CAST(month + INTERVAL 1 YEAR AS DATE), kind FROM months)
SELECT l.loc_id, l.month, l.kind, coalesce(c.n, 0) AS collected, coalesce(p.n, 0) AS projected,
    greatest(coalesce(p.n, 0) - coalesce(c.n, 0), 0) AS missing
FROM listed l LEFT JOIN months c ON c.loc_id = l.loc_id AND c.month = l.month AND c.kind = l.kind
LEFT JOIN months p ON p.loc_id = l.loc_id AND p.month + INTERVAL 1 YEAR = l.month AND p.kind = l.kind
WHERE l.month BETWEEN (SELECT min(month) + INTERVAL 1 YEAR FROM months) AND (SELECT max(month) FROM months)"""
