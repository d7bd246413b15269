"""Reference SQL (DuckDB dialect) for the plankton jobs over the full monitoring history."""

from __future__ import annotations

from aquaqc.plans.chemistry_sql import id_date_sql, in_history_sql, nse

PLANKTON = "('PQN', 'PQL', 'ZQL', 'ZQN')"

BIO_PAIRS_CTE = f"""
headers AS (
    SELECT * FROM qc_biosamples WHERE {in_history_sql('qc_sample')} AND sample_type IN {PLANKTON}),
qc_taxa AS (
    SELECT * FROM qc_bioresults
    WHERE {in_history_sql('qc_sample')} AND sample_type IN {PLANKTON}
      AND qc_sample IN (SELECT qc_sample FROM headers)),
field_taxa AS (SELECT * FROM bioresults WHERE sample_num IN (SELECT assoc_samp FROM headers)),
aligned AS (
    SELECT q.loc_id, h.assoc_samp AS og_sample, q.qc_sample,
           coalesce(q.sample_type, f.sample_type) AS sample_type, q.qc_type,
           f.lab_id AS field_lab_id, q.lab_id AS qc_lab_id, q.taxacode,
           coalesce(f.count, 0.0) AS count_og, coalesce(f.density, 0.0) AS density_og,
           f.density_units AS density_units_og, coalesce(f.biovolume, 0.0) AS biovolume_og,
           f.bv_units AS bv_units_og,
           coalesce(q.count, 0.0) AS count_qc, coalesce(q.density, 0.0) AS density_qc,
           q.density_units AS density_units_qc, coalesce(q.biovolume, 0.0) AS biovolume_qc,
           q.bv_units AS bv_units_qc, coalesce(q.anal_method, f.anal_method) AS analysis_method
    FROM qc_taxa q
    LEFT JOIN headers h ON {nse('q', 'h', ['loc_id', 'qc_sample', 'qc_type', 'sample_type'])}
    LEFT JOIN field_taxa f ON q.loc_id IS NOT DISTINCT FROM f.loc_id
        AND h.assoc_samp IS NOT DISTINCT FROM f.sample_num
        AND q.taxacode IS NOT DISTINCT FROM f.taxacode),
bio_pairs AS (
    SELECT a.loc_id, a.og_sample, a.qc_sample, a.sample_type, s.type_name, a.qc_type,
           a.field_lab_id, a.qc_lab_id, t.sci_name, t.com_name AS common_name, t.itis_tsn,
           a.taxacode, a.count_og, a.density_og, a.density_units_og, a.biovolume_og, a.bv_units_og,
           a.count_qc, a.density_qc, a.density_units_qc, a.biovolume_qc, a.bv_units_qc,
           a.analysis_method
    FROM aligned a
    LEFT JOIN sample_type_codes s ON a.sample_type IS NOT DISTINCT FROM s.sample_type
    LEFT JOIN taxa t ON a.taxacode IS NOT DISTINCT FROM t.taxacode)"""

BIO_PAIR_COLUMNS = ("loc_id, og_sample, qc_sample, sample_type, type_name, qc_type, field_lab_id, "
                    "qc_lab_id, sci_name, common_name, itis_tsn, taxacode, count_og, density_og, "
                    "density_units_og, biovolume_og, bv_units_og, count_qc, density_qc, "
                    "density_units_qc, biovolume_qc, bv_units_qc, analysis_method")

PREPARE_BIOLOGY_SQL = f"WITH {BIO_PAIRS_CTE} SELECT {BIO_PAIR_COLUMNS} FROM bio_pairs"


def _scores_sql(keys: str, source: str = "bio_pairs") -> str:
    return f"""
    SELECT {keys}, sum(density_og) AS sum_a, sum(density_qc) AS sum_b,
           sum(least(density_og, density_qc)) AS sum_c,
           CASE WHEN sum(density_og) + sum(density_qc) = 0 THEN 0.0
                ELSE 1 - 2 * sum(least(density_og, density_qc)) / (sum(density_og) + sum(density_qc))
           END AS bray_curtis_index
    FROM {source} WHERE loc_id IS NOT NULL AND og_sample IS NOT NULL
    GROUP BY {keys}"""


BC_KEYS = "loc_id, og_sample, qc_type, sample_type"

SCORES_CTE = f"""{BIO_PAIRS_CTE},
scores AS (
    SELECT *, CASE WHEN bray_curtis_index <= 0.25 THEN 'Pass' ELSE 'Fail' END AS bc_result
    FROM ({_scores_sql(BC_KEYS)}))"""

BRAY_CURTIS_SQL = f"WITH {SCORES_CTE} SELECT * FROM scores"

BRAY_CURTIS_PER_QC_SAMPLE_SQL = f"""
WITH {BIO_PAIRS_CTE}
SELECT *, CASE WHEN bray_curtis_index <= 0.25 THEN 'Pass' ELSE 'Fail' END AS bc_result
FROM ({_scores_sql('loc_id, og_sample, qc_sample, qc_type, sample_type')})"""

BRAY_CURTIS_ALL_TAXA_SQL = f"""
WITH {BIO_PAIRS_CTE},
distinct_headers AS (
    SELECT DISTINCT loc_id, qc_sample, qc_type, sample_type, assoc_samp AS og_sample FROM headers),
field_only AS (
    SELECT h.loc_id, h.og_sample, h.qc_type, h.sample_type, coalesce(f.density, 0.0) AS density_og,
           0.0 AS density_qc
    FROM distinct_headers h
    JOIN field_taxa f ON h.loc_id IS NOT DISTINCT FROM f.loc_id AND h.og_sample IS NOT DISTINCT FROM f.sample_num
    WHERE NOT EXISTS (
        SELECT 1 FROM qc_taxa q
        WHERE {nse('q', 'h', ['loc_id', 'qc_sample', 'qc_type', 'sample_type'])}
          AND q.taxacode IS NOT DISTINCT FROM f.taxacode)),
all_rows AS (
    SELECT loc_id, og_sample, qc_type, sample_type, density_og, density_qc FROM bio_pairs
    UNION ALL SELECT * FROM field_only)
SELECT *, CASE WHEN bray_curtis_index <= 0.25 THEN 'Pass' ELSE 'Fail' END AS bc_result
FROM ({_scores_sql(BC_KEYS, 'all_rows')})"""

BRAY_CURTIS_DISTRIBUTION_SQL = f"""
WITH {SCORES_CTE}
SELECT bc_result, count(*)::BIGINT AS count,
       count(*)::DOUBLE / sum(count(*)) OVER () * 100 AS percentage
FROM scores GROUP BY bc_result"""

BRAY_CURTIS_STATISTICS_SQL = f"""
WITH {SCORES_CTE},
ranked AS (SELECT bray_curtis_index AS v, row_number() OVER (ORDER BY bray_curtis_index) AS k,
                  count(*) OVER () AS n FROM scores)
SELECT (SELECT count(*) FROM scores)::BIGINT AS n,
       (SELECT avg(bray_curtis_index) FROM scores) AS mean_index,
       (SELECT (max(v) FILTER (WHERE k = (n + 1) // 2) + max(v) FILTER (WHERE k = n // 2 + 1)) / 2
        FROM ranked) AS median_index"""

POOLED_BIO_REPLICATES_SQL = f"""
WITH {BIO_PAIRS_CTE}
SELECT {BC_KEYS}, count(DISTINCT qc_sample)::BIGINT AS n_qc_samples
FROM bio_pairs WHERE loc_id IS NOT NULL AND og_sample IS NOT NULL
GROUP BY {BC_KEYS} HAVING count(DISTINCT qc_sample) > 1"""

FAILED_BIO_PAIRS_FOR_REVIEW_SQL = f"""
WITH {SCORES_CTE}
SELECT p.*, s.bray_curtis_index
FROM bio_pairs p JOIN scores s ON {nse('p', 's', ['loc_id', 'og_sample', 'qc_type', 'sample_type'])}
WHERE s.bc_result = 'Fail'"""

UNMATCHED_BIO_QC_SAMPLES_SQL = f"""
WITH {BIO_PAIRS_CTE},
flagged AS (
    SELECT h.loc_id, h.qc_sample, h.qc_type, h.sample_type,
        CASE WHEN NOT EXISTS (SELECT 1 FROM qc_taxa q
                              WHERE {nse('q', 'h', ['loc_id', 'qc_sample', 'qc_type', 'sample_type'])})
                  THEN 0
             WHEN h.assoc_samp IS NULL THEN 1
             WHEN NOT EXISTS (SELECT 1 FROM field_taxa f WHERE f.sample_num = h.assoc_samp
                              AND f.loc_id IS NOT DISTINCT FROM h.loc_id) THEN 2
        END AS r
    FROM headers h)
SELECT loc_id, qc_sample, qc_type, sample_type,
       CASE min(r) WHEN 0 THEN 'no_qc_taxa' WHEN 1 THEN 'no_assoc_samp' ELSE 'no_field_taxa' END AS reason
FROM flagged WHERE r IS NOT NULL GROUP BY loc_id, qc_sample, qc_type, sample_type"""

SWAPPED_PLANKTON_SAMPLES_SQL = f"""
WITH qc AS (
    SELECT *, row_number() OVER () AS id, {id_date_sql('qc_sample')} AS day FROM (
        SELECT DISTINCT * FROM qc_biosamples
        WHERE sample_type IN ('PQN', 'PQL', 'ZQL', 'ZQN') AND assoc_samp IS NOT NULL
            AND {id_date_sql('qc_sample')} IS NOT NULL)),
qt AS (
    SELECT q.id, r.taxacode, sum(coalesce(r.density, 0)) AS density
    FROM qc q JOIN (SELECT DISTINCT * FROM qc_bioresults) r ON {nse('r', 'q', ['loc_id', 'qc_sample', 'qc_type', 'sample_type'])}
    GROUP BY ALL),
qs AS (SELECT id, sum(density) AS b FROM qt GROUP BY id HAVING sum(density) > 0),
ft AS (
    SELECT loc_id, sample_num, taxacode, sum(coalesce(density, 0)) AS density
    FROM (SELECT DISTINCT * FROM bioresults WHERE sample_type IN ('PQN', 'PQL', 'ZQL', 'ZQN')) GROUP BY ALL),
fs AS (SELECT loc_id, sample_num, sum(density) AS a FROM ft GROUP BY ALL HAVING sum(density) > 0),
pairs AS (
    SELECT q.id, f.*, s.b, f.loc_id IS NOT DISTINCT FROM q.loc_id AND f.sample_num = q.assoc_samp AS own,
        coalesce((SELECT sum(least(x.density, y.density)) FROM qt x JOIN ft y ON x.taxacode = y.taxacode
                  WHERE x.id = q.id AND y.loc_id IS NOT DISTINCT FROM f.loc_id AND y.sample_num = f.sample_num), 0) AS c
    FROM qc q JOIN qs s ON s.id = q.id JOIN fs f
        ON (f.loc_id IS NOT DISTINCT FROM q.loc_id AND f.sample_num = q.assoc_samp)
        OR {id_date_sql('f.sample_num')} BETWEEN q.day - 7 AND q.day + 7),
ranked AS (
    SELECT *, 1 - 2 * c / (a + b) AS index,
        row_number() OVER (PARTITION BY id ORDER BY 1 - 2 * c / (a + b), loc_id NULLS LAST, sample_num) AS place
    FROM pairs)
SELECT q.loc_id, q.qc_sample, q.qc_type, q.sample_type, q.assoc_samp, o.index AS own_index,
    n.loc_id AS nearest_loc_id, n.sample_num AS nearest_sample, n.index AS nearest_index, n.index < o.index AS swapped
FROM qc q JOIN qs ON qs.id = q.id
LEFT JOIN ranked o ON o.id = q.id AND o.own LEFT JOIN ranked n ON n.id = q.id AND n.place = 1"""
