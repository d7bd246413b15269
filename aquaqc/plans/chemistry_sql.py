"""Reference SQL (DuckDB dialect) for the chemistry jobs over the full monitoring history.

Each constant is a complete query over the lab tables registered as views under
their own names.  The statements restate the rules independently of the Spark
plans: deduplication uses window ranking instead of aggregates, joins use
``IS NOT DISTINCT FROM``.  Tests compare the jobs with them.
"""

from __future__ import annotations

# The full monitoring history, as in aquaqc.config.FULL_HISTORY.
HISTORY_START = "2019-01-01"
HISTORY_END = "2024-12-31"


def id_date_sql(col: str) -> str:
    """SQL for the date of an id's yyyyMMdd prefix, NULL when it is not a calendar day."""
    head = f"substr({col}, 1, 8)"
    return (f"CASE WHEN regexp_full_match({head}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({head}, '%Y%m%d') AS DATE) END")


def in_history_sql(col: str) -> str:
    return f"({id_date_sql(col)} BETWEEN DATE '{HISTORY_START}' AND DATE '{HISTORY_END}')"


def nse(a: str, b: str, cols) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def _dedup_sql(source: str, keys, texts, order) -> str:
    """Rows of ``source`` after conflict-preserving deduplication."""
    key_list = ", ".join(keys)
    text_enc = " || '|' || ".join(
        f"CASE WHEN {t} IS NULL THEN 'N' ELSE 'V' || length({t}) || ':' || {t} END" for t in texts)
    order_list = ", ".join(f"{c} ASC NULLS LAST" for c in order)
    return f"""
    SELECT * EXCLUDE (__n_texts, __rn) FROM (
        SELECT *,
            count(DISTINCT {text_enc}) OVER (PARTITION BY {key_list}) AS __n_texts,
            row_number() OVER (PARTITION BY {key_list} ORDER BY {order_list}) AS __rn
        FROM {source}
    ) WHERE __n_texts > 1 OR __rn = 1"""


RESULT_COLUMNS = ["loc_id", "sample_num", "value", "text_value", "storet_num", "units",
                  "lab_snum", "lab_id", "pquant", "entered_at"]
PAIR_COLUMNS = ["loc_id", "qc_sample", "qc_lab_id", "storet_num", "parameter", "sample_type",
                "qc_value", "text_qc_value", "units_qc", "qc_loq", "qc_type",
                "qc_lab_sample_num", "field_lab_id", "assoc_samp", "field_value",
                "text_field_value", "units_field", "field_loq", "field_lab_sample_num"]
PAIR_KEYS = ["loc_id", "assoc_samp", "storet_num", "qc_type"]

FILTER_DATE_WINDOW_SQL = f"SELECT * FROM results WHERE {in_history_sql('sample_num')}"

SAMPLE_DATE_SQL = f"""
SELECT sample_id, {id_date_sql('sample_id')} AS sample_date FROM (
    SELECT sample_num AS sample_id FROM results UNION SELECT qc_sample FROM qc_results)"""

DEDUPED_RESULTS_CTE = f"""
results_w AS ({FILTER_DATE_WINDOW_SQL}),
results_d AS ({_dedup_sql('results_w', ['loc_id', 'sample_num', 'storet_num'], ['text_value'],
                          [c for c in RESULT_COLUMNS if c not in ('loc_id', 'sample_num', 'storet_num')])})"""

DEDUP_RESULTS_SQL = f"WITH {DEDUPED_RESULTS_CTE} SELECT {', '.join(RESULT_COLUMNS)} FROM results_d"

CONFLICTING_RESULTS_SQL = """
SELECT loc_id, sample_num, storet_num, count(*)::BIGINT AS n_rows,
       count(DISTINCT CASE WHEN text_value IS NULL THEN 'N' ELSE 'V' || text_value END)::BIGINT AS n_texts,
       min(entered_at) AS first_entered, max(entered_at) AS last_entered
FROM results GROUP BY loc_id, sample_num, storet_num
HAVING count(DISTINCT CASE WHEN text_value IS NULL THEN 'N' ELSE 'V' || text_value END) > 1"""

RAW_PAIRS_CTE = f"""
{DEDUPED_RESULTS_CTE},
qc_w AS (SELECT * FROM qc_results WHERE {in_history_sql('qc_sample')}),
p0 AS (
    SELECT q.loc_id, q.qc_sample, q.lab_id AS qc_lab_id, q.storet_num, a.anl_short AS parameter,
           h.sample_type, coalesce(q.value, 0.5 * q.pquant) AS qc_value,
           q.text_value AS text_qc_value, q.units AS units_qc, q.pquant AS qc_loq, q.qc_type,
           q.lab_snum AS qc_lab_sample_num, f.lab_id AS field_lab_id, h.assoc_samp,
           coalesce(f.value, 0.5 * f.pquant) AS field_value, f.text_value AS text_field_value,
           f.units AS units_field, f.pquant AS field_loq, f.lab_snum AS field_lab_sample_num
    FROM qc_w q
    LEFT JOIN qc_samples h ON {nse('q', 'h', ['loc_id', 'qc_sample', 'qc_type'])}
    LEFT JOIN results_d f ON q.loc_id IS NOT DISTINCT FROM f.loc_id
        AND h.assoc_samp IS NOT DISTINCT FROM f.sample_num
        AND q.storet_num IS NOT DISTINCT FROM f.storet_num
    LEFT JOIN analytes a ON q.storet_num IS NOT DISTINCT FROM a.storet_num
),
p1 AS (
    SELECT * EXCLUDE (__c) REPLACE (
        CASE WHEN __c THEN qc_value / 1000 WHEN NOT __c THEN qc_value END AS qc_value,
        CASE WHEN __c THEN 'mg/L' WHEN NOT __c THEN units_qc END AS units_qc)
    FROM (SELECT *, (units_qc = 'ug/L' AND units_field = 'mg/L') AS __c FROM p0)
),
raw_pairs AS (
    SELECT {', '.join(PAIR_COLUMNS)} FROM (
        SELECT * EXCLUDE (__c) REPLACE (
            CASE WHEN __c THEN field_value / 1000 WHEN NOT __c THEN field_value END AS field_value,
            CASE WHEN __c THEN 'mg/L' WHEN NOT __c THEN units_field END AS units_field)
        FROM (SELECT *, (units_qc = 'mg/L' AND units_field = 'ug/L') AS __c FROM p1))
)"""

PAIRS_CTE = f"""
{RAW_PAIRS_CTE},
pairs AS ({_dedup_sql('raw_pairs', PAIR_KEYS, ['text_qc_value', 'text_field_value'],
                      [c for c in PAIR_COLUMNS if c not in PAIR_KEYS])})"""

PREPARE_CHEMISTRY_SQL = f"WITH {PAIRS_CTE} SELECT {', '.join(PAIR_COLUMNS)} FROM pairs"

_REP = "coalesce(qc_type IN ('DUP', 'SPL', 'DDL'), false)"
_BLANK = "coalesce(qc_type IN ('FBLK', 'RNS'), false)"

GRADED_CTE = f"""
{PAIRS_CTE},
g0 AS (
    SELECT * REPLACE (regexp_replace(parameter, '^\\s+|\\s+$', '', 'g') AS parameter),
        CASE WHEN qc_value IS NULL OR field_value IS NULL THEN NULL
             WHEN abs(qc_value) + abs(field_value) = 0 THEN 0.0
             ELSE abs(abs(qc_value) - abs(field_value)) / ((abs(qc_value) + abs(field_value)) / 2) * 100
        END AS rpd
    FROM pairs
),
g1 AS (
    SELECT *, CASE
        WHEN {_BLANK} AND qc_loq IS NULL THEN NULL
        WHEN {_BLANK} AND qc_value >= qc_loq THEN 'Fail'
        WHEN {_REP} AND rpd > 20 THEN 'Fail'
        WHEN parameter = 'ORP' AND rpd > 20 THEN 'Fail'
        ELSE 'Pass' END AS qc_failed_criteria1
    FROM g0
),
g2 AS (
    SELECT *, CASE
        WHEN qc_failed_criteria1 = 'Pass' THEN NULL
        WHEN qc_loq IS NULL THEN 'Can Not Be Calculated due to NA LOQ'
        WHEN NOT {_REP} THEN qc_failed_criteria1
        WHEN qc_value = 0 AND field_value = 0 THEN 'Pass'
        WHEN abs(qc_value) >= 5 * qc_loq AND abs(field_value) >= 5 * qc_loq AND rpd > 20 THEN 'Fail'
        WHEN abs(qc_value) < 5 * qc_loq
             OR (abs(field_value) < 5 * qc_loq AND abs(abs(qc_value) - abs(field_value)) > 2 * qc_loq)
             THEN 'Fail'
        ELSE 'Pass' END AS qc_failed_criteria2
    FROM g1
),
graded AS (
    SELECT *, CASE
        WHEN qc_failed_criteria1 = 'Pass' THEN 'Pass'
        WHEN qc_failed_criteria2 = 'Can Not Be Calculated due to NA LOQ' THEN qc_failed_criteria1
        ELSE qc_failed_criteria2 END AS qc_failed_overall
    FROM g2
),
nitrogen AS (
    SELECT loc_id, qc_sample,
        max(CASE WHEN (parameter = 'Kjeldahl, Tot' AND qc_failed_overall = 'Pass') THEN 2
                 WHEN NOT (parameter = 'Kjeldahl, Tot' AND qc_failed_overall = 'Pass') THEN 0
                 ELSE 1 END) AS k_code,
        max(CASE WHEN (parameter = 'NO2+NO3, Tot' AND qc_failed_overall = 'Pass') THEN 2
                 WHEN NOT (parameter = 'NO2+NO3, Tot' AND qc_failed_overall = 'Pass') THEN 0
                 ELSE 1 END) AS n_code,
        bool_or(coalesce(parameter = 'Kjeldahl, Tot', false)) AS k_present,
        bool_or(coalesce(parameter = 'NO2+NO3, Tot', false)) AS n_present
    FROM graded GROUP BY loc_id, qc_sample
    HAVING bool_or(coalesce(parameter = 'Nitrogen, Tot', false))
)"""

SCREENED_CTE = f"""
{GRADED_CTE},
screened AS (
    SELECT g.* EXCLUDE (qc_failed_criteria1, qc_failed_criteria2, qc_failed_overall),
        CASE WHEN g.parameter = 'Nitrogen, Tot' OR g.parameter IS NULL THEN NULL
             ELSE g.qc_failed_criteria1 END AS qc_failed_criteria1,
        CASE WHEN g.parameter = 'Nitrogen, Tot' OR g.parameter IS NULL THEN NULL
             ELSE g.qc_failed_criteria2 END AS qc_failed_criteria2,
        CASE WHEN g.parameter IS NULL THEN NULL
             WHEN g.parameter = 'Nitrogen, Tot' THEN
                CASE least(n.k_code, n.n_code) WHEN 2 THEN 'Pass' WHEN 0 THEN 'Fail' END
             ELSE g.qc_failed_overall END AS qc_failed_overall,
        CASE WHEN g.sample_type = 'S' THEN 'Sediment'
             WHEN g.sample_type IS NULL OR g.qc_type IS NULL THEN NULL
             WHEN g.qc_type = 'DUP' AND g.field_lab_id = 'FIELD' THEN 'Phys_DUP'
             WHEN g.qc_type = 'DUP' AND g.field_lab_id IS NOT NULL THEN 'Chem_DUP'
             WHEN g.qc_type = 'DUP' THEN NULL
             ELSE g.qc_type END AS qc_group
    FROM graded g
    LEFT JOIN nitrogen n ON g.loc_id IS NOT DISTINCT FROM n.loc_id
        AND g.qc_sample IS NOT DISTINCT FROM n.qc_sample
        AND g.parameter = 'Nitrogen, Tot'
)"""

SCREENED_COLUMNS = PAIR_COLUMNS + ["rpd", "qc_failed_criteria1", "qc_failed_criteria2",
                                   "qc_failed_overall", "qc_group"]

SCREEN_CHEMISTRY_SQL = f"WITH {SCREENED_CTE} SELECT {', '.join(SCREENED_COLUMNS)} FROM screened"

REPORT_GROUPS_SQL = "('Sediment', 'Phys_DUP', 'Chem_DUP', 'SPL', 'RNS', 'FBLK', 'TBLK', 'DDL')"

SPLIT_BY_QC_GROUP_SQL = f"""
WITH {SCREENED_CTE} SELECT qc_group, count(*)::BIGINT AS rows FROM screened GROUP BY qc_group"""

TOTAL_NITROGEN_STATUS_SQL = f"""
WITH {GRADED_CTE}
SELECT loc_id, qc_sample,
    CASE k_code WHEN 2 THEN true WHEN 0 THEN false END AS kjeldahl_pass,
    CASE n_code WHEN 2 THEN true WHEN 0 THEN false END AS nitrate_pass,
    CASE least(k_code, n_code) WHEN 2 THEN 'Pass' WHEN 0 THEN 'Fail' END AS nitrogen_status
FROM nitrogen"""


def _fail_rate_sql(key_expr: str, key_name: str) -> str:
    return f"""
WITH {SCREENED_CTE}
SELECT qc_group, {key_expr} AS {key_name},
    count(*) FILTER (WHERE qc_failed_overall = 'Pass')::BIGINT AS pass,
    count(*) FILTER (WHERE qc_failed_overall = 'Fail')::BIGINT AS fail,
    (count(*) - count(*) FILTER (WHERE qc_failed_overall = 'Pass')
              - count(*) FILTER (WHERE qc_failed_overall = 'Fail'))::BIGINT AS unscored,
    (count(*) FILTER (WHERE qc_failed_overall = 'Pass')
     + count(*) FILTER (WHERE qc_failed_overall = 'Fail'))::BIGINT AS total,
    CASE WHEN count(*) FILTER (WHERE qc_failed_overall IN ('Pass', 'Fail')) = 0 THEN NULL
         ELSE count(*) FILTER (WHERE qc_failed_overall = 'Fail')::DOUBLE
              / count(*) FILTER (WHERE qc_failed_overall IN ('Pass', 'Fail'))::DOUBLE END AS fail_ratio
FROM screened WHERE qc_group IN {REPORT_GROUPS_SQL}
GROUP BY qc_group, {key_expr}"""


FAIL_RATE_BY_LOCATION_SQL = _fail_rate_sql("loc_id", "loc_id")
FAIL_RATE_BY_PARAMETER_SQL = _fail_rate_sql("parameter", "parameter")
FAIL_RATE_BY_YEAR_SQL = _fail_rate_sql("substr(qc_sample, 1, 4)", "year")

STATUS_DISTRIBUTION_SQL = f"""
WITH {SCREENED_CTE},
c AS (SELECT qc_group, qc_failed_overall AS verdict, count(*)::BIGINT AS count
      FROM screened WHERE qc_group IN {REPORT_GROUPS_SQL} GROUP BY qc_group, qc_failed_overall)
SELECT qc_group, verdict, count,
       count::DOUBLE / sum(count) OVER (PARTITION BY qc_group) * 100 AS percentage
FROM c"""

RPD_STATISTICS_SQL = f"""
WITH {SCREENED_CTE},
r AS (SELECT qc_group, rpd FROM screened WHERE qc_group IN ('Sediment', 'Phys_DUP', 'Chem_DUP', 'SPL')),
ranked AS (
    SELECT qc_group, rpd, row_number() OVER (PARTITION BY qc_group ORDER BY rpd) AS k,
           count(*) OVER (PARTITION BY qc_group) AS n
    FROM r WHERE rpd IS NOT NULL),
med AS (
    SELECT qc_group,
        (max(rpd) FILTER (WHERE k = (n + 1) // 2) + max(rpd) FILTER (WHERE k = n // 2 + 1)) / 2 AS median_rpd
    FROM ranked GROUP BY qc_group)
SELECT r.qc_group, avg(r.rpd) AS mean_rpd, any_value(med.median_rpd) AS median_rpd,
       count(r.rpd)::BIGINT AS n_rpd
FROM r LEFT JOIN med ON r.qc_group = med.qc_group
GROUP BY r.qc_group"""

WORST_CHEM_DUP_PARAMETERS_SQL = f"""
WITH rates AS ({_fail_rate_sql('parameter', 'parameter')})
SELECT row_number() OVER (ORDER BY fail_ratio DESC NULLS LAST, parameter ASC NULLS LAST)::BIGINT AS rank,
       parameter, pass, fail, unscored, total, fail_ratio
FROM rates WHERE qc_group = 'Chem_DUP'"""

FAILED_ROWS_FOR_REVIEW_SQL = f"""
WITH {SCREENED_CTE}
SELECT {', '.join(SCREENED_COLUMNS)}, NULL::VARCHAR AS notes, NULL::VARCHAR AS dont_use
FROM screened WHERE qc_failed_overall = 'Fail'"""

RESCUED_BY_TIER2_SQL = f"""
WITH {SCREENED_CTE}
SELECT loc_id, qc_sample, storet_num, parameter, qc_type, qc_value, field_value, qc_loq, rpd
FROM screened
WHERE qc_failed_criteria1 = 'Fail' AND qc_failed_criteria2 = 'Pass'
  AND parameter IS DISTINCT FROM 'Nitrogen, Tot'"""

UNPAIRED_REPLICATES_SQL = f"""
WITH {PAIRS_CTE},
field_keys AS (SELECT DISTINCT loc_id, sample_num, storet_num FROM results_d)
SELECT p.loc_id, p.qc_sample, p.storet_num, p.assoc_samp,
    CASE WHEN p.assoc_samp IS NULL THEN 'no_header'
         WHEN NOT EXISTS (SELECT 1 FROM field_keys k WHERE k.loc_id IS NOT DISTINCT FROM p.loc_id
                          AND k.sample_num IS NOT DISTINCT FROM p.assoc_samp
                          AND k.storet_num IS NOT DISTINCT FROM p.storet_num) THEN 'no_field_result'
         ELSE 'field_value_missing' END AS reason
FROM pairs p
WHERE p.qc_type IN ('DUP', 'SPL', 'DDL') AND p.field_value IS NULL"""

PAIR_CONFLICTS_SQL = f"""
WITH {RAW_PAIRS_CTE}
SELECT loc_id, assoc_samp, storet_num, qc_type, count(*)::BIGINT AS n_rows,
    count(DISTINCT CASE WHEN text_qc_value IS NULL THEN 'N' ELSE 'V' || length(text_qc_value) || ':' || text_qc_value END
          || '|' || CASE WHEN text_field_value IS NULL THEN 'N' ELSE 'V' || text_field_value END)::BIGINT AS n_distinct_texts,
    count(DISTINCT coalesce('V' || qc_sample, 'N'))::BIGINT AS n_qc_samples
FROM raw_pairs GROUP BY loc_id, assoc_samp, storet_num, qc_type
HAVING count(DISTINCT CASE WHEN text_qc_value IS NULL THEN 'N' ELSE 'V' || length(text_qc_value) || ':' || text_qc_value END
          || '|' || CASE WHEN text_field_value IS NULL THEN 'N' ELSE 'V' || text_field_value END) > 1"""

UNIT_MISMATCH_PAIRS_SQL = f"""
WITH {PAIRS_CTE}
SELECT units_qc, units_field, count(*)::BIGINT AS pairs, count(DISTINCT storet_num)::BIGINT AS analytes
FROM pairs WHERE units_qc IS DISTINCT FROM units_field GROUP BY units_qc, units_field"""

COLLAPSED_BLANK_PAIRS_SQL = f"""
WITH {RAW_PAIRS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(PAIR_KEYS)}
        ORDER BY {', '.join(f'{c} ASC NULLS LAST' for c in PAIR_COLUMNS if c not in PAIR_KEYS)}) AS rn
    FROM raw_pairs)
SELECT loc_id, assoc_samp, storet_num, qc_type,
       count(DISTINCT coalesce('V' || qc_sample, 'N'))::BIGINT AS n_qc_samples,
       any_value(qc_sample) FILTER (WHERE rn = 1) AS kept_qc_sample
FROM ranked GROUP BY loc_id, assoc_samp, storet_num, qc_type
HAVING count(DISTINCT coalesce('V' || text_qc_value, 'N') || '|' || coalesce('V' || text_field_value, 'N')) = 1
   AND count(DISTINCT coalesce('V' || qc_sample, 'N')) > 1"""

NITROGEN_MISSING_COMPONENT_SQL = f"""
WITH {GRADED_CTE}
SELECT loc_id, qc_sample,
    CASE WHEN k_code = 2 AND NOT n_present THEN 'Kjeldahl, Tot' ELSE 'NO2+NO3, Tot' END AS present_component,
    CASE WHEN k_code = 2 AND NOT n_present THEN 'NO2+NO3, Tot' ELSE 'Kjeldahl, Tot' END AS missing_component
FROM nitrogen
WHERE (k_code = 2 AND NOT n_present) OR (n_code = 2 AND NOT k_present)"""

_COUNTS = """count(*) FILTER (WHERE qc_failed_overall = 'Pass')::BIGINT AS pass,
    count(*) FILTER (WHERE qc_failed_overall = 'Fail')::BIGINT AS fail,
    (count(*) - count(*) FILTER (WHERE qc_failed_overall IN ('Pass', 'Fail')))::BIGINT AS unscored,
    count(*) FILTER (WHERE qc_failed_overall IN ('Pass', 'Fail'))::BIGINT AS total,
    CASE WHEN count(*) FILTER (WHERE qc_failed_overall IN ('Pass', 'Fail')) = 0 THEN NULL
         ELSE count(*) FILTER (WHERE qc_failed_overall = 'Fail')::DOUBLE
              / count(*) FILTER (WHERE qc_failed_overall IN ('Pass', 'Fail'))::DOUBLE END AS fail_ratio"""

MONTHLY_FAIL_TREND_SQL = f"""
WITH {SCREENED_CTE}
SELECT qc_group, date_trunc('month', {id_date_sql('qc_sample')})::DATE AS month, {_COUNTS}
FROM screened WHERE qc_group IN {REPORT_GROUPS_SQL} AND {id_date_sql('qc_sample')} IS NOT NULL
GROUP BY ALL"""

LAB_FAIL_RATES_SQL = f"""
WITH {SCREENED_CTE}
SELECT qc_group, qc_lab_id, field_lab_id, {_COUNTS}
FROM screened WHERE qc_group IN {REPORT_GROUPS_SQL} GROUP BY qc_group, qc_lab_id, field_lab_id"""

FAIL_RATE_ROLLUP_SQL = f"""
WITH {SCREENED_CTE},
r AS (SELECT *, substr(qc_sample, 1, 4) AS year FROM screened WHERE qc_group IN {REPORT_GROUPS_SQL})
SELECT qc_group, loc_id, parameter, year,
    grouping(qc_group) = 1 AS all_qc_group, grouping(loc_id) = 1 AS all_loc_id,
    grouping(parameter) = 1 AS all_parameter, grouping(year) = 1 AS all_year, {_COUNTS}
FROM r GROUP BY GROUPING SETS ((qc_group, loc_id, parameter, year), (qc_group, loc_id),
    (qc_group, parameter), (qc_group, year), (qc_group), ())"""

BLANK_CONTAMINATION_BY_ANALYTE_SQL = f"""
WITH {SCREENED_CTE}
SELECT qc_type, storet_num, parameter, substr(qc_sample, 1, 4) AS year, count(*)::BIGINT AS blanks,
    count(*) FILTER (WHERE qc_value >= qc_loq)::BIGINT AS detected,
    count(*) FILTER (WHERE qc_loq IS NULL)::BIGINT AS no_loq,
    max(CASE WHEN qc_loq > 0 THEN qc_value / qc_loq END) AS max_ratio
FROM screened WHERE qc_type IN ('FBLK', 'RNS') GROUP BY ALL"""

RPD_BY_CONCENTRATION_BAND_SQL = f"""
WITH {SCREENED_CTE}
SELECT parameter,
    CASE WHEN abs(qc_value) < 5 * qc_loq OR abs(field_value) < 5 * qc_loq THEN 'low' ELSE 'high' END AS band,
    count(*)::BIGINT AS n, avg(rpd) AS mean_rpd,
    count(*) FILTER (WHERE rpd > 20)::DOUBLE / count(*)::DOUBLE AS fail_share
FROM screened
WHERE qc_type IN ('DUP', 'SPL', 'DDL') AND rpd IS NOT NULL AND qc_loq IS NOT NULL AND qc_loq > 0
GROUP BY ALL"""

LOCATION_FAIL_MAP_SQL = f"""
WITH {SCREENED_CTE},
per AS (
    SELECT loc_id, count(*) FILTER (WHERE qc_failed_overall = 'Pass')::BIGINT AS pass,
           count(*) FILTER (WHERE qc_failed_overall = 'Fail')::BIGINT AS fail,
           (count(*) - count(*) FILTER (WHERE qc_failed_overall IN ('Pass', 'Fail')))::BIGINT AS unscored
    FROM screened WHERE qc_group IN {REPORT_GROUPS_SQL} GROUP BY loc_id),
stations AS (
    SELECT loc_id, loc_desc,
           lat_deg + lat_min / 60.0 + lat_sec / 3600.0 AS latitude_dd,
           -(long_deg + long_min / 60.0 + long_sec / 3600.0) AS longitude_dd
    FROM locations WHERE loc_id IN (SELECT loc_id FROM results_w))
SELECT s.*, coalesce(p.pass, 0) AS pass, coalesce(p.fail, 0) AS fail,
       coalesce(p.unscored, 0) AS unscored, coalesce(p.pass, 0) + coalesce(p.fail, 0) AS total,
       CASE WHEN coalesce(p.pass, 0) + coalesce(p.fail, 0) = 0 THEN NULL
            ELSE coalesce(p.fail, 0)::DOUBLE / (coalesce(p.pass, 0) + coalesce(p.fail, 0))::DOUBLE END AS fail_ratio
FROM stations s LEFT JOIN per p ON s.loc_id = p.loc_id"""
