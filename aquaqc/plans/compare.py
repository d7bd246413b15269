"""Compare a Spark job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

LAB_TABLE_NAMES = (
    "results", "qc_results", "qc_samples", "analytes", "qc_biosamples", "qc_bioresults",
    "bioresults", "sample_type_codes", "taxa", "locations", "calibration_log_lines",
    "sonde_visits", "sonde_calibrations",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in LAB_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def differences(df: DataFrame, tables_dir: str, sql: str, digits: int = 9) -> list[str]:
    """Human-readable differences between the job result and the SQL result; empty when equal."""
    cols, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if cols != df.columns:
        problems.append(f"columns differ: spark {df.columns} sql {cols}")
    got = Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        problems.append(f"rows differ: spark {sum(got.values())} sql {sum(want.values())}; "
                        f"only in spark {extra}; only in sql {missing}")
    return problems
