"""Load the lab database tables with declared schemas.

Each table is stored as ``<tables_dir>/<name>.parquet``.  Columns are read by
name with the declared types, so codes keep their leading zeros and a column
stored in another case still matches.  Double columns turn NaN into NULL at the
scan, because the screening rules treat both as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaqc.schemas import CALIBRATION_LOG_LINES, LAB_TABLES, SONDE_TABLES

TABLES = {**LAB_TABLES, **SONDE_TABLES, "calibration_log_lines": CALIBRATION_LOG_LINES}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _nan_to_null(name: str) -> Column:
    c = F.col(name)
    return F.when(~F.isnan(c), c).alias(name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one lab table with its declared schema; NaN doubles become NULL."""
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    cols = [
        _nan_to_null(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Give a lab table from any source (JDBC, CSV, another catalog) its declared schema.

    Columns are found by name without regard to case and cast to the declared
    type; codes read as text keep their leading zeros.  NaN doubles become NULL.
    """
    schema = TABLES[name]
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(by_lower[f.name.lower()]).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a lab table exported as CSV with a header line, every column as text, then conform it."""
    return conform_table(spark.read.option("header", True).option("inferSchema", False).csv(path), name)


class LabTables:
    """Lazy access to the lab tables of one folder; each read is a fresh scan."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
