"""Write report tables.

Each table is written whole with Spark's overwrite mode, so running the same
job again, after a complete or an interrupted run, leaves the same tables.
Counts reported back are read from the written files, not from the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table back, with the schema of ``like`` when given."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)


def row_counts(spark: SparkSession, tables: dict[str, tuple[str, StructType]]) -> DataFrame:
    """(output, rows) for each written table, counted from its files.

    The schema is passed so that a partitioned table written from no rows,
    which leaves no data files, still reads as empty.
    """
    parts = [
        spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows")
        for name, (path, schema) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fixed(counts: DataFrame) -> DataFrame:
    """Compute a short table of counts now, so that later changes to the files do not reach it."""
    return counts.sparkSession.createDataFrame(counts.collect(), counts.schema)


def publish_folder(spark: SparkSession, new: str, path: str) -> None:
    """Put the written folder ``new`` in the place of ``path``.

    A folder that is there already moves aside to ``<path>_replaced_<n>``, where
    readers that have it open still find it; nothing is deleted.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(new), hadoop.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if files.exists(target):
        n = 1
        while files.exists(old := hadoop.Path(f"{path}_replaced_{n}")):
            n += 1
        files.rename(target, old)
    if not files.rename(source, target):
        raise OSError(f"could not move {new} to {path}")
