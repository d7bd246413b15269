"""Session settings the jobs rely on, and the written stages they share.

Work that must survive the loss of an executor is written to the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_run = uuid.uuid4().hex  # names the folders that this process makes


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    In local mode, where one machine does all the work, a folder beside the SQL
    warehouse serves when the session names none.  On a cluster that is an
    error, since executors would each write to a disk of their own.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if context.master.split("[")[0] != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's written tables, beside the session's checkpoints."""
    return f"{checkpoint_dir(spark).rstrip('/').rpartition('/')[0]}/{name}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for written stages of this process; see ``remove_stages``."""
    return f"{work_dir(spark, '_stages')}/{_run}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage: later stages read the written files, so a lost
    executor costs only its own tasks, and a plan that refers to the result
    several times computes it once.  Each call starts a job and writes a new
    folder, which stays until ``remove_stages``.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stages(spark: SparkSession) -> bool:
    """Delete the written stages of this process; DataFrames built on them cannot be read afterwards.

    Call it once a job's results are stored.  Stages of other processes stay.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, '_stages')}/{_run}")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
