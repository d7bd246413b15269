"""Maintain a curated field results table as new rows are entered.

Each batch of entered rows is merged with the conflict-preserving
deduplication rule.  A key belongs to one sampling month, so only the months that a
batch touches are deduplicated again, from every row received for them.  After each
batch the curated table equals the deduplication of all rows entered so far.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aquaqc.functions.dates import sample_date
from aquaqc.operators.chemistry import dedup_results
from aquaqc.schemas import LAB_TABLES
from aquaqc.session import checkpoint_dir, work_dir
from aquaqc.sources.tables import LabTables
from aquaqc.streaming.state import StateTable, month_of, trigger_options

RESULTS_SCHEMA = LAB_TABLES["results"]
BACKFILL = "backfill"


def curated_results(spark: SparkSession, root: str) -> StateTable:
    month = month_of(sample_date(F.col("sample_num")))
    return StateTable(spark, root, RESULTS_SCHEMA, RESULTS_SCHEMA, month, month, rows_stay=True)


def merge_batch(store: StateTable, batch: DataFrame, batch_id: int | str, stream: str = "batches") -> None:
    """Merge one batch of entered rows; merging it again changes nothing."""
    store.apply(batch, stream, batch_id, dedup_results)


def start_merge_stream(entered: DataFrame, store: StateTable,
                       checkpoint_location: str,
                       trigger_interval: str | None = None) -> StreamingQuery:
    """Run the merge over a stream of entered rows, one merge per micro-batch.

    The stream is known by its checkpoint: a new checkpoint is a new stream,
    whose batches are all merged.
    """
    return (
        entered.writeStream
        .foreachBatch(lambda df, batch_id: merge_batch(store, df, batch_id, checkpoint_location))
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger_options(trigger_interval))
        .start()
    )


def merged_years(store: StateTable) -> dict[int | None, int]:
    """How many rows of each entry year have been merged by ``backfill``."""
    try:
        merged = store.spark.read.schema("year int, rows long").parquet(f"{store.root}/merged_years")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["year"]: r["rows"] for r in merged.groupBy("year").agg(F.max("rows").alias("rows")).collect()}


def backfill(spark: SparkSession, results: DataFrame, store: StateTable) -> DataFrame:
    """Merge a table of entered rows into ``store``, one entry year per batch, and return the result.

    A year's number of rows is stored once they are merged.  So an interrupted
    backfill resumes with the year at which it stopped, and a later one merges just the
    years that have grown, whatever the entry times of their new rows.  Rows without an
    entry time are a batch of their own.
    """
    year = F.year("entered_at")
    merged = merged_years(store)
    counts = {r["year"]: r["count"] for r in results.groupBy(year.alias("year")).count().collect()}
    for y in sorted(counts, key=lambda y: y or 0):
        if counts[y] != merged.get(y):
            merge_batch(store, results.where(year.eqNullSafe(F.lit(y))), y or "undated", BACKFILL)
            done = spark.createDataFrame([(y, counts[y])], "year int, rows long")
            done.coalesce(1).write.mode("append").parquet(f"{store.root}/merged_years")
    return store.current()


def results_dedup_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Build the curated results table batch by batch from the whole results history.

    Pass the same ``state_dir`` to resume an interrupted build; without one a
    fresh state folder is used.
    """
    checkpoint_dir(spark)
    root = state_dir or f"{work_dir(spark, 'curated_results')}/{uuid.uuid4().hex}"
    return backfill(spark, LabTables(spark, tables_dir).results, curated_results(spark, root))
