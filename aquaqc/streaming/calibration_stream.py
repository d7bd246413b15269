"""Update the calibration sheet as field sensor readings arrive.

Readings arrive as a stream of results rows.  Only rows of the calibrated
sensor codes are kept (the code is part of the deduplication key, so this
loses nothing).  Each micro-batch rebuilds the sheet of the sampling months it
touches from every reading received for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aquaqc.config import DEFAULT_RULES, FULL_HISTORY, DateWindow, QCRules
from aquaqc.functions.dates import filter_window, sample_date
from aquaqc.operators import calibration as cal
from aquaqc.operators.chemistry import dedup_results
from aquaqc.schemas import LAB_TABLES
from aquaqc.session import materialize
from aquaqc.streaming.state import StateTable, month_of, trigger_options

RESULTS = LAB_TABLES["results"]


def build_sheet(results: DataFrame, analytes: DataFrame, events: DataFrame, window: DateWindow,
                rules: QCRules) -> DataFrame:
    readings = cal.sensor_readings(dedup_results(filter_window(results, "sample_num", window)), rules)
    # A few rows for each day, which the sheet reads several times: written, so that the readings are compared once.
    return sheet_of_days(materialize(cal.day_codes(readings), "day_codes"), analytes, events, rules)


def sheet_of_days(per_day: DataFrame, analytes: DataFrame, events: DataFrame, rules: QCRules) -> DataFrame:
    """The sheet of the distinct (sample_date, storet_num) pairs that were read."""
    days = cal.sampling_days(per_day, analytes)
    required = cal.required_sensors(per_day, cal.sensor_rule_table(per_day.sparkSession, rules.sensors))
    return cal.calibration_sheet(days, cal.latest_calibration(required, events), rules)


def sheet_state(spark: SparkSession, root: str, analytes: DataFrame, events: DataFrame,
                window: DateWindow = FULL_HISTORY, rules: QCRules = DEFAULT_RULES) -> StateTable:
    no_days = spark.createDataFrame([], "sample_date date, storet_num string")
    schema = sheet_of_days(no_days, analytes, events, rules).schema
    return StateTable(spark, root, RESULTS, schema, month_of(sample_date(F.col("sample_num"))),
                      month_of(F.col("sample_date")))


def apply_readings(state: StateTable, batch: DataFrame, batch_id: int, analytes: DataFrame,
                   events: DataFrame, window: DateWindow = FULL_HISTORY,
                   rules: QCRules = DEFAULT_RULES, stream: str = "batches") -> None:
    """Apply one batch of results rows; applying it again changes nothing."""
    sensor_rows = batch.where(F.col("storet_num").isin(cal.sensor_codes(rules)))
    state.apply(sensor_rows, stream, batch_id, lambda rows: build_sheet(rows, analytes, events, window, rules))


def start_calibration_stream(readings: DataFrame, state: StateTable, analytes: DataFrame,
                             events: DataFrame, checkpoint_location: str,
                             window: DateWindow = FULL_HISTORY,
                             rules: QCRules = DEFAULT_RULES,
                             trigger_interval: str | None = None) -> StreamingQuery:
    """Maintain the calibration sheet over a stream of results rows."""
    return (
        readings.writeStream
        .foreachBatch(lambda df, batch_id: apply_readings(
            state, df, batch_id, analytes, events, window, rules, checkpoint_location))
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger_options(trigger_interval))
        .start()
    )
