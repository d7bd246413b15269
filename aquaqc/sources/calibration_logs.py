"""Parse calibration log sheets exported one text line per row.

The export holds every sheet of the calibration workbook as rows of
(sheet, line_no, line).  Sensor sheets start with five heading lines and then
hold comma-separated events whose columns are known by position; standards
sheets have one header line naming their columns.  Parsing is row-wise with
built-in string and array functions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaqc.config import CAL_DATE_SHEETS, LOG_HEADING_LINES, SENSOR_RULES, STANDARDS_SHEETS

# Date-time layout of the date cells in the logs.
LOG_DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Splits on commas that are outside double quotes.
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _cell(cells: Column, pos: int) -> Column:
    """The 1-based cell ``pos`` as text, NULL when absent or empty."""
    v = F.try_element_at(cells, F.lit(pos))
    return F.when(v != "", v)


def _log_date(cell: Column) -> Column:
    return F.try_to_date(cell, LOG_DATETIME_FORMAT)


def parse_sensor_logs(lines: DataFrame) -> DataFrame:
    """One typed row per data line of the seven sensor sheets.

    ``cal_date`` is the date part of the second cell (NULL if empty or not a
    date-time); ``next_cal_date`` is the fourth cell on sheets that record one;
    ``n_readings`` counts the non-empty cells after the leading columns.
    """
    sheets = [r.sheet for r in SENSOR_RULES]
    data = lines.where(F.col("sheet").isin(sheets) & (F.col("line_no") > LOG_HEADING_LINES))
    cells = F.split(F.col("line"), ",", -1)
    has_next = F.col("sheet").isin(list(CAL_DATE_SHEETS))
    lead = F.when(has_next, F.lit(4)).otherwise(F.lit(3))
    readings = F.slice(cells, lead + 1, F.greatest(F.size(cells) - lead, F.lit(0)))
    return data.select(
        "sheet", "line_no",
        _cell(cells, 1).alias("analyst"),
        _log_date(_cell(cells, 2)).alias("cal_date"),
        _cell(cells, 3).alias("time"),
        F.when(has_next, _log_date(_cell(cells, 4))).alias("next_cal_date"),
        F.size(F.filter(readings, lambda x: x != "")).cast("bigint").alias("n_readings"),
    )


def calibration_events(parsed_logs: DataFrame) -> DataFrame:
    """Distinct dated calibration events per sensor: (sensor, cal_date)."""
    mapping = F.create_map(*[x for r in SENSOR_RULES for x in (F.lit(r.sheet), F.lit(r.sensor))])
    return parsed_logs.where(F.col("cal_date").isNotNull()).select(
        mapping[F.col("sheet")].alias("sensor"), "cal_date").distinct()


def _number(cell: Column) -> Column:
    """A cell's number, NULL when it holds anything else."""
    digits = F.regexp_extract(cell, r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$", 1)
    return F.when(digits != "", digits.try_cast("double"))


def calibration_checks(lines: DataFrame) -> DataFrame:
    """What each sensor showed in its standards before it was adjusted.

    One row per data line and initial reading, as (sensor, line_no, check,
    cal_date, initial, standard); ``check`` is the reading's column name in the
    last heading line of its sheet.  Repeated lines count once, undated lines
    and readings without a number or standard not at all.  Zero checks and the
    124 NTU check have no standard column.  Dissolved oxygen has none either,
    so the value that it was adjusted to serves.
    """
    sensors = F.create_map(*[F.lit(x) for r in SENSOR_RULES for x in (r.sheet, r.sensor)])
    logs = lines.where(F.col("sheet").isin([r.sheet for r in SENSOR_RULES]))
    headings = logs.where(F.col("line_no") == LOG_HEADING_LINES).groupBy("sheet").agg(
        F.split(F.min("line"), ",").alias("names"))
    data = logs.where(F.col("line_no") > LOG_HEADING_LINES).groupBy("sheet", "line").agg(
        F.min("line_no").alias("line_no"))
    cells = F.split("line", ",", -1)
    read = data.join(headings, "sheet").select(
        "sheet", "line_no", "names", cells.alias("cells"), _log_date(_cell(cells, 2)).alias("cal_date"),
        F.posexplode("names").alias("pos", "check"))
    partner = F.when(F.col("sheet") == "DO", "Calibrated").otherwise("Standard")
    place = F.array_position("names", F.replace("check", F.lit("Initial"), partner)).cast("int") - 1
    standard = (F.when(F.col("check").contains("_0_"), 0.0).when(F.col("check") == "Turb_124_Initial", 124.0)
                .otherwise(_number(F.get("cells", place))))
    return read.where(F.col("check").contains("Init")).select(
        sensors[F.col("sheet")].alias("sensor"), "line_no", "check", "cal_date",
        _number(F.get("cells", F.col("pos"))).alias("initial"), standard.alias("standard")).dropna()


def _unquote(cell: Column) -> Column:
    inner = F.regexp_extract(cell, r'^"(.*)"$', 1)
    quoted = cell.rlike(r'^".*"$')
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(cell)


def parse_standards(lines: DataFrame) -> DataFrame:
    """Standards sheets in long form: (sheet, line_no, column_name, value).

    Line 1 names the columns.  A double-quoted cell may hold commas and loses
    its quotes; an empty cell is NULL.  Cells are passed through as text.
    """
    sheets = lines.where(F.col("sheet").isin(list(STANDARDS_SHEETS)))
    split = F.split(F.col("line"), _CSV_SPLIT, -1)
    header = sheets.where(F.col("line_no") == 1).select(
        F.col("sheet").alias("h_sheet"), split.alias("names"))
    data = sheets.where(F.col("line_no") > 1).select("sheet", "line_no", split.alias("cells"))
    # One header line per sheet: bounded by the number of standards sheets.
    joined = data.join(F.broadcast(header), data["sheet"] == header["h_sheet"], "inner")
    long = joined.select("sheet", "line_no", "cells", F.posexplode("names").alias("pos", "column_name"))
    value = _unquote(F.try_element_at(F.col("cells"), F.col("pos") + 1))
    return long.select("sheet", "line_no", "column_name", F.when(value != "", value).alias("value"))
