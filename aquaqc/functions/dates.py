"""Sampling dates read from sample ids.

An id begins with its sampling day as ``yyyyMMdd``.  An id whose first eight
characters are not a real calendar day has no date and falls outside every
window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquaqc.config import DateWindow


def sample_date(id_col: Column) -> Column:
    """Date of the id's first eight characters, or NULL when they are not a calendar day."""
    head = F.substring(id_col, 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def id_year(id_col: Column) -> Column:
    """Year of the id's date as a number, NULL for an id without a valid date."""
    return F.year(sample_date(id_col)).cast("bigint")


def in_window(id_col: Column, window: DateWindow) -> Column:
    """True for ids whose date lies in the inclusive window; ids without a date are in none.

    The string range on the raw id is implied by the date test; it is added so
    that the Parquet scan can skip row groups on min/max statistics.
    """
    day = sample_date(id_col)
    inside = day.isNotNull()
    if window.start:
        inside &= (id_col >= F.lit(f"{window.start:%Y%m%d}")) & (day >= F.lit(window.start))
    if window.end:
        after = window.end + dt.timedelta(days=1)
        inside &= (id_col < F.lit(f"{after:%Y%m%d}")) & (day <= F.lit(window.end))
    return inside


def filter_window(df, id_name: str, window: DateWindow):
    return df.where(in_window(F.col(id_name), window))


def microseconds(moment: Column) -> Column:
    """A timestamp without time zone as a number, which no session time zone shifts."""
    seconds = F.hour(moment) * 3600 + F.minute(moment) * 60 + F.date_part(F.lit("SECOND"), moment)
    return F.unix_date(F.to_date(moment)).cast("long") * 86_400_000_000 + (seconds * 1_000_000).cast("long")
