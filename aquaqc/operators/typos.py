"""Find the known ids that one typing mistake separates from unknown ones.

Two ids that differ by one inserted, omitted, replaced or swapped character agree once a
suitable character of either or both is left out.  So each id is listed under itself and under
all its forms with one character left out, ids that meet there are the only pairs to
compare, and none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaqc.operators.joins import null_safe_join


def shortened_forms(text: Column) -> Column:
    """The text itself and all its forms with one character left out."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.array_append(F.when(F.length(text) > 0, shorter).otherwise(F.array()), text))


def one_mistake_apart(a: Column, b: Column) -> Column:
    """Whether one typing mistake turns one text into the other."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: b == F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)))
    return (F.levenshtein(a, b) == 1) | ((a != b) & (F.length(a) == F.length(b)) & (F.length(a) > 1) & swapped)


def near_ids(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct ``candidate`` ids of each unknown id.

    Both tables have distinct rows of ``loc_id`` and ``sample_id``; only ids of the
    same station are compared, and NULL is a station of its own.
    """
    form = F.explode(shortened_forms(F.col("sample_id"))).alias("form")
    asked = unknown.select("loc_id", "sample_id", form)
    listed = known.select("loc_id", F.col("sample_id").alias("candidate"), form)
    met = null_safe_join(asked, listed, ["loc_id", "form"], "inner").select("loc_id", "sample_id", "candidate").distinct()
    return met.where(one_mistake_apart(F.col("sample_id"), F.col("candidate")))
