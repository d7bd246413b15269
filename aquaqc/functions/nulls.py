"""NULL-logic helpers.

The QC rules mix three conventions for missing values: a set-membership test
that is never NULL, a conditional that yields NULL when its condition is NULL,
and a three-valued ``any``.  Each gets one helper so the rules read plainly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_set(col: Column, values: Iterable[str]) -> Column:
    """Membership that is false, never NULL, for a NULL input."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def if_else(cond: Column, yes: Column, no: Column) -> Column:
    """Two-way conditional that gives NULL when the condition is NULL."""
    return F.when(cond, yes).when(~cond, no)


# Three-valued truth encoded as an orderable code, so that max() over a group is
# the three-valued OR and least() of two codes is the three-valued AND.
FALSE_CODE, NULL_CODE, TRUE_CODE = 0, 1, 2


def truth_code(cond: Column) -> Column:
    return F.when(cond, F.lit(TRUE_CODE)).when(~cond, F.lit(FALSE_CODE)).otherwise(F.lit(NULL_CODE))


def code_truth(code: Column) -> Column:
    return F.when(code == TRUE_CODE, F.lit(True)).when(code == FALSE_CODE, F.lit(False))


def nulls_last_key(*cols: str) -> Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last in each column."""
    parts: list[Column] = []
    for c in cols:
        parts.append(F.col(c).isNull().alias(f"{c}__null"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def text_identity(*cols: str) -> Column:
    """A string equal for two rows exactly when all ``cols`` are equal, NULL equal to NULL.

    Each value is written as ``N`` for NULL or ``V<length>:<text>``, which keeps
    the encoding injective for any number of columns.
    """
    parts = []
    for c in cols:
        v = F.col(c).cast("string")
        parts.append(F.when(v.isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("V"), F.length(v).cast("string"), F.lit(":"), v)))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def value_identity(*cols: str) -> Column:
    """A NULL-free struct equal for two rows exactly when all ``cols`` are equal, NULL equal to NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"v{i}"))
    return F.struct(*parts)
