"""Conflict-preserving deduplication.

Rows sharing a key are reduced to one row when they agree on their text
columns (NULL counts as a value); when they disagree, every row of the key is
kept, exact repeats included, so that no conflicting report is lost.  The row
kept is the least by the non-key columns in column order, ascending, NULLs last,
which makes the result independent of input order.

Most keys have one row, which needs no comparison.  So keys are first counted by a hash,
which moves a number for each row instead of the row.  Only rows whose hash occurs more than once,
and a few marked with them by chance, are written and compared: a partial aggregate for each key finds
both the conflict flag and the least row, so a hot key is combined map-side and never gathered into one
task.  All other rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaqc.functions.nulls import nulls_last_key, text_identity
from aquaqc.operators.joins import mark_matches, null_safe_join
from aquaqc.session import materialize


def keep_conflicts(
    df: DataFrame,
    keys: Sequence[str],
    texts: Sequence[str],
    order_cols: Sequence[str] | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Deduplicate ``df`` by ``keys``, keeping every row of keys whose ``texts`` disagree.

    ``flag`` names a column to add, which is true for rows of such keys.
    """
    cols = df.columns
    order_cols = list(order_cols or [c for c in cols if c not in keys])
    if sorted(order_cols) != sorted(c for c in cols if c not in keys):
        raise ValueError("order_cols must list every non-key column exactly once")
    hashed = df.withColumn("__hash", F.xxhash64(*keys))
    repeated = materialize(hashed.groupBy("__hash").count().where("count > 1").select("__hash"), "repeated_keys")
    marked = mark_matches(hashed, repeated, ["__hash"], "__several")
    single = marked.where("not __several")
    several = materialize(marked.where("__several").select(*cols), "rows_of_repeated_keys")
    ident = text_identity(*texts)
    summary = several.groupBy(*keys).agg(
        (F.min(ident) != F.max(ident)).alias("__conflict"),
        F.min(nulls_last_key(*order_cols)).alias("__least"),
    )
    agreed = summary.where(~F.col("__conflict")).select(
        *[F.col(k) for k in keys],
        *[F.col("__least")[c].alias(c) for c in order_cols],
    )
    disputed = null_safe_join(several, summary.where(F.col("__conflict")).select(*keys), list(keys), "left_semi")

    def part(rows: DataFrame, is_disputed: bool) -> DataFrame:
        return rows.select(*cols, *([F.lit(is_disputed).alias(flag)] if flag else []))

    return part(single, False).unionByName(part(agreed, False)).unionByName(part(disputed, True))
