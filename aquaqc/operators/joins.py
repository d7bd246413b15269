"""Joins with the QC job's key semantics.

Lab keys are compared NULL-equal-to-NULL and repeated keys multiply rows, so
every join here is an equi-join on ``<=>``.  Spark plans such a join as an
ordinary hash or sort-merge join on rewritten keys.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_counter = itertools.count()

BITS_PER_KEY = 16
MOST_WORDS = 1 << 21  # of 64 bits: 16 MB
ROW_WORDS = 256


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str | tuple[str, str]],
    how: str = "left",
    keep_right_keys: bool = False,
) -> DataFrame:
    """Join on pairs of (left column, right column) with NULL matching NULL.

    The right key columns are dropped from the result, so the left names stay.
    Right non-key columns keep their names and must not clash with the left.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in on]
    tag = next(_counter)
    renamed = {rc: f"__r{tag}_{i}" for i, (_, rc) in enumerate(pairs)}
    r = right.withColumnsRenamed(renamed)
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(r[renamed[rc]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if keep_right_keys:
        return out.withColumnsRenamed({v: k for k, v in renamed.items()})
    return out.drop(*renamed.values())


def mark_matches(left: DataFrame, keys: DataFrame, on: Sequence[str], mark: str) -> DataFrame:
    """Add a column ``mark``, which is true for each row whose ``on`` columns occur in ``keys``, and for few others.

    A large table is joined by moving all its rows.  Where few of them have a partner, mark them
    first and join only those.  Each key sets one bit of a table that is broadcast and never
    exceeds 16 MB; with more keys, more rows are marked by chance.  NULL matches NULL.  ``keys``
    is read twice, so it should be written.
    """
    wanted = keys.count() * BITS_PER_KEY // 64
    words = min(MOST_WORDS, max(ROW_WORDS, 1 << wanted.bit_length()))
    key_hash = F.xxhash64(*on)
    word = key_hash.bitwiseAND(F.lit(words - 1).cast("long"))
    bit = F.shiftrightunsigned(key_hash, 58).cast("int")
    used = keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    every = left.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    by_word = F.array_sort(F.collect_list(F.struct("word", "bits")))
    table = used.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits")).groupBy(
        F.floor(F.col("word") / ROW_WORDS).alias("__row")).agg(by_word["bits"].alias("__bits"))
    marked = left.withColumn("__row", F.floor(word / ROW_WORDS)).join(F.broadcast(table), "__row")
    at = word.bitwiseAND(F.lit(ROW_WORDS - 1).cast("long")).cast("int")
    return marked.select(*left.columns, (F.getbit(F.get("__bits", at), bit) == 1).alias(mark))
