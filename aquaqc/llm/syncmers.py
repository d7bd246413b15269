"""Document fingerprints from closed syncmers.

A run of ``K`` words is a closed syncmer if the smallest of the shorter runs in
it, by their hashes, is its first or its last one.  Whether a run is chosen
depends on its own words only, so two texts that share a passage choose the same
runs in it, wherever it stands: these are the anchors by which passages are
matched.  A fingerprint has the smallest hashes of the anchors, from which the
likeness of two texts is estimated.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaqc.llm.corpus import split_words, text_or_empty

K = 3  # words in a run
INNER = 1  # words in the shorter runs in it
SIZE = 64  # hashes in a fingerprint
DIGITS = 8  # hexadecimal digits of a hash


def add_anchors(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the array ``name`` of (place, hash) of the text's closed syncmers, in order.

    ``place`` is the number of the run's first word and ``hash`` has 32 bits.  A
    text in which no run is chosen, as when it has fewer than ``K`` words, has
    all of its words as its one anchor.  A text without words, or null, has none.
    """
    words, inner = f"_{name}_words", f"_{name}_inner"
    rows = rows.withColumn(words, F.transform(split_words(text_or_empty(text)), lambda w: F.xxhash64(w)))
    if INNER > 1:
        rows = rows.withColumn(inner, F.transform(words, lambda _, i: F.xxhash64(
            *[F.get(words, i + j) for j in range(INNER)])))
    else:
        inner = words
    within = K - INNER

    def run(i: Column) -> Column:
        return F.struct(i.alias("place"), F.xxhash64(*[F.get(words, i + j) for j in range(K)])
                        .bitwiseAND((1 << 4 * DIGITS) - 1).alias("hash"))

    def chosen(i: Column) -> Column:
        edge = F.least(F.get(inner, i), F.get(inner, i + within))
        return edge <= F.least(*[F.get(inner, i + j) for j in range(within + 1)])

    places = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - K, F.lit(0))), chosen)
    rows = rows.withColumn(name, F.when(F.size(words) >= K, F.transform(places, run)))
    whole = F.struct(F.lit(0).alias("place"), F.xxhash64(words).bitwiseAND((1 << 4 * DIGITS) - 1).alias("hash"))
    none = F.array().cast("array<struct<place:int,hash:bigint>>")
    return rows.withColumn(name, F.when(F.size(name) > 0, F.col(name)).when(
        F.size(words) > 0, F.array(whole)).otherwise(none)).drop(words, f"_{name}_inner")


def sketch(anchors: str | Column) -> Column:
    """The ``SIZE`` smallest different hashes of the anchors, ascending."""
    hashes = F.transform(anchors, lambda a: a["hash"])
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, SIZE)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the anchors of two texts that both have, from their sketches.

    Of the smallest hashes of both together, it is the share that both sketches
    hold.  Two texts without words are alike.
    """
    together = F.slice(F.array_sort(F.array_union(a, b)), 1, SIZE)
    both = F.array_intersect(together, F.array_intersect(a, b))
    return F.when(F.size(together) == 0, 1.0).otherwise(F.size(both) / F.size(together))


def as_text(hashes: Column) -> Column:
    """A sketch as hexadecimal digits."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), DIGITS, "0"))), "")


def add_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of a text's anchors as the array ``name``."""
    return add_anchors(rows, text, f"_{name}").withColumn(name, sketch(f"_{name}")).drop(f"_{name}")
