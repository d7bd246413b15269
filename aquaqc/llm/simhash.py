"""SimHash near-duplicate groups, with candidates pruned by the pigeonring principle.

The 64 bits of a fingerprint are five segments on a ring.  If two fingerprints
differ in at most four bits, then some segment starts a chain in which the
first l segments together differ in at most 4 l / 5 bits, for every l.  So the
first segment is equal and the second differs in one bit at most: fingerprints
meet in a join on both, where one side also lists the second segment's
one-bit neighbours.  The longer chains are checked next, then all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.llm.components import components
from aquaqc.llm.corpus import in_parts, read_table, spare_name, text_or_empty
from aquaqc.session import materialize

SHINGLE = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = (13, 13, 13, 13, 12)
CHUNK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """The text's fingerprint as an unsigned number: a bit is set where over half the shingles set it.

    Letters A-Z are lower-cased; ASCII white space separates words.  A text with
    fewer words than a shingle counts as one shingle; without words it is zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words = [b" ".join(words)]
        shingle = 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8",
                         len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view("<u8")[0])


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text as a long with the same 64 bits; a null text counts as empty."""
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts, in in_parts(batches):
            yield pd.Series(np.array([simhash(t) for t in texts], np.uint64).view(np.int64))

    return prints(text_or_empty(text))


def _by_start(values: list) -> Column:
    """Pick the value that belongs to the row's start segment."""
    return F.get(F.array(*[F.array(*[F.lit(x).cast("long") for x in v]) if isinstance(v, list)
                           else F.lit(v).cast("long") for v in values]), F.col("start"))


def _turned(prints: DataFrame) -> DataFrame:
    """Each fingerprint once per start segment, turned so that this segment has the lowest bits."""
    offsets = np.cumsum((0, *SEGMENTS[:-1])).tolist()
    rings = [F.shiftleft("print", 64 - k).bitwiseOR(F.shiftrightunsigned("print", k)) if k else F.col("print")
             for k in offsets]
    return prints.select("print", F.posexplode(F.array(*rings)).alias("start", "ring"))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of different fingerprints, a < b, that differ in at most ``max_bits`` bits.

    ``prints`` has one column ``print`` of distinct fingerprints.  ``max_bits``
    may be at most 4, the number that five segments can serve.
    """
    n = len(SEGMENTS)
    if not 0 <= max_bits < n:
        raise ValueError("five segments find differences of at most four bits")
    widths = {k: [sum((SEGMENTS * 2)[s:s + k]) for s in range(n)] for k in range(1, n)}
    chain = {k: _by_start([(1 << w) - 1 for w in widths[k]]) for k in widths}
    # No change, or one bit of the second segment turned over.
    changes = _by_start([[0, *(1 << b for b in range(SEGMENTS[s], widths[2][s]))] for s in range(n)])
    turned = _turned(prints).withColumn("key", F.col("ring").bitwiseAND(chain[2]))
    left = turned.withColumnsRenamed({"print": "a", "ring": "ring_a"})
    right = turned.select(
        F.col("print").alias("b"), F.col("ring").alias("ring_b"), F.col("start").alias("start_b"),
        F.explode(F.transform(changes, lambda c: F.col("key").bitwiseXOR(c))).alias("key_b"))
    differ = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    near = F.bit_count(differ) <= max_bits
    for k in (4, 3):
        near = (F.bit_count(differ.bitwiseAND(chain[k])) <= k * max_bits // n) & near
    met = (F.col("start") == F.col("start_b")) & (F.col("key") == F.col("key_b")) & (F.col("a") < F.col("b"))
    # Spark judges both sides by the file's size, but they have many rows for each fingerprint: too many to broadcast.
    return left.join(right.hint("merge"), met & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, print, component_id): fingerprint and near-duplicate group of every document.

    The group's id is the smallest ``doc_id`` that links reach, the document's
    own included.  Equal fingerprints are linked; each is compared once,
    whatever the number of its copies.  Null ids are passed over when the
    smallest is taken, and a null text counts as empty.
    """
    printed = materialize(docs.select(F.col(doc_id).alias("doc_id"),
                                      fingerprint(text).alias("print")), "prints")
    firsts = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "firsts")
    groups = components(near_links(firsts.select("print"))).withColumnRenamed("node", "print")
    reached = groups.join(firsts, "print").groupBy("component").agg(F.min("first").alias("reached"))
    group_of = firsts.join(groups.join(reached, "component"), "print", "left").select(
        "print", F.coalesce("reached", "first").alias("component_id"))
    return printed.join(group_of, "print").select("doc_id", "print", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Drop every row but the first of each near-duplicate group.

    Rows are told apart by a number of their own, so it does not matter whether ids
    repeat or are missing.
    """
    row = spare_name(docs, "row")
    # Written, so that each row keeps its number.
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    dropped = near_duplicates(numbered, row).where("doc_id != component_id").select(F.col("doc_id").alias(row))
    return numbered.join(materialize(dropped, "copies"), row, "left_anti").select(*docs.columns)
