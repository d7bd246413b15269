"""Mix the sources of a corpus to target weights by a low-discrepancy schedule.

The mix is a row of slots, each filled with one block of equally many words.
Slot number t belongs to the source in whose share of [0, 1) the fractional part
of t times the golden ratio falls, so every stretch of the schedule is mixed
like the whole.  A source's documents are shuffled, laid end to end and cut into
blocks, and its slots take them in order.  A source that needs more words than
it has is laid out again, up to three times.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aquaqc.llm.corpus import WORD, read_table, text_or_empty
from aquaqc.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
LEAST_SLOTS = 1 << 16
MOST_BLOCK_WORDS = 2048
GOLDEN = (math.sqrt(5) - 1) / 2
RUN = 4096  # slots, or slices of a source's shuffled documents, that are numbered together


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source; together as many as the sources have.

    Sources in order of code points, null last, get the weights in turn.  A
    target stops at ``most_repeats`` times the source's size, and what is left
    over is shared among the others by weight until no target is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_ = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, found = float(sum(sizes.values())), {}
    while open_:
        share = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * share > most_repeats * sizes[s]]
        if not full:
            found |= {s: w * share for s, w in open_.items()}
            break
        for s in full:
            found[s] = float(most_repeats * sizes[s])
            left -= found[s]
            del open_[s]
    return {s: found[s] for s in names}


def running_total(rows: DataFrame, group: str, run: str, order: list[str], amount: Column,
                  name: str) -> DataFrame:
    """Add the sum of ``amount`` over the group's rows before each row, in order of ``run``, then ``order``.

    Only the rows of one run of one group meet in a task, and then one total for
    each run, so a group may hold any share of the rows.
    """
    rows = rows.withColumn("_amount", amount)
    totals = rows.groupBy(group, run).agg(F.sum("_amount").alias("_total"))
    earlier = W.partitionBy(group).orderBy(run).rowsBetween(W.unboundedPreceding, -1)
    totals = totals.select(group, run, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = W.partitionBy(group, run).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(totals, [group, run])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_amount", "_before", "_within"))


def slot_schedule(spark: SparkSession, slots: int, shares: list[float]) -> DataFrame:
    """(slot, part, rank): the source number ``part`` of every slot, and how many it had before."""
    bounds, upto = [], 0.0
    for share in shares[:-1]:
        upto += share
        bounds.append(upto)
    point = F.col("slot") * F.lit(GOLDEN) % 1
    rows = spark.range(slots).withColumnRenamed("id", "slot")
    part = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= point))
    rows = rows.select("slot", part.alias("part"), F.floor(F.col("slot") / RUN).alias("run"))
    return running_total(rows, "part", "run", ["slot"], F.lit(1), "rank").select("slot", "part", "rank")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                most_repeats: int = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """The mix of documents with columns ``doc_id``, ``source`` and ``size`` (words).

    Gives two tables.  The first has a row for each document: its columns, with
    ``source_size``, ``target`` and ``taken``, the words that the mix takes of
    it.  The second is the mix itself: (slot, doc_id, start, words), which words
    of which document fill each slot.  Documents that share an id, or have none,
    are kept apart.  The driver receives one row for each source.
    """
    spark = docs.sparkSession
    sizes = {r["source"]: r["size"] for r in
             docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    total = sum(sizes.values())
    targets = source_targets(sizes, weights, most_repeats)
    block = min(MOST_BLOCK_WORDS, max(1, math.ceil(total / LEAST_SLOTS)))
    slots = slot_schedule(spark, math.ceil(total / block),
                          [t / total if total else 0.0 for t in targets.values()])
    parts = spark.createDataFrame(
        [(i, s, sizes[s], t) for i, (s, t) in enumerate(targets.items())],
        "part int, _name string, source_size long, target double")
    key = F.xxhash64("doc_id", F.lit("mix"))
    laid = docs.join(F.broadcast(parts), docs["source"].eqNullSafe(parts["_name"])).select(
        "doc_id", "source", "size", "source_size", "target", "part",
        F.shiftrightunsigned(key, 64 - RUN.bit_length() + 1).alias("run"), key.alias("key"))
    laid = running_total(laid, "part", "run", ["key", "doc_id", "size"], F.col("size"), "place")
    laid = materialize(laid.withColumn("row", F.monotonically_increasing_id()), "laid_out")
    # One row for each block that a repeat of a document lies in.
    begin = F.col("place") + F.col("repeat") * F.col("source_size")
    blocks = (laid.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
              .where("size > 0").withColumn("begin", begin).withColumn("end", F.col("begin") + F.col("size"))
              .withColumn("rank", F.explode(F.sequence(F.floor(F.col("begin") / block),
                                                       F.floor((F.col("end") - 1) / block)))))
    start = F.greatest("begin", F.col("rank") * block)
    words = F.least("end", (F.col("rank") + 1) * block) - start
    mix = slots.join(blocks.select("part", "rank", "row", "doc_id", (start - F.col("begin")).alias("start"),
                                   words.alias("words")), ["part", "rank"])
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = laid.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return documents, mix.select("slot", "doc_id", "start", "words")


def with_size(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) with the number of words; a null text has none."""
    words = F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long")
    return materialize(docs.select("doc_id", "source", words.alias("size")), "sizes")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    documents, _ = mix_sources(with_size(read_table(spark, tables_dir, "documents")))
    return documents.select("doc_id", "size", "source_size", "target", "taken")


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, to the nearest whole number.

    Blocks cut at most two documents of a source, so the others are taken whole.
    Rows that share a ``doc_id`` are each repeated as often as all of them
    together were taken, on average; rows without one stay as they are.
    """
    documents, _ = mix_sources(with_size(docs))
    times = documents.groupBy("doc_id").agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("_times"))
    times = materialize(times.where(F.col("doc_id").isNotNull() & (F.col("_times") != 1)), "times")
    repeated = docs.join(times, "doc_id", "left").withColumn(
        "_times", F.explode(F.array_repeat(F.lit(0), F.coalesce("_times", F.lit(1)))))
    return repeated.select(*docs.columns)
