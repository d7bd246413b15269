"""Connected components of a link table, found by Spark joins.

Links are rewritten in two alternating steps until nothing changes: every node
hands its larger neighbours to its smallest one, then its smaller neighbours
and itself.  Stars remain, whose centres are the smallest nodes.  Each step's
links are checkpointed, so the plan stays short and a lost executor costs only
its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("near").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = _least_neighbour(both).select("node", F.least("node", "least").alias("least"))
    return (both.join(least, "node").where("near > node")
            .select(F.col("near").alias("node"), F.col("least").alias("near")))


def _small_star(links: DataFrame) -> DataFrame:
    # Links point from the larger node to the smaller one here.
    least = _least_neighbour(links)
    moved = links.join(least, "node").where("near > least").select(F.col("near").alias("node"), "least")
    return moved.union(least).toDF("node", "near").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links; the component is its smallest node.

    ``links`` has two columns of one type, in any order and direction; rows with
    a null are ignored.  An empty table has no nodes.
    """
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    before = None
    while (now := _state(links)) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    centres = links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return links.withColumnRenamed("near", "component").union(centres)
