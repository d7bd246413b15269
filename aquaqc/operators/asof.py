"""As-of join: for each probe, the last event of the same key before it.

Probes and events stand in one order for each key, along which the last event is
carried forward.  One key may hold a large part of all rows, so its time is cut into
slices that are worked on apart; each then takes over the last event of the slices before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(probes: DataFrame, events: DataFrame, keys: Sequence[str], slice_width: int) -> DataFrame:
    """Add to each probe the last ``event`` of its keys with a smaller ``at``; NULL if there is none.

    Both tables have ``keys``, which are never NULL, and the number ``at``.  Events also have
    the struct ``event``, whose first field is ``at``; of several with one ``at`` the
    greatest counts.  Negate ``at`` on both sides to look for the next event instead.
    """
    at_slice = F.floor(F.col("at") / slice_width)
    rows = (probes.select(*keys, "at").distinct().withColumn("event", F.lit(None).cast(events.schema["event"].dataType))
            .withColumn("is_probe", F.lit(True))
            .unionByName(events.select(*keys, "at", "event").withColumn("is_probe", F.lit(False)))
            .withColumn("slice", at_slice))
    earlier = Window.partitionBy(*keys, "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    carried = rows.withColumn("event", F.max("event").over(earlier)).where("is_probe")
    slices = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = rows.groupBy(*keys, "slice").agg(F.max("event").alias("last")).select(
        *keys, "slice", F.max("last").over(slices).alias("taken_over"))
    found = carried.join(taken_over, [*keys, "slice"]).select(
        *keys, "at", F.coalesce("event", "taken_over").alias("event"))
    return probes.join(found, [*keys, "at"], "left")
