"""The as-of join against a plain search, on events made up for the test."""

import random

from pyspark.sql import functions as F

from aquaqc.operators.asof import last_before


def test_last_event_before_each_probe(spark):
    rnd = random.Random(4)
    # Most rows have one key, whose time is cut into many slices.
    key = lambda: "hot" if rnd.random() < 0.8 else rnd.choice("ab")
    events = [(key(), rnd.randrange(3000), i) for i in range(200)] + [("hot", 7, 500), ("hot", 7, 501)]
    probes = [(key(), rnd.randrange(-100, 4000), f"p{i}") for i in range(400)]
    probes += probes[:3] + [("none", 5, "no events")]
    found = last_before(
        spark.createDataFrame(probes, "key string, at long, name string"),
        spark.createDataFrame(events, "key string, at long, id long").withColumn("event", F.struct("at", "id")),
        ["key"], 100).collect()
    assert len(found) == len(probes)
    for r in found:
        earlier = [(at, i) for k, at, i in events if k == r["key"] and at < r["at"]]
        assert (tuple(r["event"]) if r["event"] else None) == max(earlier, default=None)
