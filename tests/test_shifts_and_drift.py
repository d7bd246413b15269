"""Level shifts, drifting labs, non-detects, neighbours and mistyped ids, on rows made up for the test."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquaqc.operators.neighbours import neighbours
from aquaqc.operators.nondetects import product_limit
from aquaqc.operators.typos import near_ids
from aquaqc.plans import laboratories, trends


def plain_shifts(months, levels):
    """Pettitt's test written out, on runs of (month, level, deviation from the usual level of the season)."""
    usual = {s: statistics.median(x for m, x in zip(months, levels) if m % 12 == s) for s in {m % 12 for m in months}}
    found, runs = set(), [[(m, x, round(x - usual[m % 12], 9)) for m, x in zip(months, levels)]]
    while runs:
        run = runs.pop()
        n, best = len(run), (0, 0)
        for cut in range(1, n):
            u = sum((b[2] > a[2]) - (b[2] < a[2]) for a in run[:cut] for b in run[cut:])
            if abs(u) > abs(best[0]):
                best = u, cut
        u, cut = best
        if cut and 2 * math.exp(-6 * u * u / (n ** 3 + n ** 2)) < 0.05:
            found.add((run[cut][0], *(round(statistics.median(r[1] for r in part), 9) for part in (run[:cut], run[cut:])), u))
            runs += [run[:cut], run[cut:]]
    return found


def test_shifts_equal_plain_search_and_planted_ones_are_found():
    rng = np.random.default_rng(6)
    for case in range(40):
        n = int(rng.integers(0, 70))
        months = np.sort(rng.choice(np.arange(24000, 24090), n, replace=False))
        levels = np.round(rng.normal(10, 1, n) + 2 * np.sin(months / 12 * 2 * math.pi) + 5 * (months > 24040) * (case % 2), 1)
        found = trends.split_at_shifts(months, levels)
        assert {s[:4] for s in found} == plain_shifts(months.tolist(), levels.tolist()) and len(found) == len({s[0] for s in found})
    months = np.arange(24000, 24072)
    assert [s[0] for s in trends.split_at_shifts(months, np.where(months < 24030, 1.0, 4.0))] == [24030]
    assert trends.split_at_shifts(months, np.full(72, 3.0)) == []


def test_drift_alarms_equal_a_plain_loop(spark):
    rnd = random.Random(2)
    rows = []
    for lab, slope in [("steady", 0), ("up", 0.05), ("down", -0.05)]:
        for i in range(300):
            for _ in range(rnd.randrange(3)):
                rows.append((lab, "00665", dt.date(2020, 1, 1) + dt.timedelta(i), rnd.gauss(slope * i, 2)))
    rows += [("same", "00665", dt.date(2020, 1, d), 1.0) for d in (1, 2)] + [("once", "00665", dt.date(2020, 1, 1), 9.0)]
    found = {r["lab_id"]: r for r in laboratories.drifting(
        spark.createDataFrame(rows, "lab_id string, storet_num string, day date, diff double")).collect()}
    alarms = {}
    for lab, r in found.items():
        by_day = {}
        for _, _, day, diff in [x for x in rows if x[0] == lab]:
            by_day.setdefault(day, []).append(diff)
        means = {day: statistics.fmean(v) for day, v in sorted(by_day.items())}
        assert r["days"] == len(means) and r["mean_diff"] == pytest.approx(statistics.fmean(means.values()), abs=1e-8)
        spread = statistics.stdev(means.values()) if len(means) > 1 else 0
        high = low = 0
        for day, x in means.items() if spread else ():
            high, low = max(0, high + x / spread - 0.5), max(0, low - x / spread - 0.5)
            if max(high, low) > 10:
                alarms[lab] = (day, "high" if high > 10 else "low")
                break
        assert (r["first_alarm"], r["direction"]) == alarms.get(lab, (None, None))
    assert {lab: a[1] for lab, a in alarms.items()} == {"up": "high", "down": "low"}


def test_only_comparable_results_of_two_labs_count(spark):
    columns = ["qc_type", "units_qc", "units_field", "qc_value", "field_value", "qc_loq", "qc_lab_id", "field_lab_id", "rpd"]
    good = ["DUP", "mg/L", "mg/L", 12.0, 10.0, 1.0, "A", "B", 18.0]
    changes = [{}, {3: 8.0}, {0: "FBLK"}, {1: "ug/L"}, {1: None}, {4: 4.9}, {5: None}, {6: "B"}, {6: None}, {7: "field"}]
    rows = [[c.get(i, v) for i, v in enumerate(good)] + ["20240101x", "00665"] for c in changes]
    screened = spark.createDataFrame(rows, ", ".join(
        f"{c} {'double' if isinstance(v, float) else 'string'}" for c, v in zip(columns, good)) + ", qc_sample string, storet_num string")
    from aquaqc.config import DEFAULT_RULES
    found = laboratories.signed_differences(screened, DEFAULT_RULES).select("lab_id", "diff").collect()
    assert sorted(map(tuple, found)) == [("A", -18.0), ("A", 18.0), ("B", -18.0), ("B", 18.0)]


def test_product_limit_on_a_worked_example(spark):
    # Detects 1, 3, 3, 8; two values below 2 and one below 5.  Going down: 8 takes 1/7 of all,
    # 3 two fifths of the rest and 1 all that is left.
    rows = [("a", x, d) for x, d in [(1.0, True), (3.0, True), (3.0, True), (8.0, True), (2.0, False), (2.0, False), (5.0, False)]]
    rows += [("plain", float(x), True) for x in (1, 2, 2, 7)] + [("none", 1.0, False)]
    rows += [("low", 4.0, True), ("low", 1.0, False), ("low", 0.5, False), (None, 2.0, True)]
    values = spark.createDataFrame(rows, "g string, x double, detected boolean")
    for slices in (1, 5):
        found = {r["g"]: tuple(r)[1:] for r in product_limit(values, ["g"], slices).collect()}
        left = 6 / 7
        assert found["a"] == (7, 3, pytest.approx(8 / 7 + 3 * left * 2 / 5 + left * 3 / 5), 1.0)
        assert found["plain"] == (4, 0, pytest.approx(3.0), 2.0)
        assert found["none"] == (1, 1, None, None)
        assert found["low"] == (3, 2, pytest.approx(4 / 3 + 0.5 * 2 / 3), None)
        assert found[None] == (1, 0, 2.0, 2.0)


def test_neighbours_equal_all_distances(spark):
    rnd = random.Random(8)
    places = [(f"s{i}", rnd.uniform(47, 48), rnd.uniform(-1, 1)) for i in range(150)]
    places += [("pole1", 89.95, 10.0), ("pole2", 89.95, -170.0), ("east", 0.0, 179.95), ("west", 0.0, -179.95),
               ("same", *places[0][1:]), ("unknown", None, 3.0)]
    found = {(r["loc_id"], r["neighbour"]) for r in neighbours(
        spark.createDataFrame(places, "loc_id string, latitude_dd double, longitude_dd double"), 25.0).collect()}

    def km(a, b):
        (la, lo), (lb, lp) = (map(math.radians, p[1:]) for p in (a, b))
        return 6371 * math.acos(min(1, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - lp)))

    known = places[:-1]
    assert found == {(a[0], b[0]) for a in known for b in known if a[0] != b[0] and km(a, b) <= 25}
    assert {("pole1", "pole2"), ("east", "west"), ("same", "s0")} <= found


def test_ids_one_mistake_apart(spark):
    def mistakes(text):
        cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return ({a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
                | {a + c + b[1:] for a, b in cuts if b for c in "ab1"} | {a + c + b for a, b in cuts for c in "ab1"}) - {text}

    rnd = random.Random(9)
    ids = {"".join(rnd.choices("ab1", k=rnd.randrange(7))) for _ in range(250)}
    unknown, known = set(list(ids)[::3]), ids - set(list(ids)[::3])
    table = lambda some, loc: [(loc, i) for i in some]
    schema = "loc_id string, sample_id string"
    found = near_ids(spark.createDataFrame(table(unknown, None) + [("x", "1a")], schema),
                     spark.createDataFrame(table(known, None) + [("x", "a1"), ("y", "1ab")], schema)).collect()
    wanted = {(None, u, k) for u in unknown for k in mistakes(u) & known} | {("x", "1a", "a1")}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
