"""Runs of repeated words, on texts made up for the test."""

import numpy as np

from aquaqc.llm import periodic_runs as pr


def plain_runs(words, shortest=pr.SHORTEST):
    """Runs by comparing the words at every distance."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(shortest, 2 * period):
                found.setdefault((i, length), period)  # the smallest period comes first
            i = j + 1
    return sorted((i, length, period) for (i, length), period in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts():
    rng = np.random.default_rng(5)
    for _ in range(300):
        words = [chr(97 + k) for k in rng.integers(0, rng.integers(1, 5), rng.integers(0, 70))]
        for _ in range(rng.integers(0, 3)):
            at, period = rng.integers(0, len(words) + 1), rng.integers(1, 12)
            words[at:at] = words[at:at + period] * int(rng.integers(1, 6))
        yield words


def test_runs_equal_comparison_at_every_distance():
    texts = [*made_texts()]
    runs, collapsed = pr.runs_of_texts([" ".join(t) for t in texts])
    assert sum(map(len, runs)) > 200
    for words, own, text in zip(texts, runs, collapsed):
        wanted = plain_runs(words)
        assert [tuple(r) for r in own.tolist()] == wanted
        assert text.decode() == plain_collapse(words, wanted)


def test_long_texts_of_one_word_and_of_long_periods():
    block = [f"w{i}" for i in range(30_000)]
    runs, collapsed = pr.runs_of_texts(["a " * 200_000, " ".join(block * 3), " ".join(block)])
    assert [r.tolist() for r in runs] == [[[0, 200_000, 1]], [[0, 90_000, 30_000]], []]
    assert collapsed == [b"a", " ".join(block).encode(), " ".join(block).encode()]


def test_runs_of_odd_rows(spark):
    line = "to be or not "
    texts = [None, "", " \n\t", "one", line * 3, "x\x0b" * 12, "é 漢 " * 12, line * 3, line * 2 + "to be or"]
    docs = spark.createDataFrame([(t, "r") for t in texts], "text string, runs string")
    rows = docs.select("text", pr.periodic_runs("text").alias("found")).collect()
    assert [(r["text"], [tuple(x) for x in r["found"]["runs"]], r["found"]["collapsed"]) for r in rows] == [
        (None, [], ""), ("", [], ""), (" \n\t", [], ""), ("one", [], "one"),
        (texts[4], [(0, 12, 4)], "to be or not"), (texts[5], [(0, 12, 1)], "x"), (texts[6], [(0, 12, 1)], "é 漢"),
        (texts[7], [(0, 12, 4)], "to be or not"), (texts[8], [], texts[8])]
    assert docs.where("false").select(pr.periodic_runs("text")).count() == 0
