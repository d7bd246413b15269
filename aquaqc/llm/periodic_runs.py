"""Find and collapse stretches of a text that repeat themselves.

A run is a stretch of words in which each word equals the one ``period`` words on, where
the period is the smallest possible, at least twice as long as its period and as
``SHORTEST`` words, and not part of a longer stretch with the same period.

Places of a text are grouped by how long the words that follow them agree.  The longest
common prefixes of neighbours in suffix order are the edges of a spanning tree, taken from
the longest down; each joins two classes of places, kept in order.  Where the joined class
has new neighbours no further apart than their common prefix is long, the stretch from the
first on repeats itself with their distance as its smallest period.  Each run shows up
once so, at its first word.

Several texts are worked on at once in one row of words, and no two share a word in it.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from aquaqc.llm.corpus import PART, text_or_empty

SHORTEST = 12  # words in a run
RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def common_prefixes(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order and the length of their common prefix, where it is ``least`` or more.

    Suffixes are sorted by twice as many words each time, those that are alone no more.
    Each text in ``codes`` must end with a code of its own.
    """
    counts = np.bincount(codes)
    rank = (np.cumsum(counts) - counts)[codes]  # where the suffixes that begin alike begin in suffix order
    length, ranks, repeated = 1, [(1, rank)], np.flatnonzero(counts[codes] > 1)
    wanted = repeated
    while len(repeated):
        behind = rank[repeated + length]
        order = np.lexsort((behind, rank[repeated]))
        repeated, behind = repeated[order], behind[order]
        group = rank[repeated]
        is_first = np.r_[True, group[1:] != group[:-1]]
        is_new = is_first | np.r_[True, behind[1:] != behind[:-1]]
        at = np.arange(len(group))
        starts = np.flatnonzero(is_new)
        begun = starts[np.cumsum(is_new) - 1]
        rank = rank.copy()
        rank[repeated] = group + begun - np.maximum.accumulate(np.where(is_first, at, 0))
        length *= 2
        sizes = np.diff(np.r_[starts, len(group)])
        repeated = np.sort(repeated[sizes[np.cumsum(is_new) - 1] > 1])
        ranks.append((length, rank))
        if length <= least:
            wanted = repeated
    wanted = wanted[np.argsort(rank[wanted])]
    a, b = wanted[:-1], wanted[1:]
    common = np.zeros(len(a), np.int64)
    for length, rank in reversed(ranks):
        common += length * (rank[a + common] == rank[b + common])
    enough = common >= least
    return a[enough], b[enough], common[enough]


def new_neighbours(a: np.ndarray, b: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(place, distance, common prefix) of places that become neighbours, no further apart than they agree."""
    classes: dict[int, list[int]] = {}
    order = np.argsort(-common, kind="stable")
    for x, y, agree in zip(a[order].tolist(), b[order].tolist(), common[order].tolist()):
        more, some = classes.get(x) or [x], classes.get(y) or [y]
        if len(more) < len(some):
            more, some = some, more
        if len(more) == 1:
            classes[more[0]] = more
        last = -1
        for i, place in enumerate(some):
            at = bisect(more, place)
            if at and more[at - 1] != last and place - more[at - 1] <= agree:
                yield more[at - 1], place - more[at - 1], agree
            if at < len(more) and more[at] - place <= agree and (i + 1 == len(some) or some[i + 1] > more[at]):
                yield place, more[at] - place, agree
            more.insert(at, place)
            classes[place] = more
            last = place


def find_runs(codes: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Rows of start, length and period of all runs, by start and period."""
    found = np.array([*new_neighbours(*common_prefixes(codes, (shortest + 1) // 2))], np.int64).reshape(-1, 3)
    start, period, agree = found.T
    is_run = (codes[start - 1] != codes[start + period - 1]) & (agree + period >= shortest)
    runs = np.column_stack([start, agree + period, period])[is_run]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words in one line, without those that any run has after its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def runs_of_texts(texts: list[str]) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, and the text with each run cut to its first period."""
    split = [text.encode().split() for text in texts]
    codes, bounds, used = [], [0], 0
    for words in split:
        known: dict[bytes, int] = {}
        codes += [known.setdefault(w, used + len(known)) for w in words]
        used += len(known) + 1
        codes.append(used - 1)
        bounds.append(len(codes))
    runs = find_runs(np.array(codes, np.int64))
    cuts = np.searchsorted(runs[:, 0], bounds)
    own = [runs[i:j] - [at, 0, 0] for i, j, at in zip(cuts, cuts[1:], bounds)]
    return own, [collapse(words, r) for words, r in zip(split, own)]


def periodic_runs(text: str | Column) -> Column:
    """A struct of the ``runs`` of a text (``start`` counts words from 0) and the ``collapsed`` text.

    A missing text is empty; an empty one has no runs and an empty collapsed text.
    """
    @F.arrow_udf(RUNS)
    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            for at in range(0, len(batch), PART):
                runs, collapsed = runs_of_texts(batch.slice(at, PART).to_pylist())
                columns = np.concatenate(runs).T
                ends = np.cumsum([0, *map(len, runs)])
                rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=[*item])
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return work(text_or_empty(text))
