"""Remove passages that the corpus has already, found by sliding spans of sentences.

A span is a run of consecutive sentences with at least ``MIN_WORDS`` words, as
short as possible, either from its first sentence on or back from its last one.
Spans are hashed and joined over the whole corpus.  A sentence goes if it lies
in a span that an earlier document has, or that came earlier in its own, while
short sentences that recur by chance stay.

A passage may also begin and end inside sentences.  Every run of ``RUN`` words
that an earlier text has goes, word by word.  To join few runs, each text first
lists some shorter ones as anchors, chosen by their own words so that every run
has one; only runs around anchors that several documents have are then joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.llm.corpus import in_parts, read_table, text_or_empty
from aquaqc.session import materialize

MIN_WORDS = 25
RUN = 50  # words of a passage that goes wherever it begins
ANCHOR = 25  # words of an anchor
BASE = 0x9E3779B97F4A7C15  # of the hashes of runs; odd, so it has an inverse

# A sentence ends behind its closing mark and the white space there, or at a line's end.
_word = re.compile(r"\S+").finditer
_sentences = re.compile(r".+?(?:[.!?。！？]+[\"'»”)]*\s+|\n\s*|\Z)", re.S).findall


def spans(text: str, min_words: int = MIN_WORDS) -> tuple[list[str], list[tuple[int, int]], np.ndarray]:
    """The text's sentences, the (first, end) of every span, and the spans' hashes.

    The sentences joined are the text.  White space does not count in a hash.
    Hashes of spans are even, those of runs of words odd.
    """
    sentences = _sentences(text)
    joined = [" ".join(s.split()) for s in sentences]
    before = [0, *accumulate(j.count(" ") + 1 if j else 0 for j in joined)]
    found, end, n = {}, 0, len(sentences)
    for first in range(n):  # shortest from each first sentence on
        while end < n and before[end] - before[first] < min_words:
            end += 1
        if before[end] - before[first] < min_words:
            break
        found[first, end] = None
    first = 0
    for end in range(1, n + 1):  # shortest back from each last sentence
        while before[end] - before[first + 1 if first + 1 < end else first] >= min_words and first + 1 < end:
            first += 1
        if before[end] - before[first] >= min_words:
            found[first, end] = None
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(" ".join(filter(None, joined[a:b]))) for a, b in found),
                         np.uint64, len(found))
    return sentences, list(found), hashes.view(np.int64) & -2


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of so many words, from the words' hashes."""
    n = len(words)
    if n < length:
        return np.empty(0, np.int64)
    powers, inverse = np.full((2, n), 1, np.uint64)
    powers[1:], inverse[1:] = BASE, pow(BASE, -1, 1 << 64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers), dtype=np.uint64)])
    runs = (sums[length:] - sums[:-length]) * np.cumprod(inverse)[:n - length + 1]
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(BASE)
    return (runs ^ (runs >> np.uint64(29))).view(np.int64) | 1


def word_hashes(text: str) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in text.split()], np.uint64)


def anchors(text: str) -> np.ndarray:
    """The smallest hash of the anchors in each run of ``RUN`` words."""
    least, width, wanted = run_hashes(word_hashes(text), ANCHOR), 1, RUN - ANCHOR + 1
    if len(least) < wanted:
        return least[:0]
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return np.unique(least)


def _covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of n places lie in a stretch of this length from one of the starts on."""
    edges = np.zeros(n + length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges)[:n] > 0


def _kept(text: str, known: np.ndarray | None, min_words: int) -> np.ndarray | None:
    """Which characters are outside repeated spans; None if there are no such spans."""
    sentences, places, hashes = spans(text, min_words)
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    if known is not None:
        again |= np.isin(hashes, known)
    if not again.any():
        return None
    ends = [0, *accumulate(map(len, sentences))]
    keep = np.ones(len(text), bool)
    for k in np.flatnonzero(again):
        first, end = places[k]
        keep[ends[first]:ends[end]] = False
    return keep


def _word_starts(text: str) -> np.ndarray:
    return np.array([m.start() for m in _word(text)], np.int64)


def runs_near(text: str, known: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """The different runs around known anchors, but for those that go with known spans anyway."""
    words = word_hashes(text)
    runs = run_hashes(words, RUN)
    at = np.flatnonzero(np.isin(run_hashes(words, ANCHOR), known))
    if not len(at) or not len(runs):
        return runs[:0]
    before = RUN - ANCHOR
    near = _covered(len(runs) + before, at, before + 1)[before:]
    keep = _kept(text, known, min_words)
    if keep is not None:
        stay = np.concatenate([[0], np.cumsum(keep[_word_starts(text)])])
        near &= stay[RUN:] > stay[:-RUN]
    return np.unique(runs[near])


def without_repeats(text: str, known: np.ndarray | None, min_words: int = MIN_WORDS) -> str:
    """The text without known runs, sentences of known spans, and what it had before of either."""
    keep = _kept(text, known, min_words)
    runs = run_hashes(word_hashes(text), RUN)
    _, first, which = np.unique(runs, return_index=True, return_inverse=True)
    again = np.arange(len(runs)) - first[which] >= RUN
    if known is not None:
        again |= np.isin(runs, known)
    if again.any():
        starts = _word_starts(text)
        gone = _covered(len(starts), np.flatnonzero(again), RUN)
        keep = np.ones(len(text), bool) if keep is None else keep
        keep[starts[0]:] &= ~np.repeat(gone, np.diff(starts, append=len(text)))
    if keep is None:
        return text
    edges = np.flatnonzero(np.diff(keep, prepend=False, append=False)).tolist()
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def span_hashes(text: str | Column, min_words: int = MIN_WORDS) -> Column:
    """The different hashes of a text's spans and anchors."""
    @F.pandas_udf("array<long>")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts, in in_parts(batches):
            yield texts.map(lambda t: np.concatenate([np.unique(spans(t, min_words)[2]), anchors(t)]))

    return hashes(text_or_empty(text))


def drop_known_spans(text: str | Column, known: str, min_words: int = MIN_WORDS) -> Column:
    """The text without the spans and runs of the array ``known`` and those repeated within the text."""
    @F.pandas_udf("string")
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lists in in_parts(batches):
            yield pd.Series([without_repeats(t, k, min_words) for t, k in zip(texts, lists)], dtype=object)

    return cleaned(text_or_empty(text), F.col(known))


def _shared(found: DataFrame, name: str) -> DataFrame:
    """(doc_id, span, first) of the hashes that several documents have, with the smallest id of these."""
    shared = found.groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return found.join(materialize(shared.where("first < last").select("span", "first"), name), "span")


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, known): the spans and runs of each document that a document with a smaller id has.

    Rows that share a ``doc_id`` count as one document.  Rows without one are
    not compared with others.
    """
    @F.pandas_udf("array<long>")
    def near(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lists in in_parts(batches):
            yield pd.Series([runs_near(t, k, min_words) for t, k in zip(texts, lists)], dtype=object)

    docs = docs.where(F.col("doc_id").isNotNull())
    found = materialize(docs.select("doc_id", F.explode(span_hashes("text", min_words)).alias("span")), "spans")
    is_anchor = F.col("span").bitwiseAND(1) == 1
    spans_of = materialize(_shared(found, "shared_spans").where(is_anchor | (F.col("doc_id") > F.col("first")))
                           .groupBy("doc_id").agg(F.collect_set("span").alias("known")), "spans_of_documents")
    anchored = spans_of.where(F.exists("known", lambda h: h.bitwiseAND(1) == 1))
    runs = materialize(docs.select("doc_id", "text").join(anchored, "doc_id").select(
        "doc_id", F.explode(near(text_or_empty("text"), "known")).alias("span")), "runs")
    runs_of = (_shared(runs, "shared_runs").where("doc_id > first")
               .groupBy("doc_id").agg(F.collect_set("span").alias("runs")))
    only_spans = F.filter("known", lambda h: h.bitwiseAND(1) == 0)
    return spans_of.join(runs_of, "doc_id", "left").select(
        "doc_id", F.concat(only_spans, F.coalesce("runs", F.array().cast("array<long>"))).alias("known")).where(
        F.size("known") > 0)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with ``text`` cleaned of repeated passages; every row and column stays.

    A text of which nothing is left becomes empty, as does a null text.
    """
    known = materialize(repeated_spans(docs, min_words).withColumnRenamed("known", "_known"), "known_spans")
    return docs.join(known, "doc_id", "left").withColumn(
        "text", drop_known_spans("text", "_known", min_words)).select(*docs.columns)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated passages, with its length before and after."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    before = F.length(text_or_empty("text")).cast("long").alias("chars_before")
    cleaned = remove_repeated_passages(docs.withColumn("chars_before", before))
    return cleaned.select("doc_id", "text", "chars_before", F.length("text").cast("long").alias("n_chars"))
