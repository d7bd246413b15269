"""The language model, on texts made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from aquaqc.llm import language_model as lm

SCHEMA = "doc_id long, text string, training boolean, word string"


def plain_tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lower.replace("\t", " ").replace("\n", " ").split(" ") if w] + [None]


def test_counts_and_base_scores_equal_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(lm, "KEPT", 4)  # so that most words are looked up in the table
    texts = ["The cat. the CAT", None, "", "É é x\ty\n", "the " * 50, "z" * 70_000, "the cat sat", "the cat sat", "unseen É"]
    rows = [(i, t, i % 4 != 3, "w") for i, t in enumerate(texts)] + [(0, "Same id", True, None), (None, "no id", None, None)]
    found = lm.score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    counts = Counter(t for _, text, training, _ in rows if training for t in plain_tokens(text))
    n, v = sum(counts.values()), len(counts)
    wanted = []
    for doc_id, text, _, _ in rows:
        tokens = plain_tokens(text)
        score = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens)
        wanted.append((doc_id or -1, len(tokens), sum(counts[t] > 0 for t in tokens), n, round(score, 6)))
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6))
                  for r in found) == sorted(wanted)
    assert all(r["score"] < 0 for r in found)


def test_empty_table_and_no_training_texts(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert lm.score_texts(none).count() == 0
    row = lm.score_texts(spark.createDataFrame([(1, "a b", False, "")], SCHEMA)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and math.isfinite(row["score"])


@pytest.fixture(scope="module")
def grammar(spark):
    """Sentences in which each word says what may follow it, in two languages made up here."""
    rnd = random.Random(1)
    follows = {f"{k}{i}": [f"{k}{(3 * i + j) % 40}" for j in range(3)] for k in "ab" for i in range(40)}
    rows = []
    for i in range(1500):
        words = [rnd.choice("ab") + str(rnd.randrange(40))]
        while len(words) < 60:
            words.append(rnd.choice(follows[words[-1]]))
        rows.append((i, " ".join(words), i % 5 != 1, None))
    return spark.createDataFrame(rows, SCHEMA)


def test_model_beats_counts_on_texts_not_learned(grammar):
    found = [r for r in lm.score_texts(grammar, passes=3).collect() if not r["training"]]
    gain = sum(r["score"] - r["base_score"] for r in found) / sum(r["n_tokens"] for r in found)
    assert gain > 0.5  # in log10 for each token; knowing the grammar would give 1.4


def test_probabilities_of_all_words_add_up_to_one(grammar):
    docs = grammar.limit(300)
    words = lm.count_words(docs)
    vocabulary = lm.learn_vocabulary(words, docs.where("training").count())
    rng = np.random.default_rng(2)
    model = lm.ClassModel(*rng.normal(0, 1, (3, lm.CLASSES, lm.SIZE)), rng.normal(0, 1, lm.CLASSES))
    near, far, total = model.log_probabilities()
    for before, earlier in rng.integers(0, lm.CLASSES, (20, 2)):
        assert np.exp(near[before] + far[earlier] + total[before, earlier]).sum() == pytest.approx(1, abs=1e-4)
    assert vocabulary.tokens == sum(r["n_training"] for r in words.collect()) + vocabulary.texts
    assert vocabulary.class_tokens.min() >= 0 and vocabulary.class_words.min() >= 0
