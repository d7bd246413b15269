"""Language identification with string kernels.

Two texts are alike as far as they share character n-grams: the blended spectrum
kernel counts the different n-grams of every length up to ``LONGEST`` that both
have, over the root of the product of how many each has.  A Nyström map through
landmark texts turns that kernel into plain features, and one ridge regression
for each language, against all others, learns from them.  The map and the
regressions are both linear in the n-grams that a text has, so they are
multiplied out once, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.llm.corpus import read_table, text_or_empty

LONGEST = 4
BUCKETS = 1 << 16  # n-grams are told apart by a hash of so many values
LANDMARKS = 256
TRAINING_TEXTS = 2048  # about as many labelled texts are fitted, evenly over the languages
RIDGE = 1e-2
BATCH = 64
UNKNOWN = "und"
_blank = ord(" ")


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def mark_ngrams(text: str, row: np.ndarray) -> bool:
    """Set the buckets of the text's n-grams in ``row``; false if the text has no letter.

    Letters count in lower case, everything else as a blank.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = _letters()[points]
    if not is_letter.any():
        return False
    points = np.where(is_letter, points, _blank).astype(np.uint32)
    grams = np.zeros(len(points) + 1, np.uint32)
    for n in range(1, LONGEST + 1):
        if len(points) < n:
            break
        grams = grams[:len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1:] + np.uint32(n)
        row[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)] = 1
    return True


@dataclass(frozen=True)
class LanguageModel:
    """A weight for each n-gram bucket and language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred`` and ``score`` (0 to 1) of every text; ``und`` and 0 without letters."""
        names, scores = [], []
        present = np.zeros((BATCH, BUCKETS), np.float32)
        for at in range(0, len(texts), BATCH):
            part = texts.iloc[at:at + BATCH]
            present[:] = 0
            lettered = np.array([mark_ngrams(t, row) for t, row in zip(part, present)])
            sizes = np.maximum(present.sum(1), 1)
            found = (present @ self.weights)[:len(part)] / np.sqrt(sizes[:len(part), None])
            best = found.argmax(1)
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            scores.append(np.where(lettered, np.clip(found.max(1), 0, 1), 0.0))
        return pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores) if scores else []})


def _kernel(present: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.outer(present.sum(1), landmarks.sum(1)))
    return (present @ landmarks.T) / np.maximum(sizes, 1)


def fit(languages: list[str], marks: list[bytes], ridge: float = RIDGE) -> LanguageModel | None:
    """Fit the model to texts given by language and packed n-gram marks; none without texts."""
    if not languages:
        return None
    names = sorted(set(languages))
    rows = lambda some: np.unpackbits(
        np.frombuffer(b"".join(some), np.uint8).reshape(len(some), -1), axis=1).astype(np.float32)
    chosen = np.unique(np.linspace(0, len(marks) - 1, min(LANDMARKS, len(marks))).astype(int))
    landmarks = rows([marks[i] for i in chosen])
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
    use = values > 1e-6 * values.max()
    root = vectors[:, use] / np.sqrt(values[use])
    features = np.concatenate([_kernel(rows(marks[at:at + BATCH]), landmarks) @ root
                               for at in range(0, len(marks), BATCH)])
    wanted = np.array(languages)[:, None] == np.array(names)
    share = 1 / wanted.sum(0)[wanted.argmax(1)]  # each language weighs the same
    share *= len(languages) / share.sum()
    normal = (features * share[:, None]).T @ features + ridge * len(languages) * np.eye(features.shape[1]) / len(values)
    solved = root @ np.linalg.solve(normal, (features * share[:, None]).T @ wanted)
    scaled = solved / np.sqrt(np.maximum(landmarks.sum(1), 1))[:, None]
    return LanguageModel(names, (landmarks.T @ scaled).astype(np.float32))


def training_marks(docs: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """(lang, marks) of about ``most`` texts, in equal parts from each language where it has enough.

    Texts are chosen by a hash of their ids and read whole; what comes back has
    one size, whatever the length of the texts.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled.select("lang", F.lit(None).cast("binary").alias("marks"))
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, most / len(counts) / n)])
    place = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 30)) / (1 << 30)

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for lang, text in zip(batch["lang"], batch["text"]):
                row = np.zeros(BUCKETS, np.uint8)
                if mark_ngrams(text, row):
                    found.append((lang, np.packbits(row).tobytes()))
            yield pd.DataFrame(found, columns=["lang", "marks"])

    return labelled.where(place < shares[F.col("lang")]).select("lang", "text").mapInPandas(
        marks, "lang string, marks binary")


def train(docs: DataFrame) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of documents; the driver receives the chosen texts' marks."""
    rows = sorted(training_marks(docs).collect(), key=lambda r: bytes(r["marks"]))
    return fit([r["lang"] for r in rows], [bytes(r["marks"]) for r in rows])


def predict_language(text: str | Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred`` and ``score``; without a model every text is ``und``."""
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predict(text_or_empty(text))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = train(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", predict_language("text", model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
