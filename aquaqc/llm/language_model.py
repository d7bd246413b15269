"""Score texts with a log-bilinear language model of the corpus.

A text is its words in lower case (ASCII letters only) and one end token.  Each word has
a class: the commonest words have one each, the others share the classes of their last
two bytes.  The probability of a word is that of its class after the two classes before
it, times the word's share of its class, so rare and unknown words have one too.

The class model is log-bilinear: a class vector and a bias for what comes, and for each of
the two places before it a vector of the class that stands there.  The vectors are learned
by noise-contrastive estimation from every training text: each task goes through its own
texts, and Spark averages what the tasks found, weighted by their tokens.  Scores of all
pairs of classes are matrix products, and so is the sum that makes the probabilities of all
classes add up to one after any two classes.

Word counts cover every training text and stay a table.  Workers get the counts of the
``KEPT`` commonest words; the other occurrences, a small share of any text, are
joined with the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.llm.corpus import PART, read_table, text_or_empty
from aquaqc.session import materialize

OWN = 1024  # classes of one word
ENDINGS = 256  # classes by the last bytes of a word
CLASSES = 1 + OWN + ENDINGS  # the first is the end token
KEPT = 1 << 18  # words whose counts every worker holds
LONGEST_KEPT = 64  # bytes of such a word
SIZE = 16  # numbers in a vector
STEP_TOKENS = 2048
NOISE = 64  # noise classes drawn for each step, which all of its tokens share
RATE = 0.1
COUNTED = 1 << 19  # words a worker counts before it hands them on


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, since one batch may hold thousands of whole texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, PART):
            yield batch.slice(at, PART)


def split_tokens(text: str) -> list[bytes]:
    """The words of a text in lower case, without the end token."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def ending_class(word: bytes) -> int:
    return 1 + OWN + int.from_bytes(word[-2:], "big") * 40503 % 65521 % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n, n_training) over all texts, ``n_training`` where ``training`` is true."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}

        def flush() -> Iterator[pa.RecordBatch]:
            for training, found in counts.items():
                if found:
                    n = pa.array(found.values(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.binary()), n, n if training else pa.array([0] * len(found), pa.int64())],
                        ["word", "n", "n_training"])
                    found.clear()

        for batch in in_slices(batches):
            for text, training in zip(batch["text"].to_pylist(), batch["training"].to_pylist()):
                counts[training].update(split_tokens(text))
                if len(counts[training]) > COUNTED:
                    yield from flush()
        yield from flush()

    found = docs.select(text_or_empty("text").alias("text"), "training").mapInArrow(
        count, "word binary, n long, n_training long")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_training").alias("n_training"))


@dataclass
class Vocabulary:
    """What every worker knows of the words: class and training count of the commonest, and totals."""

    words: list[bytes]
    counts: np.ndarray
    texts: int  # training texts, which is the count of the end token
    class_tokens: np.ndarray  # training tokens by class
    class_words: np.ndarray  # different training words by class
    ids: dict[bytes, int] = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "ids": {}}

    def __post_init__(self):
        own = np.arange(1, len(self.words) + 1)
        self.classes = np.array([0] + [i if i <= OWN else ending_class(w) for i, w in zip(own, self.words)])
        self.token_counts = np.concatenate([[self.texts], self.counts])

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def distinct(self) -> int:
        return int(self.class_words.sum())

    def stream(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
        """The tokens of texts in one row: id (-1 if not kept), class, where each text begins, and words not kept.

        Two end tokens stand before each text, so that its first words follow the same classes in any row.
        """
        if not self.ids:
            self.ids.update((w, i) for i, w in enumerate(self.words, 1))
        ids, rare, starts, find = [], [], [], self.ids.get
        for text in texts:
            words = split_tokens(text)
            starts.append(len(ids) + 2)
            own = [find(w, -1) for w in words]
            rare.append([w for w, i in zip(words, own) if i < 0] if -1 in own else [])
            ids += [0, 0, *own, 0]
        ids = np.array(ids, np.int64)
        classes = self.classes[ids]
        classes[ids < 0] = [ending_class(w) for words in rare for w in words]
        return ids, classes, np.array(starts, np.int64), rare


def commonest(words: DataFrame) -> DataFrame:
    """The ``KEPT`` commonest words or a little fewer, cut off at a count that a short histogram gives.

    So no task has to rank the words of all others.
    """
    step = F.floor(16 * F.log("n"))
    least, room = None, KEPT
    for row in sorted(words.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    return words.where(step >= F.lit(least))  # none if the commonest are too many


def learn_vocabulary(words: DataFrame, texts: int) -> Vocabulary:
    """The commonest words of the table that ``count_words`` gives, and the totals of each class."""
    kept = commonest(words.where(F.octet_length("word") <= LONGEST_KEPT)).toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")])
    common, counts = kept["word"].to_pylist(), kept["n_training"].to_numpy()
    last = F.conv(F.hex(F.substring("word", -2, 2)), 16, 10).cast("long")
    by_ending = words.groupBy((last * 40503 % 65521 % ENDINGS).cast("int").alias("ending")).agg(
        F.sum("n_training").alias("tokens"), F.count_if(F.col("n_training") > 0).alias("words")).collect()
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_ending:
        tokens[1 + OWN + row["ending"]], distinct[1 + OWN + row["ending"]] = row["tokens"], row["words"]
    for i, (word, n) in enumerate(zip(common[:OWN], counts), 1):
        tokens[i], distinct[i] = n, n > 0
        tokens[ending_class(word)] -= n
        distinct[ending_class(word)] -= n > 0
    tokens[0], distinct[0] = texts, texts > 0
    return Vocabulary(common, counts, texts, tokens, distinct)


@dataclass
class ClassModel:
    """Vectors by class: of what comes, of the class before it and of the class before that; and the biases."""

    coming: np.ndarray
    before: np.ndarray
    earlier: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, class_tokens: np.ndarray) -> ClassModel:
        draw = np.random.default_rng(0).normal(0, 0.1, (3, CLASSES, SIZE)).astype(np.float32)
        return cls(*draw, np.log(noise_shares(class_tokens)).astype(np.float32))

    def rows(self) -> np.ndarray:
        return np.column_stack([self.coming, self.before, self.earlier, self.bias])

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> ClassModel:
        return cls(*np.split(rows[:, :-1].astype(np.float32), 3, axis=1), rows[:, -1].astype(np.float32))

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables (before, coming), (earlier, coming) and (before, earlier), whose sum is the log probability."""
        near = self.before @ self.coming.T + self.bias
        far = self.earlier @ self.coming.T
        top, top_far = near.max(1, keepdims=True), far.max(1, keepdims=True)
        total = np.log(np.maximum(np.exp(near - top) @ np.exp(far - top_far).T, 1e-30))
        return near, far, -(total + top + top_far.T)


def noise_shares(class_tokens: np.ndarray) -> np.ndarray:
    """How often each class is drawn as noise: as often as it occurs, and the others rarely."""
    return (class_tokens + 0.5) / (class_tokens.sum() + 0.5 * CLASSES)


class Learner:
    """Noise-contrastive estimation: tell the classes of the corpus from classes drawn at random."""

    def __init__(self, model: ClassModel, shares: np.ndarray, seed: int):
        self.model, self.rng = model, np.random.default_rng(seed)
        self.bounds = np.cumsum(shares)
        self.expected = np.log(NOISE * shares).astype(np.float32)
        self.squares = [np.ones(t.shape, np.float32) for t in self.tables]

    @property
    def tables(self) -> list[np.ndarray]:
        m = self.model
        return [m.coming, m.before, m.earlier, m.bias]

    def step(self, coming: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> None:
        m = self.model
        noise = np.minimum(np.searchsorted(self.bounds, self.rng.random(NOISE)), CLASSES - 1)
        context, wanted, drawn = m.before[before] + m.earlier[earlier], m.coming[coming], m.coming[noise]
        score = np.einsum("ij,ij->i", context, wanted) + m.bias[coming] - self.expected[coming]
        miss = 1 / (1 + np.exp(np.minimum(score, 60)))  # how far the true class is from certain
        taken = context @ drawn.T + (m.bias - self.expected)[noise]
        taken = 1 / (1 + np.exp(-np.maximum(taken, -60)))  # how far a noise class passes for true
        to_context = miss[:, None] * wanted - taken @ drawn
        slope = [self.gather(coming, miss[:, None] * context), self.gather(before, to_context),
                 self.gather(earlier, to_context), np.bincount(coming, miss, CLASSES).astype(np.float32)]
        np.subtract.at(slope[0], noise, taken.T @ context)
        np.subtract.at(slope[3], noise, taken.sum(0))
        for table, squares, change in zip(self.tables, self.squares, slope):
            squares += change * change
            table += RATE * change / np.sqrt(squares)

    @staticmethod
    def gather(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The sum of the rows of each class."""
        cells = (classes[:, None] * SIZE + np.arange(SIZE)).ravel()
        return np.bincount(cells, rows.ravel(), CLASSES * SIZE).reshape(CLASSES, SIZE).astype(np.float32)


def learn_classes(docs: DataFrame, vocabulary: Vocabulary, passes: int = 1) -> ClassModel:
    """Learn the class model from all texts where ``training`` is true.

    Each task sends one row for each class, so what is added up does not depend on
    the number of texts, and the driver receives one row for each class.
    """
    model = ClassModel.start(vocabulary.class_tokens)
    shares = noise_shares(vocabulary.class_tokens)
    names = [f"v{i}" for i in range(3 * SIZE + 1)]
    texts = docs.where("training").select(text_or_empty("text").alias("text"), F.spark_partition_id().alias("part"))
    for _ in range(passes):
        def learn(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            learner, seen = None, 0
            for batch in in_slices(batches):
                if learner is None:
                    own = ClassModel(*[t.copy() for t in (model.coming, model.before, model.earlier, model.bias)])
                    learner = Learner(own, shares, batch["part"][0].as_py())
                _, classes, starts, _ = vocabulary.stream(batch["text"].to_pylist())
                scored = scored_places(len(classes), starts)
                seen += len(scored)
                order = learner.rng.permutation(scored)
                for at in range(0, len(order), STEP_TOKENS):
                    i = order[at:at + STEP_TOKENS]
                    learner.step(classes[i], classes[i - 1], classes[i - 2])
            if learner:
                rows = learner.model.rows().astype(np.float64) * seen
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(CLASSES), pa.int32()), pa.array([seen] * CLASSES, pa.int64()),
                     *[pa.array(c) for c in rows.T]], ["class", "seen", *names])

        schema = "class int, seen long, " + ", ".join(f"{n} double" for n in names)
        mean = texts.mapInArrow(learn, schema).groupBy("class").agg(
            *[(F.sum(n) / F.sum("seen")).alias(n) for n in names]).orderBy("class").toArrow()
        if mean.num_rows:
            model = ClassModel.of_rows(np.column_stack([mean[n].to_numpy() for n in names]))
    return model


def scored_places(length: int, starts: np.ndarray) -> np.ndarray:
    """Where a row of texts has tokens, without the two end tokens before each text."""
    is_token = np.ones(length, bool)
    is_token[starts - 1] = is_token[starts - 2] = False
    return np.flatnonzero(is_token)


SCORES = "n_tokens long, n_known long, base double, model double, rare array<binary>"


def score_common(docs: DataFrame, vocabulary: Vocabulary, model: ClassModel) -> DataFrame:
    """Add the scores of each text without the counts of its rare words, and those words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far, total = model.log_probabilities()
        known = np.log10(vocabulary.token_counts + 0.5)
        width = np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
        # A class of one word is that word; in the others each word has its share, unknown ones together one more.
        shared = np.log10(vocabulary.class_tokens + 0.5 * (vocabulary.class_words + 1))
        alone = np.arange(CLASSES) <= min(OWN, len(vocabulary.words))
        for batch in in_slices(batches):
            ids, classes, starts, rare = vocabulary.stream(batch["text"].to_pylist())
            i = scored_places(len(ids), starts)
            token, is_kept = ids[i], ids[i] >= 0
            now, before, earlier = classes[i], classes[i - 1], classes[i - 2]
            count = np.where(is_kept, known[token], 0.0)
            chance = (near[before, now] + far[earlier, now] + total[before, earlier]) / np.log(10)
            chance = chance + np.where(alone[now], 0.0, count - shared[now])
            first = starts - 2 * np.arange(1, len(starts) + 1)
            sizes = np.diff([*first, len(i)])
            columns = [sizes, np.add.reduceat(is_kept & (vocabulary.token_counts[token] > 0), first, dtype=np.int64),
                       np.add.reduceat(count - width, first), np.add.reduceat(chance, first)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[pa.array(c) for c in columns], pa.array(rare, pa.list_(pa.binary()))],
                [*batch.schema.names[:-1], "n_tokens", "n_known", "base", "model", "rare"])

    keys = [f"{f.name} {f.dataType.simpleString()}" for f in docs.drop("text").schema]
    return docs.select(*docs.drop("text").columns, text_or_empty("text").alias("text")).mapInArrow(
        score, ", ".join([*keys, SCORES]))


def score_texts(docs: DataFrame, passes: int = 1) -> DataFrame:
    """Score each text of ``docs`` (``doc_id``, ``text``, ``training``), learning where ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that the training
    texts have), ``train_tokens``, ``base_score`` (log10 probability by counts alone) and
    ``score`` (by the model).  A missing text is empty and has the end token only; rows
    that repeat or share an id are scored one by one.
    """
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    words = materialize(count_words(docs), "word_counts")
    vocabulary = learn_vocabulary(words, docs.where("training").count())
    model = learn_classes(docs, vocabulary, passes)
    scored = materialize(score_common(docs, vocabulary, model).withColumn(
        "row", F.monotonically_increasing_id()), "text_scores")
    count = F.coalesce("n_training", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(count + 0.5)).alias("rare_score"), F.count_if(count > 0).alias("rare_known")))
    more = F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("model") + more).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores of all documents, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read_table(spark, tables_dir, "documents").withColumn("training", F.coalesce(~held_out, F.lit(True)))
    return score_texts(docs).withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")
