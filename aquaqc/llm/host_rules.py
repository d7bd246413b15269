"""Quality rules with host-level verdicts.

Every document is measured and judged by rules of its own.  The failures are
then counted by host, and a host's failure rate is drawn towards the rate of
all hosts by a beta prior fitted to the hosts themselves, so that a host with
three documents is not condemned for two bad ones.  Documents of a host whose
shrunk failure rate is above the limit are rejected along with the documents
that fail by themselves.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.llm.corpus import WORD, read_table, split_words, text_or_empty
from aquaqc.session import materialize

WINDOW = 3  # words in a window that may repeat
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the document rules and of the host verdict."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failures: float = 0.8


def _windows(hashes: Column) -> Column:
    """(hash, place) of every window of three words, from the words' hashes."""
    last = F.greatest(F.size(hashes) - WINDOW, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("place")))


def _repeated_places(ordered: Column) -> Column:
    """Places of the windows found twice or more, from the windows in order of their hashes."""
    repeated = F.filter(ordered, lambda w, k: F.get(ordered, k - 1)["hash"].eqNullSafe(w["hash"])
                        | F.get(ordered, k + 1)["hash"].eqNullSafe(w["hash"]))
    return F.array_sort(F.transform(repeated, lambda w: w["place"]))


def _covered_words(places: Column) -> Column:
    """Words that windows at these places cover, each counted once."""
    def add(total: Column, place: Column) -> Column:
        end = place + WINDOW
        return F.struct((total["words"] + end - F.greatest(total["end"], place)).alias("words"),
                        end.alias("end"))

    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(places, nothing, add, lambda total: total["words"])


def measure(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the measures and the verdict of the document rules.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows found twice or more; and
    ``base_failed``.  A null text has no words.  Columns of these names are
    replaced.
    """
    whole = text_or_empty(text)
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    out = docs.withColumn("_words", split_words(whole)).withColumn("_lines", lines)
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    out = out.withColumn("_windows", _windows(F.col("_hashes"))).drop("_hashes")
    # Most texts repeat no window, which a hash set shows without sorting.
    distinct = F.size(F.array_distinct(F.transform("_windows", lambda w: w["hash"])))
    out = out.withColumn("_sorted", F.when(distinct < F.size("_windows"), F.sort_array("_windows")))
    out = out.withColumn("_places", _repeated_places(F.col("_sorted"))).drop("_windows", "_sorted")
    repeated = F.coalesce(_covered_words(F.col("_places")), F.lit(0))
    out = out.withColumn("n_repeat_words", repeated.cast("long"))
    failed = ((F.col("n_words") < rules.min_words)
              | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    return out.withColumn("base_failed", failed).drop("_places")


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Documents, failures and shrunk failure rate of every host (``_host`` names it).

    The prior's mean is the failure rate of all documents and its weight comes
    from how much the hosts' rates differ beyond chance (method of moments).
    The two numbers are all that the driver receives.
    """
    hosts = materialize(
        measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_host"))
        .agg(F.count("*").alias("_docs"), F.count_if("base_failed").alias("_failed")), "hosts")
    n, rate = F.col("_docs"), F.col("_failed") / F.col("_docs")
    mean = hosts.agg((F.sum("_failed") / F.sum("_docs")).alias("mean")).first()["mean"]
    mean = 0.0 if mean is None else mean
    chance = mean * (1 - mean)
    spread = hosts.agg(F.avg((rate - mean) ** 2 - chance / n).alias("spread")).first()["spread"]
    # With hosts no more different than chance makes them, every host has the common rate.
    weight = chance / spread - 1 if spread and spread > 0 else 1e9
    weight = max(weight, 1.0)
    return hosts.withColumn("_rate", (F.col("_failed") + weight * mean) / (n + weight))


def judge(measured: DataFrame, host: str = "source", rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``kept``: the document passes its own rules and its host's failure rate is within the limit.

    Documents without a host are judged by their own rules alone.
    """
    bad = host_rates(measured, host).where(F.col("_rate") > rules.max_host_failures).select("_host")
    joined = measured.join(bad, measured[host] == bad["_host"], "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("_host").isNull()).drop("_host")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, by document rules and host rates."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    measured = materialize(measure(docs).drop("text"), "quality")
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                  "n_repeat_words", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns only, whatever these are called."""
    hidden = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}
    measured = materialize(measure(docs.withColumnsRenamed(hidden), hidden["text"]), "quality")
    return judge(measured, hidden["source"]).where("kept").select(*[F.col(h).alias(c) for c, h in hidden.items()])
