"""Corpus operators on small documents made up here, against plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from aquaqc.llm import components, host_rules, language_id, sentence_spans, simhash, source_mix, syncmers

SCHEMA = "doc_id long, text string, lang string, source string, hash string, size string, print string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_text(seed, n):
    """Words that no other seed makes."""
    return " ".join(f"w{seed}x{i}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null in every column, empty and repeated rows, ties, columns named like the operators' own."""
    long = made_text("long", 30_000)
    texts = [None, "", " \n\t ", "one", "a a a a a a", "x y\nx y\n\nx y\nz", long, long, made_text(1, 80),
             made_text(1, 79) + " changed", "A#b $5 | <q>\n" * 30, made_text(2, 60), "  é ß 漢字"]
    rows = [(i, t, "en", f"s{i % 3}", "h", "s", "p") for i, t in enumerate(texts)]
    rows += [(None, made_text(3, 55), None, None, None, None, None), (5, rows[5][1], "en", "s2", "h", "s", "p")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_measures(text):
    words = WORDS.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_plain_counts(docs, none):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in host_rules.measure(docs).collect():
        assert tuple(row[n] for n in names) == plain_measures(row["text"])
    assert host_rules.keep_good_documents(none).count() == 0


def test_a_bad_host_takes_its_documents_along_but_few_failures_do_not(spark):
    good, bad = made_text("g", 60), "too short"
    rows = [(i, good if i % 10 else bad, "fair") for i in range(400)]
    rows += [(1000 + i, bad if i % 20 else good, "poor") for i in range(400)]
    rows += [(2000, bad, "small"), (2001, good, "small"), (3000, good, None)]
    kept = {r["doc_id"] for r in host_rules.keep_good_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i for i, t, s in rows if t == good and s != "poor"}


def test_components_of_paths_and_stars(spark):
    rng = np.random.default_rng(1)
    names = rng.permutation(400).tolist()
    links = list(zip(names[:200], names[1:200])) + [(names[200], n) for n in names[201:]] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in
             components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: min(names[:200]) for n in names[:200]} | {n: min(names[200:]) for n in names[200:]}


def test_simhash_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    prints = set(base.tolist())
    for b in base.tolist():
        for bits in range(1, 7):
            prints.add(b ^ int(np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, bits, False).astype(np.uint64))))
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    found = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert len(wanted) > 100 and {(r["a"], r["b"]) for r in found} == wanted and len(found) == len(wanted)


def test_link_search_is_not_broadcast(spark, tmp_path):
    spark.range(100).selectExpr("xxhash64(id) as print").write.parquet(f"{tmp_path}/prints")
    links = simhash.near_links(spark.read.parquet(f"{tmp_path}/prints"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_odd_rows(docs, none):
    found = {(r["doc_id"], r["print"]): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    group = {i: c for (i, _), c in found.items()}
    assert group[0] == group[1] == group[2] == 0 and group[7] == group[6] == 6
    assert simhash.keep_one_of_each_group(docs).columns == docs.columns
    assert simhash.near_duplicates(none).count() == 0


def test_stages_keep_rows_apart_that_share_an_id_or_have_none(spark):
    # Made-up texts; the extra columns are named like those that the stages work with.
    texts = [(1, made_text("p", 80)), (2, made_text("p", 80)), (2, made_text("q", 80)), (None, made_text("q", 80)),
             (None, made_text("r", 80)), (3, made_text("s", 80)), (3, made_text("s", 80))]
    rows = [(i, t, "s", i, f"r{n}", "mine") for n, (i, t) in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, row string, kept string")
    assert sorted(r["row"] for r in simhash.keep_one_of_each_group(table).collect()) == ["r0", "r2", "r4", "r5"]
    assert sorted(map(tuple, host_rules.keep_good_documents(table).collect()), key=lambda r: r[4]) == rows


def test_fingerprints_are_equal_for_equal_texts_and_near_for_shared_ones(spark, docs, none):
    rows = syncmers.add_fingerprint(docs, "text", "mark").select("doc_id", "text", "mark").collect()
    marks = {}
    for r in rows:
        assert marks.setdefault(r["text"], r["mark"]) == r["mark"]
    a, b = made_text(5, 400), made_text(6, 400)
    pair = spark.createDataFrame([(a, a), (a, a[:len(a) // 2] + b), (a, b), ("", "")], "a string, b string")
    pair = syncmers.add_fingerprint(syncmers.add_fingerprint(pair, "a", "x"), "b", "y")
    same, half, other, empty = [r[0] for r in pair.select(syncmers.likeness(pair["x"], pair["y"])).collect()]
    assert same == empty == 1 and other == 0 and 0.1 < half < 0.5
    assert syncmers.add_fingerprint(none, "text", "mark").count() == 0


def test_anchors_do_not_depend_on_what_stands_around_them(spark):
    passage = made_text(7, 100)
    rows = spark.createDataFrame([(passage,), (made_text(8, 13) + " " + passage,)], "text string")
    first, moved = [r["found"] for r in syncmers.add_anchors(rows, "text", "found").collect()]
    assert len(first) > 30 and {(a["place"] + 13, a["hash"]) for a in first} <= {tuple(a) for a in moved}


def test_repeated_passages_go_from_later_documents_only(spark, docs, none):
    # Made-up sentences of seven words each.
    def sentences(seed, n):
        return " ".join(made_text(f"{seed}s{i}", 7).capitalize() + "." for i in range(n))

    passage = sentences("shared", 8)
    texts = {1: sentences("a", 5) + " " + passage + " " + sentences("b", 5),
             2: sentences("c", 5) + "\n" + passage + "\n" + sentences("d", 5),
             3: sentences("e", 20) + " It is. " + sentences("f", 3), 4: "It is. " + sentences("g", 4),
             5: passage + " " + sentences("h", 6) + " " + passage}
    out = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_passages(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {k: out[k] for k in (1, 3, 4)} == {k: texts[k] for k in (1, 3, 4)}
    assert out[2].split() == (sentences("c", 5) + " " + sentences("d", 5)).split()
    assert out[5].split() == sentences("h", 6).split()
    cleaned = sentence_spans.remove_repeated_passages(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert sentence_spans.remove_repeated_passages(none).count() == 0


def test_repeated_passages_may_begin_and_end_inside_sentences(spark):
    # Made-up words; the passage has one short whole sentence, or none.
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    for passage in (words("p", 24) + ". Short one here. " + words("q", 24), words("r", 50)):
        texts = {i: f"{words(f'a{i}', 30)} {passage} {words(f'b{i}', 9)}. End {i}." for i in (1, 2, 3)}
        texts[4] = words("c", 9) + " " + " ".join(passage.split()[:49]) + " " + words("d", 9)
        out = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_passages(
            spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
        assert out == {i: t.replace(passage + " ", "") if i in (2, 3) else t for i, t in texts.items()}


def test_sentences_put_together_are_the_text():
    for text in ("", " ", "a. b!  c?\n\nd", "no end", ".\n. .", "x" * 1000):
        assert "".join(sentence_spans.spans(text)[0]) == text


def test_targets_share_out_what_small_sources_cannot_give():
    sizes = {"b": 1000, "a": 10, None: 500, "c": 0}
    found = source_mix.source_targets(sizes)
    assert list(found) == ["a", "b", "c", None] and found["a"] == 30 and found["c"] == 0
    assert math.isclose(sum(found.values()), 1510) and math.isclose(found["b"] / found[None], 2 / 5)


def test_mix_takes_the_targets_and_fills_each_slot_once(spark, docs, none):
    rng = np.random.default_rng(3)
    rows = [(i, ["hot", "b", None][min(int(rng.integers(9)) // 4, 2)], int(rng.integers(0, 400))) for i in range(600)]
    documents, mix = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    taken = documents.collect()
    assert len(taken) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in taken)
    for source in {r["source"] for r in taken}:
        own = [r for r in taken if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 0.01 * own[0]["target"] + 20
    slots = Counter()
    for r in mix.collect():
        slots[r["slot"]] += r["words"]
    assert len(set(slots.values())) == 1
    repeated = source_mix.repeat_by_mix(docs)
    assert repeated.columns == docs.columns and repeated.count() > 0
    assert source_mix.repeat_by_mix(none).count() == 0


def test_languages_are_told_apart_on_texts_not_learned(spark, none):
    # Made-up languages: each builds its words from syllables of its own.
    rng = np.random.default_rng(4)
    kinds = {"aa": "ka lo mi tu".split(), "bb": "sch ung ver ein".split(), "cc": "éa ou ti ê".split()}
    rows = [(i, " ".join("".join(rng.choice(parts, 3)) for _ in range(30)), lang)
            for i, (lang, parts) in enumerate([*kinds.items()] * 40)]
    known = spark.createDataFrame(rows[:90], "doc_id long, text string, lang string")
    model = language_id.train(known)
    asked = spark.createDataFrame([*rows[90:], (-1, "123 !?", "und"), (-2, None, "und"), (-3, "", "und")],
                                  "doc_id long, text string, lang string")
    found = asked.select("lang", language_id.predict_language("text", model).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang_pred"] and 0 <= r["f"]["score"] <= 1 for r in found)
    assert language_id.train(none) is None
