"""Token operators against the libraries that define the vocabularies, and exact round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from aquaqc.llm import pieces, prefix_bpe, simple8b, token_counts, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
LIBRARY_FILE = os.path.join(FOLDER, "byte_bpe_50k.json")
RANK_FILE = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
LETTERS = "aaeiou tnrs  \n\t'\"!?.,-#*12²½é漢字🙂  ́_ll's<|>"


def odd_texts():
    rng = random.Random(5)
    texts = ["".join(rng.choices(LETTERS, k=rng.randrange(1, 120))) for _ in range(400)]
    return texts + ["", " ", "\n \n", "a  b", "a \n b ", "<|endoftext|>x \n<|endoftext|>", "ab" * 5000,
                    "don't we'll  they've", "word " * 3000, "\x1c \x85 \x00"]


@pytest.fixture(scope="module")
def ranks():
    return prefix_bpe.read_ranks(RANK_FILE)


def test_stretches_give_the_same_pieces():
    for text in odd_texts():
        parts = pieces.stretches(text)
        assert "".join(parts) == text
        assert [p for part in parts for p in pieces.split_pieces(part)] == pieces.split_pieces(text)


def test_counts_and_ids_equal_the_library():
    library = Tokenizer.from_file(LIBRARY_FILE)
    counter, encoder = token_counts.TokenCounter(LIBRARY_FILE), token_files.IdEncoder(LIBRARY_FILE)
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(ids)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_prefix_encoding_equals_merging_and_decodes(ranks):
    library = tiktoken.Encoding("ranks", pat_str=pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = prefix_bpe.TextCodec(RANK_FILE)
    for text in odd_texts():
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_appends_and_edits_give_the_table_of_the_whole(ranks):
    encoder, rng = prefix_bpe.PrefixEncoder(ranks), random.Random(6)
    for _ in range(60):
        data = bytes(rng.choices(b"theinganouer", k=rng.randrange(1, 300)))
        table = encoder.append(data, encoder.append(data[:len(data) // 2], []))
        assert table == encoder.append(data, [])
        start = rng.randrange(len(data))
        end = rng.randrange(start, min(len(data), start + 9))
        edited, changed = encoder.edit(data, table, start, end, b"on" * rng.randrange(4))
        assert changed == encoder.append(edited, [])


def test_packed_numbers_come_back():
    rng = np.random.default_rng(7)
    for bits in (1, 3, 9, 16, 33, 60, 64):
        numbers = rng.integers(0, 1 << bits, 700, dtype=np.uint64) if bits < 64 else \
            rng.integers(0, (1 << 64) - 1, 700, dtype=np.uint64, endpoint=True)
        numbers[rng.random(700) < 0.4] = 0
        assert (simple8b.unpack(simple8b.pack(numbers), 700) == numbers).all()
    assert len(simple8b.unpack(simple8b.pack(np.zeros(0, np.uint64)), 0)) == 0
    assert len(simple8b.pack(np.ones(6000, np.uint64))) == 8 * 101


def test_token_files_of_odd_rows(spark, tmp_path):
    library = Tokenizer.from_file(LIBRARY_FILE)
    rows = [(9, "last one"), (2, None), (2, "again"), (-5, ""), (None, "no id"), (4, "long " * 70_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_path}/files", LIBRARY_FILE)
    found = token_files.read_token_files(spark, f"{tmp_path}/files").collect()
    found.sort(key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, -5, 2, 2, 4, 9]
    at = 0
    for r, text in zip(found, ["no id", "", "", "again", "long " * 70_000, "last one"]):
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        assert r["start"] == at and np.frombuffer(r["ids"], "<u4").tolist() == ids
        at += len(ids)
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", LIBRARY_FILE)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_columns_of_nulls(spark):
    docs = spark.createDataFrame([(1, None), (None, "text")], "doc_id long, text string")
    assert {r[0] for r in docs.select(token_counts.token_count("text", LIBRARY_FILE)).collect()} == {0, 1}
    assert {r["n_tokens"] for r in prefix_bpe.encoded_documents(docs, FOLDER).collect()} == {0, 1}


def test_stored_ids_decode_to_the_text(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts() + [None])], "doc_id long, text string")
    stored = docs.select("text", prefix_bpe.encode_text("text", RANK_FILE).alias("ids"))
    rows = stored.select("text", prefix_bpe.decode_ids("ids", RANK_FILE).alias("decoded")).collect()
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in rows)


def test_a_worker_keeps_only_the_vocabulary_between_tasks():
    codec = prefix_bpe.TextCodec(RANK_FILE)
    texts = odd_texts()
    ids = [codec.encode(text) for text in texts]
    assert codec.known and codec.encoder.pairs
    codec.forget()
    assert not codec.known and not codec.encoder.pairs and not codec.encoder.halves.cache_info().currsize
    assert [codec.encode(text) for text in texts] == ids
