"""Byte-level BPE by dynamic programming over prefixes, and its decoder.

For every prefix of a piece there is exactly one token that can end its
encoding.  A table of these last tokens therefore is the encoding: reading it
backwards gives the ids.  Appended bytes only add entries, and after an edit
the old entries hold again once as many in a row as the longest token has bytes
are unchanged.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.llm.corpus import in_parts, read_table, text_or_empty
from aquaqc.llm.pieces import Memory, split_pieces

KEPT = 1 << 18  # pairs of tokens, and pieces of texts, that a worker remembers


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encode bytes by ranks in which every token ranks behind the two that it is joined from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pairs: dict[int, bool] = {}  # by both ids in one number, which takes less memory
        self.halves = cache(self._halves)
        self.tokens = ahocorasick.Automaton()  # finds the tokens that end at each byte, longest first
        for token, rank in ranks.items():
            self.tokens.add_word(token.decode("latin-1"), (len(token), rank))
        self.tokens.make_automaton()

    def merge(self, data: bytes, below: float = math.inf) -> list[bytes]:
        """The definition: join the neighbours of lowest rank until none ranks ``below``."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, token: int) -> tuple[int, ...]:
        """The two tokens that merging joins last to make this one; a byte has none."""
        parts = self.merge(self.bytes_of[token], token)
        return tuple(self.ranks[p] for p in parts) if len(parts) > 1 else ()

    def may_follow(self, before: int, token: int) -> bool:
        """Whether merging leaves the two tokens apart when they stand side by side.

        Their joins are undone from the last one back.  The tokens stay apart
        unless two parts that once met at the border would have been joined
        before either of them grew; of equal ranks, the left join comes first.
        """
        left_grew = right_grew = math.inf
        while True:
            joined = self.ranks.get(self.bytes_of[before] + self.bytes_of[token], math.inf)
            if joined < left_grew and joined <= right_grew:
                return False
            left, right = self.halves(before), self.halves(token)
            if left and (before > token or not right):
                left_grew, before = before, left[-1]
            elif right:
                right_grew, token = token, right[0]
            else:
                return True

    def append(self, data: bytes, last: list[int]) -> list[int]:
        """Extend the table ``last`` of a prefix of ``data`` to all of it, in place."""
        return self._extend(data.decode("latin-1"), last, len(data))

    def _extend(self, data: str, last: list[int], upto: int) -> list[int]:
        known, done = self.pairs, len(last)
        for end, (length, token) in self.tokens.iter(data, max(0, done + 1 - self.longest), upto):
            if end != done:
                if end < done:
                    continue
                break
            if end >= length:
                before = last[end - length]
                fits = known.get(before << 32 | token)
                if fits is None:
                    if len(known) >= KEPT:
                        known.clear()
                    fits = known[before << 32 | token] = self.may_follow(before, token)
                if not fits:
                    continue
            last.append(token)
            done += 1
        if done < upto:
            raise ValueError("the vocabulary lacks a byte of the text")
        return last

    def edit(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:end]`` and give the new bytes and their table.

        Entries before the edit stay.  Behind it they are worked out until the
        longest token's length of them in a row equals the old ones.
        """
        edited = data[:start] + new + data[end:]
        letters = edited.decode("latin-1")
        table, moved, same = last[:start], len(new) - (end - start), 0
        while len(table) < len(edited):
            if same == self.longest:
                return edited, table + last[len(table) - moved:]
            self._extend(letters, table, len(table) + 1)
            at = len(table) - 1
            same = same + 1 if at >= start + len(new) and last[at - moved] == table[-1] else 0
        return edited, table

    def ids(self, last: list[int]) -> list[int]:
        """Token ids from a table, read from its end."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.bytes_of[found[-1]])
        return found[::-1]

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8")
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.ids(self.append(data, []))

    def forget(self) -> None:
        self.pairs.clear()
        self.halves.cache_clear()


class TextCodec:
    """Whole texts to ids and back; ids are little-endian unsigned 32-bit numbers in one binary."""

    def __init__(self, path: str):
        self.encoder = PrefixEncoder(read_ranks(path))
        self.known = Memory(lambda piece: array("I", self.encoder.encode_piece(piece)).tobytes(), KEPT)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, split_pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.encoder.bytes_of.__getitem__, array("I", ids)))

    def forget(self) -> None:
        """Free the memory of what was worked out; only the vocabulary stays."""
        self.known.clear()
        self.encoder.forget()


@cache
def worker_codec(path: str) -> TextCodec:
    """One for each file and Python worker, which so reads the vocabulary once.

    A worker goes on to tasks of other stages, so each task ends with ``forget``.
    """
    return TextCodec(path)


def encode_text(text: str | Column, path: str) -> Column:
    """Ids of a text by the rank file at ``path``, as a binary; a null text has none."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts, in in_parts(batches):
            yield texts.map(worker_codec(path).encode)
        worker_codec(path).forget()

    return encode(text_or_empty(text))


def decode_ids(ids: str | Column, path: str) -> Column:
    """The bytes that a binary of ids stands for."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for binaries, in in_parts(batches):
            yield binaries.map(worker_codec(path).decode)

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def encode_and_decode(text: str | Column, path: str) -> Column:
    """A struct of the text's ``ids`` and the bytes ``decoded`` from them.

    One Python worker does both, so a task needs the vocabulary in memory once.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts, in in_parts(batches):
            ids = texts.map(worker_codec(path).encode)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(worker_codec(path).decode)})
        worker_codec(path).forget()

    return both(text_or_empty(text))


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, each text encoded and decoded.

    With ``keep_ids`` the ids themselves follow as ``ids``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = docs.select("doc_id", encode_and_decode("text", path).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
                        *(["ids"] if keep_ids else []))


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return encoded_documents(read_table(spark, tables_dir, "documents"), tokenizer_dir)
