"""Pre-tokens of byte-level BPE vocabularies, and a memory of what was made of them.

Byte-level BPE cuts a text by a fixed pattern and encodes each match by itself.
Texts share most of their words, so a worker keeps what it worked out for a
stretch of text between two spaces and looks it up the next time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

import regex

# The split pattern that byte-level BPE vocabularies of this family are made for.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
split_pieces = regex.compile(SPLIT_PATTERN).findall

# A space between two white-space characters belongs to a longer match of the
# pattern; at any other space a new match begins.
_joined_space = re.compile(r"\s (?!\S)").search


def stretches(text: str) -> list[str]:
    """Cut a text where the split pattern surely cuts too, so that each part can be encoded alone."""
    if _joined_space(text):
        return split_pieces(text)
    first, *rest = text.split(" ")
    return [first, *(" " + part for part in rest)]


class Memory(dict):
    """``make(part)`` for a part of a text, made once and then remembered.

    The memory is emptied when it holds ``limit`` parts, and long parts
    are not kept, which bounds it; results do not depend on either.
    """

    def __init__(self, make: Callable[[str], Any], limit: int = 1 << 19, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, part: str) -> Any:
        made = self.make(part)
        if len(part) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[part] = made
        return made


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in shown)
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + k) for k, b in enumerate(hidden)}}


class LibraryEncoder:
    """Token ids of a byte-level BPE file of the tokenizers library, as that library gives them.

    No begin, end or padding tokens are added.  Texts that contain the string of
    an added token go to the library whole, which handles it by its defaults.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.model = self.whole.model
        self.letters = byte_letters()
        self.added = [t.content for t in self.whole.get_added_tokens_decoder().values()]

    def piece_ids(self, piece: str) -> list[int]:
        spelled = piece.encode("utf-8").decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(spelled)]

    def has_added_token(self, text: str) -> bool:
        return any(token in text for token in self.added)

    def text_ids(self, text: str) -> list[int]:
        return self.whole.encode(text, add_special_tokens=False).ids
