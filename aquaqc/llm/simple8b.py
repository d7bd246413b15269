"""Simple-8b: as many small numbers as fit in each 64-bit word.

The four high bits of a word are its selector, which says how many numbers it
holds and how wide each is.  Numbers of over 60 bits stand in full behind the
packed words; selector 15 holds the place of such a number there.  Words do not
depend on one another, so all words of one selector are unpacked at once.
"""

from __future__ import annotations

import numpy as np

# (numbers in a word, bits of each), for selectors 1 to 14
SHAPES = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7),
          (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = 15
WIDEST = SHAPES[0][0]


def _bit_lengths(numbers: np.ndarray) -> np.ndarray:
    powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
    return np.searchsorted(powers, numbers, side="right").astype(np.uint8)


def pack(numbers: np.ndarray) -> bytes:
    """Pack unsigned 64-bit numbers; the first word says how many words are packed."""
    numbers = np.asarray(numbers, np.uint64)
    n = len(numbers)
    padded = np.concatenate([numbers, np.zeros(WIDEST, np.uint64)])
    widest = _bit_lengths(padded)
    step, selector, span = np.ones(n, np.uint8), np.full(n, ESCAPE, np.uint8), 1
    for code in range(len(SHAPES), 0, -1):
        count, bits = SHAPES[code - 1]
        if count > span:  # the widest of the next ``count`` numbers, from two shorter stretches
            widest = np.maximum(widest[:len(widest) - count + span], widest[count - span:])
            span = count
        fits = widest[:n] <= bits
        step[fits], selector[fits] = count, code
    steps, starts, at = step.tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = np.empty(len(starts), np.uint64)
    for code, (count, bits) in enumerate(SHAPES, 1):
        own = np.flatnonzero(chosen == code)
        packed = np.full(len(own), code << 60, np.uint64)
        for k in range(count):
            packed |= padded[starts[own] + k] << np.uint64(k * bits)
        words[own] = packed
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64) | np.uint64(ESCAPE << 60)
    parts = [np.array([len(words)], np.uint64), words, numbers[starts[escaped]]]
    return np.concatenate(parts).astype("<u8").tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` was given."""
    stored = np.frombuffer(data, "<u8")
    words, full = stored[1:1 + int(stored[0])], stored[1 + int(stored[0]):]
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([0, *(c for c, _ in SHAPES), 1])[selector]
    ends = np.cumsum(counts)
    starts, out = ends - counts, np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    for code, (count, bits) in enumerate(SHAPES, 1):
        own = np.flatnonzero(selector == code)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(own) else 0):
            out[starts[own] + k] = (words[own] >> np.uint64(k * bits)) & mask
    own = np.flatnonzero(selector == ESCAPE)
    out[starts[own]] = full[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out[:n]
