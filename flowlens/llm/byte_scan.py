"""Counts over whole texts by one pass of a byte transducer, with a hash table of word spans.

The transducer has two states, between words and inside one, and reads UTF-8
bytes by class.  Every class leads to the same state from either one, so the
state before each byte is known from its neighbour and NumPy looks up all
transitions of a block of texts at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SYMBOLS = b"#$%&*|"

# Classes of bytes.
SPACE, CONTINUATION, CAPITAL, SYMBOL, OTHER = range(5)
BYTE_CLASS = np.full(256, OTHER, np.uint8)
BYTE_CLASS[list(b" \t\n\v\f\r")] = SPACE
BYTE_CLASS[0x80:0xC0] = CONTINUATION
BYTE_CLASS[ord("A"):ord("Z") + 1] = CAPITAL
BYTE_CLASS[list(SYMBOLS)] = SYMBOL

# What a step reports.
WORD_BEGINS, WORD_ENDS, IS_CHARACTER, IS_CAPITAL, IS_SYMBOL = 1, 2, 4, 8, 16
#                     space                     continuation  capital                    symbol                    other
BETWEEN_WORDS = [IS_CHARACTER,             WORD_BEGINS, IS_CHARACTER | IS_CAPITAL | WORD_BEGINS,
                 IS_CHARACTER | IS_SYMBOL | WORD_BEGINS, IS_CHARACTER | WORD_BEGINS]
INSIDE_WORD = [IS_CHARACTER | WORD_ENDS, 0, IS_CHARACTER | IS_CAPITAL, IS_CHARACTER | IS_SYMBOL, IS_CHARACTER]
REPORTS = np.array([BETWEEN_WORDS, INSIDE_WORD], np.uint8)

BLOCK = 1 << 20
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def first_occurrences(data: bytes, start: np.ndarray, size: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which spans of ``data`` are the only or one chosen copy of their bytes within their text.

    Open addressing with linear probing, for all spans at once: each waiting span
    looks at its slot, takes it if it is free, ends if the owner is equal, and else
    goes on to the next slot.  Length, first and last eight bytes settle words of
    up to 16 bytes; longer ones are compared byte by byte.
    """
    # Eight bytes from any position; the data is padded so that the last ones exist.
    eight = np.ndarray(len(data), "<u8", buffer=data + bytes(8), strides=(1,))
    head = eight[start] & _LOW_BYTES[np.minimum(size, 8)]
    tail = np.where(size > 8, eight[start + np.maximum(size - 8, 0)], 0).astype(np.uint64)
    middle = np.zeros(len(start), np.uint64)
    long = np.flatnonzero(size > 16)
    middle[long] = [zlib.crc32(data[a:a + n]) for a, n in zip(start[long].tolist(), size[long].tolist())]
    mixed = (head * _MIX[0]) ^ ((tail + middle) * _MIX[1]) ^ ((size + (text << 32)).astype(np.uint64) * _MIX[2])
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[0]
    bits = max(4, int(2 * len(start)).bit_length())
    slot = (mixed >> np.uint64(64 - bits)).astype(np.int64)

    def equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (head[a] == head[b]) & (tail[a] == tail[b]) & (size[a] == size[b]) & (text[a] == text[b])
        for i in np.flatnonzero(same & (size[a] > 16) & (a != b)):
            x, y, n = start[a[i]], start[b[i]], size[a[i]]
            same[i] = data[x:x + n] == data[y:y + n]
        return same

    owner = np.full(1 << bits, -1, np.int64)
    waiting = np.arange(len(start))
    while len(waiting):
        here = slot[waiting]
        free = owner[here] < 0
        owner[here[free]] = waiting[free]
        waiting = waiting[~equal(waiting, owner[here])]
        slot[waiting] = (slot[waiting] + 1) & ((1 << bits) - 1)
    chosen = np.zeros(len(start), bool)
    chosen[owner[owner >= 0]] = True
    return chosen


def scan_block(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts of each text: ``words``, ``distinct_words``, ``characters``, ``capitals`` and ``symbols``."""
    data = b" ".join([*texts, b""])  # a space after each text ends its last word
    sizes = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(sizes) - sizes
    kind = BYTE_CLASS[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(kind), np.uint8)
    inside[1:] = kind[:-1] != SPACE
    report = REPORTS[inside, kind]

    def count(what: int) -> np.ndarray:
        return np.add.reduceat((report & what) != 0, begin, dtype=np.int64)

    words = count(WORD_BEGINS)
    start = np.flatnonzero(report & WORD_BEGINS)
    text = np.repeat(np.arange(len(texts)), words)
    chosen = first_occurrences(data, start, np.flatnonzero(report & WORD_ENDS) - start, text)
    return {"words": words, "distinct_words": np.bincount(text[chosen], minlength=len(texts)),
            "characters": count(IS_CHARACTER) - 1, "capitals": count(IS_CAPITAL), "symbols": count(IS_SYMBOL)}


def blocks(column: pa.Array, size: int = BLOCK) -> Iterator[list[bytes]]:
    """The texts of a column as UTF-8, null as empty, in lists of about ``size`` bytes or one longer text."""
    found, held = [], 0
    for value in column:
        text = (value.as_py() or "").encode()
        if found and held + len(text) > size:
            yield found
            found, held = [], 0
        found.append(text)
        held += len(text)
    if found:
        yield found
