"""Hashes of the word runs in the lines of many texts, computed on whole byte blocks with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_ODD = 0x9E3779B97F4A7C15
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PIECE = 1 << 18  # bytes hashed at once, so that a very long text needs no more memory


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    powers = np.ones((2, n + 1), np.uint64)
    powers[:, 1:] = np.array([[_ODD], [pow(_ODD, -1, 1 << 64)]], np.uint64)
    return tuple(np.multiply.accumulate(powers, axis=1))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from running sums over pieces that end between words."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _PIECE, "right")))
        at = starts[first]
        piece = data[at:ends[last - 1]]
        up, down = _powers(max(_PIECE, 1 << len(piece).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[piece] * up[:len(piece)], dtype=np.uint64)])
        begin = starts[first:last] - at
        out[first:last] = (sums[ends[first:last] - at] - sums[begin]) * down[begin]
        first = last
    return mixed(out)


def line_runs(texts: list[bytes], shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``shingle`` words within the lines of the texts; a shorter line is one run.

    For lines with a word: number of the text, number in the text, number of
    runs; and the hashes of all runs, line after line.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    gap = _GAP[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    words = _word_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, np.flatnonzero(data == 10))
    size = np.diff(bounds)

    stop = np.repeat(bounds[1:], size)
    place = np.arange(len(words))
    padded = np.concatenate([words, np.zeros(shingle, np.uint64)])
    runs, factor = np.zeros(len(words), np.uint64), 1
    for i in range(shingle):
        factor = factor * _ODD % (1 << 64)
        runs += padded[i:i + len(words)] * np.uint64(factor) * (place + i < stop)
    whole = (place + shingle <= stop) | (place == np.repeat(bounds[:-1], size))

    lines = np.array([text.count(b"\n") + 1 for text in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), lines)
    number = np.arange(len(text)) - np.repeat(np.cumsum(lines) - lines, lines)
    used = size > 0
    return text[used], number[used], np.maximum(size[used] - shingle + 1, 1), mixed(runs[whole])


def line_keys(counts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """One hash for the runs of each line, whatever their order."""
    if not len(counts):
        return np.zeros(0, np.uint64)
    return mixed(np.add.reduceat(mixed(runs), np.cumsum(counts) - counts) + counts.astype(np.uint64))


def text_blocks(batch: pa.RecordBatch, column: int, size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a batch in blocks of about ``size`` bytes, each with the row it starts at; null is empty."""
    first, block, total = 0, [], 0
    for i, text in enumerate(batch.column(column).cast(pa.large_binary())):
        block.append(text.as_py() or b"")
        total += len(block[-1])
        if total >= size:
            yield first, block
            first, block, total = i + 1, [], 0
    if block:
        yield first, block
