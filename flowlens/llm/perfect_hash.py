"""A minimal perfect hash over 64-bit keys, built and read with NumPy arrays.

Each level hashes the keys that are left to a bit array and places those that
are alone in their bit.  A key's slot is the number of set bits before its own.
"""

from __future__ import annotations

import io

import numpy as np

_GOLDEN, _M1, _M2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    """SplitMix64's finaliser, with the level as its stream."""
    with np.errstate(over="ignore"):
        z = keys + _GOLDEN * np.uint64(level + 1)
        z = (z ^ (z >> np.uint64(30))) * _M1
        z = (z ^ (z >> np.uint64(27))) * _M2
        return z ^ (z >> np.uint64(31))


class PerfectHash:
    """Slots 0..n-1 for n distinct keys; unknown keys get -1 or some slot, which fingerprints tell apart."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray, bits_per_key: float = 2.0) -> "PerfectHash":
        left, sizes, levels = np.asarray(keys, np.uint64), [], []
        while len(left):
            size = (int(len(left) * bits_per_key) + 64) // 64 * 64
            at = (_mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[at]]
            if len(sizes) > 200:
                raise ValueError("the keys are not distinct")
        return cls(np.array(sizes, np.int64), np.concatenate([*levels, np.zeros(0, np.uint64)]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        keys = np.asarray(keys, np.uint64)
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            if not len(open_):
                break
            at = self.starts[level] + (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, shift = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << shift) - np.uint64(1))
            out[open_[hit]] = (self.before[at >> 6] + np.bitwise_count(below))[hit]
            open_ = open_[~hit]
        return out


def pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as found:
        return dict(found)
