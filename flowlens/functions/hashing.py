"""Seeded, partition-independent pseudo-random values.

``rand(seed)`` depends on how rows are partitioned, so every random choice in
flowlens hashes the seed, a purpose string and the row key instead. The same
seed and key give the same value on any cluster and in any row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2 ** 53)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(seed: int, purpose: str, *keys) -> Column:
    """64-bit hash of (seed, purpose, keys)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_col(k) for k in keys])


def seeded_uniform(seed: int, purpose: str, *keys) -> Column:
    """A draw in [0, 1) with 53 random bits, exact as a double."""
    return F.shiftrightunsigned(seeded_hash(seed, purpose, *keys), 11).cast("double") / F.lit(TWO_POW_53)
