"""Seeded pseudo-random draws that depend only on a row's key.

A draw is a hash of (seed, salt, key), so it is the same on every run and for
every partitioning, and needs no shuffle or driver-side random state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def hash_bits(seed: int, salt: str, *keys: Column) -> Column:
    """Non-negative 63-bit hash of the seed, a salt and the key columns."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *keys).bitwiseAND(F.lit((1 << 63) - 1))


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A double in [0, 1) drawn from the key."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *keys).bitwiseAND(F.lit(_MASK53)) / F.lit(float(1 << 53))


def pick_index(seed: int, salt: str, n: Column | int, *keys: Column) -> Column:
    """An integer in [0, n) drawn uniformly from the key."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.pmod(hash_bits(seed, salt, *keys), n_col.cast("long"))
