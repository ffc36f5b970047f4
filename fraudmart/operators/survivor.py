"""Keep one whole row per key, chosen by an explicit priority.

``dropDuplicates`` keeps an arbitrary row; here the survivor is the row with the
smallest (or largest) priority tuple. The choice is one aggregate with a
map-side partial step, so a key with many copies is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one(
    df: DataFrame,
    keys: Sequence[str],
    priority: Sequence[Column | str],
    *,
    largest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``priority`` tuple, or
    the largest with ``largest=True``. Null keys form their own group."""
    others = [c for c in df.columns if c not in keys]
    value = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(p) if isinstance(p, str) else p for p in priority])
    pick = F.max_by(value, order) if largest else F.min_by(value, order)
    kept = df.groupBy(*keys).agg(pick.alias("_kept"))
    return kept.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in others]).select(*df.columns)
