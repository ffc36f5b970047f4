"""Row-by-row reconciliation of two tables aligned by a key.

Both sides are joined once (a full outer join on the key) and every compared
column yields an equality flag and, for numbers, an absolute difference. The
same comparison feeds the summary counts and the list of differing cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "exact"  # equal including null = null
MONEY = "money"  # equal after half-even rounding to cents
RELATIVE = "relative"  # |left - right| <= tolerance * |right|


def _equal(left: Column, right: Column, kind: str, tolerance: float) -> Column:
    both_null = left.isNull() & right.isNull()
    if kind == MONEY:
        same = F.bround(left.cast("double"), 2) == F.bround(right.cast("double"), 2)
    elif kind == RELATIVE:
        same = F.abs(left.cast("double") - right.cast("double")) <= F.lit(tolerance) * F.abs(right.cast("double"))
    else:
        same = left.eqNullSafe(right)
    return both_null | F.coalesce(same, F.lit(False))


def compare(
    left: DataFrame,
    right: DataFrame,
    key: str,
    kinds: Mapping[str, str],
    *,
    tolerance: float = 1e-3,
    numeric: Sequence[str] = (),
) -> DataFrame:
    """Full outer join of both sides on ``key`` with per-column results.

    Output columns: ``key``, ``_in_left``, ``_in_right`` and ``_cells``, an
    array of (column_name, equal, abs_difference) for the compared columns.
    ``abs_difference`` is filled for the ``numeric`` columns only.
    """
    l = left.select(F.col(key), F.lit(True).alias("_in_left"), *[F.col(c).alias(f"_l_{c}") for c in kinds])
    r = right.select(F.col(key), F.lit(True).alias("_in_right"), *[F.col(c).alias(f"_r_{c}") for c in kinds])
    joined = l.join(r, key, "full_outer")
    cells = []
    for column, kind in kinds.items():
        lc, rc = F.col(f"_l_{column}"), F.col(f"_r_{column}")
        diff = F.abs(lc.cast("double") - rc.cast("double")) if column in numeric else F.lit(None).cast("double")
        cells.append(
            F.struct(
                F.lit(column).alias("column_name"),
                _equal(lc, rc, kind, tolerance).alias("equal"),
                diff.alias("abs_difference"),
            )
        )
    return joined.select(
        key,
        F.coalesce(F.col("_in_left"), F.lit(False)).alias("_in_left"),
        F.coalesce(F.col("_in_right"), F.lit(False)).alias("_in_right"),
        F.array(*cells).alias("_cells"),
    )


def all_equal(cells: Column) -> Column:
    return F.forall(cells, lambda c: c["equal"])


def differing_cells(compared: DataFrame, key: str) -> DataFrame:
    """One row per key on both sides and per column whose values differ."""
    both = compared.filter(F.col("_in_left") & F.col("_in_right"))
    return both.select(key, F.inline(F.filter("_cells", lambda c: ~c["equal"]))).select(
        key, "column_name", "abs_difference"
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once."""
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)


def measures(pairs: Sequence[tuple[str, Column]], df: DataFrame) -> DataFrame:
    """Evaluate named aggregate expressions in one pass and return them as
    (measure, value) rows."""
    row = df.agg(*[expr.cast("long").alias(name) for name, expr in pairs])
    return row.select(
        F.inline(
            F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name, _ in pairs])
        )
    )
