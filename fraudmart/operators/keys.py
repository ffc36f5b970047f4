"""Dense surrogate keys 1..N in a total order, without a single-partition window.

An unpartitioned ``row_number()`` window moves every row into one task. Here the
rows are range-partitioned and sorted on the order columns, each row takes its
position inside its partition from ``monotonically_increasing_id`` (partition
index in the upper bits, position in the lower 33), and a small table of running
partition sizes turns positions into global ranks. The intermediate result is
stored so the sampled range bounds and the ids are fixed before they are
counted and used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.sources.storage import materialized

_POSITION_BITS = 33


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _kept(df: DataFrame, keep: Column) -> DataFrame:
    return df.withColumn("_keep", keep).filter("_keep").drop("_keep")


def with_dense_key(
    df: DataFrame,
    order: Sequence[Column],
    key: str,
    *,
    bounded: bool = False,
    keep: Column | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows 1..N in ``order``, which must be total.

    ``bounded=True`` is for inputs with a known small size (lookup-sized
    dimensions); they are numbered by one ordered window. Rows for which ``keep``
    isn't true are left out; it may look at the other rows with equal order columns
    by a window, which then needs no shuffle of its own.
    """
    if bounded:
        kept = df if keep is None else _kept(df, keep)
        return kept.withColumn(key, F.row_number().over(Window.orderBy(*order)).cast("long"))

    ranged = df.repartitionByRange(_partitions(df), *order)
    if keep is not None:
        ranged = _kept(ranged, keep)
    ranged = materialized(ranged.sortWithinPartitions(*order).withColumn("_dense_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_dense_id"), _POSITION_BITS)
    position = F.col("_dense_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ranged.groupBy(part.alias("_dense_part")).count()
    # One row per partition: its size is bounded by the partition count.
    offsets = sizes.select(
        "_dense_part",
        F.coalesce(
            F.sum("count").over(
                Window.orderBy("_dense_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_dense_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), part == F.col("_dense_part"))
        .withColumn(key, F.col("_dense_offset") + position + 1)
        .drop("_dense_id", "_dense_part", "_dense_offset")
    )


def with_dense_key_within(df: DataFrame, group: str, order: Sequence[Column], key: str) -> DataFrame:
    """Add ``key`` numbering the rows 1..n within each value of ``group`` in
    ``order`` (which must be total within a group), without one task per group.

    Rows are numbered globally over (group, order) and each group's start is
    subtracted using a small table with one row per group value. It is stored first,
    so the planner knows its size and joins it without a shuffle if it is small."""
    numbered = with_dense_key(df, [F.col(group).asc_nulls_first(), *order], "_global_key")
    starts = materialized(numbered.groupBy(F.col(group).alias("_group_value")).agg(F.min("_global_key").alias("_start")))
    joined = numbered.join(starts, F.col(group).eqNullSafe(F.col("_group_value")))
    return joined.withColumn(key, F.col("_global_key") - F.col("_start") + 1).drop(
        "_global_key", "_group_value", "_start"
    )
