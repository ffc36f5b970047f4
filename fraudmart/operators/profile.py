"""Column profiles of a table: counts, distinct values, top values, statistics.

Columns are unpivoted into (column_name, value) rows and aggregated together,
so one scan serves every column and the map-side partial aggregate collapses
repeated values before anything is shuffled. Exact quartiles come from a
distributed sort of each numeric column's values, not from an in-memory buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.sources.storage import work_root

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)
_QUARTILES = (("q25", 0.25), ("median", 0.5), ("q75", 0.75))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def type_names(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def long_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value) for every non-null cell, values as text. Integers
    print as plain digits and doubles in a form that reads back exactly."""
    columns = columns or df.columns
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return df.select(F.inline(cells)).filter(F.col("value").isNotNull())


def value_counts(df: DataFrame) -> DataFrame:
    """How often each non-null value occurs, per column."""
    return long_values(df).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def exact_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """q25, median and q75 per numeric column by linear interpolation at
    position p * (n - 1) of the sorted non-null values.

    Equal values are counted first. The distinct values are sorted into ranges,
    and running totals within a range, plus those of earlier ranges, tell which
    positions each value holds; no column is sorted in one task.
    """
    work_root(df.sparkSession)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    values = df.select(F.inline(cells)).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    # Checkpointed: the sampled range bounds must not change between uses.
    ranged = (
        values.groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "column_name", "v")
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    within = Window.partitionBy("column_name", "_range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("column_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column_name")
    # One row per column and range.
    ranges = (
        ranged.groupBy("column_name", "_range")
        .agg(F.sum("n").alias("_size"))
        .select(
            "column_name",
            "_range",
            F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
            F.sum("_size").over(whole).alias("_total"),
        )
    )
    placed = (
        ranged.withColumn("_sum", F.sum("n").over(within))
        .join(F.broadcast(ranges), ["column_name", "_range"])
        .withColumn("_end", F.col("_sum") + F.col("_offset"))
    )
    picks = []
    for name, p in _QUARTILES:
        position = F.lit(p) * (F.col("_total") - 1)
        low, high = F.floor(position), F.ceil(position)
        holds = [(F.col("_end") - F.col("n") <= x) & (x < F.col("_end")) for x in (low, high)]
        v_low, v_high = (F.max(F.when(h, F.col("v"))) for h in holds)
        picks.append((v_low + F.max(position - low) * (v_high - v_low)).alias(name))
    return placed.groupBy("column_name").agg(*picks)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, non-null and null counts, exact distinct
    count; top value and its count for text columns; mean, sample standard
    deviation, min, quartiles and max for numeric columns."""
    spark = df.sparkSession
    types = type_names(df)
    numeric = numeric_columns(df)
    counts = value_counts(df)
    per_column = counts.groupBy("column_name").agg(
        F.sum("count").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by(F.struct("value", "count"), F.struct(-F.col("count"), F.col("value"))).alias("_top"),
    )
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    stats_parts = []
    for c in numeric:
        v = F.col(c).cast("double")
        stats_parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            )
        )
    stats = df.agg(F.array(*stats_parts).alias("s")).select(F.inline("s")) if numeric else None
    columns = spark.createDataFrame(
        [(i, name, types[name]) for i, name in enumerate(df.columns)], "position int, column_name string, data_type string"
    )
    is_text = F.col("data_type") == "string"
    out = (
        columns.crossJoin(rows)
        .join(per_column, "column_name", "left")
        .join(stats, "column_name", "left")
        .join(exact_quartiles(df, numeric), "column_name", "left")
    )
    return out.orderBy("position").select(
        "column_name",
        "data_type",
        "rows",
        F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
        (F.col("rows") - F.coalesce(F.col("non_null"), F.lit(0))).cast("long").alias("nulls"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        F.when(is_text, F.col("_top.value")).alias("top_value"),
        F.when(is_text, F.col("_top.count")).cast("long").alias("top_count"),
        *[
            F.when(~is_text, F.col(c)).cast("double").alias(c)
            for c in ("mean", "stddev", "min", "q25", "median", "q75", "max")
        ],
    )


def approx_distinct(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++, relative
    standard deviation ``rsd``).

    Cells are unpivoted and each column keeps one sketch, merged map-side, so
    only one small sketch per column and task is shuffled. Columns estimated
    below ``exact_below`` are counted exactly in a second pass, which is cheap
    because they have few values; so small counts are exact."""
    cells = long_values(df)
    sketches = cells.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("n")).collect()
    estimates = {c: 0 for c in df.columns}
    estimates.update({row["column_name"]: row["n"] for row in sketches})
    small = [c for c, n in estimates.items() if n < exact_below]
    if small:
        exact = long_values(df, small).distinct().groupBy("column_name").count().collect()
        estimates.update({c: 0 for c in small})
        estimates.update({row["column_name"]: row["count"] for row in exact})
    spark = df.sparkSession
    return spark.createDataFrame(
        [(c, int(estimates[c])) for c in df.columns], "column_name string, approx_distinct bigint"
    )


def approx_quartiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles per numeric column from Greenwald-Khanna sketches; each value
    occurs in the column and its rank is within n / accuracy of the target."""
    numeric = numeric_columns(df)
    parts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        for c in numeric
    ]
    return df.agg(F.array(*parts).alias("p")).select(F.inline("p")).select(
        "column_name", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75")
    )
