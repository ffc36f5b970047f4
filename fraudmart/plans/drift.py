"""How far newly delivered transactions have moved from the history that a model learnt from.

Both sides are reduced to one row for each distinct value of each feature. Distances
are sums and differences of whole numbers, so they are exact and don't depend on the
order in which rows arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.operators.cumulative import running_totals
from fraudmart.plans.export import model_dataset
from fraudmart.plans.model import FEATURES, FLAG_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from fraudmart.sources import storage
from fraudmart.sources.tables import read_table

_NUMBER = "decimal(20,2)"  # holds amounts and counts exactly
_COUNT = "decimal(19,0)"  # a product of two keeps all its digits


def _value_counts(rows: DataFrame, incoming: str) -> DataFrame:
    """Rows of each side per feature and value; null values are counted too."""
    cells = [
        F.struct(
            F.lit(name).alias("feature"),
            (F.col(name) if name in NUMERIC_FEATURES else F.lit(None)).cast(_NUMBER).alias("number"),
            (F.lit(None) if name in NUMERIC_FEATURES else F.col(name)).cast("string").alias("text"),
        )
        for name in FEATURES
    ]
    return (
        rows.select(F.inline(F.array(*cells)), F.col(incoming).alias("_incoming"))
        .groupBy("feature", "number", "text")
        .agg(F.count_if(~F.col("_incoming")).alias("old"), F.count_if("_incoming").alias("new"))
    )


def _gap(old: Column, new: Column) -> Column:
    """|old / all old - new / all new|, times both totals."""
    return F.abs(old.cast(_COUNT) * F.col("all_new").cast(_COUNT) - new.cast(_COUNT) * F.col("all_old").cast(_COUNT))


def feature_drift(rows: DataFrame, incoming: str) -> DataFrame:
    """Compare the features of rows for which the boolean column ``incoming`` is true with the others'.

    One row per feature: the share of nulls on each side, the incoming rows with a value
    that the history lacks, and the distance between both distributions. For numbers that
    is the largest difference between the shares of values up to any point (Kolmogorov and
    Smirnov), for text and flags half the summed differences of the values' shares. A side
    without rows has no share of nulls, and one without values no distance.
    """
    counts = storage.materialized(_value_counts(rows, incoming))
    filled = F.coalesce(F.col("number").cast("string"), F.col("text")).isNotNull()
    # One row per feature.
    totals = storage.materialized(
        counts.groupBy("feature").agg(
            F.sum("old").alias("rows_old"),
            F.sum("new").alias("rows_new"),
            F.sum(F.when(filled, F.col("old")).otherwise(0)).alias("all_old"),
            F.sum(F.when(filled, F.col("new")).otherwise(0)).alias("all_new"),
            F.sum(F.when(filled & (F.col("old") == 0), F.col("new")).otherwise(0)).alias("unseen"),
        )
    )
    values = counts.where(filled).join(F.broadcast(totals.select("feature", "all_old", "all_new")), "feature")
    named = values.where(F.col("feature").isin(*TEXT_FEATURES, *FLAG_FEATURES))
    gaps = [named.groupBy("feature").agg((F.sum(_gap(F.col("old"), F.col("new"))).cast("double") / 2).alias("gap"))]
    for name in NUMERIC_FEATURES:
        curve = running_totals(values.where(F.col("feature") == name), "number", ["old", "new"])
        gaps.append(curve.groupBy("feature").agg(F.max(_gap(F.col("cum_old"), F.col("cum_new"))).cast("double").alias("gap")))
    names = rows.sparkSession.createDataFrame([(name,) for name in FEATURES], "feature string")
    both = F.col("all_old").cast("double") * F.col("all_new")
    return (
        names.join(totals, "feature", "left")
        .join(reduce(DataFrame.unionByName, gaps), "feature", "left")
        .select(
            "feature",
            F.when(F.col("rows_old") > 0, (F.col("rows_old") - F.col("all_old")) / F.col("rows_old")).alias("history_nulls"),
            F.when(F.col("rows_new") > 0, (F.col("rows_new") - F.col("all_new")) / F.col("rows_new")).alias("incoming_nulls"),
            F.coalesce("unseen", F.lit(0)).alias("unseen"),
            F.when(both > 0, F.least(F.col("gap") / both, F.lit(1.0))).alias("distance"),
        )
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the transactions that only the file delivers with those of the database."""
    known = read_table(spark, data_dir, "db_transaction").select(F.col("id").alias("transaction_id"), F.lit(True).alias("_known")).distinct()
    rows = model_dataset(spark, data_dir).join(known, "transaction_id", "left")
    return feature_drift(rows.withColumn("_incoming", F.col("_known").isNull()), "_incoming")
