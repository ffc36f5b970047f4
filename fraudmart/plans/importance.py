"""Which attributes a fraud model relies on.

An attribute matters if the model ranks unseen transactions worse once the attribute's
values were exchanged among them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.operators import metrics
from fraudmart.operators.keys import with_dense_key
from fraudmart.plans.export import model_dataset
from fraudmart.plans.model import FEATURES, SEED, Baseline
from fraudmart.sources import storage

_AT_ONCE = 6  # curves measured at the same time


def exchanged(rows: DataFrame, width: int, seed: int = SEED) -> DataFrame:
    """Every row once for each of its ``width`` values, with that value taken from another row.

    ``rows`` has ``transaction_id`` and the array ``values``. They are put in a seeded
    order, in which each value moves on by a number of places of its own, so that every
    value is given away once. ``changed`` is the value's position; it is -1 in one more
    copy of each row, which keeps all of its own.
    """
    placed = with_dense_key(rows, [F.xxhash64("transaction_id", F.lit(seed)), F.col("transaction_id")], "_place")
    total = F.lit(max(1, placed.count()))
    steps = F.pmod(F.xxhash64("changed", F.lit(seed)), F.greatest(total - 1, F.lit(1))) + 1
    # Each row receives `width` values.
    received = (
        placed.select("_place", F.posexplode("values").alias("changed", "value"))
        .select("changed", "value", (F.pmod(F.col("_place") + steps, total) + 1).alias("_place"))
        .groupBy("_place")
        .agg(F.array_sort(F.collect_list(F.struct("changed", "value"))).alias("_received"))
    )
    copies = placed.join(received, "_place").withColumn("changed", F.explode(F.sequence(F.lit(-1), F.lit(width - 1))))
    values = F.transform(
        "values", lambda own, i: F.when(i == F.col("changed"), F.col("_received")[i]["value"]).otherwise(own)
    )
    return copies.withColumn("values", values).drop("_place", "_received")


def importance(
    test: DataFrame, score: Callable[[DataFrame], DataFrame], features: Sequence[str] = FEATURES, seed: int = SEED
) -> DataFrame:
    """ROC AUC of the test rows, and what it loses when the values of one feature are exchanged.

    ``test`` has transaction_id, label and ``values`` in the order of ``features``;
    ``score`` turns such rows into ones with a boolean label and a ``probability``.
    With one label only there is no AUC, and features rank by name.
    """
    scores = storage.materialized(score(exchanged(test, len(features), seed)).select("changed", "label", "probability"))

    def area(changed: int) -> float | None:
        return metrics.roc_auc(scores.where(F.col("changed") == changed), "label", "probability").first()["roc_auc"]

    with ThreadPoolExecutor(_AT_ONCE) as pool:
        whole, *shuffled = pool.map(area, range(-1, len(features)))
    # One number per feature.
    found = [(name, whole, a, None if whole is None else whole - a) for name, a in zip(features, shuffled, strict=True)]
    found.sort(key=lambda row: (-(row[3] or 0.0), row[0]))
    return test.sparkSession.createDataFrame(
        [(*row, rank) for rank, row in enumerate(found, 1)],
        "feature string, roc_auc double, shuffled_roc_auc double, importance double, rank int",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of the 23 features to the baseline model, on all its test rows."""
    baseline = Baseline(model_dataset(spark, data_dir))
    return importance(baseline.test, baseline.score)
