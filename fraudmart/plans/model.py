"""Fraud models on the flat model dataset: encoding, splits, boosted-tree training
and evaluation.

Splits, folds and samples are seeded per transaction and cut on distributed
ranks, so they are exact in size and identical for any partitioning. Samplers
only ever see training rows; held-out rows are scored unresampled.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier, GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.operators import metrics
from fraudmart.operators.keys import with_dense_key_within
from fraudmart.operators.resample import borderline_smote, smote, svm_smote, undersample
from fraudmart.operators.sampling import exact_split, quota_segments
from fraudmart.plans.export import dataset_columns, model_dataset
from fraudmart.sources import storage
from fraudmart.sources.tables import read_table

SEED = 42

TEXT_FEATURES = (
    "account_balance_category",
    "transaction_type",
    "card_type",
    "card_age_category",
    "city",
    "population_category",
    "state",
    "authentication_method",
    "authentication_method_category",
    "merchant_category",
    "merchant_type",
)
NUMERIC_FEATURES = (
    "transaction_amount",
    "daily_transaction_count",
    "avg_transaction_amount_7d",
    "failed_transaction_count_7d",
    "transaction_distance",
    "year",
    "month",
    "day",
    "hour",
)
FLAG_FEATURES = ("is_weekend", "ip_address_flag", "previous_fraudulent_activity")
FEATURES = (*NUMERIC_FEATURES, *FLAG_FEATURES, *TEXT_FEATURES)

FOLDS = 3
THRESHOLD = 0.5
_PLAIN_WIDTH = 64  # a text feature with more values would make expressions too long


# ------------------------------------------------------------------ encoding


def label_codes(dataset: DataFrame, columns: Sequence[str] = TEXT_FEATURES) -> DataFrame:
    """Code 0..k-1 of each distinct non-null value per text column, in binary order."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = dataset.select(F.inline(cells)).filter(F.col("value").isNotNull()).distinct()
    numbered = with_dense_key_within(values, "column_name", [F.col("value")], "_code")
    return numbered.select("column_name", "value", (F.col("_code") - 1).cast("int").alias("code"))


def with_codes(dataset: DataFrame, codes: DataFrame, columns: Sequence[str] = TEXT_FEATURES) -> DataFrame:
    """Add ``<column>_code`` (double, null when the value is null or unseen) for
    each text column. The vocabulary is stored first, so the planner knows its
    size and broadcasts it only if it is small."""
    vocabulary = storage.materialized(codes)
    out = dataset
    for column in columns:
        column_codes = vocabulary.filter(F.col("column_name") == column).select(
            F.col("value").alias(f"_{column}_value"), F.col("code").cast("double").alias(f"{column}_code")
        )
        out = out.join(column_codes, F.col(column) == F.col(f"_{column}_value"), "left").drop(f"_{column}_value")
    return out


def encoded_vector() -> Column:
    """The 23 features as doubles in model order, over a table with the
    ``<column>_code`` columns of :func:`with_codes`; booleans are 1.0 or 0.0,
    and nulls or unseen values NaN."""
    parts = []
    for column in FEATURES:
        value = F.col(f"{column}_code") if column in TEXT_FEATURES else F.col(column)
        parts.append(F.coalesce(value.cast("double"), F.lit(float("nan"))))
    return F.array(*parts)


def feature_table(dataset: DataFrame, codes: DataFrame) -> DataFrame:
    return with_codes(dataset, codes).select(
        "transaction_id",
        F.col("fraud_label").cast("int").alias("label"),
        encoded_vector().alias("features"),
    )


def one_hot_positions(dataset: DataFrame, codes: DataFrame) -> DataFrame:
    """Per transaction and text column: the indicator width and the position of
    the set indicator (null when the value is null)."""
    widths = codes.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("width"))
    coded = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_code").cast("int").alias("position")) for c in TEXT_FEATURES]
    )
    # widths has one row per text column.
    return (
        with_codes(dataset, codes)
        .select("transaction_id", F.inline(coded))
        .join(F.broadcast(widths), "column_name", "left")
        .select("transaction_id", "column_name", F.coalesce(F.col("width"), F.lit(0)).alias("width"), "position")
    )


def training_rows(features: DataFrame) -> DataFrame:
    """(id, label, vec) rows for samplers and trees; NaN features (missing
    dimension attributes) are excluded."""
    return features.filter(~F.exists("features", lambda v: F.isnan(v))).select(
        F.col("transaction_id").alias("id"), "label", F.col("features").alias("vec")
    )


# -------------------------------------------------------------------- splits


def with_holdout(dataset: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split``: 'test' for exactly ceil(0.2 * N) rows, 'train' for the rest."""
    split = exact_split(dataset, 0.2, seed, "holdout", ["transaction_id"], ceil=True)
    return split.select(*dataset.columns, F.when(F.col("_in_sample"), "test").otherwise("train").alias("split"))


def holdout_split(dataset: DataFrame, seed: int = SEED) -> DataFrame:
    """The split of every transaction, as :func:`with_holdout` gives it."""
    return with_holdout(dataset.select("transaction_id"), seed)


def _half_up(x: float) -> int:
    return math.floor(x + 0.5)


def stratified_split(dataset: DataFrame, seed: int = SEED) -> DataFrame:
    """Per label with n rows: round(0.2 n) test, then round(0.25 of the rest)
    validation, the remainder train (halves round up)."""

    def cuts(_: object, n: int) -> list[int]:
        test = _half_up(0.2 * n)
        return [test, test + _half_up(0.25 * (n - test))]

    segments = quota_segments(
        dataset.select("transaction_id", "fraud_label"), seed, "stratified", ["transaction_id"], cuts, group="fraud_label"
    )
    split = F.when(F.col("_segment") == 0, "test").when(F.col("_segment") == 1, "validation").otherwise("train")
    return segments.select("transaction_id", "fraud_label", split.alias("split"))


def stratified_folds(train: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Fold 0..folds-1 per training row; per label the folds are consecutive
    runs of a seeded order whose sizes differ by at most one."""

    def cuts(_: object, n: int) -> list[int]:
        size, extra = divmod(n, folds)
        return list(itertools.accumulate(size + (1 if i < extra else 0) for i in range(folds - 1)))

    segments = quota_segments(
        train.select("transaction_id", "fraud_label"), seed, "folds", ["transaction_id"], cuts, group="fraud_label"
    )
    return segments.select("transaction_id", "fraud_label", F.col("_segment").cast("int").alias("fold"))


def class_weight(train: DataFrame) -> DataFrame:
    """Training negatives over training positives, before any resampling."""
    counts = train.agg(
        F.count_if(~F.col("fraud_label")).alias("negatives"), F.count_if(F.col("fraud_label")).alias("positives")
    )
    return counts.select(
        "negatives",
        "positives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("weight"),
    )


# ------------------------------------------------------------------ training


def model_input(rows: DataFrame, weight: float | None = None) -> DataFrame:
    """Vector features for MLlib, with NaN (missing attributes) set to -1.

    ``complete`` tells whether none was missing; ``weight`` is that of a fraud row."""
    vec = F.transform("vec", lambda v: F.when(F.isnan(v), F.lit(-1.0)).otherwise(v))
    out = rows.select(
        "id",
        F.col("label").cast("double").alias("label"),
        array_to_vector(vec).alias("features"),
        (~F.exists("vec", lambda v: F.isnan(v))).alias("complete"),
    )
    if weight is not None:
        out = out.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(float(weight))).otherwise(F.lit(1.0)))
    return out


def gbt(setting: dict[str, float] | None, weighted: bool, seed: int = SEED) -> GBTClassifier:
    model = GBTClassifier(seed=seed)
    if weighted:
        model = model.setWeightCol("weight")
    if setting:
        model = (
            model.setMaxIter(int(setting["trees"]))
            .setMaxDepth(int(setting["max_depth"]))
            .setStepSize(float(setting["learning_rate"]))
            .setSubsamplingRate(float(setting["subsample"]))
            .setFeatureSubsetStrategy("all" if setting["feature_subsample"] >= 1 else str(setting["feature_subsample"]))
            .setMinInfoGain(float(setting["min_gain"]))
            .setMinInstancesPerNode(int(setting["min_child_weight"]))
        )
    return model


def scored(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """(id, label, probability, prediction) for labelled rows."""
    out = model.transform(model_input(rows))
    p = vector_to_array("probability")[1]
    return out.select(
        "id",
        (F.col("label") == 1.0).alias("label"),
        p.alias("probability"),
        (p >= THRESHOLD).cast("int").alias("prediction"),
    )


def evaluation(scores: DataFrame) -> dict[str, float]:
    """ROC AUC, average precision, precision, recall and F1 (at 0.5) of one scoring."""
    auc = metrics.roc_auc(scores, "label", "probability").first()["roc_auc"]
    ap = metrics.average_precision(scores, "label", "probability").first()["average_precision"]
    counts = metrics.binary_metrics(scores, "label", F.col("prediction") == 1).first()
    return {
        "roc_auc": auc,
        "average_precision": ap,
        "precision": counts["precision"],
        "recall": counts["recall"],
        "f1": counts["f1"],
    }


# ---------------------------------------------------------------------- jobs


def _dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_dataset(spark, data_dir)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_columns(spark, data_dir, ["transaction_id", "fraud_label"])


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_codes(dataset_columns(spark, data_dir, TEXT_FEATURES))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = _dataset(spark, data_dir)
    return one_hot_positions(dataset, label_codes(dataset))


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = _dataset(spark, data_dir)
    return feature_table(dataset, label_codes(dataset))


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_split(_labels(spark, data_dir))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(_labels(spark, data_dir))


def _train_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(_labels(spark, data_dir)).filter(F.col("split") == "train")


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_folds(_train_part(spark, data_dir))


def class_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_weight(_train_part(spark, data_dir))


def _feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(feature_table_job(spark, data_dir))


def undersample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = feature_table_job(spark, data_dir).select(
        F.col("transaction_id").alias("id"), "label", F.col("features").alias("vec")
    )
    return undersample(features).select(F.col("id").alias("transaction_id"), "label")


def smote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return smote(_feature_rows(spark, data_dir))


def smote_approx_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return smote(_feature_rows(spark, data_dir), exact=False)


def borderline_smote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borderline_smote(_feature_rows(spark, data_dir))


def svm_smote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return svm_smote(_feature_rows(spark, data_dir))


def _indicators(code: Column, width: int) -> Column:
    """An array with 1.0 at the place ``code`` and 0.0 elsewhere."""
    if width <= _PLAIN_WIDTH:  # compiled, which takes half the time
        return F.array(*[code.eqNullSafe(F.lit(float(i))).cast("double") for i in range(width)])
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.when(code == i, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def _one_hot_vector(values: Column, widths: dict[str, int]) -> Column:
    """Model vector of the 23 encoded ``values``: numbers and flags as they are, and one
    indicator per training category, none dropped; null or unseen text sets none."""
    plain = [values[i] for i, c in enumerate(FEATURES) if c not in TEXT_FEATURES]
    onehot = [_indicators(values[i], max(widths.get(c, 1), 1)) for i, c in enumerate(FEATURES) if c in TEXT_FEATURES]
    return array_to_vector(F.concat(F.array(*plain), *onehot))


class Baseline:
    """Default boosted trees on one-hot text features, fitted to 80% of a dataset.

    ``test`` has the other rows: transaction_id, label (0.0 or 1.0) and ``values``, the
    encoded features in the order of ``FEATURES``.
    """

    def __init__(self, dataset: DataFrame):
        rows = with_holdout(dataset)
        codes = label_codes(rows.filter(F.col("split") == "train"))
        self._widths = {r["column_name"]: r["n"] for r in codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        values = [
            F.col(f"{c}_code") if c in TEXT_FEATURES else F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in FEATURES
        ]
        encoded = with_codes(rows, codes).select(
            "transaction_id", "split", F.col("fraud_label").cast("double").alias("label"), F.array(*values).alias("values")
        )
        # Stored, since trees read their input several times, and each time would join it anew.
        encoded = storage.materialized(encoded)
        train = encoded.filter(F.col("split") == "train").select("label", _one_hot_vector(F.col("values"), self._widths).alias("features"))
        self._model = GBTClassifier(seed=SEED).fit(train)
        self.test = encoded.filter(F.col("split") == "test").drop("split")

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` to rows with ``values``; ``label`` becomes a boolean."""
        scored = self._model.transform(rows.withColumn("features", _one_hot_vector(F.col("values"), self._widths)))
        kept = [c for c in rows.columns if c not in ("label", "values")]
        return scored.select(*kept, (F.col("label") == 1.0).alias("label"), vector_to_array("probability")[1].alias("probability"))


def fraud_model_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default boosted trees on one-hot text features with an 80/20 holdout;
    the classification report on the test rows with ROC AUC and average precision."""
    baseline = Baseline(_dataset(spark, data_dir))
    # Stored, since the report and both curves read the scores several times.
    scores = storage.materialized(baseline.score(baseline.test).select("label", "probability"))
    report = metrics.classification_report(scores, "label", F.col("probability") >= THRESHOLD)
    curve = metrics.roc_auc(scores, "label", "probability").select("roc_auc").crossJoin(
        metrics.average_precision(scores, "label", "probability")
    )
    return report.crossJoin(curve)


def train_on_history(history: DataFrame, folder: str) -> None:
    """Fit default boosted trees on labelled rows of the model dataset and store
    the model with its text encodings in ``folder``."""
    codes = storage.materialized(label_codes(history))
    rows = feature_table(history, codes).select(F.col("transaction_id").alias("id"), "label", F.col("features").alias("vec"))
    gbt(None, weighted=False).fit(model_input(rows)).save(f"{folder}/model")
    codes.write.parquet(f"{folder}/codes")


def score_with_stored(incoming: DataFrame, folder: str) -> DataFrame:
    """Fraud probability and prediction of every row, by the model stored in ``folder``.

    Missing values and text that the model never saw count as missing features;
    labels aren't read."""
    codes = incoming.sparkSession.read.parquet(f"{folder}/codes")
    rows = with_codes(incoming, codes).select(
        F.col("transaction_id").alias("id"), F.lit(0).alias("label"), encoded_vector().alias("vec")
    )
    scores = scored(GBTClassificationModel.load(f"{folder}/model"), rows)
    return scores.select(F.col("id").alias("transaction_id"), "probability", "prediction")


def incoming_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the database's transactions, store the model, and score those
    that only the transaction file delivers."""
    dataset = storage.materialized(_dataset(spark, data_dir))
    known = read_table(spark, data_dir, "db_transaction").select(F.col("id").alias("transaction_id"))
    folder = f"{storage.work_root(spark)}/fraud_model/{uuid.uuid4().hex}"
    train_on_history(dataset.join(known, "transaction_id", "left_semi"), folder)
    return storage.materialized(score_with_stored(dataset.join(known, "transaction_id", "left_anti"), folder))
