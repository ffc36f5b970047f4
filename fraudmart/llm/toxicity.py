"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another: each model sees the words of a
text and the probabilities of all earlier categories. For training, these
probabilities come from models that did not see the row (out-of-fold), so a later
model learns how far to trust the earlier ones on new texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.shared import stored

CATEGORIES = ("low_quality", "toxic")
TRAINING_ROWS = 20_000
VOCABULARY = 1 << 18
# Training texts that a word must be in, and their share in large samples; words of
# fewer texts say nothing about others.
MIN_TEXTS = 3
MIN_SHARE = 1 / 2000
FOLDS = 3
STEM = 5  # letters that also stand for a word, so that its other forms count too
_LETTERS = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """All lower-cased runs of letters of a text, repeats included, and the stems of the longer ones; null is empty.

    A stem ends with ``*``, so that it differs from a word of the same letters.
    """
    found = _LETTERS.findall((text or "").lower())
    return found + [f"{word[:STEM]}*" for word in found if len(word) >= STEM]


class Chain:
    """A fitted chain: one linear model for each category, or none if nothing could be learnt.

    A text's features are the counts of known words, relative to the length of their
    vector, so that long and short texts compare.
    """

    def __init__(self, categories: Sequence[str], vocabulary: Sequence[str] = (), models: Sequence[LogisticRegressionModel] = ()):
        self.categories = tuple(categories)
        self._places = {word: i for i, word in enumerate(vocabulary)}
        # One column a model; below the words' weights stand those of earlier categories.
        self._words = np.array([m.coefficients.toArray()[: len(vocabulary)] for m in models]).T
        self._earlier = [m.coefficients.toArray()[len(vocabulary) :] for m in models]
        self._intercepts = [m.intercept for m in models]

    def chances(self, text: str | None) -> list[float]:
        """The probability of each category."""
        if not self._intercepts:
            return [0.0] * len(self.categories)
        counts = Counter(map(self._places.get, words(text)))
        counts.pop(None, None)
        margins = np.zeros(len(self._intercepts))
        if counts:
            sizes = np.fromiter(counts.values(), float, len(counts))
            margins = sizes @ self._words[np.fromiter(counts, np.int64, len(counts))] / np.sqrt(sizes @ sizes)
        found: list[float] = []
        for margin, earlier, intercept in zip(margins, self._earlier, self._intercepts, strict=True):
            total = margin + intercept + float(np.dot(earlier, found))
            found.append(float(1 / (1 + np.exp(-np.clip(total, -500, 500)))))
        return found

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``p_<category>`` for every category; all are 0 if nothing could be learnt."""
        shared = documents.sparkSession.sparkContext.broadcast(self)
        names = [f"p_{c}" for c in self.categories]

        @F.pandas_udf(", ".join(f"{name} double" for name in names))
        def chances(texts: pd.Series) -> pd.DataFrame:
            chain = shared.value
            return pd.DataFrame([chain.chances(text) for text in texts], columns=names, dtype=float)

        return (
            documents.drop(*names)
            .withColumn("_chances", chances(F.col("text").cast("string")))
            .select("*", *[F.col(f"_chances.{name}").alias(name) for name in names])
            .drop("_chances")
        )


@F.udf(VectorUDT())
def _extended(weights: SparseVector, chances: list[float]) -> SparseVector:
    """VectorAssembler would name every word in the plan, which takes minutes. Only training rows come here."""
    size = weights.size
    added = range(size, size + len(chances))
    return SparseVector(size + len(chances), [*weights.indices, *added], [*weights.values, *chances])


def _features(rows: DataFrame, earlier: Sequence[str]) -> DataFrame:
    return rows.withColumn("_features", _extended("_weights", F.array(*earlier)) if earlier else F.col("_weights"))


def _predict(model: LogisticRegressionModel, rows: DataFrame, earlier: Sequence[str], name: str) -> DataFrame:
    found = model.transform(_features(rows, earlier)).withColumn(name, vector_to_array("_chance")[1])
    return found.drop("_features", "_raw", "_chance", "_class")


def _fit(rows: DataFrame, category: str, earlier: Sequence[str]) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol="_features",
        labelCol=category,
        rawPredictionCol="_raw",
        probabilityCol="_chance",
        predictionCol="_class",
        regParam=1e-3,
        elasticNetParam=1.0,  # most words say nothing
        maxIter=25,
        family="binomial",
    ).fit(_features(rows, earlier))


def fit_chain(
    labelled: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    *,
    training_rows: int = TRAINING_ROWS,
    folds: int = FOLDS,
) -> Chain:
    """Fit the chain on rows with ``doc_id``, ``text`` and a 0/1 column per category.

    Rows with a null category are left out. About ``training_rows`` rows, chosen by
    a hash of ``doc_id``, are used if there are more. Without labelled rows in two
    folds at least, or without words that ``MIN_TEXTS`` of them share, the chain scores 0.
    """
    complete = labelled.select("doc_id", "text", *[F.col(c).cast("double").alias(c) for c in categories]).na.drop(
        subset=list(categories)
    )
    share = min(1.0, training_rows / max(1, complete.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20))
    chosen = stored(
        complete.where(draw < share * (1 << 20)).select(
            "text",
            *categories,
            F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(folds)).alias("_fold"),
        )
    )
    if chosen.select("_fold").distinct().count() < 2:
        return Chain(categories)
    worded = chosen.withColumn("_words", F.udf(words, "array<string>")("text")).drop("text").persist()
    least = float(max(MIN_TEXTS, ceil(MIN_SHARE * worded.count())))
    found = worded.select(F.explode(F.array_distinct("_words")).alias("word")).groupBy("word").count()
    if found.where(F.col("count") >= least).isEmpty():
        worded.unpersist()
        return Chain(categories)
    counter = CountVectorizer(inputCol="_words", outputCol="_counts", vocabSize=VOCABULARY, minDF=least).fit(worded)
    weigh = Normalizer(inputCol="_counts", outputCol="_weights")
    rows = weigh.transform(counter.transform(worded)).drop("_words", "_counts").persist()
    kept = [worded, rows]
    models: list[LogisticRegressionModel] = []
    earlier: list[str] = []
    for i, category in enumerate(categories):
        models.append(_fit(rows, category, earlier))
        if i == len(categories) - 1:
            break
        parts = [
            _predict(
                _fit(rows.where(F.col("_fold") != fold), category, earlier),
                rows.where(F.col("_fold") == fold),
                earlier,
                f"p_{category}",
            )
            for fold in range(folds)
        ]
        rows = reduce(DataFrame.unionByName, parts).persist()
        kept.append(rows)
        earlier.append(f"p_{category}")
    for table in kept:
        table.unpersist()
    return Chain(categories, counter.vocabulary, models)


def judge(documents: DataFrame, chain: Chain, *, category: str = "toxic", threshold: float = 0.5) -> DataFrame:
    """``documents`` with a probability per category and ``is_toxic``.

    Null and empty texts are scored as texts without words, and very long ones as a
    whole. Repeated rows stay, and an empty table gives no row;
    columns that share a name with an added one are replaced.
    """
    return chain.score(documents).withColumn("is_toxic", F.col(f"p_{category}") >= threshold)
