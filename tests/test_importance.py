"""Values are exchanged among rows, and only features that a model uses matter."""

import random

from pyspark.sql import functions as F

from fraudmart.plans import importance


def _rows(spark, labels):
    draw = random.Random(1)
    rows = [(f"T{i}", float(y), [y + draw.random(), draw.random() if i % 5 else None, 7.0]) for i, y in enumerate(labels)]
    return spark.createDataFrame(rows, "transaction_id string, label double, values array<double>")


def _score(rows):
    return rows.select("changed", (F.col("label") == 1).alias("label"), (F.col("values")[0] / 2).alias("probability"))


def test_every_value_is_given_to_one_other_row(spark):
    rows = _rows(spark, [0, 1] * 40)
    own = {r["transaction_id"]: r["values"] for r in rows.collect()}
    found = importance.exchanged(rows, 3).collect()
    assert len(found) == 4 * len(own)
    for changed in range(-1, 3):
        copies = {r["transaction_id"]: r["values"] for r in found if r["changed"] == changed}
        assert copies.keys() == own.keys()
        for i in range(3):
            if i == changed:
                assert sorted(map(repr, (v[i] for v in copies.values()))) == sorted(map(repr, (v[i] for v in own.values())))
            else:
                assert all(copies[t][i] == own[t][i] for t in own)
    assert all(r["values"][0] != own[r["transaction_id"]][0] for r in found if r["changed"] == 0)


def test_only_the_feature_that_the_model_uses_matters(spark):
    found = importance.importance(_rows(spark, [0, 1] * 40), _score, ["b", "c", "a"]).collect()
    assert [(r["feature"], r["rank"]) for r in found] == [("b", 1), ("a", 2), ("c", 3)]
    assert found[0]["roc_auc"] == 1.0 and found[0]["importance"] > 0.3
    assert found[1]["importance"] == found[2]["importance"] == 0.0


def test_one_label_gives_no_importance(spark):
    found = importance.importance(_rows(spark, [1] * 9), _score, ["b", "c", "a"]).collect()
    assert [tuple(r) for r in found] == [(n, None, None, None, i) for i, n in enumerate("abc", 1)]
