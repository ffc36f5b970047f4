import math

from pyspark.sql import functions as F

from fraudmart.plans import model
from fraudmart.plans.export import model_dataset


def test_splits_meet_quotas(spark, small_dir):
    dataset = model_dataset(spark, small_dir)
    n = dataset.count()
    holdout = model.holdout_split(dataset)
    assert holdout.filter("split = 'test'").count() == math.ceil(0.2 * n)
    split = model.stratified_split(dataset).cache()
    assert split.count() == n and split.select("transaction_id").distinct().count() == n
    for label in (True, False):
        rows = split.filter(F.col("fraud_label") == label)
        size = rows.count()
        test = math.floor(0.2 * size + 0.5)
        validation = math.floor(0.25 * (size - test) + 0.5)
        assert rows.filter("split = 'test'").count() == test
        assert rows.filter("split = 'validation'").count() == validation
    folds = model.stratified_folds(split.filter("split = 'train'"))
    for label in (True, False):
        sizes = [r["count"] for r in folds.filter(F.col("fraud_label") == label).groupBy("fold").count().collect()]
        assert max(sizes) - min(sizes) <= 1


def test_codes_positions_and_features_agree(spark, small_dir):
    dataset = model_dataset(spark, small_dir)
    codes = model.label_codes(dataset)
    for column in ("city", "merchant_type"):
        values = [r["value"] for r in codes.filter(F.col("column_name") == column).orderBy("code").collect()]
        assert values == sorted(values)
    positions = model.one_hot_positions(dataset, codes)
    features = model.feature_table(dataset, codes)
    city_index = model.FEATURES.index("city")
    joined = positions.filter("column_name = 'city'").join(features, "transaction_id")
    for r in joined.limit(200).collect():
        value = r["features"][city_index]
        assert (r["position"] is None and math.isnan(value)) or r["position"] == value
    assert all(len(r["features"]) == 23 for r in features.limit(50).collect())


def test_holdout_keeps_each_row_whole(spark):
    rows = spark.range(1000).select(
        F.concat(F.lit("T"), "id").alias("transaction_id"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("amount")
    )
    found = model.with_holdout(rows)
    assert found.columns == ["transaction_id", "amount", "split"]
    assert found.drop("split").exceptAll(rows).isEmpty() and found.count() == 1000
    assert found.filter("split = 'test'").count() == 200
    assert found.select("transaction_id", "split").exceptAll(model.holdout_split(rows)).isEmpty()


def test_indicators_mark_the_code_for_any_width(spark):
    codes = spark.createDataFrame([(0.0,), (2.0,), (99.0,), (None,)], "code double")
    for width in (3, 70):
        for r in codes.select("code", model._indicators(F.col("code"), width).alias("set")).collect():
            assert r["set"] == [float(r["code"] == i) for i in range(width)]
