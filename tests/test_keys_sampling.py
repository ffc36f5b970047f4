import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudmart.operators.keys import with_dense_key, with_dense_key_within


def test_dense_key_matches_sorted_order(spark):
    ids = [f"TXN_{i}" for i in (2, 10, 1, 33, 100, 7, 21)]
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(3)
    got = {r["id"]: r["k"] for r in with_dense_key(df, [F.col("id")], "k").collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(ids))}
    assert got["TXN_10"] < got["TXN_2"]


def test_dense_key_independent_of_partitioning(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).cast("string").alias("id"))
    one = {r["id"]: r["k"] for r in with_dense_key(df.repartition(1), [F.col("id")], "k").collect()}
    seven = {r["id"]: r["k"] for r in with_dense_key(df.repartition(7), [F.col("id")], "k").collect()}
    assert one == seven
    assert sorted(one.values()) == list(range(1, 5001))


def test_dense_key_skips_rows_that_are_not_kept(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("b", 0), ("c", 1)], "v string, source int").repartition(3)
    first = F.col("source") == F.min("source").over(Window.partitionBy("v"))
    got = {(r["v"], r["source"], r["k"]) for r in with_dense_key(df, [F.col("v")], "k", keep=first).collect()}
    assert got == {("a", 1, 1), ("b", 0, 2), ("c", 1, 3)}


def test_dense_key_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "v string")
    got = [(r["v"], r["k"]) for r in with_dense_key(df, [F.col("v").asc_nulls_first()], "k").orderBy("k").collect()]
    assert got == [(None, 1), ("a", 2), ("b", 3)]


def _brute_segments(rows, cuts_for):
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["g"], []).append(r)
    out = {}
    for members in groups.values():
        members.sort(key=lambda r: (r["_draw"], r["key"]))
        cuts = cuts_for(members[0]["g"], len(members))
        for rank, r in enumerate(members, start=1):
            out[r["key"]] = sum(1 for c in cuts if rank > c)
    return out


def test_numbering_within_few_groups_moves_rows_once(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    numbered = with_dense_key_within(rows, "g", [F.col("id")], "k")
    assert numbered.where(F.col("k") != F.floor(F.col("id") / 3) + 1).count() == 0
    assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
