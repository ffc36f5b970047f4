from pyspark.sql import functions as F

from fraudmart.operators import reconcile as rc


def test_relative_tolerance_and_missing_sides(spark):
    left = spark.createDataFrame([("a", 100.05), ("b", 100.20), ("c", 1.0), ("e", None)], "id string, v double")
    right = spark.createDataFrame([("a", 100.00), ("b", 100.00), ("d", 1.0), ("e", None)], "id string, v double")
    compared = rc.compare(left, right, "id", {"v": rc.RELATIVE}, numeric=["v"])
    both = F.col("_in_left") & F.col("_in_right")
    got = {
        r["measure"]: r["value"]
        for r in rc.measures(
            [
                ("equal", F.count_if(both & rc.all_equal(F.col("_cells")))),
                ("changed", F.count_if(both & ~rc.all_equal(F.col("_cells")))),
                ("left_only", F.count_if(F.col("_in_left") & ~F.col("_in_right"))),
                ("right_only", F.count_if(F.col("_in_right") & ~F.col("_in_left"))),
            ],
            compared,
        ).collect()
    }
    assert got == {"equal": 2, "changed": 1, "left_only": 1, "right_only": 1}
    cells = rc.differing_cells(compared, "id").collect()
    assert [(r["id"], r["column_name"]) for r in cells] == [("b", "v")]
    assert abs(cells[0]["abs_difference"] - 0.2) < 1e-9


def test_money_compares_cents(spark):
    left = spark.createDataFrame([("a", 10.004)], "id string, v double")
    right = spark.createDataFrame([("a", 10.0)], "id string, v double")
    compared = rc.compare(left, right, "id", {"v": rc.MONEY})
    assert rc.differing_cells(compared, "id").count() == 0
