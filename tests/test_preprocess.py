from pyspark.sql import functions as F
from fraudmart.plans.relational import normalize_users

INDIA = ["Mumbai", "Delhi", "Bangalore", "Hyderabad", "Pune"]


def test_user_attributes_are_seeded_and_balanced(spark):
    users = spark.range(40_000).select(F.concat(F.lit("USER_"), F.col("id").cast("string")).alias("user_id"))
    a = normalize_users(users.repartition(3))
    b = normalize_users(users.repartition(11))
    assert a.exceptAll(b).count() == 0
    n = a.count()
    ages = {r["age"]: r["count"] for r in a.groupBy("age").count().collect()}
    assert set(ages) == set(range(18, 81))
    assert all(abs(c / n - 1 / 63) <= 0.005 for c in ages.values())
    genders = {r["gender"]: r["count"] / n for r in a.groupBy("gender").count().collect()}
    assert set(genders) == {"Male", "Female"} and all(abs(s - 0.5) <= 0.02 for s in genders.values())
