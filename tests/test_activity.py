import random
from datetime import datetime, timedelta

import duckdb
import pytest

from fraudmart.plans.activity import USER_ACTIVITY_SQL, user_activity


def test_user_history_equals_a_self_join(spark):
    rng = random.Random(5)
    start = datetime(2024, 2, 25)
    # Invented rows on a grid of 6 hours, so that timestamps tie and differ by exactly 7 days.
    rows = [
        (f"T{i}", rng.choice(["U1", "U1", "U2", None]), start + timedelta(hours=6 * rng.randint(0, 90)), i * 1.25, rng.random() < 0.05)
        for i in range(300)
    ]
    columns = ["transaction_id", "user_id", "timestamp", "transaction_amount", "fraud_label"]
    table = spark.createDataFrame(rows, "transaction_id string, user_id string, timestamp timestamp_ntz, transaction_amount double, fraud_label boolean")
    found = {r[0]: tuple(r)[1:] for r in user_activity(table.selectExpr("* except (transaction_amount)", "cast(transaction_amount as decimal(20,2)) transaction_amount")).collect()}
    transactions = table.toPandas()[columns]
    with duckdb.connect() as db:
        db.register("transactions", transactions)
        expected = {r[0]: r[1:] for r in db.sql(USER_ACTIVITY_SQL).fetchall()}
    assert found.keys() == expected.keys() and len(found) > 150
    for key, (user, count, mean, fraud) in expected.items():
        assert found[key] == (user, count, pytest.approx(mean), fraud)
