"""Each transaction's user history, computed from the transactions themselves.

For sources that don't deliver the daily count, the 7-day average and the earlier
fraud of a user. Every value only looks back in time, so later transactions never
change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart.plans.relational import relational_flatten_job
from fraudmart.plans.validate import stored_validated

_DAYS = 7


def user_activity(transactions: DataFrame) -> DataFrame:
    """History of each row of ``transaction_id``, ``user_id``, ``timestamp``,
    ``transaction_amount`` and ``fraud_label``; rows without a user are left out.

    Windows span one user's day, never a whole user, who may hold a large share of
    all rows. The days between are added up from one row per user and day. Of the
    oldest day only a part is within the 7 days: each row comes a second time 7 days
    later, and takes its amount out of the sum at that moment.
    """
    day = F.unix_date(F.to_date("timestamp"))
    rows = transactions.where("user_id is not null and timestamp is not null").select(
        "transaction_id", "user_id", "timestamp", F.col("transaction_amount").alias("amount"), "fraud_label", day.alias("day")
    )
    fraud_time = F.when(F.col("fraud_label"), F.col("timestamp"))
    days = rows.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.min(fraud_time).alias("fraud")
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    week = by_day.rangeBetween(-_DAYS, -1)
    before = days.select(
        "user_id",
        "day",
        F.coalesce(F.sum("n").over(week), F.lit(0)).alias("week_n"),
        F.coalesce(F.sum("total").over(week), F.lit(0)).alias("week_total"),
        F.min("fraud").over(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("first_fraud"),
    )

    own = rows.select("transaction_id", "user_id", "day", "timestamp", "amount", F.lit(1).alias("sign"))
    leaving = rows.select(
        F.lit(None).cast("string").alias("transaction_id"),
        "user_id",
        (F.col("day") + _DAYS).alias("day"),
        (F.col("timestamp") + F.make_dt_interval(F.lit(_DAYS))).alias("timestamp"),
        "amount",
        F.lit(-1).alias("sign"),
    )
    # Rows with the same timestamp belong together: the default frame ends with the last of them.
    until_now = Window.partitionBy("user_id", "day").orderBy("timestamp")
    today = F.sum(F.when(F.col("sign") == 1, 1).otherwise(0)).over(until_now)
    running = own.unionByName(leaving).select(
        "transaction_id",
        "user_id",
        "day",
        "timestamp",
        today.alias("today"),
        F.sum("sign").over(until_now).alias("change_n"),
        F.sum(F.col("sign") * F.col("amount")).over(until_now).alias("change_total"),
    )
    total = (F.col("week_total") + F.col("change_total")).cast("double")
    return (
        running.where("transaction_id is not null")
        .join(before, ["user_id", "day"])
        .select(
            "transaction_id",
            "user_id",
            F.col("today").cast("long").alias("daily_transaction_count"),
            (total / (F.col("week_n") + F.col("change_n"))).alias("avg_transaction_amount_7d"),
            F.coalesce(F.col("first_fraud") < F.col("timestamp"), F.lit(False)).alias("previous_fraudulent_activity"),
        )
    )


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """User history of the database's transactions and of those that only the file delivers."""
    columns = ["transaction_id", "user_id", "timestamp", "transaction_amount", "fraud_label"]
    stored = relational_flatten_job(spark, data_dir).select(columns)
    delivered = stored_validated(spark, data_dir).select(columns)
    return user_activity(stored.unionByName(delivered.join(stored.select("transaction_id"), "transaction_id", "left_anti")))


# Reference SQL (DuckDB dialect) of the history of a table ``transactions``.
USER_ACTIVITY_SQL = """
SELECT t.transaction_id, t.user_id,
       count(*) FILTER (WHERE o.timestamp::DATE = t.timestamp::DATE AND o.timestamp <= t.timestamp) AS daily_transaction_count,
       (sum(o.transaction_amount) FILTER (WHERE o.timestamp <= t.timestamp AND o.timestamp > t.timestamp - INTERVAL 168 HOUR))::DOUBLE
         / count(*) FILTER (WHERE o.timestamp <= t.timestamp AND o.timestamp > t.timestamp - INTERVAL 168 HOUR) AS avg_transaction_amount_7d,
       coalesce(bool_or(o.fraud_label AND o.timestamp < t.timestamp), false) AS previous_fraudulent_activity
FROM transactions t JOIN transactions o ON t.user_id = o.user_id
GROUP BY t.transaction_id, t.user_id
"""
