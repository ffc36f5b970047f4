"""Bursts: transactions of one card that follow each other within minutes.

Stolen cards are used again and again until they are blocked. Bursts are found in the
merged change log of the streamed file, so late rows may join two bursts, and a
replaced transaction counts in its final version only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart.plans.validate import VALIDATED_TRANSACTIONS_SQL
from fraudmart.streaming.ingest import AMOUNT, streamed_transactions

CARD = ("user_id", "card_type", "card_age")
GAP_SECONDS = 30 * 60


def card_bursts(transactions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Runs of two or more transactions of a card, each at most ``gap_seconds`` after the one before.

    Transactions in one time slot of that length always belong together, so they are
    summed first. However busy a card is, it then has one row per slot to put in order.
    """
    slots = transactions.groupBy(*CARD, F.window("timestamp", f"{gap_seconds} seconds")).agg(
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").alias("amount"),
        F.count_if("fraud_label").alias("fraud_rows"),
    )
    in_time = Window.partitionBy(*CARD).orderBy("first_at")
    reach = F.lag("last_at").over(in_time) + F.make_dt_interval(secs=F.lit(gap_seconds))
    starts = F.coalesce((F.col("first_at") > reach).cast("int"), F.lit(1))
    return (
        slots.withColumn("_starts", starts)
        .withColumn("_burst", F.sum("_starts").over(in_time))
        .groupBy(*CARD, "_burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("transactions").alias("transactions"),
            F.sum("amount").cast(AMOUNT).alias("amount"),
            F.sum("fraud_rows").alias("fraud_rows"),
        )
        .where("transactions > 1")
        .drop("_burst")
    )


def card_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction file, then find the bursts of every card."""
    return card_bursts(streamed_transactions(spark, data_dir))


# Reference SQL (DuckDB dialect).
CARD_BURSTS_SQL = f"""
WITH validated_transactions AS ({VALIDATED_TRANSACTIONS_SQL}),
marked AS (
  SELECT *, CASE WHEN timestamp - lag(timestamp) OVER card <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM validated_transactions
  WINDOW card AS (PARTITION BY user_id, card_type, card_age ORDER BY timestamp, transaction_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id, card_type, card_age ORDER BY timestamp, transaction_id) AS burst
  FROM marked)
SELECT user_id, card_type, card_age, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS transactions,
       sum(transaction_amount)::DECIMAL(30,2) AS amount, count(*) FILTER (WHERE fraud_label) AS fraud_rows
FROM numbered GROUP BY user_id, card_type, card_age, burst HAVING count(*) > 1
"""
