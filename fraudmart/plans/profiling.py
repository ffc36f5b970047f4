"""Profiles, value rules and score metrics of the delivered sources.

These jobs read the raw transaction file or the database export as delivered
(repeats included) and describe them: column profiles, value frequencies,
category classes, bands, timestamp slices, and how well the stored risk score
separates fraud from non-fraud.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart.functions.bands import (
    authentication_class,
    balance_band,
    card_age_band,
    merchant_type,
    population_band,
)
from fraudmart.functions.text import title_case
from fraudmart.functions.timestamps import text_date_parts
from fraudmart.operators import metrics, profile
from fraudmart.sources.tables import DATABASE_TABLES, read_table, read_txn_file_ordered


def file_row_numbers(ordered: DataFrame) -> DataFrame:
    """Add ``row_number``, the 1-based position in file order (file name, then
    row index). Each file's offset comes from a per-file count table, so no
    global sort or single-task numbering is needed."""
    sizes = ordered.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per input file.
    offsets = sizes.select(
        "_file",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return ordered.join(F.broadcast(offsets), "_file").withColumn(
        "row_number", F.col("_offset") + F.col("_row") + 1
    ).drop("_offset")


def transaction_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile(read_table(spark, data_dir, "txn_file"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(read_table(spark, data_dir, "txn_file"))


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct(read_table(spark, data_dir, "txn_file"))


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quartiles(read_table(spark, data_dir, "txn_file"))


def timestamp_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = file_row_numbers(read_txn_file_ordered(spark, data_dir).select("timestamp", "_file", "_row"))
    parts = text_date_parts(F.col("timestamp"))
    return rows.select("row_number", *[parts[p].alias(p) for p in ("year", "month", "day", "hour")])


def source_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each source delivers, every source read with its declared schema."""
    parts = [
        read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), "rows"
        )
        for name in (*DATABASE_TABLES, "txn_file")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------------------ categories, bands


def authentication_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    methods = read_table(spark, data_dir, "txn_file").filter(F.col("authentication_method").isNotNull())
    return (
        methods.groupBy(title_case(F.col("authentication_method")).alias("method"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("method", authentication_class(F.col("method")).alias("category"), "rows")
    )


def merchant_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = read_table(spark, data_dir, "txn_file").filter(F.col("merchant_category").isNotNull())
    return (
        categories.groupBy(title_case(F.col("merchant_category")).alias("category"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("category", merchant_type(F.col("category")).alias("merchant_type"), "rows")
    )


def card_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_card").select(
        F.col("id").alias("card_id"), "card_age", card_age_band(F.col("card_age")).alias("card_age_category")
    )


def balance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_transaction").select(
        F.col("id").alias("transaction_id"),
        "account_balance",
        balance_band(F.col("account_balance")).alias("account_balance_category"),
    )


def population_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_location").select(
        F.col("id").alias("location_id"),
        "name",
        "population",
        population_band(F.col("population")).alias("population_category"),
    )


# ------------------------------------------------------------- score metrics


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_transaction").select("fraud_label", "risk_score")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = read_table(spark, data_dir, "db_transaction").groupBy("fraud_label").agg(
        F.count(F.lit(1)).alias("rows")
    )
    # At most three label values, so the total is taken over one small partition.
    return counts.select(
        "fraud_label", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, data_dir), "fraud_label", "risk_score")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(_scored(spark, data_dir), "fraud_label", "risk_score")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(_scored(spark, data_dir), "fraud_label", F.col("risk_score") >= 0.5)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_scored(spark, data_dir), "fraud_label", F.col("risk_score") >= 0.5)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss(_scored(spark, data_dir), "fraud_label", "risk_score")


# Reference SQL (DuckDB dialect) over the delivered tables, stating the same
# results as the jobs above; the test suite compares the two.

CLASS_DISTRIBUTION_SQL = """
SELECT fraud_label, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share
FROM db_transaction GROUP BY fraud_label
"""

CARD_AGE_BAND_SQL = """
SELECT id AS card_id, card_age,
       CASE WHEN card_age < 60 THEN 'New' WHEN card_age < 120 THEN 'Stable' ELSE 'Long term' END AS card_age_category
FROM db_card
"""

BALANCE_BAND_SQL = """
SELECT id AS transaction_id, account_balance,
       CASE WHEN account_balance < 1000 THEN 'Low' WHEN account_balance < 5000 THEN 'Average'
            ELSE 'Above Average' END AS account_balance_category
FROM db_transaction
"""

POPULATION_BAND_SQL = """
SELECT id AS location_id, name, population,
       CASE WHEN population >= 10000000 THEN 'Mega City' WHEN population >= 1000000 THEN 'Large City'
            WHEN population >= 100000 THEN 'Medium City' WHEN population > 0 THEN 'Small City'
            ELSE 'Unknown' END AS population_category
FROM db_location
"""

ROC_AUC_SQL = """
WITH per_score AS (
  SELECT risk_score AS score,
         count(*) FILTER (WHERE fraud_label)::DOUBLE AS pos,
         count(*) FILTER (WHERE NOT fraud_label)::DOUBLE AS neg
  FROM db_transaction GROUP BY risk_score),
curve AS (
  SELECT pos, neg,
         coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2)) / (sum(pos) * sum(neg)) END AS roc_auc,
       sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives
FROM curve
"""

AVERAGE_PRECISION_SQL = """
WITH per_score AS (
  SELECT risk_score AS score,
         count(*) FILTER (WHERE fraud_label)::DOUBLE AS pos,
         count(*) FILTER (WHERE NOT fraud_label)::DOUBLE AS neg
  FROM db_transaction GROUP BY risk_score),
curve AS (
  SELECT pos,
         sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM per_score)
SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision
FROM curve
"""

BINARY_METRICS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE fraud_label AND risk_score >= 0.5)::BIGINT AS tp,
         count(*) FILTER (WHERE NOT fraud_label AND risk_score >= 0.5)::BIGINT AS fp,
         count(*) FILTER (WHERE fraud_label AND risk_score < 0.5)::BIGINT AS fn,
         count(*) FILTER (WHERE NOT fraud_label AND risk_score < 0.5)::BIGINT AS tn
  FROM db_transaction),
pr AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM c)
SELECT tp, fp, fn, tn, precision::DOUBLE AS precision, recall::DOUBLE AS recall,
       (CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END)::DOUBLE AS f1
FROM pr
"""

LOG_LOSS_SQL = """
SELECT avg(CASE WHEN fraud_label THEN -ln(least(greatest(risk_score, 1e-15), 1 - 1e-15))
                ELSE -ln(1 - least(greatest(risk_score, 1e-15), 1 - 1e-15)) END) AS log_loss,
       count(*)::BIGINT AS rows
FROM db_transaction
"""

SOURCE_EXTRACT_SQL = """
SELECT 'db_transaction' AS source, count(*)::BIGINT AS rows FROM db_transaction
UNION ALL SELECT 'db_card', count(*) FROM db_card
UNION ALL SELECT 'db_user', count(*) FROM db_user
UNION ALL SELECT 'db_location', count(*) FROM db_location
UNION ALL SELECT 'db_state', count(*) FROM db_state
UNION ALL SELECT 'db_device', count(*) FROM db_device
UNION ALL SELECT 'db_authentication', count(*) FROM db_authentication
UNION ALL SELECT 'db_merchant', count(*) FROM db_merchant
UNION ALL SELECT 'txn_file', count(*) FROM txn_file
"""

# Title case of trimmed text: first letter of each space-separated word upper case.
_TITLE = (
    "array_to_string(list_transform(string_split(lower(regexp_replace({c}, "
    "'^[\\s\\p{{Z}}\\x0b]+|[\\s\\p{{Z}}\\x0b]+$', '', 'g')), ' '), "
    "lambda w: upper(w[1:1]) || w[2:]), ' ')"
)

AUTHENTICATION_CLASS_SQL = f"""
SELECT method, CASE WHEN method IN ('Biometric', 'Otp') THEN 'Secure'
                    WHEN method IN ('Password', 'Pin') THEN 'Insecure' ELSE 'Unknown' END AS category,
       count(*)::BIGINT AS rows
FROM (SELECT {_TITLE.format(c="authentication_method")} AS method
      FROM txn_file WHERE authentication_method IS NOT NULL)
GROUP BY method
"""

MERCHANT_CLASS_SQL = f"""
SELECT category, CASE WHEN category = 'Groceries' THEN 'Everyday'
                      WHEN category IN ('Travel', 'Restaurants') THEN 'Luxury'
                      WHEN category IN ('Electronics', 'Clothing') THEN 'Consumable' ELSE 'Unknown' END
                 AS merchant_type,
       count(*)::BIGINT AS rows
FROM (SELECT {_TITLE.format(c="merchant_category")} AS category
      FROM txn_file WHERE merchant_category IS NOT NULL)
GROUP BY category
"""
