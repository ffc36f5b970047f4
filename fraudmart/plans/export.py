"""The flat model dataset: every fact row with its dimension attributes.

This is the table the fraud models train on and the fraud reports group by.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.plans.warehouse import DEFAULT_AS_OF, _star_folder, load_star
from fraudmart.sources import storage

MODEL_COLUMNS = (
    "transaction_id",
    "transaction_amount",
    "daily_transaction_count",
    "avg_transaction_amount_7d",
    "failed_transaction_count_7d",
    "transaction_distance",
    "risk_score",
    "fraud_label",
    "account_balance_category",
    "transaction_type",
    "year",
    "month",
    "day",
    "hour",
    "is_weekend",
    "card_type",
    "card_age_category",
    "card_date_from",
    "card_date_to",
    "user_id",
    "city",
    "population_category",
    "state",
    "authentication_method",
    "authentication_method_category",
    "auth_date_from",
    "auth_date_to",
    "merchant_category",
    "merchant_type",
    "ip_address_flag",
    "previous_fraudulent_activity",
)


def flatten_star(star: dict[str, DataFrame], columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Join the fact to its dimensions by surrogate key (left joins, so a null or
    unmatched key leaves that dimension's columns null).

    A dimension that has none of the ``columns`` isn't joined: it could neither
    drop nor repeat a row."""
    dimensions = {
        "time_tk": star["dim_time"].select("time_tk", "year", "month", "day", "hour", "is_weekend"),
        "location_tk": star["dim_location"].select("location_tk", "city", "population_category", "state"),
        "authentication_tk": star["dim_authentication"].select(
            "authentication_tk",
            "authentication_method",
            "authentication_method_category",
            F.col("date_from").alias("auth_date_from"),
            F.col("date_to").alias("auth_date_to"),
        ),
        "merchant_tk": star["dim_merchant"].select("merchant_tk", "merchant_category", "merchant_type"),
        "risk_flags_tk": F.broadcast(
            star["dim_risk_flags"].select("risk_flags_tk", "ip_address_flag", "previous_fraudulent_activity")
        ),
        "card_tk": star["dim_card"].select(
            "card_tk",
            "card_type",
            "card_age_category",
            F.col("date_from").alias("card_date_from"),
            F.col("date_to").alias("card_date_to"),
            "user_id",
        ),
    }
    rows = star["fact_transaction"]
    for key, dimension in dimensions.items():
        if not set(columns).isdisjoint(dimension.columns):
            rows = rows.join(dimension, key, "left")
    return rows.select(*columns)


def dataset_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str], as_of: str | datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Some columns of every row of the model dataset, flattened when they are read.

    Jobs that need few columns thus neither store nor move the others."""
    return flatten_star(load_star(spark, data_dir, as_of), columns)


def model_dataset(
    spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF, *, export: bool = False
) -> DataFrame:
    """The flattened star, stored once per version of the star and read back.

    ``export`` flattens it anew and also writes it as CSV with a header.
    """
    star = load_star(spark, data_dir, as_of)
    base = f"{storage.open_version(spark, _star_folder(spark, data_dir, as_of))}/model_dataset"
    folder = storage.open_version(spark, base, reload=export)
    dataset = storage.ensure_published(spark, f"{folder}/rows", lambda: flatten_star(star))
    if export and storage.committed_attempt(spark, f"{folder}/csv") is None:
        storage.publish(dataset, f"{folder}/csv", "csv", header=True)
    storage.complete_version(spark, folder)
    return dataset


def model_dataset_export(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the model dataset as CSV with a header; return the dataset."""
    return model_dataset(spark, data_dir, as_of, export=True)
