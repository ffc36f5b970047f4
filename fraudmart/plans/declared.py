"""The star as declared catalog tables, with a description of every column.

Analysts find the tables, their columns and types in the catalog, and a load that
would change them fails instead of breaking their queries.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.operators.profile import value_counts
from fraudmart.plans.warehouse import DEFAULT_AS_OF, load_star
from fraudmart.sources import catalog, storage

DATABASE = "fraud_star"

STAR_LAYOUT = {
    "dim_card": "card_tk bigint, card_id string, card_type string, card_age_category string, date_from timestamp_ntz, "
    "date_to timestamp_ntz, user_id string",
    "dim_location": "location_tk bigint, location_id bigint, city string, population_category string, state string",
    "dim_authentication": "authentication_tk bigint, authentication_id bigint, authentication_method string, "
    "authentication_method_category string, date_from timestamp_ntz, date_to timestamp_ntz",
    "dim_merchant": "merchant_tk bigint, merchant_id bigint, merchant_category string, merchant_type string",
    "dim_time": "time_tk bigint, year int, month int, day int, hour int, is_weekend boolean",
    "dim_risk_flags": "risk_flags_tk bigint, ip_address_flag boolean, previous_fraudulent_activity boolean",
    "fact_transaction": "transaction_tk bigint, transaction_id string, transaction_amount decimal(20,2), "
    "daily_transaction_count int, avg_transaction_amount_7d decimal(20,2), failed_transaction_count_7d int, "
    "transaction_distance decimal(20,2), risk_score double, fraud_label boolean, account_balance_category string, "
    "transaction_type string, time_tk bigint, card_tk bigint, location_tk bigint, authentication_tk bigint, "
    "merchant_tk bigint, risk_flags_tk bigint",
}


def declare_star(spark: SparkSession, folder: str, database: str = DATABASE) -> None:
    """Declare the seven star tables, with their files under ``folder``."""
    layouts = {name: T.StructType.fromDDL(columns) for name, columns in STAR_LAYOUT.items()}
    catalog.declare(spark, database, layouts, folder)


def describe(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Every column of declared tables: position, type, filled rows and distinct values."""
    parts = []
    for table in tables:
        columns = [(i, name, kind) for i, (name, kind) in enumerate(catalog.declared_columns(spark, database, table), 1)]
        declared = spark.createDataFrame(columns, "position int, column_name string, data_type string")
        counts = value_counts(spark.table(f"`{database}`.`{table}`")).groupBy("column_name").agg(
            F.sum("count").alias("filled"), F.count("*").alias("distinct_values")
        )
        described = declared.join(counts, "column_name", "left").na.fill(0, ["filled", "distinct_values"])
        parts.append(
            described.select(F.lit(table).alias("table_name"), "position", "column_name", "data_type", "filled", "distinct_values")
        )
    return reduce(DataFrame.unionByName, parts)


def star_catalog(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Declare the star in the catalog, load it under its declarations and describe every column."""
    declare_star(spark, f"{storage.work_root(spark)}/catalog/{DATABASE}")
    catalog.load_declared(spark, DATABASE, load_star(spark, data_dir, as_of))
    return describe(spark, DATABASE, list(STAR_LAYOUT))
