"""Builders of small transaction tables for tests."""

from pyspark.sql import types as T

from fraudmart import domain
from fraudmart.sources.tables import TXN_FILE

_DEFAULTS = {
    "transaction_id": "TXN_1",
    "user_id": "USER_1",
    "transaction_amount": 10.0,
    "transaction_type": "POS",
    "timestamp": "2024-03-01 10:00:00",
    "account_balance": 1500.0,
    "device_type": "Mobile",
    "ip_address_flag": 0,
    "location": "London",
    "merchant_category": "Travel",
    "card_type": "Debit",
    "card_age": 30,
    "authentication_method": "PIN",
    "transaction_distance": 12.5,
    "risk_score": 0.2,
    "is_weekend": 0,
    "fraud_label": 0,
    "daily_transaction_count": 3,
    "avg_transaction_amount_7d": 20.0,
    "failed_transaction_count_7d": 0,
    "previous_fraudulent_activity": 0,
}

_POSITIONED = T.StructType(
    [*TXN_FILE.fields, T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType())]
)


def raw_rows(spark, rows):
    """Raw transaction rows from partial dicts (missing fields take defaults),
    positioned in list order within one file."""
    data = [
        tuple({**_DEFAULTS, **r}[c] for c in domain.TRANSACTION_COLUMNS) + ("part-0.parquet", i)
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, _POSITIONED)


def valid_rows(spark, rows):
    """Validated rows built from partial raw dicts."""
    from fraudmart.plans import validate

    valid, _ = validate.split_valid(validate.canonicalize(raw_rows(spark, rows)))
    return validate.latest_per_transaction(valid)
