"""Declared schemas of the delivered sources and readers that apply them.

Every source is read with its declared column types, never by inference, so a
changed upstream layout fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _I, _L, _B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
_MONEY = T.DecimalType(20, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The raw flat transaction file, with the types a text reader gives its columns.
TXN_FILE = _schema(
    ("transaction_id", _S),
    ("user_id", _S),
    ("transaction_amount", _D),
    ("transaction_type", _S),
    ("timestamp", _S),
    ("account_balance", _D),
    ("device_type", _S),
    ("ip_address_flag", _I),
    ("location", _S),
    ("merchant_category", _S),
    ("card_type", _S),
    ("card_age", _I),
    ("authentication_method", _S),
    ("transaction_distance", _D),
    ("risk_score", _D),
    ("is_weekend", _I),
    ("fraud_label", _I),
    ("daily_transaction_count", _I),
    ("avg_transaction_amount_7d", _D),
    ("failed_transaction_count_7d", _I),
    ("previous_fraudulent_activity", _I),
)

DB_TRANSACTION = _schema(
    ("id", _S),
    ("transaction_amount", _MONEY),
    ("transaction_type", _S),
    ("timestamp", _TS),
    ("ip_address_flag", _B),
    ("transaction_distance", _MONEY),
    ("risk_score", _D),
    ("is_weekend", _B),
    ("fraud_label", _B),
    ("account_balance", _MONEY),
    ("daily_transaction_count", _I),
    ("avg_transaction_amount_7d", _D),
    ("failed_transaction_count_7d", _I),
    ("previous_fraudulent_activity", _B),
    ("card_fk", _S),
    ("device_fk", _L),
    ("location_fk", _L),
    ("authentication_fk", _L),
    ("merchant_fk", _L),
)

DB_USER = _schema(("id", _S), ("age", _I), ("gender", _S))
DB_CARD = _schema(("id", _S), ("card_type", _S), ("card_age", _I), ("user_fk", _S))
DB_STATE = _schema(("id", _L), ("name", _S))
DB_LOCATION = _schema(("id", _L), ("name", _S), ("population", _L), ("state_fk", _L))
DB_DEVICE = _schema(("id", _L), ("device_type", _S))
DB_AUTHENTICATION = _schema(("id", _L), ("authentication_method", _S))
DB_MERCHANT = _schema(("id", _L), ("merchant_category", _S))

CITY_PAGES = _schema(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S))

SCHEMAS: dict[str, T.StructType] = {
    "txn_file": TXN_FILE,
    "db_transaction": DB_TRANSACTION,
    "db_user": DB_USER,
    "db_card": DB_CARD,
    "db_state": DB_STATE,
    "db_location": DB_LOCATION,
    "db_device": DB_DEVICE,
    "db_authentication": DB_AUTHENTICATION,
    "db_merchant": DB_MERCHANT,
    "city_pages": CITY_PAGES,
}

DATABASE_TABLES = (
    "db_transaction",
    "db_card",
    "db_user",
    "db_location",
    "db_state",
    "db_device",
    "db_authentication",
    "db_merchant",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_database(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight tables of the operational database export, by name."""
    return {name: read_table(spark, data_dir, name) for name in DATABASE_TABLES}


def read_txn_file_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction file with its position in file order.

    ``_file`` and ``_row`` come from the scan's hidden metadata (file name and
    row index), so the position needs no shuffle or global numbering.
    """
    return read_table(spark, data_dir, "txn_file").select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
