"""Validation of the raw transaction file.

Every field is canonicalized and typed, invalid rows go to a quarantine with
their reasons, and each transaction id keeps its last valid row in file order.
The same row-level rules serve the batch job and the streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart import domain
from fraudmart.functions.text import canonical_value, strip_space
from fraudmart.functions.timestamps import parse_timestamp
from fraudmart.operators.survivor import keep_one
from fraudmart.sources import storage
from fraudmart.sources.files import read_csv
from fraudmart.sources.tables import TXN_FILE, read_txn_file_ordered, table_path

MONEY = "decimal(20,2)"
ORDER_COLUMNS = ("_file", "_row")
MANY_REPEATED = 2_000_000  # ids that every task can hold as hashes

_TEXT_COLUMNS = ("transaction_id", "user_id", *domain.KNOWN_VALUES)


def _money(col: Column) -> Column:
    """Half-even rounding to cents of the written value."""
    return F.bround(col, 2).cast(MONEY)


def canonicalize(raw: DataFrame, *, id_trimmed: bool = False) -> DataFrame:
    """Typed, canonical form of raw rows plus ``_reasons``, the broken rules.

    Text loses outer white space; known categories take their known spelling
    (``Tokyo`` reads ``Tokio``); the timestamp is parsed strictly; money is
    rounded half-even to cents; 0/1 flags become booleans. Position columns
    ``_file`` and ``_row`` pass through when present. ``id_trimmed`` says the
    id was already stripped, so it passes through unchanged and an existing
    partitioning by id is kept.
    """
    c = {name: F.col(name) for name in domain.TRANSACTION_COLUMNS}
    text = {
        name: canonical_value(c[name], domain.KNOWN_VALUES[name], domain.CITY_ALIASES if name == "location" else None)
        for name in domain.KNOWN_VALUES
    }
    text["transaction_id"] = c["transaction_id"] if id_trimmed else strip_space(c["transaction_id"])
    text["user_id"] = strip_space(c["user_id"])
    ts = parse_timestamp(strip_space(c["timestamp"]))

    checks: list[tuple[str, Column]] = [
        (f"null_{name}", c[name].isNull()) for name in domain.TRANSACTION_COLUMNS
    ]
    checks += [
        ("bad_timestamp", c["timestamp"].isNotNull() & ts.isNull()),
        ("negative_amount", c["transaction_amount"] < 0),
        ("risk_score_out_of_range", (c["risk_score"] < 0) | (c["risk_score"] > 1)),
    ]
    checks += [(f"bad_{flag}", ~c[flag].isin(0, 1)) for flag in domain.FLAG_COLUMNS]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    if "_unreadable" in raw.columns:
        reasons = F.concat(reasons, F.transform("_unreadable", lambda name: F.concat(F.lit("unreadable_"), name)))

    typed = {
        **{name: text[name] for name in _TEXT_COLUMNS},
        "timestamp": ts,
        **{name: _money(c[name]) for name in domain.MONEY_COLUMNS},
        **{name: (c[name] == 1) for name in domain.FLAG_COLUMNS},
        "card_age": c["card_age"],
        "risk_score": c["risk_score"],
        "daily_transaction_count": c["daily_transaction_count"],
        "avg_transaction_amount_7d": c["avg_transaction_amount_7d"],
        "failed_transaction_count_7d": c["failed_transaction_count_7d"],
    }
    extra = [F.col(x) for x in ORDER_COLUMNS if x in raw.columns]
    return raw.select(
        *[typed[name].alias(name) for name in domain.TRANSACTION_COLUMNS],
        *extra,
        reasons.alias("_reasons"),
    )


def split_valid(canonical: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reasons`` text column)."""
    valid = canonical.filter(F.size("_reasons") == 0).drop("_reasons")
    quarantine = canonical.filter(F.size("_reasons") > 0).withColumn(
        "reasons", F.array_join("_reasons", ",")
    ).drop("_reasons")
    return valid, quarantine


def latest_per_transaction(valid: DataFrame) -> DataFrame:
    """One row per transaction id: its last valid row in file order."""
    return keep_one(valid, ["transaction_id"], list(ORDER_COLUMNS), largest=True).drop(*ORDER_COLUMNS)


def validated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated transaction table, computed from the raw file.

    Few ids occur more than once. They are found by a hash of the id, and only their
    rows are shuffled; all others are validated where they are read. If many ids
    repeat, all rows are shuffled.
    """
    raw = read_txn_file_ordered(spark, data_dir)
    keyed = raw.withColumn("transaction_id", strip_space(F.col("transaction_id"))).withColumn(
        "_hash", F.xxhash64("transaction_id")
    )
    repeated = storage.materialized(
        keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash")
    )

    def valid(rows: DataFrame) -> DataFrame:
        return split_valid(canonicalize(rows, id_trimmed=True))[0]

    if repeated.count() > MANY_REPEATED:
        return latest_per_transaction(valid(keyed.repartition("transaction_id")))
    single = valid(keyed.join(F.broadcast(repeated), "_hash", "left_anti")).drop(*ORDER_COLUMNS)
    several = valid(keyed.join(F.broadcast(repeated), "_hash", "left_semi").repartition("transaction_id"))
    return single.unionByName(latest_per_transaction(several))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    _, quarantine = split_valid(canonicalize(read_txn_file_ordered(spark, data_dir)))
    return quarantine


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    return storage.input_fingerprint(spark, [table_path(data_dir, "txn_file")], "validate-v1")


def _stored(spark: SparkSession, data_dir: str, reload: bool = False) -> tuple[DataFrame, DataFrame]:
    """The validated table and the quarantine from storage, written first if needed."""
    base = storage.job_folder(spark, "validated", _fingerprint(spark, data_dir))
    folder = storage.open_version(spark, base, reload=reload)
    quarantine = storage.ensure_published(spark, f"{folder}/quarantine", lambda: quarantined_rows(spark, data_dir))
    valid = storage.ensure_published(spark, f"{folder}/transactions", lambda: validated_transactions(spark, data_dir))
    storage.complete_version(spark, folder)
    return valid, quarantine


def stored_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated table from storage, written first if this input has none.

    Downstream jobs read it instead of re-validating the raw file.
    """
    return _stored(spark, data_dir)[0]


def transaction_file_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw transaction file, writing the validated table and the
    quarantine of invalid rows (with reasons); returns the validated table."""
    return _stored(spark, data_dir, reload=True)[0]


def validate_csv(spark: SparkSession, path: str) -> DataFrame:
    """Validate a CSV delivery of the transaction file by the same rules, writing the
    validated table and the quarantine; returns the validated table.

    Headers may have capitals, spaces and any order. A field that its column's type
    can't hold makes the row invalid. A bad header fails before anything is written.
    """
    valid, quarantine = split_valid(canonicalize(read_csv(spark, path, TXN_FILE)))
    base = storage.job_folder(spark, "validated_csv", storage.input_fingerprint(spark, [path], "csv"))
    folder = storage.open_version(spark, base, reload=True)
    storage.ensure_published(spark, f"{folder}/quarantine", lambda: quarantine)
    out = storage.ensure_published(spark, f"{folder}/transactions", lambda: latest_per_transaction(valid))
    storage.complete_version(spark, folder)
    return out


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw rows per broken rule (a row breaking several rules counts
    under each), from the stored quarantine."""
    quarantine = _stored(spark, data_dir)[1]
    return (
        quarantine.select(F.explode(F.split("reasons", ",")).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Reference SQL (DuckDB dialect) of the validated table, reading the raw file in
# its stored row order; it states the same rules as canonicalize() above.
VALIDATED_TRANSACTIONS_SQL = r"""
WITH raw AS (
  SELECT row_number() OVER () AS pos, * FROM txn_file
),
stripped AS (
  SELECT pos,
    regexp_replace(transaction_id, '^[\s\p{Z}\x0b]+|[\s\p{Z}\x0b]+$', '', 'g') AS transaction_id,
    regexp_replace(user_id, '^[\s\p{Z}\x0b]+|[\s\p{Z}\x0b]+$', '', 'g') AS user_id,
    transaction_amount, account_balance, transaction_distance, risk_score, card_age,
    daily_transaction_count, avg_transaction_amount_7d, failed_transaction_count_7d,
    ip_address_flag, is_weekend, fraud_label, previous_fraudulent_activity,
    regexp_replace(timestamp, '^[\s\p{Z}\x0b]+|[\s\p{Z}\x0b]+$', '', 'g') AS ts_text,
    regexp_replace(transaction_type, '^[\s\p{Z}\x0b]+|[\s\p{Z}\x0b]+$', '', 'g') AS transaction_type,
    regexp_replace(device_type, '^[\s\p{Z}\x0b]+|[\s\p{Z}\x0b]+$', '', 'g') AS device_type,
    regexp_replace(location, '^[\s\p{Z}\x0b]+|[\s\p{Z}\x0b]+$', '', 'g') AS location,
    regexp_replace(merchant_category, '^[\s\p{Z}\x0b]+|[\s\p{Z}\x0b]+$', '', 'g') AS merchant_category,
    regexp_replace(card_type, '^[\s\p{Z}\x0b]+|[\s\p{Z}\x0b]+$', '', 'g') AS card_type,
    regexp_replace(authentication_method, '^[\s\p{Z}\x0b]+|[\s\p{Z}\x0b]+$', '', 'g') AS authentication_method,
    timestamp IS NULL AS ts_missing
  FROM raw
),
typed AS (
  SELECT pos, transaction_id, user_id,
    round_even(transaction_amount::DECIMAL(38, 10), 2)::DECIMAL(20, 2) AS transaction_amount,
    CASE lower(transaction_type) WHEN 'pos' THEN 'POS' WHEN 'online' THEN 'Online'
      WHEN 'atm withdrawal' THEN 'ATM Withdrawal' WHEN 'bank transfer' THEN 'Bank Transfer'
      ELSE transaction_type END AS transaction_type,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
      THEN try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS timestamp,
    round_even(account_balance::DECIMAL(38, 10), 2)::DECIMAL(20, 2) AS account_balance,
    CASE lower(device_type) WHEN 'mobile' THEN 'Mobile' WHEN 'laptop' THEN 'Laptop'
      WHEN 'tablet' THEN 'Tablet' ELSE device_type END AS device_type,
    ip_address_flag = 1 AS ip_address_flag,
    CASE lower(location) WHEN 'sydney' THEN 'Sydney' WHEN 'melbourne' THEN 'Melbourne'
      WHEN 'mumbai' THEN 'Mumbai' WHEN 'delhi' THEN 'Delhi' WHEN 'bangalore' THEN 'Bangalore'
      WHEN 'hyderabad' THEN 'Hyderabad' WHEN 'pune' THEN 'Pune' WHEN 'tokio' THEN 'Tokio'
      WHEN 'tokyo' THEN 'Tokio' WHEN 'nagoya' THEN 'Nagoya' WHEN 'london' THEN 'London'
      WHEN 'birmingham' THEN 'Birmingham' WHEN 'new york' THEN 'New York'
      WHEN 'los angeles' THEN 'Los Angeles' WHEN 'chicago' THEN 'Chicago'
      WHEN 'houston' THEN 'Houston' WHEN 'san francisco' THEN 'San Francisco'
      ELSE location END AS location,
    CASE lower(merchant_category) WHEN 'clothing' THEN 'Clothing' WHEN 'electronics' THEN 'Electronics'
      WHEN 'groceries' THEN 'Groceries' WHEN 'restaurants' THEN 'Restaurants' WHEN 'travel' THEN 'Travel'
      ELSE merchant_category END AS merchant_category,
    CASE lower(card_type) WHEN 'credit' THEN 'Credit' WHEN 'debit' THEN 'Debit'
      WHEN 'prepaid' THEN 'Prepaid' WHEN 'charge' THEN 'Charge' ELSE card_type END AS card_type,
    card_age,
    CASE lower(authentication_method) WHEN 'biometric' THEN 'Biometric' WHEN 'otp' THEN 'OTP'
      WHEN 'password' THEN 'Password' WHEN 'pin' THEN 'PIN' ELSE authentication_method END AS authentication_method,
    round_even(transaction_distance::DECIMAL(38, 10), 2)::DECIMAL(20, 2) AS transaction_distance,
    risk_score,
    is_weekend = 1 AS is_weekend,
    fraud_label = 1 AS fraud_label,
    daily_transaction_count, avg_transaction_amount_7d, failed_transaction_count_7d,
    previous_fraudulent_activity = 1 AS previous_fraudulent_activity,
    (transaction_id IS NOT NULL AND user_id IS NOT NULL AND transaction_amount IS NOT NULL
      AND transaction_type IS NOT NULL AND NOT ts_missing AND account_balance IS NOT NULL
      AND device_type IS NOT NULL AND ip_address_flag IS NOT NULL AND location IS NOT NULL
      AND merchant_category IS NOT NULL AND card_type IS NOT NULL AND card_age IS NOT NULL
      AND authentication_method IS NOT NULL AND transaction_distance IS NOT NULL
      AND risk_score IS NOT NULL AND is_weekend IS NOT NULL AND fraud_label IS NOT NULL
      AND daily_transaction_count IS NOT NULL AND avg_transaction_amount_7d IS NOT NULL
      AND failed_transaction_count_7d IS NOT NULL AND previous_fraudulent_activity IS NOT NULL
      AND transaction_amount >= 0 AND risk_score BETWEEN 0 AND 1
      AND ip_address_flag IN (0, 1) AND is_weekend IN (0, 1) AND fraud_label IN (0, 1)
      AND previous_fraudulent_activity IN (0, 1)) AS complete
  FROM stripped
)
SELECT transaction_id, user_id, transaction_amount, transaction_type, timestamp, account_balance,
       device_type, ip_address_flag, location, merchant_category, card_type, card_age,
       authentication_method, transaction_distance, risk_score, is_weekend, fraud_label,
       daily_transaction_count, avg_transaction_amount_7d, failed_transaction_count_7d,
       previous_fraudulent_activity
FROM typed
WHERE complete AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY pos DESC) = 1
"""
