"""The star schema: six dimensions and the transaction fact.

Dimensions merge the database export with the validated transaction file, with
the database row winning where both describe the same thing. Facts carry the
surrogate key of every dimension, resolved by source id for database rows and by
value for file rows. Each stored table is built once and published atomically, so
a load that stops partway resumes where it stopped and a rerun changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart import domain
from fraudmart.functions.bands import (
    authentication_class,
    balance_band,
    card_age_band,
    merchant_type,
    population_band,
)
from fraudmart.functions.text import title_case
from fraudmart.operators.keys import with_dense_key
from fraudmart.operators.survivor import keep_one
from fraudmart.plans.validate import MONEY, stored_validated
from fraudmart.sources import storage
from fraudmart.sources.tables import DATABASE_TABLES, read_database, table_path

DEFAULT_AS_OF = "2025-01-01 00:00:00"

DIMENSIONS = (
    "dim_card",
    "dim_location",
    "dim_authentication",
    "dim_merchant",
    "dim_time",
    "dim_risk_flags",
)
STAR_TABLES = (*DIMENSIONS, "fact_transaction")

FACT_COLUMNS = (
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
    "time_tk",
    "card_tk",
    "location_tk",
    "authentication_tk",
    "merchant_tk",
    "risk_flags_tk",
)

_DB, _FILE = 0, 1


def _as_of(as_of: str | datetime) -> Column:
    text = as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def _validity(as_of: str | datetime) -> list[Column]:
    return [_as_of(as_of).alias("date_from"), F.lit(None).cast("timestamp_ntz").alias("date_to")]


# ---------------------------------------------------------------- dimensions
#
# Every dimension can continue a stored one: members that ``stored`` has are left
# out, and keys go on above its highest.


def _keyed(
    members: DataFrame,
    identity: Sequence[str],
    order: Sequence[Column],
    key: str,
    stored: DataFrame | None,
    *,
    bounded: bool = False,
    keep: Column | None = None,
) -> DataFrame:
    """Number members in ``order``. ``identity`` tells them apart, null being a value."""
    if stored is None:
        return with_dense_key(members, order, key, bounded=bounded, keep=keep)
    known = stored.select(*[F.col(c).alias(f"_{c}") for c in identity])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in identity])
    highest = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    new = with_dense_key(members.join(known, same, "left_anti"), order, key, bounded=bounded, keep=keep)
    return new.withColumn(key, F.col(key) + highest)


def card_members(
    db_card: DataFrame, db_user: DataFrame, valid: DataFrame, as_of: str | datetime, stored: DataFrame | None = None
) -> DataFrame:
    """One row per (card type, user, exact age): database cards (owner resolved
    through the user table, null when absent) beat file cards, then the lowest
    card id wins. Keys follow card type, user, card id and age, nulls first.

    Has the columns of the card dimension and ``card_age``, by which a later
    delivery finds the cards that are already stored."""
    users = db_user.select(F.col("id").alias("_uid"))
    database = (
        db_card.join(users, db_card["user_fk"] == users["_uid"], "left")
        .select(
            F.col("id").alias("card_id"),
            "card_type",
            "card_age",
            F.col("_uid").alias("user_id"),
            F.lit(_DB).alias("_src"),
        )
    )
    from_file = valid.select("card_type", "card_age", "user_id").distinct().select(
        F.lit(None).cast("string").alias("card_id"), "card_type", "card_age", "user_id", F.lit(_FILE).alias("_src")
    )
    cards = keep_one(database.unionByName(from_file), ["card_type", "user_id", "card_age"], ["_src", "card_id"])
    order = [F.col(c).asc_nulls_first() for c in ("card_type", "user_id", "card_id", "card_age")]
    keyed = _keyed(cards, ["card_type", "user_id", "card_age"], order, "card_tk", stored)
    return keyed.select(
        "card_tk",
        "card_id",
        "card_type",
        card_age_band(F.col("card_age")).alias("card_age_category"),
        *_validity(as_of),
        "user_id",
        "card_age",
    )


def dim_card(db_card: DataFrame, db_user: DataFrame, valid: DataFrame, as_of: str | datetime) -> DataFrame:
    """The card dimension; see :func:`card_members`."""
    return card_members(db_card, db_user, valid, as_of).drop("card_age")


def dim_location(db_location: DataFrame, db_state: DataFrame, valid: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Database cities with country and population band, plus cities seen only
    in the file with country and band Unknown; keyed by country, then city."""
    states = db_state.select(F.col("id").alias("_sid"), F.col("name").alias("_state"))
    database = (
        db_location.filter(F.col("name").isNotNull())
        .join(states, db_location["state_fk"] == states["_sid"], "left")
        .select(
            F.col("id").alias("location_id"),
            title_case(F.col("name")).alias("city"),
            population_band(F.col("population")).alias("population_category"),
            F.coalesce(F.col("_state"), F.lit(domain.UNKNOWN)).alias("state"),
            F.lit(_DB).alias("_src"),
        )
    )
    from_file = valid.select(title_case(F.col("location")).alias("city")).distinct().select(
        F.lit(None).cast("long").alias("location_id"),
        "city",
        F.lit(domain.UNKNOWN).alias("population_category"),
        F.lit(domain.UNKNOWN).alias("state"),
        F.lit(_FILE).alias("_src"),
    )
    cities = keep_one(database.unionByName(from_file), ["city"], ["_src", "location_id"])
    keyed = _keyed(cities, ["city"], [F.col("state"), F.col("city")], "location_tk", stored, bounded=True)
    return keyed.select("location_tk", "location_id", "city", "population_category", "state")


def _category_dimension(
    db_lookup: DataFrame,
    db_column: str,
    valid: DataFrame,
    file_column: str,
    id_name: str,
    value_name: str,
) -> DataFrame:
    database = db_lookup.select(
        F.col("id").alias(id_name), title_case(F.col(db_column)).alias(value_name), F.lit(_DB).alias("_src")
    )
    from_file = valid.select(title_case(F.col(file_column)).alias(value_name)).distinct().select(
        F.lit(None).cast("long").alias(id_name), value_name, F.lit(_FILE).alias("_src")
    )
    return keep_one(database.unionByName(from_file), [value_name], ["_src", id_name])


def dim_authentication(
    db_authentication: DataFrame, valid: DataFrame, as_of: str | datetime, stored: DataFrame | None = None
) -> DataFrame:
    """Title-cased methods from both sources, classed Secure, Insecure or Unknown."""
    methods = _category_dimension(
        db_authentication, "authentication_method", valid, "authentication_method",
        "authentication_id", "authentication_method",
    )
    keyed = _keyed(
        methods, ["authentication_method"], [F.col("authentication_method")], "authentication_tk", stored, bounded=True
    )
    return keyed.select(
        "authentication_tk",
        "authentication_id",
        "authentication_method",
        authentication_class(F.col("authentication_method")).alias("authentication_method_category"),
        *_validity(as_of),
    )


def dim_merchant(db_merchant: DataFrame, valid: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Title-cased categories from both sources, classed by merchant type."""
    categories = _category_dimension(
        db_merchant, "merchant_category", valid, "merchant_category", "merchant_id", "merchant_category"
    )
    keyed = _keyed(
        categories, ["merchant_category"], [F.col("merchant_category")], "merchant_tk", stored, bounded=True
    )
    return keyed.select(
        "merchant_tk", "merchant_id", "merchant_category", merchant_type(F.col("merchant_category")).alias("merchant_type")
    )


def _hour_parts(ts: Column) -> list[Column]:
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
    ]


_TIME_KEY = ("year", "month", "day", "hour", "is_weekend")
_FLAG_KEY = ("ip_address_flag", "previous_fraudulent_activity")


def dim_time(db_transaction: DataFrame, valid: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per observed calendar hour and reported weekend flag."""
    hours = (
        db_transaction.select(*_hour_parts(F.col("timestamp")), "is_weekend")
        .unionByName(valid.select(*_hour_parts(F.col("timestamp")), "is_weekend"))
        .distinct()
    )
    return _keyed(hours, _TIME_KEY, [F.col(c) for c in _TIME_KEY], "time_tk", stored, bounded=True).select(
        "time_tk", *_TIME_KEY
    )


def dim_risk_flags(db_transaction: DataFrame, valid: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Observed pairs of IP flag and prior-fraud flag (a junk dimension)."""
    pairs = db_transaction.select(*_FLAG_KEY).unionByName(valid.select(*_FLAG_KEY)).distinct()
    return _keyed(pairs, _FLAG_KEY, [F.col(c) for c in _FLAG_KEY], "risk_flags_tk", stored, bounded=True).select(
        "risk_flags_tk", *_FLAG_KEY
    )


# ---------------------------------------------------------------------- facts


def _measures(df: DataFrame, id_column: str) -> list[Column]:
    return [
        F.col(id_column).alias("transaction_id"),
        F.col("transaction_amount").cast(MONEY).alias("transaction_amount"),
        F.col("daily_transaction_count"),
        F.round(F.col("avg_transaction_amount_7d"), 2).cast(MONEY).alias("avg_transaction_amount_7d"),
        F.col("failed_transaction_count_7d"),
        F.col("transaction_distance").cast(MONEY).alias("transaction_distance"),
        F.col("risk_score"),
        F.col("fraud_label"),
        balance_band(F.col("account_balance")).alias("account_balance_category"),
        F.col("transaction_type"),
    ]


def _time_and_flags(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Attach time_tk and risk_flags_tk by value. The flag dimension holds at
    most four rows, so it is broadcast; the time dimension is left to the
    planner's size checks."""
    time_dim = dims["dim_time"].select("time_tk", *_TIME_KEY)
    flags = F.broadcast(dims["dim_risk_flags"].select("risk_flags_tk", *_FLAG_KEY))
    with_parts = rows.select("*", *_hour_parts(F.col("timestamp")))
    return (
        with_parts.join(time_dim, list(_TIME_KEY), "left")
        .join(flags, list(_FLAG_KEY), "left")
    )


def fact_from_relational(db_transaction: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of database transactions, keys resolved by source id."""
    cards = dims["dim_card"].select(F.col("card_id").alias("_card_id"), "card_tk")
    locations = dims["dim_location"].select(F.col("location_id").alias("_location_id"), "location_tk")
    methods = dims["dim_authentication"].select(
        F.col("authentication_id").alias("_authentication_id"), "authentication_tk"
    )
    merchants = dims["dim_merchant"].select(F.col("merchant_id").alias("_merchant_id"), "merchant_tk")
    rows = (
        _time_and_flags(db_transaction, dims)
        .join(locations, F.col("location_fk") == F.col("_location_id"), "left")
        .join(methods, F.col("authentication_fk") == F.col("_authentication_id"), "left")
        .join(merchants, F.col("merchant_fk") == F.col("_merchant_id"), "left")
        .join(cards, F.col("card_fk") == F.col("_card_id"), "left")
    )
    return rows.select(*_measures(rows, "id"), *FACT_COLUMNS[10:])


def fact_from_flat(valid: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of validated file transactions, keys resolved by value; the
    card is the lowest key of the same type and user in the row's age band."""
    cards = (
        dims["dim_card"]
        .groupBy(
            F.col("card_type").alias("_card_type"),
            F.col("user_id").alias("_user_id"),
            F.col("card_age_category").alias("_band"),
        )
        .agg(F.min("card_tk").alias("card_tk"))
    )
    locations = dims["dim_location"].select(F.col("city").alias("_city"), "location_tk")
    methods = dims["dim_authentication"].select(F.col("authentication_method").alias("_method"), "authentication_tk")
    merchants = dims["dim_merchant"].select(F.col("merchant_category").alias("_category"), "merchant_tk")
    rows = (
        _time_and_flags(valid, dims)
        .join(locations, title_case(F.col("location")) == F.col("_city"), "left")
        .join(methods, title_case(F.col("authentication_method")) == F.col("_method"), "left")
        .join(merchants, title_case(F.col("merchant_category")) == F.col("_category"), "left")
        .join(
            cards,
            (F.col("card_type") == F.col("_card_type"))
            & (F.col("user_id") == F.col("_user_id"))
            & (card_age_band(F.col("card_age")) == F.col("_band")),
            "left",
        )
    )
    return rows.select(*_measures(rows, "transaction_id"), *FACT_COLUMNS[10:])


def fact_transaction(relational: DataFrame, flat: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per transaction id, the database row kept whole when both
    sources hold the id; keys follow the id text in binary order. With ``stored``,
    transactions that it has are left out, and keys go on above its highest."""
    merged = relational.withColumn("_src", F.lit(_DB)).unionByName(flat.withColumn("_src", F.lit(_FILE)))
    first_source = F.col("_src") == F.min("_src").over(Window.partitionBy("transaction_id"))
    keyed = _keyed(merged, ["transaction_id"], [F.col("transaction_id")], "transaction_tk", stored, keep=first_source)
    return keyed.select("transaction_tk", *FACT_COLUMNS)


# ------------------------------------------------------------------ the load


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop after a number of tables (failure drills)."""


def _star_folder(spark: SparkSession, data_dir: str, as_of: str | datetime) -> str:
    inputs = [table_path(data_dir, name) for name in (*DATABASE_TABLES, "txn_file")]
    fingerprint = storage.input_fingerprint(spark, inputs, "star-v1", str(as_of))
    return storage.job_folder(spark, "star", fingerprint)


def load_star(
    spark: SparkSession,
    data_dir: str,
    as_of: str | datetime = DEFAULT_AS_OF,
    *,
    reload: bool = False,
    stop_after: int | None = None,
) -> dict[str, DataFrame]:
    """Build and store the seven star tables; return them read back from storage.

    Dimensions are written first and the fact is built from the stored
    dimensions, so stored and referenced keys always agree. A star that is already
    loaded is read as it is; with ``reload``, all tables are built anew and replace
    it once they are complete. A load that was stopped is continued.
    ``stop_after`` stops the load after that many dimensions.
    """
    folder = storage.open_version(spark, _star_folder(spark, data_dir, as_of), reload=reload)
    db = read_database(spark, data_dir)
    valid = stored_validated(spark, data_dir)
    builders = {
        "dim_card": lambda: dim_card(db["db_card"], db["db_user"], valid, as_of),
        "dim_location": lambda: dim_location(db["db_location"], db["db_state"], valid),
        "dim_authentication": lambda: dim_authentication(db["db_authentication"], valid, as_of),
        "dim_merchant": lambda: dim_merchant(db["db_merchant"], valid),
        "dim_time": lambda: dim_time(db["db_transaction"], valid),
        "dim_risk_flags": lambda: dim_risk_flags(db["db_transaction"], valid),
        "fact_transaction": lambda: fact_transaction(
            fact_from_relational(db["db_transaction"], star), fact_from_flat(valid, star)
        ),
    }
    star: dict[str, DataFrame] = {}
    # The dimensions do not depend on each other: build them concurrently,
    # so small dimension jobs share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        built = pool.map(
            lambda name: (name, storage.ensure_published(spark, f"{folder}/{name}", builders[name])),
            DIMENSIONS[:stop_after],
        )
        star.update(dict(built))
    if stop_after is not None:
        raise LoadInterrupted(f"load stopped after {stop_after} dimensions")
    star["fact_transaction"] = storage.ensure_published(spark, f"{folder}/fact_transaction", builders["fact_transaction"])
    storage.complete_version(spark, folder)
    return {name: star[name] for name in STAR_TABLES}


def star_row_counts(star: dict[str, DataFrame]) -> DataFrame:
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in star.items()
    ]
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out


def check_fact_keys(star: dict[str, DataFrame]) -> None:
    """The fact's keys must run 1..N without repeats."""
    row = star["fact_transaction"].agg(
        F.count("transaction_tk").alias("rows"),
        F.count_distinct("transaction_tk").alias("keys"),
        F.coalesce(F.max("transaction_tk"), F.lit(0)).alias("top"),
    ).first()
    if not row["rows"] == row["keys"] == row["top"]:
        raise AssertionError(f"fact_transaction keys are not dense: {row.asDict()}")


def _checked_counts(
    spark: SparkSession, data_dir: str, star: dict[str, DataFrame], as_of: str | datetime
) -> DataFrame:
    """Check the fact's keys and the rows written to every table against its sources,
    and report the rows written. They were counted during the load, so that no stored
    table is read to count it."""
    check_fact_keys(star)
    folder = storage.open_version(spark, _star_folder(spark, data_dir, as_of))
    written = {name: storage.stored_rows(spark, f"{folder}/{name}") for name in STAR_TABLES}
    expected = expected_star_counts(spark, data_dir)
    failed = {name: (written[name], n) for name, n in expected.items() if written[name] != n}
    if failed:
        raise AssertionError(f"stored and expected rows differ: {failed}")
    return spark.createDataFrame(list(written.items()), "table_name string, rows bigint")


def warehouse_etl(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build the star anew, replace the stored one and check it."""
    return _checked_counts(spark, data_dir, load_star(spark, data_dir, as_of, reload=True), as_of)


def warehouse_etl_restart(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Finish a star load that stopped partway, keeping its committed tables, and
    check it. A load is stopped after its first dimensions here, so that there is
    always one to finish."""
    try:
        load_star(spark, data_dir, as_of, reload=True, stop_after=3)
    except LoadInterrupted:
        pass
    return _checked_counts(spark, data_dir, load_star(spark, data_dir, as_of, reload=True), as_of)


def star_row_count_check(star: dict[str, DataFrame], expected: dict[str, int]) -> DataFrame:
    """Compare stored row counts with the caller's expectations."""
    spark = next(iter(star.values())).sparkSession if star else None
    expectations = spark.createDataFrame(
        [(name, int(n)) for name, n in expected.items()], "table_name string, expected bigint"
    )
    actual = star_row_counts(star) if star else None
    joined = expectations.join(actual.withColumnRenamed("rows", "actual"), "table_name", "left")
    return joined.select(
        "table_name",
        "expected",
        "actual",
        F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)).alias("ok"),
    )


# -------------------------------------------------------------- single tables


def _parts(spark: SparkSession, data_dir: str):
    return read_database(spark, data_dir), stored_validated(spark, data_dir)


def dim_card_job(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    db, valid = _parts(spark, data_dir)
    return dim_card(db["db_card"], db["db_user"], valid, as_of)


def dim_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db, valid = _parts(spark, data_dir)
    return dim_location(db["db_location"], db["db_state"], valid)


def dim_authentication_job(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    db, valid = _parts(spark, data_dir)
    return dim_authentication(db["db_authentication"], valid, as_of)


def dim_merchant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db, valid = _parts(spark, data_dir)
    return dim_merchant(db["db_merchant"], valid)


def dim_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db, valid = _parts(spark, data_dir)
    return dim_time(db["db_transaction"], valid)


def dim_risk_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db, valid = _parts(spark, data_dir)
    return dim_risk_flags(db["db_transaction"], valid)


def fact_from_relational_job(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    star = load_star(spark, data_dir, as_of)
    return fact_from_relational(read_database(spark, data_dir)["db_transaction"], star)


def fact_from_flat_job(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    star = load_star(spark, data_dir, as_of)
    return fact_from_flat(stored_validated(spark, data_dir), star)


def fact_transaction_job(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    return load_star(spark, data_dir, as_of)["fact_transaction"]


def expected_star_counts(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Row counts the star must have, counted straight from the sources by
    distinct natural key, independently of how the tables are built."""
    db, valid = _parts(spark, data_dir)
    txn = db["db_transaction"]
    users = db["db_user"].select(F.col("id").alias("_uid"))
    cards = (
        db["db_card"].join(users, F.col("user_fk") == F.col("_uid"), "left")
        .select("card_type", F.col("_uid").alias("user_id"), "card_age")
        .unionByName(valid.select("card_type", "user_id", "card_age"))
    )
    cities = (
        db["db_location"].filter(F.col("name").isNotNull()).select(title_case(F.col("name")).alias("v"))
        .unionByName(valid.select(title_case(F.col("location")).alias("v")))
    )
    methods = db["db_authentication"].select(title_case(F.col("authentication_method")).alias("v")).unionByName(
        valid.select(title_case(F.col("authentication_method")).alias("v"))
    )
    categories = db["db_merchant"].select(title_case(F.col("merchant_category")).alias("v")).unionByName(
        valid.select(title_case(F.col("merchant_category")).alias("v"))
    )
    hours = txn.select(*_hour_parts(F.col("timestamp")), "is_weekend").unionByName(
        valid.select(*_hour_parts(F.col("timestamp")), "is_weekend")
    )
    flags = txn.select(*_FLAG_KEY).unionByName(valid.select(*_FLAG_KEY))
    ids = txn.select(F.col("id").alias("transaction_id")).unionByName(valid.select("transaction_id"))
    keys = {
        "dim_card": cards,
        "dim_location": cities,
        "dim_authentication": methods,
        "dim_merchant": categories,
        "dim_time": hours,
        "dim_risk_flags": flags,
        "fact_transaction": ids,
    }
    # Distinct counts treat null as a value, as the dimensions do; the seven
    # counts are independent jobs and run concurrently.
    with ThreadPoolExecutor(max_workers=len(keys)) as pool:
        return dict(pool.map(lambda item: (item[0], item[1].distinct().count()), keys.items()))


def star_row_count_check_job(
    spark: SparkSession, data_dir: str, expected: dict[str, int] | None = None
) -> DataFrame:
    """Check stored star tables against ``expected`` (table name to row count), by
    default the row counts that their sources imply."""
    star = load_star(spark, data_dir)
    return star_row_count_check(star, expected_star_counts(spark, data_dir) if expected is None else expected)


def export_star_jdbc(star: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> None:
    """Copy the stored star to a database over JDBC, dimensions before the fact.
    Each table is replaced, so a full reload never appends duplicates."""
    from fraudmart.sources.files import write_jdbc

    for name in STAR_TABLES:
        write_jdbc(star[name], url, name, {**(properties or {}), "truncate": "true"}, mode="overwrite")


# Reference SQL (DuckDB dialect) of the two value-keyed dimensions, with the
# validated table as a CTE.
def _with_validated(body: str) -> str:
    from fraudmart.plans.validate import VALIDATED_TRANSACTIONS_SQL

    return f"WITH validated_transactions AS ({VALIDATED_TRANSACTIONS_SQL})\n{body}"


DIM_TIME_SQL = _with_validated("""
SELECT row_number() OVER (ORDER BY year, month, day, hour, is_weekend) AS time_tk, year, month, day, hour, is_weekend
FROM (
  SELECT DISTINCT year(timestamp)::INT AS year, month(timestamp)::INT AS month, day(timestamp)::INT AS day,
         hour(timestamp)::INT AS hour, is_weekend
  FROM (SELECT timestamp, is_weekend FROM db_transaction
        UNION ALL SELECT timestamp, is_weekend FROM validated_transactions))
""")

DIM_RISK_FLAGS_SQL = _with_validated("""
SELECT row_number() OVER (ORDER BY ip_address_flag, previous_fraudulent_activity) AS risk_flags_tk,
       ip_address_flag, previous_fraudulent_activity
FROM (
  SELECT DISTINCT ip_address_flag, previous_fraudulent_activity
  FROM (SELECT ip_address_flag, previous_fraudulent_activity FROM db_transaction
        UNION ALL SELECT ip_address_flag, previous_fraudulent_activity FROM validated_transactions))
""")
