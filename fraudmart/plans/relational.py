"""The normalized relational store: eight tables built from validated transactions.

Lookups get generated ids in order of first appearance (each value's lowest
transaction id), users get seeded attributes, cards a composite id, and
transactions foreign keys into all of them. Rows whose city is not one of the
known cities are set aside as rejects. The store can be flattened back into flat
rows and reconciled with what was loaded.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart import domain
from fraudmart.functions.seeded import pick_index
from fraudmart.operators import reconcile as rc
from fraudmart.operators.keys import with_dense_key
from fraudmart.plans.validate import VALIDATED_TRANSACTIONS_SQL, stored_validated
from fraudmart.sources import storage
from fraudmart.sources.pages import extract_city_populations, latest_populations
from fraudmart.sources.tables import SCHEMAS, read_database, read_table, table_path

SEED = 42
STORE_TABLES = ("state", "location", "user", "card", "device", "authentication", "merchant", "transaction")

_LOOKUPS = (
    ("device", "device_type"),
    ("authentication", "authentication_method"),
    ("merchant", "merchant_category"),
)

# Store tables share the export's declared layout, table by table.
_STORE_SCHEMAS = {
    "state": SCHEMAS["db_state"],
    "location": SCHEMAS["db_location"],
    "user": SCHEMAS["db_user"],
    "card": SCHEMAS["db_card"],
    "device": SCHEMAS["db_device"],
    "authentication": SCHEMAS["db_authentication"],
    "merchant": SCHEMAS["db_merchant"],
    "transaction": SCHEMAS["db_transaction"],
}


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = _STORE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _known_city(col: Column) -> Column:
    return col.isin(*domain.CITIES)


def _first_seen_ids(values: DataFrame, value: str) -> DataFrame:
    """Ids 1..k in order of each value's lowest transaction id (binary text)."""
    first = values.groupBy(value).agg(F.min("transaction_id").alias("_first"))
    return with_dense_key(first, [F.col("_first"), F.col(value)], "id", bounded=True).drop("_first")


# -------------------------------------------------------------- normalization


def normalize_lookups(valid: DataFrame) -> dict[str, DataFrame]:
    """Device, authentication and merchant lookups with generated ids."""
    return {
        table: _first_seen_ids(valid.select("transaction_id", column), column).select("id", column)
        for table, column in _LOOKUPS
    }


def lookups_table(lookups: dict[str, DataFrame]) -> DataFrame:
    parts = [
        lookups[table].select(F.lit(table).alias("table_name"), "id", F.col(column).alias("value"))
        for table, column in _LOOKUPS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def normalize_users(valid: DataFrame, seed: int = SEED) -> DataFrame:
    """Distinct users with an age of 18..80 and a gender drawn from the user id."""
    users = valid.select(F.col("user_id").alias("id")).distinct()
    gender = F.when(pick_index(seed, "gender", 2, F.col("id")) == 0, "Male").otherwise("Female")
    return users.select(
        "id", (F.lit(18) + pick_index(seed, "age", 63, F.col("id"))).cast("int").alias("age"), gender.alias("gender")
    )


def card_id(user: Column, card_type: Column, card_age: Column) -> Column:
    """Composite card id: user, card type and age joined by underscores."""
    return F.concat(user, F.lit("_"), card_type, F.lit("_"), card_age.cast("string"))


def normalize_cards(valid: DataFrame) -> DataFrame:
    cards = valid.select("user_id", "card_type", "card_age").distinct()
    return cards.select(
        card_id(F.col("user_id"), F.col("card_type"), F.col("card_age")).alias("id"),
        "card_type",
        "card_age",
        F.col("user_id").alias("user_fk"),
    )


def normalize_states(spark: SparkSession) -> DataFrame:
    """The five countries, ids in listed order."""
    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(domain.COUNTRIES)], "id bigint, name string"
    )


def city_countries(spark: SparkSession) -> DataFrame:
    """The sixteen known cities with their country."""
    return spark.createDataFrame(list(domain.CITY_COUNTRY.items()), "city string, country string")


def normalize_locations(valid: DataFrame, populations: DataFrame, states: DataFrame) -> DataFrame:
    """Known cities seen in the file, ids by first appearance, with country key
    and the latest extracted population (0 when no page lists the city)."""
    spark = valid.sparkSession
    seen = _first_seen_ids(valid.filter(_known_city(F.col("location"))).select("transaction_id", "location"), "location")
    countries = city_countries(spark).join(states.select(F.col("id").alias("state_fk"), F.col("name").alias("country")), "country")
    latest = latest_populations(populations)
    return (
        seen.join(countries, seen["location"] == countries["city"], "left")
        .join(latest, F.lower(seen["location"]) == latest["city_key"], "left")
        .select(
            "id",
            F.col("location").alias("name"),
            F.coalesce(F.col("population"), F.lit(0)).cast("long").alias("population"),
            "state_fk",
        )
    )


def normalize_transactions(valid: DataFrame, lookups: dict[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Transactions in known cities with foreign keys replacing descriptive columns."""
    rows = valid.filter(_known_city(F.col("location")))
    for table, column in _LOOKUPS:
        rows = rows.join(lookups[table].select(F.col("id").alias(f"{table}_fk"), column), column, "left")
    rows = rows.join(locations.select(F.col("id").alias("location_fk"), F.col("name").alias("location")), "location", "left")
    return rows.select(
        F.col("transaction_id").alias("id"),
        *domain.TRANSACTION_VALUE_COLUMNS,
        card_id(F.col("user_id"), F.col("card_type"), F.col("card_age")).alias("card_fk"),
        "device_fk",
        "location_fk",
        "authentication_fk",
        "merchant_fk",
    )


def unmapped_transactions(valid: DataFrame) -> DataFrame:
    """Valid rows whose city is not a known city (the rejects)."""
    return valid.filter(~_known_city(F.col("location")))


def unmapped_cities(valid: DataFrame) -> DataFrame:
    return unmapped_transactions(valid).groupBy(F.col("location").alias("city")).agg(F.count(F.lit(1)).alias("rows"))


def build_store(valid: DataFrame, pages: DataFrame) -> dict[str, DataFrame]:
    """All eight store tables plus ``rejects``, typed as the store declares."""
    spark = valid.sparkSession
    lookups = normalize_lookups(valid)
    states = normalize_states(spark)
    locations = normalize_locations(valid, extract_city_populations(pages), states)
    tables = {
        "state": states,
        "location": locations,
        "user": normalize_users(valid),
        "card": normalize_cards(valid),
        **lookups,
        "transaction": normalize_transactions(valid, lookups, locations),
    }
    store = {name: _conform(df, name) for name, df in tables.items()}
    store["rejects"] = unmapped_transactions(valid).select(*domain.TRANSACTION_COLUMNS)
    return store


# ---------------------------------------------------------------- flattening


def flatten_store(tables: dict[str, DataFrame]) -> DataFrame:
    """Flat rows from a relational store (the export's ``db_`` tables or the
    normalized store): every foreign key followed with a left join, two hops
    for a card's user and a city's country.

    Parents are enriched before they meet the transactions (cards with their
    users, cities with their countries), so a user or country that holds a large
    share of the transactions never becomes a skewed join key.
    """
    users = tables["user"].select(F.col("id").alias("_user_id"), "age", "gender")
    cards = (
        tables["card"]
        .join(users, F.col("user_fk") == F.col("_user_id"), "left")
        .select(
            F.col("id").alias("card_id"), "card_type", "card_age", F.col("_user_id").alias("user_id"), "age", "gender"
        )
    )
    states = tables["state"].select(F.col("id").alias("state_id"), F.col("name").alias("state_name"))
    locations = (
        tables["location"]
        .join(states, F.col("state_fk") == F.col("state_id"), "left")
        .select(F.col("id").alias("location_id"), F.col("name").alias("location"), "population", "state_id", "state_name")
    )
    devices = tables["device"].select(F.col("id").alias("device_id"), "device_type")
    methods = tables["authentication"].select(F.col("id").alias("authentication_id"), "authentication_method")
    merchants = tables["merchant"].select(F.col("id").alias("merchant_id"), "merchant_category")
    rows = (
        tables["transaction"]
        .join(devices, F.col("device_fk") == F.col("device_id"), "left")
        .join(locations, F.col("location_fk") == F.col("location_id"), "left")
        .join(methods, F.col("authentication_fk") == F.col("authentication_id"), "left")
        .join(merchants, F.col("merchant_fk") == F.col("merchant_id"), "left")
        .join(cards, F.col("card_fk") == F.col("card_id"), "left")
    )
    return rows.select(
        F.col("id").alias("transaction_id"),
        *[c for c in domain.TRANSACTION_COLUMNS[1:]],
        "card_id",
        "age",
        "gender",
        "device_id",
        "location_id",
        "population",
        "state_id",
        "state_name",
        "authentication_id",
        "merchant_id",
    )


def _database_as_store(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    db = read_database(spark, data_dir)
    return {name[3:]: df for name, df in db.items()}


def relational_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_store(_database_as_store(spark, data_dir))


# ---------------------------------------------------------------- store load


def _store_folder(spark: SparkSession, data_dir: str) -> str:
    inputs = [table_path(data_dir, "txn_file"), table_path(data_dir, "city_pages")]
    return storage.job_folder(spark, "relational_store", storage.input_fingerprint(spark, inputs, "store-v1"))


# Load order: each level only refers to tables of earlier levels.
LOAD_LEVELS = (
    ("state", "user", "device", "authentication", "merchant", "rejects"),
    ("location", "card"),
    ("transaction",),
)


def load_store(spark: SparkSession, data_dir: str, *, reload: bool = False) -> dict[str, DataFrame]:
    """Build the store and write it level by level, parents before children
    (the tables of one level concurrently), and return the tables read back.
    A loaded store is read as it is; ``reload`` builds a new one that replaces it."""
    folder = storage.open_version(spark, _store_folder(spark, data_dir), reload=reload)
    valid = stored_validated(spark, data_dir)
    built = build_store(valid, read_table(spark, data_dir, "city_pages"))
    stored: dict[str, DataFrame] = {}

    def table(name: str) -> DataFrame:
        if name != "transaction":
            return built[name]
        # The stored lookups, whose size the planner knows, instead of their computation.
        return _conform(normalize_transactions(valid, stored, stored["location"]), name)

    for level in LOAD_LEVELS:
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            written = pool.map(
                lambda name: (name, storage.ensure_published(spark, f"{folder}/{name}", lambda: table(name))), level
            )
            stored.update(dict(written))
    storage.complete_version(spark, folder)
    return {name: stored[name] for name in (*STORE_TABLES, "rejects")}


def relational_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store anew and report the rows stored per table."""
    stored = load_store(spark, data_dir, reload=True)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in stored.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_LOAD_CHECK_KINDS = {
    **{c: rc.EXACT for c in domain.TRANSACTION_COLUMNS[1:]},
    **{c: rc.MONEY for c in domain.MONEY_COLUMNS},
    **{
        c: rc.RELATIVE
        for c in ("card_age", "risk_score", "daily_transaction_count", "avg_transaction_amount_7d", "failed_transaction_count_7d")
    },
}


def relational_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored store and reconcile it with the loaded rows, column by column."""
    stored = load_store(spark, data_dir)
    flat = flatten_store(stored)
    loaded = stored_validated(spark, data_dir)
    columns_match = int(
        all(c in flat.columns for c in domain.TRANSACTION_COLUMNS)
        and all(c in loaded.columns for c in domain.TRANSACTION_COLUMNS)
    )
    compared = rc.compare(flat, loaded, "transaction_id", _LOAD_CHECK_KINDS)
    both = F.col("_in_left") & F.col("_in_right")
    dup = (
        rc.duplicate_keys(flat, "transaction_id")
        .unionByName(rc.duplicate_keys(loaded, "transaction_id"))
        .distinct()
    )
    counts = rc.measures(
        [
            ("equal", F.count_if(both & rc.all_equal(F.col("_cells")))),
            ("changed", F.count_if(both & ~rc.all_equal(F.col("_cells")))),
            ("missing", F.count_if(F.col("_in_right") & ~F.col("_in_left"))),
            ("extra", F.count_if(F.col("_in_left") & ~F.col("_in_right"))),
        ],
        compared,
    )
    duplicates = dup.agg(F.count(F.lit(1)).alias("value")).select(F.lit("duplicate_keys").alias("measure"), "value")
    header = spark.createDataFrame([("columns_match", columns_match)], "measure string, value bigint")
    return header.unionByName(counts).unionByName(duplicates)


# ------------------------------------------------------------ single tables


def normalize_lookups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups_table(normalize_lookups(stored_validated(spark, data_dir)))


def normalize_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_users(stored_validated(spark, data_dir))


def normalize_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_cards(stored_validated(spark, data_dir))


def normalize_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = extract_city_populations(read_table(spark, data_dir, "city_pages"))
    return normalize_locations(stored_validated(spark, data_dir), pages, normalize_states(spark))


def normalize_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = stored_validated(spark, data_dir)
    pages = extract_city_populations(read_table(spark, data_dir, "city_pages"))
    locations = storage.materialized(normalize_locations(valid, pages, normalize_states(spark)))
    lookups = {name: storage.materialized(df) for name, df in normalize_lookups(valid).items()}
    return _conform(normalize_transactions(valid, lookups, locations), "transaction")


def unmapped_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_cities(stored_validated(spark, data_dir))


# Reference SQL (DuckDB dialect) of the export flattened by its foreign keys.
RELATIONAL_FLATTEN_SQL = """
SELECT t.id AS transaction_id, u.id AS user_id, t.transaction_amount, t.transaction_type, t.timestamp,
       t.account_balance, d.device_type, t.ip_address_flag, l.name AS location, m.merchant_category,
       c.card_type, c.card_age, a.authentication_method, t.transaction_distance, t.risk_score,
       t.is_weekend, t.fraud_label, t.daily_transaction_count, t.avg_transaction_amount_7d,
       t.failed_transaction_count_7d, t.previous_fraudulent_activity,
       c.id AS card_id, u.age, u.gender, d.id AS device_id, l.id AS location_id, l.population,
       s.id AS state_id, s.name AS state_name, a.id AS authentication_id, m.id AS merchant_id
FROM db_transaction t
LEFT JOIN db_card c ON t.card_fk = c.id
LEFT JOIN db_user u ON c.user_fk = u.id
LEFT JOIN db_device d ON t.device_fk = d.id
LEFT JOIN db_location l ON t.location_fk = l.id
LEFT JOIN db_state s ON l.state_fk = s.id
LEFT JOIN db_authentication a ON t.authentication_fk = a.id
LEFT JOIN db_merchant m ON t.merchant_fk = m.id
"""


def export_store_jdbc(store: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> None:
    """Copy the stored relational store to a database over JDBC, parents before
    children; each table is replaced."""
    from fraudmart.sources.files import write_jdbc

    for name in STORE_TABLES:
        write_jdbc(store[name], url, name, {**(properties or {}), "truncate": "true"}, mode="overwrite")


# Reference SQL (DuckDB dialect) over the raw tables, with the validated table as a CTE.
_VALIDATED_CTE = f"WITH validated_transactions AS ({VALIDATED_TRANSACTIONS_SQL})"

UNMAPPED_CITIES_SQL = _VALIDATED_CTE + """
SELECT location AS city, count(*)::BIGINT AS rows
FROM validated_transactions
WHERE location NOT IN ('Sydney', 'Melbourne', 'Mumbai', 'Delhi', 'Bangalore', 'Hyderabad', 'Pune',
                       'Tokio', 'Nagoya', 'London', 'Birmingham', 'New York', 'Los Angeles', 'Chicago',
                       'Houston', 'San Francisco')
GROUP BY location
"""

NORMALIZE_CARDS_SQL = _VALIDATED_CTE + """
SELECT DISTINCT user_id || '_' || card_type || '_' || card_age::VARCHAR AS id, card_type, card_age,
       user_id AS user_fk
FROM validated_transactions
"""

NORMALIZE_LOOKUPS_SQL = _VALIDATED_CTE + """
SELECT 'device' AS table_name, row_number() OVER (ORDER BY min(transaction_id), device_type) AS id,
       device_type AS value
FROM validated_transactions GROUP BY device_type
UNION ALL
SELECT 'authentication', row_number() OVER (ORDER BY min(transaction_id), authentication_method),
       authentication_method
FROM validated_transactions GROUP BY authentication_method
UNION ALL
SELECT 'merchant', row_number() OVER (ORDER BY min(transaction_id), merchant_category), merchant_category
FROM validated_transactions GROUP BY merchant_category
"""
