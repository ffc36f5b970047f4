"""A star that grows by deliveries, for warehouses too large to rebuild each time.

Each delivery adds only what is new: dimension members that the store lacks and
transactions whose id isn't stored. Stored rows are never read to be rewritten, so
their surrogate keys stay, and a delivery costs its own size plus the columns that
tell what is known. A delivery that is loaded again adds nothing, and a stopped one
is invisible until it is continued.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.plans import warehouse
from fraudmart.plans.validate import stored_validated
from fraudmart.plans.warehouse import DEFAULT_AS_OF, DIMENSIONS, STAR_TABLES
from fraudmart.sources import storage
from fraudmart.sources.tables import DATABASE_TABLES, SCHEMAS, read_database, table_path

FIRST_AS_OF = "2024-10-01 00:00:00"


def _read(spark: SparkSession, store: str) -> dict[str, DataFrame] | None:
    """The stored tables with the columns that deliveries need, or None before the first load."""
    tables = {name: storage.read_growing(spark, store, name) for name in STAR_TABLES}
    return None if None in tables.values() else tables


def growing_star(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The seven star tables that all finished deliveries to ``store`` make up."""
    tables = _read(spark, store)
    if tables is None:
        raise ValueError(f"no delivery has been loaded into {store}")
    return {**tables, "dim_card": tables["dim_card"].drop("card_age")}


def add_delivery(
    spark: SparkSession,
    store: str,
    db: Mapping[str, DataFrame],
    valid: DataFrame,
    as_of: str | datetime,
    delivery: str,
) -> dict[str, int]:
    """Add database rows and validated file rows to the star in ``store``.

    Either source may be empty. New members are valid from ``as_of``. ``delivery``
    names what is delivered, so that a stopped load is only continued with the same
    rows. Returns the number of rows added to each table.
    """
    known = _read(spark, store)
    stored = dict.fromkeys(STAR_TABLES) if known is None else known
    folder = storage.open_load(spark, store, delivery)
    builders = {
        "dim_card": lambda old: warehouse.card_members(db["db_card"], db["db_user"], valid, as_of, old),
        "dim_location": lambda old: warehouse.dim_location(db["db_location"], db["db_state"], valid, old),
        "dim_authentication": lambda old: warehouse.dim_authentication(db["db_authentication"], valid, as_of, old),
        "dim_merchant": lambda old: warehouse.dim_merchant(db["db_merchant"], valid, old),
        "dim_time": lambda old: warehouse.dim_time(db["db_transaction"], valid, old),
        "dim_risk_flags": lambda old: warehouse.dim_risk_flags(db["db_transaction"], valid, old),
    }

    def add(name: str) -> DataFrame:
        return storage.ensure_published(spark, f"{folder}/{name}", lambda: builders[name](stored[name]))

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        added = dict(zip(DIMENSIONS, pool.map(add, DIMENSIONS), strict=True))
    # Facts refer to stored and new members alike.
    star = {name: rows if known is None else known[name].unionByName(rows) for name, rows in added.items()}

    def facts() -> DataFrame:
        relational = warehouse.fact_from_relational(db["db_transaction"], star)
        return warehouse.fact_transaction(relational, warehouse.fact_from_flat(valid, star), stored["fact_transaction"])

    added["fact_transaction"] = storage.ensure_published(spark, f"{folder}/fact_transaction", facts)
    storage.complete_version(spark, folder)
    return {name: added[name].count() for name in STAR_TABLES}


def _empty(spark: SparkSession, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame([], SCHEMAS[name]) for name in tables}


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, as_of_1: str | datetime = FIRST_AS_OF, as_of_2: str | datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load the database into a new star, add the transaction file, and report each table's growth."""
    store = f"{storage.work_root(spark)}/growing_star/{uuid.uuid4().hex}"
    db, valid = read_database(spark, data_dir), stored_validated(spark, data_dir)

    def name(*tables: str) -> str:
        return storage.input_fingerprint(spark, [table_path(data_dir, t) for t in tables])

    before = add_delivery(spark, store, db, valid.limit(0), as_of_1, name(*DATABASE_TABLES))
    added = add_delivery(spark, store, _empty(spark, db), valid, as_of_2, name("txn_file"))
    rows = [(table, before[table], added[table]) for table in STAR_TABLES]
    report = spark.createDataFrame(rows, "table_name string, rows_before long, rows_added long")
    return report.withColumn("rows", F.col("rows_before") + F.col("rows_added"))
