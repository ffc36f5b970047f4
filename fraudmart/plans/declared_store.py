"""Load the database export into declared tables that hold no row against their rules.

Spark's tables enforce no keys, lengths or required values. The load does: it refuses
each row that breaks a rule, then all rows that depend on a refused one, and keeps the
refused rows with their reasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.plans.quality import FOREIGN_KEYS, MAX_LENGTHS, NULLABLE_COLUMNS, UNIQUE_COLUMNS
from fraudmart.sources import catalog, storage
from fraudmart.sources.tables import SCHEMAS, read_database

DATABASE = "fraud_store"

# Parents come before their children.
LOAD_ORDER = (
    "db_user",
    "db_state",
    "db_device",
    "db_authentication",
    "db_merchant",
    "db_card",
    "db_location",
    "db_transaction",
)


def _checked(table: str, rows: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows``, numbered in ``_row``, with the rules that each breaks by itself in ``reasons``."""
    required = [c for c in rows.columns if c not in NULLABLE_COLUMNS.get(table, ())]
    broken = [F.when(F.col(c).isNull(), f"{c} is missing") for c in required]
    broken += [F.when(F.length(c) > n, f"{c} is longer than {n}") for c, n in MAX_LENGTHS.get(table, {}).items()]
    out = rows.withColumn("_row", F.monotonically_increasing_id())
    for child, column, parent in FOREIGN_KEYS:
        if child == table:
            ids = loaded[parent].select(F.col("id").alias(f"_{column}"))
            out = out.join(ids, F.col(column) == F.col(f"_{column}"), "left")
            broken.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), f"{column} has no row in {parent}"))
    reasons = F.array_compact(F.array(*broken)).alias("reasons")
    return storage.materialized(out.select(*rows.columns, "_row", reasons))


def _repeats(rows: DataFrame, column: str, values: list[str]) -> DataFrame:
    """``_row`` and reason of rows that share a value of ``column`` with one of a lower id.

    Of rows with one id, the first in the order of all ``values`` stays.
    """
    shared = rows.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column)
    among = rows.join(shared, column)
    first = among.groupBy(column).agg(F.min_by("_row", F.struct("id", *values, "_row")).alias("_first"))
    repeated = among.join(first, column).where(F.col("_row") != F.col("_first"))
    return storage.materialized(repeated.select("_row", F.lit(f"{column} is taken").alias("_taken")))


def sort_out(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The rows of every table that keep all rules, and the others with their ``reasons``."""
    loaded: dict[str, DataFrame] = {}
    refused: dict[str, DataFrame] = {}
    for table in LOAD_ORDER:
        columns = tables[table].columns
        checked = _checked(table, tables[table], loaded)
        kept = checked.where(F.size("reasons") == 0).drop("reasons")
        out = [checked.where(F.size("reasons") > 0).drop("_row")]
        for column in ("id", *([UNIQUE_COLUMNS[table]] if table in UNIQUE_COLUMNS else [])):
            repeats = _repeats(kept, column, columns)
            out.append(kept.join(repeats, "_row").select(*columns, F.array("_taken").alias("reasons")))
            kept = kept.join(repeats, "_row", "left_anti")
        loaded[table] = kept.select(columns)
        refused[table] = reduce(DataFrame.unionByName, out)
    return loaded, refused


def load_store(spark: SparkSession, tables: dict[str, DataFrame], folder: str, database: str = DATABASE) -> DataFrame:
    """Replace the rows of the declared tables in ``database``, whose files are under ``folder``.

    Refused rows are stored in tables named ``<table>_refused``. Returns the offered,
    loaded and refused rows of every table. Tables of other columns or types than
    declared change nothing.
    """
    layouts = {name: SCHEMAS[name] for name in LOAD_ORDER}
    reasons = T.StructField("reasons", T.ArrayType(T.StringType()))
    outcasts = {f"{name}_refused": T.StructType([*layout.fields, reasons]) for name, layout in layouts.items()}
    catalog.declare(spark, database, {**layouts, **outcasts}, folder)
    loaded, refused = sort_out(tables)
    catalog.load_declared(spark, database, {**loaded, **{f"{name}_refused": rows for name, rows in refused.items()}})
    sources = [
        rows.select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"))
        for name in LOAD_ORDER
        for kind, rows in (
            ("offered", tables[name]),
            ("loaded", spark.table(f"`{database}`.`{name}`")),
            ("refused", spark.table(f"`{database}`.`{name}_refused`")),
        )
    ]
    kinds = ("offered", "loaded", "refused")
    counts = reduce(DataFrame.unionByName, sources).groupBy("table_name").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    names = spark.createDataFrame([(name,) for name in LOAD_ORDER], "table_name string")
    return names.join(counts, "table_name", "left").na.fill(0, list(kinds))


def declared_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the database export into its declared tables; count what was refused."""
    folder = f"{storage.work_root(spark)}/catalog/{DATABASE}"
    return load_store(spark, read_database(spark, data_dir), folder)
