"""Named access to stored tables for SQL users.

Stored stars, relational stores and validated tables can be registered as temporary
views. Tables can also be declared in the session's catalog, with their columns and
types, before any row is loaded; a load must then fit its declaration.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Register each DataFrame as a temporary view named ``prefix + name``."""
    names = []
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


def sql_query(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run SQL over the given tables, registered under their names."""
    register_views(tables)
    return spark.sql(query)


def create_table_ddl(name: str, schema: T.StructType, location: str | None = None, partition: str | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a Parquet table of the given layout.

    ``partition`` names the last column, if its values are to have folders of their own."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    by = f" PARTITIONED BY (`{partition}`)" if partition else ""
    return f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{by}{where}"


def declare(
    spark: SparkSession, database: str, layouts: Mapping[str, T.StructType], folder: str, partition: str | None = None
) -> None:
    """Declare external tables of the given layouts, with their files under ``folder``.

    A table that the catalog already has keeps its declaration and rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, layout in layouts.items():
        spark.sql(create_table_ddl(f"`{database}`.`{name}`", layout, f"{folder}/{name}", partition))


def declared_columns(spark: SparkSession, database: str, table: str) -> list[tuple[str, str]]:
    """Name and type of each column, in order, as the catalog has them."""
    return [(c.name, c.dataType.lower()) for c in spark.catalog.listColumns(f"{database}.{table}")]


def load_declared(spark: SparkSession, database: str, rows: Mapping[str, DataFrame]) -> None:
    """Replace the rows of declared tables.

    Column names, order and types must equal the declarations. All tables are
    compared before any is written, so a load that doesn't fit changes nothing.
    """
    for table, df in rows.items():
        declared = declared_columns(spark, database, table)
        given = [(f.name, f.dataType.simpleString().lower()) for f in df.schema.fields]
        if given != declared:
            wrong = [f"{g or 'nothing'} for {d or 'nothing'}" for g, d in _differences(given, declared)]
            raise ValueError(f"rows don't fit the declaration of {database}.{table}: {', '.join(wrong)}")
    for table, df in rows.items():
        df.write.insertInto(f"`{database}`.`{table}`", overwrite=True)


def _differences(given: list, declared: list) -> list[tuple]:
    longest = max(len(given), len(declared))
    pairs = zip(given + [None] * (longest - len(given)), declared + [None] * (longest - len(declared)), strict=True)
    return [(g, d) for g, d in pairs if g != d]
