"""The star as SQL views that move to a new load in one step.

Every load is kept beside the others under its own name. The views show the load that
was published last, and publishing adds one row to one table, so all views change
together. A query goes on with the files that it was planned with, and a session with
the load that it first saw, until it refreshes the table ``published_loads``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.plans.declared import STAR_LAYOUT
from fraudmart.plans.growth import add_delivery, growing_star
from fraudmart.plans.validate import stored_validated
from fraudmart.plans.warehouse import DEFAULT_AS_OF, load_star
from fraudmart.sources import catalog, storage
from fraudmart.sources.tables import read_database

PUBLISHED = "published_loads"


def open_publication(spark: SparkSession, database: str, folder: str) -> None:
    """Make the views of an empty publication, with its files under ``folder``; an existing one stays."""
    loads = {f"{name}_loads": T.StructType.fromDDL(f"{columns}, load_id string") for name, columns in STAR_LAYOUT.items()}
    catalog.declare(spark, database, loads, folder, partition="load_id")
    catalog.declare(spark, database, {PUBLISHED: T.StructType.fromDDL("published string")}, folder)
    for name, columns in STAR_LAYOUT.items():
        shown = ", ".join(T.StructType.fromDDL(columns).names)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{database}`.`{name}` AS SELECT {shown} FROM `{database}`.`{name}_loads` "
            f"WHERE load_id = (SELECT max(published) FROM `{database}`.`{PUBLISHED}`)"
        )


def publish(spark: SparkSession, database: str, star: Mapping[str, DataFrame]) -> str:
    """Store a star and move all views to it; returns the load's name.

    Readers see nothing of a load that fails before its last step.
    """
    # Names ascend with time, and a load that is tried again has a new one.
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex}"

    def store(name: str) -> None:
        star[name].withColumn("load_id", F.lit(load)).write.insertInto(f"`{database}`.`{name}_loads`")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(store, STAR_LAYOUT))
    spark.createDataFrame([(load,)], "published string").coalesce(1).write.insertInto(f"`{database}`.`{PUBLISHED}`")
    return load


def warehouse_sql_publish(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the star of the database alone, then that of both sources while a reader
    is at work, and report the rows that readers find in each view."""
    name = uuid.uuid4().hex
    database, root = f"star_{name}", storage.work_root(spark)
    open_publication(spark, database, f"{root}/publication/{name}")
    first = f"{root}/publication/{name}/first_load"
    add_delivery(spark, first, read_database(spark, data_dir), stored_validated(spark, data_dir).limit(0), as_of, "database")
    publish(spark, database, growing_star(spark, first))

    def rows(session: SparkSession) -> dict[str, DataFrame]:
        return {view: session.table(f"`{database}`.`{view}`") for view in STAR_LAYOUT}

    before = {view: df.count() for view, df in rows(spark.newSession()).items()}
    reader = rows(spark.newSession())
    publish(spark, database, load_star(spark, data_dir, as_of))
    found = [(view, before[view], reader[view].count(), df.count()) for view, df in rows(spark.newSession()).items()]
    return spark.createDataFrame(found, "view_name string, rows_before long, rows_open long, rows_after long")
