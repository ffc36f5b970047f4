"""Where jobs keep what they write, and how a table becomes visible.

Jobs write under the cluster's checkpoint folder (``spark.checkpoint.dir``),
a folder that all of its machines share. A stored
table is published by Spark's commit protocol: each write goes to a fresh
attempt folder, and only attempts that committed (carry ``_SUCCESS``) are read.
A stopped job therefore never exposes half a table.

A load of several tables is a version. Readers see the newest complete version;
a reload builds a new one beside it, and only a stopped load is continued.

Tables that grow are kept as a sequence of loads, each with the new rows only.
Readers see the rows of all complete loads.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_APP_FOLDER = "fraudmart"
_ROWS = "_ROWS-"  # an empty file of this name and a number notes a table's rows


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def work_root(spark: SparkSession) -> str:
    """Shared folder for the library's stored tables and checkpoints.

    Uses ``spark.checkpoint.dir``, which a cluster must set. Only a local session
    may leave it out; it then uses a folder inside the SQL warehouse.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and not spark.sparkContext.master.startswith("local"):
        # A folder on one machine's disk would lose what other machines write.
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return f"{configured.rstrip('/')}/{_APP_FOLDER}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def _create_empty(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    fs.create(jpath).close()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isDirectory())


def input_fingerprint(spark: SparkSession, paths: list[str], *params: object) -> str:
    """Short digest of input files (path, size, modification time) and parameters.

    Stored results are keyed by it, so changed inputs or arguments never reuse
    an older result.
    """
    parts: list[str] = [repr(p) for p in params]
    for path in paths:
        fs, jpath = _hadoop_fs(spark, path)
        if fs.exists(jpath):
            for status in fs.listStatus(jpath):
                parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        else:
            parts.append(f"{path}|missing")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def committed_attempt(spark: SparkSession, table_dir: str) -> str | None:
    """The first committed attempt folder of a stored table, if any."""
    for folder in list_folders(spark, table_dir):
        if folder.rsplit("/", 1)[-1].startswith("attempt=") and exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def publish(df: DataFrame, table_dir: str, fmt: str = "parquet", **options: object) -> str:
    """Write ``df`` as a new attempt of the table and return its folder.

    The attempt becomes visible to :func:`read_published` only when Spark
    commits the write job.
    """
    attempt = f"{table_dir.rstrip('/')}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(attempt)
    return attempt


def publish_parquet(df: DataFrame, table_dir: str) -> str:
    return publish(df, table_dir)


def read_published(spark: SparkSession, table_dir: str) -> DataFrame | None:
    folder = committed_attempt(spark, table_dir)
    return None if folder is None else spark.read.parquet(folder)


def ensure_published(spark: SparkSession, table_dir: str, build) -> DataFrame:
    """Read the committed table, or build it with ``build()`` and publish it."""
    folder = committed_attempt(spark, table_dir)
    if folder is None:
        written = Observation()
        folder = publish_parquet(build().observe(written, F.count(F.lit(1)).alias("rows")), table_dir)
        _create_empty(spark, f"{folder}/{_ROWS}{written.get['rows']}")
    return spark.read.parquet(folder)


def stored_rows(spark: SparkSession, table_dir: str) -> int | None:
    """Rows of a stored table, as counted while it was written; None if there is no such table.

    They are counted again only if the load stopped before it noted them.
    """
    folder = committed_attempt(spark, table_dir)
    if folder is None:
        return None
    fs, path = _hadoop_fs(spark, folder)
    notes = [name for status in fs.listStatus(path) if (name := status.getPath().getName()).startswith(_ROWS)]
    return int(notes[0].removeprefix(_ROWS)) if notes else spark.read.parquet(folder).count()


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that the planner knows its size."""
    return df.sparkSession.read.parquet(publish_parquet(df, f"{work_root(df.sparkSession)}/materialized/{uuid.uuid4().hex}"))


def job_folder(spark: SparkSession, job: str, fingerprint: str) -> str:
    return f"{work_root(spark)}/{job}/{fingerprint}"


def _complete(spark: SparkSession, version: str) -> bool:
    return exists(spark, f"{version}/_COMPLETE")


def open_version(spark: SparkSession, base: str, *, reload: bool = False) -> str:
    """The folder of a load's version: the newest complete one for readers.

    With ``reload``, or if no version is complete yet, it is the folder of the load
    to run: one that was stopped is continued, and otherwise a new one is begun.
    """
    versions = [f for f in list_folders(spark, base) if f.rsplit("/", 1)[-1].startswith("version=")]
    complete = [v for v in versions if _complete(spark, v)]
    if complete and not reload:
        return complete[-1]
    if versions and versions[-1] not in complete:
        return versions[-1]
    return f"{base}/version={len(versions):08d}"


def complete_version(spark: SparkSession, version: str) -> None:
    """Let readers see a version whose tables are all stored."""
    if not _complete(spark, version):
        _create_empty(spark, f"{version}/_COMPLETE")


def _loads(spark: SparkSession, store: str) -> list[str]:
    return [f for f in list_folders(spark, store) if f.rsplit("/", 1)[-1].startswith("load=")]


def open_load(spark: SparkSession, store: str, delivery: str) -> str:
    """The folder for a delivery's new rows in a growing store.

    The newest load is continued if it was stopped and is of the same ``delivery``;
    otherwise a new one is begun. Loads must not run at the same time.
    """
    loads = _loads(spark, store)
    if loads and loads[-1].endswith(f"-{delivery}") and not _complete(spark, loads[-1]):
        return loads[-1]
    return f"{store}/load={len(loads):08d}-{delivery}"


def read_growing(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """All rows of a growing table from the complete loads, or None if there is none."""
    loads = [f for f in _loads(spark, store) if _complete(spark, f)]
    folders = [committed_attempt(spark, f"{load}/{table}") for load in loads]
    return spark.read.parquet(*folders) if folders else None
