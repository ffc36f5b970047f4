"""What the corpus operators share: reading tables, stored intermediate results
and flat byte buffers of text batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fraudmart.sources.storage import work_root

# ASCII white space splits words: space, tab, newline, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CHUNK_BYTES = 2_000_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage so that a lost executor never repeats the work above, and
    so that the planner knows the size of what it joins next.
    """
    path = f"{work_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_chunks(batch: pa.RecordBatch, column: int, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of rows of about ``size`` bytes.

    Yields (first row, bytes of the run, offsets of its rows within them); a
    null is empty. A single longer text is a run of its own.
    """
    values = batch.column(column).cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if len(values) == 0:
        return
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(values):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(values))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
