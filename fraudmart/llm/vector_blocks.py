"""Search a set of query vectors against all vectors, block by block.

Rows are dealt into blocks and queries into chunks, both of bounded size; each
pair of a block and a chunk is one small task that returns a few rows a query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
CHUNK_QUERIES = 128

# (ids, vectors of a block) -> index
Build = Callable[[np.ndarray, np.ndarray], object]
# (index, ids, vectors, query ids, query vectors) -> query ids, found ids, scores
Search = Callable[
    [object, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows with an id and a non-empty vector of finite components, as (id, vector)."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.select(F.col(key).cast("long").alias("id"), x.alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0) & finite
    )


def _packed(rows: DataFrame, count: int, size: int, name: str) -> DataFrame:
    """Deal ``rows`` into parts of about ``size`` rows, each one row of bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("vector", pa.list_(pa.float64()))]))
        if not table.num_rows:
            return
        ids = table.column("id").to_numpy()
        lists = table.column("vector").combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        order = np.lexsort((np.arange(len(ids)), ids))
        # A shorter vector counts as one with zeros at its end.
        matrix = np.zeros((len(ids), int(lengths.max())))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        if (ids[order][1:] == ids[order][:-1]).any():
            seen = {(ids[i], matrix[i].tobytes()): i for i in order[::-1]}
            order = np.array(sorted(seen.values(), key=lambda i: (ids[i], i)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[order].tobytes()], pa.binary()), pa.array([matrix[order].tobytes()], pa.binary())],
            names=[f"{name}_ids", f"{name}_vectors"],
        )

    parts = max(1, -(-count // size))
    return rows.repartition(parts).mapInArrow(pack, f"{name}_ids binary, {name}_vectors binary")


def _matrix(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, dtype=np.int64)
    return found, np.frombuffer(vectors, dtype=np.float64).reshape(len(found), -1)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(x if x.shape[1] == width else np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def search_blocks(
    rows: DataFrame, is_query: Column, build: Build, search: Search, k: int, score_type: str
) -> DataFrame:
    """The ``k`` best rows of each query over all blocks: query_id, rank, vec_id, score.

    ``rows`` has ``id`` and ``vector``. Ties go to the smaller id. The index of a
    block is built once for the chunks that meet it in one task.
    """
    queries = rows.where(is_query)
    blocks = _packed(rows, rows.count(), BLOCK_ROWS, "block")
    chunks = _packed(queries, queries.count(), CHUNK_QUERIES, "query")
    schema = f"query_id long, vec_id long, score {score_type}"
    kind = pa.int64() if score_type == "long" else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                block_ids, block_vectors, query_ids, query_vectors = (c[i].as_py() for c in batch.columns)
                ids, vectors = _matrix(block_ids, block_vectors)
                q_ids, q_vectors = _matrix(query_ids, query_vectors)
                vectors, q_vectors = _same_width(vectors, q_vectors)
                if last != (block_ids, vectors.shape):
                    last, index = (block_ids, vectors.shape), build(ids, vectors)
                found = search(index, ids, vectors, q_ids, q_vectors)
                arrays = [pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], kind)]
                yield pa.RecordBatch.from_arrays(arrays, names=["query_id", "vec_id", "score"])

    # A stated query set against all rows in blocks: the pairs are of blocks and chunks, not of rows.
    pairs = blocks.crossJoin(chunks.hint("shuffle_replicate_nl"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(run, schema)
        .distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = np.flatnonzero(scores >= least)
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))][:k]
