"""Approximate nearest neighbours with a forest of sorted hash strings.

Each tree gives every vector a string of 64 hash bits (signs of random
projections) and keeps the strings sorted. A query descends to the rows that
share its longest prefix in each tree, then all trees ascend together, one bit at
a time, until enough candidates share the shortened prefix. Candidates are scored
exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.vector_blocks import best_rows, search_blocks, usable

TREES = 32
CANDIDATES = 16_000  # over all trees, for one query and one block
_BITS = 64


class Forest:
    """The sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 11):
        norms = np.linalg.norm(vectors, axis=1)
        self._longest = max(float(norms.max(initial=0.0)), 1e-300)
        # One more component makes all vectors equally long, so that the largest
        # inner product is also the smallest angle.
        rest = np.sqrt(np.maximum(0.0, 1 - (norms / self._longest) ** 2))
        self._planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * _BITS))
        strings = self._strings(np.column_stack([vectors / self._longest, rest]))
        self._order = np.argsort(strings, axis=1, kind="stable")
        self._sorted = np.take_along_axis(strings, self._order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as big-endian numbers: trees x vectors."""
        parts = []
        for rows in np.array_split(vectors, max(1, len(vectors) // 2048)):
            bits = np.packbits((rows @ self._planes > 0).reshape(len(rows), -1, _BITS), axis=2)
            parts.append(bits.view(">u8")[:, :, 0].astype(np.uint64))
        return np.ascontiguousarray(np.concatenate(parts).T)

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Row positions near each query: all rows at the greatest depth where the
        trees together hold ``wanted`` rows with the query's prefix, or every row."""
        norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        strings = self._strings(np.column_stack([queries / norms, np.zeros(len(queries))]))
        trees = len(self._sorted)
        low, high = np.zeros((trees, len(queries)), np.int64), np.full((trees, len(queries)), self._sorted.shape[1])
        open_ = np.arange(len(queries))
        for depth in range(_BITS, 0, -1):
            if not len(open_):
                break
            rest = np.uint64((1 << (_BITS - depth)) - 1)
            start = strings[:, open_] & ~rest
            lo = np.stack([np.searchsorted(s, x, "left") for s, x in zip(self._sorted, start, strict=True)])
            hi = np.stack([np.searchsorted(s, x, "right") for s, x in zip(self._sorted, start | rest, strict=True)])
            enough = (hi - lo).sum(axis=0) >= wanted
            low[:, open_[enough]], high[:, open_[enough]] = lo[:, enough], hi[:, enough]
            open_ = open_[~enough]
        found = []
        for q in range(len(queries)):
            near = np.zeros(self._sorted.shape[1], bool)
            for tree in range(trees):
                near[self._order[tree, low[tree, q] : high[tree, q]]] = True
            found.append(np.flatnonzero(near))
        return found


def nearest(
    vectors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    every: int = 20,
    k: int = 20,
    trees: int = TREES,
    wanted: int = CANDIDATES,
) -> DataFrame:
    """The ``k`` nearest rows found for each row whose id is divisible by ``every``.

    Nearness is the inner product in double precision. Returns query_id, rank
    (from 1), vec_id and score, ties to the smaller id. Null and zero vectors and
    those with null or non-finite components take no part; a shorter vector counts
    as one with zeros at its end. Exactly repeated rows count once. A query never
    finds rows with its own id. Tables with ``wanted`` rows or fewer are searched
    exactly.
    """
    rows = usable(vectors, key, vector).where(F.exists("vector", lambda v: v != 0))

    def search(index, ids, block, query_ids, queries):
        out = ([], [], [])
        # One matrix product finds which candidates come into question; these are then measured row by row.
        products = queries @ block.T
        for i, (query_id, near) in enumerate(zip(query_ids, index.candidates(queries, wanted), strict=True)):
            near = near[ids[near] != query_id]
            rough = products[i, near]
            if len(near) > k:
                least = np.partition(rough, len(rough) - k)[len(rough) - k]
                near = near[rough >= least - 1e-9 * max(1.0, abs(least))]
            scores = (block[near] * queries[i]).sum(axis=1)
            best = best_rows(scores, ids[near], k)
            for column, values in zip(out, (np.full(len(best), query_id), ids[near][best], scores[best]), strict=True):
                column.append(values)
        return tuple(np.concatenate(c) for c in out)

    is_query = F.col("id") % every == 0
    return search_blocks(rows, is_query, lambda _, block: Forest(block, trees), search, k, "double").withColumn(
        "rank", F.col("rank").cast("int")
    )
