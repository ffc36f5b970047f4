"""Exact top-k search by inner product over a bit-sliced index.

Each component becomes an integer, and each bit of a component is one bitmap over
the rows of a block. A query adds up the bitmaps of all components with carry-save
adders, which gives the bitmaps of every row's score at once. The best rows are
then selected from the most significant bitmap down; rows that tie at the boundary
are resolved by id.
"""

from __future__ import annotations

from math import floor

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.vector_blocks import search_blocks, usable

SCALE = 256
# Sums of products of smaller numbers fit in 64 bits, for up to 2^15 components.
_SMALL = 1 << 24
_LARGEST = (1 << 63) - 1


def quantised(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors * SCALE).astype(np.int64)


def _is_small(vectors: np.ndarray) -> np.ndarray:
    """Which vectors have only small numbers; the others are scored one by one."""
    return (np.abs(np.floor(vectors * SCALE)) < _SMALL).all(axis=-1)


def _exact_score(a: np.ndarray, b: np.ndarray) -> int:
    """Inner product in integers of any size."""
    return sum(floor(x * SCALE) * floor(y * SCALE) for x, y in zip(a.tolist(), b.tolist(), strict=True))


class SlicedIndex:
    """Bitmaps of one block: component x bit x words of 64 rows."""

    def __init__(self, vectors: np.ndarray):
        values = quantised(vectors)
        self.rows, self._dims = values.shape
        self._lowest = values.min(axis=0)
        shifted = (values - self._lowest).astype(np.uint64)
        self._bits = max(1, int(shifted.max()).bit_length())
        words = -(-self.rows // 64)
        padded = np.zeros((self._dims, words * 64), np.uint64)
        padded[:, : self.rows] = shifted.T
        slices = [
            np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), axis=1, bitorder="little")
            for b in range(self._bits)
        ]
        self._slices = np.stack([s.view("<u8") for s in slices], axis=1)
        self._all = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view("<u8")

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of score minus a constant, least significant first.

        A negative factor takes the complement of a component, so that only sums
        of non-negative numbers are left.
        """
        columns: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        for factor_bit in range(int(size.max()).bit_length()):
            has = (size >> factor_bit) & 1 == 1
            for sign, flip in ((query > 0, np.uint64(0)), (query < 0, ~np.uint64(0))):
                chosen = self._slices[has & sign]
                for b in range(self._bits):
                    if len(chosen):
                        columns.setdefault(factor_bit + b, []).append(chosen[:, b] ^ flip)
        out, at = [], 0
        while at <= max(columns, default=-1):
            found = columns.pop(at, [])
            planes = np.concatenate(found) if found else np.zeros((0, len(self._all)), np.uint64)
            carries = []
            while len(planes) > 1:
                third = len(planes) // 3
                if third:
                    a, b, c = planes[:third], planes[third : 2 * third], planes[2 * third : 3 * third]
                    half = a ^ b
                    carries.append((a & b) | (half & c))
                    planes = np.concatenate([half ^ c, planes[3 * third :]])
                else:
                    carries.append(planes[:1] & planes[1:])
                    planes = planes[:1] ^ planes[1:]
            out.append(planes[0] if len(planes) else np.zeros(len(self._all), np.uint64))
            if carries:
                columns.setdefault(at + 1, []).extend(carries)
            at += 1
        return out

    def top(self, scores: list[np.ndarray], k: int, without: np.ndarray) -> np.ndarray:
        """Positions of the ``k`` best rows, of tied rows at the boundary the first ones."""
        sure, tied = np.zeros_like(self._all), self._all & ~without
        for bitmap in reversed(scores):
            high = tied & bitmap
            count = int(np.bitwise_count(sure | high).sum())
            if count > k:
                tied = high
            else:
                sure |= high
                tied &= ~bitmap
                if count == k:
                    break
        chosen = self._positions(sure)
        return np.concatenate([chosen, self._positions(tied)[: max(0, k - len(chosen))]])

    @staticmethod
    def _positions(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_scores(
    vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", every: int = 50, k: int = 5
) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each row whose id
    is divisible by ``every``: query_id, rank (from 1), vec_id and score.

    A component x counts as floor(256 x). Ties go to the smaller id. Null vectors
    and those with null or non-finite components take no part; a shorter vector
    counts as one with zeros at its end. Exactly repeated rows count once, and a
    query never finds rows with its own id. A score that 64 bits can't hold is given
    as the largest or smallest number that they can. Other columns are left out, and
    an empty table gives no row.
    """

    def build(_, block):
        small = np.flatnonzero(_is_small(block))
        return small, np.setdiff1d(np.arange(len(block)), small), SlicedIndex(block[small]) if len(small) else None

    def search(built, ids, block, query_ids, queries):
        small, large, index = built
        out = ([], [], [])
        for query_id, query, whole in zip(query_ids, queries, _is_small(queries), strict=True):
            found, scores = np.zeros(0, np.int64), []
            if whole and index is not None:
                own = np.zeros(len(index._all) * 64, np.uint8)
                own[: len(small)] = ids[small] == query_id
                factors = quantised(query)
                found = small[index.top(index.scores(factors), k, np.packbits(own, bitorder="little").view("<u8"))]
                scores = (quantised(block[found]) @ factors).tolist()
            rest = large if whole else np.arange(len(block))
            rest = rest[ids[rest] != query_id]
            if len(rest):
                found = np.concatenate([found, rest])
                scores += [_exact_score(block[i], query) for i in rest]
                best = sorted(range(len(found)), key=lambda i: (-scores[i], ids[found[i]]))[:k]
                found, scores = found[best], [max(-_LARGEST, min(_LARGEST, scores[i])) for i in best]
            for column, values in zip(out, (np.full(len(found), query_id), ids[found], np.array(scores, np.int64)), strict=True):
                column.append(values)
        return tuple(np.concatenate(c) for c in out)

    rows = usable(vectors, key, vector)
    return search_blocks(
        rows, F.col("id") % every == 0, build, search, k, "long"
    ).withColumn("rank", F.col("rank").cast("int"))
