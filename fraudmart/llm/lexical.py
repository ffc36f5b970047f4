"""Ranked lexical search: the documents that match each of many queries best.

Every task indexes blocks of its documents. For a query, the short posting lists of
a block are summed into accumulators. These then count as one more list, with the
largest sum as its bound, next to the long lists. Documents are visited in order; as
soon as enough good ones are known, long lists that can't lift a document into the
result no longer propose documents and are only looked up for those that others do.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.llm.shared import stored

GROUP_BYTES = 16_000_000  # text of the queries that are searched in one pass
BLOCK_ROWS = 32_768
SHORT = 1 / 64  # lists in a smaller share of a block's documents are short
RUN_ROWS = 4096  # documents visited between two looks at the bounds

# ASCII letters, in lower case, digits and all bytes above ASCII make up terms; the rest separates them.
_TERM_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() and chr(b).islower() or chr(b).isdigit() else b + 32 if chr(b).isupper() and b < 0x80 else 32
    for b in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


class Best:
    """The best documents of one query so far."""

    def __init__(self, k: int):
        self._k = k
        self.scores = np.zeros(0, np.int64)
        self.docs = np.zeros(0, np.int64)
        self.unnamed = np.zeros(0, bool)  # documents without an id come last among equals
        self.least = 1  # a document needs this score at least

    def add(self, scores: np.ndarray, docs: np.ndarray, unnamed: np.ndarray) -> None:
        keep = scores >= self.least
        if not keep.any():
            return
        new = zip((self.scores, self.docs, self.unnamed), (scores, docs, unnamed), strict=True)
        scores, docs, unnamed = (np.concatenate([old, x[keep]]) for old, x in new)
        order = np.lexsort((docs, unnamed, -scores))[: self._k]
        self.scores, self.docs, self.unnamed = scores[order], docs[order], unnamed[order]
        if len(order) == self._k:
            self.least = int(self.scores[-1])


class Block:
    """The posting lists of one block of documents, with each posting's share of a score."""

    def __init__(self, docs: pa.Array, terms: np.ndarray, rows: np.ndarray, values: np.ndarray):
        self._unnamed = docs.is_null().to_numpy(zero_copy_only=False)
        self._docs = docs.fill_null(0).to_numpy()
        order = np.argsort(terms, kind="stable")
        found, starts = np.unique(terms[order], return_index=True)
        bounds = [*starts.tolist(), len(order)]
        self._at = dict(zip(found.tolist(), zip(bounds, bounds[1:], strict=False), strict=True))
        self._rows, self._values = rows[order], values[order]

    def _lists(self, query: dict[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for term, times in query.items():
            if term in self._at:
                start, end = self._at[term]
                yield self._rows[start:end], self._values[start:end] * times

    def search(self, query: dict[int, int], best: Best) -> None:
        """Add the block's documents that belong into ``best`` for a query (term: occurrences)."""
        lists = list(self._lists(query))
        limit = len(self._docs) * SHORT
        sums = np.zeros(len(self._docs), np.int64)
        for rows, values in lists:
            if len(rows) <= limit:
                sums[rows] += values
        summed = np.flatnonzero(sums)
        iterators = [(rows, values) for rows, values in lists if len(rows) > limit]
        if len(summed):
            iterators.append((summed, sums[summed]))
        if not iterators:
            return
        iterators.sort(key=lambda x: int(x[1].max()))
        # What a document can get from an iterator and all before it.
        reach = np.cumsum([int(values.max()) for _, values in iterators])
        for start in range(0, len(self._docs), RUN_ROWS):
            # Documents that only the first iterators have can't reach the result.
            first = int(np.searchsorted(reach, best.least))
            if first == len(iterators):
                return
            found = np.zeros(RUN_ROWS, np.int64)
            for rows, values in iterators[first:]:
                a, b = np.searchsorted(rows, (start, start + RUN_ROWS))
                found[rows[a:b] - start] += values[a:b]
            some = np.flatnonzero(found)
            scores, some = found[some], some + start
            for at in range(first - 1, -1, -1):
                open_ = scores + reach[at] >= best.least
                scores, some = scores[open_], some[open_]
                if not len(some):
                    break
                rows, values = iterators[at]
                place = np.minimum(np.searchsorted(rows, some), len(rows) - 1)
                scores = scores + np.where(rows[place] == some, values[place], 0)
            best.add(scores, self._docs[some], self._unnamed[some])


def _counted(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``size`` (all terms) and the known terms of each document with their occurrences."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, ends, terms, times = [], [0], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(map(known.get, words))
                found.pop(None, None)
                terms.extend(found)
                times.extend(found.values())
                sizes.append(len(words))
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "size", "terms", "times"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, size long, terms array<int>, times array<int>")


def _search_group(documents: DataFrame, items: list[tuple[int | None, str | None]], k: int) -> DataFrame:
    queries = [Counter(terms_of(text)) for _, text in items]
    numbers = {term: i for i, term in enumerate(dict.fromkeys(t for q in queries for t in q))}
    counted = stored(_counted(documents, numbers).where("size > 0"))
    total = counted.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("terms")).first()
    weights = np.zeros(len(numbers), np.int64)
    # One row for each term of the queries.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = floor(1000 * log((2 * total["n"] + 2) / (2 * row["count"] + 1)))
    numbered = [{numbers[t]: n for t, n in q.items()} for q in queries]
    shared = documents.sparkSession.sparkContext.broadcast((numbered, weights, [i for i, _ in items]))
    n_documents, n_terms = total["n"], total["terms"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, names = shared.value
        best = [Best(k) for _ in queries]

        def search(batch: pa.Table) -> None:
            batch = batch.combine_chunks()
            docs, sizes, terms, times = (c.chunk(0) for c in batch.columns)
            length = 75 + 25 * sizes.to_numpy() * n_documents // n_terms
            rows = np.repeat(np.arange(len(docs)), np.diff(terms.offsets.to_numpy()))
            terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            values = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[rows]))
            block = Block(docs, terms, rows, values)
            for query, found in zip(queries, best, strict=True):
                block.search(query, found)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
                search(pa.Table.from_batches(waiting))
                waiting = []
        if any(b.num_rows for b in waiting):
            search(pa.Table.from_batches(waiting))
        for number, (name, found) in enumerate(zip(names, best, strict=True)):
            size = len(found.docs)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(size, number), pa.int64()),
                    pa.array([name] * size, pa.int64()),
                    pa.array(found.docs, pa.int64(), mask=found.unnamed),
                    pa.array(found.scores, pa.int64()),
                ],
                names=["item", "item_id", "doc_id", "score"],
            )

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    found = counted.mapInArrow(run, "item long, item_id long, doc_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, *, k: int = 20) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; documents that
    score 0 are left out, and equal scores go to the smaller doc_id, null last. A
    term's occurrences count ever less the more there are and the longer the document
    is, and rare terms weigh more. Terms are runs of letters, digits and characters
    above ASCII; only A-Z is lower-cased. Null and empty texts have no terms. Whole
    texts count, however long. Repeated rows, of documents and items, are separate
    ones. Without documents or items the result is empty.

    Items are searched in groups of about ``GROUP_BYTES`` of text, each in a pass of
    its own over the documents, so that what a pass broadcasts is bounded.
    """
    items = stored(items.select(F.col("item_id").cast("long"), F.col("text").cast("string")))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first()["size"]
    groups = size // GROUP_BYTES + 1
    found = None
    for group in range(groups):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        part = _search_group(documents, [(r["item_id"], r["text"]) for r in chosen], k)
        found = part if found is None else found.unionByName(part)
    return found
