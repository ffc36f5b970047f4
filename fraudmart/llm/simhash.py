"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``distance`` bits of each other must agree on all but
``distance`` of any blocks of bits (the pigeonhole principle). They are therefore
compared only where all other blocks agree, and verified by their Hamming
distance. Only distinct fingerprints are compared, and a group returns links that
keep it connected, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.components import connected
from fraudmart.llm.shared import LOWER, UPPER, stored

_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
SEED = 42
# Groups above this size are compared in finer blocks.
GROUP_LIMIT = 8192
BLOCKS, FINE_BLOCKS = 6, 12


def _fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is 1 if over half of the shingles' hashes have it."""
    from xxhash import xxh64_intdigest

    words = text.translate(_LOWER).split()  # bytes split at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    span = min(shingle, len(words))
    spans = zip(starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist(), strict=True)
    counts, total = np.zeros(64, np.int64), 0
    some: list[int] = []
    for start, end in spans:
        some.append(xxh64_intdigest(joined[start:end], SEED))
        if len(some) == 1 << 16:
            counts, total, some = counts + _bit_counts(some), total + len(some), []
    if some:
        counts, total = counts + _bit_counts(some), total + len(some)
    return int(np.packbits(counts * 2 > total).view(">u8")[0])


def _bit_counts(hashes: list[int]) -> np.ndarray:
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
    return bits.sum(axis=0, dtype=np.int64)


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            prints = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=["doc_id", "print"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, print long")


def _block_keys(blocks: int, distance: int) -> list[int]:
    """For every choice of ``blocks - distance`` blocks, a mask of their bits."""
    edges = np.linspace(0, 64, blocks + 1).round().astype(int)
    masks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(masks, blocks - distance)]


def _group_links(prints: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all nodes of a group whose prints are close, directly or in steps."""
    component = np.arange(len(prints))
    step = max(1, 4_000_000 // len(prints))
    for first in range(0, len(prints), step):
        rows = np.arange(first, min(first + step, len(prints)))
        near = np.bitwise_count(prints[rows, None] ^ prints[None, :]) <= distance
        row, column = np.nonzero(near)
        a, b = rows[row], column
        a, b = a[a < b], b[a < b]
        # Hook roots onto smaller roots until every link of this slice joins equals.
        while len(a):
            x, y = component[a], component[b]
            differ = x != y
            if not differ.any():
                break
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(component, np.maximum(x, y), np.minimum(x, y))
            while (component != component[component]).any():
                component = component[component]
    linked = np.flatnonzero(component != np.arange(len(prints)))
    return nodes[linked], nodes[component[linked]]


def _links(prints: DataFrame, blocks: int, distance: int, limit: int | None) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of close fingerprints.

    Groups above ``limit`` are not compared: their members come back as rows with
    ``b`` null.
    """
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in _block_keys(blocks, distance)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    keyed = prints.select(F.explode(keys).alias("key"), "print", "node")
    grouped = keyed.repartition("key").sortWithinPartitions("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys, prints, nodes):
            """Links of all groups in these sorted rows."""
            cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            sizes = np.diff(cuts)
            pairs = cuts[:-1][sizes == 2]
            close = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance
            a, b = [nodes[pairs[close]]], [nodes[pairs[close] + 1]]
            for start, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2], strict=True):
                found = _group_links(prints[start : start + size], nodes[start : start + size], distance)
                a.append(found[0])
                b.append(found[1])
            return out(np.concatenate(a), np.concatenate(b))

        def out(a, b):
            arrays = [pa.array(a, pa.int64()), pa.array(b, pa.int64()) if b is not None else pa.nulls(len(a), pa.int64())]
            return pa.RecordBatch.from_arrays(arrays, names=["a", "b"])

        open_ = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        large = None  # key of the group that has outgrown the limit
        for batch in batches:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy()]
            if large is not None:
                same = int(np.searchsorted(new[0], large, "right"))
                if same:
                    yield out(new[2][:same], None)
                new = [x[same:] for x in new]
                if not len(new[0]):
                    continue
                large = None
            open_ = [np.concatenate(x) for x in zip(open_, new, strict=True)]
            last = int(np.searchsorted(open_[0], open_[0][-1], "left")) if len(open_[0]) else 0
            if last:
                yield links(*[x[:last] for x in open_])
                open_ = [x[last:] for x in open_]
            if limit and len(open_[0]) > limit:
                large = open_[0][0]
                yield out(open_[2], None)
                open_ = [x[:0] for x in open_]
        if len(open_[0]):
            yield links(*open_)

    return grouped.mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, *, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (``doc_id``, ``text``).

    Texts are lower-cased (A-Z) and cut into ASCII white-space separated words; each
    run of ``shingle`` words is hashed, repeats included. A shorter text is one
    shingle, and a null or empty text has fingerprint zero. Fingerprints link at
    ``distance`` or fewer differing bits. Returns ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest doc_id that links reach,
    directly or in steps; it is null if none of them has an id. Repeated rows give repeated rows; an empty table, none.

    A group whose compared blocks agree but which exceeds ``GROUP_LIMIT`` distinct
    fingerprints is compared again in finer blocks, where a group can't have more
    than 2^16 distinct fingerprints at the default distance.
    """
    printed = stored(fingerprints(documents, shingle))
    # A fingerprint's node has a number of its own, since its documents may have no id.
    numbered = printed.groupBy("print").agg(F.min("doc_id").alias("least")).withColumn("node", F.monotonically_increasing_id())
    distinct = stored(numbered)
    found = stored(_links(distinct, BLOCKS, distance, GROUP_LIMIT))
    links = found.where("b is not null")
    large = found.where("b is null").select(F.col("a").alias("node")).distinct()
    if large.take(1):
        links = links.unionByName(_links(distinct.join(large, "node"), FINE_BLOCKS, distance, None))
    joined = distinct.join(connected(links), "node", "left").select("print", "least", F.coalesce("component", "node").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(smallest, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return printed.join(named, "print").select("doc_id", digits.alias("fingerprint"), "component_id")
