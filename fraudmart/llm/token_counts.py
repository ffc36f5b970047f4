"""Count the tokens of whole texts without making their ids.

A byte-level tokenizer first cuts a text into pre-tokens and then each of these
into pieces. The number of pieces is therefore counted once for every distinct
pre-token of the corpus and joined to the frequencies of pre-tokens in each
document. The most common pre-tokens, a bounded list, are looked up where the
text is read; only the others are shuffled.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.shared import stored

# The split pattern of the byte-level tokenizer.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COMMON = 1 << 18
# Documents that choose the common pre-tokens. The choice doesn't change any count.
SAMPLE_DOCUMENTS = 10_000
_TEXTS = 500  # texts held as Python objects at once


@lru_cache(maxsize=2)
def _tools(definition: str):
    """Splitter, special strings and piece counter; once in each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
    find = regex.compile(PATTERN).findall

    def split(text: str) -> list[str]:
        if cut is None or not any(s in text for s in special):
            return find(text)
        parts = cut.split(text)  # every second part is a special string
        return [token for i, part in enumerate(parts) for token in ([part] if i % 2 else find(part))]

    def pieces(tokens: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(tokens, add_special_tokens=False)]

    return split, pieces


def _texts(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    for first in range(0, len(column), _TEXTS):
        yield first, [t or "" for t in column.slice(first, _TEXTS).to_pylist()]


def count_tokens(documents: DataFrame, tokenizer_json: str, *, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each document.

    ``tokenizer_json`` is the definition of a byte-level tokenizer that uses
    ``PATTERN``. Special strings in a text count as the library counts them by
    default. Null texts count as empty. Repeated rows are counted apart; an empty
    table gives no row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, _ = _tools(shared.value)
        for batch in batches:
            for _, some in _texts(batch.column(1)):
                found = Counter()
                for text in some:
                    found.update(split(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["token", "n"]
                )

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, pieces = _tools(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 50_000):
                tokens = batch.column(0).slice(first, 50_000)
                counts = pa.array(pieces(tokens.to_pylist()), pa.int32())
                yield pa.RecordBatch.from_arrays([tokens.cast(pa.string()), counts], names=["token", "pieces"])

    # A hash picks about SAMPLE_DOCUMENTS rows where they are read; limit() would move all texts.
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    frequent = (
        texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
        .mapInArrow(tokens_of, "token string, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token")
        .limit(COMMON)
        .select("token")
    )
    # At most COMMON short rows reach the driver.
    known = {r["token"]: r["pieces"] for r in frequent.mapInArrow(pieces_of, "token string, pieces int").collect()}
    common = documents.sparkSession.sparkContext.broadcast(known)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, _ = _tools(shared.value)
        pieces = common.value
        for batch in batches:
            for first, some in _texts(batch.column(1)):
                sums, rare, times, ends = [], [], [], [0]
                for text in some:
                    total = 0
                    for token, n in Counter(split(text)).items():
                        size = pieces.get(token)
                        if size is None:
                            rare.append(token)
                            times.append(n)
                        else:
                            total += size * n
                    sums.append(total)
                    ends.append(len(rare))
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(some)),
                        pa.array([len(t.encode()) for t in some], pa.int64()),
                        pa.array(sums, pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(rare, pa.string())),
                        pa.ListArray.from_arrays(ends, pa.array(np.array(times, np.int32))),
                    ],
                    names=["doc_id", "n_bytes", "common", "tokens", "times"],
                )

    schema = "doc_id long, n_bytes long, common long, tokens array<string>, times array<int>"
    counted = stored(texts.mapInArrow(frequencies, schema).withColumn("row", F.monotonically_increasing_id()))
    tokens = counted.select(F.explode("tokens").alias("token")).distinct()
    pieces = tokens.mapInArrow(pieces_of, "token string, pieces int")
    rare = (
        counted.select("row", F.explode(F.arrays_zip("tokens", "times")).alias("one"))
        .select("row", F.col("one.tokens").alias("token"), F.col("one.times").alias("times"))
        .join(pieces, "token")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("pieces")).alias("rare"))
    )
    n_tokens = F.col("common") + F.coalesce("rare", F.lit(0))
    return (
        counted.select("row", "doc_id", "n_bytes", "common")
        .join(rare, "row", "left")
        .select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
    )
