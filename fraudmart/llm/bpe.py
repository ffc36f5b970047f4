"""Encode texts with byte-pair merges, and decode ids again.

A word starts as a doubly linked list of single symbols. A priority queue holds the
ranks of its possible merges; the lowest rank is merged first, and entries whose
symbols have changed since are skipped. Decoding puts vocabulary strings in a row.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CACHED = 600_000  # words, and pieces of words, in each Python worker
_CACHED_LENGTH = 64
_TEXTS = 200  # texts held as Python objects at once
# White space to Python, but not to the tokenizer.
_KEPT = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile("[^\\S\x1c-\x1f]+")


class Merges(dict):
    """Ids of pieces of text, as bytes; new pieces are merged and kept."""

    def __init__(self, model: dict):
        super().__init__()
        ids: dict[str, int] = model["vocab"]
        suffix: str = model["end_of_word_suffix"] or ""
        self._symbols = {s: i for s, i in ids.items() if len(s) == 1}
        self._last = {s[: len(s) - len(suffix)]: i for s, i in ids.items() if len(s) == 1 + len(suffix) and s.endswith(suffix)}
        self._ranks: dict[tuple[int, int], int] = {}
        self._merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[ids[left], ids[right]] = rank
            self._merged.append(ids[left + right])

    def __missing__(self, piece: str) -> bytes:
        found = array("I", self.merge(piece)).tobytes()
        if len(self) < _CACHED and len(piece) <= _CACHED_LENGTH:
            self[piece] = found
        return found

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece; symbols outside the vocabulary are left out."""
        symbols = [*map(self._symbols.get, piece[:-1]), self._last.get(piece[-1])]
        if None in symbols:
            symbols = [s for s in symbols if s is not None]
        count = len(symbols)
        find, merged = self._ranks.get, self._merged
        # The rank of the pair that starts at each symbol; it tells which queue entries are stale.
        pairs = [*map(find, zip(symbols, symbols[1:], strict=False)), None]
        # Rank and position in one number: of equal ranks, the leftmost pair comes first.
        queue = [rank * count + at for at, rank in enumerate(pairs) if rank is not None]
        if not queue:
            return symbols
        heapify(queue)
        before, after = [*range(-1, count - 1)], [*range(1, count + 1)]
        while queue:
            rank, at = divmod(heappop(queue), count)
            if pairs[at] != rank:
                continue
            gone = after[at]
            new = symbols[at] = merged[rank]
            symbols[gone] = pairs[gone] = pairs[at] = None
            right = after[at] = after[gone]
            if right < count:
                before[right] = at
                rank = pairs[at] = find((new, symbols[right]))
                if rank is not None:
                    heappush(queue, rank * count + at)
            left = before[at]
            if left >= 0:
                rank = pairs[left] = find((symbols[left], new))
                if rank is not None:
                    heappush(queue, rank * count + left)
        return [s for s in symbols if s is not None]


class Encoder(dict):
    """Ids of whole texts, for a tokenizer that drops white space.

    Such a tokenizer treats each word on its own, so the ids of a word are found
    once and kept, as bytes, for later texts. The library normalises a new word and
    cuts it into pieces; the merges are applied here.
    """

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer

        source = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = Merges(source["model"])
        special = {t["content"]: array("I", [t["id"]]).tobytes() for t in source["added_tokens"]}
        self._special = special
        self._find_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        letters = string.ascii_letters
        # True if a word of plain letters is one piece in lower case, so that the library needn't be asked.
        self._plain = [p for p, _ in self._cut(self._normalise(letters))] == [letters.lower()]

    def __missing__(self, word: str) -> bytes:
        if self._plain and word.isascii() and word.isalpha():
            found = self._merges[word.lower()]
        elif any(s in word for s in self._special):
            parts = self._find_special.split(word)
            found = b"".join(self._special[part] if i % 2 else self._pieces(part) for i, part in enumerate(parts))
        else:
            found = self._pieces(word)
        if len(self) < _CACHED and len(word) <= _CACHED_LENGTH:
            self[word] = found
        return found

    def _pieces(self, word: str) -> bytes:
        return b"".join([self._merges[piece] for piece, _ in self._cut(self._normalise(word))])

    def encode(self, text: str) -> np.ndarray:
        words = [w for w in _SPACE.split(text) if w] if any(c in text for c in _KEPT) else text.split()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="u4")


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(definition)


@lru_cache(maxsize=2)
def _strings(definition: str) -> dict[int, str]:
    source = json.loads(definition)
    if source["decoder"] is not None:
        raise ValueError("only definitions without a decoder can be decoded")
    return {i: s for s, i in source["model"]["vocab"].items()} | {t["id"]: t["content"] for t in source["added_tokens"]}


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values).astype(np.int32)))


def encode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every document (``doc_id``, ``text``).

    ``tokenizer_json`` is the definition of a byte-level tokenizer that drops white
    space. Special strings in a text get their own id. Whole texts are encoded,
    however long; null and empty ones have no ids. Repeated rows are encoded as often
    as they occur, an empty table gives no row, and other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS):
                texts = [t or "" for t in batch.column(1).slice(first, _TEXTS).to_pylist()]
                rows = [batch.column(0).slice(first, _TEXTS), _lists([*map(encoder.encode, texts)])]
                yield pa.RecordBatch.from_arrays(rows, names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded`` to rows with ``doc_id`` and ``ids``: their vocabulary strings.

    The strings are separated by a space, which is what a definition without a
    decoder asks for. Ids outside the vocabulary are left out; null ids give an
    empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _strings(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(first, _TEXTS)
                ids = some.column(1).flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum([0, *some.column(1).value_lengths().fill_null(0).to_pylist()]).tolist()
                texts = []
                for start, end in zip(ends, ends[1:], strict=False):
                    try:
                        texts.append(" ".join(map(strings.__getitem__, ids[start:end])))
                    except KeyError:
                        texts.append(" ".join(strings[i] for i in ids[start:end] if i in strings))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string"
    )
