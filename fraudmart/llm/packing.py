"""Pack tokenised documents into sequences of equal attention cost.

Attention costs a linear and a quadratic share of a piece's length. Pieces are
placed in descending length, each into the sequence with the lowest cost so far
that still has room. Every task packs its own rows in windows of bounded size, so
nothing is shuffled and no task holds more than one window.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 512  # sequences packed together
_CACHED_WORDS = 600_000

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space.

    Such a tokenizer treats each white-space separated word on its own, so the
    library is asked once per word. The table keeps the ids of the first
    ``_CACHED_WORDS`` words, as bytes; others are asked again. Texts come many at a
    time: each of their different words is looked up once, and its ids are then
    copied to wherever it stands.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}

    def _ask(self, words: list[str]) -> dict[str, bytes]:
        runs = [words[i : i + 1000] for i in range(0, len(words), 1000)]
        found: dict[str, bytes] = {}
        # encode_batch_fast wouldn't tell which word an id comes from.
        for run, encoded in zip(runs, self._tokenizer.encode_batch(runs, is_pretokenized=True, add_special_tokens=False), strict=True):
            data = np.array(encoded.ids, dtype="<u4").tobytes()
            ends = np.searchsorted(encoded.word_ids, np.arange(len(run)), side="right") * 4
            start = 0
            for word, end in zip(run, ends.tolist(), strict=True):
                found[word] = data[start:end]
                start = end
        return found

    def _find(self, words: list[str]) -> list[bytes]:
        """The ids of different words."""
        found = [*map(self._known.get, words)]
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = self._ask([words[i] for i in missing])
        for i in missing:
            found[i] = new[words[i]]
        if len(self._known) + len(new) <= _CACHED_WORDS:
            self._known.update(new)
        return found

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        # Words that hold other white space are left to the tokenizer as they are.
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        found = self._find(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        table = np.frombuffer(b"".join(found), dtype="<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        places = words.indices.to_numpy()
        # Where each word's ids end in the table and in the row of all ids.
        lengths, ends = sizes[places], np.cumsum(sizes)[places]
        reached = np.concatenate([[0], np.cumsum(lengths)])
        ids = table[np.repeat(ends - reached[1:], lengths) + np.arange(reached[-1])]
        last = np.cumsum(split.value_lengths().to_numpy())
        return [ids[start:end] for start, end in zip([0, *reached[last]], reached[last], strict=False)]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(definition)


def assign(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Place pieces of the given lengths: (piece, start within it, length, sequence).

    Uses the fewest sequences that can hold all tokens. A piece is cut only if no
    sequence has room for it whole.
    """
    bins = -(-int(lengths.sum()) // capacity)
    room, cost, placed = np.full(bins, capacity), np.zeros(bins), []
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            target = int(np.where(room >= left, cost, np.inf).argmin())
            if room[target] < left:
                target = int(room.argmax())
            size = min(left, int(room[target]))
            room[target] -= size
            cost[target] += size + quadratic * size * size
            placed.append((int(piece), start, size, target))
            start, left = start + size, left - size
    return placed


def pack(
    documents: DataFrame,
    tokenizer_json: str,
    *,
    length: int = 2048,
    end_id: int = 1,
    quadratic: float = 1 / 1024,
) -> DataFrame:
    """Pack the documents (``doc_id``, ``text``) into sequences of ``length`` tokens.

    ``tokenizer_json`` is the definition of a tokenizer that drops white space.
    Each document is its ids and then ``end_id``; a null or empty text is just
    that id. Returns one row per piece: where it starts in its document, its
    length, the CRC-32 of its ids, the document's tokens, and its sequence and
    offset there. Each id lies in exactly one piece. ``quadratic`` is the cost of
    a token pair relative to that of a token. Repeated rows are packed as often as they occur, and an empty table gives no row.
    Only the last sequence of a window of ``WINDOW`` sequences has padding.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(shared.value)
        base = TaskContext.get().partitionId() << 40
        waiting: list[tuple[int, np.ndarray]] = []
        tokens = 0

        def emit() -> pa.RecordBatch:
            nonlocal base
            tails, rows = [], []
            for doc, (_, ids) in enumerate(waiting):
                whole = len(ids) // length * length
                for start in range(0, whole, length):
                    rows.append((doc, start, length, base, 0))
                    base += 1
                if len(ids) > whole:
                    tails.append((doc, whole, len(ids) - whole))
            if tails:
                sizes = np.array([t[2] for t in tails])
                fill: dict[int, int] = {}
                for piece, start, size, sequence in assign(sizes, length, quadratic):
                    doc, at, _ = tails[piece]
                    rows.append((doc, at + start, size, base + sequence, fill.get(sequence, 0)))
                    fill[sequence] = fill.get(sequence, 0) + size
                base += len(fill)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([waiting[r[0]][0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.int64()),
                    pa.array([zlib.crc32(waiting[d][1][s : s + n]) for d, s, n, _, _ in rows], pa.int64()),
                    pa.array([len(waiting[r[0]][1]) for r in rows], pa.int64()),
                    pa.array([r[3] for r in rows], pa.int64()),
                    pa.array([r[4] for r in rows], pa.int64()),
                ],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for first in range(0, len(ids), 1000):
                encoded = encode(texts.slice(first, 1000))
                for at, found in enumerate(encoded, first):
                    waiting.append((ids[at], np.append(found, np.uint32(end_id)).astype("<u4")))
                    tokens += len(found) + 1
                    if tokens >= WINDOW * length and ((at + 1) % 200 == 0 or at + 1 == len(ids)):
                        yield emit()
                        waiting, tokens = [], 0
        if waiting:
            yield emit()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(windows, SCHEMA)
