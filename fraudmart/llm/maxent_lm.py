"""Score texts with a hashed maximum-entropy language model.

The next word is predicted in three factors: its class, its cell within the class
and the word within its cell. The first two are softmax models over hashed n-gram
and skip features of the words before it; the last starts from the word's smoothed
share of its cell and weighs it by the hashed word before it. The most frequent words
have a cell of their own, all others share cells by their ending, so the softmax layers
stay small however many words there are.

Training is distributed: in each round every task adds up how often features and
targets met in its share of the documents and how often the model expected them to.
The sums, whose size is fixed, give the next step of the weights. The weights of words
in their contexts are a table instead, which grows with the corpus: it has a weight for
each pair of a word and a context that met, and is joined to the texts when they are
scored. Only the weights of the most common words travel to where texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.shared import LOWER, UPPER, byte_chunks, stored

CLASSES = SLOTS = 32
FREQUENT = CLASSES * SLOTS // 2  # words with a cell of their own
ENDINGS = CLASSES * SLOTS - FREQUENT
COMMON = 1 << 16  # words whose counts are looked up where a text is read
PAIR_ROWS = SLOT_ROWS = 1 << 13
ROUNDS = 3
STEP = 0.6
CONTEXTS = 64  # hashes of the word before, which weigh a word within its cell
PRIOR = 0.1  # meetings of a word and a context that are taken as expected
_MERGE = 1_500_000
_CHUNK = 800_000  # bytes of text; a token takes over 100 times its size while it is read

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_END = np.uint64(0xE1 * CONTEXTS)


class _Text:
    """Tables for cutting lower-cased words out of flat byte buffers."""

    lower = np.arange(256, dtype=np.uint8)
    lower[[ord(c) for c in UPPER]] = [ord(c) for c in LOWER]
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    powers = inverses = np.ones(1, np.uint64)

    @classmethod
    def reserve(cls, size: int) -> None:
        if len(cls.powers) < size:
            steps = np.array([[_FACTOR], [_INVERSE]], np.uint64).repeat(size, axis=1)
            steps[:, 0] = 1
            cls.powers, cls.inverses = np.multiply.accumulate(steps, axis=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a run of texts: word hashes, ending cells and tokens per text.

    Every text has one more token, its end. Hashes are multiples of ``CONTEXTS``, so
    that a context can be added to them.
    """
    _Text.reserve(len(data) + 1)
    data = _Text.lower[data]
    inside = ~_Text.space[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _Text.powers[: len(data)], out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * _Text.inverses[starts]) & ~np.uint64(CONTEXTS - 1)
    tail = np.zeros(len(words), np.uint64)
    for back in (1, 2, 3):
        at = ends - back
        tail = tail * np.uint64(257) + np.where(at >= starts, data[np.maximum(at, 0)], 0).astype(np.uint64)
    counts = np.diff(np.searchsorted(starts, offsets)) + 1
    end = np.zeros(len(words) + len(counts), bool)
    end[np.cumsum(counts) - 1] = True
    hashes, cells = np.full(len(end), _END, np.uint64), np.zeros(len(end), np.int64)
    hashes[~end] = words
    cells[~end] = (_mixed(tail) % np.uint64(ENDINGS)).astype(np.int64)
    return hashes, cells + FREQUENT, counts


def contexts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash of the word before each token; a text starts as if after an end."""
    before = np.roll(hashes, 1)
    before[np.cumsum(counts) - counts] = _END
    return (before >> np.uint64(32)) % np.uint64(CONTEXTS)


@dataclass
class Model:
    """What a task needs to know of the corpus; its size doesn't depend on the corpus."""

    frequent: np.ndarray  # sorted hashes of words with their own cell
    frequent_cells: np.ndarray
    cell_tokens: np.ndarray
    cell_words: np.ndarray
    class_weights: np.ndarray = field(default_factory=lambda: np.zeros((2 * CLASSES * SLOTS + PAIR_ROWS, CLASSES), np.float32))
    slot_weights: np.ndarray = field(default_factory=lambda: np.zeros((2 * SLOT_ROWS, SLOTS), np.float32))

    def __post_init__(self):
        grid = (self.cell_tokens + 1.0).reshape(CLASSES, SLOTS)
        self.class_bias = np.log(grid.sum(axis=1) / grid.sum()).astype(np.float32)
        self.slot_bias = np.log(grid / grid.sum(axis=1, keepdims=True)).astype(np.float32)
        # Own cells hold one known word; other cells also leave room for an unknown one.
        own = np.arange(CLASSES * SLOTS) < FREQUENT
        self.cell_total = np.where(own, self.cell_tokens + 1.0, self.cell_tokens + self.cell_words + 1.0)

    def cells(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return endings
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.frequent_cells[at], endings)

    def features(self, cells: np.ndarray, counts: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Weight rows of each token: for its class, and for its slot given the class."""
        first = np.cumsum(counts) - counts
        one, two = np.roll(cells, 1), np.roll(cells, 2)
        one[first] = two[first] = 0
        second = first[counts > 1] + 1
        two[second] = 0
        target = cells // SLOTS
        pair = (_mixed(one.astype(np.uint64) * np.uint64(1031) + two.astype(np.uint64)) % np.uint64(PAIR_ROWS)).astype(np.int64)
        size = CLASSES * SLOTS
        slots = [
            (_mixed((x * CLASSES + target).astype(np.uint64) + np.uint64(i << 32)) % np.uint64(SLOT_ROWS)).astype(np.int64)
            + i * SLOT_ROWS
            for i, x in enumerate((one, two))
        ]
        return [one, two + size, pair + 2 * size], slots

    def chances(self, rows: list[np.ndarray], weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Softmax over the summed weights of a token's features."""
        logits = bias + weights[rows[0]]
        for r in rows[1:]:
            logits += weights[r]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    hashes, cells, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    found, at, group = np.unique(hashes, return_index=True, return_inverse=True)
    return found, cells[at], np.bincount(group, weights=n).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a task's words in each context, in parts of bounded size."""

    def out(parts):
        found, cells, n = _merged(parts)
        arrays = [pa.array(found.view(np.int64)), pa.array(cells.astype(np.int32)), pa.array(n)]
        return pa.RecordBatch.from_arrays(arrays, names=["key", "ending", "n"])

    parts: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        for _, data, offsets in byte_chunks(batch, 1, _CHUNK):
            hashes, cells, counts = tokens(data, offsets)
            parts.append(_merged([(hashes | contexts(hashes, counts), cells, np.ones(len(hashes)))]))
            if sum(len(p[0]) for p in parts) > _MERGE:
                parts = [_merged(parts)]
                if len(parts[0][0]) > _MERGE // 2:
                    yield out(parts)
                    parts = []
    if parts:
        yield out(parts)


def _train_step(texts: DataFrame, model: Model) -> None:
    """One update of the weights from the given share of the documents."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    tables = ((len(model.class_weights), CLASSES), (len(model.slot_weights), SLOTS))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        seen = [np.zeros(t, np.float32) for t in tables]
        expected = [np.zeros(t, np.float32) for t in tables]
        for batch in batches:
            for _, data, offsets in byte_chunks(batch, 1, _CHUNK):
                hashes, endings, counts = tokens(data, offsets)
                cells = model.cells(hashes, endings)
                group, slot = np.divmod(cells, SLOTS)
                class_rows, slot_rows = model.features(cells, counts)
                for i, (rows, target, weights, bias) in enumerate(
                    ((class_rows, group, model.class_weights, model.class_bias), (slot_rows, slot, model.slot_weights, model.slot_bias[group]))
                ):
                    chances = np.ascontiguousarray(model.chances(rows, weights, bias).T)
                    for r in rows:
                        size, width = tables[i]
                        low, high = int(r.min()), int(r.max()) + 1
                        seen[i][low:high] += np.bincount((r - low) * width + target, minlength=(high - low) * width).reshape(-1, width)
                        for c in range(width):
                            expected[i][low:high, c] += np.bincount(r - low, weights=chances[c], minlength=high - low)
        for i in range(2):
            used = np.flatnonzero(seen[i].any(axis=1))
            both = np.concatenate([seen[i][used], expected[i][used]], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), i, np.int32)), pa.array(used), *[pa.array(c) for c in np.ascontiguousarray(both.T)]],
                names=["layer", "row", *[f"v{c}" for c in range(both.shape[1])]],
            )

    columns = [f"v{c}" for c in range(2 * CLASSES)]
    schema = "layer int, row long, " + ", ".join(f"{c} float" for c in columns)
    sums = texts.mapInArrow(gather, schema).groupBy("layer", "row").agg(*[F.sum(c).cast("float").alias(c) for c in columns])
    # One row for each row of weights.
    found = sums.toArrow()
    layer, row = found.column("layer").to_numpy(), found.column("row").to_numpy()
    values = np.stack([found.column(c).to_numpy() for c in columns], axis=1)
    for i, weights in enumerate((model.class_weights, model.slot_weights)):
        own = layer == i
        seen, expected = np.split(values[own], 2, axis=1)
        weights[row[own]] += STEP * np.log((seen + 1) / (expected + 1))


def _word_and_context(key: Column) -> tuple[Column, Column]:
    return key.bitwiseAND(F.lit(-CONTEXTS)), key.bitwiseAND(F.lit(CONTEXTS - 1)).cast("int")


def count_words(texts: DataFrame) -> DataFrame:
    """Every word of the texts with its ending cell, its count ``n`` and its count in each context (``seen``)."""
    word, context = _word_and_context(F.col("key"))
    return (
        texts.mapInArrow(_count, "key long, ending int, n long")
        .select(word.alias("word"), context.alias("context"), "ending", "n")
        .repartition("word")
        .groupBy("word", "context")
        .agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
        # A word has CONTEXTS contexts at most.
        .groupBy("word")
        .agg(F.first("ending").alias("ending"), F.sum("n").alias("n"), F.collect_list(F.struct("context", "n")).alias("seen"))
    )


def weigh_words(words: DataFrame, totals: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Weights of words in their contexts, and the sum that makes them chances again.

    ``words`` has a ``cell`` and what :func:`count_words` returns; a word's share of its
    cell is (n + 1) / ``totals[cell]``. A weight is the log10 of how much more often a
    word met a context than its share says.
    Returns the words with ``weights`` (context -> weight; others are 0) and, for each
    cell and context, the log10 of the weighted shares' sum.
    """
    spark = words.sparkSession
    size = len(totals)

    def grid(rows: DataFrame, value: Column) -> np.ndarray:
        # One row for each cell and context.
        found = rows.groupBy("cell", "context").agg(F.sum(value).cast("double").alias("value")).toArrow()
        out = np.zeros((size, CONTEXTS))
        out[found.column("cell").to_numpy(), found.column("context").to_numpy()] = found.column("value").to_numpy()
        return out

    meetings = grid(words.select("cell", F.inline("seen")), F.col("n"))
    cells = [(i, float(totals[i]), (meetings[i] / totals[i]).tolist()) for i in range(size)]
    rates = F.broadcast(spark.createDataFrame(cells, "cell int, total double, rates array<double>"))

    def weight(seen: Column) -> Column:
        expected = F.get("rates", seen["context"]) * (F.col("n") + 1)
        return F.log10((seen["n"] + PRIOR) / (expected + PRIOR)).cast("float")

    weighed = words.join(rates, "cell").select(
        *[c for c in words.columns if c != "seen"],
        ((F.col("n") + 1) / F.col("total")).alias("share"),
        F.map_from_arrays("seen.context", F.transform("seen", weight)).alias("weights"),
    )
    gain = F.col("share") * (F.pow(F.lit(10.0), F.col("weight")) - 1)
    sums = grid(weighed.select("cell", "share", F.explode("weights").alias("context", "weight")), gain)
    return weighed.drop("share"), np.log10(1 + sums)


def held_out(doc_id: Column) -> Column:
    """The documents that are only scored: a fixed seventh."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score(documents: DataFrame) -> DataFrame:
    """Train on all documents that aren't held out, and score every document.

    Takes ``doc_id`` and ``text``; null texts count as empty. Texts are lower-cased
    (A-Z) and cut at ASCII white space; each ends with one end token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word counts)
    and ``score`` (log10 probability under the model). Words are told apart by
    58 bits of a hash. Repeated rows are scored apart. Without a training document,
    every word is unknown; an empty table gives no row.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    training = texts.where(~held_out(F.col("doc_id")))
    counts = stored(count_words(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # At most COMMON pairs of numbers, and one row for each cell, reach the driver.
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).select("word", "n").toArrow()
    words, times = common.column("word").to_numpy().view(np.uint64), common.column("n").to_numpy()
    places = pa.table({"word": common.column("word"), "place": np.arange(len(words), dtype=np.int32)})
    own = F.when(F.col("place") < FREQUENT, F.col("place"))
    placed = counts.join(F.broadcast(spark.createDataFrame(places)), "word", "left").withColumn("cell", F.coalesce(own, "ending"))
    cell_tokens, cell_words = np.zeros(CLASSES * SLOTS), np.zeros(CLASSES * SLOTS)
    for row in placed.groupBy("cell").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect():
        cell_tokens[row["cell"]], cell_words[row["cell"]] = row["tokens"], row["words"]
    order = np.argsort(words[:FREQUENT])
    model = Model(words[:FREQUENT][order], order, cell_tokens, cell_words)
    for step in range(ROUNDS):
        # Each round learns from another share of the documents; together they cover all.
        _train_step(training.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == step), model)

    order = np.argsort(words)
    weighed, sums = weigh_words(placed, model.cell_total)
    # COMMON x CONTEXTS small numbers at most.
    found = weighed.where("place IS NOT NULL").select("place", F.explode("weights").alias("context", "weight")).toArrow()
    weights = np.zeros((len(words), CONTEXTS), np.float32)
    weights[found.column("place").to_numpy(), found.column("context").to_numpy()] = found.column("weight").to_numpy()
    shared = spark.sparkContext.broadcast((model, words[order], times[order], weights[order], sums))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, times, weights, sums = shared.value
        for batch in batches:
            for first, data, offsets in byte_chunks(batch, 1, _CHUNK):
                hashes, endings, sizes = tokens(data, offsets)
                cells = model.cells(hashes, endings)
                group, slot = np.divmod(cells, SLOTS)
                class_rows, slot_rows = model.features(cells, sizes)
                at = np.arange(len(cells))
                context = np.log10(model.chances(class_rows, model.class_weights, model.class_bias)[at, group])
                context = context + np.log10(model.chances(slot_rows, model.slot_weights, model.slot_bias[group])[at, slot])
                before = contexts(hashes, sizes)
                context = context - np.log10(model.cell_total[cells]) - sums[cells, before]
                place = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
                known = words[place] == hashes if len(words) else np.zeros(len(hashes), bool)
                share = np.zeros(len(hashes))
                share[known] = np.log10(times[place[known]] + 1.0)
                context[known] += weights[place[known], before[known]]
                starts = np.cumsum(sizes) - sizes
                rare = np.concatenate([[0], np.cumsum(np.add.reduceat(~known, starts, dtype=np.int64))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(np.add.reduceat(known, starts, dtype=np.int64)),
                        pa.array(np.add.reduceat(share, starts)),
                        pa.array(np.add.reduceat(context.astype(np.float64), starts)),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array((hashes | before)[~known].view(np.int64))),
                    ],
                    names=["doc_id", "n_tokens", "known", "share", "context", "rare"],
                )

    schema = "doc_id long, n_tokens long, known long, share double, context double, rare array<long>"
    measured = stored(texts.mapInArrow(measure, schema).withColumn("row", F.monotonically_increasing_id()))
    word, context = _word_and_context(F.col("key"))
    rare = (
        measured.select("row", F.explode("rare").alias("key"))
        .select("row", word.alias("word"), context.alias("context"))
        .join(weighed.where("place IS NULL"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + 1.0)).alias("rare_share"),
            F.sum(F.try_element_at("weights", F.col("context"))).alias("rare_weight"),
        )
    )
    share = F.col("share") + F.coalesce("rare_share", F.lit(0.0))
    return measured.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (share - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (share + F.col("context") + F.coalesce("rare_weight", F.lit(0.0))).alias("score"),
    )
