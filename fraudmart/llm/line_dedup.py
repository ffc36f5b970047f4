"""Delete passages that a later document shares with an earlier one.

Documents meet through rare hashes: each line is hashed together with the lines
after it, and with those before it, up to the length of a passage, so that common
short lines lead nowhere. A passage that n documents share gives n - 1 pairs, each
of the first document that has it and a later one. A pair's passages are aligned
with patience diff and deleted from the later document, until it shares none. The
first document that has a passage always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.shared import WORD, stored

MIN_WORDS = 50

Line = tuple[int, Hashable]  # position and key


def unique_lines(hashes: Iterable[int]) -> list[Line]:
    """Lines with unique keys: the k-th occurrence of a hash only equals the k-th elsewhere."""
    seen: dict[int, int] = {}
    lines = []
    for at, line in enumerate(hashes):
        seen[line] = seen.get(line, -1) + 1
        lines.append((at, (line, seen[line])))
    return lines


def aligned_blocks(earlier: list[Line], later: list[Line]) -> list[list[tuple[int, int]]]:
    """Blocks of lines that align, as (index in ``earlier``, index in ``later``).

    Both lists are in order of position and hold every key once. The longest
    increasing run of matches is the alignment. A block is a stretch of
    neighbouring lines in both documents.
    """
    place = {key: at for at, (_, key) in enumerate(earlier)}
    matches = [(place[key], at) for at, (_, key) in enumerate(later) if key in place]
    # Patience sorting: piles of smallest ends, with a link to the match before.
    ends: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (at, _) in enumerate(matches):
        pile = bisect_left(ends, at)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(ends):
            ends.append(at)
            piles.append(i)
        else:
            ends[pile], piles[pile] = at, i
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(matches[i])
        i = before[i]
    blocks: list[list[tuple[int, int]]] = []
    for match in reversed(run):
        if blocks:
            x, y = blocks[-1][-1]
            if earlier[match[0]][0] == earlier[x][0] + 1 and later[match[1]][0] == later[y][0] + 1:
                blocks[-1].append(match)
                continue
        blocks.append([match])
    return blocks


def repeated_positions(earlier: Iterable[int], later: Iterable[int], spans: Iterable[range]) -> set[int]:
    """Positions of the lines in all passages of ``later`` that ``earlier`` has.

    Passages are given by their hashes, and those of ``later`` also by their lines.
    What an alignment leaves is numbered and aligned again, which finds passages in
    another order and repeated ones. Each alignment finds one passage at least.
    """
    known = set(earlier)
    rest = [(passage, span) for passage, span in zip(later, spans, strict=True) if passage in known]
    shared = {passage for passage, _ in rest}
    first = unique_lines(passage for passage in earlier if passage in shared)
    found: set[int] = set()
    while rest:
        for block in aligned_blocks(first, unique_lines(passage for passage, _ in rest)):
            for _, at in block:
                found.update(rest[at][1])
        rest = [x for x in rest if not found.issuperset(x[1])]
    return found


def _passages(lines: str, min_words: int, *, backwards: bool) -> Column:
    """For each line, the shortest passage from it on of ``min_words`` words; null if there are fewer.

    ``backwards`` is for reversed lines. Passages that start at a line reach all of a
    longer one but its last lines, and passages that end at a line all but its first.
    """

    def extend(passage: Column, line: Column) -> Column:
        longer = F.struct(
            (passage["words"] + line["words"]).alias("words"),
            (passage["size"] + 1).alias("size"),
            F.xxhash64(passage["hash"], line["hash"]).alias("hash"),
        )
        return F.when(passage["words"] >= min_words, passage).otherwise(longer)

    def passage(i: Column) -> Column:
        def finish(p: Column) -> Column:
            start = F.size(lines) - i - p["size"] if backwards else i
            return F.when(p["words"] >= min_words, F.struct(start.alias("start"), p["size"].alias("size"), p["hash"].alias("hash")))

        # Each line has a word at least, so that min_words lines are enough.
        return F.aggregate(F.slice(lines, i + 1, F.lit(min_words)), empty, extend, finish)

    empty = F.struct(F.lit(0).alias("words"), F.lit(0).alias("size"), F.lit(int(backwards)).cast("long").alias("hash"))
    return F.transform(lines, lambda _, i: passage(i))


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete from each document: ``doc_id`` and ``lines`` (numbers from 0).

    Lines are compared without outer white space; blank lines are left out and
    don't break a block.
    """
    every = F.transform(
        F.split("text", "\n"),
        lambda x, i: F.struct(
            i.alias("number"), F.xxhash64(F.trim(x)).alias("hash"), F.regexp_count(x, F.lit(WORD)).alias("words")
        ),
    )
    lined = documents.select("doc_id", every.alias("lines")).select(
        "doc_id", F.filter("lines", lambda x: x["words"] > 0).alias("lines")
    )
    both_ways = lined.select("doc_id", "lines", F.reverse("lines").alias("back")).select(
        "doc_id",
        F.col("lines.number").alias("number"),
        F.concat(_passages("lines", min_words, backwards=False), _passages("back", min_words, backwards=True)).alias("passages"),
    )
    # In order of their first line.
    lined = stored(both_ways.withColumn("passages", F.array_sort(F.filter("passages", lambda p: p.isNotNull()))))

    passages = lined.select("doc_id", F.explode("passages.hash").alias("passage"))
    first = passages.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    pairs = stored(
        passages.join(first.where("first < last").drop("last"), "passage").where("first < doc_id").select("first", "doc_id").distinct()
    )
    later = lined.select("doc_id", "number", *[F.col(f"passages.{c}").alias(c) for c in ("start", "size", "hash")])
    earlier = lined.select(F.col("doc_id").alias("first"), F.col("passages.hash").alias("first_hash"))
    both = pairs.join(later, "doc_id").join(earlier, "first")

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = [
                (row.doc_id, row.number[at])
                for row in frame.itertuples(index=False)
                for at in repeated_positions(row.first_hash, row.hash, map(range, row.start, row.start + row.size))
            ]
            yield pd.DataFrame(out, columns=["doc_id", "number"])

    return (
        both.drop("first")
        .mapInPandas(align, "doc_id long, number int")
        .groupBy("doc_id")
        .agg(F.collect_set("number").alias("lines"))
    )


def delete_repeated(documents: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) without the passages that earlier ones have.

    A passage is a block of lines with ``min_words`` or more words; "earlier" means
    a smaller doc_id. Adds ``removed_lines``, their number. Other columns stay as
    they are. Null texts stay null, a text that only repeats becomes empty, and
    texts without a repeated passage come back unchanged to the byte. Rows that
    share an id are edited alike. An empty table gives no row.
    """
    removed = repeated_lines(documents.select("doc_id", "text"), min_words).select(F.col("doc_id").alias("_doc_id"), F.col("lines").alias("_lines"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i))
    return (
        documents.drop("removed_lines")
        .join(removed, F.col("doc_id") == F.col("_doc_id"), "left")
        .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("removed_lines", F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")))
        .drop("_doc_id", "_lines")
    )
