"""A Merkle manifest of a dataset: one root digest that commits to every row.

The leaves of a group are cut into aligned runs. A builder reads the leaves of its
run in order and appends each node to the run's log as soon as the node is complete,
so the log is in postorder. The last nodes of all runs are the leaves of the next,
much smaller level of runs, until one node is left. A node's place in its log follows
from the sizes of the subtrees before it, so proofs find their siblings by position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.shared import stored
from fraudmart.operators.keys import with_dense_key_within

RUN_BITS = 10  # a run has up to 2^RUN_BITS leaves


def row_digest(*fields: str | Column) -> Column:
    """Digest of a row's fields: each is ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    parts = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def completed_nodes(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes over ``leaves`` up to ``height``, in the order in which they are complete.

    A node without a right sibling has a parent of its own.
    """
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(node: str, level: int) -> None:
        while True:
            log.append(node)
            waiting[level].append(node)
            if level == height or len(waiting[level]) < 2:
                return
            node = sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level] = []
            level += 1

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(height):
        if waiting[level]:
            node, waiting[level] = sha256(waiting[level][0].encode()).hexdigest(), []
            complete(node, level + 1)
    return log


def log_position(level: Column, index: Column, leaves: Column) -> Column:
    """Place (from 0) of the ``index``-th node of a level in the log of a run with so many leaves.

    After c leaves, 2c - popcount(c) nodes are complete. A node is complete with its
    last leaf, or at the end of the run; it then follows those below it.
    """
    last = F.least(F.call_function("shiftleft", index + 1, level), leaves)
    trailing = F.bit_count(last.bitwiseAND(-last) - 1)
    return 2 * last - F.bit_count(last) - 1 + level - trailing


@dataclass
class Tree:
    """Stored runs of all levels, from the leaves up, and the top node of every group."""

    runs: list[DataFrame]
    tops: DataFrame


def build(leaves: DataFrame, group: str, order: str) -> Tree:
    """Build the tree of every ``group`` over ``leaves`` in ascending ``order``.

    ``leaves`` has ``group``, ``order`` and ``digest``; further columns are kept with
    the leaf, should be small and have names without a leading underscore. Null groups are a group of their own; null orders
    come first, and equal orders are put in order of their digests. Any number of
    leaves of a group is spread over the cluster. Without leaves there are no groups.
    """
    ordered = leaves.withColumn("_group", F.col(group)).withColumn("_order", F.col(order))
    ranked = with_dense_key_within(ordered, "_group", [F.col("_order").asc_nulls_first(), F.col("digest")], "_rank")
    member = F.struct((F.col("_rank") - 1).alias("_at"), *[F.col(f"`{c}`") for c in leaves.columns])
    level = stored(ranked.select("_group", member.alias("member")))
    runs: list[DataFrame] = []
    while True:
        sizes = level.groupBy(F.col("_group").alias("_g")).agg(F.count("*").alias("_size"))
        # As many levels as it takes to leave one node, at most RUN_BITS in one run.
        height = F.least(F.length(F.conv((F.col("_size") - 1).cast("string"), 10, 2)), F.lit(RUN_BITS))
        sizes = sizes.withColumn("height", F.when(F.col("_size") > 1, height).otherwise(0))
        grouped = (
            level.groupBy("_group", F.shiftright(F.col("member._at"), RUN_BITS).alias("run"))
            .agg(F.sort_array(F.collect_list("member")).alias("members"))
            .join(sizes, F.col("_group").eqNullSafe(F.col("_g")))
            .select("_group", "run", "height", "members")
            .withColumn("id", F.monotonically_increasing_id())
        )
        grouped = stored(grouped)

        def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                logs = [completed_nodes(x, h) for x, h in zip(frame.digests, frame.height, strict=True)]
                yield pd.DataFrame({"id": frame.id, "log": logs})

        logs = grouped.select("id", "height", F.col("members.digest").alias("digests")).mapInPandas(write, "id long, log array<string>")
        runs.append(stored(grouped.join(logs, "id").drop("id")))
        last = F.element_at("log", -1)
        if not runs[-1].where("run > 0").take(1):
            return Tree(runs, runs[-1].select("_group", last.alias("digest")))
        level = stored(runs[-1].select("_group", F.struct(F.col("run").alias("_at"), last.alias("digest")).alias("member")))


def _own_path(at: Column) -> Column:
    """Siblings of a run's ``at``-th leaf, from its level up, each with its side."""
    leaves = F.size("members").cast("long")

    def step(level: Column) -> Column:
        index = F.call_function("shiftright", at, level)
        other = index.bitwiseXOR(F.lit(1))
        exists = F.call_function("shiftleft", other, level) < leaves
        sibling = F.when(exists, F.element_at("log", (log_position(level, other, leaves) + 1).cast("int"))).otherwise("")
        left = index % 2 == 1
        return F.struct(F.when(left, sibling).otherwise("").alias("before"), F.when(left, "").otherwise(sibling).alias("after"))

    return F.when(F.col("height") > 0, F.transform(F.sequence(F.lit(0), F.col("height") - 1), step)).otherwise(F.array())


def proofs(tree: Tree) -> DataFrame:
    """Every leaf with its columns, ``_group`` and ``path``.

    ``path`` has one step a level: the digests ``before`` and ``after`` the node that
    are hashed with it, empty where there is none.
    """
    above = None
    for runs in reversed(tree.runs):
        if above is not None:
            upper = above.select(F.col("_group").alias("_g"), F.col("_at").alias("_run"), F.col("path").alias("_above"))
            runs = runs.join(upper, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("run") == F.col("_run")))
        rest = F.array() if above is None else F.col("_above")
        # Paths are made within a run, so that its log isn't copied for every leaf.
        above_ = rest.cast("array<struct<before:string,after:string>>")
        each = F.transform("members", lambda member, at: F.struct(member.alias("member"), F.concat(_own_path(at.cast("long")), above_).alias("path")))
        above = runs.select("_group", F.inline(each)).select("_group", "member.*", "path")
    return above


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings of a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


@dataclass
class Manifest:
    """The trees of all groups, and the tree over their top nodes."""

    groups: Tree
    whole: Tree

    def proofs(self) -> DataFrame:
        """Every leaf with its columns, ``subroot``, ``root`` and its ``path`` to the root."""
        tops = proofs(self.whole).select("subroot", F.col("name").alias("_name"), F.col("path").alias("_rest"))
        root = self.whole.tops.select(F.col("digest").alias("root"))
        return (
            proofs(self.groups)
            .join(tops.crossJoin(F.broadcast(root)), F.col("_group").eqNullSafe(F.col("_name")))  # root is one row
            .withColumn("path", F.concat("path", "_rest"))
            .drop("_group", "_at", "_name", "_rest")
        )


def manifest(leaves: DataFrame, group: str, order: str) -> Manifest:
    """The manifest of ``leaves``: a tree for every ``group`` and one over the groups.

    Groups are ordered by the bytes of their names, null first. See :func:`build`.
    """
    groups = build(leaves, group, order)
    tops = groups.tops.select(
        F.lit(0).alias("all"), F.col("_group").alias("name"), F.col("digest").alias("subroot"), "digest"
    )
    return Manifest(groups, build(tops, "all", "name"))


def verify(rows: DataFrame, fields: Sequence[str], received: Sequence[str | Column], *, group: str, order: str) -> DataFrame:
    """Check received rows against the manifest of the original ones.

    ``fields`` make an original row's leaf; ``received`` are the same fields of the row
    as it arrived. Returns ``order``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (digest of the siblings), ``folded_root`` (what the received row leads to) and
    ``verified``. Repeated rows are leaves of their own; very long texts only pass
    through the digest; an empty table gives no row.
    """
    leaves = stored(rows.select(group, order, row_digest(*fields).alias("digest"), row_digest(*received).alias("received")))
    folded = fold(F.col("received"), F.col("path"))
    return (
        manifest(leaves, group, order)
        .proofs()
        .select(
            order,
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            siblings_digest(F.col("path")).alias("proof_sha256"),
            folded.alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
