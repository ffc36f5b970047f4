"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight
(Efraimidis-Spirakis). A source that must give more than it has first gives
complete epochs; the rest is the start of its documents in key order, up to its
word budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.llm.shared import WORD, stored

BINS = 4096
PASSES = 3


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The words each source should give: ``share`` of all words, dealt by weight.

    Sources take ``weights`` in turn, in code point order with null last. No
    target exceeds ``most`` times its source's words; the excess is dealt again.
    ``sizes`` has one row per source (``source``, ``source_size``), so the
    windows here order sources, not documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("_weight"),
        (F.col("source_size") * most).alias("_cap"),
    )
    # A source is at its cap if the level that is left for it and all later ones reaches its cap.
    rising = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = F.max("_level").over(everything)
    return weighed.select("*", (left / F.sum("_weight").over(after)).alias("_level")).select(
        "source",
        "source_size",
        F.least("_cap", F.greatest(level, F.lit(0.0)) * F.col("_weight")).alias("target"),
    )


def _fill(rows: DataFrame, last: bool) -> DataFrame:
    """Take the start of each source's open documents in key order, up to ``_left`` words.

    Totals of key ranges place a document without ordering a whole source in one
    task. In the last pass, the document at the end is taken too if that brings
    the source nearer to its budget.
    """
    within = Window.partitionBy("source", "_bin").orderBy("_key", "doc_id", "_row")
    bins = rows.where("_open").groupBy("source", "_bin").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bins.select(
        F.col("source").alias("_source"),
        F.col("_bin").alias("_at"),
        F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"),
    )
    placed = (
        rows.withColumn("_sum", F.sum(F.when(F.col("_open"), F.col("size")).otherwise(0)).over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_at")), "left")
        .withColumn("_end", F.col("_sum") + F.coalesce("_offset", F.lit(0)))
    )
    slack = F.when(F.lit(last), F.col("size") / 2).otherwise(0)
    taken = F.col("_open") & (F.col("_end") - slack <= F.col("_left"))
    return placed.withColumn("_taken", F.col("_taken") | taken).drop("_source", "_at", "_offset", "_sum", "_end")


def mix(
    documents: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    quality: DataFrame | None = None,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document (``doc_id``, ``text``, ``source``) the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (its source's), ``copies`` and ``taken`` (``copies`` x ``size``). Documents are
    taken whole. ``quality`` gives positive weights (``doc_id``, ``weight``; one row per
    document): of two documents, the one with the larger weight is likelier to be in
    the incomplete epoch; none or null counts as 1. Keys are seeded hashes of ``doc_id``, so reruns agree.

    Null and empty texts have size 0 and take part with no words. A null source is
    a source of its own. Repeated rows are documents of their own. An empty table gives no row.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(1.0)), F.lit(1e-6))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    # Words are counted before the weights are joined, so that no text is shuffled.
    counted = documents.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("_row"),
    )
    if quality is None:
        weighed = counted.withColumn("weight", F.lit(1.0))
    else:
        weighed = counted.join(quality.select("doc_id", "weight"), "doc_id", "left")
    sized = stored(weighed.select("doc_id", "source", "size", (-F.log(uniform) / weight).alias("_key"), "_row"))
    wanted = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = wanted.select(
        F.col("source").alias("_source"), "source_size", "target", epochs.cast("long").alias("_epochs")
    ).withColumn("_budget", F.col("target") - F.col("_epochs") * F.col("source_size"))
    rows = (
        sized.join(wanted, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .select("*", F.floor((1 - F.exp(-F.col("_key"))) * BINS).cast("int").alias("_bin"), F.lit(False).alias("_taken"))
    )
    for step in range(PASSES):
        used = rows.groupBy("source").agg(F.sum(F.when(F.col("_taken"), F.col("size")).otherwise(0)).alias("_used"))
        used = used.withColumnRenamed("source", "_source")
        rows = (
            rows.join(used, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_left", F.col("_budget") - F.col("_used"))
            .withColumn("_open", ~F.col("_taken") & (F.col("size") > 0) & (F.col("size") <= F.col("_left") * (1 if step < PASSES - 1 else 2)))
            .drop("_source", "_used")
        )
        rows = stored(_fill(rows, last=step == PASSES - 1).drop("_left", "_open"))
    copies = F.col("_epochs") + F.col("_taken").cast("long")
    return rows.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "_row",
    )
