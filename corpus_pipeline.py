"""Turn raw documents into packed training sequences, one stage after another.

Every stage takes the documents that the one before it kept, and all but the last
return the columns of ``documents``. Each stage's result is written as Parquet and
read again, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm import line_dedup, mixing, packing, simhash, toxicity
from fraudmart.llm.queries import quality_weights, tokenizer_file
from fraudmart.llm.shared import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain, trained on the labelled ones, doesn't reject."""
    labels = read(spark, sf_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.fit_chain(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.judge(docs, chain).where(~F.col("is_toxic")).select(docs.columns)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 or more words that an earlier one has."""
    edited = line_dedup.delete_repeated(docs)
    return edited.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    Rows are told apart by their own number: of rows that repeat a doc_id in one group
    a single one stays, and a document without an id stays if its group has no other.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(numbered.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return numbered.join(first, "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it.

    Rows are told apart by their own number, so that those without an id or with a
    repeated one are taken as often as their text asks for.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    weights = numbered.select("_row", "doc_id").join(quality_weights(read(spark, sf_dir, "labels")), "doc_id")
    copies = mixing.mix(
        numbered.select(F.col("_row").alias("doc_id"), "text", "source"),
        quality=weights.select(F.col("_row").alias("doc_id"), "weight"),
    )
    taken = copies.where("copies > 0").select(F.col("doc_id").alias("_row"), "copies")
    return numbered.join(taken, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that fill sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
