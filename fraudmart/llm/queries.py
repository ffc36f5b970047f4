"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm import bit_sliced, bpe, lexical, line_dedup, maxent_lm, mixing, packing, prefix_forest, simhash, token_counts, toxicity
from fraudmart.llm.shared import read


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition, read where the job starts; by default from ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens from all documents."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return prefix_forest.nearest(read(spark, data_dir, "embeddings"))


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents with the chain's categories."""
    labels = read(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return read(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    chain = toxicity.fit_chain(toxicity_labels(spark, data_dir))
    return toxicity.judge(read(spark, data_dir, "documents").select("doc_id", "text"), chain).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated(documents)


def quality_weights(labels: DataFrame) -> DataFrame:
    """A weight for each labelled document: good 2, bad 0.5, unknown null."""
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
    return labels.groupBy("doc_id").agg(F.max(weight).alias("weight"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    weights = quality_weights(read(spark, data_dir, "labels"))
    return mixing.mix(read(spark, data_dir, "documents"), quality=weights).select("doc_id", "size", "source_size", "target", "taken")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of the corpus."""
    return maxent_lm.score(read(spark, data_dir, "documents"))


def top_vector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth embedding."""
    return bit_sliced.top_scores(read(spark, data_dir, "embeddings"))


def ranked_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    definition = tokenizer_file("word_bpe_49k.json")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return bpe.decode(bpe.encode(read(spark, data_dir, "documents"), definition), definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
