"""Every pipeline stage on odd rows, all invented: no id, a repeated id, no text, repeated rows, an empty table."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
from pyspark.sql import functions as F  # noqa: E402

from fraudmart.llm import line_dedup, simhash  # noqa: E402

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("stages")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, f"document {i} tells its own story of {i * i} words", "en", f"s{i % 3}", 40) for i in range(40)]
    rows += [(None, "nobody gave this one an id", None, None, None), (7, "another text with a known id", "en", "s1", 28)]
    rows += [(90, None, "en", "s0", None), (91, "", "en", "s0", 0), rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, folder, documents, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, documents, folder)
    assert result.count() > 0
    if name != "packing":
        assert result.columns == documents.columns
    assert stage(spark, documents.limit(0), folder).count() == 0


def test_the_mix_takes_documents_without_an_id_and_each_row_of_a_repeated_one(spark, folder):
    # A single source must give half as much again as it has: every row once, some twice.
    rows = [(None, "one two three"), (5, "four five six"), (5, "seven eight nine"), (6, "ten eleven twelve")]
    table = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], SCHEMA)
    taken = [r["text"] for r in corpus_pipeline.mix_sources(spark, table, folder).collect()]
    assert set(taken) == {t for _, t in rows}
    assert len(taken) == 6 and max(taken.count(t) for t in taken) == 2


def test_near_duplicates_without_an_id(spark):
    rows = [(None, "alone in the world"), (None, "two of a kind here"), (4, "two of a kind here"), (2, "two of a kind here")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in found), key=str) == [(2, 2), (4, 2), (None, 2), (None, None)]


def test_line_dedup_keeps_columns_of_any_name(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, passage, 5), (2, f"new\n{passage}", 6)], "doc_id long, text string, lines int")
    found = {r["doc_id"]: (r["text"], r["lines"]) for r in line_dedup.delete_repeated(rows.withColumn("number", F.lit(1))).collect()}
    assert found == {1: (passage, 5), 2: ("new", 6)}
