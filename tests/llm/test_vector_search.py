"""Vector searches against brute force."""

import numpy as np
import pytest

pytest.importorskip("fraudmart.llm")
from pyspark.sql import functions as F  # noqa: E402

from fraudmart.llm import bit_sliced, prefix_forest, vector_blocks  # noqa: E402


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.standard_normal(12).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [float("nan")] * 12), (303, [0.0] * 12), (304, [0.5, -0.5]), (300, rows[0][1])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def expected(rows, every, k, change, zero):
    usable = {i: np.pad(v, (0, 12 - len(v))) for i, v in rows if v and not np.isnan(v).any() and (zero or any(v))}
    ids = np.array(sorted(usable))
    matrix = np.array([change(usable[i]) for i in ids])
    for query in ids[ids % every == 0]:
        scores = matrix @ change(usable[query])
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
        yield query, ids[order].tolist(), scores[order].tolist()


def test_bit_sliced_search_is_exact(vectors, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 70)
    rows, table = vectors
    found = bit_sliced.top_scores(table, every=25).toPandas().sort_values("rank")
    for query, ids, scores in expected(rows, 25, 5, lambda v: np.floor(np.array(v) * 256).astype(int), zero=True):
        own = found[found.query_id == query]
        assert (own.vec_id.tolist(), own.score.tolist()) == (ids, scores)


def test_small_tables_are_searched_exactly(vectors):
    rows, table = vectors
    found = prefix_forest.nearest(table, every=25, k=7).toPandas().sort_values("rank")
    for query, ids, scores in expected(rows, 25, 7, np.array, zero=False):
        own = found[found.query_id == query]
        assert own.vec_id.tolist() == ids and np.allclose(own.score, scores)


def test_forest_recall():
    random = np.random.default_rng(3)
    matrix = random.standard_normal((5000, 24))
    near = prefix_forest.Forest(matrix, 32).candidates(matrix[:50], 5000)
    hits = [len(set(np.argsort(-(matrix @ matrix[i]))[:20]) & set(near[i])) / 20 for i in range(50)]
    assert np.mean(hits) >= 0.9 and np.mean([len(n) for n in near]) < 4000


def test_empty_table(vectors):
    _, table = vectors
    assert bit_sliced.top_scores(table.limit(0)).count() == prefix_forest.nearest(table.limit(0)).count() == 0


def test_components_of_any_size_are_scored_exactly(spark):
    rows = [(50, [1.0, 0.5]), (1, [1e10, 0.0]), (2, [2e10, 0.0]), (3, [0.25, 1.0]), (4, [1e300, 0.0]), (5, [None, 1.0]), (6, [-1e300, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = [(r["vec_id"], r["score"]) for r in bit_sliced.top_scores(table).orderBy("rank").collect()]
    assert found == [(4, 2**63 - 1), (2, 1310720000000000), (1, 655360000000000), (3, 64 * 256 + 256 * 128), (6, 1 - 2**63)]
