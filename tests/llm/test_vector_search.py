"""Both vector searches against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from contrail.llm import exact_search, permutation_index


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    made = rng.normal(size=(700, 16)) * rng.lognormal(size=(700, 1))
    made[100:140] = made[99] * 1.01  # ties and near copies
    return made


def table(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(10_000, None, "x"), (10_050, [float("nan")] * 16, "x"), (10_100, [None] * 16, "x"), (None, [1.0] * 16, "x"), (5, rows[5][1], "x")]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")


def nearest(scores, own, k):
    order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != own]
    return [(i, scores[i]) for i in order[:k]]


def test_exact_search(spark, vectors):
    whole = np.floor(vectors * 256)
    rows = exact_search.every_50th_vector(table(spark, vectors)).orderBy("query_id", "rank").collect()
    got = [(r["query_id"], r["vec_id"], r["score"]) for r in rows]
    assert got == [(q, i, s) for q in range(0, 700, 50) for i, s in nearest(whole @ whole[q], q, 5)]


def test_permutation_index_finds_most(spark, vectors):
    rows = permutation_index.every_20th_vector(table(spark, vectors)).collect()
    got = {(r["query_id"], r["vec_id"]) for r in rows}
    want = {(q, i) for q in range(0, 700, 20) for i, _ in nearest(vectors @ vectors[q], q, 20)}
    assert len(got & want) >= 0.9 * len(want)


def test_empty_tables(spark, vectors):
    none = table(spark, vectors).limit(0)
    assert exact_search.every_50th_vector(none).count() == 0
    assert permutation_index.every_20th_vector(none).count() == 0
