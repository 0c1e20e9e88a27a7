"""Approximate nearest neighbours with a permutation index.

A bounded sample of vectors serves as pivots. Each vector is represented by the order in
which it sees them, nearest first. Per pivot, an inverted file holds at which place every
vector has it. Vectors whose places differ least from the query's (Spearman's footrule)
are scored with the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import staged
from contrail.llm.vectors import FOUND, as_matrix, best_positions, merge_rankings, part_of, usable_vectors

# Pivots are a sample of this size; places fit a signed byte.
PIVOTS = 128
# Vectors in one part of the index, and queries that search it at a time.
PART_ROWS = 16_384
# The share of each part that is scored exactly, and the least number of vectors.
RERANKED_SHARE = 0.1
RERANKED_LEAST = 1_000


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot (row) its place in the order in which each vector (column) sees it."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int8)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int8)[None, :], axis=1)
    return np.ascontiguousarray(places.T)


def search_part(queries: pd.DataFrame, items: pd.DataFrame, pivots: list, k: int, share: float) -> pd.DataFrame:
    """Each query's best ``k`` vectors found in one part of the index, other than its own."""
    if queries.empty or items.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    ids, names = items["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    every = as_matrix(pd.concat([items["v"], queries["v"], pd.Series(pivots)]))
    vectors, wanted = every[: len(ids)], every[len(ids) : len(ids) + len(names)]
    centre = every[len(ids) + len(names) :]
    postings, asked = pivot_places(vectors, centre), pivot_places(wanted, centre)
    scored = max(k + 1, RERANKED_LEAST, int(len(ids) * share))
    far, step = np.empty(len(ids), np.int16), np.empty(len(ids), np.int8)
    out = []
    for i, name in enumerate(names):
        far[:] = 0
        for posting, place in zip(postings, asked[:, i]):
            np.subtract(posting, place, out=step)
            np.abs(step, out=step)
            np.add(far, step, out=far)
        near = np.argpartition(far, scored)[:scored] if scored < len(ids) else np.arange(len(ids))
        score = np.einsum("ij,j->i", vectors[near], wanted[i])
        top = best_positions(score, ids[near], k + 1)
        top = top[ids[near][top] != name][:k]
        out.append((np.full(len(top), name), ids[near][top], score[top]))
    found, vec, score = (np.concatenate(x) for x in zip(*out))
    return pd.DataFrame({"query_id": found, "vec_id": vec, "score": score})


def nearest(queries: DataFrame, items: DataFrame, k: int = 20, share: float = RERANKED_SHARE) -> DataFrame:
    """About the ``k`` nearest items of each query by inner product, nearest first.

    All items are indexed, in parts that each fit a task; only the pivots are a sample.
    ``share`` of each part is scored exactly, and 1 makes the search exact. Zero vectors
    and those that ``usable_vectors`` leaves out take no part. A query does not find its
    own id; ties go to the smaller id. Empty inputs give no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        return usable_vectors(df).where(F.exists("v", lambda x: x != 0))

    pool, wanted = staged(usable(items), "vectors"), staged(usable(queries), "queries")
    pivots = [list(r["v"]) for r in pool.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    parts = max(1, -(-pool.count() // PART_ROWS))
    groups = max(1, -(-wanted.count() // PART_ROWS))

    def spread(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<long>"))
        return df.withColumn(own, part_of(F.col("vec_id"), n)).withColumn(other, every)

    # Every group of queries meets every part of the index.
    asked = spread(wanted, "grp", groups, "part", parts).groupBy("part", "grp")
    index = spread(pool, "part", parts, "grp", groups).groupBy("part", "grp")
    found = asked.cogroup(index).applyInPandas(
        lambda q, x: search_part(q, x, pivots, k, share), FOUND.format(score="double")
    )
    return merge_rankings(found, k)


def every_20th_vector(vectors: DataFrame, k: int = 20) -> DataFrame:
    """Near neighbours of the vectors whose id is divisible by 20, among all vectors."""
    return nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors, k)
