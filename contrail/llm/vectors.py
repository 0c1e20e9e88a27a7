"""Shared steps of the vector searches: clean vectors, blocks of rows, merged rankings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score {score}"


def usable_vectors(df: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Rows ``(vec_id, v)`` with finite double components, one for each id.

    Rows without an id and vectors that are NULL, empty or hold a NULL or non-finite
    component take no part. Of several vectors with one id the smallest counts.
    """
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
    return rows.groupBy(F.col(key).cast("long").alias("vec_id")).agg(F.min(v).alias("v"))


def as_matrix(column: pd.Series, dtype: type = np.float64) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled with zeros."""
    width = max(map(len, column))
    out = np.zeros((len(column), width), dtype)
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def best_positions(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first, ties to the smaller id."""
    if len(scores) > k:
        at_least = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at_least = np.arange(len(scores))
    return at_least[np.lexsort((ids[at_least], -scores[at_least]))[:k]]


def part_of(key: Column, parts: int) -> Column:
    """An even, repeatable split of rows into ``parts`` by their key."""
    return F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts)).cast("long")


def merge_rankings(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's partial results, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
