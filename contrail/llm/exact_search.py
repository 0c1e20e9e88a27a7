"""Exact top-k search by inner product over integer vectors grouped by length.

Vectors of similar length form a bucket. Once a query knows ``k`` results, a bucket can
only matter if its longest vector could still beat the worst of them; that ratio is the
smallest cosine a useful vector of the bucket has (its local threshold). A high local
threshold leaves few vectors whose largest query coordinate can fit, a low one leaves
those that are long enough. What remains is scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import staged
from contrail.llm.vectors import FOUND, as_matrix, best_positions, merge_rankings, part_of, usable_vectors

# Lengths in one bucket differ by at most this factor.
BUCKET_RATIO = 1.1
# Vectors, and queries, that one task compares at a time.
BLOCK_ROWS = 32_768
QUERY_ROWS = 128
# From this local cosine threshold on, one coordinate excludes more than length does.
COORDINATE_COSINE = 0.8
# Products below this are exact in doubles.
EXACT_DOUBLE = 2.0**53


def integer_vectors(df: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, v, norm)`` with each component as ``floor(scale * x)``."""
    floored = F.transform("v", lambda x: F.floor(x * scale))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return usable_vectors(df).withColumn("v", floored).withColumn("norm", length)


def candidates(
    query: np.ndarray, length: float, floor: float, units: np.ndarray, norms: np.ndarray
) -> np.ndarray | slice:
    """Vectors of a bucket, longest first, that can reach the score ``floor`` with a query."""
    if floor <= 0 or length == 0:
        return slice(None)
    slack = 1 - 1e-9
    long_enough = int(np.searchsorted(-norms, -slack * floor / length, side="right"))
    cosine = slack * floor / (length * norms[0]) if norms[0] else 2.0
    if cosine > 1 or not long_enough:
        return slice(0)
    if cosine < COORDINATE_COSINE:
        return slice(long_enough)
    unit = query / length
    focus = int(np.argmax(np.abs(unit)))
    middle, reach = unit[focus] * cosine, math.sqrt((1 - cosine**2) * max(0.0, 1 - unit[focus] ** 2))
    sign = 1 if middle >= 0 else -1
    # The coordinate of a vector at this cosine or more lies beyond the nearer bound.
    return np.flatnonzero(sign * units[:long_enough, focus] >= sign * middle - reach - 1e-9)


def search_bucket(queries: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's best ``k`` vectors of one block of a bucket, other than its own."""
    if queries.empty or items.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    items = items.sort_values(["norm", "vec_id"], ascending=[False, True])
    norms, ids = items["norm"].to_numpy(), items["vec_id"].to_numpy()
    small = queries["norm"].max() * norms[0] < EXACT_DOUBLE
    kind = np.float64 if small else object
    both = as_matrix(pd.concat([items["v"], queries["v"]]), np.int64).astype(kind)
    vectors, wanted = both[: len(items)], both[len(items) :]
    units = vectors.astype(float) / np.where(norms, norms, 1)[:, None]
    out = []
    lengths, floors, names = (queries[c].to_numpy() for c in ("norm", "floor", "vec_id"))
    for start in range(0, len(wanted), QUERY_ROWS):
        block = range(start, min(start + QUERY_ROWS, len(wanted)))
        kept = [candidates(wanted[i].astype(float), lengths[i], floors[i], units, norms) for i in block]
        longest = max((s.stop or len(ids) if s != slice(0) else 0) if type(s) is slice else 0 for s in kept)
        shared = wanted[start : block.stop] @ vectors[:longest].T
        for i, at in zip(block, kept):
            if type(at) is slice:
                score, at = shared[i - start][at], np.arange(len(ids))[at]
            else:
                score = vectors[at] @ wanted[i]
            top = best_positions(score, ids[at], k + 1)
            top = top[ids[at][top] != names[i]][:k]
            out.append((np.full(len(top), names[i]), ids[at][top], score[top]))
    found, vec, score = (np.concatenate(x) for x in zip(*out))
    if not small:
        score = np.array([min(max(int(x), -(2**63)), 2**63 - 1) for x in score], dtype=object)
    return pd.DataFrame({"query_id": found, "vec_id": vec, "score": score.astype(np.int64)})


def exact_top_k(queries: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the highest inner product for each query, exactly.

    Both inputs have ``vec_id`` and ``embedding`` and are turned into integer vectors
    (``integer_vectors``). A query does not find its own id. Ties go to the smaller id;
    with fewer than ``k`` items all are returned. Vectors of different widths count as
    filled with zeros, scores beyond the range of a long as its ends. Empty inputs give
    no rows.
    """
    bucket = F.when(F.col("norm") > 0, F.floor(F.log("norm") / math.log(BUCKET_RATIO))).otherwise(-1)
    pool = staged(integer_vectors(items).withColumn("bucket", bucket), "vectors-by-length")
    wanted = staged(integer_vectors(queries), "queries")
    # One row for each bucket: their number is bounded by the range of doubles.
    sizes = pool.groupBy("bucket").agg(F.count("*").alias("n"), F.max("norm").alias("longest")).collect()
    query_count = wanted.count()
    if not sizes or not query_count:
        return wanted.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    groups = -(-query_count // BLOCK_ROWS)
    sizes.sort(key=lambda r: -r["longest"])
    cuts = wanted.sparkSession.createDataFrame(
        [(r["bucket"], -(-r["n"] // BLOCK_ROWS), r["longest"]) for r in sizes], "bucket long, parts long, longest double"
    )
    wanted = wanted.withColumn("grp", part_of(F.col("vec_id"), groups))
    part = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.col("parts"))
    pool = pool.join(F.broadcast(cuts.drop("longest")), "bucket").withColumn("part", part)
    pool = pool.withColumn("grp", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    blocks = cuts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1).cast("array<long>")))
    first = (F.col("bucket") == sizes[0]["bucket"]) & (F.col("part") == 0)
    key = ("bucket", "part", "grp")

    def search(some: DataFrame, from_pool: DataFrame) -> DataFrame:
        pairs = some.groupBy(*key).cogroup(from_pool.groupBy(*key))
        return pairs.applyInPandas(lambda q, x: search_bucket(q, x, k), FOUND.format(score="long"))

    # The longest vectors give each query its first results and so a score to beat.
    none = F.lit(float("-inf"))
    begun = wanted.withColumns({"bucket": F.lit(sizes[0]["bucket"]), "part": F.lit(0).cast("long"), "floor": none})
    head = staged(search(begun, pool.where(first)), "first-results")
    floors = head.groupBy("query_id").agg(F.min("score").alias("low"), F.count("*").alias("n"))
    floor = F.when(F.col("n") >= k, F.col("low").cast("double")).otherwise(none)
    known = wanted.join(floors, wanted["vec_id"] == floors["query_id"], "left").withColumn("floor", floor)
    reach = (F.col("floor") <= 0) | (F.col("norm") * F.col("longest") >= F.col("floor") * (1 - 1e-9))
    # The stated queries meet the blocks of vectors, a block being one row here.
    asked = known.crossJoin(F.broadcast(blocks.where(~first))).where(reach)
    tail = search(asked.select(*key, "vec_id", "v", "norm", "floor"), pool.where(~first))
    return merge_rankings(head.unionByName(tail), k)


def every_50th_vector(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Exact neighbours of the vectors whose id is divisible by 50, among all vectors."""
    return exact_top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k)
