"""Packing token sequences of many lengths into windows of one length.

Documents are cut into full windows and a rest. How many rests have which length is a
small histogram. Combinations of up to three lengths that fill a window are enumerated,
and non-negative least squares finds how often to repeat each so that together they use
up the histogram. What rounding leaves is packed greedily, longest first, by the same
kind of repeated combinations. Rows then look up their place in this plan.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.bpe import encode
from contrail.llm.tables import staged

WINDOW = 2048
# Lengths are planned in steps of so many tokens, rounded up.
STEP = 16
END_TOKEN = 1
# Pieces of one length are numbered in so many slices, so that a common length spreads.
SLICES = 128


def combinations(full: int) -> np.ndarray:
    """Columns of how often each length 1..full occurs in up to three lengths that sum to full."""
    triples = [(a, b, full - a - b) for a in range(full + 1) for b in range(a, (full - a) // 2 + 1)]
    out = np.zeros((full + 1, len(triples)))
    for column, parts in enumerate(triples):
        for part in parts:
            out[part, column] += 1
    return out[1:]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the smallest ``|a x - b|``, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        free[np.argmax(gain)] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (trial <= 0)
            if not below.any():
                x = trial
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x += step * (trial - x)
            free &= x > 1e-10
            x[~free] = 0
    return x


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and their repeats that use up ``counts`` exactly.

    ``counts[i]`` is the number of pieces of length ``i + 1``; the last is a full window.
    """
    full, left, out = len(counts), counts.astype(np.int64).copy(), []
    if left.sum():
        shapes = combinations(full)
        repeats = non_negative_least_squares(shapes, left.astype(float))
        for column in np.argsort(-repeats, kind="stable"):
            uses = shapes[:, column].astype(np.int64)
            times = min(int(round(repeats[column])), *(left[uses > 0] // uses[uses > 0]).tolist())
            if times > 0:
                left -= times * uses
                out.append((np.repeat(np.arange(1, full + 1), uses)[::-1].tolist(), times))
    while left.any():
        room, uses = full, np.zeros(full, np.int64)
        for length in range(full, 0, -1):
            uses[length - 1] = min(left[length - 1], room // length)
            room -= uses[length - 1] * length
        times = int((left[uses > 0] // uses[uses > 0]).min())
        left -= times * uses
        out.append((np.repeat(np.arange(1, full + 1), uses)[::-1].tolist(), times))
    return out


def pack(pieces: DataFrame, window: int = WINDOW, length: str = "length") -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    Every piece of 1 to ``window`` tokens gets one place; the pieces of a sequence follow
    each other from offset 0 and have at most ``window`` tokens together. Other columns
    stay, those named like the results are replaced. Pieces that are NULL or empty take
    no place and are left out. ``pieces`` is read more than once, so stage it first.
    """
    pieces = pieces.drop("sequence_id", "offset").where(F.col(length) > 0)
    names = pieces.columns
    full = -(-window // STEP)
    pieces = pieces.withColumns(
        {
            "_units": F.ceil(F.col(length) / STEP).cast("long"),
            "_slice": F.pmod(F.xxhash64(*names), F.lit(SLICES)).cast("long"),
        }
    )
    # At most SLICES rows for each length.
    counts = pieces.groupBy("_units", "_slice").count().toPandas().sort_values(["_units", "_slice"])
    before = {
        (u, s): n
        for u, s, n in zip(
            counts["_units"], counts["_slice"], counts.groupby("_units")["count"].cumsum() - counts["count"]
        )
    }
    totals = np.bincount(counts["_units"].astype(int), counts["count"], full + 1)[1:]
    runs, first = [], 0
    used = np.zeros(full + 1, np.int64)
    for parts, times in plan(totals):
        for place, units in enumerate(parts):
            runs.append((units, used[units], first, place))
            used[units] += times
        first += times
    runs = np.array(sorted(runs) or [(0, 0, 0, 0)], np.int64)
    far = 1 << 44  # more than the pieces of one length
    keys = runs[:, 0] * far + runs[:, 1]

    @F.pandas_udf("sequence_id long, place long")
    def look_up(units: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        rank = np.array([before[key] for key in zip(units, part)], np.int64) + number.to_numpy() - 1
        run = runs[np.searchsorted(keys, units.to_numpy() * far + rank, side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + rank - run[:, 1], "place": run[:, 3]})

    order = Window.partitionBy("_units", "_slice").orderBy(*names)
    placed = pieces.withColumn("_number", F.row_number().over(order)).withColumn(
        "_at", look_up("_units", "_slice", "_number")
    )
    placed = placed.select(*names, F.col("_at.sequence_id").alias("sequence_id"), F.col("_at.place").alias("_place"))
    earlier = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(length).over(earlier), F.lit(0)).cast("long")
    return placed.withColumn("offset", offset).drop("_place")


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Token ids of each document and an end token, cut into full windows and a rest.

    Returns ``doc_id, start, length, ids, doc_tokens`` with ids as little-endian unsigned
    32-bit integers. NULL texts count as empty and give the end token alone.
    """
    end = F.lit(END_TOKEN.to_bytes(4, "little"))
    tokens = encode(docs.select("doc_id", "text"), tokenizer).select("doc_id", F.concat("ids", end).alias("ids"))
    tokens = tokens.withColumn("doc_tokens", (F.length("ids") / 4).cast("long"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(window).cast("long"))
    cut = F.transform(
        starts,
        lambda start: F.struct(
            start.alias("start"), F.substr("ids", (start * 4 + 1).cast("int"), F.lit(4 * window)).alias("ids")
        ),
    )
    cuts = tokens.select("doc_id", "doc_tokens", F.explode(cut).alias("cut"))
    return cuts.select(
        "doc_id",
        "cut.start",
        (F.length("cut.ids") / 4).cast("long").alias("length"),
        "cut.ids",
        "doc_tokens",
    )


def packed_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Which tokens of which document lie where, with a checksum of each piece's ids."""
    pieces = token_pieces(docs, tokenizer, window).withColumn("ids", F.crc32("ids"))
    return pack(staged(pieces.withColumnRenamed("ids", "ids_crc32"), "token-pieces"), window)
