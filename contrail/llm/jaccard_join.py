"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Similar sets differ in few elements. Documents are put in bands by the size of their sets,
and the hash space is cut into segments, so many that a similar pair must agree in one.
Each set is indexed by its subset in every segment. Where it costs less, fewer and larger
segments also list the subsets with one element deleted, since two such neighbourhoods
meet even when the segment differs by one element. Pairs that meet are checked exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.groups import connected_groups
from contrail.llm.tables import flag_possible, staged

# Two documents link when 100 * common >= PERCENT * united shingles.
PERCENT = 85
SHINGLE_WORDS = 4
# Different cuts of the hash space that a set with an empty segment goes through.
CUTS = 4
# For the cost of an index: what a chance match costs against a row, and the share of a
# text that may come from passages which many documents have. Nearly all chance matches end
# at the sketches, so they cost little more than the rows, which are sorted and sent around.
MATCH_COST, COMMON_SHARE = 10.0, 0.5
# Members of the largest group under a key that the rows outside of it are compared with
# before all rows are.
SPOKESMEN = 8
# Bits of the sketch that bounds how far two sets differ, for sets of up to so many elements.
# Larger sets have twice, four times ... as many.
SKETCH_BITS, SKETCHED_ELEMENTS = 1024, 1000
REMEMBERED_WORDS = 500_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


word_hashes = WordHashes()


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A fixed shuffle of 64-bit numbers."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run.

    Words are cut at ASCII white space and compared without ASCII case.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, found), np.uint64, len(found))
    length = min(words, len(found))
    run = np.full(len(found) - length + 1, length, np.uint64)
    for i in range(length):
        run = mixed(run * np.uint64(0x100000001B3) + hashes[i : i + len(run)])
    return np.unique(run)


@lru_cache(maxsize=1)
def size_bands(percent: int = PERCENT) -> np.ndarray:
    """First size of each band. Sets as similar as asked lie in one band or in neighbours."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


@lru_cache(maxsize=None)
def segments_of(band: int, percent: int = PERCENT) -> tuple[int, int, int]:
    """How many segments a band has, how many of them list one-element deletions, and how many are spare.

    A similar pair whose smaller set is in the band differs in at most ``most`` elements.
    A plain segment uses up one difference, one with deletions two. Agreeing in an empty
    segment tells nothing, so there are spare segments for the empty ones to expect.
    """
    starts = size_bands(percent)
    size, largest = int(starts[band]), int(starts[band + 1]) - 1
    most = largest * (100 - percent) // percent

    def spare(deleting: int) -> int:
        in_one = size / (most + 1 - deleting)
        empty = (most + 1 - 2 * deleting + 2 * deleting * (1 + in_one)) * np.exp(-in_one)
        return int(np.ceil(empty + 2 * np.sqrt(empty))) if empty > 0.25 else 0

    def cost(deleting: int) -> float:
        count = most + 1 - deleting
        in_one = size / count
        rows = count + spare(deleting) + deleting * in_one
        return rows + MATCH_COST * (
            (count - deleting) * COMMON_SHARE**in_one + deleting * COMMON_SHARE ** max(0.0, in_one - 1)
        )

    # The cost has one valley, and a large set's is at its first steps.
    deleting = 0
    while 2 * (deleting + 1) <= most + 1 and cost(deleting + 1) < cost(deleting):
        deleting += 1
    return most + 1 - deleting + spare(deleting), deleting, spare(deleting)


def index_keys(elements: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of a set. Two similar sets have one in common.

    They agree in one more segment than are spare. So they meet in the first cut, unless both
    have more empty segments than that; such sets go through further cuts.
    """
    own = int(np.searchsorted(size_bands(percent), len(elements), side="right")) - 1
    keys = []
    for band in {own, max(0, own - 1)}:
        count, deleting, spare = segments_of(band, percent)
        for cut in range(CUTS):
            values = elements if cut == 0 else np.sort(mixed(elements, cut))
            segment = ((values >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            weights = mixed(values, 99)
            ends = np.searchsorted(segment, np.arange(count + 1, dtype=np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weights)])[ends]
            subset = np.diff(sums)
            sizes = np.diff(ends)
            names = np.arange(count, dtype=np.uint64)
            listed = int(ends[deleting])
            deleted = subset[segment[:listed].astype(int)] - weights[:listed]
            every = np.concatenate([subset, deleted])
            names = np.concatenate([names, segment[:listed]])
            left = np.concatenate([sizes, sizes[segment[:listed].astype(int)] - 1])
            last = cut == CUTS - 1
            # Sets that agree only in having nothing there meet in another cut.
            keep = slice(None) if last else left > 0
            salt = (band * CUTS + cut) * 2_000_003
            keys.append(mixed(every[keep] ^ mixed(names[keep], salt)))
            # One difference may be left out of a segment with deletions, which counts twice.
            if 2 * (sizes[:deleting] < 2).sum() + (sizes[deleting:] < 1).sum() <= spare:
                break
    return np.unique(np.concatenate(keys))


def _per_text(docs: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), 500):
                yield work(rows.iloc[start : start + 500])

    return docs.mapInPandas(run, schema)


def set_name(elements: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    return int(xxhash.xxh3_64_intdigest(elements.tobytes()) >> 1)


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """Bits that each element of a set flips one of.

    The sketches of two sets differ in at most as many bits as the sets in elements. Halves of
    a longer sketch, one upon the other, give the shorter one.
    """
    bits = SKETCH_BITS << max(0, (len(elements) - 1) // SKETCHED_ELEMENTS).bit_length()
    flips = np.bincount((elements % np.uint64(bits)).astype(int), minlength=bits) & 1
    return np.packbits(flips.astype(bool)).view(np.int64)


def may_link(one: str, two: str, percent: int) -> Column:
    """Whether sizes ``n`` and sketches of two rows leave it open that their sets are similar."""
    n1, n2 = F.col(f"{one}.n"), F.col(f"{two}.n")
    x, y = F.col(f"{one}.sketch"), F.col(f"{two}.sketch")

    def close(differing: Column) -> Column:
        return (100 + percent) * differing <= (100 - percent) * (n1 + n2)

    def first(words: int) -> Column:
        apart = [F.bit_count(F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i)))) for i in range(words)]
        return sum(apart[1:], apart[0])

    def halved(sketch: Column, size: Column) -> Column:
        upon = F.zip_with(F.slice(sketch, 1, size), F.slice(sketch, size + 1, size), lambda a, b: a.bitwiseXOR(b))
        return F.when(F.size(sketch) > size, upon).otherwise(sketch)

    # Sets of near sizes have sketches of equal or neighbouring lengths.
    size = F.least(F.size(x), F.size(y))
    apart = F.zip_with(halved(x, size), halved(y, size), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    words = SKETCH_BITS // 64
    is_short = (F.size(x) == words) & (F.size(y) == words)
    whole = F.aggregate(apart, F.lit(0), lambda total, bits: total + bits)
    near_size = 100 * F.least(n1, n2) >= percent * F.greatest(n1, n2)
    return near_size & F.when(is_short, close(first(4)) & close(first(words))).otherwise(close(whole))


def similar_groups(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each document.

    ``component_id`` is the smallest id that can be reached by links, the own id included.
    Documents with equal sets are one node. Texts that are NULL or have no words have no
    shingles and no links. Repeated rows give repeated results; a NULL id names no group,
    so such a row has the smallest id of its group or NULL.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start : start + 500]
                sets = [shingles(x, words) for x in rows["text"]]
                names = [set_name(s) if len(s) else None for s in sets]
                own = pd.DataFrame(
                    {"node": pd.array(names, "Int64"), "doc_id": rows["doc_id"].astype("Int64").array}
                )
                own["n_shingles"] = pd.array(list(map(len, sets)), "Int64")
                own["text_id"] = rows["text_id"].astype("Int64").array
                own["sketch"] = list(map(parity_sketch, sets))
                own["key"] = pd.util.hash_pandas_object(own[["node", "doc_id"]], index=False).to_numpy().view(np.int64)
                yield own[["key", "node", "doc_id", "n_shingles", "text_id", "sketch"]]
                fresh = {node: s for node, s in zip(names, sets) if node is not None and node not in seen}
                seen.update(fresh)
                if fresh:
                    found = [index_keys(s, percent).view(np.int64) for s in fresh.values()]
                    keys = pd.DataFrame({"key": np.concatenate(found), "node": np.repeat([*fresh], list(map(len, found)))})
                    none = pd.Series(pd.NA, keys.index, "Int64")
                    yield keys.assign(doc_id=none, n_shingles=none, text_id=none, sketch=None)

    # One reading of the texts gives a row for each document, under a key of its own, and
    # the rows of the index. Under each key the smallest node leads; the others are
    # compared with it first.
    order = Window.partitionBy("key").orderBy("node")
    row = "key long, node long, doc_id long, n_shingles long, text_id long, sketch array<long>"
    of_document = F.col("n_shingles").isNotNull()
    index = docs.mapInPandas(rows_of, row)
    index = index.withColumn("leader", F.first("node").over(order)).where(of_document | (F.col("node") != F.col("leader")))
    index = staged(index, "index-keys")
    nodes = index.where(of_document).select("doc_id", "n_shingles", "node", "text_id")
    led = index.where(~of_document).select("key", "node", "leader")
    # Of an id that is NULL or stands for several texts the text's hash tells which it is. The
    # largest pair has a NULL id only if no row of the set has another.
    of_node = index.where(of_document & F.col("node").isNotNull()).groupBy("node").agg(
        F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.max(F.struct("doc_id", "text_id")).alias("place")
    )
    sketches = staged(of_node, "set-sketches")

    def elements_of(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"node": rows["node"], "elements": [shingles(x, words).view(np.int64) for x in rows["text"]]})

    def linked(some: DataFrame) -> DataFrame:
        """The pairs whose sets are similar. Only texts of these pairs are read again."""
        met = some.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        places = staged(sketches.join(met, "node").select("node", "place"), "compared-places")
        wanted = flag_possible(docs, F.col("text_id"), places.select("place.text_id")).where("_possible")
        same = wanted["doc_id"].eqNullSafe(F.col("place.doc_id")) & (wanted["text_id"] == F.col("place.text_id"))
        texts = wanted.join(places, same).select("node", "text").dropDuplicates(["node"])
        sets = staged(_per_text(texts, elements_of, "node long, elements array<long>"), "compared-sets")
        one = sets.select(F.col("node").alias("a"), F.col("elements").alias("x"))
        two = sets.select(F.col("node").alias("b"), F.col("elements").alias("y"))
        common = some.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("x", "y")))
        return common.where(
            100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))
        ).select("a", "b")

    pairs = led.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    one, two = sketches.alias("one"), sketches.alias("two")
    pairs = pairs.join(one, F.col("a") == F.col("one.node")).join(two, F.col("b") == F.col("two.node"))
    pairs = staged(pairs.where(may_link("one", "two", percent)).select("a", "b"), "pairs")
    links = staged(linked(pairs), "links")
    groups = staged(connected_groups(links), "groups")

    def still_apart(groups: DataFrame) -> DataFrame:
        """The rows under keys whose rows are in different groups."""
        named = led.join(groups, led["node"] == groups["id"], "left").select(
            "key", "node", F.coalesce("group_id", "node").alias("grp")
        )
        split = named.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
        rest = named.join(split.select("key"), "key").join(sketches.select("node", "n", "sketch"), "node")
        return staged(rest, "still-apart")

    def near_pairs(one: DataFrame, two: DataFrame, apart: Column) -> DataFrame:
        """Pairs under one key, unless their sketches show that they differ too much."""
        one, two = one.alias("one"), two.alias("two")
        met = one.join(two, (F.col("one.key") == F.col("two.key")) & apart & may_link("one", "two", percent))
        return staged(met.select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct(), "pairs")

    # Of many near copies some are too unlike the leader, but not unlike the others. Most of
    # them join the group here, and need not be compared with every member.
    rest = still_apart(groups)
    size = F.count("*").over(Window.partitionBy("key", "grp"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("size"), "grp", F.xxhash64("node")))
    spokesmen = rest.withColumn("size", size).withColumn("place", place).where((F.col("place") <= SPOKESMEN) & (F.col("size") > 1))
    more = near_pairs(rest, spokesmen, F.col("one.grp") != F.col("two.grp"))
    if not more.isEmpty():
        links = staged(links.unionByName(linked(more)), "links")
        groups = staged(connected_groups(links), "groups")
        rest = still_apart(groups)
    # Rows that are still in different groups are compared with each other.
    more = near_pairs(rest, rest, F.col("one.grp") < F.col("two.grp"))
    if not more.isEmpty():
        groups = connected_groups(links.unionByName(linked(more)))
    placed = nodes.join(groups, nodes["node"] == groups["id"], "left").withColumn("grp", F.coalesce("group_id", "node"))
    names = placed.where(F.col("grp").isNotNull()).groupBy("grp").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "grp", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
