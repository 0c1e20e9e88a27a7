"""Removing every byte of long strings that occur more than once in a corpus.

Each text is cut into runs of neighbouring windows that share an anchor, the smallest hash
of a short string in the window. Equal windows have equal anchors, so a run whose text
occurs elsewhere is repeated as a whole, and only anchors with different surroundings
need a closer look. Those surroundings are joined to one text per task, whose suffix array
gives its Burrows-Wheeler transform. Extending intervals backwards, breadth first, finds
the common prefixes of neighbouring suffixes by increasing length, up to the window length:
neighbours without one by then share a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import staged

LENGTH = 400
GRAM = 32
# Bytes that one task arranges into a suffix array.
BYTES_AT_ONCE = 2_000_000
# An anchor with more surroundings than this has its windows compared one by one by Spark.
MOST_SURROUNDINGS = 4_000
PLACE_BITS = np.uint64(30)

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class StringHashes:
    """Hashes of any substrings of one text."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data))[:-1], dtype=np.uint64)]
        )
        self.back = powers(UNBASE, len(data))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def anchored_runs(text: bytes, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: ``anchor``, ``content`` (a hash), ``start`` and ``end`` in bytes."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        return {name: np.zeros(0, np.int64) for name in ("anchor", "content", "start", "end")}
    hashes = StringHashes(data)
    grams = np.arange(len(data) - gram + 1)
    value = hashes.of(grams, grams + gram)
    # The place makes equal strings in one window distinct: the first one counts.
    ranked = (value >> PLACE_BITS << PLACE_BITS) | grams.astype(np.uint64)
    width = length - gram + 1
    filled = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    filled[: len(ranked)] = ranked
    blocks = filled.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(len(data) - length + 1)
    least = np.minimum(after[starts], before[starts + width - 1])
    place = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    end = np.append(first[1:], len(starts)) - 1 + length
    at = place[first]
    content = mixed(hashes.of(first, end) ^ (at - first).astype(np.uint64))
    return {"anchor": value[at].view(np.int64), "content": content.view(np.int64), "start": first, "end": end}


def suffix_order(symbols: np.ndarray, packed: np.ndarray, short: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in the order of at least their first ``length`` symbols, by doubling known prefixes."""
    n = len(symbols)
    places = np.arange(n)
    order = np.lexsort((np.where(short, places, -1), packed))
    known = 7
    new = np.ones(n, bool)
    new[1:] = (packed[order[1:]] != packed[order[:-1]]) | short[order[1:]] | short[order[:-1]]
    while True:
        group = np.maximum.accumulate(np.where(new, places, 0))
        rank = np.empty(n, np.int64)
        rank[order] = group
        alone = new & np.append(new[1:], True)
        if known >= length or alone.all():
            return order
        open_ = np.flatnonzero(~alone)
        suffix = order[open_]
        key = rank[suffix] * (n + 1) + rank[np.minimum(suffix + known, n - 1)]
        sorted_ = np.argsort(key, kind="stable")
        order[open_] = suffix[sorted_]
        key = key[sorted_]
        new[open_[1:]] |= key[1:] != key[:-1]
        known *= 2


def repeated_windows(texts: list[bytes], length: int = LENGTH) -> np.ndarray:
    """Marks each place of the joined texts (each followed by one separator) that starts a
    string of ``length`` bytes which also starts at another place."""
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    ends = np.cumsum(sizes) - 1
    n = len(data)
    # Separators are all different and sort before every byte.
    symbols = data.astype(np.int64) + len(texts)
    symbols[ends] = np.arange(len(texts))
    plain = data.astype(np.int64) + 1
    plain[ends] = 0
    left = np.repeat(ends, sizes) - np.arange(n)
    packed = np.zeros(n, np.int64)
    for i in range(7):
        packed = packed * 512 + np.where(left >= i, plain[np.minimum(np.arange(n) + i, n - 1)], 0)
    order = suffix_order(symbols, packed, left < 7, length)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = symbols[order - 1]  # the transform
    back = place[order - 1]  # where the suffix that begins one symbol earlier stands
    same = np.argsort(back)
    following, previous = np.full(n, n), np.full(n, -1)
    alike = before[same[1:]] == before[same[:-1]]
    following[same[:-1][alike]] = same[1:][alike]
    previous[same[1:][alike]] = same[:-1][alike]
    # Prefixes of up to six common symbols are known from the packed ones.
    differs = np.ones(n + 1, bool)
    one, two = packed[order[:-1]], packed[order[1:]]
    differs[1:-1] = (one != two) | (left[order[:-1]] < 7) | (left[order[1:]] < 7)
    six = np.zeros(n + 1, bool)
    six[1:-1] = differs[1:-1] & (one // 512 == two // 512)
    bounds = np.flatnonzero(differs)
    fresh = six[bounds[1:]]
    low, high = bounds[:-1][fresh], bounds[1:][fresh]
    for _ in range(7, length):
        if not len(low):
            break
        width = high - low
        owner = np.repeat(np.arange(len(low)), width)
        at = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + low[owner]
        last = following[at] >= high[owner]
        end = back[at[last]] + 1
        new = ~differs[end]
        # The first of the same symbol in the interval gives the other end.
        first = previous[at] < low[owner]
        symbol_first, symbol_last = before[at[first]], before[at[last]]
        by_first = np.lexsort((symbol_first, owner[first]))
        by_last = np.lexsort((symbol_last, owner[last]))
        begin = np.empty(len(end), np.int64)
        begin[by_last] = back[at[first]][by_first]
        low, high = begin[new], end[new]
        differs[high] = True
    shares = ~differs[1:-1]
    out = np.zeros(n, bool)
    out[order[:-1][shares]] = True
    out[order[1:][shares]] = True
    return out


def joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([x[name] for x in parts]) for name in parts[0]}


def spans_of(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one places covered by windows at neighbouring starts."""
    first = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last] + length


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc, start, end)`` of repeated strings; ``docs`` has ``doc``, a number for each text, and ``text``."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [anchored_runs((x or "").encode("utf-8", "replace"), length) for x in rows["text"]]
            if found:
                docs = np.repeat(rows["doc"].to_numpy(), [len(x["start"]) for x in found])
                yield pd.DataFrame({"doc": docs, **joined(found)})

    places = staged(docs.mapInPandas(runs, "doc long, anchor long, content long, start long, end long"), "anchored-runs")
    kinds = places.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "start", "end")).alias("example")
    )
    kinds = staged(kinds, "run-kinds")
    many = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = kinds.where("n = 1").join(many, "anchor", "left_semi")
    beside = kinds.join(many, "anchor").select("anchor", "content", "kinds", "example.*")
    wanted = beside.groupBy("doc").agg(F.collect_list(F.struct("anchor", "content", "kinds", "start", "end")).alias("runs"))
    texts = docs.dropDuplicates(["doc"]).join(wanted, "doc")

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, own in zip(rows["text"], rows["runs"]):
                data = text.encode("utf-8", "replace")
                out += [(r["anchor"], r["content"], r["kinds"], data[r["start"] : r["end"]]) for r in own]
            yield pd.DataFrame(out, columns=["anchor", "content", "kinds", "data"])

    around = staged(
        texts.select("text", "runs").mapInPandas(surroundings, "anchor long, content long, kinds long, data binary"),
        "surroundings",
    )
    few = around.where(F.col("kinds") <= MOST_SURROUNDINGS)
    size = few.agg(F.sum(F.length("data"))).first()[0] or 0
    parts = max(1, -(-size // BYTES_AT_ONCE))
    marked = "anchor long, content long, start long, end long"

    def expand(rows: pd.DataFrame) -> pd.DataFrame:
        marks = repeated_windows(list(rows["data"]), length)
        out, at = [], 0
        for anchor, content, data in zip(rows["anchor"], rows["content"], rows["data"]):
            starts = np.flatnonzero(marks[at : at + len(data)])
            out += [(anchor, content, a, b) for a, b in zip(*spans_of(starts, length))] if len(starts) else []
            at += len(data) + 1
        return pd.DataFrame(out, columns=["anchor", "content", "start", "end"]).astype("int64")

    small = few.groupBy(F.pmod("anchor", F.lit(parts)).alias("part")).applyInPandas(expand, marked)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for anchor, content, text in zip(rows["anchor"], rows["content"], rows["data"]):
                starts = np.arange(len(text) - length + 1)
                value = StringHashes(np.frombuffer(text, np.uint8)).of(starts, starts + length).view(np.int64)
                same = {"anchor": np.full(len(starts), anchor), "content": np.full(len(starts), content)}
                out.append({**same, "start": starts, "window": value})
            if out:
                yield pd.DataFrame(joined(out))

    each = around.where(F.col("kinds") > MOST_SURROUNDINGS).mapInPandas(
        windows, "anchor long, content long, start long, window long"
    )
    twice = each.groupBy("window").count().where("count > 1")
    large = each.join(twice, "window", "left_semi").select("anchor", "content", "start", (F.col("start") + length).alias("end"))
    marks = small.unionByName(large).withColumnRenamed("start", "a").withColumnRenamed("end", "b")
    partly = places.join(open_.select("anchor", "content"), ["anchor", "content"]).join(marks, ["anchor", "content"])
    partly = partly.select("doc", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b")).alias("end"))
    whole = places.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    return whole.select("doc", "start", "end").unionByName(partly)


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each document.

    Removes each byte of a string of ``length`` bytes that also starts anywhere else, in
    the same text or another; ``kept`` has the other bytes. Strings are judged on the
    input and never cross texts. NULL texts count as empty. Repeated rows are copies of
    each other, so both lose what is long enough.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(docs.select("doc", "text"), length)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text, own in zip(rows["doc_id"], rows["text"], rows["spans"]):
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                for span in own if own is not None else []:
                    depth[span["start"]] += 1
                    depth[span["end"]] -= 1
                gone = np.cumsum(depth)[:-1] > 0
                pieces = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((doc_id, len(data), int(gone.sum()), pieces, data[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    with_spans = docs.join(spans, "doc", "left").select("doc_id", "text", "spans")
    return with_spans.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document how much is removed, what stays as ``text``, and a digest of its bytes.

    Where a cut leaves part of a character, the text has a replacement character.
    """
    found = drop_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256))
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
