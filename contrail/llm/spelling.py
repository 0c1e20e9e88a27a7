"""Grouping spelling variants: words that differ from a far more frequent one by a single edit.

Words that are one edit apart share what comes before and after it. The edit lies in the
first, middle or last third of the longer word, so the two words share the rest of it, and only
words with a common rest meet. They are laid out as padded matrices of code points and compared
block by block: a pair is one edit apart when common prefix and suffix together reach the longer
length less one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import staged

# Words are runs of Latin letters, of so many characters and occurrences at least.
LEAST_CHARS, LEAST_COUNT = 7, 2
# A word is a variant of a near word that is so many times as frequent.
TIMES = 10
# In how many parts of a word the edit is looked for.
PARTS = 3
# Words with a common rest that meet in one matrix. More are dealt out to several.
BLOCK_WORDS = 2_000
# Pairs that are compared at once, and words that a task counts before it hands them over.
PAIRS_AT_ONCE, COUNTED_WORDS = 200_000, 300_000


def count_words(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)`` of the words in the whole texts of all documents, A to Z in lower case.

    NULL and empty texts have no words. Repeated rows count as often as they occur.
    """
    # In Latin-1 every letter is a byte, and lower() changes A to Z only.
    letters = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % least_chars)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            found = pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})
            counts.clear()
            return found.astype({"word": object, "n": np.int64})

        for batch in batches:
            for text in batch["text"]:
                counts.update(letters.findall((text or "").encode("latin-1", "replace").lower()))
                if len(counts) > COUNTED_WORDS:
                    yield rows()
        yield rows()

    found = docs.select("text").mapInPandas(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _index(words: DataFrame) -> DataFrame:
    """Each word under what it shares with near words, whether it is the longer or the shorter one."""
    length = F.length("word")
    entries = []
    for longer in (length, length + 1):
        for part in range(PARTS):
            before = F.floor(longer * part / PARTS).cast("int")
            after = longer - F.floor(longer * (part + 1) / PARTS).cast("int")
            shared = F.xxhash64(
                longer, F.lit(part), F.substring("word", F.lit(1), before), F.substring("word", length - after + 1, after)
            )
            entries.append(F.struct(longer.alias("size"), F.lit(part).alias("part"), shared.alias("key")))
    return words.select("word", "n", F.inline(F.array(*entries)))


def _code_points(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Padded matrices of the words, one aligned at their beginnings, one at their ends."""
    left = words.astype(f"<U{width}").view(np.uint32).reshape(len(words), width)
    lengths = (left != 0).sum(axis=1)
    place = lengths[:, None] - 1 - np.arange(width)
    right = np.where(place >= 0, np.take_along_axis(left, np.maximum(place, 0), axis=1), 0)
    return left, right


def _common(matrix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns two rows have in common from the start."""
    differ = matrix[a] != matrix[b]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), matrix.shape[1])


def near_pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Pairs one edit apart among index rows of one ``size`` in the order of their tiles.

    A pair is found in the one part in which its words first differ.
    """
    width = int(rows["size"].iloc[0])
    tile = rows.groupby(["key", "low", "high"], sort=False).ngroup().to_numpy()
    ends = np.searchsorted(tile, tile, side="right")
    words, counts = rows["word"].to_numpy(), rows["n"].to_numpy()
    part, block = rows["part"].to_numpy(), rows["block"].to_numpy()
    across = rows["low"].to_numpy() != rows["high"].to_numpy()
    left, right = _code_points(words, width)
    shorter = left[:, width - 1] == 0
    later = ends - np.arange(len(rows)) - 1
    upto = np.cumsum(later)
    start = 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(upto, upto[start] - later[start] + PAIRS_AT_ONCE, side="right")))
        a = np.repeat(np.arange(start, stop), later[start:stop])
        first = upto[start:stop] - later[start:stop]
        b = a + 1 + np.arange(len(a)) - np.repeat(first - first[0], later[start:stop])
        start = stop
        fit = ~(shorter[a] & shorter[b]) & (~across[a] | (block[a] != block[b]))
        a, b = a[fit], b[fit]
        before = _common(left, a, b)
        fit = (before >= width * part[a] // PARTS) & (before < width * (part[a] + 1) // PARTS)
        a, b, before = a[fit], b[fit], before[fit]
        fit = before + _common(right, a, b) >= width - 1
        a, b = a[fit], b[fit]
        if len(a):
            one, two = np.concatenate([a, b]), np.concatenate([b, a])
            yield pd.DataFrame({"word": words[one], "near": words[two], "near_n": counts[two]})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for each two of the distinct ``words (word, n)`` one edit apart, both ways."""
    index = _index(words)
    # Few keys have more words than a block; those are dealt out by the hash of the word.
    crowded = index.groupBy("key").count().where(F.col("count") > BLOCK_WORDS)
    crowded = crowded.select("key", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = index.join(crowded, "key", "left").withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("word"), blocks).cast("int")})
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = placed.select("size", "key", "part", "block", "word", "n", other).select(
        "size", "key", "part", "block", "word", "n",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    order = ["size", "key", "low", "high"]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # The last tile may go on in the next batch.
            last = (rows[order] == rows[order].iloc[-1]).all(axis=1).to_numpy()
            rest, rows = rows[last], rows[~last]
            for _, same_size in rows.groupby("size"):
                yield from near_pairs(same_size)
        if rest is not None:
            yield from near_pairs(rest)

    dealt = tiles.repartition("key", "low", "high").sortWithinPartitions(*order)
    return dealt.mapInPandas(compared, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for each of the distinct ``words (word, n)``.

    ``form`` is the most frequent near word, of equals the first in code-point order, if it
    is ``times`` as frequent as the word, else NULL. ``root`` is where following the forms ends.
    """
    words = staged(words.select("word", "n"), "words")
    links = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    found = words.join(links, "word", "left")
    is_variant = -F.col("best.rank") >= times * F.col("n")
    found = staged(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("best.near")).alias("form"),
            F.when(is_variant, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Each step multiplies the count, so there are few of them.
    forms = found.where("form is not null").select("word", "form")
    step = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.withColumnRenamed("form", "root")
    while True:
        moved = roots.join(step, "root", "left")
        if moved.where("next is not null").isEmpty():
            break
        roots = staged(moved.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
