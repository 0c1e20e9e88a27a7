"""Removing repeated lines that are nearly the same, keeping one of each group.

Lines are normalised, and their words dealt out to classes by their hashes. Each distinct
line gets a SimHash of each class. A changed word touches one or two classes, so by the
pigeonhole principle lines with few changed words agree in the other blocks. Lines that meet
in a block are compared by their edits, first of words, then of characters. Of each connected
group of lines the first occurrence stays. Everything is a Spark expression.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.groups import connected_groups
from contrail.llm.tables import flag_possible, staged

# Normalised lines of fewer characters are too common by nature to call them copies.
LEAST_CHARS = 10
# Least edit similarity, 1 - edits / longer length, in percent.
PERCENT = 80
# Least share of the different words that two similar lines have in common, in percent.
COMMON_PERCENT = 50
# Number of classes, the distances between the two classes that make a block, how many of them
# must have words, and the fewest and most words of the lines that have such blocks. The ranges
# overlap, so that similar lines share one.
BLOCKS = [(4, (1, 2), 1, 0, 18), (8, (1, 2), 2, 13, 64), (16, (1,), 2, 50, 2**31 - 1)]
# A hash gives its highest four bits to the class. The sums of a SimHash count the other 60, four
# in one number, which has room for the words of a line of fewer characters than this. In longer
# lines, which are few, each bit has a number of its own.
PACKED_CHARS = 16_000
# Most characters of the pieces that a line is cut into for a first comparison, and the pieces.
PIECE_CHARS = 8
PIECES = "[^ ]{1,7} ?| "
# Characters that are counted together to tell unlike lines apart.
COUNTED_CHARS = ["e", "t", "a", "o", "i", "n", "s", "r", "h", "l", "d", "u", "c", " ", "0"]


def normalised(text: Column) -> Column:
    """Lower case without common signs, digits as 0, and single spaces between words; lines stay."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[1-9]", "0"), "[.,;:!?\"'()]+", "")
    return F.regexp_replace(plain, "[ \t\r]{2,}|[\t\r]", " ")


def _class_marks(lines: DataFrame, width: int) -> DataFrame:
    """``(line_id, classes, class, mark, low, high)`` of distinct lines ``(line_id, norm)``.

    ``mark`` has the bits that more than half of the words of the class have, counted in fields
    of ``width`` bits, a divisor of 60. ``low`` and ``high`` are the least and greatest hash.
    """
    n = F.size("words")
    kinds = [F.when(n.between(least, most), F.lit(classes)) for classes, _, _, least, most in BLOCKS]
    found = lines.select("line_id", F.split("norm", " ").alias("words"))
    found = found.select("line_id", F.explode(F.array_compact(F.array(*kinds))).alias("classes"), "words")
    found = found.select("line_id", "classes", F.explode("words").alias("word"))
    found = found.select("line_id", "classes", F.xxhash64("word").alias("h"))
    of_class = F.pmod(F.shiftrightunsigned("h", 60), F.col("classes")).cast("int")
    fields = F.lit(sum(1 << i for i in range(0, 60, width)))
    bits = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(fields)).alias(f"b{i}") for i in range(width)]
    sums = found.groupBy("line_id", "classes", of_class.alias("class")).agg(
        F.count("*").alias("words"), F.min("h").alias("low"), F.max("h").alias("high"), *bits
    )
    # A field gets its highest bit where more than half of the words have the bit.
    half = (F.lit(2 ** (width - 1) - 1) - F.floor(F.col("words") / 2)) * fields
    ones = [
        F.shiftleft(F.shiftrightunsigned(F.col(f"b{i}") + half, width - 1).bitwiseAND(fields), i) for i in range(width)
    ]
    return sums.select("line_id", "classes", "class", reduce(Column.bitwiseOR, ones).alias("mark"), "low", "high")


def class_hashes(lines: DataFrame) -> DataFrame:
    """``(line_id, classes, marks, contents)`` of lines ``(line_id, norm)``: a SimHash for each class of words.

    A line has a row for each of ``BLOCKS`` that its number of words allows. ``contents`` tells
    classes apart that owe their SimHash to one frequent word. Classes without words have NULL.
    """
    long = F.length("norm") >= PACKED_CHARS
    parts = []
    for width, chosen in ((15, ~long), (60, long)):
        # Dealt out by line first, the sums need no shuffle, and a line is smaller than its sums.
        distinct = lines.where(chosen).groupBy("line_id").agg(F.first("norm").alias("norm"))
        marked = _class_marks(distinct, width).withColumn("content", F.xxhash64("mark", "low", "high"))
        columns = [
            F.array(*[F.max(F.when(F.col("class") == c, F.col(value))) for c in range(max(k for k, *_ in BLOCKS))])
            for value in ("mark", "content")
        ]
        parts.append(marked.groupBy("line_id", "classes").agg(columns[0].alias("marks"), columns[1].alias("contents")))
    return parts[0].unionByName(parts[1])


def block_keys(classes: str, contents: str) -> Column:
    """A key for each block of classes that has enough words."""
    keys = F.array().cast("array<bigint>")
    for count, steps, needed, _, _ in BLOCKS:
        blocks = []
        for n, chosen in enumerate(sorted({tuple(sorted((c, (c + step) % count))) for c in range(count) for step in steps})):
            parts = [F.get(contents, F.lit(c)) for c in chosen]
            present = sum([part.isNotNull().cast("int") for part in parts[1:]], parts[0].isNotNull().cast("int")) >= needed
            blocks.append(F.when(present, F.xxhash64(F.lit(count), F.lit(n), *parts)))
        keys = F.when(F.col(classes) == count, F.array(*blocks)).otherwise(keys)
    return keys


def char_counts(line: str) -> list[Column]:
    """``size``, the line's length, and how often it has each of ``COUNTED_CHARS``, as ``c0``, ``c1`` and so on."""
    size = F.length(line)
    return [size.alias("size")] + [
        (size - F.length(F.replace(F.col(line), F.lit(c), F.lit("")))).alias(f"c{i}") for i, c in enumerate(COUNTED_CHARS)
    ]


def word_bits(words: Column) -> list[Column]:
    """Two numbers, ``w0`` and ``w1``, in which each word flips one of 128 bits."""

    def flipped(half: int) -> Column:
        def flip(bits: Column, word: Column) -> Column:
            place = F.pmod(F.xxhash64(word), F.lit(128))
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
            return F.when(F.floor(place / 64) == half, bits.bitwiseXOR(bit)).otherwise(bits)

        return F.aggregate(words, F.lit(0).cast("long"), flip)

    return [flipped(half).alias(f"w{half}") for half in (0, 1)]


def most_word_edits(one: Column, two: Column) -> Column:
    """Besides one, no more than a third of the words of similar lines differ; from their numbers of words."""
    return F.floor(F.greatest(one, two) / 3) + 1


def may_be_near(one: str, two: str) -> Column:
    """Whether the counts of characters and the bits of words leave it open that two lines are similar.

    An edit changes two counts by one at most, so there are no fewer edits than half of all
    differences, those of all other characters together included. In the same way an edited word
    changes two bits at most.
    """
    apart = [F.col(f"{one}.c{i}") - F.col(f"{two}.c{i}") for i in range(len(COUNTED_CHARS))]
    others = F.col(f"{one}.size") - F.col(f"{two}.size") - sum(apart[1:], apart[0])
    longer = F.greatest(f"{one}.size", f"{two}.size")
    shorter = F.least(f"{one}.size", f"{two}.size")
    differences = sum([F.abs(a) for a in apart], F.abs(others))
    bits = sum([F.bit_count(F.col(f"{one}.{w}").bitwiseXOR(F.col(f"{two}.{w}"))) for w in ("w0", "w1")])
    # Words may also differ as far as pieces may. A changed piece can join a word to the next.
    words = F.greatest(most_word_edits(F.col(f"{one}.words"), F.col(f"{two}.words")), 2 * most_edits(longer) / PIECE_CHARS)
    near = (shorter * 100 >= longer * PERCENT) & (differences * 50 <= longer * (100 - PERCENT))
    return near & (bits <= 2 * words)


def most_edits(longer: Column) -> Column:
    """Most edits between a line of this length and a similar one that is no longer."""
    return F.floor(longer * (100 - PERCENT) / 100)


def size_class(size: str) -> Column:
    """Sizes in classes so wide that similar lines are in the same class or the next."""
    return F.floor(F.log(F.col(size)) / (math.log(100 / PERCENT) + 1e-9)).cast("int")


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.posexplode(F.split(normalised(F.col("text")), "\n")).alias("at", "line"))
    lines = lines.select("doc_id", "at", F.trim("line").alias("norm"))
    return lines.where(F.length("norm") >= LEAST_CHARS).withColumn("line_id", F.xxhash64("norm"))


def word_signs(words: Column) -> Column:
    """A text with one character for each word, chosen by the word's hash."""
    # Four hexadecimal digits each, below the range that UTF-16 uses for pairs.
    codes = F.transform(words, lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(50_000)) + 4_096))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of lines that are similar by their edits and have words in common.

    ``texts`` has ``(line_id, norm, signs, pieces)``. Characters are only compared where pieces and
    words leave it open, as that work grows with the square of the length.
    """

    def within(column: str, edits: Column) -> Column:
        # Beyond the limit the function gives -1.
        return F.call_function("levenshtein", F.col(f"one.{column}"), F.col(f"two.{column}"), edits.cast("int")) >= 0

    longer, shorter = [side(F.length("one.norm"), F.length("two.norm")) for side in (F.greatest, F.least)]
    most = most_edits(longer)
    # A changed piece is no more edits than it has characters, so lines in which few pieces differ
    # are similar.
    few = within("pieces", F.floor(most / PIECE_CHARS))
    # Rows of a table have their bars in common, whatever the cells are. Besides one, no more than a
    # third of the words may differ.
    words = [F.split(f"{side}.norm", " ") for side in ("one", "two")]
    different = F.greatest(*[F.size(F.array_distinct(w)) for w in words])
    common = F.size(F.array_intersect(*words)) * 100 >= different * COMMON_PERCENT
    common = within("signs", most_word_edits(F.length("one.signs"), F.length("two.signs"))) & common
    near = F.when(shorter * 100 < longer * PERCENT, False).when(few, True).when(common, within("norm", most)).otherwise(False)
    sides = pairs.join(texts.alias("one"), F.col("a") == F.col("one.line_id")).join(
        texts.alias("two"), F.col("b") == F.col("two.line_id")
    )
    return sides.where(near).select("a", "b")


def _similar_groups(lines: DataFrame) -> DataFrame:
    """``(id, group_id)`` of the distinct lines that have near copies."""
    # Written before the keys are dealt out, so that the texts' shuffle files are gone by then.
    marks = staged(class_hashes(lines.select("line_id", "norm")).drop("marks"), "line-marks")
    keys = marks.select("line_id", F.explode(F.array_compact(block_keys("classes", "contents"))).alias("key"))
    leader = F.first("line_id").over(Window.partitionBy("key").orderBy("line_id"))
    led = staged(keys.withColumn("leader", leader).where("line_id != leader"), "line-blocks")
    # Only lines that meet others are looked at again.
    met = staged(led.select(F.explode(F.array("line_id", "leader")).alias("line_id")).distinct(), "lines-met")
    texts = flag_possible(lines.select("line_id", "norm"), F.col("line_id"), met).where("_possible")
    texts = texts.join(met, "line_id", "left_semi").groupBy("line_id").agg(F.first("norm").alias("norm"))
    words = F.split("norm", " ")
    pieces = F.regexp_extract_all("norm", F.lit(PIECES), F.lit(0))
    texts = staged(texts.withColumns({"signs": word_signs(words), "pieces": word_signs(pieces)}), "line-texts")
    links = staged(_linked(led.select(F.col("line_id").alias("a"), F.col("leader").alias("b")).distinct(), texts), "line-links")
    groups = staged(connected_groups(links), "line-groups")
    # Lines that share a block with a leader but not its group are compared among themselves.
    named = led.join(groups, led["line_id"] == groups["id"], "left").select(
        "key", "line_id", F.coalesce("group_id", "line_id").alias("grp")
    )
    split = named.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
    sizes = texts.select("line_id", *char_counts("norm"), F.size(words).alias("words"), *word_bits(words))
    rest = staged(named.join(split.select("key"), "key").join(sizes, "line_id"), "lines-apart")
    near_sizes = F.explode(F.array(*[size_class("size") + i for i in (-1, 0, 1)]))
    one, two = rest.withColumn("sizes", near_sizes).alias("one"), rest.withColumn("sizes", size_class("size")).alias("two")
    same = (F.col("one.key") == F.col("two.key")) & (F.col("one.sizes") == F.col("two.sizes"))
    pairs = one.join(two, same & (F.col("one.grp") < F.col("two.grp")) & may_be_near("one", "two"))
    pairs = staged(pairs.select(F.col("one.line_id").alias("a"), F.col("two.line_id").alias("b")).distinct(), "line-pairs")
    if pairs.isEmpty():
        return groups
    more = staged(_linked(pairs, texts), "line-links")
    return groups if more.isEmpty() else staged(connected_groups(links.unionByName(more)), "line-groups")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, at)`` of the lines to remove: all but the first of each group, by id and place."""
    lines = staged(_lines(docs), "lines")
    groups = _similar_groups(lines).withColumnRenamed("id", "line_id")
    distinct = lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    distinct = distinct.join(groups, "line_id", "left").where("n > 1 or group_id is not null")
    distinct = staged(distinct.select("line_id", "first", F.coalesce("group_id", "line_id").alias("group_id")), "repeated-lines")
    firsts = distinct.groupBy("group_id").agg(F.min("first").alias("first"))
    firsts = distinct.drop("first").join(firsts, "group_id").select("line_id", "first")
    return (
        lines.select("doc_id", "at", "line_id")
        .join(firsts, "line_id")
        .where(F.struct("doc_id", "at") != F.col("first"))
        .select("doc_id", "at")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` rid of repeated lines, and ``removed_lines``, their number.

    Lines of fewer than ten characters stay. NULL texts stay NULL. Rows with one id are one
    document to this function: a line place removed in one is removed in all. A row with
    a NULL id keeps its lines. Other columns stay; ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    gone = repeated_lines(docs.where(F.col("doc_id").isNotNull())).groupBy("doc_id").agg(F.collect_set("at").alias("_gone"))
    gone = staged(gone, "line-places")
    # Texts that lose no line need not be dealt out.
    flagged = flag_possible(docs, F.col("doc_id"), gone.select("doc_id"))
    with_gone = flagged.where("_possible").join(gone, "doc_id", "left")
    whole = flagged.where("not _possible").withColumn("_gone", F.lit(None).cast(gone.schema["_gone"].dataType))
    with_gone = with_gone.unionByName(whole)
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_gone", at))
    text = F.when(F.col("_gone").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text"))
    return with_gone.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"),
    )
