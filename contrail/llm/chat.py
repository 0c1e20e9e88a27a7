"""Conversations as one formatted text each, with the parts a model learns from.

A turn is written as ``<|role|>``, its role, ``<|text|>``, its text and ``<|end|>``.
Neighbouring turns of one role share these marks and have ``<|more|>`` between their
texts. ``<|`` inside a role or text is written ``<\\|`` and a backslash twice, so texts
can hold any of the marks and still be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, MORE, END = "<|role|>", "<|text|>", "<|more|>", "<|end|>"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``(conv_id, segments)``: the formatted text cut into ``(text, learn)`` pieces.

    Joined, the pieces are the formatted conversation; ``learn`` marks the loss mask,
    which holds the texts of ``learned_role``. Turns are sorted by number, ties by role
    and text, NULL first. NULL roles and texts count as empty, repeated rows as turns of
    their own, and each turn without a conversation id is a conversation of its own.
    """
    row = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    named = turns.where(F.col("conv_id").isNotNull())
    sorted_turns = named.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    alone = turns.where(F.col("conv_id").isNull()).select("conv_id", F.array(row).alias("turns"))
    sorted_turns = sorted_turns.unionByName(alone)
    roles = sorted_turns.withColumn("roles", F.transform("turns", lambda t: t["role"]))

    def pieces(turn: Column, i: Column) -> Column:
        begins = (i == 0) | (F.get("roles", i - 1) != turn["role"])
        ends = F.coalesce(F.get("roles", i + 1) != turn["role"], F.lit(True))
        head = F.when(begins, F.concat(F.lit(ROLE), escape(turn["role"]), F.lit(TEXT))).otherwise(F.lit(MORE))
        tail = F.when(ends, F.lit(END)).otherwise(F.lit(""))
        learn = turn["role"] == learned_role
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("learn")),
            F.struct(escape(turn["text"]).alias("text"), learn.alias("learn")),
            F.struct(tail.alias("text"), F.lit(False).alias("learn")),
        )

    return roles.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: str) -> Column:
    """The ``(role, text)`` turns written in a formatted conversation."""

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(ROLE) + 1)), TEXT, 1)
        texts = F.substr(block, F.length(role) + len(ROLE) + len(TEXT) + 1)
        return F.transform(
            F.split(texts, r"<\|more\|>", -1),
            lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")),
        )

    blocks = F.split(formatted, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation counts and digests of what can be read back from its formatted text."""
    done = format_conversations(turns).select(
        "conv_id", formatted_text().alias("formatted"), learned_text().alias("learned")
    )
    read = done.withColumn("turns", read_turns("formatted"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
