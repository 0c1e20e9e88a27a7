"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has at most one system turn, at its start, then user and assistant turns in
pairs. Turns can be kept, given another role, deleted or inserted. The cheapest edits are found
by iterative deepening: a depth-first search tries the edits in alphabetical order under a cost
bound that grows until a path gets through, and remembers from where it has failed.

Long conversations are searched in pieces. For each state that a piece can begin and end in, the
search gives its cheapest edits, and the pieces are chained by their common states. So a task
holds one piece, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, INSERT, DELETE = "K", "R", "I", "D"
INSERT_COST, REROLE_COST, DELETE_COST = 3, 3, 4
# What a truncated turn costs if it is not deleted.
TRUNCATED_COST = 3
# States of a conversation: nothing yet, after the system turn, after a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
# The state after a turn, by the state before it and the initial of its role.
AFTER = {
    (NOTHING, "s"): SYSTEM,
    (NOTHING, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
SOUND_NEIGHBOURS = {"su", "ua", "au"}
# The role that must come next in each state, for turns that are inserted or get another role.
NEXT_ROLE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
PIECE_TURNS = 12
WHITE = " \t\n\v\f\r"
MUST_GO = "x"

Turn = tuple[str, str]


def is_sound(state: int) -> bool:
    return state in (NOTHING, ASSISTANT)


@lru_cache(maxsize=200_000)
def cheapest_edits(turns: tuple[str, ...], start: int, end: int | None) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits of a piece, of equals the first in the alphabet.

    A turn is given by the initial of its role, followed by ``!`` if it is truncated, or as
    ``x`` if it must be deleted. The edits lead from state ``start`` to state ``end`` with nothing
    inserted after the last turn. With None as ``end`` they lead to a sound end of the whole
    conversation, and turns can be inserted there too. None if there are no such edits.
    """
    # The least that the turns from each one on cost in any case.
    ahead = [0]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + (DELETE_COST if turn == MUST_GO else TRUNCATED_COST if turn.endswith("!") else 0))
    ahead.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, budget: int) -> str | None:
        if budget < ahead[at] or failed.get((at, state), -1) >= budget:
            return None
        if at == len(turns) and (is_sound(state) if end is None else state == end):
            return ""
        for edit, cost, to_at, to_state in edits(at, state):
            if cost <= budget:
                rest = search(to_at, to_state, budget - cost)
                if rest is not None:
                    return edit + rest
        failed[at, state] = budget
        return None

    def edits(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if at < len(turns):
            yield DELETE, DELETE_COST, at + 1, state
        forced = AFTER[state, NEXT_ROLE[state][0]]
        if at < len(turns) or end is None:
            yield INSERT, INSERT_COST, at, forced
        if at < len(turns) and turns[at] != MUST_GO:
            extra = TRUNCATED_COST if turns[at].endswith("!") else 0
            kept = AFTER.get((state, turns[at][0]))
            if kept is not None:
                yield KEEP, extra, at + 1, kept
            yield REROLE, REROLE_COST + extra, at + 1, forced

    # Deleting all turns but one, which gets a role and a turn before it, costs no more.
    dearest = DELETE_COST * len(turns) + INSERT_COST + REROLE_COST + TRUNCATED_COST + 2 * INSERT_COST
    for bound in range(ahead[0], dearest + 1):
        found = search(0, start, bound)
        if found is not None:
            return bound, found
    return None


@dataclass
class Path:
    """The cheapest edits so far that end in one state.

    ``order`` is the place of the edits in the alphabet among those of the other states.
    """

    cost: int
    order: int
    edits: tuple | None
    text: hashlib._Hash
    is_empty: bool

    def audit(self) -> str:
        parts, rest = [], self.edits
        while rest:
            rest, part = rest
            parts.append(part)
        return "".join(reversed(parts))


def repaired(turns: list[Turn], edits: str, state: int) -> list[str]:
    """The turns after the edits as ``role:text``, for a piece that begins in ``state``."""
    done, left = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = NEXT_ROLE[state]
        state = AFTER[state, role[0]]
        done.append(f"{role}:{text}")
    return done


@dataclass
class Repair:
    """Takes the turns of one conversation in order and keeps no more than a piece of them."""

    turns: list[Turn] = field(default_factory=list)
    marks: list[str] = field(default_factory=list)
    paths: dict[int, Path] = field(default_factory=lambda: {NOTHING: Path(0, 0, None, hashlib.sha256(), True)})
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    numbers: int = 0
    first: int | None = None
    last: int | None = None
    before: str | None = None

    def add(self, turn: int | None, role: str, text: str, is_repeat: bool) -> None:
        if len(self.turns) == PIECE_TURNS:
            self._close_piece(None)
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        initial, end = role[:1], text.rstrip(WHITE)[-1:]
        if self.before is not None and self.before + initial not in SOUND_NEIGHBOURS:
            self.illegal += 1
        self.before = initial
        mark = initial if initial in ("s", "u", "a") else "?"
        if not end:
            self.blank, mark = self.blank + 1, MUST_GO
        elif is_repeat:
            self.duplicate, mark = self.duplicate + 1, MUST_GO
        elif end not in ".!?":
            self.truncated, mark = self.truncated + 1, mark + "!"
        self.turns.append((role, text))
        self.marks.append(mark)

    def _close_piece(self, ends: tuple[int | None, ...] | None) -> None:
        """Lead the paths on through the piece, to each state or only to a sound end."""
        found = []
        for end in ends or STATES:
            ways = []
            for state, path in self.paths.items():
                way = cheapest_edits(tuple(self.marks), state, end)
                if way is not None:
                    ways.append((path.cost + way[0], path.order, way[1], state))
            if ways:
                found.append((min(ways), end))
        # Edits of the same turns never begin with one another, so their first difference decides.
        ranks = {key: i for i, key in enumerate(sorted({(order, edits) for (_, order, edits, _), _ in found}))}
        paths = {}
        for (cost, order, edits, state), end in found:
            path = self.paths[state]
            lines, text, is_empty = repaired(self.turns, edits, state), path.text.copy(), path.is_empty
            if lines:
                text.update((("" if is_empty else "\n") + "\n".join(lines)).encode("utf-8", "replace"))
            paths[end] = Path(cost, ranks[order, edits], (path.edits, edits), text, is_empty and not lines)
        self.paths, self.turns, self.marks = paths, [], []

    def result(self) -> tuple:
        self._close_piece((None,))
        path = self.paths[None]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, path.cost, path.audit(), path.text.hexdigest()


COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
SCHEMA = "conv_id long, " + ", ".join(f"{c} {'string' if c in COLUMNS[-2:] else 'long'}" for c in COLUMNS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns (conv_id, turn, role, text)``.

    * ``gaps``: numbers missing among the turns; ``illegal``: neighbours whose roles do not follow
      each other;
    * ``blank``, ``duplicate``, ``truncated``: turns without text, with the role and text of an
      earlier one, and without a sign that ends a sentence; each turn counts once, in this order;
    * ``cost`` and ``audit``: what the cheapest edits cost, and their initials in order (Delete,
      Insert, Keep, Rerole); ``repaired_sha256``: digest of the repaired ``role:text`` lines.

    Turns are taken by number, NULL first, then by role and text. A NULL role or text is empty.
    Rows without a conversation id are one conversation. An empty table gives no rows.

    The digest needs the turns of a conversation one after the other. So they are sorted by
    Spark, which can spill, and pass through one task that never holds more than a piece.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.repartition("conv_id").withColumn("is_repeat", F.row_number().over(earlier) > 1)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "is_repeat"]

    def repaired_ones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, repair = None, None
        for batch in batches:
            done = []
            numbers = [None if pd.isna(n) else int(n) for n in batch["turn"]]
            ids = [None if pd.isna(n) else int(n) for n in batch["conv_id"]]
            for conv_id, turn, role, text, is_repeat in zip(ids, numbers, batch["role"], batch["text"], batch["is_repeat"]):
                if repair is None or conv_id != current:
                    if repair is not None:
                        done.append((current, *repair.result()))
                    current, repair = conv_id, Repair()
                repair.add(turn, role, text, is_repeat)
            yield _table(done)
        if repair is not None:
            yield _table([(current, *repair.result())])

    return rows.sortWithinPartitions(*order).mapInPandas(repaired_ones, SCHEMA)


def _table(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", *COLUMNS]).astype({"conv_id": "Int64"})
