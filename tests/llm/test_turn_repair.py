"""Conversation repair against exhaustive search, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from contrail.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plain_repair(turns):
    """The cheapest edits of (role, text, fault) turns: all paths in order of cost, then of their initials."""
    paths = [(0, "", 0, "", ())]
    seen = set()
    while paths:
        cost, audit, at, roles, lines = heapq.heappop(paths)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(paths, (cost + 3, audit + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            old, text, fault = turns[at]
            heapq.heappush(paths, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                heapq.heappush(paths, (cost + extra, audit + "K", at + 1, roles + (old[:1] or "?"), (*lines, f"{old}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(paths, (cost + 3 + extra, audit + "R", at + 1, roles + role[0], (*lines, f"{role}:{text}")))


def plain_report(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    for _, role, text in rows:
        role, text = role or "", text or ""
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role, text, fault))
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, text = plain_repair(turns)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


@pytest.mark.parametrize("piece", [3, 12])
def test_repair_equals_exhaustive_search(piece, monkeypatch):
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", piece)
    rng = random.Random(piece)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "no", "Why?", " ", "", "a! \n", "b", "c."]
    for _ in range(400):
        rows = [(n, rng.choice(roles[: rng.choice([2, 5])]), rng.choice(texts)) for n in range(rng.randrange(12))]
        repair, seen = turn_repair.Repair(), set()
        for n, role, text in rows:
            repair.add(n, role, text, (role, text) in seen)
            seen.add((role, text))
        assert repair.result() == plain_report(rows), rows


def test_conversations_with_odd_rows(spark):
    rng = random.Random(8)
    talks = {
        1: [(0, "user", "Hi."), (1, "assistant", "Hello.")],
        2: [(None, None, None), (None, "user", "a"), (3, "user", "a"), (3, "user", "a"), (7, "assistant", "b.")],
        None: [(0, "system", "Be kind."), (1, "user", "Well?")],
        4: [(n, rng.choice(["user", "assistant"]), f"{'long ' * rng.randrange(9)}{rng.randrange(60)}.") for n in range(300)],
        5: [(0, "user", "x" * 100_000)],
    }
    rows = [(conv, *turn, "x") for conv, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    found = turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == {conv: plain_report(turns) for conv, turns in talks.items()}
    assert turn_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
