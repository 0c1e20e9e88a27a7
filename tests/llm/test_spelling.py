"""Spelling variants against brute force, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from contrail.llm import spelling


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, times=10):
    near = {w: [v for v in counts if is_near(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, counts[word], len(near[word]), form[word], counts.get(form[word]), root))
    return rows


@pytest.mark.parametrize("block", [2_000, 7])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", 50)
    rng = random.Random(block)
    words = {"".join(rng.choices("abé", k=rng.randrange(7, 11))) for _ in range(250)}
    words |= {"commonly" + "".join(rng.choices("xyz", k=3)) for _ in range(40)} | {"z" * 2_000, "z" * 2_001}
    counts = {w: rng.choice([2, 2, 3, 20, 30, 300, 4000]) for w in sorted(words)}
    made = spark.createDataFrame([*counts.items()], "word string, n long").repartition(3)
    found = spelling.spelling_variants(made).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(words) and {tuple(r) for r in found} == plain_variants(counts)
    assert spelling.spelling_variants(made.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Straßenbahn, STRAßENBAHN 日本 straßenbahn2x", "ÉCOLES écoles Écoliers Écoliers", "aĀbcdefgh ijklmnop " * 3]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts * 2)], "doc_id long, text string, n int")
    words = Counter()
    for text in texts * 2:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            words["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    want = {(w, n) for w, n in words.items() if len(w) >= 7 and n >= 2}
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == want
