"""Quality classifier: ordinal regression on graded documents.

Ratings are grades in order. All grades share one weight per hashed text feature, and
ordered thresholds cut the weighted sum into grades (a cumulative-link model with the
logistic function). A document gets its expected grade and the probability of the best
grades, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import staged

# The model is fitted on at most so many rated documents.
TRAINING_DOCUMENTS = 12_000
# A feature needs so many training documents to get a weight.
LEAST_DOCUMENTS = 6
# How far (chi-squared) the grades of a feature's documents must differ from all others,
# and how many features can have a weight.
LEAST_SURPRISE = 25.0
MOST_FEATURES = 20_000
STEPS = 300
PENALTY = 1e-4
# Documents at least this likely to have the best grade are kept.
KEEP_FROM = 0.9
REMEMBERED_FEATURES = 500_000


def features(text: str | None) -> set[str]:
    """Distinct words of the whole text, their beginnings and ends, and how often words repeat.

    Case does not matter. NULL and empty texts have only the feature of no repetition.
    """
    words = (text or "").lower().split()
    repeats = sum(map(eq, words, words[1:])) if words else 0
    distinct = set(words)
    found = {"^" + w[:5] for w in distinct if len(w) > 5}
    found.update(w[-2:] + "$" for w in distinct if len(w) > 2)
    found.update(distinct)
    found.add(f"# {repeats.bit_length()}")
    return found


@dataclass
class OrdinalModel:
    """Weights by feature hash, and the ordered thresholds between grades."""

    weights: dict[int, float]
    thresholds: list[float]
    known: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        if len(self.known) > REMEMBERED_FEATURES:
            self.known.clear()
        found = features(text)
        values = list(map(self.known.get, found))
        if None in values:
            for i, (name, value) in enumerate(zip(found, values)):
                if value is None:
                    values[i] = self.known[name] = self.weights.get(crc32(name.encode("utf-8", "replace")), 0.0)
        return float(sum(sorted(values)))

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on or a better one, a column per grade."""
        return _sigmoid(scores[:, None] - np.array(self.thresholds)[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Fit weights and thresholds by gradient steps on the penalised likelihood."""
    hashes, columns = np.unique(np.concatenate(rows), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    top = int(grades.max())
    weights, gaps = np.zeros(len(hashes)), np.zeros(top)
    gaps[0] = -2.0
    moments = [np.zeros(len(hashes) + top), np.zeros(len(hashes) + top)]
    for step in range(1, STEPS + 1):
        # The first threshold is free, each later one lies a positive gap above.
        thresholds = gaps[0] + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])
        score = np.bincount(owner, weights[columns], len(rows))
        above = np.column_stack([np.ones(len(rows)), _sigmoid(score[:, None] - thresholds), np.zeros(len(rows))])
        mass = np.maximum(above[np.arange(len(rows)), grades] - above[np.arange(len(rows)), grades + 1], 1e-9)
        slope = above * (1 - above)
        low, high = slope[np.arange(len(rows)), grades], slope[np.arange(len(rows)), grades + 1]
        by_score = -(low - high) / mass / len(rows)
        by_threshold = np.zeros(top)
        for j in range(top):
            by_threshold[j] = ((grades == j + 1) * low / mass - (grades == j) * high / mass).sum() / len(rows)
        by_gap = np.array([by_threshold[j:].sum() * (np.exp(gaps[j]) if j else 1.0) for j in range(top)])
        gradient = np.concatenate([np.bincount(columns, by_score[owner], len(hashes)) + PENALTY * weights, by_gap])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        change = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights -= change[: len(hashes)]
        gaps -= change[len(hashes) :]
    thresholds = gaps[0] + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])
    return OrdinalModel(dict(zip(hashes.tolist(), weights.tolist())), thresholds.tolist())


def grades_of(labels: DataFrame) -> DataFrame:
    """``(doc_id, grade)``: 0 for poor text, 1 for good but toxic text, 2 for good text.

    Rows without an id or a rating are left out; of several ratings the lowest counts.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    rated = labels.where(F.col("doc_id").isNotNull()).select("doc_id", grade.alias("grade"))
    return rated.where(F.col("grade").isNotNull()).groupBy("doc_id").agg(F.min("grade").alias("grade"))


def train(docs: DataFrame, grades: DataFrame) -> OrdinalModel | None:
    """Fit the model on a repeatable sample of ``TRAINING_DOCUMENTS`` rated documents.

    Only warning signs get a weight: features whose documents are graded unlike the others
    and have the best grade less than half as often. A document without any scores 0
    however long it is. Without two different grades, or any warning sign, the result is None.
    Repeated rows of a document count as often as they occur.
    """
    # The sample has a fixed size, so it can be sent to every task.
    chosen = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [sorted({crc32(f.encode("utf-8", "replace")) for f in features(x)}) for x in rows["text"]]
            yield pd.DataFrame({"grade": rows["grade"], "found": found})

    rows = staged(sample.mapInPandas(hashed, "grade int, found array<long>"), "training-features")
    totals = {r["grade"]: r["count"] for r in rows.groupBy("grade").count().collect()}
    if len(totals) < 2:
        return None
    size = sum(totals.values())
    with_feature = F.count("*")
    surprise = sum(
        F.pow(F.count_if(F.col("grade") == grade) - with_feature * (n / size), 2) / (with_feature * (n / size))
        for grade, n in totals.items()
    )
    telling = rows.select("grade", F.explode("found").alias("feature")).groupBy("feature").agg(
        with_feature.alias("n"),
        surprise.alias("surprise"),
        (F.count_if(F.col("grade") == max(totals)) / with_feature).alias("best_share"),
    )
    telling = telling.where(
        (F.col("n") >= LEAST_DOCUMENTS)
        & (F.col("surprise") >= LEAST_SURPRISE)
        & (F.col("best_share") < totals[max(totals)] / size / 2)
    )
    best = [r["feature"] for r in telling.orderBy(F.desc("surprise"), "feature").limit(MOST_FEATURES).collect()]
    if not best:
        return None
    listed = F.split(F.lit(",".join(map(str, best))), ",").cast("array<long>")
    table = rows.select("grade", F.array_intersect("found", listed).alias("found")).toPandas()
    return fit_ordinal([np.array(x, np.int64) for x in table["found"]], table["grade"].to_numpy())


def rate(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """Add ``expected_grade`` and ``best_probability`` to each document.

    Both are NULL when there is no model. Columns of these names are replaced.
    """
    docs = docs.drop("expected_grade", "best_probability")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "expected_grade double, best_probability double"])
    if model is None:
        none = F.lit(None).cast("double")
        return docs.withColumns({"expected_grade": none, "best_probability": none})

    def rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            above = model.at_least(np.array([model.score(x) for x in rows["text"]], dtype=float))
            yield rows.assign(expected_grade=above.sum(axis=1), best_probability=above[:, -1])

    return docs.mapInPandas(rated, schema)


def select_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that likely have the best grade, with their ratings.

    Every document is rated by its whole text. NULL and empty texts have no warning signs, and
    repeated rows get equal ratings. Without usable labels or telling words all are kept.
    """
    rated = rate(docs, train(docs, grades_of(labels)))
    return rated.where(F.coalesce(F.col("best_probability"), F.lit(1.0)) >= keep_from)
