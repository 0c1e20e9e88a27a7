"""Finding secrets in texts: known forms, and strings that look random.

Known forms are assignments to names like ``password``, access keys and long runs of
hexadecimal digits. Other long strings are judged by two Markov models of characters: one
of random strings, one of ordinary words and identifiers. A string is a secret when it is
clearly more likely under the first. Everything is a Spark expression.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The known forms, the group that holds the secret and its least length.
KNOWN_FORMS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# A text without any of these has no known form.
KNOWN_SIGNS = r"(?i)password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{16}"
RANDOM = "random"
ORDER = [*KNOWN_FORMS, RANDOM]

# Strings that the models judge, and the characters they know.
LONG_STRING = r"[A-Za-z0-9+/_-]{16,}"
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
STATES = len(CHARACTERS) + 1

# The models learn from at most about so many documents.
TRAINING_DOCUMENTS = 50_000
# Log-likelihood by which a random string must win, per character.
LEAST_MARGIN = 0.5
MASK = "[secret]"

SPAN = "struct<kind:string,start:int,end:int>"


def find_spans(text: Column, pattern: str, kind: str, group: int, good) -> Column:
    """Spans of the leftmost non-overlapping matches for whose ``group`` ``good`` holds.

    A span counts characters from 0, its end is exclusive. Positions follow from the
    lengths of the matches and of the text between them.
    """
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        spans = F.when(good(part["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]


def known_spans(text: Column) -> Column:
    """Spans of all known forms, by start and then by kind."""
    none = F.array().cast(f"array<{SPAN}>")
    found = F.concat(
        *[
            find_spans(text, pattern, kind, group, lambda value, n=least: F.length(value) >= n)
            for kind, (pattern, group, least) in KNOWN_FORMS.items()
        ]
    )
    return F.when(text.rlike(KNOWN_SIGNS), in_order(found)).otherwise(none)


def in_order(spans: Column) -> Column:
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.array_position(F.array(*map(F.lit, ORDER)), s["kind"]).alias("place"),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
        ),
    )
    return F.transform(
        F.sort_array(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )


def as_text(spans: Column) -> Column:
    one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(one, ",")


def steps_of(string: Column) -> Column:
    """The number of each character's transition: from the one before, or from the start."""
    states = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(CHARACTERS), c))
    before = F.concat(F.array(F.lit(0)), F.slice(states, 1, F.size(states) - 1))
    return F.zip_with(before, states, lambda a, b: a * STATES + b)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``(string, secret)``: values of known forms, and the other long strings of the texts."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def matches(pattern: str, group: int, least: int) -> Column:
        return F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda v: F.length(v) >= least)

    values = F.concat(*[matches(*form) for form in KNOWN_FORMS.values()])
    values = F.when(text.rlike(KNOWN_SIGNS), values).otherwise(F.array().cast("array<string>"))
    rows = docs.select(F.array_distinct(values).alias("secrets"), text.alias("text"))
    strings = F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_-]{8,}"), F.lit(0))
    ordinary = F.filter(strings, lambda s: ~F.exists("secrets", lambda v: F.contains(v, s) | F.contains(s, v)))
    labelled = F.concat(
        F.transform("secrets", lambda s: F.struct(F.regexp_replace(s, r"[^A-Za-z0-9+/_-]", "").alias("string"), F.lit(True).alias("secret"))),
        F.transform(ordinary, lambda s: F.struct(s.alias("string"), F.lit(False).alias("secret"))),
    )
    return rows.select(F.explode(labelled).alias("x")).select("x.string", "x.secret").where(F.length("string") > 0)


def train(docs: DataFrame) -> list[float] | None:
    """Log-likelihood ratio of each transition, random against ordinary.

    Learned from the labelled strings of about ``TRAINING_DOCUMENTS`` documents, chosen by
    a hash of their text. Every transition counts once more than seen. Without strings of
    both kinds the result is None.
    """
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    strings = labelled_strings(sample)
    counts = strings.select("secret", F.explode(steps_of(F.col("string"))).alias("step")).groupBy("secret", "step").count()
    seen = {True: [1.0] * STATES**2, False: [1.0] * STATES**2}
    for row in counts.collect():  # at most two rows for each transition
        seen[row["secret"]][row["step"]] += row["count"]
    if any(sum(x) == STATES**2 for x in seen.values()):
        return None
    from math import log

    def chances(kind: bool) -> list[float]:
        rows = [seen[kind][i * STATES : (i + 1) * STATES] for i in range(STATES)]
        return [log(n / sum(row)) for row in rows for n in row]

    return [round(a - b, 4) for a, b in zip(chances(True), chances(False))]


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Spans of long strings that are likelier under the model of random strings."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def random(string: Column) -> Column:
        total = F.aggregate(steps_of(string), F.lit(0.0), lambda sum_, step: sum_ + F.get(table, step))
        return total >= F.length(string) * LEAST_MARGIN

    return find_spans(text, LONG_STRING, RANDOM, 0, random)


def find_secrets(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """Add ``known`` and ``spans``, the secrets of known form and all secrets of each text.

    Strings found by the models are added where they do not meet a known one. A NULL text
    has none; columns with the names of the results are replaced. ``ratios`` come from
    ``train``; without them the given documents are used.
    """
    ratios = ratios or train(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.drop("known", "spans").withColumn("known", known_spans(text))
    if ratios is None:
        return docs.withColumn("spans", F.col("known"))
    docs = docs.withColumn("_random", random_spans(text, ratios))
    free = F.filter(
        "_random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (k["end"] > r["start"]))
    )
    return docs.withColumn("spans", F.when(F.size("_random") > 0, in_order(F.concat("known", free))).otherwise(F.col("known"))).drop("_random")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace each secret of ``find_secrets`` in the text by ``[secret]``.

    Overlapping spans become one mark. Texts without secrets stay as they are.
    """

    def step(state: Column, span: Column) -> Column:
        between = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], between, F.lit(MASK))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], F.substr("text", s["at"] + 1)))
    return docs.withColumn("text", F.when(F.size("spans") > 0, done).otherwise(F.col("text"))).drop("known", "spans")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form and where all secrets lie."""
    found = find_secrets(docs.select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KNOWN_FORMS),
        F.sha2(as_text(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
