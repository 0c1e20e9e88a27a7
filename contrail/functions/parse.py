"""Lenient parsing of raw text fields into typed columns.

Raw files carry every field as text, written by many producers: numbers appear as
``5``, ``5.0`` or ``5.00``, clock times lose their leading zeros, and missing values
are spelled in several ways. These helpers turn such text into typed values without
failing the job: anything that does not parse becomes NULL. All of them are Spark
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "no value" in the raw files (the default missing-value
# spellings of common CSV tooling), compared after trimming.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters stripped from both ends of a field: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs too, unlike plain ``trim``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_missing(c: Column | str, trimmed: bool = True) -> Column:
    """True when the text is NULL or one of ``MISSING_TOKENS``.

    With ``trimmed`` the text is stripped first; without it the raw text must equal a
    token exactly.
    """
    text = strip(c) if trimmed else _col(c)
    return text.isNull() | text.isin(MISSING_TOKENS)


def _not_missing(text: Column) -> Column:
    return F.when(~is_missing(text, trimmed=False), text)


def _as_number(text: Column) -> Column:
    # Only text that looks like a number reaches the cast, which is slow to fail.
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _finite(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)


def _truncated(number: Column) -> Column:
    return F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number)).try_cast("int")


def _as_clock(text: Column) -> Column:
    padded = F.when(F.length(text) >= 4, text).otherwise(F.lpad(text, 4, "0"))
    return F.when(~text.startswith("-"), padded)


def _as_date(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


# How each kind of value is read, step by step. A step may name its input several times.
_NUMBER = [strip, _as_number, _finite]
STEPS = {
    "text": [strip, _not_missing],
    "date": [strip, _as_date],
    "double": _NUMBER,
    "int": [*_NUMBER, _truncated],
    "flag": [*_NUMBER, _truncated, lambda number: F.coalesce(number != 0, F.lit(False))],
    "clock": [*_NUMBER, _truncated, lambda number: number.cast("string"), _as_clock],
}


def _parsed(c: Column | str, kind: str) -> Column:
    return reduce(lambda value, step: step(value), STEPS[kind], _col(c))


def parsed_array(fields: list[Column], kind: str) -> Column:
    """The values of many fields of one ``kind`` as an array.

    Each step runs once for a field. In a plain expression every mention of a value repeats
    the steps before it, which made a clock time cost dozens of pattern matches.
    """
    return reduce(F.transform, STEPS[kind], F.array(*fields))


def clean_text(c: Column | str) -> Column:
    """Stripped text, or NULL when it is missing."""
    return _parsed(c, "text")


def lenient_double(c: Column | str) -> Column:
    """The number in the text as a double; NULL when missing, not numeric, NaN or beyond a double."""
    return _parsed(c, "double")


def lenient_int(c: Column | str) -> Column:
    """The number in the text truncated toward zero, as an int (``3403.9`` gives 3403)."""
    return _parsed(c, "int")


def lenient_flag(c: Column | str) -> Column:
    """True when the truncated number is not 0; false when missing or not numeric."""
    return _parsed(c, "flag")


def clock_hhmm(c: Column | str) -> Column:
    """A clock time as four-digit zero-padded ``hhmm`` text (``5`` and ``5.0`` give ``0005``)."""
    return _parsed(c, "clock")


def exact_date(c: Column | str) -> Column:
    """The date when the stripped text is exactly ``yyyy-MM-dd`` for a real date, else NULL."""
    return _parsed(c, "date")


def missing_as_nan(c: Column | str) -> Column:
    """Stripped text, written ``nan`` when missing, for messages about a rejected row."""
    return F.coalesce(clean_text(c), F.lit("nan"))
