"""Answers made of named sections, each a list of JSON items.

A question such as "tell me about carrier AA" is answered by several small result
tables (its row, its delay causes, its monthly trend). An answer is one table of
``(section, position, item)`` rows, where ``item`` is a JSON object keyed by the
section's column names. Items are built by ``to_json`` on the executors; nothing is
gathered on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# NULL values are written as JSON null rather than left out.
JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def json_object(columns: list[str]) -> Column:
    """The listed columns of a row as a JSON object text."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def section(
    name: str,
    df: DataFrame,
    order: list[Column],
    partition: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows of ``df`` as items of section ``name``, numbered from 1 in ``order``.

    ``partition`` columns (for example a carrier code) are kept outside the item and
    number each partition separately. Sections are small results (aggregates or
    top-k lists), so numbering them with a window is cheap.
    """
    partition = partition or []
    item_columns = columns or [c for c in df.columns if c not in partition]
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.select(
        *[F.col(c) for c in partition],
        F.lit(name).alias("section"),
        F.row_number().over(window).alias("position"),
        json_object(item_columns).alias("item"),
    )


def item(name: str, order: list[Column], values: dict[str, Column]) -> Column:
    """An item of section ``name`` as a value, for rows that ``sections_of`` numbers.

    ``order`` holds a number and a text; NULL comes first.
    """
    number, text = order
    return F.struct(
        F.lit(name).alias("section"),
        number.cast("double").alias("_number"),
        text.alias("_text"),
        F.to_json(F.struct(*[value.alias(key) for key, value in values.items()]), JSON_OPTIONS).alias("item"),
    )


def sections_of(df: DataFrame, items: Column, partition: list[str] | None = None) -> DataFrame:
    """Sections out of one result: each row of ``df`` gives an array of ``item`` values.

    An aggregate with grouping sets can so fill several sections from one scan.
    """
    partition = partition or []
    rows = df.select(*partition, F.inline(items))
    window = Window.partitionBy(*partition, "section").orderBy("_number", "_text")
    return rows.select(*partition, "section", F.row_number().over(window).alias("position"), "item")


def answer(sections: list[DataFrame]) -> DataFrame:
    """Stack sections built by ``section`` into one answer table."""
    return reduce(lambda a, b: a.unionByName(b), sections)


def error_json(message: Column) -> Column:
    """The JSON object ``{"error": message}``."""
    return F.to_json(F.struct(message.alias("error")), JSON_OPTIONS)
