"""Top-k within groups and paging through a large ordered table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_name: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``.

    Meant for aggregated input (one row per group and candidate), so a group holds
    few rows however large the underlying table.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ranked = df.withColumn("_rank", rank).where(F.col("_rank") <= k)
    if rank_name:
        return ranked.withColumnRenamed("_rank", rank_name)
    return ranked.drop("_rank")


def page_by_offset(df: DataFrame, key: str, size: int, offset: int) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of ``df`` sorted by ``key``, NULL keys left out.

    However deep the page, the rows before it are not sent to one task: the keys are
    range-partitioned, a summary with one row per range (its row count and first key)
    shows which range holds row ``offset + 1``, and the page is then a short top-k read
    starting at that range's first key.
    """
    df = df.where(F.col(key).isNotNull())
    parts = max(df.sparkSession.sparkContext.defaultParallelism, 1) * 4
    ranges = (
        df.select(key)
        .repartitionByRange(parts, key)
        .groupBy(F.spark_partition_id().alias("_range"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first"))
    )
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a bounded summary, read on the driver to place the page.
    summary = ranges.select("first", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).collect()
    holding = [r for r in summary if r.start <= offset < r.start + r.n]
    if not holding:
        return df.limit(0)
    first = holding[0]
    return df.where(F.col(key) >= F.lit(first.first)).orderBy(key).offset(offset - first.start).limit(size)


def page_after(df: DataFrame, key: str, size: int, after=None) -> DataFrame:
    """The first ``size`` rows with ``key`` greater than ``after`` (the previous page's last key).

    The filter reaches the Parquet scan, so row groups wholly at or below the cursor
    are skipped when the table is stored in key order.
    """
    rows = df if after is None else df.where(F.col(key) > F.lit(after))
    return rows.orderBy(key).limit(size)
