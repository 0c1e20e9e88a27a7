"""Table operators that know nothing about flights, on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from contrail.operators.topk import page_after, page_by_offset, top_k_per_group


def test_top_k_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("x", "a", 5), ("x", "b", 5), ("x", "c", 9), ("y", "a", 1)], "g string, k string, n int")
    out = sorted((r.g, r.k) for r in top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("k")], 2).collect())
    assert out == [("x", "a"), ("x", "c"), ("y", "a")]


def test_paging_by_cursor_tiles_the_table(spark):
    df = spark.range(1, 2501).withColumnRenamed("id", "key")
    seen, after = [], None
    while True:
        page = [r.key for r in page_after(df, "key", 1000, after).collect()]
        if not page:
            break
        seen.extend(page)
        after = page[-1]
    assert seen == list(range(1, 2501))
    assert [r.key for r in page_by_offset(df, "key", 3, 5).collect()] == [6, 7, 8]


def test_deep_offset_page_equals_sorted_slice(spark):
    from contrail.operators import topk

    df = spark.range(0, 300_000, numPartitions=6).select((F.col("id") * 7 % 300_000).alias("key"))
    page = [r.key for r in topk.page_by_offset(df, "key", 1000, 250_000).collect()]
    assert page == list(range(250_000, 251_000))
    tail = [r.key for r in topk.page_by_offset(df, "key", 1000, 299_500).collect()]
    assert tail == list(range(299_500, 300_000))
    assert topk.page_by_offset(df, "key", 10, 400_000).count() == 0
