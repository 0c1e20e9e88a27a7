"""Connected groups from links, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import staged


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_groups(links: DataFrame) -> DataFrame:
    """``(id, group_id)`` for every id in ``links (a, b)``; the group is named by its smallest id.

    Each pass ties a node's larger neighbours to the smallest node it knows, then does the
    same for its smaller ones, until every node is tied to the smallest of its group. The
    number of passes grows with the logarithm of the longest chain. Links with a NULL are
    left out.
    """
    links = staged(links.select("a", "b").where(F.col("a") != F.col("b")), "links")
    known = None
    while True:
        sides = _both_ways(links)
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        links = sides.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("top"))
        down = links.join(least, "a")
        tied = down.select(F.col("b").alias("a"), F.col("top").alias("b")).where(F.col("a") != F.col("b"))
        links = staged(tied.unionByName(least.select("a", F.col("top").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    ends = links.select(F.col("b").alias("id"), F.col("b").alias("group_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("group_id")).unionByName(ends)
