"""Staging and the filter for keys."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from contrail.llm.tables import SHUFFLE_CLEANUP, flag_possible, staged


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_staging_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counted = staged(spark.range(5_000).groupBy((F.col("id") % 1_000).alias("k")).count(), "counted")
    end = time.time() + 20
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert counted.where("count = 5").count() == 1_000


def test_wanted_keys_are_possible_and_few_others(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"), F.lit("x").alias("part"))
    flagged = flag_possible(rows, F.col("key"), rows.where("key % 10 = 0").select("key"))
    found = flagged.groupBy(F.expr("coalesce(key % 10 = 0, false)").alias("wanted"), "_possible").count().collect()
    counts = {(r["wanted"], r["_possible"]): r["count"] for r in found}
    assert flagged.columns == ["key", "part", "_possible"] and flagged.where("part = 'x'").count() == 40_000
    assert counts[True, True] == 3_999 and (True, False) not in counts
    assert counts.get((False, True), 0) < 0.1 * 36_001
    assert flag_possible(rows, F.col("key"), rows.limit(0).select("key")).where("_possible").count() == 0
