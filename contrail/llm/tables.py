"""Reading the text tables and staging intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import scratch_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A filter for keys has parts of as many bits as Spark's bitmaps have, one for so many keys, and
# no more than 8 MB in all. With more keys it lets more other rows through.
PART_BITS, PART_KEYS, MOST_PARTS = 32_768, 2_048, 2_048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside delete their shuffle files at their end, not when the driver collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read back.

    What follows starts from files that every executor can reach, so a lost executor
    costs a re-read instead of the whole history. Shuffle files go once the rows are written.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    with _shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def flag_possible(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``_possible``, true wherever ``key`` is in the only column of ``wanted``, and seldom elsewhere.

    Rows with long texts need not be dealt out for a join that few of them take part in.
    """
    parts = min(MOST_PARTS, 1 + wanted.count() // PART_KEYS)

    def part(hashed: Column) -> Column:
        return F.pmod(hashed, F.lit(parts)).alias("_part")

    def place(hashed: Column) -> Column:
        return F.pmod(F.shiftright(hashed, 32), F.lit(PART_BITS))

    hashed = F.xxhash64(wanted.columns[0])
    bits = wanted.groupBy(part(hashed)).agg(F.bitmap_construct_agg(place(hashed)).alias("_bits"))
    own = F.xxhash64(key)
    byte = F.conv(F.hex(F.substring("_bits", (place(own) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, (place(own) % 8).cast("int")) == 1, F.lit(False))
    found = rows.withColumn("_part", part(own)).join(F.broadcast(bits), "_part", "left")
    return found.select(*rows.columns, possible.alias("_possible"))
