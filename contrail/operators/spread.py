"""Spreading a narrow input over the available cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` hashed on ``keys``, columns that are unique together.

    A batch stored as a few large row groups is read by a few tasks however many
    cores there are; costly per-row work after the read (parsing raw text) then runs
    on those few. Hashing is as even as round-robin and repeatable on a retry; the
    number of partitions is the session's for shuffles, at every size of input.
    """
    return df.repartition(*keys)
