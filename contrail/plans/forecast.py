"""Estimating late arrivals before departure.

A leg's chance to arrive late is learned from earlier months, from what is known when it is
scheduled: carrier, airports, weekday, departure hour and the weather at the origin. The model
adds up log odds: it starts with the share of late legs, and each round corrects it by the one
feature that explains most of what is still unexplained. All sums are whole numbers, so a rerun
learns exactly the same model on any number of machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.plans.weather import dep_hour

FEATURES = ["carrier", "origin", "dest", "weekday", "hour", "weather"]

# Rounds of corrections at most; learning ends sooner when no feature explains more.
ROUNDS = 10
# A value's late share is mixed with what was expected of it, which counts as so many legs.
PRIOR_LEGS = 30
# Probabilities are summed in millionths.
UNIT = 1_000_000


def leg_features(legs: DataFrame, hourly: DataFrame) -> DataFrame:
    """``flight_id``, ``flight_date``, ``FEATURES`` as text (empty when missing) and ``late``.

    ``late`` is NULL for a leg without an arrival delay.
    """
    # One row per airport and hour, so legs are not multiplied.
    weather = hourly.select(
        F.col("airport_code").alias("origin_airport"), F.col("observation_date").alias("flight_date"), F.col("hour").alias("_hour"), "conditions"
    )
    values = ["carrier_code", "origin_airport", "dest_airport", F.dayofweek("flight_date"), "_hour", "conditions"]
    return legs.withColumn("_hour", dep_hour()).join(weather, ["origin_airport", "flight_date", "_hour"], "left").select(
        "flight_id",
        "flight_date",
        *[F.coalesce((F.col(v) if isinstance(v, str) else v).cast("string"), F.lit("")).alias(f) for f, v in zip(FEATURES, values)],
        F.when(F.col("arr_delay").isNotNull() & ~F.isnan("arr_delay"), F.col("arr_delay_15")).alias("late"),
    )


def _chance(odds: str) -> Column:
    return 1 / (1 + F.exp(-F.col(odds)))


def _corrections(groups: DataFrame) -> DataFrame:
    """For each value of each feature, the step of its log odds and how much that explains."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    chance = _chance("odds")
    sums = (
        groups.select(
            F.explode(values).alias("of"),
            "legs",
            "late",
            (F.round(chance * UNIT).cast("long") * F.col("legs")).alias("expected"),
            (F.round(chance * (1 - chance) * UNIT).cast("long") * F.col("legs")).alias("spread"),
        )
        .groupBy("of.feature", "of.value")
        .agg(*[F.sum(c).alias(c) for c in ("legs", "late", "expected", "spread")])
    )
    expected = F.least(F.greatest(F.col("expected") / UNIT, F.lit(1e-3)), F.col("legs") - 1e-3)
    share = expected / F.col("legs")
    late, on_time = F.col("late") + PRIOR_LEGS * share, F.col("legs") - F.col("late") + PRIOR_LEGS * (1 - share)
    gain = F.pow(F.col("late") - expected, 2) / (F.col("spread") / UNIT + 1)
    return sums.select(
        "feature",
        "value",
        (F.log(late / on_time) - F.log(share / (1 - share))).alias("step"),
        # A feature has to explain more than its number of values would by chance.
        F.round((gain - 2) * 1000).cast("long").alias("gain"),
    )


def _corrected(rows: DataFrame, feature: str, steps: DataFrame) -> DataFrame:
    steps = steps.where(F.col("feature") == feature).select(F.col("value").alias(feature), "step")
    return rows.join(steps, feature, "left").withColumn("odds", F.col("odds") + F.coalesce("step", F.lit(0.0))).drop("step")


def predict_late_arrivals(legs: DataFrame, hourly: DataFrame, staging: str) -> DataFrame:
    """``(flight_id, late_probability, arrived_late)`` of each leg in the newest month.

    ``late_probability`` is the chance to arrive 15 or more minutes late, learned from the legs
    of earlier months with an arrival delay, and NULL when there are none. ``arrived_late`` says
    what happened, where that is known. Intermediate results go to the folder ``staging``.
    """
    spark = legs.sparkSession
    newest = F.lit(legs.agg(F.trunc(F.max("flight_date"), "month")).first()[0]).cast("date")
    rows = leg_features(legs, hourly)
    earlier = rows.where((F.col("flight_date") < newest) & F.col("late").isNotNull())
    counts = earlier.groupBy(*FEATURES).agg(F.count("*").alias("legs"), F.count_if("late").alias("late"))
    counts.write.parquet(f"{staging}/counts")
    groups = spark.read.schema(counts.schema).parquet(f"{staging}/counts")
    total, late = groups.agg(F.sum("legs"), F.sum("late")).first()
    scored = rows.where(F.col("flight_date") >= newest)
    if not total:
        return scored.select("flight_id", F.lit(None).cast("double").alias("late_probability"), F.col("late").alias("arrived_late"))
    start = F.log(F.lit((late + 0.5) / (total - late + 0.5)))
    groups, scored = groups.withColumn("odds", start), scored.withColumn("odds", start)
    for n in range(ROUNDS):
        # One row per airport, carrier, weekday, hour and kind of weather.
        found = _corrections(groups)
        found.write.parquet(f"{staging}/steps-{n}")
        steps = spark.read.schema(found.schema).parquet(f"{staging}/steps-{n}")
        best = steps.groupBy("feature").agg(F.sum("gain").alias("gain")).orderBy(F.desc("gain"), "feature").first()
        if best["gain"] <= 0:
            break
        groups, scored = (_corrected(df, best["feature"], steps) for df in (groups, scored))
    return scored.select("flight_id", _chance("odds").alias("late_probability"), F.col("late").alias("arrived_late"))
