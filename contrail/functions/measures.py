"""The flight measures shared by every analytics job.

Every rate divides by all flights of its group, cancelled ones included, and every
rounding is half away from zero. Ratios of counts are computed in decimal
arithmetic so that a result such as 12.345 rounds the way a person expects rather
than the way its nearest double happens to fall.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column, whole: Column, scale: int) -> Column:
    """100 x part / whole rounded half away from zero to ``scale`` decimals, NULL when whole is 0."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.round(ratio, scale).cast("double")


def exact(c: Column | str) -> Column:
    """A measure as a decimal, so that sums do not depend on the order of the rows.

    Values that do not fit (from 1e12 on) are no measures and count as missing.
    """
    return _col(c).try_cast("decimal(18,6)")


def exact_mean(total: Column, n: Column, scale: int) -> Column:
    """total / n rounded half away from zero; NULL when n is 0.

    Sums of sums come wider than they need to be, which would cost the quotient its decimals.
    """
    return F.round(F.try_divide(total.cast("decimal(28,6)"), n.cast("decimal(20,0)")), scale).cast("double")


def mean_1dp(c: Column | str) -> Column:
    """Mean of the non-null values at 1 decimal; NULL when there is none.

    The sum is exact, so a mean that falls exactly halfway, such as 52.25, rounds up
    however the rows were split across tasks.
    """
    return exact_mean(F.sum(exact(c)), F.count(exact(c)), 1)


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_true(c: Column | str) -> Column:
    """Number of rows where the condition holds (0 over no rows)."""
    return F.count_if(_col(c))


def sum_true(c: Column | str) -> Column:
    """Number of rows where the condition holds, NULL over no rows (as SQL ``SUM(CASE ...)``)."""
    return F.sum(F.when(_col(c), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def total_flights() -> Column:
    return count_rows().alias("total_flights")


def avg_delay() -> Column:
    return mean_1dp("arr_delay").alias("avg_delay")


def cancel_rate(scale: int = 2, name: str = "cancel_rate") -> Column:
    return percent(count_true("cancelled"), count_rows(), scale).alias(name)


def on_time_pct() -> Column:
    punctual = (F.col("arr_delay") <= 0) & ~F.col("cancelled")
    return percent(count_true(punctual), count_rows(), 1).alias("on_time_pct")


def delayed_pct() -> Column:
    return percent(count_true("arr_delay_15"), count_rows(), 1).alias("delayed_pct")


def is_weather_cancellation() -> Column:
    return F.col("cancelled") & (F.col("cancellation_code") == "B")


# Partial sums that can be added across groups, then turned into the measures above.
# Pre-aggregating legs into these before a join keeps the join input proportional to
# the number of groups rather than to the number of legs.
def partial_flight_sums() -> list[Column]:
    return [
        count_rows().alias("n_flights"),
        count_true("cancelled").alias("n_cancelled"),
        F.sum(exact("arr_delay")).alias("sum_arr_delay"),
        F.count(exact("arr_delay")).alias("n_arr_delay"),
    ]


def merge_flight_sums() -> list[Column]:
    return [
        F.sum("n_flights").alias("n_flights"),
        F.sum("n_cancelled").alias("n_cancelled"),
        F.sum("sum_arr_delay").alias("sum_arr_delay"),
        F.sum("n_arr_delay").alias("n_arr_delay"),
    ]


def avg_delay_from_sums() -> Column:
    """Mean delay from merged partial sums, at 1 decimal."""
    return exact_mean(F.col("sum_arr_delay"), F.col("n_arr_delay"), 1)
