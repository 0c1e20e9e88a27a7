"""Weather rules: the condition label and the bands used to group flights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Knots to miles per hour.
KNOTS_TO_MPH = 1.15078

# Visibility, in miles, below which the weather counts as bad.
BAD_VISIBILITY_MILES = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def condition(
    temperature: Column | str,
    precipitation: Column | str,
    visibility: Column | str,
    zero_visibility_is_fog: bool = False,
) -> Column:
    """Weather label by the first rule that matches.

    Snow when it precipitates below 32F, Rain above 0.1 in, Light Rain above 0, then
    Fog/Low Visibility under 3 miles, Cold/Clear below 32F, else Clear. A missing
    precipitation counts as none and a missing temperature is never below freezing.
    A missing visibility counts as 10 miles; so does a reported 0 unless
    ``zero_visibility_is_fog`` is set, matching how the station feed is read.
    """
    precip = F.coalesce(_col(precipitation), F.lit(0.0))
    temp = _col(temperature)
    vis = _col(visibility)
    vis = F.coalesce(vis if zero_visibility_is_fog else F.nullif(vis, F.lit(0.0)), F.lit(10.0))
    freezing = F.coalesce(temp < 32, F.lit(False))
    return (
        F.when((precip > 0) & freezing, "Snow")
        .when(precip > 0.1, "Rain")
        .when(precip > 0, "Light Rain")
        .when(vis < BAD_VISIBILITY_MILES, "Fog/Low Visibility")
        .when(freezing, "Cold/Clear")
        .otherwise("Clear")
    )


def _band(value: Column, bounds: list[float], labels: list[str]) -> Column:
    """Label of the first strict upper bound above ``value``; the last label beyond all."""
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(value < bound, label) if expr is None else expr.when(value < bound, label)
    return expr.otherwise(labels[-1])


# Temperature bands (F): strict upper bounds and their labels.
TEMPERATURE_BOUNDS = [32, 50, 70, 85]
TEMPERATURE_LABELS = [
    "Below Freezing (<32F)",
    "Cold (32-50F)",
    "Moderate (50-70F)",
    "Warm (70-85F)",
    "Hot (>85F)",
]

# Visibility bands (miles).
VISIBILITY_BOUNDS = [1, 3, 5, 10]
VISIBILITY_LABELS = [
    "Very Low (<1 mi)",
    "Low (1-3 mi)",
    "Moderate (3-5 mi)",
    "Good (5-10 mi)",
    "Excellent (10+ mi)",
]

# Wind bands (mph).
WIND_BOUNDS = [5, 15, 25, 35]
WIND_LABELS = [
    "Calm (<5 mph)",
    "Light (5-15 mph)",
    "Moderate (15-25 mph)",
    "Strong (25-35 mph)",
    "Severe (35+ mph)",
]


def temperature_band(c: Column | str) -> Column:
    return _band(_col(c), TEMPERATURE_BOUNDS, TEMPERATURE_LABELS)


def visibility_band(c: Column | str) -> Column:
    return _band(_col(c), VISIBILITY_BOUNDS, VISIBILITY_LABELS)


def wind_band(c: Column | str) -> Column:
    return _band(_col(c), WIND_BOUNDS, WIND_LABELS)


def is_bad_visibility(c: Column | str) -> Column:
    """Visibility under 3 miles; a missing visibility counts as good."""
    return F.coalesce(_col(c) < BAD_VISIBILITY_MILES, F.lit(False))
