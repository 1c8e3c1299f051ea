"""Numeric column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    call_function,
    ceil,
    coalesce,
    col,
    cos,
    covar_pop,
    floor,
    lit,
    log2,
    radians,
    sin,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

EARTH_RADIUS_KM = 6371.0


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return when(denominator > 0, try_divide(numerator, denominator))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative count using exact integer arithmetic, rounding down."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative count using exact integer arithmetic, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def round_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative count using exact integer arithmetic, rounding half up."""
    return floor_div(2 * dividend + divisor, 2 * divisor)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row."""
    return sum(map(indicator, conditions), lit(0))


def round_to_bits(column: str, bits: int) -> Column:
    """Round to ``bits`` significant binary digits, with ties toward negative infinity.

    This quantises values with finer resolution near zero and needs no pass over the data.
    """
    magnitude = F.abs(column)
    step = F.pow(lit(2.0), floor(log2(magnitude)) - (bits - 1))
    # The logarithm, and therefore the step, is null for zero and null inputs; both pass through unchanged.
    return coalesce(ceil(col(column) / step - 0.5) * step, magnitude)


def has_multiple_values(column: str | Column) -> Column:
    """Return whether a group has more than one distinct value.

    Variance is unreliable for this check because merging partial aggregates introduces floating-point error.
    """
    return F.min(column) < F.max(column)


def sample_stddev(column: str | Column) -> Column:
    """Return a group's sample standard deviation: exactly 0 if constant, null for fewer than two values."""
    return stddev_samp(column) * indicator(has_multiple_values(column))


def correlation(x_col: str, y_col: str) -> Column:
    """Return a group's Pearson correlation between two columns without nulls, or null if either is constant."""
    stddev_product = sqrt(var_pop(x_col) * var_pop(y_col))
    covariance = (
        var_pop(x_col) if x_col == y_col else covar_pop(*sorted((x_col, y_col)))
    )
    return when(
        has_multiple_values(x_col) & has_multiple_values(y_col),
        ratio(covariance, stddev_product),
    )


def great_circle_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    lat_a = radians(latitude_a)
    lat_b = radians(latitude_b)
    delta_lon = radians(longitude_b) - radians(longitude_a)
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin(delta_lon / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )
