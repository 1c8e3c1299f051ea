"""Monetary expressions. Amounts are summed as integer cents, so totals are order-independent and subtract exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide


def to_cents(amount_col: str) -> Column:
    """Convert an amount column to integer cents."""
    return rint(col(amount_col) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return cents / 100


def total_cents(amount_col: str) -> Column:
    """Sum a group's non-null amounts in cents, returning 0 if there are none."""
    return coalesce(F.sum(to_cents(amount_col)), lit(0))


def mean_amount(cents: Column, count: Column) -> Column:
    """Return the mean amount from a total in cents and a count, or null if the count is zero."""
    return try_divide(from_cents(cents), count)
