"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Inclusive range of epoch seconds covering the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _period_sql(timestamp: str, duration: timedelta) -> str:
    epoch_micros = f"unix_micros(`{timestamp}`)"
    return f"(({epoch_micros} - pmod({epoch_micros}, {to_micros(duration)})) div {to_micros(duration)})"


def _date_sql(timestamp: str) -> str:
    return f"date_from_unix_date(cast({_period_sql(timestamp, DAY)} AS int))"


def calendar_sql(timestamp: str) -> dict[str, str]:
    """Return the calendar features as SQL expressions, so they can be stored in a saved model."""
    day = _date_sql(timestamp)
    return {
        "tx_hour": f"cast(pmod({_period_sql(timestamp, HOUR)}, 24) AS int)",
        "tx_dayofweek": f"dayofweek({day})",
        "tx_dayofmonth": f"dayofmonth({day})",
        "tx_month": f"month({day})",
        "tx_quarter": f"quarter({day})",
        "is_weekend": f"dayofweek({day}) IN (1, 7)",
    }


def calendar_columns(*names: str, timestamp: str = "tx_timestamp") -> dict[str, Column]:
    """Return the named calendar features, or all of them by default. Day of week ranges from 1 (Sunday) to 7."""
    features = calendar_sql(timestamp)
    return {name: expr(features[name]) for name in names or features}


def utc_date(timestamp: str) -> Column:
    return expr(_date_sql(timestamp))


def utc_part_of_day(timestamp: str, hours: int) -> Column:
    """Label a timestamp with the date and start hour of its ``hours``-long intraday window, e.g. 2025-04-01T06."""
    hour = pmod(period_number(timestamp, HOUR), 24)
    return concat(
        utc_date(timestamp).cast("string"), format_string("T%02d", hour - hour % hours)
    )


def period_number(timestamp: str, duration: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch and negative before 1970."""
    return expr(_period_sql(timestamp, duration))


def period_start(timestamp: str, duration: timedelta) -> Column:
    return timestamp_micros(period_number(timestamp, duration) * to_micros(duration))


def utc_midnight(day: date) -> Column:
    """Return midnight UTC at the start of ``day`` as a constant, which allows predicate pushdown."""
    return timestamp_micros(lit(to_micros(day - date(1970, 1, 1))))


def micros_between(start: str, end: str) -> Column:
    return unix_micros(end) - unix_micros(start)


def arrived_within(max_delay: timedelta) -> Column:
    """Return whether a payment's ingestion delay is between zero and ``max_delay``, inclusive."""
    delay = micros_between("tx_timestamp", "ingested_at")
    return coalesce(delay.between(0, to_micros(max_delay)), lit(False))


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null for any other input."""
    matches_format = text.rlike(rf"^{_DATE} {_CLOCK}\z")
    return when(matches_format, concat(text, lit("Z")).try_cast("timestamp_ltz"))


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or a UTC offset, returning null for any other input."""
    matches_format = text.rlike(rf"^{_DATE}T{_CLOCK}(\.\d+)?(Z|[+-]\d\d:\d\d)\z")
    return when(matches_format, text.try_cast("timestamp_ltz"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp, returning null outside the years 1 to 9999."""
    seconds = text.try_cast("bigint")
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), timestamp_seconds(seconds))
