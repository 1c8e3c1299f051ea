from __future__ import annotations

import hashlib
import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unix_micros

from riskflow.functions.arithmetic import (
    ceil_div,
    floor_div,
    great_circle_km,
    ratio,
    round_div,
    round_to_bits,
)
from riskflow.functions.draws import portable_uniform_hash, weighted_choice
from riskflow.functions.money import from_cents, total_cents
from riskflow.functions.times import (
    calendar_columns,
    parse_epoch_seconds,
    parse_utc_time,
    parse_zoned_time,
    utc_date,
)
from tests.datasets import frame


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.datetimes(
            datetime(1600, 1, 1), datetime(2400, 1, 1), timezones=st.just(UTC)
        ),
        min_size=20,
    )
)
def test_calendar_columns_use_utc(spark, timestamps):
    timestamps = [*timestamps, datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)]
    df = frame(spark, "tx_timestamp timestamp", [(ts,) for ts in timestamps])
    actual = df.select(utc_date("tx_timestamp"), *calendar_columns().values()).collect()
    assert [tuple(row) for row in actual] == [
        (
            ts.date(),
            ts.hour,
            ts.isoweekday() % 7 + 1,
            ts.day,
            ts.month,
            (ts.month + 2) // 3,
            ts.weekday() >= 5,
        )
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("parse", "text", "seconds"),
    [
        (parse_utc_time, "1970-01-02 00:00:01", 86_401),
        (parse_utc_time, "2025-02-29 00:00:00", None),
        (parse_utc_time, "2025-01-01 24:00:00", None),
        (parse_utc_time, "2025-1-1 00:00:00", None),
        (parse_utc_time, "2025-01-01 00:00:00\n", None),
        (parse_zoned_time, "1970-01-01T00:00:00.5-04:00", 14_400.5),
        (parse_zoned_time, "1970-01-01T00:00:00", None),
        (parse_epoch_seconds, "-5", -5),
        (parse_epoch_seconds, "99999999999999999", None),
    ],
)
def test_timestamp_parsers_require_valid_value_and_exact_format(
    spark, parse, text, seconds
):
    assert (
        spark.range(1).select(unix_micros(parse(lit(text))) / 1e6).first()[0] == seconds
    )


def test_total_cents_has_no_rounding_error(spark):
    amounts = frame(spark, "amount double", [(0.1,)] * 3 + [(None,), (1e12,), (-1e12,)])
    assert amounts.agg(from_cents(total_cents("amount"))).first()[0] == 0.3


def test_integer_division_is_exact_beyond_double_precision(spark):
    dividend = lit(10**17 + 3)
    actual = (
        spark.range(1)
        .select(floor_div(dividend, 5), ceil_div(dividend, 5), round_div(dividend, 5))
        .first()
    )
    assert tuple(actual) == (2 * 10**16, 2 * 10**16 + 1, 2 * 10**16 + 1)


def test_ratio_is_null_unless_denominator_is_positive(spark):
    df = frame(spark, "d double", [(2.0,), (0.0,), (-1.0,), (None,)])
    assert [row[0] for row in df.select(ratio(lit(1), col("d"))).collect()] == [
        0.5,
        None,
        None,
        None,
    ]


def test_round_to_bits_preserves_small_integers_and_sign(spark):
    df = frame(
        spark,
        "x double",
        [(0.0,), (23.0,), (33.0,), (33.01,), (-100.5,), (0.3,), (None,)],
    )
    actual = [row[0] for row in df.select(round_to_bits("x", 5)).collect()]
    assert actual == [0.0, 23.0, 32.0, 34.0, -100.0, 0.296875, None]


def test_great_circle_distance_for_identical_antipodal_and_null_points(spark):
    coordinates = [
        (51.5, 0.1, 51.5, 0.1),
        (10.0, 20.0, -10.0, -160.0),
        (None, 0.0, 0.0, 0.0),
    ]
    df = frame(spark, "a double, b double, c double, d double", coordinates)
    actual = [
        row[0] for row in df.select(great_circle_km("a", "b", "c", "d")).collect()
    ]
    assert actual == [0.0, pytest.approx(math.pi * 6371), None]


def test_portable_uniform_hash_is_reproducible_without_spark(spark):
    expected = int(hashlib.md5("Canadá:42".encode()).hexdigest()[:8], 16) / 2**32
    assert (
        spark.range(1).select(portable_uniform_hash(lit("Canadá"), ":42")).first()[0]
        == expected
    )


def test_weighted_choice_uses_exact_decimal_boundaries(spark):
    draws = frame(
        spark,
        "draw double",
        [(0.0,), (0.1,), (math.nextafter(0.3, 0),), (0.3,), (0.999,)],
    )
    choices = draws.select(
        weighted_choice(col("draw"), {"a": 0.1, "b": 0.2, "never": 0, "c": 0.7})
    )
    assert [row[0] for row in choices.collect()] == ["a", "b", "b", "c", "c"]
    with pytest.raises(ValueError, match="weights"):
        weighted_choice(col("draw"), {"a": -1, "b": 2})
