"""Behavioural features: user, merchant and device activity as of each payment.

Every operator preserves all input rows and columns. A row whose key or time is null gets null features.
If the input has expensive derived columns, pass the same rows without them as ``source`` so that
hot key detection does not recompute those columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros, when

from riskflow.functions.arithmetic import great_circle_km, indicator, ratio
from riskflow.functions.money import from_cents, mean_amount, to_cents
from riskflow.functions.times import DAY, HOUR, to_micros
from riskflow.operators.cleaning import is_labelled
from riskflow.operators.frames import (
    TimeFrame,
    FrameMax,
    FrameSum,
    all_not_null,
    count_distinct_items,
    row_count,
    visit_boundary_events,
    with_frame_aggregates,
)
from riskflow.operators.ordered import with_trailing_window
from riskflow.operators.reshape import stack_records
from riskflow.operators.running import RunningSum, with_running_aggregates
from riskflow.operators.skew import find_hot_key_rows
from riskflow.sources.schemas import AMOUNT, LABEL, TIME
from riskflow.workspace import materialize

MAX_TRAVEL_KMH = 1000.0


def with_velocity(
    df: DataFrame,
    key: str,
    lookbacks: Mapping[str, timedelta],
    include_now: bool = True,
    prefix: str = "",
    time_col: str = TIME,
    amount_col: str = AMOUNT,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``<prefix>count_<label>`` and ``<prefix>sum_<label>`` per key for each lookback window."""
    aggregates = {}
    for label, lookback in lookbacks.items():
        frame = TimeFrame(lookback, include_now)
        aggregates[f"{prefix}count_{label}"] = row_count(frame)
        aggregates[f"{prefix}sum_{label}"] = FrameSum(to_cents(amount_col), frame)
    sum_cols = [f"{prefix}sum_{label}" for label in lookbacks]
    aggregated_df = with_frame_aggregates(df, key, time_col, aggregates, source=source)
    return aggregated_df.withColumns({name: from_cents(col(name)) for name in sum_cols})


def with_prior_activity(
    df: DataFrame,
    key: str,
    item_col: str,
    lookback: timedelta,
    time_col: str = TIME,
    amount_col: str = AMOUNT,
) -> DataFrame:
    """Aggregate the key's rows in the lookback window strictly before each row.

    Adds ``prior_count``, ``prior_sum``, ``prior_distinct`` (distinct count of ``item_col``) and ``prior_max``.
    """
    frame = TimeFrame(lookback, include_now=False)
    aggregates = {
        "prior_count": row_count(frame),
        "prior_sum": FrameSum(to_cents(amount_col), frame),
        "prior_distinct": count_distinct_items(frame),
        "prior_max": FrameMax(col(amount_col), frame),
    }
    events_df = materialize(
        visit_boundary_events(df, key, item_col, time_col, lookback)
    )
    return with_frame_aggregates(df, key, time_col, aggregates, events_df).withColumn(
        "prior_sum", from_cents(col("prior_sum"))
    )


def with_prior_uses(
    df: DataFrame, key: str, item_cols: Mapping[str, str], time_col: str = TIME
) -> DataFrame:
    """Add counts of strictly earlier rows with the same key and item value.

    ``item_cols`` maps each output column name to the column to match on.
    """
    aggregates = {
        name: row_count(TimeFrame(include_now=False, same=(column,)))
        for name, column in item_cols.items()
    }
    return with_frame_aggregates(df, key, time_col, aggregates)


def with_amount_ratios(
    df: DataFrame, key: str, time_col: str = TIME, amount_col: str = AMOUNT
) -> DataFrame:
    """Divide the amount by the key's mean over all rows, and by its mean over strictly earlier ones.

    Adds ``ratio_to_overall`` and ``ratio_to_prior``, each null unless its mean is positive. Rows
    with a null timestamp contribute to the overall mean only.
    """
    cents = to_cents(amount_col)
    has_amount = indicator(col(amount_col).isNotNull())
    has_time = col(time_col).isNotNull()
    aggregates = {
        "_all_cents": RunningSum(cents, lag=None),
        "_all_count": RunningSum(has_amount, lag=None),
        "_prior_cents": RunningSum(when(has_time, cents), lag=1),
        "_prior_count": RunningSum(when(has_time, has_amount), lag=1),
    }
    sort_key = when(col(key).isNotNull(), coalesce(unix_micros(time_col), lit(0)))
    overall_mean = mean_amount(col("_all_cents"), col("_all_count"))
    prior_mean = when(has_time, mean_amount(col("_prior_cents"), col("_prior_count")))
    return with_running_aggregates(df, [key], sort_key, aggregates).select(
        *df.columns,
        ratio(col(amount_col), overall_mean).alias("ratio_to_overall"),
        ratio(col(amount_col), prior_mean).alias("ratio_to_prior"),
    )


def with_user_history(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add features that describe a user's strictly earlier payments.

    ``user_count_24h`` and ``user_sum_24h`` cover the last 24 hours. ``amount_ratio`` divides the amount
    by the user's prior mean, and ``merchant_share`` is the fraction of the user's prior payments
    that went to this merchant.
    """
    last_day = TimeFrame(DAY, include_now=False)
    all_time = TimeFrame(include_now=False)
    aggregates = {
        "user_count_24h": row_count(last_day),
        "_day_cents": FrameSum(to_cents(AMOUNT), last_day),
        "_payments": row_count(all_time),
        "_amounts": FrameSum(indicator(col(AMOUNT).isNotNull()), all_time),
        "_cents": FrameSum(to_cents(AMOUNT), all_time),
        "_payments_here": row_count(
            TimeFrame(include_now=False, same=("merchant_id",))
        ),
    }
    return with_frame_aggregates(df, "user_id", TIME, aggregates, source=source).select(
        *df.columns,
        "user_count_24h",
        from_cents(col("_day_cents")).alias("user_sum_24h"),
        ratio(col(AMOUNT), mean_amount(col("_cents"), col("_amounts"))).alias(
            "amount_ratio"
        ),
        ratio(col("_payments_here"), col("_payments")).alias("merchant_share"),
    )


def with_rolling_average(
    df: DataFrame,
    key: str,
    preceding: int,
    tie_breakers: Sequence[str] = (),
    time_col: str = TIME,
    amount_col: str = AMOUNT,
) -> DataFrame:
    """Add ``frame_rows`` and ``rolling_avg`` per key over the current row and up to ``preceding`` earlier rows."""
    has_key_and_time = all_not_null([key, time_col])

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-preceding, 0)
        cents = when(has_key_and_time, to_cents(amount_col))
        return {
            "frame_rows": when(has_key_and_time, count(time_col).over(frame)).cast(
                "int"
            ),
            "rolling_avg": mean_amount(
                F.sum(cents).over(frame), count(cents).over(frame)
            ),
        }

    return with_trailing_window(
        df, [key], [time_col, *tie_breakers], preceding, build_columns
    )


def _micros_since_previous(key: str, time_col: str, window: WindowSpec) -> Column:
    return when(
        col(key).isNotNull(),
        unix_micros(time_col) - unix_micros(F.lag(time_col).over(window)),
    )


def with_previous_gap(
    df: DataFrame,
    key: str,
    tracked_cols: Mapping[str, str],
    tie_breakers: Sequence[str] = (),
    time_col: str = TIME,
) -> DataFrame:
    """Add ``gap_seconds`` and change flags relative to the key's previous row.

    ``tracked_cols`` maps each flag name to the column to check for changes.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        gap_micros = _micros_since_previous(key, time_col, window)
        change_flags = {
            name: when(
                gap_micros.isNotNull(), col(column) != F.lag(column).over(window)
            )
            for name, column in tracked_cols.items()
        }
        return {"gap_seconds": gap_micros / 1_000_000, **change_flags}

    return with_trailing_window(df, [key], [time_col, *tie_breakers], 1, build_columns)


def with_travel_speed(
    df: DataFrame,
    key: str,
    tie_breakers: Sequence[str] = (),
    time_col: str = TIME,
    max_kmh: float = MAX_TRAVEL_KMH,
) -> DataFrame:
    """Add ``travel_km``, ``travel_kmh`` and ``is_impossible`` relative to the key's previous location.

    Travel is impossible if it requires a speed above ``max_kmh``. This includes any positive distance in
    zero time, where the speed is null. All three columns are null if the row lacks a ``latitude`` or
    ``longitude``, or if the key has no previous location.
    """
    is_located = all_not_null([key, time_col, "latitude", "longitude"])

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        origin = {
            f"_from_{name}": F.lag(name).over(window)
            for name in ("latitude", "longitude")
        }
        return {
            "_hours": _micros_since_previous(key, time_col, window) / to_micros(HOUR),
            **origin,
        }

    hours = col("_hours")
    distance = great_circle_km(
        "_from_latitude", "_from_longitude", "latitude", "longitude"
    )
    travel_df = with_trailing_window(
        df.filter(is_located), [key], [time_col, *tie_breakers], 1, build_columns
    ).select(
        *df.columns,
        distance.alias("travel_km"),
        ratio(distance, hours).alias("travel_kmh"),
        (distance > hours * max_kmh).alias("is_impossible"),
    )
    return travel_df.unionByName(df.filter(~is_located), allowMissingColumns=True)


def with_known_fraud_rate(
    df: DataFrame, key: str, label_delay: timedelta, time_col: str = TIME
) -> DataFrame:
    """Add ``known_outcomes``, ``known_frauds`` and ``known_fraud_rate`` over the key's earlier payments.

    To avoid label leakage, only payments more than ``label_delay`` old are counted: labels for more
    recent ones would not be available at scoring time. The rate is null if no labels are known.
    """
    lag = to_micros(label_delay) + 1
    aggregates = {
        "known_outcomes": RunningSum(indicator(is_labelled()), lag),
        "known_frauds": RunningSum(indicator(col(LABEL) == 1), lag),
    }
    counts_df = with_running_aggregates(
        df, [key], when(col(key).isNotNull(), unix_micros(time_col)), aggregates
    )
    return counts_df.withColumn(
        "known_fraud_rate", ratio(col("known_frauds"), col("known_outcomes"))
    )


def with_cumulative_distinct_count(
    df: DataFrame,
    item_col: str,
    keys: Mapping[str, str],
    time_col: str = TIME,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative distinct count of ``item_col`` per key, as of each row's timestamp.

    ``keys`` maps each output column name to its key column. If ``df`` only adds columns to a stored
    table, pass that table as ``source`` so that ``df`` is computed only once.
    """
    source = df if source is None else source
    usage_df = source.select(
        item_col,
        time_col,
        stack_records("_column", {key: {"_value": col(key)} for key in keys.values()}),
    )
    first_seen = F.min(when(col(item_col).isNotNull(), col(time_col))).alias(time_col)
    first_seen_df = materialize(
        usage_df.groupBy("_column", "_value", item_col)
        .agg(first_seen, count("*").alias("_uses"))
        .drop(item_col)
    )
    total_rows = (first_seen_df.agg(F.sum("_uses")).first()[0] or 0) // len(
        set(keys.values())
    )
    non_null_df = first_seen_df.dropna()
    hot_key_rows = find_hot_key_rows(
        source.select(*keys.values(), time_col), list(keys.values()), total_rows
    )
    result_df = df
    for name, key in keys.items():
        events_df = non_null_df.filter(col("_column") == key).select(
            col("_value").alias(key), time_col
        )
        aggregates = {name: FrameSum(col("_sighted"), TimeFrame())}
        result_df = with_frame_aggregates(
            result_df,
            key,
            time_col,
            aggregates,
            events_df.withColumn("_sighted", lit(1)),
            source=hot_key_rows[key],
        )
    return result_df
