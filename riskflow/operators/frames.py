"""Sliding-window sums, distinct counts and maxima per key, with microsecond precision.

Each is derived from running aggregates: for example, a sliding sum is the total that has entered the
frame minus the total that has left it. The cost per row therefore does not grow with the frame
size. Rows with a null key or timestamp are excluded from all frames and get null results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from riskflow.functions.times import to_micros, period_number
from riskflow.operators.running import (
    RemainingMax,
    RunningAggregate,
    RunningMax,
    RunningSum,
    with_running_aggregates,
)

# Callback that registers a running aggregate and returns its output column.
RegisterMeasure = Callable[[RunningAggregate], Column]


@dataclass(frozen=True)
class TimeFrame:
    """A window frame from ``span`` before a row's timestamp (unbounded if None) up to that timestamp.

    If ``include_now`` is False, the current row and all rows with the same timestamp are excluded.
    ``same`` lists additional partition columns; a row with a null in any of them gets a null result.
    """

    span: timedelta | None = None
    include_now: bool = True
    same: tuple[str, ...] = ()

    @property
    def entry_lag(self) -> int:
        """The delay in microseconds from a row's timestamp until it enters the frame."""
        return 0 if self.include_now else 1

    @property
    def exit_lag(self) -> int:
        """The delay in microseconds from a row's timestamp until it leaves the frame."""
        return to_micros(self.span) + 1


@dataclass(frozen=True)
class FrameSum:
    """A sliding sum that adds ``value`` when a row enters the frame and subtracts it when the row leaves.

    If set, ``on_leaving`` is subtracted instead of ``value``.
    """

    value: Column
    frame: TimeFrame
    on_leaving: Column | None = None

    def build(self, register: RegisterMeasure, time_col: str) -> Column:
        entered_sum = register(
            RunningSum(self.value, self.frame.entry_lag, self.frame.same)
        )
        if self.frame.span is None:
            return entered_sum
        exit_value = self.value if self.on_leaving is None else self.on_leaving
        return entered_sum - register(
            RunningSum(exit_value, self.frame.exit_lag, self.frame.same)
        )


@dataclass(frozen=True)
class FrameMax:
    """The maximum ``value`` in a bounded frame, or null if the frame has no values.

    With time bucketed into periods of length ``span``, a frame is a prefix of the current period plus
    a suffix of the previous one. A forward running maximum covers the prefix and a backward one the
    suffix. Values are tagged with their period so that the nearest period takes precedence.
    """

    value: Column
    frame: TimeFrame

    def build(self, register: RegisterMeasure, time_col: str) -> Column:
        period = period_number(time_col, self.frame.span)

        def tag_value(tag: Column) -> Column:
            return when(
                self.value.isNotNull(),
                struct(tag.alias("tag"), self.value.alias("value")),
            )

        prefix = register(
            RunningMax(tag_value(period), self.frame.entry_lag, self.frame.same)
        )
        suffix = register(
            RemainingMax(tag_value(-period), self.frame.exit_lag, self.frame.same)
        )
        return greatest(
            when(prefix["tag"] == period, prefix["value"]),
            when(-suffix["tag"] == period - 1, suffix["value"]),
        )


def row_count(frame: TimeFrame) -> FrameSum:
    """Count the input rows in the frame, excluding auxiliary events."""
    return FrameSum(col("_returned").cast("int"), frame)


def count_distinct_items(frame: TimeFrame) -> FrameSum:
    """Count distinct items in the frame using the ``opens`` and ``closes`` flags of visit boundary events."""
    return FrameSum(
        col("opens").cast("int"), frame, on_leaving=col("closes").cast("int")
    )


def all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def with_frame_aggregates(
    df: DataFrame,
    key: str,
    time_col: str,
    measures: Mapping[str, FrameSum | FrameMax],
    events_df: DataFrame | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure in a single shuffle.

    ``events_df`` holds auxiliary rows with the same key and time columns. They contribute to the
    aggregates but are not returned; columns missing from either side are filled with nulls. See
    ``with_running_aggregates`` for ``source``.
    """
    registry: dict[str, tuple[str, RunningAggregate]] = {}

    def register(aggregate: RunningAggregate) -> Column:
        """Register an aggregate, deduplicating so that frames of different spans share their entry column."""
        name, _ = registry.setdefault(
            repr(aggregate), (f"_running_{len(registry)}", aggregate)
        )
        return col(name)

    def union_events(base_df: DataFrame, extra_df: DataFrame | None) -> DataFrame:
        flagged_df = base_df.withColumn("_returned", lit(True))
        return (
            flagged_df
            if extra_df is None
            else flagged_df.unionByName(extra_df, allowMissingColumns=True)
        )

    output_cols = [
        when(all_not_null(measure.frame.same), measure.build(register, time_col)).alias(
            name
        )
        for name, measure in measures.items()
    ]
    position = when(col(key).isNotNull(), unix_micros(time_col))
    skew_source_df = None
    if source is not None:
        source_events_df = (
            None
            if events_df is None
            else events_df.join(source.select(key).distinct(), key, "left_semi")
        )
        skew_source_df = union_events(source, source_events_df)
    aggregated_df = with_running_aggregates(
        union_events(df, events_df),
        [key],
        position,
        dict(registry.values()),
        skew_source_df,
    )
    return aggregated_df.filter("_returned").select(*df.columns, *output_cols)


def visit_boundary_events(
    df: DataFrame, key: str, item_col: str, time_col: str, span: timedelta
) -> DataFrame:
    """Sessionize each (key, item) pair into visits and emit boundary events for ``count_distinct_items``.

    A visit is a run of occurrences at most ``span`` apart, so an item is in the frame exactly when one
    of its visits overlaps it. All occurrences within one period of that length belong to the same
    visit, so even a hot pair is pre-aggregated to one row per period before sorting.
    """
    periods_df = (
        df.dropna(subset=[key, item_col, time_col])
        .groupBy(key, item_col, period_number(time_col, span).alias("_period"))
        .agg(
            F.min(unix_micros(time_col)).alias("_first"),
            F.max(unix_micros(time_col)).alias("_last"),
        )
    )
    window = Window.partitionBy(key, item_col).orderBy("_period")
    first, last = col("_first"), col("_last")
    boundaries_df = periods_df.select(
        key,
        when(first - lag(last).over(window) <= to_micros(span), None)
        .otherwise(first)
        .alias("_opened"),
        when(lead(first).over(window) - last <= to_micros(span), None)
        .otherwise(last)
        .alias("_closed"),
    )
    boundary_time = explode(array("_opened", nullif("_closed", "_opened")))
    return (
        boundaries_df.withColumn("_instant", boundary_time)
        .dropna(subset=["_instant"])
        .select(
            key,
            timestamp_micros("_instant").alias(time_col),
            (col("_instant") == col("_opened")).alias("opens"),
            (col("_instant") == col("_closed")).alias("closes"),
        )
    )
