"""Exact, skew-tolerant running sums and maxima per key.

All window frames start at UNBOUNDED PRECEDING. Spark evaluates these incrementally, whereas it
recomputes a sliding frame from scratch for every row.

A non-skewed key is a single window partition. A hot key is range-partitioned into slices, and each
slice gets an extra *carry* row holding the aggregated contribution of the other slices. In both
cases the rows are shuffled once, regardless of the number of measures.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_first,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from riskflow.operators.skew import (
    SliceBoundaries,
    value_at_slice_start,
    find_slice_boundaries,
    is_boundary_slice,
    with_slice,
)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a frame of the key's rows positioned at least ``lag`` before the current row.

    A lag of 0 includes the current row and its ties, and None includes all of the key's rows. The
    ``same`` columns are additional partition keys: only rows matching the current row on them are included.
    """

    value: Column
    lag: int | None = 0
    same: tuple[str, ...] = ()

    aggregate: ClassVar[Callable[[str | Column], Column]]
    without_values: ClassVar[int | None] = None

    def __post_init__(self) -> None:
        if (self.lag or 0) < 0:
            raise ValueError("a lag cannot be negative")

    def over_rows(self, column: str, window: WindowSpec) -> Column:
        """Aggregate within one partition. A carry row has a null position, so every frame includes it."""
        end = Window.unboundedFollowing if self.lag is None else -self.lag
        return self.aggregate(column).over(
            _cumulative_window(end, window.orderBy("_position"))
        )

    def over_slices(self, column: str, window: WindowSpec) -> Column:
        """Compute a slice's carry value from the per-slice partial aggregates."""
        agg = self.aggregate(column)
        ordered = window.orderBy("_slice")
        if self.lag is None:
            return agg.over(_cumulative_window(Window.unboundedFollowing, ordered))
        return when(is_boundary_slice(), agg.over(ordered)).otherwise(
            agg.over(_cumulative_window(-1, ordered))
        )


class RunningSum(RunningAggregate):
    """The sum of the values in the frame, or 0 if there are none."""

    aggregate = staticmethod(F.sum)
    without_values = 0


class RunningMax(RunningAggregate):
    """The maximum value in the frame, or null if there is none."""

    aggregate = staticmethod(F.max)


class RemainingMax(RunningMax):
    """The maximum value after the end of the running frame, or null if there is none."""

    def over_rows(self, column: str, window: WindowSpec) -> Column:
        return F.max(column).over(
            _cumulative_window(
                self.lag - 1, window.orderBy(desc_nulls_first("_position"))
            )
        )

    def over_slices(self, column: str, window: WindowSpec) -> Column:
        return F.max(column).over(
            _cumulative_window(-1, window.orderBy(desc("_slice")))
        )


Measures = Mapping[str, RunningAggregate]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    measures: Measures,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add one running aggregate column per measure, partitioned by ``keys`` and ordered by ``position``.

    Null is treated as a regular key. Rows with a null position are excluded from all aggregates and
    get null results. Positions must be integers when a lag is used.

    Detecting and pre-aggregating hot keys requires extra scans. If ``df`` is expensive to compute and
    only adds columns to an upstream DataFrame, pass that as ``source`` to scan it instead. ``source``
    may omit entire keys, which are then not sliced.
    """
    input_df = df.withColumn("_position", position)
    source_df = input_df if source is None else source.withColumn("_position", position)
    boundaries = find_slice_boundaries(
        source_df, keys, [col("_position") + lag for lag in _distinct_lags(measures)]
    )
    if boundaries is None:
        partition_cols = [*keys, "_shard"]
        prepared = _prepare_unsliced_rows(input_df, measures)
    else:
        partition_cols = [*keys, "_slice", "_shard"]
        carry_df = _build_carry_rows(source_df, boundaries, measures)
        prepared = _replicate_to_slices(input_df, boundaries, measures).unionByName(
            carry_df, allowMissingColumns=True
        )
    if any(measure.same for measure in measures.values()):
        prepared = prepared.repartition(*partition_cols)

    has_position = col("_position").isNotNull()
    results = {}
    for name, measure in measures.items():
        running_value = measure.over_rows(
            name, Window.partitionBy(*partition_cols, *measure.same)
        )
        results[name] = when(
            has_position, coalesce(running_value, lit(measure.without_values))
        )
    return prepared.withColumns(results).filter("_home").select(*df.columns, *measures)


def _cumulative_window(end: int, window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, end)


def _distinct_lags(measures: Measures) -> list[int]:
    """Return the distinct lags in ascending order, always including 0 (the row's own position)."""
    return sorted({0, *(measure.lag or 0 for measure in measures.values())})


def _prepare_unsliced_rows(df: DataFrame, measures: Measures) -> DataFrame:
    """Add each measure's input column. Rows with a null position are sharded to avoid skew."""
    has_position = col("_position").isNotNull()
    values = {
        name: when(has_position, measure.value) for name, measure in measures.items()
    }
    return df.withColumns(
        {
            "_shard": when(~has_position, spark_partition_id()),
            "_home": lit(True),
            **values,
        }
    )


def _copies(df: DataFrame, boundaries: SliceBoundaries, lags: list[int]) -> DataFrame:
    """Replicate hot-key rows once per ``_lag``, assigning each copy the ``_slice`` that contains position + lag."""
    row_lags = when(col("_cuts").isNull(), lit([0])).otherwise(lit(lags))
    copies = df.select("*", posexplode(row_lags).alias("_lag_no", "_lag"))
    return with_slice(copies, col("_position") + col("_lag"), boundaries.most_cuts)


def _replicate_to_slices(
    df: DataFrame, boundaries: SliceBoundaries, measures: Measures
) -> DataFrame:
    """Emit each row once in its own slice (``_home``) and once in every later slice where it enters a frame.

    A copy holds a measure's value unless the slice's carry row already includes it. In a boundary
    slice the carry row holds the complete result, so rows at a hot position can be salted across
    shards. The salt is the input partition id, which is stable across task retries.
    """
    lags = _distinct_lags(measures)
    lag = col("_lag")
    position = col("_position")
    on_boundary = is_boundary_slice()
    salt = spark_partition_id()
    is_first_copy_in_slice = position + get(
        lit(lags), col("_lag_no") - 1
    ) <= value_at_slice_start("_cuts")
    shard = (
        when(position.isNull(), salt)
        .when(on_boundary, salt % value_at_slice_start("_shards"))
        .otherwise(0)
    )
    can_contribute = position.isNotNull() & ~on_boundary
    values = []
    for name, measure in measures.items():
        not_in_carry = (
            col("_cuts").isNull() if measure.lag is None else lag <= measure.lag
        )
        values.append(when(can_contribute & not_in_carry, measure.value).alias(name))
    return (
        _copies(boundaries.attach(df), boundaries, lags)
        .filter((lag == 0) | (is_first_copy_in_slice & ~on_boundary))
        .select(
            *df.columns,
            "_slice",
            shard.alias("_shard"),
            (lag == 0).alias("_home"),
            *values,
        )
    )


def _build_carry_rows(
    df: DataFrame, boundaries: SliceBoundaries, measures: Measures
) -> DataFrame:
    """Build one carry row per slice, shard and distinct value of a measure's ``same`` columns in that slice.

    Each set of ``same`` columns is a ``_grouping`` with its own carry rows. All are computed in one scan.
    """
    groupings = list(dict.fromkeys(measure.same for measure in measures.values()))
    grouping_id = col("_grouping")
    group_cols = {
        name: when(
            grouping_id.isin(
                [index for index, cols in enumerate(groupings) if name in cols]
            ),
            col(name),
        )
        for name in chain(*groupings)
    }
    shard_count = (
        when(is_boundary_slice(), value_at_slice_start("_shards"))
        .otherwise(1)
        .alias("_shard_count")
    )

    def build_partial_aggregate(measure: RunningAggregate) -> Column:
        matches_measure = (col("_lag") == (measure.lag or 0)) & (
            grouping_id == groupings.index(measure.same)
        )
        return measure.aggregate(when(matches_measure, measure.value))

    keys = [*boundaries.keys, *group_cols]
    group_window = Window.partitionBy(*keys, grouping_id)
    return (
        _copies(
            boundaries.attach(df, only_hot=True), boundaries, _distinct_lags(measures)
        )
        .filter(col("_position").isNotNull())
        .withColumn("_grouping", explode(lit(list(range(len(groupings))))))
        .groupBy(
            *boundaries.keys,
            *(value.alias(name) for name, value in group_cols.items()),
            grouping_id,
            "_slice",
            shard_count,
        )
        .agg(
            *(
                build_partial_aggregate(measure).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                name: measure.over_slices(name, group_window)
                for name, measure in measures.items()
            }
        )
        .select(
            *keys,
            "_slice",
            explode(sequence(lit(0), col("_shard_count") - 1)).alias("_shard"),
            *measures,
        )
    )
