"""Exact quantiles computed without collecting a group's values in a single task.

Values are first aggregated to counts per distinct value; a cumulative count then locates the target ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from riskflow.functions.arithmetic import ceil_div
from riskflow.operators.running import RunningSum, with_running_aggregates
from riskflow.workspace import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def _ranked_values(
    rows: DataFrame, value: Column, group_by: Sequence[str]
) -> DataFrame:
    """Return each distinct ``_value`` per group with its highest 1-based rank and the group size."""
    keys = list(group_by) or ["_all"]
    values = rows.select(
        *(group_by or [lit(0).alias("_all")]), value.cast("double").alias("_value")
    )
    counts = (
        values.dropna(subset=["_value"])
        .groupBy(*keys, "_value")
        .agg(count("*").alias("_copies"))
    )
    frequency = col("_copies")
    measures = {
        "_last_rank": RunningSum(frequency),
        "_size": RunningSum(frequency, lag=None),
    }
    return with_running_aggregates(materialize(counts), keys, col("_value"), measures)


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("_last_rank") >= rank, col("_value")))


def exact_quantiles(
    rows: DataFrame,
    value: Column,
    probabilities: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one column per probability p, interpolated at zero-based position p(n-1) of the sorted non-null values."""
    quantiles = []
    for name, probability in probabilities.items():
        position = (col("_size") - 1) * probability
        lower = _value_at_rank(floor(position) + 1)
        upper = _value_at_rank(ceil(position) + 1)
        weight = F.max(position - floor(position))
        interpolated = lower * (1 - weight) + upper * weight
        quantiles.append(
            when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    return _ranked_values(rows, value, group_by).groupBy(*group_by).agg(*quantiles)


def exact_median(rows: DataFrame, column: str) -> float | None:
    """Return the median of the non-null values (mean of the middle two for an even count), or None if empty."""
    return exact_quantiles(rows, col(column), {"median": 0.5}).first()["median"]


def equal_count_edges(rows: DataFrame, column: str, bins: int) -> list[float]:
    """Return equal-frequency bin edges at ranks ceil(k * n / bins), k = 1 to bins - 1; empty if there are no values."""
    edges = (_value_at_rank(ceil_div(col("_size") * k, bins)) for k in range(1, bins))
    return [
        edge
        for edge in _ranked_values(rows, col(column), ()).agg(*edges).first()
        if edge is not None
    ]
