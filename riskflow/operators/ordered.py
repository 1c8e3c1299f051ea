"""Skew-tolerant row numbering and trailing row windows per key.

Sort order is ascending with nulls first. Rows that tie on all sort columns get consecutive positions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from riskflow.operators.skew import find_slice_boundaries, join_null_safe, with_slice
from riskflow.workspace import materialize


def _slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, list[str]] | None:
    """Return ``df`` with ``_slice`` and ``_hot``, plus the sort columns within a slice, or None if no key is hot."""
    boundaries = find_slice_boundaries(df, keys, [struct(*order_by)])
    if boundaries is not None and boundaries.has_floods:
        # A large group of tied rows can only be split with a unique tiebreaker. Materialize the ids
        # so they stay stable across passes and retries.
        df = materialize(df.withColumn("_copy", monotonically_increasing_id()))
        order_by = [*order_by, "_copy"]
        boundaries = find_slice_boundaries(df, keys, [struct(*order_by)])
    if boundaries is None:
        return None
    sliced_df = with_slice(
        boundaries.attach(df), struct(*order_by), boundaries.most_cuts
    )
    return sliced_df.select(
        *df.columns, "_slice", col("_cuts").isNotNull().alias("_hot")
    ), list(order_by)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a one-based row number within each key, in the given order."""
    slice_result = _slice_hot_keys(df, keys, order_by)
    if slice_result is None:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(name, row_number.cast("bigint"))
    sliced_df, order_by = slice_result
    slice_sizes_df = (
        sliced_df.filter("_hot")
        .groupBy(*keys, "_slice")
        .agg(count("*").alias("_slice_rows"))
    )
    offset = F.sum("_slice_rows").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("_slice_rows")
    # Safe to broadcast: there is one offset per slice, so the size is bounded.
    offsets_df = broadcast(
        slice_sizes_df.select(*keys, "_slice", offset.alias("_offset"))
    )
    numbered_df = sliced_df.withColumn(
        name,
        F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order_by)),
    )
    return join_null_safe(numbered_df, offsets_df, [*keys, "_slice"]).select(
        *df.columns, (col(name) + coalesce("_offset", lit(0))).alias(name)
    )


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the window expressions from ``build_columns(window)``, which may look back at most ``lookback`` rows.

    Each slice of a hot key is padded with copies of the preceding ``lookback`` rows so its frames are complete.
    """
    slice_result = _slice_hot_keys(df, keys, order_by)
    if slice_result is None:
        return df.withColumns(
            dict(build_columns(Window.partitionBy(*keys).orderBy(*order_by)))
        )
    sliced_df, order_by = slice_result
    reverse_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*map(desc, order_by))
    )
    slice_tails_df = (
        sliced_df.filter("_hot")
        .withColumn("_from_end", reverse_row_number)
        .filter(col("_from_end") <= lookback)
        .drop("_from_end")
    )
    # A slice may be shorter than the lookback, so one row can be needed by several later slices.
    lookahead_window = (
        Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(1, lookback)
    )
    overlap_df = (
        slice_tails_df.withColumn(
            "_borrowers", collect_set("_slice").over(lookahead_window)
        )
        .withColumn("_slice", explode(array_remove("_borrowers", col("_slice"))))
        .drop("_borrowers")
    )
    window_cols = dict(
        build_columns(Window.partitionBy(*keys, "_slice").orderBy(*order_by))
    )
    return (
        sliced_df.withColumn("_borrowed", lit(False))
        .unionByName(overlap_df.withColumn("_borrowed", lit(True)))
        .withColumns(window_cols)
        .filter(~col("_borrowed"))
        .select(*df.columns, *window_cols)
    )
