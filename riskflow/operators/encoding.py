"""Numeric feature encoding: category indexing, scaling, interactions and feature hashing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, unwrap_udt, when

from riskflow.functions.arithmetic import ratio, ratio_or_zero, sample_stddev
from riskflow.operators.ordered import with_row_number
from riskflow.operators.reshape import create_report_df, stack_records
from riskflow.workspace import materialize

DEFAULT_HASH_WIDTH = 2**18


def category_counts(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count the ``frequency`` of each non-null ``category`` per ``column_name`` in a single scan."""
    stacked_df = df.select(
        "*",
        stack_records(
            "column_name", {name: {"category": col(name)} for name in columns}
        ),
    )
    non_null_df = stacked_df.dropna(subset=["category"])
    return non_null_df.groupBy("column_name", "category").agg(
        count("*").alias("frequency"), *extra_aggs
    )


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``category_counts`` with a zero-based ``category_index``, by descending frequency then code point."""
    counts_df = materialize(category_counts(df, columns))
    sortable_df = counts_df.withColumn("_rarity", -col("frequency"))
    ranked_df = with_row_number(
        sortable_df, ["column_name"], ["_rarity", "category"], "_rank"
    )
    return ranked_df.select(
        *counts_df.columns, (col("_rank") - 1).cast("int").alias("category_index")
    )


def _rescale(
    column: str, offset: float | None, scale: float | None, flat: float
) -> Column:
    """Return ``(column - offset) / scale``. If ``scale`` is zero or None, non-null values become ``flat``."""
    return (
        (col(column) - offset) / scale if scale else when(col(column).isNotNull(), flat)
    )


def standardize(
    df: DataFrame, columns: Mapping[str, str], centre: bool = True
) -> DataFrame:
    """Add columns scaled to unit sample standard deviation, optionally centred on the mean.

    ``columns`` maps output names to input columns. Constant columns scale to 0.
    """
    stats = df.agg(
        *(struct(avg(column), sample_stddev(column)) for column in columns.values())
    ).first()
    return df.withColumns(
        {
            name: _rescale(column, mean if centre else 0.0, stddev, flat=0.0)
            for (name, column), (mean, stddev) in zip(columns.items(), stats)
        }
    )


def min_max_scale(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns scaled to [0, 1].

    ``columns`` maps output names to input columns. Constant columns scale to 0.5.
    """
    range_aggs = (
        struct(F.min(column), F.max(column) - F.min(column))
        for column in columns.values()
    )
    return df.withColumns(
        {
            name: _rescale(column, min_value, value_range, flat=0.5)
            for (name, column), (min_value, value_range) in zip(
                columns.items(), df.agg(*range_aggs).first()
            )
        }
    )


def with_interactions(
    df: DataFrame, column: str, products: Mapping[str, str], ratios: Mapping[str, str]
) -> DataFrame:
    """Add interaction features that multiply or divide ``column`` by other columns.

    ``products`` and ``ratios`` map output names to the other column. Boolean factors count as 0 or 1.
    A result is null if either input is null; a ratio is also null if its divisor is not positive.
    """
    value = col(column)
    return df.withColumns(
        {name: value * col(factor).cast("double") for name, factor in products.items()}
        | {name: ratio(value, col(divisor)) for name, divisor in ratios.items()}
    )


def hash_features(
    df: DataFrame, columns: Sequence[str], name: str, width: int = DEFAULT_HASH_WIDTH
) -> DataFrame:
    """Add a sparse vector of hashed categorical features.

    Each non-null value adds 1 to the slot given by the hash of its column name and string value.
    """
    hasher = FeatureHasher(
        numFeatures=width,
        inputCols=list(columns),
        categoricalCols=list(columns),
        outputCol=name,
    )
    return hasher.transform(df)


def hash_collisions(
    df: DataFrame, columns: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Report how many of each column's distinct values collide in ``hash_features`` at each width."""
    values_df = category_counts(df, columns).select(
        "column_name",
        *(
            when(col("column_name") == name, col("category")).alias(name)
            for name in columns
        ),
    )
    for width in widths:
        values_df = hash_features(values_df, columns, f"_hashed_{width}", width)
    slots = {
        width: {"slot": unwrap_udt(f"_hashed_{width}")["indices"][0]}
        for width in widths
    }
    counts_df = (
        values_df.select("column_name", stack_records("width", slots))
        .groupBy("column_name", "width", "slot")
        .count()
    )
    collisions_df = counts_df.groupBy("column_name", "width").agg(
        F.sum("count").alias("distinct_values"),
        count("*").alias("used_slots"),
        F.sum(when(col("count") > 1, col("count"))).alias("colliding_values"),
    )
    report_keys = [
        {"column_name": name, "width": width} for name in columns for width in widths
    ]
    return (
        create_report_df(df.sparkSession, report_keys, "column_name string, width int")
        .join(collisions_df, ["column_name", "width"], "left")
        .fillna(0)
        .withColumn(
            "collision_rate",
            ratio_or_zero(col("colliding_values"), col("distinct_values")),
        )
    )
