"""Data skew handling: detect hot keys that are too large for one task and range-partition them into slices.

A bounded sample determines only the partitioning; results never depend on it. Everything collected
or broadcast here has one entry per slice, and the number of slices is capped at roughly
``MAX_SLICES`` regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
)

from riskflow.functions.arithmetic import floor_div, indicator
from riskflow.functions.draws import DEFAULT_SEED
from riskflow.operators.reshape import (
    with_columns_evaluated_once,
    create_empty_df,
    shuffle_partitions,
    stack_records,
)
from riskflow.workspace import materialize

MIN_SLICE_ROWS_SETTING = "spark.riskflow.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
LARGE_SLICE_ROWS = 5_000_000
MAX_SLICES = 100_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 32
# A key is hot when it fills at least this many slices.
HOT_KEY_MIN_SLICES = 2


def min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def _sample_for_skew(df: DataFrame, row_count: int | None = None) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if there are too few rows for a hot key."""
    spark = df.sparkSession
    min_rows = min_slice_rows(spark)
    row_count = df.count() if row_count is None else row_count
    if row_count < HOT_KEY_MIN_SLICES * min_rows:
        return None
    target_rows = row_count / (SLICES_PER_PARTITION * shuffle_partitions(spark))
    slice_rows = max(
        min_rows, min(target_rows, LARGE_SLICE_ROWS), row_count / MAX_SLICES
    )
    return df.sample(
        fraction=min(1.0, SAMPLES_PER_SLICE / slice_rows), seed=DEFAULT_SEED
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with the estimated number of ``_slices`` for each, or None if there are none."""
    sample = _sample_for_skew(df.select(*keys))
    return None if sample is None else _find_hot_keys_in_sample(sample, keys)


def _find_hot_keys_in_sample(
    sample: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    sizes = sample.groupBy(*keys).agg(
        floor_div(count("*"), SAMPLES_PER_SLICE).alias("_slices")
    )
    hot_keys = sizes.filter(col("_slices") >= HOT_KEY_MIN_SLICES).toArrow()
    return (
        broadcast(sample.sparkSession.createDataFrame(hot_keys, sizes.schema))
        if hot_keys.num_rows
        else None
    )


def find_hot_key_rows(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> dict[str, DataFrame]:
    """Map each key column to all rows with a hot value in that column. The key columns must have the same type.

    Each result is sufficient as the ``source`` of a window on that key. All keys share one count,
    one sample and one scan, and the input is not read again until the windows are evaluated.
    Pass ``row_count``, if known, to skip the count.
    """
    sample = _sample_for_skew(df.select(*keys), row_count)
    hot_keys = None
    if sample is not None:
        values = sample.select(
            stack_records("_column", {key: {"_value": col(key)} for key in keys})
        )
        hot_keys = _find_hot_keys_in_sample(values.dropna(), ["_column", "_value"])
    if hot_keys is None:
        return dict.fromkeys(keys, create_empty_df(df.sparkSession, df.schema))
    flagged = df
    flag_cols = {key: f"_hot_{key}" for key in keys}
    for key, flag in flag_cols.items():
        hot_values = hot_keys.filter(col("_column") == key).select(
            col("_value").alias(key), lit(True).alias(flag)
        )
        flagged = flagged.join(hot_values, key, "left")
    hot_rows = materialize(flagged.dropna(how="all", subset=list(flag_cols.values())))
    return {
        key: hot_rows.filter(flag).select(*df.columns)
        for key, flag in flag_cols.items()
    }


def with_slice(df: DataFrame, position: Column, max_boundaries: int) -> DataFrame:
    """Add the ``_slice`` containing ``position``, using binary search on the sorted boundary array ``_cuts``.

    Slices are numbered from 0. Even slices are the ranges between boundaries, and odd slices are the
    boundary values themselves. Rows with null ``_cuts`` are assigned to slice 0.
    """
    # Compute the number of boundaries below the position bit by bit, most significant bit first.
    index = col("_passed")
    search_df = df.withColumns({"_sought": position, "_passed": lit(0)})
    for bit in reversed(range(max_boundaries.bit_length())):
        is_below_target = get("_cuts", index.bitwiseOR(2**bit - 1)) < col("_sought")
        search_df = search_df.withColumn(
            "_passed", when(is_below_target, index.bitwiseOR(2**bit)).otherwise(index)
        )
    slice_id = shiftleft(index, 1).bitwiseOR(
        indicator(get("_cuts", index) == col("_sought"))
    )
    return with_columns_evaluated_once(search_df, {"_slice": slice_id}).drop(
        "_sought", "_passed"
    )


def is_boundary_slice() -> Column:
    """Return whether a row's ``_slice`` is a boundary slice, in which all rows have the same position."""
    return col("_slice").bitwiseAND(1) == 1


def value_at_slice_start(array_col: str) -> Column:
    """Return the element of a per-boundary array for the lower boundary of a row's ``_slice``; null for slice 0."""
    return get(array_col, shiftright(col("_slice") - 1, 1))


@dataclass(frozen=True)
class SliceBoundaries:
    """Range partition boundaries along each hot key's sort order.

    A *hot position*, one with more rows than fit in a slice, always becomes a boundary, so it never
    shares a slice with other positions. ``has_floods`` indicates whether any was detected.
    """

    keys: Sequence[str]
    table: DataFrame
    most_cuts: int
    has_floods: bool

    def attach(self, df: DataFrame, only_hot: bool = False) -> DataFrame:
        """Add each hot key's boundaries (``_cuts``) and shard count per boundary (``_shards``); null for other keys."""
        return join_null_safe(
            df, broadcast(self.table), self.keys, "inner" if only_hot else "left"
        )


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], positions: Sequence[Column]
) -> SliceBoundaries | None:
    """Return boundaries that evenly split each hot key's non-null positions, or None if no key is hot."""
    sample = _sample_for_skew(df)
    if sample is None:
        return None
    rank = row_number().over(Window.partitionBy(*keys).orderBy("_point"))
    sorted_boundaries = sort_array(collect_list(struct("_point", "_picks")))
    boundaries = (
        sample.select(*keys, explode(array(*positions)).alias("_point"))
        .filter(col("_point").isNotNull())
        .withColumn("_place", rank)
        .filter(col("_place") % (SAMPLES_PER_SLICE * len(positions)) == 0)
        .groupBy(*keys, "_point")
        .agg(count("*").cast("int").alias("_picks"))
        .groupBy(*keys)
        .agg(sorted_boundaries.alias("_found"), F.sum("_picks").alias("_slices"))
        .filter(col("_slices") >= HOT_KEY_MIN_SLICES)
        .select(
            *keys,
            col("_found._point").alias("_cuts"),
            col("_found._picks").alias("_shards"),
        )
    )
    arrow_table = boundaries.toArrow()
    shards = arrow_table["_shards"].to_pylist()
    if not shards:
        return None
    lookup_df = df.sparkSession.createDataFrame(arrow_table, boundaries.schema)
    return SliceBoundaries(
        keys,
        lookup_df,
        most_cuts=max(map(len, shards)),
        has_floods=max(map(max, shards)) > 1,
    )
