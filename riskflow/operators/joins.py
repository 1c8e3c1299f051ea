"""Skew-tolerant left joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from riskflow.operators.reshape import estimated_bytes
from riskflow.operators.running import RunningMax, with_running_aggregates
from riskflow.operators.skew import find_hot_keys, join_null_safe


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    null_is_key: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table that has at most one row per key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys
    are salted: their rows are spread over several shards, and the lookup row is replicated to each.
    If ``df`` is itself a join result, pass its left side as ``source`` to detect hot keys there instead.
    """

    def left_join(
        left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        joined_df = (
            join_null_safe(left_df, right_df, on)
            if null_is_key
            else left_df.join(right_df, list(on), "left")
        )
        return joined_df.select(
            *df.columns, *(name for name in lookup_df.columns if name not in keys)
        )

    if fits_broadcast(lookup_df):
        return left_join(df, broadcast(lookup_df), keys)
    hot_keys_df = (
        None
        if df.isStreaming
        else find_hot_keys(df if source is None else source, keys)
    )
    if hot_keys_df is None:
        return left_join(df, lookup_df, keys)
    num_shards = coalesce("_slices", lit(1))
    salt = pmod(xxhash64(*df.columns, spark_partition_id()), num_shards)
    salted_df = join_null_safe(df, hot_keys_df, keys).withColumn(
        "_shard", when(num_shards > 1, salt).otherwise(0)
    )
    replicated_df = join_null_safe(lookup_df, hot_keys_df, keys).withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return left_join(
        salted_df.drop("_slices"), replicated_df.drop("_slices"), [*keys, "_shard"]
    )


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    valid_from: Column,
    columns: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns`` from the latest version of each row's key with ``valid_from`` at or before ``as_of``.

    Ties are broken by the greatest ``columns``, compared in order. Null keys and null ``as_of``
    values never match. Both sides are unioned and processed in one sorted pass, avoiding join fan-out.
    If ``df`` only adds columns to a materialized table, pass that table as ``source`` to detect hot keys there.
    """
    valid_versions_df = versions_df.select(
        *keys,
        valid_from.alias("_at"),
        struct(valid_from.alias("_at"), *columns).alias("_version"),
    ).dropna(subset=[*keys, "_at"])

    def union_versions(base_df: DataFrame) -> DataFrame:
        flagged_df = base_df.withColumns({"_at": as_of, "_returned": lit(True)})
        return flagged_df.unionByName(valid_versions_df, allowMissingColumns=True)

    skew_source_df = None if source is None else union_versions(source)
    latest_df = with_running_aggregates(
        union_versions(df),
        keys,
        col("_at"),
        {"_latest": RunningMax(col("_version"))},
        skew_source_df,
    )
    return latest_df.filter("_returned").select(
        *df.columns, *(col("_latest")[name].alias(name) for name in columns)
    )
