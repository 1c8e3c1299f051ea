"""Pre-aggregated user and merchant history for joining back to transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_date, when

from riskflow.functions.money import from_cents, mean_amount, total_cents
from riskflow.functions.times import utc_date
from riskflow.operators.joins import lookup_join
from riskflow.sources.schemas import AMOUNT, DATE, TIME
from riskflow.workspace import materialize

# Aggregate function for each column when merging partial summaries of the same group.
TOTALS_MERGE_FUNCTIONS = {
    "tx_count": F.sum,
    "amount_count": F.sum,
    "amount_cents": F.sum,
    "amount_max": F.max,
}


def amount_totals(
    df: DataFrame, group_keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Compute per-group totals that can be merged with ``TOTALS_MERGE_FUNCTIONS``. Supports streaming input."""
    return df.groupBy(*group_keys).agg(
        F.count("*").alias("tx_count"),
        F.count(AMOUNT).alias("amount_count"),
        total_cents(AMOUNT).alias("amount_cents"),
        F.max(AMOUNT).alias("amount_max"),
        *extra_aggs,
    )


def amount_sum() -> Column:
    """Return the total amount, converted from cents, for a row of ``amount_totals``."""
    return from_cents(col("amount_cents")).alias("amount_sum")


def amount_avg() -> Column:
    """Return the mean amount for a row of ``amount_totals``."""
    return mean_amount(col("amount_cents"), col("amount_count")).alias("amount_avg")


def entity_summary(df: DataFrame, key: str) -> DataFrame:
    """Compute the count, amount statistics, first and last timestamps, and latest amount per non-null key."""
    timestamped_amount = when(col(TIME).isNotNull(), struct(TIME, AMOUNT))
    extra_aggs = (
        F.min(AMOUNT).alias("amount_min"),
        F.min(TIME).alias("first_at"),
        F.max(timestamped_amount).alias("_last"),
    )
    return amount_totals(df.dropna(subset=[key]), [key], *extra_aggs).select(
        key,
        "tx_count",
        amount_sum(),
        amount_avg(),
        "amount_min",
        "amount_max",
        "first_at",
        col("_last")[TIME].alias("last_at"),
        col("_last")[AMOUNT].alias("last_amount"),
    )


def daily_summary(df: DataFrame, key: str) -> DataFrame:
    """Compute ``amount_totals`` per non-null key and UTC transaction date."""
    return amount_totals(
        df.dropna(subset=[key, TIME]), [key, utc_date(TIME).alias(DATE)]
    )


def trailing_daily_totals(
    daily_totals: DataFrame, key: str, days: int, prefix: str
) -> DataFrame:
    """Compute each key's rolling count and sum over the preceding ``days`` days, excluding the current day.

    The input has one row per key and calendar day, so window partitions stay small even for hot keys.
    """
    window = Window.partitionBy(key).orderBy(unix_date(DATE)).rangeBetween(-days, -1)
    count, cents = (
        coalesce(F.sum(name).over(window), lit(0))
        for name in ("tx_count", "amount_cents")
    )
    return daily_totals.select(
        key,
        DATE,
        count.alias(f"{prefix}count_{days}d"),
        from_cents(cents).alias(f"{prefix}sum_{days}d"),
    )


def pair_frequency(df: DataFrame, key: str, item_col: str, total: str) -> DataFrame:
    """Compute each key-item pair's ``pair_count`` and ``share`` of the key's row count, in the column named by ``total``."""
    pair_counts = materialize(
        df.dropna(subset=[key, item_col])
        .groupBy(key, item_col)
        .agg(F.count("*").alias("pair_count"))
    )
    key_totals = pair_counts.groupBy(key).agg(F.sum("pair_count").alias(total))
    return lookup_join(pair_counts, key_totals, [key]).withColumn(
        "share", col("pair_count") / col(total)
    )
