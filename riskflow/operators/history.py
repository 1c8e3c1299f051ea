"""Point-in-time user history features as of each payment's arrival, shared by training and scoring.

Payments arrive out of order, so a payment's recent history is an event-time range over the rows that
arrived before it. For a typical user, a single window over the few payments in that range is enough.

For hot keys, payments are ranked by event time instead, and each rank range is decomposed into a
few aligned blocks of 1, 2, 4, ... ranks, as in a segment tree. Each block is aggregated with a running
sum in arrival order. This takes O(n log n) work for a user with n payments and avoids a self-join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log2,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from riskflow.functions.arithmetic import ratio
from riskflow.functions.money import from_cents, mean_amount, to_cents
from riskflow.functions.times import HOUR, to_micros
from riskflow.operators.frames import all_not_null
from riskflow.operators.joins import lookup_join
from riskflow.operators.reshape import shuffle_partitions
from riskflow.operators.running import RunningSum, with_running_aggregates
from riskflow.operators.skew import min_slice_rows
from riskflow.sources.schemas import AMOUNT, TIME
from riskflow.workspace import materialize

# A key with more input rows and history points than this is hot. This bounds the window scanned per row.
BUSY_KEY_ROWS = 2048
# Approximate number of input rows and history points a task can sort without spilling to disk.
WINDOW_TASK_ROWS = 1_000_000
# Sentinel level for the single block containing all of a user's payments.
_WHOLE = -1
_TOTALS = ("payments", "cents")


def _event_and_arrival_times() -> dict[str, Column]:
    return {"paid": unix_micros(TIME), "arrived": unix_micros("ingested_at")}


def _blocks(ranked: DataFrame, key: str) -> DataFrame:
    """Explode ranked points into segment tree entries.

    Each point contributes to its own block at every level. Query entries, flagged by ``asks``,
    cover the ranks from ``low`` up to the point's own rank.
    """
    level = col("level")
    is_query = col("is_asked")

    def get_block_index(rank: Column) -> Column:
        return call_function("shiftright", rank, level)

    def build_entry(
        condition: Column, block: Column, include_totals: bool, query_flag: Column
    ) -> Column:
        totals = (
            (col(name) if include_totals else lit(None).cast("bigint")).alias(name)
            for name in _TOTALS
        )
        return when(
            condition,
            struct(
                block.cast("bigint").alias("block"), *totals, query_flag.alias("asks")
            ),
        )

    start_block = -get_block_index(-col("low"))
    end_block = get_block_index(col("rank"))
    has_query_range = is_query & (level != _WHOLE) & (start_block < end_block)
    entries = array(
        build_entry(level == _WHOLE, lit(0), True, is_query),
        build_entry(
            (level != _WHOLE) & col("payments").isNotNull(), end_block, True, lit(False)
        ),
        build_entry(
            has_query_range & (start_block % 2 == 1), start_block, False, is_query
        ),
        build_entry(
            has_query_range & (end_block % 2 == 1), end_block - 1, False, is_query
        ),
    )
    max_level = coalesce(log2(col("widest") + 0.5).cast("int"), lit(_WHOLE))
    return (
        ranked.withColumn("level", explode(sequence(lit(_WHOLE), max_level)))
        .select(key, *_event_and_arrival_times(), "level", inline(entries))
        .dropna(subset=["block"])
    )


@dataclass(frozen=True)
class PointInTimeHistory:
    """Features over payments with the same ``<entity>_id`` that arrived strictly before the current one.

    Payments with a null timestamp or amount are excluded from the history.
    """

    entity: str = "user"
    hours: int = 24

    @property
    def key(self) -> str:
        return f"{self.entity}_id"

    @property
    def features(self) -> tuple[str, str, str]:
        return (
            f"{self.entity}_count_{self.hours}h",
            f"{self.entity}_sum_{self.hours}h",
            "amount_ratio",
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            "{} bigint, {} double, {} double".format(*self.features)
        )

    def points(self, payments_df: DataFrame) -> DataFrame:
        """Project raw payments to history points: the key, the ``paid`` and ``arrived`` times, and the totals."""
        return payments_df.dropna(
            subset=[self.key, TIME, AMOUNT, "ingested_at"]
        ).select(
            self.key,
            *(value.alias(name) for name, value in _event_and_arrival_times().items()),
            lit(1).cast("bigint").alias("payments"),
            to_cents(AMOUNT).alias("cents"),
        )

    def describe(self, df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Add the ``features`` computed from ``points_df``, which may or may not include the input rows.

        The count and sum cover history paid strictly earlier, by at most ``hours``, and default to 0.
        The ratio is the amount divided by the full history's mean, or null unless that mean is positive.
        Rows with a null key or timestamp have no history.
        """
        timed_df = df.withColumns(_event_and_arrival_times())
        has_history = all_not_null([self.key, *_event_and_arrival_times()])
        sides = timed_df.filter(has_history), points_df
        key_counts_df = (
            sides[0]
            .select(self.key)
            .unionByName(points_df.select(self.key))
            .groupBy(self.key)
            .count()
        )
        hot_key_threshold = min(BUSY_KEY_ROWS, min_slice_rows(df.sparkSession))
        hot_key = when(col("count") > hot_key_threshold, col(self.key)).alias(self.key)
        stats_df = materialize(
            key_counts_df.groupBy(hot_key).agg(F.sum("count").alias("_rows"))
        )
        hot_keys_df, (num_hot_keys, size) = (
            stats_df.select(self.key).dropna(),
            stats_df.agg(count(self.key), F.sum("_rows")).first(),
        )
        totals_df = self._totals_by_window(
            *(side.join(hot_keys_df, self.key, "left_anti") for side in sides),
            size or 0,
        )
        if num_hot_keys:
            hot_sides = (
                side.join(hot_keys_df, self.key, "left_semi") for side in sides
            )
            totals_df = totals_df.unionByName(self._totals_by_blocks(*hot_sides))
        totals_df = totals_df.unionByName(
            timed_df.filter(~has_history), allowMissingColumns=True
        )
        values = (
            coalesce("_recent_payments", lit(0)),
            from_cents(coalesce("_recent_cents", lit(0))),
            ratio(col(AMOUNT), mean_amount(col("_all_cents"), col("_all_payments"))),
        )
        return totals_df.select(
            *df.columns,
            *(value.alias(name) for name, value in zip(self.features, values)),
        )

    def _totals_by_window(
        self, timed_df: DataFrame, points_df: DataFrame, size: int
    ) -> DataFrame:
        """Add the ``_recent`` and ``_all`` totals for non-hot keys in one shuffle of about ``size`` rows."""
        nested_df = points_df.select(
            self.key,
            *_event_and_arrival_times(),
            struct("arrived", *_TOTALS).alias("_point"),
        )
        combined_df = timed_df.unionByName(nested_df, allowMissingColumns=True)
        if (num_partitions := math.ceil(size / WINDOW_TASK_ROWS)) > shuffle_partitions(
            timed_df.sparkSession
        ):
            combined_df = combined_df.repartition(num_partitions, self.key)
        point = col("_point")
        key_window = Window.partitionBy(self.key)
        arrival_window = key_window.orderBy("arrived").rangeBetween(
            Window.unboundedPreceding, -1
        )
        lookback_window = key_window.orderBy("paid").rangeBetween(
            -to_micros(self.hours * HOUR), -1
        )

        def sum_recent(name: str) -> Column:
            return aggregate(
                col("_known")[name], lit(0).cast("bigint"), lambda acc, x: acc + x
            )

        return (
            combined_df.withColumns(
                {
                    f"_all_{name}": F.sum(point[name]).over(arrival_window)
                    for name in _TOTALS
                }
            )
            .withColumn("_lately", collect_list(point).over(lookback_window))
            .filter(point.isNull())
            .withColumn(
                "_known",
                F.filter("_lately", lambda other: other["arrived"] < col("arrived")),
            )
            .withColumns({f"_recent_{name}": sum_recent(name) for name in _TOTALS})
            .drop("_point", "_lately", "_known")
        )

    def _totals_by_blocks(self, timed_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Add the ``_recent`` and ``_all`` totals using segment tree blocks, for keys of any size."""
        join_keys = [self.key, *_event_and_arrival_times()]
        queries_df = timed_df.select(*join_keys, lit(True).alias("is_asked"))
        distinct_df = materialize(
            points_df.unionByName(queries_df, allowMissingColumns=True)
            .groupBy(*join_keys)
            .agg(
                *(F.sum(name).alias(name) for name in _TOTALS),
                (count("is_asked") > 0).alias("is_asked"),
            )
        )
        ranks = {
            "rank": RunningSum(lit(1), lag=1),
            "low": RunningSum(lit(1), lag=to_micros(self.hours * HOUR) + 1),
        }
        ranked_df = materialize(
            with_running_aggregates(distinct_df, [self.key], col("paid"), ranks)
        )
        max_range_df = (
            ranked_df.filter("is_asked")
            .groupBy(self.key)
            .agg(F.max(col("rank") - col("low")).alias("widest"))
        )
        blocks_df = _blocks(
            lookup_join(ranked_df, materialize(max_range_df), [self.key]), self.key
        )

        running_sums = {
            f"known_{name}": RunningSum(col(name), lag=1) for name in _TOTALS
        }
        block_sums_df = with_running_aggregates(
            blocks_df, [self.key, "level", "block"], col("arrived"), running_sums
        ).filter("asks")
        scopes = {"_recent": col("level") != _WHOLE, "_all": col("level") == _WHOLE}
        totals_df = block_sums_df.groupBy(*join_keys).agg(
            *(
                F.sum(when(condition, col(f"known_{name}"))).alias(f"{scope}_{name}")
                for scope, condition in scopes.items()
                for name in _TOTALS
            )
        )
        return lookup_join(timed_df, totals_df, join_keys)
