"""Persistent payment history for computing ``PointInTimeHistory`` features on a stream."""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    unix_micros,
)

from riskflow.functions.times import DAY, HOUR, to_micros
from riskflow.operators.history import PointInTimeHistory
from riskflow.sources.files import read_parquet_or_empty, save
from riskflow.streaming.sinks import save_batch
from riskflow.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
# Sentinel event and arrival time for payments that a batch needs only in aggregate.
_MIN_TIMESTAMP_MICROS = -(2**62)


def _epoch_day(timestamp_micros: Column) -> Column:
    return floor(timestamp_micros / to_micros(DAY))


class HistoryStore:
    """Stores the full payment history, partitioned by payment day, and running totals per user.

    Payments can arrive arbitrarily late, so history points never expire. Each micro-batch appends only its
    own points and uses only its users' new or in-window points; the running totals cover the rest.
    """

    def __init__(self, history: PointInTimeHistory, state_dir: str):
        self._history, self._folder = history, state_dir

    def _totals(self, points: DataFrame) -> DataFrame:
        return points.groupBy(self._history.key).agg(
            F.sum("payments").alias("payments"), F.sum("cents").alias("cents")
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of raw payments. Totals alternate between two directories, so retries are idempotent."""
        points = self._history.points(batch_df)
        save_batch(
            points.withColumn("day", _epoch_day(col("paid"))),
            f"{self._folder}/points",
            batch_id,
            ["day"],
        )
        totals = self._totals(points)
        if batch_id:
            prev_totals = read_parquet_or_empty(
                batch_df.sparkSession,
                f"{self._folder}/totals_{(batch_id - 1) % 2}",
                totals.schema,
            )
            totals = self._totals(totals.unionByName(prev_totals))
        save(totals, f"{self._folder}/totals_{batch_id % 2}")

    def _near(self, df: DataFrame, users: DataFrame) -> DataFrame:
        """Return the users' points that arrived with ``df`` or were paid on a day in their lookback windows."""
        key = self._history.key
        event_time = unix_micros("tx_timestamp")
        day = col("day")
        template_df = self._history.points(df).withColumn(
            "day", _epoch_day(col("paid"))
        )
        points = read_parquet_or_empty(
            df.sparkSession, f"{self._folder}/points", template_df.schema
        )
        lookback_days = sequence(
            _epoch_day(event_time - to_micros(self._history.hours * HOUR)),
            _epoch_day(event_time),
        )
        lookup_keys = df.select(key, explode(lookback_days).alias("day"), "ingested_at")
        day_stats_df = lookup_keys.groupBy(day).agg(
            count("*").alias("size"), F.min(unix_micros("ingested_at")).alias("first")
        )
        day_stats = sorted(day_stats_df.collect(), key=lambda row: row.size)
        num_small_days = bisect_right(
            list(accumulate(row.size for row in day_stats)), MAX_BROADCAST_ROWS
        )
        is_small, is_large = (
            day.isin([row.day for row in group])
            for group in (day_stats[:num_small_days], day_stats[num_small_days:])
        )
        is_new = col("arrived") >= min((row.first for row in day_stats), default=None)
        # A few late rows can touch many day partitions, so broadcast their keys to avoid a shuffle.
        matched_dfs = (
            points.filter(is_new).join(users, key, "left_semi"),
            points.filter(~is_new & is_large).join(
                lookup_keys.filter(is_large), [key, "day"], "left_semi"
            ),
            points.filter(~is_new & is_small).join(
                broadcast(lookup_keys.filter(is_small)), [key, "day"], "left_semi"
            ),
        )
        return reduce(DataFrame.unionByName, matched_dfs).drop("day")

    def describe(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add history features to rows from the most recently added batch."""
        spark = df.sparkSession
        key = self._history.key
        template_df = self._history.points(df)
        users = df.select(key).distinct()
        relevant_points = materialize(self._near(df, users))

        totals = read_parquet_or_empty(
            spark,
            f"{self._folder}/totals_{batch_id % 2}",
            self._totals(template_df).schema,
        )
        negated_points = relevant_points.select(
            key, (-col("payments")).alias("payments"), (-col("cents")).alias("cents")
        )
        remaining_totals = self._totals(
            totals.join(users, key, "left_semi").unionByName(negated_points)
        )
        baseline_points = remaining_totals.withColumns(
            dict.fromkeys(["paid", "arrived"], lit(_MIN_TIMESTAMP_MICROS))
        )
        return self._history.describe(df, relevant_points.unionByName(baseline_points))
