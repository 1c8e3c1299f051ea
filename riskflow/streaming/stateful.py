"""Streaming operators with bounded state. Input must be ordered by ``ingested_at``.

Bounded state requires bounded lateness. ``split_by_lateness`` separates out rows that arrive too late
or are future-dated. Because it runs before the watermark is applied, clock skew cannot advance the
watermark past unread rows, and the watermark never drops a row silently.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from riskflow.concurrency import run_concurrently
from riskflow.functions.times import DAY, arrived_within, to_micros
from riskflow.operators.behaviour import with_velocity
from riskflow.operators.joins import lookup_join
from riskflow.operators.reshape import create_empty_df
from riskflow.operators.summaries import amount_sum, amount_totals
from riskflow.sources.files import read_parquet_or_empty, save
from riskflow.sources.schemas import TIME
from riskflow.streaming.sinks import save_batch
from riskflow.workspace import Location, materialize

ALLOWED_LATENESS = DAY


def _interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def _with_watermark(on_time_df: DataFrame, lateness: timedelta) -> DataFrame:
    # Spark drops rows exactly at the watermark, but a row exactly at the lateness limit is still on time.
    return on_time_df.withWatermark(TIME, _interval(lateness + timedelta(seconds=1)))


def split_by_lateness(
    df: DataFrame,
    latest_arrival: int | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into on-time rows and rejected rows with a ``reason`` column.

    A row is ``untimely`` unless it arrived between 0 and ``lateness`` after its event time. It is
    ``overtaken`` if its file landed after the stream had already advanced to a ``latest_arrival``
    (in microseconds) more than ``lateness`` past its event time.
    """
    is_behind_watermark = unix_micros(TIME) + to_micros(lateness) < lit(latest_arrival)
    reason = when(~arrived_within(lateness), "untimely").when(
        is_behind_watermark, "overtaken"
    )
    return df.filter(reason.isNull()), df.withColumn("reason", reason).dropna(
        subset=["reason"]
    )


def deduplicate(
    on_time_df: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Drop ``ingested_at`` and deduplicate in update mode. State is evicted once no duplicate can be on time.

    ``dropDuplicates`` would send every duplicate of a record to one task, whereas an aggregation
    combines them map-side before the shuffle. A record is new if it has appeared in only one
    micro-batch. Micro-batches are identified by their timestamp, which is stable across retries.
    """
    records = _with_watermark(on_time_df.drop("ingested_at"), lateness)
    grouped = records.withColumn("_batch", current_timestamp()).groupBy(
        *records.columns
    )
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def sliding_totals(
    on_time_df: DataFrame,
    key: str,
    duration: timedelta,
    slide: timedelta,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute ``tx_count`` and ``amount_sum`` per non-null key and window. Closed windows are evicted from state."""
    window = F.window(TIME, _interval(duration), _interval(slide))
    totals = amount_totals(
        _with_watermark(on_time_df.dropna(subset=[key]), lateness), [key, window]
    )
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return totals.select(key, *bounds, "tx_count", amount_sum())


class _Progress(NamedTuple):
    """Checkpoint after a ``batch``: the watermark (``horizon``) and each retained buffer's latest event time."""

    batch: int
    horizon: int
    buffers: dict[str, int]


_INITIAL_PROGRESS = _Progress(-1, -(2**62), {})


class PriorVelocity:
    """Computes each row's exact per-key count and sum over trailing windows on an out-of-order stream.

    A row is finalized (written to ``settled``) once no earlier row can still arrive on time. Each
    micro-batch buffers the rows that later batches need in a single write, and computes features only
    for keys with rows to finalize. A buffer expires when no on-time row can need it, and a later batch
    reuses its directory. Buffers are tables rather than per-key state values, so a hot key is still
    distributed across the cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        schema: StructType,
        key: str,
        windows: dict[str, timedelta],
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        self.spark = spark
        self.schema = schema
        self.key = key
        self.spans = windows
        self.lateness = lateness
        self._folder = Location(spark, state_dir)
        feature_ddl = ", ".join(
            f"prior_count_{label} bigint, prior_sum_{label} double" for label in windows
        )
        self._output_schema = StructType([*schema, *StructType.fromDDL(feature_ddl)])
        self._latest = _INITIAL_PROGRESS

    def _recorded(self) -> dict[int, _Progress]:
        """Load the checkpoints stored with the buffers, keyed by batch ID."""
        checkpoint_files = (
            self._folder / name / "_batch.json"
            for name in self._folder.names()
            if name.startswith("buffer_")
        )
        checkpoints = [
            _INITIAL_PROGRESS,
            *(
                _Progress(**file.read_json())
                for file in checkpoint_files
                if file.exists()
            ),
        ]
        return {progress.batch: progress for progress in checkpoints}

    def _buffered(self, spark: SparkSession, progress: _Progress) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(
            *((self._folder / name).path for name in progress.buffers)
        )
        return df.withColumn("_wanted", unix_micros(TIME) > progress.horizon)

    def _measured(self, df: DataFrame) -> DataFrame:
        """Return the ``_wanted`` rows with their counts and sums. Other rows only provide history."""
        velocity_df = with_velocity(
            df, self.key, self.spans, include_now=False, prefix="prior_"
        )
        return velocity_df.filter("_wanted").drop("_wanted")

    def _newly_settled(
        self, batch_df: DataFrame, prev_progress: _Progress, watermark: int
    ) -> DataFrame:
        is_final = unix_micros(TIME) <= watermark
        df = batch_df.filter(is_final).withColumn("_wanted", lit(True))
        if prev_progress.buffers:
            buffered_df = self._buffered(batch_df.sparkSession, prev_progress).filter(
                is_final
            )
            ready_df = df.unionByName(buffered_df.filter("_wanted"))
            ready_keys = materialize(
                ready_df.select(self.key, lit(True).alias("_is_due")).distinct()
            )
            history_df = (
                lookup_join(buffered_df.filter("NOT _wanted"), ready_keys, [self.key])
                .filter("_is_due")
                .drop("_is_due")
            )
            df = ready_df.unionByName(history_df)
        return self._measured(df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently: a retry produces the same output and buffer."""
        prev_progress = (
            self._latest
            if self._latest.batch == batch_id - 1
            else self._recorded()[batch_id - 1]
        )
        event_time = unix_micros(TIME)
        row_watermark = unix_micros("ingested_at") - to_micros(self.lateness)
        prev_watermark = lit(prev_progress.horizon)
        watermark, max_event_time = batch_df.agg(
            greatest(F.max(row_watermark), prev_watermark),
            greatest(F.max(event_time), prev_watermark),
        ).first()
        retention_cutoff = watermark - to_micros(max(self.spans.values()))
        # Never overwrite this batch's input buffers, so that it can be retried.
        buffer_name = next(
            name
            for name in map("buffer_{}".format, count())
            if name not in prev_progress.buffers
        )
        run_concurrently(
            self.spark,
            lambda: save_batch(
                self._newly_settled(batch_df, prev_progress, watermark),
                (self._folder / "settled").path,
                batch_id,
            ),
            lambda: save(
                batch_df.filter(event_time >= retention_cutoff),
                (self._folder / buffer_name).path,
            ),
        )
        retained_buffers = {
            name: latest
            for name, latest in prev_progress.buffers.items()
            if latest >= retention_cutoff
        }
        self._latest = _Progress(
            batch_id, watermark, retained_buffers | {buffer_name: max_event_time}
        )
        (self._folder / buffer_name / "_batch.json").write_json(self._latest._asdict())

    def read(self) -> DataFrame:
        """Return all finalized rows, plus provisional results for pending rows as of the last batch."""
        last_progress = max(self._recorded().values())
        if last_progress is _INITIAL_PROGRESS:
            return create_empty_df(self.spark, self._output_schema)
        stored_schema = StructType([*self._output_schema]).add("batch", "long")
        finalized_df = read_parquet_or_empty(
            self.spark, (self._folder / "settled").path, stored_schema
        ).filter(col("batch") <= last_progress.batch)
        return finalized_df.drop("batch").unionByName(
            self._measured(self._buffered(self.spark, last_progress))
        )
