"""Jobs that label payments and predictions using fraud verdicts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from riskflow.concurrency import map_concurrently
from riskflow.functions.times import DAY, utc_date, utc_midnight
from riskflow.operators.outcomes import (
    snapshot_as_of,
    filter_valid_verdicts,
    with_outcomes,
)
from riskflow.plans.periods import WEEK_STARTS
from riskflow.sources.files import (
    load,
    days_predicate,
    read_table,
    read_transactions,
    save,
)
from riskflow.sources.merged_table import MergedTable
from riskflow.sources.schemas import LABEL
from riskflow.streaming.sinks import for_each_batch, run_stream
from riskflow.streaming.sources import stream_table
from riskflow.workspace import Location, job_folder, materialize


def training_snapshot_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_dates: Sequence[date] = WEEK_STARTS,
) -> DataFrame:
    """Write point-in-time training snapshots, with payments and labels as known on each snapshot date.

    Each snapshot is a separate table under ``snapshots``. Completed snapshots are never overwritten.
    """
    snapshots_dir = Location(spark, job_folder(spark, output_dir)) / "snapshots"
    payments = read_transactions(spark, data_dir)
    verdicts = read_table(spark, data_dir, "fraud_verdicts")

    def get_or_create_snapshot(snapshot_date: date) -> DataFrame:
        target_dir = snapshots_dir / str(snapshot_date)
        if not target_dir.exists():
            staging_dir = target_dir.draft()
            snapshot_df = snapshot_as_of(
                payments, verdicts, utc_midnight(snapshot_date)
            )
            save(
                snapshot_df.select(lit(snapshot_date).alias("snapshot_date"), "*"),
                staging_dir.path,
            )
            staging_dir.move_to(target_dir)
        return load(spark, target_dir.path)

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, get_or_create_snapshot, sorted(set(snapshot_dates))),
    )


def stream_outcome_matching_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_days: int = 14,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Maintain a labelled prediction log as predictions and verdicts arrive in either order.

    No streaming join state is kept. Each micro-batch joins its new predictions, plus logged ones
    affected by its verdicts, with the stored verdicts in the matching window. Verdict files must
    therefore be retained until no more predictions within ``window_days`` of them can arrive.
    """
    path = f"{job_folder(spark, output_dir)}/labelled_log"
    match_window = window_days * DAY
    predictions = (
        stream_table(spark, data_dir, "score_log")
        .drop(LABEL)
        .withColumn("score_date", utc_date("scored_at"))
    )
    verdicts = filter_valid_verdicts(
        stream_table(spark, data_dir, "fraud_verdicts")
    ).select("transaction_id", "known_at")
    outcome_columns = {
        "outcome": "int",
        "outcome_known_at": "timestamp",
        "overturned": "boolean",
    }
    template_df = predictions.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in outcome_columns.items()}
    )
    log_table = MergedTable(spark, path, template_df.schema, "score_date")

    def collect_window_dates(df: DataFrame, time_column: str) -> list[date]:
        date_rows = (
            df.select(utc_date(time_column).alias("day")).dropna().distinct().collect()
        )
        return sorted(
            {
                row.day + offset * DAY
                for row in date_rows
                for offset in range(-window_days, window_days + 1)
            }
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.filter(isnull("known_at")).select(*predictions.columns)
        keys_df = materialize(batch_df.select("transaction_id").distinct())
        event_times = batch_df.select(coalesce("known_at", "scored_at").alias("at"))
        logged_df = log_table.read().filter(
            col("score_date").isin(collect_window_dates(event_times, "at"))
        )
        pending_df = materialize(
            new_df.unionByName(
                logged_df.join(keys_df, "transaction_id", "left_semi").drop(
                    *outcome_columns
                )
            )
        )
        is_in_window = days_predicate(
            "known_at", collect_window_dates(pending_df, "scored_at")
        )
        stored_verdicts = read_table(spark, data_dir, "fraud_verdicts").filter(
            is_in_window
        )
        labelled_df = with_outcomes(
            pending_df,
            materialize(stored_verdicts.join(keys_df, "transaction_id", "left_semi")),
            match_window,
        )
        log_table.replace(str(batch_id), materialize(labelled_df), ["transaction_id"])

    events = predictions.unionByName(verdicts, allowMissingColumns=True)
    run_stream(for_each_batch(events, path, upsert_batch), trigger_seconds)
    return log_table.read().drop("score_date")
