"""Streaming jobs. Each processes the available input, stops, and returns its output table.

When restarted with the same ``output_dir``, a job resumes from its checkpoint and processes new
files without losing or duplicating rows. With ``trigger_seconds`` it runs continuously instead and
polls for new files at that interval.

Jobs that require rows in arrival order sort the entire backlog. If the files are already known to
be in arrival order, set ``files_in_order`` to process them in bounded micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskflow.concurrency import run_concurrently
from riskflow.functions.times import (
    DAY,
    HOUR,
    period_start,
    utc_date,
    utc_midnight,
    utc_part_of_day,
)
from riskflow.models.boosting import DEFAULT_TREES, FraudModel, TreeSettings
from riskflow.operators.confusion import class_metrics
from riskflow.operators.enrichment import with_profiles
from riskflow.operators.monitoring import HOURLY_COUNTS, hourly_counts
from riskflow.operators.reshape import create_empty_df
from riskflow.operators.sketches import approx_quantiles
from riskflow.operators.summaries import (
    TOTALS_MERGE_FUNCTIONS,
    amount_sum,
    amount_totals,
)
from riskflow.plans.periods import CUTOFF
from riskflow.plans.training import MODEL_COLUMNS, train_serving_model
from riskflow.sources.feeds import accepted, parse_feed, rejected, without_accepted_text
from riskflow.sources.files import (
    read_table,
    read_transactions,
    read_parquet_or_empty,
    save,
    with_partition_date,
)
from riskflow.sources.merged_table import MergedTable
from riskflow.sources.schemas import AMOUNT, DATE, JSON_FEED, SCORE, TIME, TRANSACTIONS
from riskflow.streaming.history import HistoryStore
from riskflow.streaming.sinks import (
    parquet_append_writer,
    for_each_batch,
    run_stream,
    save_batch,
)
from riskflow.streaming.sources import MAX_BYTES_PER_BATCH, ArrivalQueue, stream_table
from riskflow.streaming.stateful import (
    PriorVelocity,
    deduplicate,
    sliding_totals,
    split_by_lateness,
)
from riskflow.workspace import Location, job_folder, materialized


def _run_in_arrival_order(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    columns: Sequence[str],
    sink: Callable[[DataFrame], DataStreamWriter],
    trigger_seconds: float | None,
    files_in_order: bool = False,
    timely_only: bool = True,
) -> None:
    """Stream ``columns`` of new transactions to ``sink`` in arrival order.

    With ``timely_only``, rows that fail the lateness check are written to ``untimely`` with all their columns.
    """
    source_stream = stream_table(
        spark,
        data_dir,
        "card_transactions",
        MAX_BYTES_PER_BATCH if files_in_order else None,
    )
    queue = ArrivalQueue(
        spark, f"{folder}/queue", source_stream.select(*columns).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if timely_only:
            timely_df, untimely_df = split_by_lateness(
                batch_df, queue.latest_arrival_before(batch_id)
            )
            run_concurrently(
                spark,
                lambda: queue.add(timely_df, batch_id),
                lambda: save_batch(untimely_df, f"{folder}/untimely", batch_id),
            )
        else:
            queue.add(batch_df, batch_id)
        for stream in queue.landings(batch_id):
            run_stream(sink(stream))

    run_stream(
        for_each_batch(source_stream, f"{folder}/queue", process_batch), trigger_seconds
    )


def score_stream(
    model: FraudModel,
    spark: SparkSession,
    data_dir: str,
    folder: str,
    is_wanted: Column,
    columns: Sequence[str],
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Score incoming transactions that match ``is_wanted`` and append ``columns`` to ``predictions``.

    If the model uses history features, all transactions are recorded in arrival order, regardless of the filter.
    """
    path = f"{folder}/predictions"
    transactions = stream_table(spark, data_dir, "card_transactions")
    if model.history is None:
        predictions = model.score(transactions.filter(is_wanted)).select(*columns)
        run_stream(parquet_append_writer(predictions, path), trigger_seconds)
        return read_parquet_or_empty(spark, path, predictions.schema)

    history_store = HistoryStore(model.history, f"{folder}/history")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_store.add(batch_df, batch_id)
        save_batch(
            model.score(
                history_store.describe(batch_df.filter(is_wanted), batch_id)
            ).select(*columns),
            path,
            batch_id,
        )

    def build_sink(ordered_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(ordered_df, path, score_batch)

    _run_in_arrival_order(
        spark,
        data_dir,
        folder,
        transactions.columns,
        build_sink,
        trigger_seconds,
        timely_only=False,
    )
    empty_features_df = create_empty_df(
        spark, StructType([*transactions.schema, *model.history.schema])
    )
    return read_parquet_or_empty(
        spark, path, model.score(empty_features_df).select(*columns).schema
    )


def _with_window_date(windows_df: DataFrame) -> DataFrame:
    return windows_df.withColumn("window_date", utc_date("window_start"))


def stream_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    settings: TreeSettings = DEFAULT_TREES,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Score transactions on or after ``cutoff`` in micro-batches, using a model trained on earlier data.

    The model is trained on the first run only and reused after a restart.
    """
    folder = job_folder(spark, output_dir)
    model_location = Location(spark, folder) / "model"
    if not model_location.is_finished():
        train_serving_model(spark, data_dir, folder, cutoff, settings)
        model_location.mark_finished()
    return stream_with_saved_model(
        spark, data_dir, folder, model_location.path, cutoff, trigger_seconds
    )


def stream_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str,
    cutoff: date = CUTOFF,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Score incoming transactions on or after ``cutoff`` with a saved model and append them to ``predictions``."""
    cutoff_filter = col(TIME) >= utc_midnight(cutoff)
    columns = [*MODEL_COLUMNS, SCORE, "prediction"]
    return score_stream(
        FraudModel.load(model_dir),
        spark,
        data_dir,
        output_dir,
        cutoff_filter,
        columns,
        trigger_seconds,
    )


def stream_ingest_json_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Validate incoming JSON lines, append valid ones to a date-partitioned table, and quarantine malformed ones."""
    folder = job_folder(spark, output_dir)
    path = f"{folder}/transactions"
    lines = stream_table(spark, data_dir, "json_feed_lines")

    def parse_lines(df: DataFrame) -> DataFrame:
        return without_accepted_text(parse_feed(df, "json", JSON_FEED))

    def get_valid_transactions(parsed_df: DataFrame) -> DataFrame:
        return with_partition_date(accepted(parsed_df).drop("file_name", "received_at"))

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(parse_lines(batch_df)) as parsed_df:
            run_concurrently(
                spark,
                lambda: save_batch(
                    get_valid_transactions(parsed_df),
                    path,
                    batch_id,
                    partition_by=[DATE],
                ),
                lambda: save_batch(
                    rejected(parsed_df, JSON_FEED), f"{folder}/quarantine", batch_id
                ),
            )

    run_stream(for_each_batch(lines, path, ingest_batch), trigger_seconds)
    return read_parquet_or_empty(
        spark, path, get_valid_transactions(parse_lines(lines)).schema
    )


def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_seconds: float | None = None,
    files_in_order: bool = False,
) -> DataFrame:
    """Deduplicate the transaction stream, retaining state for each record for only one day."""
    folder = job_folder(spark, output_dir)
    path = f"{folder}/records"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        save_batch(batch_df, path, batch_id)

    def build_sink(timely_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(deduplicate(timely_df), path, append_batch, "update")

    _run_in_arrival_order(
        spark,
        data_dir,
        folder,
        TRANSACTIONS.names,
        build_sink,
        trigger_seconds,
        files_in_order,
    )
    return read_parquet_or_empty(
        spark, path, deduplicate(read_transactions(spark, data_dir)).schema
    )


def stream_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Enrich the transaction stream with customer and merchant attributes.

    Each micro-batch is joined as a static DataFrame, so skewed user keys are spread across tasks
    even when the profiles table is too large to broadcast.
    """
    path = f"{job_folder(spark, output_dir)}/enriched"
    profiles = read_table(spark, data_dir, "user_profiles").select(
        "user_id", "customer_segment", "home_country", "signup_date"
    )
    merchants = read_table(spark, data_dir, "merchants").select(
        "merchant_id", "merchant_name", "merchant_category"
    )
    transactions = stream_table(spark, data_dir, "card_transactions").select(
        "transaction_id", "user_id", "merchant_id", TIME, AMOUNT
    )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        save_batch(with_profiles(batch_df, profiles, merchants), path, batch_id)

    run_stream(for_each_batch(transactions, path, enrich_batch), trigger_seconds)
    return read_parquet_or_empty(
        spark, path, with_profiles(transactions, profiles, merchants).schema
    )


def stream_user_hourly_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_seconds: float | None = None,
    partition_hours: int = 1,
) -> DataFrame:
    """Maintain hourly transaction counts and sums per user, updating past hours for arbitrarily late data.

    The output table is the only state, so nothing accumulates in executor memory. Each partition
    spans ``partition_hours``, which must not change for an existing table. A micro-batch rewrites
    only the affected partitions.
    """
    path = f"{job_folder(spark, output_dir)}/user_hourly"
    transactions = stream_table(spark, data_dir, "card_transactions").select(
        "user_id", TIME, AMOUNT
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        window_start = period_start(TIME, HOUR).alias("window_start")
        totals = amount_totals(
            df.dropna(subset=["user_id", TIME]), ["user_id", window_start]
        )
        return totals.withColumn(
            "period", utc_part_of_day("window_start", partition_hours)
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.accumulate(
            str(batch_id),
            aggregate_hourly(batch_df),
            ["user_id", "window_start"],
            TOTALS_MERGE_FUNCTIONS,
        )

    table = MergedTable(spark, path, aggregate_hourly(transactions).schema, "period")
    run_stream(for_each_batch(transactions, path, merge_batch), trigger_seconds)
    return table.read().select("user_id", "window_start", "tx_count", amount_sum())


def stream_merchant_sliding_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slide_minutes: int = 15,
    trigger_seconds: float | None = None,
    files_in_order: bool = False,
) -> DataFrame:
    """Track each merchant's count and sum over sliding one-hour windows, with bounded state.

    Each micro-batch upserts the windows it changed, so the table includes windows that are still open.
    """
    folder = job_folder(spark, output_dir)
    path = f"{folder}/merchant_windows"
    columns = ["merchant_id", TIME, AMOUNT]

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return _with_window_date(
            sliding_totals(df, "merchant_id", HOUR, timedelta(minutes=slide_minutes))
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consume the batch even if it was already applied to the table; otherwise the state store won't commit it.
        with materialized(batch_df) as updates_df:
            table.replace(str(batch_id), updates_df, ["merchant_id", "window_start"])

    def build_sink(timely_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            aggregate_windows(timely_df), path, upsert_batch, "update"
        )

    table = MergedTable(
        spark,
        path,
        aggregate_windows(read_transactions(spark, data_dir, *columns)).schema,
        "window_date",
    )
    _run_in_arrival_order(
        spark, data_dir, folder, columns, build_sink, trigger_seconds, files_in_order
    )
    return table.read().drop("window_date")


def stream_prior_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_seconds: float | None = None,
    files_in_order: bool = False,
) -> DataFrame:
    """Compute exact prior 24-hour user velocity per transaction, handling out-of-order data with bounded state."""
    folder = job_folder(spark, output_dir)
    path = f"{folder}/velocity"
    columns = ["transaction_id", "user_id", TIME, AMOUNT, "ingested_at"]
    velocity = PriorVelocity(
        spark,
        path,
        read_transactions(spark, data_dir, *columns).schema,
        "user_id",
        {"24h": DAY},
    )

    def build_sink(timely_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            timely_df.dropna(subset=["user_id"]), path, velocity.process
        )

    _run_in_arrival_order(
        spark, data_dir, folder, columns, build_sink, trigger_seconds, files_in_order
    )
    return velocity.read().drop("ingested_at")


def stream_performance_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Maintain hourly alert counts and classification metrics per model version from the prediction stream."""
    path = f"{job_folder(spark, output_dir)}/hourly_quality"
    score_log = stream_table(spark, data_dir, "score_log").drop("transaction_id")

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return _with_window_date(hourly_counts(df, ["model_version"]))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_functions = dict.fromkeys(HOURLY_COUNTS, F.sum)
        table.accumulate(
            str(batch_id),
            aggregate_hourly(batch_df),
            ["model_version", "window_start"],
            merge_functions,
        )

    table = MergedTable(spark, path, aggregate_hourly(score_log).schema, "window_date")
    run_stream(for_each_batch(score_log, path, merge_batch), trigger_seconds)
    return table.read().drop("window_date").withColumns(class_metrics())


def stream_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank_error: float = 0.005,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Track daily amount quantiles with one bounded sketch per day, writing them after each micro-batch."""
    path = f"{job_folder(spark, output_dir)}/daily_quantiles"
    transactions = with_partition_date(
        stream_table(spark, data_dir, "card_transactions").select(TIME, AMOUNT).dropna()
    )
    quantiles = approx_quantiles(
        transactions, AMOUNT, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, [DATE], rank_error
    )
    run_stream(
        for_each_batch(
            quantiles, path, lambda batch_df, _: save(batch_df, path), "complete"
        ),
        trigger_seconds,
    )
    return read_parquet_or_empty(spark, path, quantiles.schema)
