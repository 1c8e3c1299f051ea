"""Production model jobs: train on enriched features, serve saved models, and log and monitor predictions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskflow.concurrency import run_concurrently
from riskflow.functions.times import DAY, utc_date, utc_midnight
from riskflow.models.boosting import DEFAULT_TREES, FraudModel, TreeSettings, train
from riskflow.models.preprocessing import FeatureSpec
from riskflow.operators.behaviour import with_cumulative_distinct_count
from riskflow.operators.cleaning import is_labelled
from riskflow.operators.enrichment import (
    with_latest_report,
    with_location_features,
    with_profiles,
    with_recent_browsing,
)
from riskflow.operators.history import PointInTimeHistory
from riskflow.operators.reshape import spread_out
from riskflow.plans.evaluation import daily_monitoring_job
from riskflow.plans.periods import CUTOFF, FIRST_RELEASE_DATE, split_by_date
from riskflow.plans.streams import score_stream
from riskflow.plans.training import filter_trainable
from riskflow.sources.devices import parse_device_reports
from riskflow.sources.files import (
    write_and_reload,
    read_period,
    read_table,
    read_transactions,
    overwrite_date_partitions,
    with_partition_date,
)
from riskflow.sources.schemas import AMOUNT, LABEL, SCORE, TABLES, TIME
from riskflow.workspace import Location, job_folder, materialize

USER_HISTORY = PointInTimeHistory()
BEHAVIOUR_FEATURES = FeatureSpec(numeric=(AMOUNT, *USER_HISTORY.features))
ENRICHED_FEATURES = FeatureSpec(
    categorical=("customer_segment", "merchant_category", "is_abroad", "is_emulator"),
    numeric=(AMOUNT, "view_count", "users_on_device"),
    calendar=("tx_hour",),
    hashed=("user_id", "merchant_id", "device_id", "ip_address"),
)
BROWSING_WINDOW = timedelta(minutes=30)


def _write_score_log(predictions: DataFrame, version: date, output_dir: str) -> None:
    """Write predictions to the ``score_log`` table, overwriting only the affected date partitions."""
    log_df = predictions.withColumns(
        {"model_version": lit(str(version)), "scored_at": col(TIME)}
    )
    output_df = log_df.select(
        *TABLES["score_log"].names, utc_date("scored_at").alias("score_date")
    )
    overwrite_date_partitions(output_df, output_dir, "score_log")


def behavioural_model_serving_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    settings: TreeSettings = DEFAULT_TREES,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Train on user history and serve the saved model with identical features and scores in batch and streaming.

    The model is trained on the first run only, using payments ingested before the cutoff. Later
    payments are returned once for each ``run_mode`` that scored them.
    """
    job_dir = job_folder(spark, output_dir)
    is_complete = col(TIME).isNotNull() & col(AMOUNT).isNotNull()
    model_dir = Location(spark, job_dir) / "model"
    in_serving_period = col("ingested_at") >= utc_midnight(cutoff)
    source_columns = [
        "transaction_id",
        "user_id",
        TIME,
        "ingested_at",
        AMOUNT,
        "location_country",
        "device_type",
        LABEL,
    ]
    output_columns = [*source_columns, *USER_HISTORY.features, SCORE]
    payments = read_transactions(spark, data_dir, *source_columns).filter(is_complete)

    history_df = payments.filter(~in_serving_period)
    examples = materialize(
        USER_HISTORY.describe(
            history_df.filter(is_labelled()), USER_HISTORY.points(history_df)
        )
    )
    if not model_dir.is_finished():
        replace(
            train(examples, BEHAVIOUR_FEATURES, settings), history=USER_HISTORY
        ).save(model_dir.path)
        model_dir.mark_finished()

    def run_batch_scoring() -> DataFrame:
        model = FraudModel.load(model_dir.path)
        features_df = model.history.describe(
            payments.filter(in_serving_period), model.history.points(payments)
        )
        return write_and_reload(
            model.score(features_df).select(*output_columns),
            f"{job_dir}/batch_predictions",
        )

    def run_stream_scoring() -> DataFrame:
        model = FraudModel.load(model_dir.path)
        return score_stream(
            model,
            spark,
            data_dir,
            job_dir,
            is_complete & in_serving_period,
            output_columns,
            trigger_seconds,
        )

    results = run_concurrently(
        spark,
        lambda: FraudModel.load(model_dir.path).score(examples),
        run_batch_scoring,
        run_stream_scoring,
    )
    mode_results = zip(("train", "batch", "stream"), results)
    prediction_dfs = (
        df.select(lit(mode).alias("run_mode"), *output_columns)
        for mode, df in mode_results
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def _with_enriched_features(
    spark: SparkSession, data_dir: str, payments: DataFrame
) -> DataFrame:
    """Add ``ENRICHED_FEATURES``. Each step detects hot keys in ``payments`` to avoid materializing intermediate results."""
    profiles, merchants, reports, sessions = (
        read_table(spark, data_dir, name)
        for name in ("user_profiles", "merchants", "device_reports", "web_sessions")
    )
    parsed_reports = materialize(
        parse_device_reports(spread_out(reports), ["is_emulator"])
    )
    enriched_df = with_recent_browsing(payments, sessions, BROWSING_WINDOW).select(
        *payments.columns, "view_count"
    )
    enriched_df = with_cumulative_distinct_count(
        enriched_df, "user_id", {"users_on_device": "device_id"}, source=payments
    )
    enriched_df = with_latest_report(
        enriched_df, parsed_reports, ["is_emulator"], source=payments
    )
    enriched_df = with_profiles(enriched_df, profiles, merchants, source=payments)
    return with_location_features(enriched_df).fillna(
        0, ["view_count", "users_on_device"]
    )


def enriched_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Train on hashed IDs and profile, location, device, clickstream and network features, then score every payment.

    Predictions are also written to the ``score_log`` table, so the output directory can be used as
    input to the evaluation and monitoring jobs.
    """
    job_dir = job_folder(spark, output_dir)
    spec = ENRICHED_FEATURES
    source_columns = ["transaction_id", *spec.hashed, TIME, AMOUNT, LABEL]
    payments = read_transactions(
        spark, data_dir, *source_columns, "location_country"
    ).dropna(subset=[TIME, AMOUNT])
    derived_columns = [name for name in spec.inputs if name not in source_columns]
    examples = materialize(
        _with_enriched_features(spark, data_dir, payments).select(
            *source_columns, *derived_columns
        )
    )
    train(split_by_date(filter_trainable(examples), cutoff)[0], spec, settings).save(
        f"{job_dir}/model"
    )
    predictions = write_and_reload(
        FraudModel.load(f"{job_dir}/model").score(examples).drop("prediction"),
        f"{job_dir}/predictions",
    )
    _write_score_log(predictions, cutoff, job_dir)
    return predictions


def score_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    version: date,
    first_day: date,
    last_day: date | None = None,
) -> DataFrame:
    """Score a date range with the model saved at ``models/<version>``, then log and monitor the predictions.

    No fitting is performed. Reads only payments in the range and overwrites only the corresponding
    partitions of ``score_log`` and ``monitoring``. Returns the ``monitoring`` table.
    """
    payments = read_period(
        spark, data_dir, first_day, last_day and last_day + DAY
    ).dropna(subset=[AMOUNT])
    _write_score_log(
        FraudModel.load(f"{output_dir}/models/{version}").score(payments),
        version,
        output_dir,
    )
    score_dates = [
        row[0] for row in payments.select(utc_date(TIME)).distinct().collect()
    ]
    return daily_monitoring_job(
        spark, output_dir, output_dir, score_dates or [first_day], with_bins=True
    )


def score_and_monitor_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: date = FIRST_RELEASE_DATE,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Write payments partitioned by date, train on those before the ``version`` date, and score, log and monitor the rest."""
    job_dir = job_folder(spark, output_dir)
    overwrite_date_partitions(
        with_partition_date(
            read_transactions(spark, data_dir).dropna(subset=[TIME, AMOUNT])
        ),
        job_dir,
    )
    train(
        filter_trainable(read_period(spark, job_dir, end=version)), settings=settings
    ).save(f"{job_dir}/models/{version}")
    return score_days(spark, job_dir, job_dir, version, version).select(
        "model_version",
        "score_date",
        "scored_rows",
        (col("tp") + col("fn")).alias("fraud_rows"),
        (col("fp") + col("tn")).alias("legit_rows"),
        "tp",
        "fp",
        "bin_rows",
        "score_psi",
    )
