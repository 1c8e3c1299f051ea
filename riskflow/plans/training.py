"""Jobs for fraud model training, retraining and batch scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rand, when

from riskflow.concurrency import map_concurrently, run_concurrently
from riskflow.functions.arithmetic import round_div
from riskflow.functions.times import WEEK, utc_midnight
from riskflow.models.boosting import (
    DEFAULT_TREES,
    FraudModel,
    TrainingSet,
    TreeSettings,
    train,
)
from riskflow.models.incremental import DailyLearner
from riskflow.models.preprocessing import STANDARD_FEATURES, FeatureSpec
from riskflow.models.quality import QualityMetrics, evaluate_predictions
from riskflow.operators.cleaning import is_labelled
from riskflow.operators.confusion import class_metrics
from riskflow.operators.rebalancing import ClassCounts
from riskflow.operators.reshape import create_report_df
from riskflow.operators.splitting import filter_split, stratified_split
from riskflow.plans.periods import CUTOFF, WEEK_STARTS
from riskflow.sources.arrivals import new_arrival_days
from riskflow.sources.feeds import load_feed
from riskflow.sources.files import (
    write_and_reload,
    read_period,
    read_table,
    read_transactions,
)
from riskflow.sources.schemas import AMOUNT, CSV_FEED, LABEL, SCORE, TIME
from riskflow.workspace import Location, job_folder, materialize

MODEL_COLUMNS = (
    "transaction_id",
    TIME,
    AMOUNT,
    "location_country",
    "device_type",
    LABEL,
)
TEST_SHARE = 0.2

SERVING_FEATURES = FeatureSpec(median_imputed=(AMOUNT,))
BASELINE_FEATURES = FeatureSpec(
    categorical=("merchant_id", "location_country"),
    calendar=(),
    median_imputed=(AMOUNT,),
    null_is_category=True,
    centre=True,
)


def filter_trainable(transactions: DataFrame) -> DataFrame:
    """Return the labelled transactions that have a non-null timestamp and amount."""
    return transactions.filter(
        col(TIME).isNotNull() & col(AMOUNT).isNotNull() & is_labelled()
    )


def _evaluate_and_save(
    model: FraudModel, test_df: DataFrame, path: str
) -> QualityMetrics:
    predictions = model.score(test_df)
    metrics_by_group, _ = run_concurrently(
        test_df.sparkSession,
        lambda: evaluate_predictions([predictions], []),
        lambda: model.save(path),
    )
    return metrics_by_group[()]


def train_and_evaluate_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Train and evaluate the class-weighted fraud classifier on a random 80/20 train/test split.

    Preprocessing is fitted on the training set only. It is saved separately as ``preprocessing`` and
    with the classifier as ``model``, overwriting previous versions. The training time is logged.
    """
    folder = job_folder(spark, output_dir)
    transactions = filter_trainable(
        read_transactions(spark, data_dir, *STANDARD_FEATURES.inputs, LABEL)
    )
    split_name = when(rand(settings.seed) < TEST_SHARE, "test").otherwise("train")
    # Materialize the random split so that row assignments are stable across later actions and retries.
    split_df = materialize(transactions.withColumn("split_name", split_name))
    training_set = TrainingSet.from_rows(
        filter_split(split_df, "train"), settings=settings
    )
    model, _ = run_concurrently(
        spark,
        lambda: training_set.fit(settings),
        lambda: training_set.preprocessing.write()
        .overwrite()
        .save(f"{folder}/preprocessing"),
    )
    metrics = _evaluate_and_save(
        model, filter_split(split_df, "test"), f"{folder}/model"
    )
    report = {
        "usable_rows": training_set.counts.rows + metrics.rows,
        "usable_frauds": training_set.counts.frauds + metrics.frauds,
        "train_rows": training_set.counts.rows,
        "train_frauds": training_set.counts.frauds,
        "pos_weight": training_set.counts.fraud_weight,
        **asdict(metrics),
    }
    return create_report_df(
        spark,
        [report],
        """usable_rows bigint, usable_frauds bigint, train_rows bigint, train_frauds bigint, pos_weight double,
        tp bigint, fp bigint, fn bigint, tn bigint, precision double, recall double, f1 double,
        auprc double, auroc double""",
    )


def csv_baseline_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Train the baseline model (amount, merchant, country) on the CSV feed and report per-class metrics.

    Uses a stratified 20% holdout. Malformed lines are written to ``quarantine`` and the model to ``model``.
    """
    folder = job_folder(spark, output_dir)
    feed_df = load_feed(
        read_table(spark, data_dir, "csv_feed_lines"),
        "csv",
        CSV_FEED,
        f"{folder}/quarantine",
    )
    transactions = feed_df.filter(is_labelled()).select(
        "line_id", AMOUNT, *BASELINE_FEATURES.categorical, LABEL
    )
    split_df = materialize(
        stratified_split(
            transactions,
            [LABEL],
            {"test": TEST_SHARE},
            round_with=round_div,
            seed=settings.seed,
        )
    )
    training_set = TrainingSet.from_rows(
        filter_split(split_df, "train"), BASELINE_FEATURES, settings
    )
    metrics = _evaluate_and_save(
        training_set.fit(settings), filter_split(split_df, "test"), f"{folder}/model"
    )
    return _report_per_class(spark, training_set.counts, metrics)


def _report_per_class(
    spark: SparkSession, train_counts: ClassCounts, metrics: QualityMetrics
) -> DataFrame:
    class_rows = [
        {
            LABEL: 0,
            "train_rows": train_counts.others,
            "correct": metrics.tn,
            "wrong": metrics.fn,
            "missed": metrics.fp,
        },
        {
            LABEL: 1,
            "train_rows": train_counts.frauds,
            "correct": metrics.tp,
            "wrong": metrics.fp,
            "missed": metrics.fn,
        },
    ]
    schema = (
        "is_fraud int, train_rows bigint, correct bigint, wrong bigint, missed bigint"
    )
    return create_report_df(spark, class_rows, schema).select(
        LABEL,
        "train_rows",
        (col("correct") + col("missed")).alias("support"),
        (col("correct") + col("wrong")).alias("predicted"),
        "correct",
        *(
            metric.alias(name)
            for name, metric in class_metrics("correct", "wrong", "missed").items()
        ),
        lit(metrics.auprc).cast("double").alias("auprc"),
        lit(metrics.auroc).cast("double").alias("auroc"),
    )


def train_serving_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = DEFAULT_TREES,
) -> None:
    """Train on transactions before ``cutoff`` and save the result as ``model`` for the scoring jobs."""
    train(
        filter_trainable(read_period(spark, data_dir, end=cutoff)),
        SERVING_FEATURES,
        settings,
    ).save(f"{output_dir}/model")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Score transactions on or after ``cutoff`` with a saved model, without refitting, and write ``predictions``.

    If the model uses user history features, they are computed first from its feature definition.
    """
    model = FraudModel.load(model_dir)
    scoring_df = read_period(spark, data_dir, start=cutoff)
    if model.history is not None:
        scoring_df = model.history.describe(
            scoring_df, model.history.points(read_transactions(spark, data_dir))
        )
    return write_and_reload(
        model.score(scoring_df).select(*MODEL_COLUMNS, SCORE, "prediction"),
        f"{output_dir}/predictions",
    )


def batch_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Train and save a model on transactions before ``cutoff``, then reload it to score those on or after it."""
    folder = job_folder(spark, output_dir)
    train_serving_model(spark, data_dir, folder, cutoff, settings)
    return score_with_saved_model(spark, data_dir, folder, f"{folder}/model", cutoff)


def weekly_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week_starts: Sequence[date] = WEEK_STARTS,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Retrain on all data available at the start of each week, then score that week's transactions.

    Each week's model is saved as a separate version. A rerun loads completed versions instead of
    retraining them.
    """
    models_dir = Location(spark, job_folder(spark, output_dir)) / "models"
    version_dirs = {
        start: models_dir / f"week_start={start}" for start in sorted(week_starts)
    }
    pending_weeks = [
        start
        for start, version_dir in version_dirs.items()
        if not (version_dir / "training.json").exists()
    ]

    def train_week(start: date) -> FraudModel:
        train_df = filter_trainable(read_period(spark, data_dir, end=start)).filter(
            col("ingested_at") < utc_midnight(start)
        )
        training_set = TrainingSet.from_rows(train_df, settings=settings)
        model = training_set.fit(settings)
        model.save((version_dirs[start] / "model").path)
        (version_dirs[start] / "training.json").write_json(
            {"train_rows": training_set.counts.rows, **asdict(settings)}
        )
        return model

    def score_week(start: date) -> DataFrame:
        model = (
            train_week(start)
            if start in pending_weeks
            else FraudModel.load((version_dirs[start] / "model").path)
        )
        week_df = filter_trainable(read_period(spark, data_dir, start, start + WEEK))
        train_rows = lit(
            (version_dirs[start] / "training.json").read_json()["train_rows"]
        ).cast("bigint")
        scored_df = model.score(week_df).withColumns(
            {"week_start": lit(start), "train_rows": train_rows}
        )
        return scored_df.select(
            "week_start", "transaction_id", TIME, AMOUNT, LABEL, "train_rows", SCORE
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, score_week, version_dirs)
    )


def incremental_model_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally train a fraud model by ingestion date, scoring each day before training on it.

    A rerun with the same output directory reprocesses from the earliest day that has new rows.
    """
    folder = job_folder(spark, output_dir)
    with new_arrival_days(spark, data_dir, f"{folder}/consumed") as ingestion_dates:
        transactions = filter_trainable(
            read_transactions(spark, data_dir, *MODEL_COLUMNS, "ingested_at")
        )
        predictions = DailyLearner(spark, folder).catch_up(
            transactions, ingestion_dates
        )
    return predictions.select(
        "load_date", "transaction_id", TIME, AMOUNT, LABEL, "rows_learned", SCORE
    )
