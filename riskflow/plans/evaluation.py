"""Model evaluation and monitoring based on logged predictions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskflow.functions.times import DAY, calendar_columns, utc_date
from riskflow.operators.cleaning import deduplicate_by_key
from riskflow.operators.confusion import (
    OUTCOMES,
    class_report,
    quality_by_segment,
    threshold_grid,
)
from riskflow.operators.curves import (
    approx_auc,
    best_recall_within,
    evaluate,
    threshold_table,
)
from riskflow.operators.monitoring import (
    calibration,
    daily_counts,
    daily_quality,
    drift,
)
from riskflow.operators.ranking import top_k_by_score
from riskflow.plans.periods import CUTOFF, split_by_date
from riskflow.sources.files import (
    days_predicate,
    read_period,
    read_table,
    read_transactions,
    read_parquet_or_empty,
    overwrite_partitions,
)
from riskflow.sources.schemas import AMOUNT, CATEGORIES
from riskflow.workspace import Location, job_folder

MODEL_GROUP_KEYS = ("model_version",)


def evaluate_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's confusion matrix, precision, recall, F1, exact AUROC and AUPRC, and log loss."""
    report = evaluate(read_table(spark, data_dir, "score_log"), MODEL_GROUP_KEYS)
    return report.select(
        *MODEL_GROUP_KEYS,
        *OUTCOMES,
        "precision",
        "recall",
        "f1",
        "auroc",
        "auprc",
        "log_loss",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support for both classes, with their averages and overall accuracy."""
    return class_report(read_table(spark, data_dir, "score_log"), MODEL_GROUP_KEYS)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall and ROC curves, with one point per distinct score."""
    return threshold_table(read_table(spark, data_dir, "score_log"), MODEL_GROUP_KEYS)


def recall_at_low_fpr(
    spark: SparkSession, data_dir: str, max_fprs: Sequence[float] = (0.001, 0.005, 0.01)
) -> DataFrame:
    """Find each model's maximum recall and corresponding threshold within each false-positive rate limit."""
    return best_recall_within(
        read_table(spark, data_dir, "score_log"), MODEL_GROUP_KEYS, max_fprs
    )


def metrics_at_thresholds(
    spark: SparkSession, data_dir: str, step_percent: int = 5
) -> DataFrame:
    """Compute each model's confusion matrix over a grid of thresholds and flag the one with the best F1."""
    return threshold_grid(
        read_table(spark, data_dir, "score_log"),
        MODEL_GROUP_KEYS,
        range(step_percent, 100, step_percent),
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC metrics from a bounded number of curve points, for logs too large to sort."""
    return approx_auc(read_table(spark, data_dir, "score_log"), MODEL_GROUP_KEYS)


def score_calibration(
    spark: SparkSession, data_dir: str, num_bins: int = 10
) -> DataFrame:
    """Compare each model's scores with observed fraud rates, since class weighting inflates scores."""
    return calibration(
        read_table(spark, data_dir, "score_log"), MODEL_GROUP_KEYS, num_bins
    )


def daily_top_risk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-scoring transactions per model and day for review."""
    score_log = read_table(spark, data_dir, "score_log").withColumn(
        "score_date", utc_date("scored_at")
    )
    return top_k_by_score(
        score_log, [*MODEL_GROUP_KEYS, "score_date"], "transaction_id", k
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's classification metrics and false-positive rate by transaction country and device type."""
    transactions = read_transactions(
        spark,
        data_dir,
        "transaction_id",
        "ingested_at",
        "location_country",
        "device_type",
    )
    deduplicated = deduplicate_by_key(
        transactions.dropna(subset=["transaction_id"]),
        ["transaction_id"],
        ["ingested_at"],
    )
    score_log = read_table(spark, data_dir, "score_log")
    return quality_by_segment(
        score_log, MODEL_GROUP_KEYS, deduplicated.drop("ingested_at"), "transaction_id"
    )


def daily_monitoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] = (),
    with_bins: bool = False,
) -> DataFrame:
    """Write each model's daily classification metrics and the population stability index (PSI) of its scores.

    The first run processes the full log. The table stores each day's histogram in ``bin_rows``, so an
    incremental run reads only the given ``days`` from the log, loads the baseline from the table, and
    overwrites only those days' partitions.
    """
    table = Location(spark, job_folder(spark, output_dir)) / "monitoring"
    if days and table.exists():
        is_target_date = col("score_date").isin(*days)
        score_log = read_period(
            spark, data_dir, min(days), max(days) + DAY, "score_log"
        ).filter(days_predicate("scored_at", days))
        counts = daily_counts(score_log, MODEL_GROUP_KEYS)
        existing_counts = read_parquet_or_empty(
            spark, table.path, counts.schema
        ).filter(~is_target_date)
        report = daily_quality(
            counts.unionByName(existing_counts), MODEL_GROUP_KEYS
        ).filter(is_target_date)
    else:
        report = daily_quality(
            daily_counts(read_table(spark, data_dir, "score_log"), MODEL_GROUP_KEYS),
            MODEL_GROUP_KEYS,
        )
    overwrite_partitions(report, table.path, "score_date")
    saved_report = read_parquet_or_empty(spark, table.path, report.schema)
    return saved_report if with_bins else saved_report.drop("bin_rows")


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute each feature's PSI between transactions before ``cutoff`` and those on or after it."""
    transactions = read_transactions(spark, data_dir).withColumns(
        calendar_columns("tx_hour")
    )
    return drift(
        *split_by_date(transactions, cutoff),
        continuous=[AMOUNT],
        discrete=["tx_hour", *CATEGORIES],
    )
