"""Classification metrics across all thresholds: precision-recall and ROC curves and their AUCs.

Predictions are aggregated to class counts per distinct score, and a range-partitioned running sum builds
the curve from those. A model's scores are never sorted in a single task, and are only binned on request.
Rows are weighted by their ``copies`` column, if present.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    ln,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from riskflow.functions.arithmetic import ratio, ratio_or_zero
from riskflow.operators.confusion import (
    DECISION_THRESHOLD,
    class_metrics,
    count_classes,
    filter_scored_and_labelled,
    sum_outcomes,
)
from riskflow.operators.joins import lookup_join
from riskflow.operators.reshape import stack_records
from riskflow.operators.running import RunningSum, with_running_aggregates
from riskflow.operators.skew import with_slice
from riskflow.sources.schemas import LABEL, SCORE
from riskflow.workspace import materialize

LOW_FPR = 0.01
_MIN_LIKELIHOOD = 1e-15


def curve_points(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct score, with the score as ``threshold``.

    ``frauds`` and ``others`` count rows with exactly that score, ``caught`` and ``false_alarms`` are the
    true and false positives at or above it, and ``all_frauds`` and ``all_others`` are the group totals.
    """
    keys = list(by) or ["_all"]
    scores_df = filter_scored_and_labelled(predictions).withColumn("_all", lit(0))
    counts_df = materialize(
        scores_df.groupBy(*keys, col(SCORE).alias("threshold")).agg(*count_classes())
    )
    positives = col("frauds")
    negatives = col("others")
    aggregates = {
        "caught": RunningSum(positives),
        "false_alarms": RunningSum(negatives),
        "all_frauds": RunningSum(positives, lag=None),
        "all_others": RunningSum(negatives, lag=None),
    }
    return with_running_aggregates(counts_df, keys, -col("threshold"), aggregates).drop(
        "_all"
    )


def _precision() -> Column:
    return ratio_or_zero(col("caught"), col("caught") + col("false_alarms"))


def _within_fpr(max_fpr: float) -> Column:
    return col("false_alarms") <= col("all_others") * lit(Decimal(str(max_fpr)))


def _auc_aggregates() -> list[Column]:
    """Return trapezoidal ``auroc`` and ``auprc`` aggregates over curve points, null if either class is absent.

    The previous point's cumulative counts are derived by subtracting the current point's, so no sort is needed.
    """
    positives = col("frauds")
    negatives = col("others")
    prev_tp = col("caught") - positives
    prev_fp = col("false_alarms") - negatives
    prev_precision = coalesce(ratio(prev_tp, prev_tp + prev_fp), _precision())
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    unscaled_pr_area = F.sum(positives * (_precision() + prev_precision) / 2)
    return [
        ratio(F.sum(negatives * (prev_tp + positives / 2)), num_pairs).alias("auroc"),
        when(num_pairs > 0, try_divide(unscaled_pr_area, F.sum(positives))).alias(
            "auprc"
        ),
    ]


def threshold_table(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the full PR and ROC curves: counts, precision, recall and false-positive rate per distinct score."""
    return curve_points(predictions, by).select(
        *by,
        "threshold",
        col("caught").alias("tp"),
        col("false_alarms").alias("fp"),
        _precision().alias("precision"),
        ratio_or_zero(col("caught"), col("all_frauds")).alias("recall"),
        ratio_or_zero(col("false_alarms"), col("all_others")).alias("fpr"),
    )


def evaluate(
    predictions: DataFrame, by: Sequence[str], max_fpr: float = LOW_FPR
) -> DataFrame:
    """Compute confusion counts, fraud-class metrics, exact AUROC and AUPRC, log loss and recall at ``max_fpr``."""
    score = col("threshold")

    def weighted_log_loss(count_col: str, likelihood: Column) -> Column:
        return col(count_col) * -ln(greatest(likelihood, lit(_MIN_LIKELIHOOD)))

    total_loss = F.sum(
        weighted_log_loss("frauds", score) + weighted_log_loss("others", 1 - score)
    )
    max_tp = F.max(when(_within_fpr(max_fpr), col("caught")).otherwise(0))
    grouped = curve_points(predictions, by).groupBy(*by)
    return grouped.agg(
        *sum_outcomes(score > DECISION_THRESHOLD),
        *_auc_aggregates(),
        ratio(total_loss, F.sum(col("frauds") + col("others"))).alias("log_loss"),
        when(F.sum("others") > 0, ratio(max_tp, F.sum("frauds"))).alias(
            "recall_at_fpr"
        ),
    ).withColumns(class_metrics())


def best_recall_within(
    predictions: DataFrame, by: Sequence[str], max_fprs: Sequence[float]
) -> DataFrame:
    """Find the highest threshold that maximizes recall within each false-positive rate limit."""
    point = struct("caught", "threshold", "false_alarms")
    best_by_fpr = {
        max_fpr: {
            "_best": F.max(when(_within_fpr(max_fpr) & (col("caught") > 0), point))
        }
        for max_fpr in max_fprs
    }
    best_df = (
        curve_points(predictions, by)
        .groupBy(*by, "all_frauds", "all_others")
        .agg(stack_records("max_fpr", best_by_fpr))
    )
    tp, fp = (coalesce(f"_best.{name}", lit(0)) for name in ("caught", "false_alarms"))
    return best_df.select(
        *by,
        "max_fpr",
        "_best.threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        ratio_or_zero(tp, col("all_frauds")).alias("recall"),
        ratio_or_zero(fp, col("all_others")).alias("fpr"),
    )


def approx_auc(
    predictions: DataFrame, by: Sequence[str], num_bins: int = 2000
) -> DataFrame:
    """Approximate AUROC and AUPRC from a curve of at most 2 x ``num_bins`` + 3 points per group.

    Scores are binned between quantiles of the *fraud* scores, and a score equal to a quantile remains a
    separate point. No bin then spans more than about 1 / ``num_bins`` of recall, regardless of the score
    distribution, which bounds the error of both metrics.
    """
    scores_df = filter_scored_and_labelled(predictions).select(*by, SCORE, LABEL)
    quantile_levels = expr(
        f"array({', '.join(f'{index / num_bins!r}D' for index in range(num_bins + 1))})"
    )
    quantiles = array_distinct(percentile_approx(SCORE, quantile_levels, 10 * num_bins))
    edges_df = materialize(
        scores_df.filter(col(LABEL) == 1).groupBy(*by).agg(quantiles.alias("_cuts"))
    )
    binned_df = with_slice(
        lookup_join(scores_df, edges_df, by, null_is_key=True), col(SCORE), num_bins + 1
    )
    points_df = curve_points(binned_df.withColumn(SCORE, col("_slice")), by)
    return points_df.groupBy(*by).agg(
        F.sum(col("frauds") + col("others")).alias("row_count"),
        F.sum("frauds").alias("fraud_count"),
        *_auc_aggregates(),
    )
