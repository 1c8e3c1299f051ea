"""Classification metrics at fixed decision thresholds.

Every operator takes a DataFrame of predictions with a ``probability`` and an ``is_fraud`` label, and
groups its results by the ``by`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, posexplode, row_number, when

from riskflow.functions.arithmetic import count_true, ratio_or_zero
from riskflow.operators.cleaning import is_labelled
from riskflow.operators.reshape import stack_records
from riskflow.sources.schemas import LABEL, SCORE

DECISION_THRESHOLD = 0.5
OUTCOMES = ("tp", "fp", "fn", "tn")


def filter_scored_and_labelled(predictions: DataFrame) -> DataFrame:
    """Keep predictions that have both a score and a known label."""
    return predictions.filter(col(SCORE).isNotNull() & is_labelled())


def is_alert(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return whether the score is strictly above the fraud threshold, or null if the score is null."""
    return col(SCORE) > threshold


def count_outcomes(flagged: Column) -> list[Column]:
    """Return aggregates for the confusion matrix counts, excluding rows without a prediction or known label."""
    is_positive = col(LABEL) == 1
    is_negative = col(LABEL) == 0
    cases = (
        flagged & is_positive,
        flagged & is_negative,
        ~flagged & is_positive,
        ~flagged & is_negative,
    )
    return [count_if(case).alias(name) for name, case in zip(OUTCOMES, cases)]


def count_classes(label_col: str = LABEL) -> list[Column]:
    """Return aggregates that count positive (``frauds``) and negative (``others``) labels."""
    return [
        count_if(col(label_col) == 1).alias("frauds"),
        count_if(col(label_col) == 0).alias("others"),
    ]


def sum_outcomes(flagged: Column) -> list[Column]:
    """Return aggregates for the confusion matrix counts over rows pre-aggregated with ``count_classes``."""
    cases = (
        (flagged, "frauds"),
        (flagged, "others"),
        (~flagged, "frauds"),
        (~flagged, "others"),
    )
    return [
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in zip(OUTCOMES, cases)
    ]


def class_metrics(
    tp_col: str = "tp", fp_col: str = "fp", fn_col: str = "fn"
) -> dict[str, Column]:
    """Return precision, recall and F1 for one class (fraud by default). Each is 0 if its denominator is zero."""
    tp = col(tp_col)
    fp = col(fp_col)
    fn = col(fn_col)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def confusion(
    predictions: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn``, classifying scores above the threshold as fraud."""
    return (
        filter_scored_and_labelled(predictions)
        .groupBy(*by)
        .agg(*count_outcomes(is_alert(threshold)))
    )


def class_report(
    predictions: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Report metrics and support for classes '0' and '1', their 'macro avg' and 'weighted avg', and accuracy."""
    negatives = col("tn") + col("fp")
    positives = col("tp") + col("fn")
    total = negatives + positives
    neg_metrics = class_metrics("tn", "fn", "fp")
    pos_metrics = class_metrics()
    macro = {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics}
    weighted = {
        name: ratio_or_zero(
            neg_metrics[name] * negatives + pos_metrics[name] * positives, total
        )
        for name in pos_metrics
    }
    report_rows = {
        "0": {**neg_metrics, "support": negatives},
        "1": {**pos_metrics, "support": positives},
        "macro avg": {**macro, "support": total},
        "weighted avg": {**weighted, "support": total},
    }
    accuracy = ratio_or_zero(col("tp") + col("tn"), total)
    return confusion(predictions, by, threshold).select(
        *by, stack_records("report_row", report_rows), accuracy.alias("accuracy")
    )


def threshold_grid(
    predictions: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute confusion counts and metrics, classifying scores at or above each percentage as fraud.

    ``is_best`` marks the threshold with the best F1, choosing the highest on ties. Rows are aggregated
    once into buckets between thresholds; only those counts are exploded per threshold.
    """
    sorted_percents = sorted(set(percents))
    bucket = count_true(col(SCORE) >= percent / 100 for percent in sorted_percents)
    buckets_df = (
        filter_scored_and_labelled(predictions)
        .groupBy(*by, bucket.alias("_band"))
        .agg(*count_classes())
    )
    rank_window = Window.partitionBy(*by).orderBy(desc("f1"), desc("threshold_percent"))
    return (
        buckets_df.select(
            "*", posexplode(lit(sorted_percents)).alias("_index", "threshold_percent")
        )
        .groupBy(*by, "threshold_percent")
        .agg(*sum_outcomes(col("_band") > col("_index")))
        .withColumns(class_metrics())
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def quality_by_segment(
    predictions: DataFrame, by: Sequence[str], segments_df: DataFrame, join_key: str
) -> DataFrame:
    """Compute confusion counts, metrics and ``fpr`` per segment. ``segments_df`` must have one row per join key.

    Predictions are aggregated per key before the join, so a hot key joins as a single row.
    """
    joined_df = confusion(predictions, [*by, join_key]).join(
        segments_df, join_key, "left"
    )
    return (
        joined_df.groupBy(
            *by, *(name for name in segments_df.columns if name != join_key)
        )
        .agg(*(F.sum(name).alias(name) for name in OUTCOMES))
        .withColumns(
            {**class_metrics(), "fpr": ratio_or_zero(col("fp"), col("fp") + col("tn"))}
        )
    )
