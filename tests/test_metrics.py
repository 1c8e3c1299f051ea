from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, lit, rand, randn

from riskflow.operators.confusion import confusion, threshold_grid
from riskflow.operators.curves import approx_auc, best_recall_within, evaluate
from riskflow.operators.ranking import top_k_by_score
from riskflow.plans.evaluation import approx_curve_areas, evaluate_scores_job
from tests.brute_force import precision_recall_area, roc_area
from tests.datasets import frame

PREDICTIONS_SCHEMA = "is_fraud int, probability double"


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), st.integers(0, 10).map(lambda tenths: tenths / 10)
        ),
        max_size=60,
    )
)
def test_auc_matches_brute_force_with_tied_scores(spark, predictions):
    predictions = [*predictions, (0, 0.5), (1, 0.5)]
    actual = evaluate(
        frame(
            spark, PREDICTIONS_SCHEMA, [*predictions, (None, 0.9), (-1, 0.9), (1, None)]
        ),
        [],
    ).first()
    assert actual.auroc == pytest.approx(roc_area(*zip(*predictions)))
    assert actual.auprc == pytest.approx(precision_recall_area(*zip(*predictions)))


def test_auc_matches_unbinned_spark_evaluator(spark):
    predictions = frame(
        spark,
        PREDICTIONS_SCHEMA,
        list(zip([1, 0, 1, 0, 1, 0], [0.9, 0.8, 0.8, 0.3, 0.2, 0.1])),
    )
    actual = evaluate(predictions, []).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="is_fraud", numBins=0
    )
    assert actual.auroc == pytest.approx(
        evaluator.setMetricName("areaUnderROC").evaluate(predictions)
    )
    assert actual.auprc == pytest.approx(
        evaluator.setMetricName("areaUnderPR").evaluate(predictions)
    )


def test_single_class_returns_zero_precision_recall_f1_and_null_auc(spark):
    actual = evaluate(
        frame(spark, PREDICTIONS_SCHEMA, [(0, 0.5), (0, 1.0)]), []
    ).first()
    assert (actual.fp, actual.tn, actual.precision, actual.recall, actual.f1) == (
        1,
        1,
        0,
        0,
        0,
    )
    assert (actual.auroc, actual.auprc, actual.recall_at_fpr) == (None, None, None)
    assert actual.log_loss == pytest.approx((np.log(2) - np.log(1e-15)) / 2)


def test_max_fpr_is_exact_and_tied_scores_are_not_split(spark):
    scores = [
        (1, 0.9),
        *[(0, 0.8)] * 29,
        (1, 0.8),
        (1, 0.7),
        (0, 0.7),
        *[(0, 0.1)] * 70,
    ]
    actual = best_recall_within(
        frame(spark, PREDICTIONS_SCHEMA, scores), [], [0.28, 0.29]
    ).collect()
    assert [(row.max_fpr, row.threshold, row.tp, row.fp) for row in actual] == [
        (0.28, 0.9, 1, 0),
        (0.29, 0.8, 2, 29),
    ]


def test_grid_thresholds_are_inclusive_and_decision_threshold_is_exclusive(spark):
    predictions = frame(spark, PREDICTIONS_SCHEMA, [(1, 0.15), (0, 0.5)])
    grid = (
        threshold_grid(predictions, [], [15, 20]).orderBy("threshold_percent").collect()
    )
    assert [(row.tp, row.is_best) for row in grid] == [(1, True), (0, False)]
    assert confusion(predictions, []).first().asDict() == {
        "tp": 0,
        "fp": 0,
        "fn": 1,
        "tn": 1,
    }


def test_top_k_deduplicates_ids_and_breaks_ties_lexicographically(spark):
    rows = [("9", 0.7), ("10", 0.7), ("10", 0.2), ("8", 0.1), (None, 1.0)]
    scores = frame(spark, "id string, probability double", rows)
    assert list(map(tuple, top_k_by_score(scores, [], "id", 2).collect())) == [
        (1, "10", 0.7),
        (2, "9", 0.7),
    ]


def _assert_areas_close(estimates, exact):
    exact = {row.model_version: row for row in exact.collect()}
    estimates = estimates.collect()
    assert {row.model_version for row in estimates} == exact.keys()
    for row in estimates:
        truth = exact[row.model_version]
        assert (row.row_count, row.fraud_count) == (
            truth.tp + truth.fp + truth.fn + truth.tn,
            truth.tp + truth.fn,
        )
        assert (row.auroc, row.auprc) == (
            pytest.approx(truth.auroc, abs=0.002),
            pytest.approx(truth.auprc, abs=0.005),
        )


def test_approx_auc_is_accurate_on_score_log(spark, awkward_dir):
    _assert_areas_close(
        approx_curve_areas(spark, awkward_dir), evaluate_scores_job(spark, awkward_dir)
    )


def test_approx_auc_is_accurate_for_tightly_clustered_scores(spark):
    label = (rand(1) < 0.1).cast("int").alias("is_fraud")
    df = spark.range(100_000).select(lit("v").alias("model_version"), label)
    clustered_df = df.withColumn(
        "probability", 1e-9 * (10 + col("is_fraud") + randn(2))
    )
    _assert_areas_close(
        approx_auc(clustered_df, ["model_version"]),
        evaluate(clustered_df, ["model_version"]),
    )
