"""Tests for the training and tuning jobs: reported counts, saved models and holdout metrics."""

from __future__ import annotations

import logging
import math
from datetime import date

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from riskflow import cli
from riskflow.models.boosting import FraudModel, TrainingSet
from riskflow.plans import experiments, training, prepend_shared_sql
from tests.brute_force import roc_area
from tests.comparison import assert_same_rows, run_sql
from tests.datasets import read_pandas

CUTOFF = pd.Timestamp("2025-04-09", tz="UTC")


def _read_trainable_payments(data_dir: str) -> pd.DataFrame:
    return (
        read_pandas(data_dir)
        .dropna(subset=["tx_timestamp", "transaction_amount"])
        .query("is_fraud in (0, 1)")
    )


@pytest.fixture(scope="module")
def examples(data_dir) -> pd.DataFrame:
    return _read_trainable_payments(data_dir)


@pytest.fixture
def forbid_training(monkeypatch):
    return lambda: monkeypatch.setattr(
        TrainingSet, "fit", lambda *_: pytest.fail("a model was trained again")
    )


def test_train_and_evaluate_job_runs_from_cli(
    spark, data_dir, examples, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "riskflow"):
        path_args = [
            "--input",
            data_dir,
            "--output",
            str(tmp_path),
            "--save-to",
            str(tmp_path / "report"),
        ]
        cli.main(["train_and_evaluate_job", *path_args, "--tree-count", "6"])
    (row,) = spark.read.parquet(str(tmp_path / "report")).collect()

    assert (row.usable_rows, row.usable_frauds) == (
        len(examples),
        examples.is_fraud.sum(),
    )
    assert row.train_rows == pytest.approx(
        0.8 * len(examples), abs=5 * math.sqrt(0.8 * 0.2 * len(examples))
    )
    assert row.train_rows + row.tp + row.fp + row.fn + row.tn == row.usable_rows
    assert row.pos_weight == (row.train_rows - row.train_frauds) / row.train_frauds
    assert row.auroc > 0.75 and row.auprc > 0.05
    assert FraudModel.load(str(tmp_path / "model")).trees.getNumTrees == 6
    assert (
        PipelineModel.load(str(tmp_path / "preprocessing")).stages[-1].getOutputCol()
        == "features"
    )
    assert "Trained 6 trees" in caplog.text


def test_csv_baseline_holds_out_20_percent_of_each_class(spark, data_dir, tmp_path):
    class_counts_sql = prepend_shared_sql(
        "SELECT count(*) FROM parsed_csv_lines WHERE reason IS NULL AND is_fraud IN (0, 1) GROUP BY is_fraud"
    )
    rows = training.csv_baseline_model_job(spark, data_dir, str(tmp_path)).collect()
    for row, count in zip(
        rows,
        sorted(run_sql(class_counts_sql, data_dir)[0].to_pylist(), reverse=True),
        strict=True,
    ):
        assert (row.support, row.train_rows) == (
            round(count / 5),
            count - round(count / 5),
        )
        assert row.recall == row.correct / row.support
    assert sum(row.predicted for row in rows) == sum(row.support for row in rows)
    assert rows[0].auroc == rows[1].auroc >= 0.6
    assert "merchant_id" in FraudModel.load(str(tmp_path / "model")).importances()


def test_batch_scoring_scores_all_payments_on_or_after_cutoff(
    spark, data_dir, tmp_path, forbid_training
):
    scored_df = training.batch_scoring_job(spark, data_dir, str(tmp_path)).toPandas()
    assert len(scored_df) == (read_pandas(data_dir).tx_timestamp >= CUTOFF).sum()
    assert (
        scored_df.transaction_amount.isna().any()
        and scored_df.probability.between(0, 1).all()
    )
    assert roc_area(scored_df.is_fraud, scored_df.probability) > 0.75

    forbid_training()
    rescored_df = training.score_with_saved_model(
        spark, data_dir, str(tmp_path), str(tmp_path / "model")
    ).toPandas()
    assert sorted(rescored_df.probability) == sorted(scored_df.probability)


def test_weekly_retraining_is_point_in_time_correct(
    spark, data_dir, examples, tmp_path, forbid_training
):
    weeks = [date(2025, 3, 31), date(2025, 4, 7)]
    scored_df = training.weekly_retraining(spark, data_dir, str(tmp_path), weeks)
    by_week = scored_df.toPandas().groupby("week_start")
    assert list(by_week.groups) == weeks
    for week, rows in by_week:
        start = pd.Timestamp(week, tz="UTC")
        assert set(rows.train_rows) == {
            ((examples.tx_timestamp < start) & (examples.ingested_at < start)).sum()
        }
        assert (
            len(rows)
            == examples.tx_timestamp.between(
                start, start + pd.Timedelta(days=7), "left"
            ).sum()
        )
        assert roc_area(rows.is_fraud, rows.probability) > 0.7

    forbid_training()
    assert_same_rows(
        training.weekly_retraining(spark, data_dir, str(tmp_path), weeks), scored_df
    )


def test_each_day_is_scored_by_model_trained_on_all_prior_days(
    spark, data_dir, examples
):
    scored_df = training.incremental_model_update(spark, data_dir).toPandas()
    daily_counts = examples.groupby(examples.ingested_at.dt.date).size()
    assert dict(scored_df.groupby("load_date").size()) == dict(daily_counts)
    assert (
        scored_df.rows_learned
        == scored_df.load_date.map(daily_counts.cumsum() - daily_counts)
    ).all()
    assert (scored_df.probability.isna() == (scored_df.rows_learned == 0)).all()
    recent_df = scored_df[scored_df.load_date >= CUTOFF.date()]
    assert roc_area(recent_df.is_fraud, recent_df.probability) > 0.75


def test_cross_validation_reuses_stratified_folds_and_saves_best_model(
    spark, data_dir, examples, tmp_path
):
    report = experiments.cross_validated_search(
        spark, data_dir, str(tmp_path), tree_count=3
    ).toPandas()
    candidates = report.groupby(["max_depth", "learning_rate"])
    assert (
        len(report) == 12
        and len(report[["fold", "fold_rows", "fold_frauds"]].drop_duplicates()) == 3
    )
    assert set(candidates.fold_rows.sum()) == {len(examples)}
    assert report.fold_frauds.max() - report.fold_frauds.min() <= 1
    assert list(report.mean_auprc) == pytest.approx(
        list(candidates.auprc.transform("mean"))
    )

    gbt_model = FraudModel.load(str(tmp_path / "model")).trees
    best_params = candidates.auprc.mean().idxmax()
    assert (gbt_model.getMaxDepth(), gbt_model.getStepSize()) == best_params
    assert (
        list(report.index[report.is_best]) == list(candidates.groups[best_params])
        and report.mean_auprc.max() > 0.05
    )


def test_holdout_search_saves_best_model(spark, data_dir, examples, tmp_path):
    report = experiments.holdout_search(spark, data_dir, str(tmp_path)).toPandas()
    holdout_counts = examples.is_fraud.value_counts() // 5
    assert len(report) == 8 and set(report.train_rows + report.validation_rows) == {
        len(examples)
    }
    assert set(zip(report.validation_rows, report.validation_frauds)) == {
        (holdout_counts.sum(), holdout_counts[1])
    }
    (best_row,) = report[report.is_best].itertuples()
    gbt_model = FraudModel.load(str(tmp_path / "model")).trees
    assert best_row.auprc == report.auprc.max() > 0.05
    assert (gbt_model.getNumTrees, gbt_model.getSubsamplingRate()) == (
        best_row.tree_count,
        best_row.row_share,
    )


def test_early_stopping_reports_no_metrics_after_stopping_round(
    spark, data_dir, examples, tmp_path
):
    report = (
        experiments.train_with_early_stopping(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("round_no")
    )
    best_round = report.validation_auprc.idxmax()
    assert list(report.index) == list(range(1, 31)) and list(
        report.index[report.is_best]
    ) == [best_round]
    assert list(report.validation_auprc.dropna().index) == list(
        range(1, min(30, best_round + 5) + 1)
    )
    assert report.validation_auprc.max() >= 0.05
    assert set(report.validation_rows) == {(examples.tx_timestamp >= CUTOFF).sum()}
    assert FraudModel.load(str(tmp_path / "model")).trees.getNumTrees == best_round


def test_feature_selection_includes_amount_and_hour(spark, data_dir):
    report = (
        experiments.select_features_by_importance(spark, data_dir)
        .toPandas()
        .sort_values("feature_rank")
    )
    assert (
        report.importance.sum() == pytest.approx(1)
        and report.importance.is_monotonic_decreasing
    )
    assert list(report.is_selected) == [True] * 3 + [False] * 2
    assert {"transaction_amount", "tx_hour"} <= set(
        report.feature_name[report.is_selected]
    )
    feature_ranks = dict(zip(report.feature_name, report.feature_rank))
    assert (
        max(feature_ranks["transaction_amount"], feature_ranks["tx_hour"])
        < feature_ranks["tx_dayofweek"]
    )


def test_imbalance_strategies_resample_only_training_rows(spark, data_dir, examples):
    non_fraud_count, fraud_count = examples[
        examples.tx_timestamp < CUTOFF
    ].is_fraud.value_counts()
    oversampling_factor = non_fraud_count // (10 * fraud_count)
    rows = experiments.compare_imbalance_strategies(spark, data_dir).collect()
    assert {row.strategy: (row.train_rows, row.train_frauds) for row in rows} == {
        "none": (non_fraud_count + fraud_count, fraud_count),
        "weighted": (non_fraud_count + fraud_count, fraud_count),
        "undersampled": (11 * fraud_count, fraud_count),
        "oversampled": (
            non_fraud_count + oversampling_factor * fraud_count,
            oversampling_factor * fraud_count,
        ),
    }
    assert {row.test_rows for row in rows} == {
        len(examples) - non_fraud_count - fraud_count
    }
    assert min(row.auroc for row in rows if row.strategy != "none") > 0.75


def test_stratified_sample_sizes_are_rounded_up_per_class(spark, large_dir):
    examples = _read_trainable_payments(large_dir)
    class_counts = examples[examples.tx_timestamp < CUTOFF].is_fraud.value_counts()
    rows = experiments.sample_size_tradeoff(spark, large_dir).collect()
    assert [row.sample_percent for row in rows] == [10, 30, 100]
    for row in rows:
        non_fraud_count, fraud_count = (
            math.ceil(count * row.sample_percent / 100) for count in class_counts
        )
        assert (row.train_rows, row.train_frauds) == (
            non_fraud_count + fraud_count,
            fraud_count,
        ) and row.training_seconds > 0
    assert rows[-1].auroc > 0.75 and min(row.auroc for row in rows) >= 0.65
