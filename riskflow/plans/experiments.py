"""Training experiments: hyperparameter tuning, feature selection, class rebalancing and sample size."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from itertools import chain
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskflow.concurrency import map_concurrently
from riskflow.functions.arithmetic import ceil_div
from riskflow.functions.times import calendar_columns
from riskflow.models.boosting import DEFAULT_TREES, TrainingSet, TreeSettings, train
from riskflow.models.preprocessing import STANDARD_FEATURES
from riskflow.models.quality import evaluate_predictions
from riskflow.models.tuning import (
    cross_validate,
    best_score_index,
    fit_candidates,
    fit_with_early_stopping,
    settings_grid,
    validate_candidates,
)
from riskflow.operators.rebalancing import (
    ClassCounts,
    class_counts,
    oversample,
    undersample,
)
from riskflow.operators.reshape import create_report_df
from riskflow.operators.selection import top_correlated_features
from riskflow.operators.splitting import (
    deal,
    filter_split,
    stratified_folds,
    stratified_split,
)
from riskflow.plans.periods import CUTOFF
from riskflow.plans.sampling import NEGATIVES_PER_POSITIVE
from riskflow.plans.training import MODEL_COLUMNS, TEST_SHARE, filter_trainable
from riskflow.sources.files import read_period, read_transactions
from riskflow.sources.schemas import CATEGORIES, LABEL
from riskflow.workspace import job_folder, materialize


def _read_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_trainable(read_transactions(spark, data_dir, *MODEL_COLUMNS))


def _temporal_train_test_split(
    spark: SparkSession, data_dir: str, cutoff: date
) -> list[DataFrame]:
    periods = read_period(spark, data_dir, end=cutoff), read_period(
        spark, data_dir, start=cutoff
    )
    return [filter_trainable(payments).select(*MODEL_COLUMNS) for payments in periods]


def cross_validated_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_folds: int = 3,
    tree_count: int = 10,
    max_depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.1, 0.3),
) -> DataFrame:
    """Tune tree depth and learning rate by cross-validation, then refit the best model on all rows and save it."""
    folds_df = materialize(
        stratified_folds(_read_training_examples(spark, data_dir), [LABEL], num_folds)
    )
    candidates = settings_grid(
        tree_count=[tree_count],
        max_depth=sorted(max_depths),
        learning_rate=sorted(learning_rates),
    )
    cv_metrics = cross_validate(folds_df, num_folds, candidates)
    mean_scores = [
        fmean(metrics.tuning_score for metrics in fold_metrics)
        for fold_metrics in cv_metrics
    ]
    best_settings = candidates[best_score_index(mean_scores)]
    train(folds_df, settings=best_settings).save(
        f"{job_folder(spark, output_dir)}/model"
    )
    report = [
        {
            **asdict(candidate),
            "fold": fold,
            "fold_rows": metrics.rows,
            "fold_frauds": metrics.frauds,
            "auprc": metrics.tuning_score,
            "mean_auprc": mean_score,
            "is_best": candidate is best_settings,
        }
        for candidate, mean_score, fold_metrics in zip(
            candidates, mean_scores, cv_metrics
        )
        for fold, metrics in enumerate(fold_metrics, start=1)
    ]
    return create_report_df(
        spark,
        report,
        """max_depth int, learning_rate double, fold int, fold_rows bigint, fold_frauds bigint,
        auprc double, mean_auprc double, is_best boolean""",
    )


def holdout_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_counts: Sequence[int] = (5, 10),
    row_shares: Sequence[float] = (0.7, 1.0),
    column_shares: Sequence[float] = (0.7, 1.0),
    max_depth: int = 4,
) -> DataFrame:
    """Tune the tree count and row and column subsampling on a holdout set, and save the best model."""
    split_df = materialize(
        stratified_split(
            _read_training_examples(spark, data_dir),
            [LABEL],
            {"validation": TEST_SHARE},
        )
    )
    training_set = TrainingSet.from_rows(filter_split(split_df, "train"))
    candidates = settings_grid(
        max_depth=[max_depth],
        tree_count=sorted(tree_counts),
        row_share=sorted(row_shares),
        column_share=sorted(column_shares),
    )
    models, validation_metrics = validate_candidates(
        training_set, filter_split(split_df, "validation"), candidates
    )
    best_index = best_score_index(
        [metrics.tuning_score for metrics in validation_metrics]
    )
    models[best_index].save(f"{job_folder(spark, output_dir)}/model")
    report = [
        {
            **asdict(candidates[index]),
            "train_rows": training_set.counts.rows,
            "validation_rows": metrics.rows,
            "validation_frauds": metrics.frauds,
            "auprc": metrics.tuning_score,
            "is_best": index == best_index,
        }
        for index, metrics in enumerate(validation_metrics)
    ]
    return create_report_df(
        spark,
        report,
        """tree_count int, row_share double, column_share double, train_rows bigint,
        validation_rows bigint, validation_frauds bigint, auprc double, is_best boolean""",
    )


def train_with_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    max_trees: int = 30,
    patience: int = 5,
) -> DataFrame:
    """Train with early stopping on out-of-time validation AUPRC, and save the best model."""
    train_df, validation_df = _temporal_train_test_split(spark, data_dir, cutoff)
    training_set = TrainingSet.from_rows(train_df)
    model, scores = fit_with_early_stopping(
        training_set, validation_df, TreeSettings(tree_count=max_trees), patience
    )
    model.save(f"{job_folder(spark, output_dir)}/model")
    row_counts = {
        "train_rows": training_set.counts.rows,
        "validation_rows": class_counts(validation_df).rows,
    }
    report = [
        {
            "round_no": index + 1,
            **row_counts,
            "validation_auprc": score,
            "is_best": index == best_score_index(scores),
        }
        for index, score in enumerate(scores + [None] * (max_trees - len(scores)))
    ]
    schema = "round_no int, train_rows bigint, validation_rows bigint, validation_auprc double, is_best boolean"
    return create_report_df(spark, report, schema)


def select_features_by_correlation(
    spark: SparkSession, data_dir: str, num_features: int = 20
) -> DataFrame:
    """Select the numeric features and one-hot categories that are most strongly correlated with fraud."""
    examples = filter_trainable(read_transactions(spark, data_dir)).withColumns(
        calendar_columns(*STANDARD_FEATURES.calendar)
    )
    return top_correlated_features(
        examples, STANDARD_FEATURES.numbers, CATEGORIES, num_features
    )


def select_features_by_importance(
    spark: SparkSession,
    data_dir: str,
    num_features: int = 3,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Rank features by normalized split gain in a preliminary model and select the top ``num_features``."""
    gains = train(
        _read_training_examples(spark, data_dir), settings=settings
    ).importances()
    importances = {
        name: gains.get(name, 0.0)
        for name in STANDARD_FEATURES.categorical + STANDARD_FEATURES.numbers
    }
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    report = [
        {
            "feature_name": name,
            "importance": importances[name],
            "feature_rank": rank,
            "is_selected": rank <= num_features,
        }
        for rank, name in enumerate(ranking, start=1)
    ]
    return create_report_df(
        spark,
        report,
        "feature_name string, importance double, feature_rank int, is_selected boolean",
    )


def _trial_results(trials: Sequence[tuple[ClassCounts, DataFrame]]) -> list[dict]:
    """Return row counts and test metrics per trial. Metrics are omitted if the training or test set lacks a class."""
    prediction_dfs = (
        predictions.withColumn("trial", lit(index))
        for index, (_, predictions) in enumerate(trials)
    )
    metrics_by_trial = evaluate_predictions(prediction_dfs, ["trial"])
    results = []
    for index, (train_counts, _) in enumerate(trials):
        metrics = metrics_by_trial[(index,)]
        row_counts = {
            "train_rows": train_counts.rows,
            "train_frauds": train_counts.frauds,
            "test_rows": metrics.rows,
            "test_frauds": metrics.frauds,
        }
        has_both_classes = (
            train_counts.frauds and train_counts.others and metrics.auroc is not None
        )
        results.append(row_counts | asdict(metrics) if has_both_classes else row_counts)
    return results


def compare_imbalance_strategies(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Compare class weighting, undersampling, oversampling and no rebalancing on the same unmodified test set."""
    train_df, test_df = _temporal_train_test_split(spark, data_dir, cutoff)
    # Strategies that train on the same rows share one encoded training set.
    samplers = {
        ("none", "weighted"): lambda: train_df,
        ("undersampled",): lambda: undersample(
            train_df, NEGATIVES_PER_POSITIVE, seed=settings.seed
        ),
        ("oversampled",): lambda: oversample(train_df, NEGATIVES_PER_POSITIVE),
    }

    def run_trials(names: tuple[str, ...]) -> list[tuple[ClassCounts, DataFrame]]:
        training_set = TrainingSet.from_rows(samplers[names](), settings=settings)
        models = fit_candidates(
            training_set,
            [replace(settings, weigh_classes=name == "weighted") for name in names],
        )
        return [(training_set.counts, model.score(test_df)) for model in models]

    strategies = list(chain(*samplers))
    results = _trial_results(
        list(chain(*map_concurrently(spark, run_trials, samplers)))
    )
    return create_report_df(
        spark,
        [
            {"strategy": strategy, **result}
            for strategy, result in zip(strategies, results)
        ],
        """strategy string, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint,
        precision double, recall double, f1 double, auprc double, auroc double""",
    )


def sample_size_tradeoff(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    percents: Sequence[int] = (10, 30, 100),
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Compare test metrics and training time across stratified sample sizes.

    Samples are nested and used in full, ignoring ``max_training_rows``. Timings include
    preprocessing and fitting. Trials run sequentially so that their timings are comparable.
    """
    train_df, test_df = _temporal_train_test_split(spark, data_dir, cutoff)
    sorted_percents = sorted(percents)
    split_df = materialize(
        deal(
            train_df,
            [LABEL],
            lambda size: [ceil_div(size * percent, 100) for percent in sorted_percents],
            settings.seed,
        )
    )
    # Warm up with a small fit so that compilation overhead does not inflate the first sample's timing.
    train(split_df.filter(col("part") == 0), settings=replace(settings, tree_count=2))

    trials, timings = [], []
    for index, percent in enumerate(sorted_percents):
        start_time = time.perf_counter()
        sample_df = split_df.filter(col("part") <= index)
        training_set = TrainingSet.from_rows(
            sample_df, settings=replace(settings, max_training_rows=0)
        )
        model = training_set.fit(settings)
        timings.append(
            {
                "sample_percent": percent,
                "training_seconds": time.perf_counter() - start_time,
            }
        )
        trials.append((training_set.counts, model.score(test_df)))
    return create_report_df(
        spark,
        [timing | result for timing, result in zip(timings, _trial_results(trials))],
        """sample_percent int, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint,
        auprc double, auroc double, training_seconds double""",
    )
