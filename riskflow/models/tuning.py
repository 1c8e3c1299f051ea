"""Tree hyperparameter tuning using exact AUPRC on held-out data.

Candidates share one encoded training set, are fitted concurrently, and are all scored in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, posexplode

from riskflow.concurrency import map_concurrently
from riskflow.models.boosting import (
    DEFAULT_TREES,
    FraudModel,
    TrainingSet,
    TreeSettings,
)
from riskflow.models.preprocessing import FEATURES, STANDARD_FEATURES, FeatureSpec
from riskflow.models.quality import QualityMetrics, evaluate_predictions
from riskflow.sources.schemas import LABEL, SCORE


def settings_grid(
    base: TreeSettings = DEFAULT_TREES, **choices: Sequence[float]
) -> list[TreeSettings]:
    """Return every combination of the given hyperparameter values. The first parameter varies slowest."""
    return [
        replace(base, **dict(zip(choices, values)))
        for values in product(*choices.values())
    ]


def best_score_index(scores: Sequence[float]) -> int:
    """Return the index of the highest score, choosing the first on ties."""
    return scores.index(max(scores))


def fit_candidates(
    training_set: TrainingSet, candidates: Sequence[TreeSettings]
) -> list[FraudModel]:
    """Return one fitted model per candidate. Candidates that differ only in ``tree_count`` share one fit."""

    def get_largest_variant(candidate: TreeSettings) -> TreeSettings:
        variants = (
            other
            for other in candidates
            if replace(other, tree_count=candidate.tree_count) == candidate
        )
        return max(variants, key=lambda variant: variant.tree_count)

    settings_to_fit = list(dict.fromkeys(map(get_largest_variant, candidates)))
    models = training_set.fit_each(settings_to_fit)
    return [
        models[get_largest_variant(candidate)].first_trees(candidate.tree_count)
        for candidate in candidates
    ]


def validate_candidates(
    training_set: TrainingSet,
    validation_df: DataFrame,
    candidates: Sequence[TreeSettings],
) -> tuple[list[FraudModel], list[QualityMetrics]]:
    """Fit the candidates and return their models and validation metrics."""
    models = fit_candidates(training_set, candidates)
    metrics = evaluate_predictions(
        [training_set.score_candidates(models, validation_df)], ["candidate"]
    )
    return models, [metrics[(index,)] for index in range(len(models))]


def cross_validate(
    df: DataFrame,
    num_folds: int,
    candidates: Sequence[TreeSettings],
    spec: FeatureSpec = STANDARD_FEATURES,
) -> list[tuple[QualityMetrics, ...]]:
    """Return each candidate's metrics on each ``fold`` of a materialized DataFrame.

    Both the preprocessing and the models are fitted on the remaining folds only.
    """

    def validate_fold(fold: int) -> list[QualityMetrics]:
        training_set = TrainingSet.from_rows(
            df.filter(col("fold") != fold), spec, candidates[0]
        )
        return validate_candidates(
            training_set, df.filter(col("fold") == fold), candidates
        )[1]

    return list(
        zip(*map_concurrently(df.sparkSession, validate_fold, range(1, num_folds + 1)))
    )


def fit_with_early_stopping(
    training_set: TrainingSet,
    validation_df: DataFrame,
    settings: TreeSettings,
    patience: int,
) -> tuple[FraudModel, list[float]]:
    """Fit a model, stopping after ``patience`` rounds without a better validation score or at ``tree_count``.

    Returns the model truncated to the best round and the score of every round up to the stop. Spark cannot
    add trees to a fitted model, so all are trained in one fit on the size-limited training set. The
    validation set has no size limit, so it is scored only for rounds that are certain to be reached.
    """
    model, scores = training_set.fit(settings), []
    while len(scores) < (
        last_round := min(
            best_score_index(scores or [0]) + 1 + patience, settings.tree_count
        )
    ):
        rounds = range(len(scores) + 1, last_round + 1)
        metrics = evaluate_predictions(
            [
                _scores_by_round(
                    model.first_trees(last_round), validation_df, rounds.start
                )
            ],
            ["round_no"],
        )
        scores += [metrics[(round_no,)].tuning_score for round_no in rounds]
    return model.first_trees(best_score_index(scores) + 1), scores


def _scores_by_round(model: FraudModel, df: DataFrame, first_round: int) -> DataFrame:
    """Return the predicted probabilities after each boosting round (``round_no``), starting at ``first_round``."""
    scored_df = model.preprocessing.transform(df).select(FEATURES, LABEL)
    contributions = []
    for index, (tree, weight) in enumerate(
        zip(model.trees.trees, model.trees.treeWeights)
    ):
        scored_df = tree.transform(scored_df).withColumnRenamed(
            "prediction", f"_tree_{index}"
        )
        contributions.append(col(f"_tree_{index}") * weight)
    margins = array(*list(accumulate(contributions))[first_round - 1 :])
    probability = 1 / (1 + exp(-2 * col("_margin")))
    return scored_df.select(
        LABEL, posexplode(margins).alias("_offset", "_margin")
    ).select(
        LABEL,
        (col("_offset") + first_round).alias("round_no"),
        probability.alias(SCORE),
    )
