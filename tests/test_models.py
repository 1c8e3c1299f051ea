"""Tests for feature preprocessing and the classifiers, using synthetic data."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from riskflow.functions.times import calendar_columns
from riskflow.models import incremental
from riskflow.models.boosting import (
    UNTRAINED_MARKER,
    FraudModel,
    TrainingSet,
    TreeSettings,
    train,
)
from riskflow.models.incremental import DailyLearner
from riskflow.models.preprocessing import FeatureSpec, fit_preprocessing
from riskflow.models.tuning import (
    fit_candidates,
    fit_with_early_stopping,
    settings_grid,
)
from tests.brute_force import precision_recall_area, roc_area
from tests.comparison import assert_same_rows
from tests.datasets import payment, payments_frame

SMALL_MODEL_SETTINGS = TreeSettings(tree_count=4, max_depth=3)


def _synthetic_payments(seed: int, count: int = 3000) -> list[dict]:
    """Generate payments where large night-time amounts are labelled as fraud, with a little label noise."""
    rng, payments = random.Random(seed), []
    for i in range(count):
        row = payment(
            rng.randrange(96),
            transaction_id=str(i),
            transaction_amount=float(rng.randrange(1, 30)),
            location_country=rng.choice(["GB", "GB", "US", "Canadá", None]),
            device_type=rng.choice(["mobile", "desktop"]),
        )
        is_suspicious = row["transaction_amount"] > 22 and row["tx_timestamp"].hour < 6
        payments.append(row | {"is_fraud": int(is_suspicious or rng.random() < 0.003)})
    return payments


def _collect_feature_vectors(model: PipelineModel, df) -> list[list[float]]:
    return [
        row[0]
        for row in model.transform(df)
        .select(vector_to_array(col("features")))
        .collect()
    ]


@pytest.fixture(scope="module")
def planted(spark):
    return payments_frame(spark, _synthetic_payments(1))


@pytest.fixture(scope="module")
def unseen(spark):
    return payments_frame(spark, _synthetic_payments(2, 1000))


@pytest.fixture(scope="module")
def model(planted):
    return train(planted, settings=SMALL_MODEL_SETTINGS)


def test_preprocessing_matches_spark_ml_indexer_encoder_and_scaler(planted):
    row_id = col("transaction_id").cast("int")
    rare_country = coalesce(
        when(row_id % 100 == 0, col("transaction_id")), "location_country"
    )
    planted = planted.withColumns(
        {"transaction_amount": 9900 + row_id * 0.07, "location_country": rare_country}
    )
    categorical_cols = ["location_country", "device_type"]
    reference = Pipeline(
        stages=[
            StringIndexer(
                inputCols=categorical_cols, outputCols=["a", "b"], handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=["a", "b"], outputCols=["c", "d"]),
            VectorAssembler(
                inputCols=["transaction_amount", "tx_hour", "tx_dayofweek"],
                outputCol="e",
            ),
            StandardScaler(inputCol="e", outputCol="f"),
            VectorAssembler(inputCols=["c", "d", "f"], outputCol="features"),
        ]
    )
    df = planted.withColumns(calendar_columns())
    fitted = TrainingSet.from_rows(
        planted, settings=TreeSettings(max_training_rows=100)
    ).preprocessing
    np.testing.assert_allclose(
        _collect_feature_vectors(fitted, planted),
        _collect_feature_vectors(reference.fit(df), df),
    )


def test_preprocessing_handles_empty_null_and_unseen_categories_and_constant_features(
    spark,
):
    countries = ["", "", "\U0001f600", "Ａ", None]
    train_df = payments_frame(
        spark, [payment(location_country=c, device_type=None) for c in countries]
    )
    fitted = fit_preprocessing(train_df)
    test_df = payments_frame(
        spark,
        [payment(5, location_country=c) for c in ["", "Ａ", "\U0001f600", None, "new"]],
    )
    assert [vector[:3] for vector in _collect_feature_vectors(fitted, test_df)] == [
        [1, 0, 0],
        [0, 1, 0],
        [0, 0, 1],
        [0, 0, 0],
        [0, 0, 0],
    ]
    assert {
        tuple(vector[3:]) for vector in _collect_feature_vectors(fitted, test_df)
    } == {(0, 0, 0)}


def test_median_imputation_and_centring(spark):
    spec = FeatureSpec(
        ("merchant_id",),
        calendar=(),
        median_imputed=("transaction_amount",),
        null_is_category=True,
        centre=True,
    )
    amounts = 1.0, 2.0, 9.0, None
    df = payments_frame(
        spark,
        [payment(transaction_amount=amount, merchant_id=None) for amount in amounts],
    )
    imputed = np.array([1, 2, 9, 2])
    expected = [
        [1, value] for value in (imputed - imputed.mean()) / imputed.std(ddof=1)
    ]
    np.testing.assert_allclose(
        _collect_feature_vectors(fit_preprocessing(df, spec), df), expected
    )


def test_one_hot_encoding_rejects_high_cardinality_columns(planted):
    with pytest.raises(ValueError, match="hash them instead"):
        fit_preprocessing(
            planted, FeatureSpec(categorical=("transaction_id",), max_one_hot_slots=100)
        )


def test_model_learns_synthetic_fraud_rule(model, unseen):
    scored_pdf = model.score(unseen).toPandas()
    assert roc_area(scored_pdf.is_fraud, scored_pdf.probability) > 0.95
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    importances = model.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["transaction_amount"] + importances["tx_hour"] > 0.9


def test_random_labels_give_chance_level_auc(spark):
    rng = random.Random(3)
    rows = [
        row | {"is_fraud": int(rng.random() < 0.2)} for row in _synthetic_payments(3)
    ]
    model = train(payments_frame(spark, rows[:1500]), settings=SMALL_MODEL_SETTINGS)
    scored_pdf = model.score(payments_frame(spark, rows[1500:])).toPandas()
    assert roc_area(scored_pdf.is_fraud, scored_pdf.probability) == pytest.approx(
        0.5, abs=0.06
    )


def test_model_detects_amounts_just_below_threshold(planted):
    amount = 9800 + col("transaction_id").cast("int") / 10
    df = planted.withColumns(
        {
            "transaction_amount": amount,
            "is_fraud": amount.between(9980, 9999.99).cast("int"),
        }
    )
    scored_pdf = train(df, settings=SMALL_MODEL_SETTINGS).score(df).toPandas()
    assert roc_area(scored_pdf.is_fraud, scored_pdf.probability) > 0.99


@pytest.mark.parametrize(
    "spec",
    [
        FeatureSpec(categorical=("merchant_id", "device_type")),
        FeatureSpec(hashed=("merchant_id",)),
    ],
    ids=["one_hot", "hashed"],
)
def test_model_detects_fraud_at_low_volume_merchant(planted, spec):
    row_id = col("transaction_id").cast("int")
    is_small = row_id < 3
    is_large = (row_id >= 3) & (row_id % 2 == 0)
    merchant = when(is_small, "small").when(is_large, "large").otherwise("honest")
    is_fraud = is_small | (is_large & (col("device_type") == "mobile"))
    df = planted.withColumns(
        {"merchant_id": merchant, "is_fraud": is_fraud.cast("int")}
    )
    scored_df = train(df, spec, SMALL_MODEL_SETTINGS).score(df)
    assert scored_df.where("prediction != is_fraud").isEmpty()


def test_capped_training_set_is_sampled_per_class_and_reweighted(planted, unseen):
    training = TrainingSet.from_rows(
        planted, settings=TreeSettings(max_training_rows=600)
    )
    class_totals = (
        training.vectors.groupBy("is_fraud")
        .agg(F.count("*"), F.sum("weight"))
        .sort("is_fraud")
        .collect()
    )
    n_fraud = training.counts.frauds
    n_legit = training.counts.others
    assert training.counts.rows == 3000
    assert list(map(tuple, class_totals)) == [
        (0, 600 - n_fraud, pytest.approx(n_legit)),
        (1, n_fraud, n_fraud),
    ]
    scored_pdf = training.fit(SMALL_MODEL_SETTINGS).score(unseen).toPandas()
    assert roc_area(scored_pdf.is_fraud, scored_pdf.probability) > 0.95


def test_truncated_model_matches_model_trained_with_fewer_trees(
    planted, unseen, tmp_path
):
    two_trees, four_trees = settings_grid(
        replace(SMALL_MODEL_SETTINGS, row_share=0.7, column_share=0.7),
        tree_count=[2, 4],
    )
    training = TrainingSet.from_rows(planted, settings=two_trees)
    truncated, _ = fit_candidates(training, [two_trees, four_trees])
    truncated.save(str(tmp_path))
    loaded = FraudModel.load(str(tmp_path))
    assert (
        loaded.trees.getNumTrees,
        loaded.trees.getMaxIter(),
        loaded.trees.getMaxDepth(),
    ) == (2, 2, 3)
    assert_same_rows(loaded.score(unseen), training.fit(two_trees).score(unseen))


def test_training_is_independent_of_partitioning(model, planted, unseen):
    assert_same_rows(
        train(planted.repartition(7), settings=SMALL_MODEL_SETTINGS).score(unseen),
        model.score(unseen),
    )


def test_saved_model_round_trips_and_loads_as_pipeline_model(model, unseen, tmp_path):
    model.save(str(tmp_path))
    assert_same_rows(FraudModel.load(str(tmp_path)).score(unseen), model.score(unseen))
    transformed_df = PipelineModel.load(str(tmp_path)).transform(unseen)
    assert {"rawPrediction", "probability", "prediction"} <= set(transformed_df.columns)


@pytest.mark.parametrize(
    ("kept", "prediction"),
    [
        ("false", 0),
        ("transaction_id = '0'", 0),
        ("is_fraud = 0", 0),
        ("is_fraud = 1", 1),
    ],
)
def test_training_with_missing_class_warns_and_still_scores(
    spark, planted, tmp_path, caplog, kept, prediction
):
    nulls_df = payments_frame(
        spark, [payment(None, transaction_amount=None, location_country=None)]
    )
    model = train(planted.where(kept), settings=SMALL_MODEL_SETTINGS)
    (row,) = model.score(nulls_df).collect()
    assert not any(model.importances().values())
    assert 0 <= row.probability <= 1 and row.prediction == prediction
    model.save(str(tmp_path))
    assert (
        "untrained" in caplog.text
        and not model.is_trained
        and (tmp_path / UNTRAINED_MARKER).exists()
    )


def test_early_stopping_returns_model_from_best_round(planted, unseen):
    stump_settings = TreeSettings(tree_count=40, max_depth=1)
    model, scores = fit_with_early_stopping(
        TrainingSet.from_rows(planted), unseen, stump_settings, patience=2
    )
    best_round = int(np.argmax(scores)) + 1
    assert 1 < best_round == model.trees.getNumTrees and len(scores) == best_round + 2
    scored_pdf = model.score(unseen).toPandas()
    assert precision_recall_area(
        scored_pdf.is_fraud, scored_pdf.probability
    ) == pytest.approx(max(scores))


def test_settings_grid_varies_first_parameter_slowest():
    grid = settings_grid(max_depth=[3, 6], learning_rate=[0.1, 0.3])
    assert [(params.max_depth, params.learning_rate) for params in grid] == [
        (3, 0.1),
        (3, 0.3),
        (6, 0.1),
        (6, 0.3),
    ]


def test_daily_learner_does_not_leak_same_day_or_future_labels(
    spark, planted, tmp_path
):
    is_recent = col("ingested_at") >= payment(60)["ingested_at"]
    flipped_df = planted.withColumn(
        "is_fraud", when(is_recent, 1 - col("is_fraud")).otherwise(col("is_fraud"))
    )
    base_scores = DailyLearner(spark, str(tmp_path / "honest")).catch_up(planted)
    flipped_scores = DailyLearner(spark, str(tmp_path / "misled")).catch_up(flipped_df)
    through_first_flipped_day = col("ingested_at") < payment(60)[
        "ingested_at"
    ] + timedelta(days=1)
    assert_same_rows(
        *(
            df.where(through_first_flipped_day).drop("is_fraud")
            for df in (base_scores, flipped_scores)
        )
    )


def test_daily_learner_resumes_without_training_on_a_batch_twice(
    spark, planted, tmp_path, monkeypatch
):
    def failing_save(*args, **kwargs):
        raise InterruptedError

    learner = DailyLearner(spark, str(tmp_path / "resumed"))
    learner.catch_up(planted.where(col("ingested_at") < payment(36)["ingested_at"]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "save", failing_save)
        learner.catch_up(planted)
    assert_same_rows(
        learner.catch_up(planted),
        DailyLearner(spark, str(tmp_path / "at_once")).catch_up(planted),
    )
