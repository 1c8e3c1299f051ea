"""Check that large training sets yield the same trees as MLlib without densifying rows. All payments are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from threading import Lock
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from riskflow.models import histograms
from riskflow.models.boosting import (
    MAX_DENSE_VALUES_SETTING,
    FraudModel,
    TrainingSet,
    TreeSettings,
    train,
)
from riskflow.models.preprocessing import HASHED, STANDARD_FEATURES, FeatureSpec
from riskflow.models.tuning import fit_candidates, settings_grid
from riskflow.operators import splitting
from riskflow.plans import experiments
from riskflow.plans.training import BASELINE_FEATURES
from tests.comparison import assert_same_rows
from tests.datasets import payment, payments_frame

SMALL_MODEL_SETTINGS = TreeSettings(tree_count=3, max_depth=3)


@pytest.fixture(scope="module")
def payments(spark):
    rng, rows = random.Random(5), []
    for i in range(2000):
        amount = rng.randrange(-500, 3000) / 100
        merchant = rng.randrange(40)
        row = payment(
            rng.randrange(96),
            transaction_id=str(i),
            transaction_amount=amount,
            merchant_id=str(merchant),
            location_country=rng.choice(["GB", "GB", "US", None]),
            device_type=rng.choice(["mobile", "desktop"]),
        )
        risk = (
            0.1
            + 0.3 * (not -2 < amount < 22)
            + 0.4 * (merchant < 3)
            + 0.1 * (row["location_country"] == "US")
        )
        rows.append(row | {"is_fraud": int(rng.random() < risk)})
    return payments_frame(spark, rows)


@pytest.fixture(scope="module")
def payments_dir(payments, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("payments")
    payments.write.parquet(f"{data_dir}/card_transactions.parquet")
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    spark.conf.set(MAX_DENSE_VALUES_SETTING, "0")
    yield
    spark.conf.unset(MAX_DENSE_VALUES_SETTING)


@pytest.fixture
def without_dense_fits(as_if_large, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the rows were held densely")
    )


def _assert_same_trees(df, spec, settings, model_dir):
    training_set = TrainingSet.from_rows(df, spec, settings)
    replace(training_set, is_large=True).fit(settings).save(str(model_dir))
    dense_model = training_set.fit(settings)
    sparse_model = FraudModel.load(str(model_dir))
    scores = [
        model.score(df).sort("transaction_id").toPandas().probability
        for model in (sparse_model, dense_model)
    ]
    np.testing.assert_allclose(*scores, atol=1e-10)
    assert sparse_model.importances() == pytest.approx(dense_model.importances())
    assert sparse_model.trees.totalNumNodes == dense_model.trees.totalNumNodes
    assert sparse_model.trees.getMaxDepth() == settings.max_depth
    return sparse_model


def test_sparse_fit_matches_dense_fit(payments, tmp_path):
    _assert_same_trees(payments, STANDARD_FEATURES, SMALL_MODEL_SETTINGS, tmp_path)


def test_sparse_fit_matches_dense_fit_with_split_passes_and_truncated_lineage(
    payments, tmp_path, monkeypatch
):
    for name, value in {"PASS_CELLS": 1, "LINEAGE_TREES": 2, "DIRECT_TASKS": 0}.items():
        monkeypatch.setattr(histograms, name, value)
    _assert_same_trees(
        payments,
        STANDARD_FEATURES,
        replace(SMALL_MODEL_SETTINGS, min_leaf_share=0.1),
        tmp_path,
    )


def test_histogram_passes_read_plain_arrays_and_aggregate_at_most_half_below_root(
    payments, tmp_path, monkeypatch
):
    row_counts = []
    original_histograms = histograms._histograms

    def histograms_spy(blocks, *args):
        assert type(blocks.first()) is tuple
        result = original_histograms(blocks, *args)
        row_counts.append(result[:, 0, -1].sum())
        return result

    monkeypatch.setattr(histograms, "_histograms", histograms_spy)
    _assert_same_trees(
        payments, STANDARD_FEATURES, TreeSettings(tree_count=1, max_depth=4), tmp_path
    )
    assert (
        len(row_counts) == 4 and row_counts[0] == 2000 and max(row_counts[1:]) <= 1000
    )


def test_large_single_class_dataset_returns_untrained_model(
    payments, without_dense_fits
):
    model = train(payments.where("is_fraud = 0"), settings=SMALL_MODEL_SETTINGS)
    assert (
        not model.is_trained and model.score(payments).where("prediction = 1").isEmpty()
    )


def test_cross_validation_does_not_densify_large_folds(
    spark, payments_dir, without_dense_fits
):
    report = experiments.cross_validated_search(
        spark, payments_dir, tree_count=2, max_depths=[2], learning_rates=[0.3]
    )
    assert sum(row.fold_rows for row in report.collect()) == 2000


def test_hashed_features_match_dense_fit_and_empty_slots_are_not_stored(
    payments, tmp_path
):
    spec = FeatureSpec(hashed=("merchant_id",))
    assert (
        _assert_same_trees(
            payments, spec, SMALL_MODEL_SETTINGS, tmp_path
        ).importances()[HASHED]
        > 0
    )
    vectors = TrainingSet.from_rows(payments, spec).vectors
    bins = histograms.Bins([[0.5]] * len(vectors.first().features))
    blocks = histograms.binned_blocks(vectors, 2000, bins).collect()
    assert sum(block.codes.size for block in blocks) == 2000 * len(
        spec.categorical + spec.numbers + spec.hashed
    )


def test_sparse_fit_matches_dense_fit_with_one_hot_merchants_and_centred_amounts(
    payments, tmp_path
):
    assert (
        _assert_same_trees(
            payments, BASELINE_FEATURES, SMALL_MODEL_SETTINGS, tmp_path
        ).importances()["merchant_id"]
        > 0
    )


def test_distinct_rows_split_identically_without_duplicate_numbering(
    payments, monkeypatch
):
    expected = splitting.deal(payments, ["is_fraud"], lambda size: [size - 100])
    monkeypatch.setattr(
        splitting,
        "with_copy_numbers",
        lambda *_: pytest.fail("the rows were shuffled again"),
    )
    assert_same_rows(
        splitting.deal(
            payments, ["is_fraud"], lambda size: [size - 100], is_distinct=True
        ),
        expected,
    )
    assert (
        TrainingSet.from_rows(
            payments, settings=TreeSettings(max_training_rows=500)
        ).vectors.count()
        == 500
    )


def test_imbalance_strategies_encode_shared_training_data_once(
    spark, payments_dir, without_dense_fits, monkeypatch
):
    monkeypatch.setattr(
        TrainingSet, "from_rows", from_rows_spy := Mock(wraps=TrainingSet.from_rows)
    )
    cutoff = payment(72)["tx_timestamp"].date()
    report = experiments.compare_imbalance_strategies(
        spark, payments_dir, cutoff, TreeSettings(tree_count=1)
    )
    recalls = {row.strategy: row.recall for row in report.collect()}
    assert (
        from_rows_spy.call_count == 3
        and len(recalls) == 4
        and recalls["weighted"] > recalls["none"]
    )


def test_large_samples_are_not_densified(spark, payments_dir, without_dense_fits):
    cutoff = payment(72)["tx_timestamp"].date()
    settings = replace(SMALL_MODEL_SETTINGS, max_training_rows=500)
    (full_sample,) = experiments.sample_size_tradeoff(
        spark, payments_dir, cutoff, [100], settings
    ).collect()
    assert (
        full_sample.train_rows + full_sample.test_rows == 2000
        and full_sample.auroc > 0.6
    )


def test_large_fits_with_subsampling_run_sequentially(
    payments, as_if_large, monkeypatch
):
    fit_lock, original_fit = Lock(), GBTClassifier.fit

    def fit_exclusively(classifier, df):
        assert fit_lock.acquire(blocking=False)
        gbt_model = original_fit(classifier, df)
        fit_lock.release()
        return gbt_model

    monkeypatch.setattr(GBTClassifier, "fit", fit_exclusively)
    grid = settings_grid(
        SMALL_MODEL_SETTINGS, row_share=[0.7, 1.0], column_share=[0.7, 1.0]
    )
    models = fit_candidates(TrainingSet.from_rows(payments), grid)
    assert [model.trees.getSubsamplingRate() for model in models] == [
        0.7,
        0.7,
        1.0,
        1.0,
    ]
