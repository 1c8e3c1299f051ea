"""Check that sketches, feature hashing and unsupervised scores stay within their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from riskflow.operators.rarity import with_outlier_scores
from riskflow.operators.sketches import approx_distinct
from riskflow.plans import encoding, exploration, quality
from tests.brute_force import assert_quantiles_within, roc_area
from tests.datasets import frame, read_pandas


def test_approx_distinct_counts_are_within_five_percent(spark, awkward_dir):
    pdf = read_pandas(awkward_dir)
    by_day = pdf.groupby(pdf.ingested_at.dt.date)
    exact = by_day[list(encoding.ID_COLUMNS)].nunique()
    rows = exploration.approx_distinct_ids(spark, awkward_dir).collect()
    assert {row.ingest_date: row.row_count for row in rows} == dict(by_day.size())
    for row in rows:
        assert list(row[2:]) == pytest.approx(
            list(exact.loc[row.ingest_date]), rel=0.05, abs=2
        )


def test_approx_distinct_handles_nulls_empty_strings_and_high_cardinality(spark):
    df = spark.range(300_000).select(
        lit(None).cast("string").alias("none"), lit("").alias("empty"), "id"
    )
    assert list(df.agg(*map(approx_distinct, df.columns)).first()) == [
        0,
        1,
        pytest.approx(300_000, rel=0.03),
    ]


def test_merchant_quantiles_are_observed_amounts_within_rank_error(spark, awkward_dir):
    amounts = (
        read_pandas(awkward_dir)
        .dropna(subset=["transaction_amount"])
        .groupby("merchant_id")
        .transaction_amount
    )
    rows = exploration.approx_merchant_quantiles(spark, awkward_dir).collect()
    assert {row.merchant_id: row.value_count for row in rows} == dict(amounts.size())
    for row in rows:
        assert_quantiles_within(
            amounts.get_group(row.merchant_id),
            dict(zip((0.25, 0.5, 0.75, 0.99), row[2:])),
            0.001,
        )


@pytest.mark.parametrize("relative_error", [0.0001, 0.01])
def test_count_min_never_underestimates_and_rarely_exceeds_error_bound(
    spark, awkward_dir, relative_error
):
    exact = read_pandas(awkward_dir).ip_address.value_counts()
    estimates = dict(
        exploration.sketch_ip_frequencies(spark, awkward_dir, relative_error).collect()
    )
    assert estimates.keys() == set(exact.index)
    errors = np.array([estimates[address] - count for address, count in exact.items()])
    assert errors.min() >= 0
    assert np.mean(errors <= relative_error * exact.sum()) >= 0.99


def test_id_hashes_to_same_slot_in_every_row(spark, awkward_dir):
    rows = encoding.hash_id_features(spark, awkward_dir).collect()
    assert len(rows) == len(read_pandas(awkward_dir))
    common_slots = {}
    for row in rows:
        non_null_ids = [
            (name, row[name]) for name in encoding.ID_COLUMNS if row[name] is not None
        ]
        assert row.slots == sorted(set(row.slots)) and sum(row.slot_values) == len(
            non_null_ids
        )
        for key in non_null_ids:
            common_slots[key] = common_slots.get(key, set(row.slots)) & set(row.slots)
    assert all(common_slots.values())
    used_slots = {slot for row in rows for slot in row.slots}
    assert (
        len(used_slots) >= 0.95 * 2**18 * (1 - math.exp(-len(common_slots) / 2**18))
        and max(used_slots) < 2**18
    )


def test_collision_counts_match_uniform_hashing(spark, data_dir):
    pdf = read_pandas(data_dir)
    rows = encoding.hash_collision_report(spark, data_dir).collect()
    assert len(rows) == 12
    for (
        name,
        num_slots,
        cardinality,
        used_slots,
        colliding_values,
        collision_rate,
    ) in rows:
        occupancy = 1 - math.exp(-cardinality / num_slots)
        assert (
            cardinality == pdf[name].nunique()
            and collision_rate == colliding_values / cardinality
        )
        assert used_slots == pytest.approx(
            num_slots * occupancy, abs=3 * math.sqrt(min(cardinality, num_slots))
        )
        assert colliding_values == pytest.approx(
            cardinality * occupancy, abs=5 * math.sqrt(cardinality)
        )
        assert (
            cardinality - used_slots
            <= colliding_values
            <= 2 * (cardinality - used_slots)
        )


def test_rare_combination_of_common_values_has_highest_outlier_score(spark):
    inliers = [("GB", "day")] * 200 + [("NZ", "night")] * 200
    df = frame(
        spark,
        "place string, time string",
        [*inliers, ("GB", "night"), *[(None, "day")] * 20],
    )
    scored = (
        with_outlier_scores(df, {name: col(name) for name in df.columns})
        .orderBy(desc("outlier_score"))
        .collect()
    )
    assert len(scored) == 421
    assert (scored[0].place, scored[0].time, scored[0].tail_share) == (
        "GB",
        "night",
        1 / 421,
    )
    assert (scored[1].place, scored[1].rarest_dimension, scored[-1].tail_share) == (
        None,
        "place",
        1.0,
    )


def test_outlier_scores_detect_fraud_without_labels(spark, data_dir):
    scored = quality.multivariate_outlier_scores(spark, data_dir).toArrow().to_pandas()
    pdf = read_pandas(data_dir)
    is_fraud = scored.transaction_id.isin(
        pdf[pdf.is_fraud == 1].transaction_id.dropna()
    )
    assert len(scored) == len(pdf) and np.isfinite(scored.outlier_score).all()
    assert 0.005 < scored.is_outlier.mean() <= 0.01
    assert roc_area(is_fraud, scored.outlier_score) > 0.8
