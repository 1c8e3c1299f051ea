from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, when

from riskflow.operators import reshape
from riskflow.operators.neighbours import nearest_neighbours
from riskflow.operators.rebalancing import (
    ClassCounts,
    oversample,
    generate_smote_samples,
    undersample,
)
from riskflow.operators.splitting import (
    random_split,
    stratified_folds,
    stratified_sample,
    stratified_split,
)
from riskflow.plans import sampling
from riskflow.sources.files import read_transactions
from tests.comparison import assert_same_rows
from tests.datasets import frame, read_pandas


def _count_per_day(pdf: pd.DataFrame, *group_cols: str) -> pd.Series:
    day = pdf.tx_timestamp.dt.strftime("%F").fillna("none")
    return pdf.groupby([day, *(pdf[name].astype(str) for name in group_cols)]).size()


def test_three_way_split_is_exact_complete_and_uniform_over_time(
    spark, awkward_dir, tmp_path
):
    split_df = sampling.stratified_three_way_split(spark, awkward_dir, str(tmp_path))
    labelled_df = read_transactions(spark, awkward_dir, *split_df.columns[:-1]).where(
        "is_fraud IN (0, 1)"
    )
    assert_same_rows(split_df.drop("split_name"), labelled_df)
    assert len(list((tmp_path / "splits").glob("split_name=*"))) == 3

    for _, class_pdf in split_df.toArrow().to_pandas().groupby("is_fraud"):
        holdout_size = len(class_pdf) // 5
        daily_counts = _count_per_day(class_pdf)
        sizes = dict(class_pdf.split_name.value_counts())
        assert sizes == {
            "test": holdout_size,
            "validation": holdout_size,
            "train": len(class_pdf) - 2 * holdout_size,
        }
        for _, subset in class_pdf.groupby("split_name"):
            deviation = (
                _count_per_day(subset)
                .sub(daily_counts * len(subset) / len(class_pdf), fill_value=0)
                .abs()
            )
            assert (deviation <= 3 * np.sqrt(daily_counts) + 1).all()


@pytest.mark.parametrize(
    "choose",
    [
        lambda df: stratified_split(df, ["is_fraud"], {"test": 0.3}),
        lambda df: stratified_sample(df.union(df), ["location_country"], 0.1),
        lambda df: undersample(df, 10),
        lambda df: random_split(df, {"train": 0.8, "test": 0.2}),
    ],
    ids=["stratified_split", "sample_of_copies", "undersample", "random_split"],
)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, tiny_dir, choose):
    df = read_transactions(spark, tiny_dir)
    assert_same_rows(
        choose(df),
        choose(df.repartition(5, "merchant_id").sortWithinPartitions("ip_address")),
    )


def test_random_split_is_complete_and_keeps_duplicates_together(spark, data_dir):
    split_df = sampling.random_train_test_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("split_name"),
        read_transactions(spark, data_dir, *split_df.columns[:-1]),
    )
    pdf = split_df.toArrow().to_pandas()
    assert (pdf.split_name == "test").mean() == pytest.approx(0.2, abs=0.015)
    assert (
        pdf.duplicated().sum() == pdf.drop(columns="split_name").duplicated().sum() > 0
    )


def test_duplicates_are_sampled_individually_without_affecting_other_strata(spark):
    distinct_rows = [("plain", i) for i in range(500)]
    skewed_rows = [(None, min(i, 500)) for i in range(1000)]
    baseline_df, combined_df = (
        stratified_split(
            frame(spark, "stratum string, id int", rows), ["stratum"], {"test": 0.2}
        )
        for rows in (distinct_rows, distinct_rows + skewed_rows)
    )
    assert_same_rows(combined_df.where("stratum = 'plain'"), baseline_df)
    assert combined_df.where(
        "id = 500 AND split_name = 'test'"
    ).count() == pytest.approx(100, abs=25)


@pytest.mark.parametrize(("copies", "groups"), [(16, 40), (150, 4), (50_000, 1)])
def test_duplicate_groups_of_any_size_are_sampled_proportionally(spark, copies, groups):
    value = when(col("id") < copies * groups, -1 - col("id") % groups).otherwise(
        col("id")
    )
    df = spark.range(copies * groups + 100_000).select(
        lit(0).alias("stratum"), value.alias("value")
    )
    sample_counts = dict(
        stratified_sample(df, ["stratum"], 0.1)
        .where("value < 0")
        .groupBy("value")
        .count()
        .collect()
    )
    counts = np.array([sample_counts.get(-1 - group, 0) for group in range(groups)])
    assert (abs(counts - copies / 10) <= 5 * math.sqrt(copies / 10) + 2).all()
    assert counts.sum() == pytest.approx(
        copies * groups / 10, abs=4 * math.sqrt(copies * groups / 10)
    )


def test_remainder_rows_are_assigned_to_lowest_numbered_folds(spark):
    df = frame(
        spark,
        "label int, id int",
        [(0, n) for n in range(11)] + [(1, 0), (None, 0), (None, 0)],
    )
    sizes = (
        stratified_folds(df, ["label"], 3).groupBy("label", "fold").count().collect()
    )
    assert set(map(tuple, sizes)) == {
        (0, 1, 4),
        (0, 2, 4),
        (0, 3, 3),
        (1, 1, 1),
        (None, 1, 1),
        (None, 2, 1),
    }


def test_representative_sample_keeps_every_stratum(spark, data_dir):
    sample_df = sampling.representative_sample(spark, data_dir)
    df = read_transactions(spark, data_dir, *sample_df.columns[:-1])
    strata = ["is_fraud", "location_country"]
    assert sample_df.drop("sample_weight").exceptAll(df).isEmpty()
    assert_same_rows(
        sample_df.groupBy(strata).agg(
            F.count("*").alias("drawn"), F.sum("sample_weight").alias("size")
        ),
        df.groupBy(strata).agg(
            ceil(F.count("*") / 10).alias("drawn"),
            F.count("*").cast("double").alias("size"),
        ),
    )


def test_undersampling_keeps_all_fraud_and_samples_majority_uniformly(
    spark, awkward_dir
):
    result_df = sampling.undersample_majority(spark, awkward_dir)
    assert result_df.exceptAll(
        read_transactions(spark, awkward_dir, *result_df.columns)
    ).isEmpty()

    sample = result_df.toArrow().to_pandas()
    source = read_pandas(awkward_dir)
    n_fraud = (source.is_fraud == 1).sum()
    majority = source[source.is_fraud == 0]
    assert dict(sample.is_fraud.value_counts()) == {1: n_fraud, 0: 10 * n_fraud}
    expected = _count_per_day(majority) * 10 * n_fraud / len(majority)
    assert (
        _count_per_day(sample[sample.is_fraud == 0]).sub(expected, fill_value=0).abs()
        <= 5 * np.sqrt(expected) + 2
    ).all()


def test_rebalancing_without_fraud_rows(spark):
    df = frame(spark, "is_fraud int", [(0,)] * 3)
    assert ClassCounts(frauds=0, others=3).fraud_weight == 1.0
    assert undersample(df, 10).isEmpty()
    assert [row.copy_no for row in oversample(df, 10).collect()] == [1, 1, 1]


def test_repeat_rows_numbers_copies_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COPIES_PER_CHUNK", 4)
    repeated_df = reshape.repeat_rows(
        frame(spark, "id int", [(7,), (7,)]), 10, "copy_no"
    )
    assert sorted(row.copy_no for row in repeated_df.collect()) == sorted(
        [*range(1, 11)] * 2
    )


@pytest.mark.parametrize(
    ("count", "hours", "days"), [(4, 24, 7), (150, 24, 7), (900, 3, 1)]
)
def test_nearest_neighbours_match_brute_force(spark, at_any_size, count, hours, days):
    rng = random.Random(count)
    amounts = (round(rng.lognormvariate(3, 1), 1) for _ in range(count))
    points = sorted(
        {(amount, rng.randrange(hours), rng.randrange(days)) for amount in amounts}
    )
    knn_df = nearest_neighbours(
        frame(spark, "amount double, hour int, day int", points),
        "amount",
        ["hour", "day"],
        5,
    )
    scales = np.where((stddevs := np.std(points, axis=0, ddof=1)) > 0, stddevs, 1)

    def compute_distances(point, others):
        return sorted(np.linalg.norm((np.array(others) - point) / scales, axis=1))

    rows = knn_df.collect()
    assert sorted(tuple(row.point) for row in rows) == points
    for row in rows:
        assert set(map(tuple, row.neighbours)) <= set(points)
        assert compute_distances(row.point, row.neighbours) == pytest.approx(
            compute_distances(row.point, points)[1:6]
        )


def test_smote_interpolates_between_real_fraud_neighbours(spark, data_dir):
    fraud_pdf = (
        read_pandas(data_dir)
        .query("is_fraud == 1")
        .dropna(subset=["tx_timestamp", "transaction_amount"])
    )
    timestamps = fraud_pdf.tx_timestamp.dt
    points = set(
        zip(
            fraud_pdf.transaction_amount,
            timestamps.hour,
            (timestamps.weekday + 1) % 7 + 1,
        )
    )
    rows = sampling.synthesize_minority(spark, data_dir).collect()

    assert sorted(row[:4] for row in rows) == sorted(
        (*point, copy_no) for point in points for copy_no in (1, 2)
    )
    for row in rows:
        base = np.array(row[:3])
        neighbour = np.array(row[4:7])
        assert row[4:7] in points - {row[:3]} and 0 <= row.gap < 1
        assert row[8:] == pytest.approx(base + row.gap * (neighbour - base))
    assert np.mean([row.gap for row in rows]) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(rows))
    )


def test_smote_returns_no_samples_for_single_distinct_point(spark):
    df = frame(spark, "amount double, hour int", [(1.0, 3), (1.0, 3), (None, 4)])
    assert generate_smote_samples(df, "amount", ["hour"], per_point=2).isEmpty()
