"""Tests for physical plans: predicate pushdown, pruning, and how often large inputs are scanned and shuffled."""

from __future__ import annotations

import re

import pytest

from riskflow.functions.times import DAY, HOUR, WEEK
from riskflow.models.boosting import TreeSettings, train
from riskflow.operators.behaviour import with_velocity
from riskflow.plans import behaviour, enrichment, evaluation, exploration
from riskflow.plans.periods import CUTOFF, split_by_date
from riskflow.plans.training import filter_trainable
from riskflow.sources.files import (
    days_predicate,
    read_period,
    read_transactions,
    overwrite_date_partitions,
    with_partition_date,
)
from tests.comparison import assert_same_rows, physical_plan


def _steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.fixture
def counted_payments(spark, awkward_dir):
    """Return the payments DataFrame and a function that reports how many times it has been evaluated."""
    payments_df = read_transactions(spark, awkward_dir)
    rows_seen = spark.sparkContext.accumulator(0)
    total_rows = payments_df.count()

    def count_rows(batches):
        for batch in batches:
            rows_seen.add(batch.num_rows)
            yield batch

    return (
        payments_df.mapInArrow(count_rows, payments_df.schema),
        lambda: rows_seen.value / total_rows,
    )


def test_cutoff_filter_and_projection_are_pushed_down(spark, tiny_dir):
    train_df, _ = split_by_date(
        filter_trainable(read_transactions(spark, tiny_dir)), CUTOFF
    )
    plan = physical_plan(train_df.select("is_fraud"))
    assert "LessThan(tx_timestamp," in plan and "In(is_fraud, [0,1])" in plan
    assert (
        "ReadSchema: struct<tx_timestamp:timestamp,transaction_amount:double,is_fraud:int>"
        in plan
    )


def test_preview_pushes_down_ingestion_time_filter(spark, tiny_dir):
    assert "GreaterThanOrEqual(ingested_at," in physical_plan(
        exploration.preview_latest_rows(spark, tiny_dir)
    )


@pytest.mark.parametrize("job", [behaviour.user_velocity, behaviour.prior_use_counts])
def test_aggregates_on_same_key_share_one_scan_and_one_shuffle(spark, tiny_dir, job):
    plan = physical_plan(job(spark, tiny_dir))
    assert (_steps(plan, "Scan"), _steps(plan, "Exchange")) == (1, 1)


def test_daily_top_risk_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"row_number\(\), 20, Partial",
        physical_plan(evaluation.daily_top_risk(spark, tiny_dir)),
    )


def test_small_dimension_tables_are_broadcast(spark, tiny_dir):
    plan = physical_plan(enrichment.enrich_with_profiles(spark, tiny_dir))
    assert (_steps(plan, "BroadcastHashJoin"), _steps(plan, "Exchange")) == (2, 0)


def test_large_dimension_tables_use_sort_merge_join(spark, tiny_dir, as_if_huge):
    assert (
        _steps(
            physical_plan(enrichment.enrich_with_profiles(spark, tiny_dir)),
            "SortMergeJoin",
        )
        == 2
    )


def test_velocity_evaluates_input_once_with_hot_keys(
    spark, awkward_dir, counted_payments, as_if_huge
):
    payments_df, get_evaluation_count = counted_payments
    windows = {"1h": HOUR, "24h": DAY, "7d": WEEK}
    with_velocity(
        payments_df, "user_id", windows, source=read_transactions(spark, awkward_dir)
    ).toArrow()
    assert get_evaluation_count() == 1


def test_training_evaluates_input_once(counted_payments):
    payments_df, get_evaluation_count = counted_payments
    train(filter_trainable(payments_df), settings=TreeSettings(tree_count=2))
    assert get_evaluation_count() == 1


def test_hot_key_carry_over_aggregates_share_one_scan(spark, awkward_dir, as_if_huge):
    assert (
        _steps(
            physical_plan(behaviour.prior_use_counts(spark, awkward_dir)),
            "Scan parquet",
        )
        == 2
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (behaviour.prior_use_counts, 4),
        (behaviour.feature_table_job, 4),
        (behaviour.shared_device_and_ip_features, 4),
    ],
)
def test_job_shares_scans_across_hot_keys(
    spark, counted_payments, as_if_huge, monkeypatch, job, scans
):
    payments_df, get_evaluation_count = counted_payments
    monkeypatch.setattr(
        behaviour,
        "read_transactions",
        lambda _, __, *columns: payments_df.select(*columns),
    )
    job(spark, "unused").toArrow()
    assert get_evaluation_count() <= scans


def test_read_period_prunes_partitions(spark, tiny_dir, tmp_path):
    overwrite_date_partitions(
        with_partition_date(read_transactions(spark, tiny_dir)), str(tmp_path)
    )
    week_df = read_period(spark, str(tmp_path), CUTOFF - WEEK, CUTOFF)
    assert re.search(
        r"PartitionFilters: .*tx_date#\d+ >= 2025-04-02.*tx_date#\d+ < 2025-04-09",
        physical_plan(week_df),
    )
    assert_same_rows(week_df, read_period(spark, tiny_dir, CUTOFF - WEEK, CUTOFF))


def test_days_predicate_is_pushed_down_as_ranges(spark, tiny_dir):
    predicate = days_predicate("scored_at", [CUTOFF, CUTOFF + DAY, CUTOFF + WEEK])
    plan = physical_plan(
        read_period(spark, tiny_dir, name="score_log").filter(predicate)
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        pushed_filters.count("GreaterThanOrEqual(scored_at,")
        == pushed_filters.count("LessThan(scored_at,")
        == 2
    )
