"""Check that operators that slice hot keys match brute-force results and mitigate partition skew."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, when

from riskflow.functions.times import DAY
from riskflow.operators.behaviour import with_prior_activity, with_velocity
from riskflow.operators.joins import as_of_join, lookup_join
from riskflow.operators.linking import find_connected_groups
from riskflow.operators.ordered import with_trailing_window, with_row_number
from riskflow.operators.quantiles import equal_count_edges, exact_quantiles
from riskflow.operators.running import (
    RemainingMax,
    RunningMax,
    RunningSum,
    with_running_aggregates,
)
from riskflow.operators.skew import find_slice_boundaries, with_slice
from riskflow.plans import behaviour, sql_statement
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.datasets import NOON, frame, payment, payments_frame


def _skewed_events(seed: int) -> list[tuple]:
    """Generate (id, key, position, value) rows with a hot key, a hot null key, many ties and one hot position."""
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None] * 2 + ["warm", "rare"]
    return [
        (
            event_id,
            key if (key := rng.choice(keys)) != "rare" else f"rare{rng.randrange(30)}",
            rng.choice([40, rng.randrange(-50, 150), rng.randrange(-50, 150)]),
            rng.choice([None, *range(-5, 50)]),
        )
        for event_id in range(1500)
    ]


def _events_frame(spark, events: list[tuple]) -> DataFrame:
    return frame(spark, "id int, key string, position bigint, value int", events)


def _largest_partition_share(df: DataFrame, retained_col: str) -> float:
    sizes = (
        df.select(spark_partition_id().alias("partition"), retained_col)
        .toPandas()["partition"]
        .value_counts()
    )
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize("seed", [1, 2])
def test_running_aggregates_match_brute_force(spark, at_any_size, seed):
    events = [*_skewed_events(seed), *((-i, "hot", None, 1000) for i in range(1, 100))]
    lags = [0, 1, 17, 500, None]
    aggregates = {f"sum_{lag}": RunningSum(col("value"), lag) for lag in lags}
    aggregates |= {f"max_{lag}": RunningMax(col("value"), lag) for lag in lags}
    aggregates |= {
        f"remaining_{lag}": RemainingMax(col("value") - col("position"), lag)
        for lag in (0, 9)
    }
    aggregates["alike"] = RunningSum(lit(1), 1, same=("value",))
    actual = with_running_aggregates(
        _events_frame(spark, events), ["key"], col("position"), aggregates
    ).collect()

    assert sorted(row.id for row in actual) == sorted(event[0] for event in events)
    for row in actual:
        if row.position is None:
            assert {row[name] for name in aggregates} == {None}
            continue
        key_events = [
            (pos, value)
            for _, key, pos, value in events
            if key == row.key and pos is not None
        ]
        assert row.alike == sum(
            pos < row.position and value == row.value for pos, value in key_events
        )
        key_events = [(pos, value) for pos, value in key_events if value is not None]
        for lag in lags:
            window_values = [
                value
                for pos, value in key_events
                if lag is None or pos + lag <= row.position
            ]
            assert (row[f"sum_{lag}"], row[f"max_{lag}"]) == (
                sum(window_values),
                max(window_values, default=None),
            )
        for lag in (0, 9):
            remaining = [
                value - pos for pos, value in key_events if pos + lag > row.position
            ]
            assert row[f"remaining_{lag}"] == max(remaining, default=None)


def test_negative_lag_is_rejected(spark):
    with pytest.raises(ValueError, match="negative"):
        RunningSum(lit(1), -9)


def test_prior_activity_matches_brute_force(spark, at_any_size):
    rng = random.Random(3)
    payments = [
        payment(
            rng.choice([None, 30, *range(-20, 60)]),
            transaction_id=str(i),
            user_id=rng.choice(["hot", "hot", "hot", "other", None]),
            merchant_id=rng.choice([None, *map(str, range(40))]),
            transaction_amount=rng.choice([None, *map(float, range(-300, 300))]),
        )
        for i in range(700)
    ]
    lookback = timedelta(hours=7)
    result = with_prior_activity(
        payments_frame(spark, payments), "user_id", "merchant_id", lookback
    )
    actual = {row.transaction_id: tuple(row[-4:]) for row in result.collect()}

    assert len(actual) == len(payments)
    for row in payments:
        user, event_time = row["user_id"], row["tx_timestamp"]
        expected = (None,) * 4
        if user and event_time:
            user_payments = [
                p for p in payments if p["user_id"] == user and p["tx_timestamp"]
            ]
            prior_payments = [
                p
                for p in user_payments
                if event_time - lookback <= p["tx_timestamp"] < event_time
            ]
            merchants = {p["merchant_id"] for p in prior_payments} - {None}
            amounts = [
                p["transaction_amount"]
                for p in prior_payments
                if p["transaction_amount"] is not None
            ]
            expected = (
                len(prior_payments),
                sum(amounts),
                len(merchants),
                max(amounts, default=None),
            )
        assert actual[row["transaction_id"]] == expected


def test_window_start_is_inclusive_at_microsecond_precision(spark):
    just_outside = NOON - DAY - timedelta(microseconds=1)
    payments = [
        payment(tx_timestamp=just_outside, transaction_amount=100.0),
        payment(-24, transaction_amount=10.0),
        payment(0, transaction_amount=1.0, transaction_id="now"),
    ]
    result = with_velocity(payments_frame(spark, payments), "user_id", {"day": DAY})
    assert tuple(
        result.where("transaction_id = 'now'").select("count_day", "sum_day").first()
    ) == (2, 11.0)


def test_row_number_and_trailing_window_match_native_window(spark, as_if_huge):
    df = _events_frame(spark, _skewed_events(4)).select("key", "position")

    def build_exprs(window):
        trailing_sum = F.sum("position").over(window.rowsBetween(-70, 0))
        return {"before": F.lag("position", 3).over(window), "recent": trailing_sum}

    spec = Window.partitionBy("key").orderBy("position")
    assert_same_rows(
        with_trailing_window(df, ["key"], ["position"], 70, build_exprs),
        df.withColumns(build_exprs(spec)),
    )
    assert_same_rows(
        with_row_number(df, ["key"], ["position"], "rank"),
        df.withColumn("rank", row_number().over(spec).cast("bigint")),
    )


def test_as_of_join_selects_latest_version_and_ignores_nulls(spark, at_any_size):
    events = [*_skewed_events(5), (-1, "hot", None, 0)]
    versions = [
        (key, pos, event_id) for event_id, key, pos, _ in _skewed_events(6)[:200]
    ] + [("hot", None, 999)]
    joined = as_of_join(
        _events_frame(spark, events),
        frame(spark, "key string, since bigint, version int", versions),
        ["key"],
        col("position"),
        col("since"),
        ["version"],
    ).collect()

    assert len(joined) == len(events)
    for row in joined:
        candidates = [
            v
            for v in versions
            if v[0] == row.key and None not in (row.key, row.position, v[1])
        ]
        assert (
            row.version
            == max((v for v in candidates if v[1] <= row.position), default=[None])[-1]
        )


def test_exact_quantiles_match_numpy(spark, at_any_size):
    events = _skewed_events(7)
    df = _events_frame(spark, events)
    quantiles = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.75, "most": 1.0}
    for row in exact_quantiles(df, col("position"), quantiles, ["key"]).collect():
        positions = [pos for _, key, pos, _ in events if key == row.key]
        assert list(row[1:]) == pytest.approx(
            np.quantile(positions, list(quantiles.values()))
        )
    sorted_values = sorted(event[2] for event in events)
    assert equal_count_edges(df, "position", 4) == [
        sorted_values[374],
        sorted_values[749],
        sorted_values[1124],
    ]


def test_long_chain_and_hub_each_form_one_connected_component(spark):
    users = [f"user{i:03}" for i in random.Random(8).sample(range(200), 200)]
    chain = [
        (user, f"link{i + offset}") for i, user in enumerate(users) for offset in (0, 1)
    ]
    hub = [(f"visitor{i:02}", "kiosk") for i in range(50)]
    edges = frame(
        spark,
        "user string, device string",
        [*chain, *hub, ("", None), (None, "kiosk"), (None, "link0")],
    )
    groups = (
        find_connected_groups(edges, "user", "device")
        .groupBy("group_id", "group_members", "group_shared")
        .count()
    )
    assert sorted(map(tuple, groups.collect())) == [
        ("", 1, 0, 1),
        ("user000", 200, 201, 200),
        ("visitor00", 50, 1, 50),
    ]


def test_only_hot_keys_are_sliced_and_slices_are_balanced(spark, as_if_huge):
    df = spark.range(64_000).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key"), "id"
    )
    boundaries = find_slice_boundaries(df, ["key"], [col("id")])
    sliced = with_slice(boundaries.attach(df), col("id"), boundaries.most_cuts)
    sizes = dict(
        sliced.groupBy(when(col("_cuts").isNotNull(), col("_slice"))).count().collect()
    )
    assert sizes.pop(None) == 32_000
    assert max(sizes.values()) < 4_000


@pytest.mark.parametrize(
    "flooded", [False, True], ids=["spread_in_time", "all_at_one_instant"]
)
def test_hot_key_is_distributed_across_partitions(spark, as_if_huge, flooded):
    df = spark.range(0, 40_000, numPartitions=16).select(
        (col("id") * 0).alias("key"),
        (col("id") * (0 if flooded else 1)).alias("position"),
    )
    results = [
        with_running_aggregates(
            df, ["key"], col("position"), {"added": RunningSum(lit(1), 100)}
        ),
        with_row_number(df, ["key"], ["position"], "added"),
        with_trailing_window(
            df,
            ["key"],
            ["position"],
            1,
            lambda window: {"added": F.lag("position").over(window)},
        ),
        lookup_join(df, frame(spark, "key bigint, added int", [(0, 1)]), ["key"]),
    ]
    assert max(_largest_partition_share(result, "added") for result in results) < 0.45


def _simulate_executor_loss(spark) -> None:
    """Drop every shuffle output and cached block to simulate losing all executors."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job", [behaviour.shared_device_and_ip_features, behaviour.rolling_user_average]
)
def test_result_is_correct_after_shuffle_output_loss_during_iteration(
    spark, awkward_dir, as_if_huge, job
):
    result = job(spark, awkward_dir)
    rows = result.toLocalIterator()
    rows_before_loss = list(islice(rows, 10_000))
    _simulate_executor_loss(spark)
    rows_after_loss = list(rows)

    assert len(rows_after_loss) > 10_000
    combined_df = spark.createDataFrame(
        rows_before_loss + rows_after_loss, result.schema
    )
    assert_matches_sql(combined_df, sql_statement(job.__name__), awkward_dir)
