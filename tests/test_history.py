"""Efficiency tests for point-in-time user history. All payments are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest
from riskflow.operators import history
from riskflow.operators.history import PointInTimeHistory
from riskflow.streaming import history as stored_history
from tests.comparison import assert_same_rows
from tests.datasets import payment, payments_frame


def test_only_hot_keys_are_expanded_into_blocks(spark, monkeypatch):
    users = ["busy", "busy", "calm", "busy", None]
    delays = [timedelta(hours=hours) for hours in (0, 7, 30)]
    df = payments_frame(
        spark,
        [
            payment(hour, delays[hour % 3], user_id=users[hour % 5])
            for hour in range(60)
        ],
    )
    user_history = PointInTimeHistory()
    expanded_keys = set()
    original_blocks = history._blocks
    window_result = user_history.describe(df, user_history.points(df))

    def blocks_spy(ranked, key):
        expanded_keys.update(row[key] for row in ranked.collect())
        return original_blocks(ranked, key)

    monkeypatch.setattr(history, "_blocks", blocks_spy)
    monkeypatch.setattr(history, "BUSY_KEY_ROWS", 30)
    assert_same_rows(user_history.describe(df, user_history.points(df)), window_result)
    assert expanded_keys == {"busy"}


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_late_payment_loads_older_history_only_for_its_user(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(stored_history, "MAX_BROADCAST_ROWS", broadcast_rows)
    users = "late", "timely"
    earlier = payments_frame(
        spark, [payment(hour, user_id=user) for hour in (1, 2, 200) for user in users]
    )
    batch = payments_frame(
        spark,
        [payment(3, timedelta(days=9), user_id="late"), payment(210, user_id="timely")],
    )
    user_history = PointInTimeHistory()
    store = stored_history.HistoryStore(user_history, str(tmp_path))
    store.add(earlier, 0)
    store.add(batch, 1)
    loaded_history = store._near(batch, batch.select("user_id"))
    assert dict(loaded_history.groupBy("user_id").count().collect()) == {
        "late": 3,
        "timely": 2,
    }
    assert_same_rows(
        store.describe(batch, 1),
        user_history.describe(batch, user_history.points(earlier.union(batch))),
    )


def test_large_history_is_sorted_across_more_partitions(spark, monkeypatch):
    df = payments_frame(
        spark, [payment(hour, user_id=str(hour % 20)) for hour in range(100)]
    ).coalesce(1)
    user_history = PointInTimeHistory()
    expected = user_history.describe(df, user_history.points(df))
    monkeypatch.setattr(history, "WINDOW_TASK_ROWS", 10)
    actual = user_history.describe(df, user_history.points(df))
    assert actual.rdd.getNumPartitions() >= 20
    assert_same_rows(actual, expected)
