"""Check that incremental jobs match a full recompute, regardless of how rows arrive between runs."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from riskflow.plans.behaviour import refresh_merchant_daily_summary
from riskflow.plans.training import incremental_model_update
from riskflow.sources.arrivals import new_arrival_days
from tests.comparison import assert_same_rows
from tests.datasets import add_file, payment


@pytest.fixture(scope="module")
def deliveries(tiny_dir):
    """Return three input batches: one ending partway through a day, the remaining rows, and late-arriving rows."""
    table = pq.read_table(f"{tiny_dir}/card_transactions.parquet").sort_by(
        "ingested_at"
    )
    return [table.take([*range(500), *range(600, 1700)]), table[1700:], table[500:600]]


def test_incremental_model_update_reprocesses_days_with_new_rows(
    spark, tiny_dir, deliveries, tmp_path
):
    for batch in deliveries:
        data_dir = add_file(tmp_path, "card_transactions", batch)
        result = incremental_model_update(spark, data_dir, str(tmp_path / "output"))
    assert_same_rows(result, incremental_model_update(spark, tiny_dir))


def test_files_are_marked_processed_only_after_successful_run(spark, tmp_path):
    data_dir = add_file(tmp_path, "card_transactions", [payment(0)])
    checkpoint_path = str(tmp_path / "ledger")
    with pytest.raises(InterruptedError), new_arrival_days(
        spark, data_dir, checkpoint_path
    ):
        raise InterruptedError
    with new_arrival_days(spark, data_dir, checkpoint_path) as days:
        assert days == [date(2025, 4, 1)]
        add_file(tmp_path, "card_transactions", [payment(48)])
    with new_arrival_days(spark, data_dir, checkpoint_path) as days:
        assert days == [date(2025, 4, 3)]
