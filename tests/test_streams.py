"""Streaming jobs match batch results across micro-batch boundaries and restarts, and keep their state bounded."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskflow.operators.enrichment import with_profiles
from riskflow.plans import sql_statement, streams
from riskflow.plans.training import score_with_saved_model
from riskflow.sources.files import read_table, read_transactions
from riskflow.streaming import sinks
from riskflow.streaming.sources import BATCH_ROWS_SETTING, stream_table
from riskflow.streaming.stateful import PriorVelocity
from tests.brute_force import assert_quantiles_within
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.datasets import add_file, payment, payments_frame, read_pandas

DAY = timedelta(days=1)
INSTANT = timedelta(microseconds=1)

UNTIMELY_PAYMENTS = [
    payment(None),
    payment(1, late_by=DAY + INSTANT),
    payment(100_000, late_by=-timedelta(hours=99_990)),
]
# One payment every six hours for ten days. A duplicate and a copy with a new ID both arrive exactly one day late.
TIMELY_PAYMENTS = [
    payment(hours, late_by=late_by, transaction_id=transaction_id)
    for hours in range(0, 240, 6)
    for late_by, transaction_id in (
        (timedelta(0), "first"),
        (DAY, "first"),
        (DAY, "twin"),
    )
]


def _run_incrementally(job, spark, source_dir: str, table: str, work_dir: Path):
    """Run a job three times, appending another third of the input table before each run."""
    for name in ("user_profiles", "merchants"):
        add_file(work_dir, name, pq.read_table(f"{source_dir}/{name}.parquet"))
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    for part in range(3):
        add_file(work_dir, table, rows.take(list(range(part, rows.num_rows, 3))))
        result = _run_with_crash_recovery(job, spark, work_dir)
    return result


def _run_with_crash_recovery(job, spark, work_dir: Path):
    try:
        return job(spark, str(work_dir), str(work_dir / "output"))
    except StreamingQueryException as exc:
        assert "simulated crash" in str(exc)
        return job(spark, str(work_dir), str(work_dir / "output"))


@pytest.fixture(autouse=True)
def small_ordered_batches(spark):
    """Lower the batch size so that the small test datasets span several micro-batches."""
    spark.conf.set(BATCH_ROWS_SETTING, str(len(TIMELY_PAYMENTS) // 3))
    yield
    spark.conf.unset(BATCH_ROWS_SETTING)


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail once after batch 1 is processed but before Spark commits it, forcing a replay."""
    crashed_batch_ids = []

    def crashing_sink(stream, path, handle, mode="append"):
        def handle_then_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise RuntimeError("simulated crash")

        return sinks.for_each_batch(stream, path, handle_then_crash, mode)

    monkeypatch.setattr(streams, "for_each_batch", crashing_sink)
    yield
    assert crashed_batch_ids


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_enrich, "card_transactions"),
        (streams.stream_user_hourly_velocity, "card_transactions"),
        (streams.stream_performance_monitor, "score_log"),
    ],
)
def test_batch_replay_is_idempotent(
    spark, tiny_dir, tmp_path, crash_after_second_batch, job, table
):
    result = _run_incrementally(job, spark, tiny_dir, table, tmp_path)
    assert_matches_sql(result, sql_statement(job.__name__), tiny_dir)


@pytest.mark.parametrize(
    ("partition_hours", "rewritten"),
    [(1, "period=2025-04-01T19"), (6, "period=2025-04-01T18")],
)
def test_late_payment_rewrites_only_its_partition(
    spark, tmp_path, partition_hours, rewritten
):
    table_dir = tmp_path / "output" / "user_hourly"
    for hours in ([0, 7, 8, 13], [7.5]):
        files_before = set(table_dir.glob("period=*/part-*"))
        data_dir = add_file(
            tmp_path, "card_transactions", [payment(hour) for hour in hours]
        )
        totals_df = streams.stream_user_hourly_velocity(
            spark, data_dir, str(table_dir.parent), None, partition_hours
        )
    assert {
        file.parent.name
        for file in files_before ^ set(table_dir.glob("period=*/part-*"))
    } == {rewritten}
    assert [row.tx_count for row in totals_df.sort("window_start").collect()] == [
        1,
        2,
        1,
        1,
    ]


def test_json_lines_are_either_accepted_or_quarantined(
    spark, tiny_dir, tmp_path, crash_after_second_batch
):
    accepted_df = _run_incrementally(
        streams.stream_ingest_json_feed, spark, tiny_dir, "json_feed_lines", tmp_path
    )
    assert_matches_sql(accepted_df, sql_statement("stream_ingest_json_feed"), tiny_dir)
    lines_df = read_table(spark, tiny_dir, "json_feed_lines").where("raw_line <> ''")
    quarantine_df = spark.read.parquet(str(tmp_path / "output" / "quarantine")).drop(
        "reason", "batch"
    )
    assert_same_rows(quarantine_df, lines_df.join(accepted_df, "line_id", "left_anti"))


def test_daily_quantiles_survive_restarts(
    spark, awkward_dir, tmp_path, crash_after_second_batch
):
    quantiles_df = _run_incrementally(
        streams.stream_amount_quantiles,
        spark,
        awkward_dir,
        "card_transactions",
        tmp_path,
    )
    rows = quantiles_df.collect()
    transactions = read_pandas(awkward_dir).dropna(
        subset=["tx_timestamp", "transaction_amount"]
    )
    amounts_by_day = transactions.groupby(
        transactions.tx_timestamp.dt.date
    ).transaction_amount
    assert {row.tx_date: row.value_count for row in rows} == dict(amounts_by_day.size())
    for row in rows:
        assert_quantiles_within(
            amounts_by_day.get_group(row.tx_date),
            {0.5: row.p50, 0.9: row.p90, 0.99: row.p99},
            0.005,
        )


def test_streaming_scores_match_batch_scores_for_same_model(spark, tiny_dir, tmp_path):
    streamed_df = _run_incrementally(
        streams.stream_scoring_job, spark, tiny_dir, "card_transactions", tmp_path
    )
    model_dir = str(tmp_path / "output" / "model")
    assert_same_rows(
        streamed_df, score_with_saved_model(spark, tiny_dir, str(tmp_path), model_dir)
    )


def test_enrichment_supports_stream_static_join(spark, tiny_dir, tmp_path):
    static_dfs = read_table(spark, tiny_dir, "user_profiles"), read_table(
        spark, tiny_dir, "merchants"
    )
    stream_df = with_profiles(
        stream_table(spark, tiny_dir, "card_transactions"), *static_dfs
    )
    sinks.run_stream(sinks.parquet_append_writer(stream_df, str(tmp_path / "table")))
    batch_df = with_profiles(read_transactions(spark, tiny_dir), *static_dfs)
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")), batch_df)


def test_deduplication_keeps_rows_at_lateness_limit_and_evicts_old_state(
    spark, tmp_path, crash_after_second_batch
):
    data_dir = add_file(
        tmp_path, "card_transactions", TIMELY_PAYMENTS + UNTIMELY_PAYMENTS
    )
    deduplicated_df = _run_with_crash_recovery(
        streams.stream_deduplicate, spark, tmp_path
    )
    assert_matches_sql(deduplicated_df, sql_statement("stream_deduplicate"), data_dir)
    untimely_df = spark.read.parquet(str(tmp_path / "output" / "untimely")).drop(
        "batch"
    )
    assert_same_rows(
        untimely_df,
        payments_frame(spark, UNTIMELY_PAYMENTS).withColumn("reason", lit("untimely")),
    )
    assert (
        spark.read.format("statestore")
        .load(str(tmp_path / "output" / "records_progress"))
        .count()
        <= 10
    )
    assert_same_rows(
        streams.stream_deduplicate(spark, data_dir, str(tmp_path / "output")),
        deduplicated_df,
    )


def test_deduplication_restores_state_and_reads_new_files_on_restart(spark, tmp_path):
    first = payment(0)
    other = payment(1, transaction_id="other")
    for new_rows in ([first, first], [payment(0, late_by=DAY), other]):
        data_dir = add_file(tmp_path, "card_transactions", new_rows)
        deduplicated_df = streams.stream_deduplicate(
            spark, data_dir, str(tmp_path / "output")
        )
    assert_same_rows(
        deduplicated_df, payments_frame(spark, [first, other]).drop("ingested_at")
    )


def test_sliding_velocity_includes_open_windows_and_evicts_closed_windows(
    spark, tmp_path, crash_after_second_batch
):
    data_dir = add_file(
        tmp_path, "card_transactions", TIMELY_PAYMENTS + UNTIMELY_PAYMENTS
    )
    windows_df = _run_with_crash_recovery(
        streams.stream_merchant_sliding_velocity, spark, tmp_path
    )
    assert_matches_sql(
        windows_df, sql_statement("stream_merchant_sliding_velocity"), data_dir
    )
    assert windows_df.agg(F.sum("tx_count")).first()[0] == 4 * len(TIMELY_PAYMENTS)
    assert (
        spark.read.format("statestore")
        .load(str(tmp_path / "output" / "merchant_windows_progress"))
        .count()
        <= 20
    )


def test_prior_velocity_counts_late_events_and_evicts_expired_history(
    spark, tmp_path, crash_after_second_batch
):
    data_dir = add_file(
        tmp_path, "card_transactions", TIMELY_PAYMENTS + UNTIMELY_PAYMENTS
    )
    velocity_df = _run_with_crash_recovery(
        streams.stream_prior_velocity, spark, tmp_path
    )
    assert_matches_sql(velocity_df, sql_statement("stream_prior_velocity"), data_dir)
    for buffer_dir in (tmp_path / "output" / "velocity").glob("buffer_*"):
        assert spark.read.parquet(str(buffer_dir)).count() < len(TIMELY_PAYMENTS) / 4


def test_prior_velocity_stores_each_row_once_and_reuses_expired_buffers(
    spark, tmp_path
):
    columns = [
        "transaction_id",
        "user_id",
        "tx_timestamp",
        "transaction_amount",
        "ingested_at",
    ]
    batch_rows = [
        [payment(hours), payment(hours - 24, late_by=DAY)]
        for hours in (0, 20, 44, 100, 101)
    ]
    batches = [
        payments_frame(spark, rows).select(*columns)
        for rows in (*batch_rows[:2], [], *batch_rows[2:])
    ]
    velocity_dir = tmp_path / "velocity"
    velocity = PriorVelocity(
        spark, str(velocity_dir), batches[0].schema, "user_id", {"24h": DAY}
    )
    for batch_id, batch_df in enumerate(batches):
        files_before = set(velocity_dir.glob("buffer_*/part-*"))
        velocity.process(batch_df, batch_id)
        new_files = set(velocity_dir.glob("buffer_*/part-*")) - files_before
        assert (
            sum(pq.read_metadata(file).num_rows for file in new_files)
            == batch_df.count()
        )
    assert len(list(velocity_dir.glob("buffer_*"))) < len(batches)
    data_dir = add_file(
        tmp_path, "card_transactions", [row for rows in batch_rows for row in rows]
    )
    assert_matches_sql(
        velocity.read().drop("ingested_at"),
        sql_statement("stream_prior_velocity"),
        data_dir,
    )


@pytest.mark.parametrize(
    ("job", "payments_in"),
    [
        (streams.stream_deduplicate, "count(*)"),
        (streams.stream_merchant_sliding_velocity, "sum(tx_count) / 4"),
        (streams.stream_prior_velocity, "count(*)"),
    ],
)
def test_late_file_rows_are_either_processed_or_quarantined(
    spark, tmp_path, job, payments_in
):
    for hours in ([0, 100], [50, 75.9, 76, 99]):
        data_dir = add_file(
            tmp_path, "card_transactions", [payment(hour) for hour in hours]
        )
        result = job(spark, data_dir, str(tmp_path / "output"), files_in_order=True)
    untimely_df = spark.read.parquet(str(tmp_path / "output" / "untimely")).drop(
        "batch"
    )
    expected_df = payments_frame(spark, [payment(50), payment(75.9)]).withColumn(
        "reason", lit("overtaken")
    )
    assert_same_rows(untimely_df, expected_df)
    assert result.selectExpr(payments_in).first()[0] == 4
    assert not list((tmp_path / "output" / "queue").rglob("part-*"))


def test_processing_time_trigger_ingests_files_until_stopped(spark, tmp_path):
    data_dir = add_file(tmp_path, "card_transactions", [payment(0)])
    output_dir = tmp_path / "output"

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (output_dir / "queue_progress" / "commits" / str(batch_id)).exists():
            assert not job_future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            streams.stream_deduplicate,
            spark,
            data_dir,
            str(output_dir),
            trigger_seconds=0.5,
        )
        try:
            wait_for_batch(0)
            next_batch_df = payments_frame(spark, [payment(0), payment(1)]).coalesce(1)
            next_batch_df.write.mode("append").parquet(
                f"{data_dir}/card_transactions.parquet"
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert job_future.result().count() == 2
