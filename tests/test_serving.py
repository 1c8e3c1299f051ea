"""Tests for model serving: feature parity across training, batch and streaming, and score logging for monitoring."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskflow.models.boosting import FraudModel, TreeSettings
from riskflow.models.preprocessing import HASHED
from riskflow.operators.history import PointInTimeHistory
from riskflow.plans import evaluation, labels, serving, sql_statement
from riskflow.plans.periods import FIRST_RELEASE_DATE
from riskflow.plans.streams import stream_with_saved_model
from riskflow.plans.training import score_with_saved_model
from tests.brute_force import roc_area
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.datasets import add_file, payment, payments_frame, read_pandas

SMALL_MODEL_SETTINGS = TreeSettings(tree_count=5)
CUTOFF = pd.Timestamp("2025-04-09", tz="UTC")


def test_point_in_time_history_matches_brute_force(spark, at_any_size):
    rng = random.Random(1)
    payments = [
        payment(
            rng.choice([None, *range(90)]),
            timedelta(hours=rng.choice([0, 0, 1, 5, 40, -30])),
            transaction_id=str(i),
            user_id=rng.choice(["hot"] * 8 + ["a", "b", "", None, str(i)]),
            transaction_amount=rng.choice([None, -20.0, 0.1, 0.2, 35.5]),
        )
        for i in range(700)
    ]
    history = PointInTimeHistory()
    df = payments_frame(spark, payments)
    actual = {
        row.transaction_id: row[-3:]
        for row in history.describe(df, history.points(df)).collect()
    }

    complete = [
        row
        for row in payments
        if None not in (row["user_id"], row["tx_timestamp"], row["transaction_amount"])
    ]
    for tx in payments:
        prior = [
            row
            for row in complete
            if tx["tx_timestamp"]
            and row["user_id"] == tx["user_id"]
            and row["ingested_at"] < tx["ingested_at"]
        ]
        recent = [
            row
            for row in prior
            if timedelta(0)
            < tx["tx_timestamp"] - row["tx_timestamp"]
            <= timedelta(days=1)
        ]
        total = round(sum(row["transaction_amount"] for row in prior), 2)
        amount = tx["transaction_amount"]
        ratio = (
            amount * len(prior) / total if total > 0 and amount is not None else None
        )
        expected = len(recent), sum(row["transaction_amount"] for row in recent), ratio
        assert actual[tx["transaction_id"]] == pytest.approx(expected)


def test_features_and_scores_match_across_training_batch_and_streaming(
    spark, data_dir, tmp_path
):
    table = pq.read_table(f"{data_dir}/card_transactions.parquet").sort_by(
        "ingested_at"
    )
    output = tmp_path / "output"
    for chunk in (table[:17_000], table[17_000:]):
        input_dir = add_file(tmp_path, "card_transactions", chunk)
        result_df = serving.behavioural_model_serving_job(
            spark, input_dir, str(output), settings=SMALL_MODEL_SETTINGS
        )
    train_df, batch_df, stream_df = (
        result_df.where(col("run_mode") == mode).drop("run_mode")
        for mode in ("train", "batch", "stream")
    )
    assert_same_rows(stream_df, batch_df)
    scored_pdf = stream_df.toPandas()
    complete_pdf = table.to_pandas().dropna(
        subset=["tx_timestamp", "transaction_amount"]
    )
    assert len(scored_pdf) == (complete_pdf.ingested_at >= CUTOFF).sum()
    assert roc_area(scored_pdf.is_fraud, scored_pdf.probability) > 0.75

    model_dir = str(output / "model")
    start = date(1900, 1, 1)
    rescored_df = score_with_saved_model(
        spark, data_dir, str(tmp_path / "batch"), model_dir, start
    )
    assert (
        train_df.select(*rescored_df.columns[:-1])
        .exceptAll(rescored_df.drop("prediction"))
        .count()
        == 0
    )
    assert_same_rows(
        stream_with_saved_model(
            spark, data_dir, str(tmp_path / "stream"), model_dir, start
        ),
        rescored_df,
    )


def test_enriched_model_uses_all_sources_and_logs_scores(spark, large_dir, tmp_path):
    result_df = serving.enriched_model_job(spark, large_dir, str(tmp_path))
    features_sql = """
        WITH usable AS (FROM card_transactions WHERE tx_timestamp IS NOT NULL AND transaction_amount IS NOT NULL),
             views AS (SELECT user_id, unnest(page_views).viewed_at AS viewed_at FROM web_sessions)
        SELECT transaction_id, user_id, merchant_id, device_id, ip_address, tx_timestamp, transaction_amount, is_fraud,
               customer_segment, merchant_category, location_country <> home_country AS is_abroad,
               (SELECT first(CASE WHEN json_valid(payload) THEN (payload -> 'emulator')::VARCHAR END
                             ORDER BY reported_at DESC, report_id DESC)
                FROM device_reports r WHERE r.device_id = u.device_id AND reported_at <= u.tx_timestamp) AS emulator,
               (SELECT count(*) FROM views v WHERE v.user_id = u.user_id
                AND viewed_at BETWEEN u.tx_timestamp - INTERVAL 30 MINUTE AND u.tx_timestamp) AS view_count,
               (SELECT count(DISTINCT user_id) FROM usable o
                WHERE o.device_id = u.device_id AND o.tx_timestamp <= u.tx_timestamp) AS users_on_device
        FROM usable u LEFT JOIN user_profiles USING (user_id) LEFT JOIN merchants USING (merchant_id)
    """
    boolean_expr = "CASE emulator WHEN 'true' THEN true WHEN 'false' THEN false END"
    query = f"SELECT * REPLACE ({boolean_expr} AS emulator) FROM ({features_sql})"
    assert_matches_sql(
        result_df.drop("probability").withColumnRenamed("is_emulator", "emulator"),
        query,
        large_dir,
    )

    test_pdf = result_df.toArrow().to_pandas().query("tx_timestamp >= @CUTOFF")
    assert roc_area(test_pdf.is_fraud, test_pdf.probability) > 0.8
    spec = serving.ENRICHED_FEATURES
    assert set(FraudModel.load(str(tmp_path / "model")).importances()) == {
        *spec.categorical,
        *spec.numbers,
        HASHED,
    }
    assert (
        evaluation.daily_monitoring_job(spark, str(tmp_path))
        .agg(F.sum("scored_rows"))
        .first()[0]
        == result_df.count()
    )


def test_rescoring_one_day_leaves_other_partitions_untouched(
    spark, large_dir, tmp_path
):
    metrics = serving.score_and_monitor_job(
        spark, large_dir, str(tmp_path), settings=SMALL_MODEL_SETTINGS
    ).toPandas()
    dates = (
        read_pandas(large_dir)
        .dropna(subset=["tx_timestamp", "transaction_amount"])
        .tx_timestamp.dt.date
    )
    assert dict(zip(metrics.score_date, metrics.scored_rows)) == dict(
        dates[dates >= FIRST_RELEASE_DATE].value_counts()
    )
    assert list(metrics.bin_rows.map(sum)) == list(metrics.scored_rows)
    assert (
        metrics.tp.sum() / metrics.fraud_rows.sum()
        - metrics.fp.sum() / metrics.legit_rows.sum()
        > 0.4
    )

    # Corrupt other days' partitions so that reading them fails the test.
    for table in ("card_transactions", "score_log"):
        for file in (tmp_path / f"{table}.parquet").glob("*=2025-04-1*/part-*"):
            file.write_text("no longer Parquet")
    files_before = set(tmp_path.rglob("part-*"))
    day = date(2025, 4, 5)
    rerun = serving.score_days(
        spark, str(tmp_path), str(tmp_path), FIRST_RELEASE_DATE, day, day
    ).toPandas()
    assert {
        file.parent.name for file in files_before ^ set(tmp_path.rglob("part-*"))
    } == {"score_date=2025-04-05"}
    assert dict(zip(rerun.score_date, rerun.score_psi)) == pytest.approx(
        dict(zip(metrics.score_date, metrics.score_psi))
    )


@pytest.mark.parametrize(
    "job",
    [
        serving.behavioural_model_serving_job,
        serving.enriched_model_job,
        serving.score_and_monitor_job,
    ],
)
def test_serving_jobs_handle_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir, settings=TreeSettings(tree_count=1)).count() == 0


def test_adding_snapshot_does_not_rewrite_completed_snapshots(
    spark, tiny_dir, tmp_path
):
    initial_df = labels.training_snapshot_job(
        spark, tiny_dir, str(tmp_path), [date(2025, 4, 7)]
    )
    updated_df = labels.training_snapshot_job(
        spark, tiny_dir, str(tmp_path), [date(2025, 3, 31), date(2025, 4, 7)]
    )
    assert set(initial_df.inputFiles()) < set(updated_df.inputFiles())


def test_outcome_matching_is_independent_of_stream_arrival_order(
    spark, tiny_dir, tmp_path
):
    scores = pq.read_table(f"{tiny_dir}/score_log.parquet").sort_by("scored_at")
    verdicts = pq.read_table(f"{tiny_dir}/fraud_verdicts.parquet").sort_by("known_at")
    add_file(tmp_path, "score_log", scores[:200])
    arrivals = (
        ("fraud_verdicts", verdicts[:900]),
        ("score_log", scores[200:]),
        ("fraud_verdicts", verdicts[900:]),
    )
    for table, rows in arrivals:
        result_df = labels.stream_outcome_matching_job(
            spark, add_file(tmp_path, table, rows), str(tmp_path / "output")
        )
    assert_matches_sql(
        result_df, sql_statement("stream_outcome_matching_job"), tiny_dir
    )
