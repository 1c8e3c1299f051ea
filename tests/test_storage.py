"""Tests for file, database and merged-table storage. The malformed records are synthetic."""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskflow.plans import sql_statement
from riskflow.plans.evaluation import daily_monitoring_job
from riskflow.plans.quality import clean_transactions_job
from riskflow.sources import merged_table
from riskflow.sources.files import (
    load,
    load_with_quarantine,
    read_transactions,
    save,
    with_partition_date,
)
from riskflow.sources.merged_table import MergedTable
from riskflow.workspace import materialize, materialized, shared_folder
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.datasets import frame, payment, payments_frame


def _data_files(folder: Path) -> set[Path]:
    return set(folder.glob("part-*"))


@pytest.mark.parametrize(
    ("file_format", "options"),
    [("csv", {"header": True}), ("json", {}), ("xml", {"rowTag": "row"})],
)
def test_text_formats_round_trip_with_explicit_or_inferred_schema(
    spark, tmp_path, file_format, options
):
    df = frame(
        spark,
        "amount double, country string",
        [(1.5, "Canadá"), (None, "a, b"), (-2.0, None)],
    )
    save(df, str(tmp_path), file_format, **options)
    assert_same_rows(load(spark, str(tmp_path), file_format, df.schema, **options), df)
    assert_same_rows(
        load(spark, str(tmp_path), file_format, inferSchema=True, **options), df
    )


def test_permissive_load_quarantines_malformed_records(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("1,2.5\nx,3\n4\n")
    valid_df, invalid_df = load_with_quarantine(
        spark, str(tmp_path), "csv", StructType.fromDDL("id int, amount double")
    )
    assert [row.amount for row in valid_df.select("amount").collect()] == [2.5]
    assert sorted(row.raw_record for row in invalid_df.collect()) == ["4", "x,3"]


def test_cleaning_quarantines_incomplete_rows_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    clean_df = clean_transactions_job(spark, tiny_dir, str(tmp_path / "first"))
    incomplete_df = read_transactions(spark, tiny_dir).filter(
        "NOT coalesce(transaction_id <> '' AND user_id <> '', false) "
        "OR tx_timestamp IS NULL OR transaction_amount IS NULL"
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "first" / "quarantine"))
    assert_same_rows(
        quarantine_df.filter("reason LIKE 'missing %'").drop("reason"), incomplete_df
    )
    save(clean_df, str(tmp_path / "card_transactions.parquet"))
    assert_same_rows(clean_transactions_job(spark, str(tmp_path)), clean_df)


def test_monitoring_rerun_overwrites_only_requested_partition(
    spark, tiny_dir, tmp_path
):
    daily_monitoring_job(spark, tiny_dir, str(tmp_path))
    partitions = [
        tmp_path / "monitoring" / f"score_date=2025-04-0{day}" for day in (1, 2)
    ]
    target_files_before, other_files_before = map(_data_files, partitions)
    result_df = daily_monitoring_job(
        spark, tiny_dir, str(tmp_path), days=[date(2025, 4, 1)]
    )
    assert (_data_files(partitions[0]) != target_files_before) and (
        _data_files(partitions[1]) == other_files_before
    )
    assert_matches_sql(result_df, sql_statement("daily_monitoring_job"), tiny_dir)


def test_upsert_moves_updated_rows_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    initial = [
        payment(hours, transaction_id=tx_id)
        for hours, tx_id in ((0, "moves"), (24, "stays"), (None, "dated"))
    ]
    updates = [
        payment(48, transaction_id="moves", user_id=None),
        payment(48, transaction_id="dated"),
        payment(
            24,
            late_by=-timedelta(hours=1),
            transaction_id="stays",
            transaction_amount=9.0,
        ),
    ]
    batches = [
        with_partition_date(payments_frame(spark, rows)) for rows in (initial, updates)
    ]
    table = MergedTable(spark, str(tmp_path), batches[0].schema)
    table.upsert("first", batches[0], "transaction_id", "ingested_at")
    files_before = _data_files(tmp_path / "tx_date=2025-04-02")
    table.upsert("second", batches[1], "transaction_id", "ingested_at")
    table.upsert(
        "first_under_another_name", batches[0], "transaction_id", "ingested_at"
    )

    expected_df = with_partition_date(payments_frame(spark, [initial[1], *updates[:2]]))
    assert_same_rows(table.read(), expected_df)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected_df)
    assert _data_files(tmp_path / "tx_date=2025-04-02") == files_before


@pytest.mark.parametrize("writes_before_the_stop", [1, 2])
def test_interrupted_batch_is_applied_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, writes_before_the_stop
):
    counts_df = frame(
        spark,
        "key string, total bigint, tx_date date",
        [("a", 1, date(2025, 1, 1)), ("b", 2, None)],
    )
    table = MergedTable(spark, str(tmp_path), counts_df.schema)
    table.accumulate("first", counts_df, ["key"], {"total": F.sum})

    save_calls = []

    def save_then_fail(*args, **kwargs):
        save(*args, **kwargs)
        save_calls.append(args)
        if len(save_calls) == writes_before_the_stop:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merged_table, "save", save_then_fail)
        table.accumulate("second", counts_df, ["key"], {"total": F.sum})
    for batch_name in ("first", "second", "second"):
        table.accumulate(batch_name, counts_df, ["key"], {"total": F.sum})
    assert_same_rows(table.read(), counts_df.withColumn("total", col("total") * 2))


def test_interrupted_first_batch_leaves_table_empty_until_retry(
    spark, tmp_path, monkeypatch
):
    counts_df = frame(
        spark, "key string, total bigint, tx_date date", [("a", 1, date(2025, 1, 1))]
    )
    table = MergedTable(spark, str(tmp_path / "table"), counts_df.schema)

    def save_then_fail(*args, **kwargs):
        save(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merged_table, "save", save_then_fail)
        table.accumulate("first", counts_df, ["key"], {"total": F.sum})
    assert table.read().isEmpty()
    for _ in range(2):
        table.accumulate("first", counts_df, ["key"], {"total": F.sum})
    assert_same_rows(table.read(), counts_df)


def test_materialized_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
        folder = Path(urlparse(df.inputFiles()[0]).path).parent
        assert folder.exists()
    assert not folder.exists()


def test_intermediate_tables_are_written_to_shared_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    folder = shared_folder(spark)
    assert checkpoint_dir is None or folder == checkpoint_dir.rstrip("/")
    assert all(
        folder.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )
