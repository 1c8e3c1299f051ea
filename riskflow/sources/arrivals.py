"""Detect ingestion dates with new transactions since a scheduled job's last successful run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

from riskflow.functions.times import utc_date
from riskflow.operators.reshape import create_report_df
from riskflow.sources.files import read_parquet_or_empty, table_path
from riskflow.sources.schemas import TRANSACTIONS

_FILE_LISTING_SCHEMA = "path string, length bigint, modified bigint"


@contextmanager
def new_arrival_days(
    spark: SparkSession, data_dir: str, ledger: str
) -> Iterator[list[date]]:
    """Yield the UTC ``ingested_at`` dates in new or modified transaction files, reading only those files.

    The files are marked as processed in the ``ledger`` table when the block exits without an error.
    Read the transactions inside the block and process each date idempotently: a date is yielded
    again whenever it receives new rows, however late they arrive.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(table_path(data_dir, "card_transactions")).selectExpr(
        "path", "length", "unix_micros(modificationTime) AS modified"
    )
    # Safe to collect: one row per file, and Spark already holds this listing in memory to plan any scan.
    unprocessed_df = files_df.join(
        read_parquet_or_empty(spark, ledger, files_df.schema),
        files_df.columns,
        "left_anti",
    )
    new_files = [row.asDict() for row in unprocessed_df.collect()]
    if not new_files:
        yield []
        return
    transactions = spark.read.schema(TRANSACTIONS).parquet(
        *(file["path"] for file in new_files)
    )
    yield sorted(
        row[0]
        for row in transactions.select(utc_date("ingested_at").alias("day"))
        .dropna()
        .distinct()
        .collect()
    )
    create_report_df(spark, new_files, _FILE_LISTING_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(ledger)
