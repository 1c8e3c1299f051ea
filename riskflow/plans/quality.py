"""Data quality validation and cleaning jobs for payments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskflow.concurrency import run_concurrently
from riskflow.functions.arithmetic import floor_div, round_to_bits
from riskflow.functions.times import arrived_within, calendar_columns
from riskflow.operators.cleaning import (
    deduplicate_deliveries,
    fill_categories,
    impute_median,
    is_labelled,
    deduplicate_by_key,
    split_incomplete,
    with_outlier_side,
)
from riskflow.operators.rarity import with_outlier_scores
from riskflow.operators.validation import ForeignKeyRule, UniqueRule, validate
from riskflow.sources.files import (
    write_and_reload_by_date,
    read_table,
    read_transactions,
    save,
)
from riskflow.sources.schemas import AMOUNT, CATEGORIES, DATE, LABEL, TIME
from riskflow.workspace import job_folder, materialize

REQUIRED_COLUMNS = ("transaction_id", "user_id", TIME, AMOUNT)
KNOWN_DEVICE_TYPES = ("mobile", "desktop", "tablet")
MAX_INGESTION_DELAY = timedelta(hours=720)


def clean_transactions_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table: complete rows, deduplicated by transaction ID, with amount outliers flagged.

    Incomplete rows are quarantined with a rejection reason. Null categories are filled with
    'missing' and invalid labels are set to null. Cleaning is idempotent.
    """
    job_dir = job_folder(spark, output_dir)
    complete_df, incomplete_df = split_incomplete(
        read_transactions(spark, data_dir), REQUIRED_COLUMNS
    )
    deduplicated_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            deduplicate_by_key(complete_df, ["transaction_id"], ["ingested_at"])
        ),
        lambda: save(incomplete_df, f"{job_dir}/quarantine"),
    )
    filled_df = fill_categories(deduplicated_df, CATEGORIES).withColumn(
        LABEL, when(is_labelled(), col(LABEL))
    )
    flagged_df = with_outlier_side(filled_df).select(
        *filled_df.columns, col("side").isNotNull().alias("is_outlier")
    )
    return write_and_reload_by_date(flagged_df, f"{job_dir}/clean").drop(DATE)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payments against the data quality rules and report the failure count per rule."""
    rules = {
        "transaction_id_present": col("transaction_id") != "",
        "user_id_present": col("user_id") != "",
        "transaction_id_unique": UniqueRule("transaction_id"),
        "merchant_known": ForeignKeyRule(
            "merchant_id", read_table(spark, data_dir, "merchants")
        ),
        "timestamp_plausible": arrived_within(MAX_INGESTION_DELAY),
        "amount_positive": col(AMOUNT) > 0,
        "country_format": col("location_country").rlike(r"^[A-Z]{2}\z"),
        "device_type_known": col("device_type").isin(*KNOWN_DEVICE_TYPES),
        "label_binary": is_labelled(),
    }
    return validate(read_transactions(spark, data_dir), rules)


def drop_incomplete_rows(
    spark: SparkSession,
    data_dir: str,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Drop payments that are missing any required value; empty strings count as missing."""
    complete_df, _ = split_incomplete(
        read_transactions(spark, data_dir), required_columns
    )
    return complete_df


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing amounts with the exact median and missing categories with 'missing', keeping every row."""
    was_missing = col(AMOUNT).isNull().alias("amount_was_missing")
    payments = read_transactions(spark, data_dir).select(
        "transaction_id", TIME, AMOUNT, was_missing, *CATEGORIES
    )
    return fill_categories(impute_median(payments, [AMOUNT]), CATEGORIES)


def drop_redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records, keeping corrections and unrelated payments that share an ID."""
    return deduplicate_deliveries(read_transactions(spark, data_dir))


def merchant_amount_outliers(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return payments whose amount is an interquartile range (IQR) outlier for their merchant."""
    payments = read_transactions(
        spark, data_dir, "transaction_id", "merchant_id", TIME, AMOUNT
    )
    flagged_df = with_outlier_side(
        payments.dropna(subset=["merchant_id", AMOUNT]),
        by=["merchant_id"],
        whisker=iqr_multiplier,
    )
    return flagged_df.filter(col("side").isNotNull())


def multivariate_outlier_scores(
    spark: SparkSession, data_dir: str, review_fraction: float = 0.01
) -> DataFrame:
    """Compute an unsupervised outlier score for each payment from amount, time of day, country and device.

    ``is_outlier`` flags the highest scores, up to ``review_fraction`` of all payments.
    """
    payments = read_transactions(
        spark,
        data_dir,
        "transaction_id",
        TIME,
        AMOUNT,
        "location_country",
        "device_type",
    )
    dimensions = {
        "amount": round_to_bits(AMOUNT, 1),
        "time": floor_div(calendar_columns("tx_hour")["tx_hour"], 3),
        "place": col("location_country"),
        "device": col("device_type"),
    }
    return with_outlier_scores(payments, dimensions).withColumn(
        "is_outlier", col("tail_share") <= review_fraction
    )
