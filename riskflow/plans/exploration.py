"""Exploratory analysis of the payments table: previews, column profiles, cardinality and skew."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from riskflow.functions.times import calendar_columns, utc_date
from riskflow.operators.cleaning import is_labelled
from riskflow.operators.profiling import (
    arrivals_per_hour,
    correlations,
    describe,
    value_distribution,
    preview,
    profile_columns,
)
from riskflow.operators.sketches import (
    CountMinSketch,
    approx_distinct,
    approx_quantiles,
)
from riskflow.sources.files import read_transactions
from riskflow.sources.schemas import AMOUNT, LABEL

logger = logging.getLogger(__name__)


def preview_latest_rows(
    spark: SparkSession, data_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return the most recently ingested payments and log the table schema."""
    payments = read_transactions(spark, data_dir)
    logger.info(
        "Columns: %s", ", ".join(f"{name} {dtype}" for name, dtype in payments.dtypes)
    )
    return preview(payments, "ingested_at", num_rows)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each fraud label value to show class imbalance."""
    return value_distribution(read_transactions(spark, data_dir), LABEL)


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for the amount and label columns."""
    return describe(read_transactions(spark, data_dir), [AMOUNT, LABEL])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty and distinct values per column to help choose cleaning rules and encodings."""
    return profile_columns(read_transactions(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between amount, hour, day of week and the label."""
    calendar_features = calendar_columns("tx_hour", "tx_dayofweek")
    labelled_df = (
        read_transactions(spark, data_dir)
        .filter(is_labelled())
        .withColumns(calendar_features)
    )
    return correlations(labelled_df, [AMOUNT, *calendar_features, LABEL])


def hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested payments per hour, including empty hours, to reveal outages and backlogs."""
    return arrivals_per_hour(read_transactions(spark, data_dir))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily cardinality of users, merchants, devices and IP addresses to size their encodings."""
    grouped_by_date = read_transactions(spark, data_dir).groupBy(
        utc_date("ingested_at").alias("ingest_date")
    )
    return grouped_by_date.agg(
        count("*").alias("row_count"),
        approx_distinct("user_id").alias("distinct_users"),
        approx_distinct("merchant_id").alias("distinct_merchants"),
        approx_distinct("device_id").alias("distinct_devices"),
        approx_distinct("ip_address").alias("distinct_ips"),
    )


def approx_merchant_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate amount quantiles per merchant in bounded memory, regardless of payment volume."""
    payments = read_transactions(spark, data_dir, "merchant_id", AMOUNT).dropna()
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return approx_quantiles(
        payments, AMOUNT, probabilities, ["merchant_id"], rank_error
    )


def sketch_ip_frequencies(
    spark: SparkSession,
    data_dir: str,
    relative_error: float = 0.0001,
    confidence: float = 0.99,
) -> DataFrame:
    """Estimate the frequency of each IP address using a single fixed-size count-min sketch."""
    ip_addresses = read_transactions(spark, data_dir, "ip_address").dropna()
    sketch = CountMinSketch(relative_error, confidence)
    return sketch.estimate(
        sketch.build(ip_addresses, "ip_address"), ip_addresses.distinct(), "ip_address"
    )
