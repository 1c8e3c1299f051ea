"""Features derived from customer profiles, merchant reference data, device reports and clickstream data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.times import calendar_columns
from riskflow.operators.behaviour import with_travel_speed
from riskflow.operators.encoding import with_interactions
from riskflow.operators.enrichment import (
    with_latest_report,
    with_location_features,
    with_profiles,
    with_recent_browsing,
)
from riskflow.operators.joins import lookup_join
from riskflow.operators.reshape import spread_out
from riskflow.sources.devices import parse_device_reports
from riskflow.sources.files import read_table, read_transactions
from riskflow.sources.schemas import AMOUNT, TIME
from riskflow.workspace import materialize


def _with_locations(
    spark: SparkSession, data_dir: str, transactions: DataFrame
) -> DataFrame:
    profiles, merchants = (
        read_table(spark, data_dir, name) for name in ("user_profiles", "merchants")
    )
    return with_location_features(with_profiles(transactions, profiles, merchants))


def enrich_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with customer and merchant attributes, account age and distance from home."""
    passthrough_cols = ["transaction_id", "user_id", "merchant_id", TIME]
    transactions = read_transactions(
        spark, data_dir, *passthrough_cols, "location_country"
    )
    return _with_locations(spark, data_dir, transactions).select(
        *passthrough_cols,
        "customer_segment",
        "home_country",
        "merchant_category",
        "merchant_country",
        "account_age_days",
        "is_abroad",
        "distance_km",
    )


def interaction_features(
    spark: SparkSession, data_dir: str, night_end_hour: int = 6
) -> DataFrame:
    """Build interaction features between amount and risk factors: night and abroad flags, distance and account age."""
    passthrough_cols = ["transaction_id", "user_id", "merchant_id", TIME, AMOUNT]
    transactions = read_transactions(
        spark, data_dir, *passthrough_cols, "location_country"
    )
    is_night = calendar_columns("tx_hour")["tx_hour"] < night_end_hour
    enriched = _with_locations(spark, data_dir, transactions).withColumn(
        "is_night", is_night
    )
    products = {
        "amount_at_night": "is_night",
        "amount_abroad": "is_abroad",
        "amount_km": "distance_km",
    }
    ratios = {"amount_per_account_day": "account_age_days"}
    return with_interactions(enriched, AMOUNT, products, ratios).select(
        *passthrough_cols, *products, *ratios
    )


def travel_speed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and speed from the user's last known location, and flag impossible travel."""
    transactions = read_transactions(
        spark, data_dir, "transaction_id", "user_id", "merchant_id", TIME
    )
    merchant_locations = read_table(spark, data_dir, "merchants").select(
        "merchant_id", "latitude", "longitude"
    )
    enriched = lookup_join(transactions, merchant_locations, ["merchant_id"])
    return with_travel_speed(
        enriched, "user_id", ["transaction_id", "merchant_id"]
    ).drop("latitude", "longitude")


def enrich_with_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its device's latest report as of the transaction time."""
    fields = ["os_name", "is_emulator"]
    parsed = parse_device_reports(
        spread_out(read_table(spark, data_dir, "device_reports"))
    )
    reports = materialize(
        parsed.select("device_id", "report_id", "reported_at", *fields)
    )
    return with_latest_report(
        read_transactions(spark, data_dir, "transaction_id", "device_id", TIME),
        reports,
        fields,
    )


def clickstream_features(
    spark: SparkSession, data_dir: str, lookback_minutes: int = 30
) -> DataFrame:
    """Aggregate the user's browsing activity over the lookback window before each transaction."""
    transactions = read_transactions(spark, data_dir, "transaction_id", "user_id", TIME)
    return with_recent_browsing(
        transactions,
        read_table(spark, data_dir, "web_sessions"),
        timedelta(minutes=lookback_minutes),
    )
