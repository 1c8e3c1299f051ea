"""Schemas for all tables and feeds, and schema validation on load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TIME = "tx_timestamp"
AMOUNT = "transaction_amount"
LABEL = "is_fraud"
SCORE = "probability"
DATE = "tx_date"
CATEGORIES = ("merchant_id", "location_country", "device_type")

_TEXT = StringType()
_INSTANT = TimestampType()
_NUMBER = DoubleType()
_INT = IntegerType()
_LONG = LongType()


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRANSACTIONS = _build_schema(
    transaction_id=_TEXT,
    user_id=_TEXT,
    tx_timestamp=_INSTANT,
    transaction_amount=_NUMBER,
    merchant_id=_TEXT,
    location_country=_TEXT,
    device_type=_TEXT,
    ip_address=_TEXT,
    device_id=_TEXT,
    is_fraud=_INT,
    ingested_at=_INSTANT,
)

CSV_FEED = _build_schema(
    transaction_id=_TEXT,
    timestamp=_INSTANT,
    transaction_amount=_NUMBER,
    user_id=_TEXT,
    merchant_id=_TEXT,
    ip_address=_TEXT,
    device_id=_TEXT,
    location_country=_TEXT,
    is_fraud=_INT,
)

JSON_FEED = _build_schema(
    transaction_id=_TEXT,
    user_id=_TEXT,
    timestamp=_INSTANT,
    transaction_amount=_NUMBER,
    merchant_id=_TEXT,
    location_country=_TEXT,
    device_type=_TEXT,
    is_fraud=_INT,
)

FEEDS = {"csv": CSV_FEED, "json": JSON_FEED}

GATEWAY_RESPONSE = _build_schema(
    well_formed=BooleanType(),
    transaction_id=_TEXT,
    decision=_TEXT,
    latency_ms=_INT,
    message=_TEXT,
    check_count=_INT,
    failed_checks=ArrayType(_TEXT),
)

_FEED_LINES_SCHEMA = _build_schema(
    line_id=_LONG, file_name=_TEXT, received_at=_INSTANT, raw_line=_TEXT
)

TABLES = {
    "card_transactions": TRANSACTIONS,
    "csv_feed_lines": _FEED_LINES_SCHEMA,
    "json_feed_lines": _FEED_LINES_SCHEMA,
    "gateway_responses": _build_schema(
        response_id=_LONG, received_at=_INSTANT, xml_body=_TEXT
    ),
    "user_profiles": _build_schema(
        user_id=_TEXT,
        signup_date=DateType(),
        customer_segment=_TEXT,
        home_country=_TEXT,
        home_latitude=_NUMBER,
        home_longitude=_NUMBER,
    ),
    "merchants": _build_schema(
        merchant_id=_TEXT,
        merchant_name=_TEXT,
        merchant_category=_TEXT,
        merchant_country=_TEXT,
        latitude=_NUMBER,
        longitude=_NUMBER,
    ),
    "device_reports": _build_schema(
        report_id=_LONG, device_id=_TEXT, reported_at=_INSTANT, payload=_TEXT
    ),
    "web_sessions": _build_schema(
        session_id=_LONG,
        user_id=_TEXT,
        started_at=_INSTANT,
        page_views=ArrayType(
            _build_schema(viewed_at=_INSTANT, page_kind=_TEXT, dwell_ms=_INT)
        ),
    ),
    "score_log": _build_schema(
        transaction_id=_TEXT,
        model_version=_TEXT,
        scored_at=_INSTANT,
        probability=_NUMBER,
        is_fraud=_INT,
    ),
    "fraud_verdicts": _build_schema(
        verdict_id=_LONG,
        transaction_id=_TEXT,
        known_at=_INSTANT,
        is_fraud=_INT,
        verdict_source=_TEXT,
    ),
}


def enforce_schema(
    df: DataFrame, expected_schema: StructType, source: str
) -> DataFrame:
    """Validate and select the expected columns in schema order. All mismatches are reported in one error."""
    actual_types = dict(df.dtypes)
    mismatches = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            mismatches.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if mismatches:
        raise SchemaMismatchError(
            f"{source} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return df.select(*expected_schema.names)
