"""Tests that jobs with a SQL equivalent return exactly the same result as their reference query in DuckDB."""

from __future__ import annotations

import re
from importlib.resources import files

import pytest

from riskflow.cli import discover_jobs
from riskflow.plans import sql_statement
from tests.comparison import assert_matches_sql

JOBS = discover_jobs()
STATEMENT_FILES = [
    entry for entry in (files("riskflow.plans") / "sql").iterdir() if entry.is_file()
]
JOBS_WITH_SQL = sorted(entry.name.removesuffix(".sql") for entry in STATEMENT_FILES)

# These jobs switch to another plan when a key is hot or a table is too large to broadcast.
SIZE_SENSITIVE_JOBS = [
    "amount_to_user_average",
    "category_dictionary",
    "clickstream_features",
    "describe_numeric_columns",
    "enrich_with_device_report",
    "enrich_with_profiles",
    "evaluate_scores_job",
    "feature_table_job",
    "join_entity_summaries",
    "join_prior_week_history",
    "linked_user_groups",
    "merchant_amount_outliers",
    "merchant_known_fraud_rate",
    "previous_transaction_gap",
    "prior_use_counts",
    "rolling_user_average",
    "shared_device_and_ip_features",
    "stream_enrich",
    "stream_outcome_matching_job",
    "threshold_curve",
    "user_merchant_frequency",
    "user_prior_velocity",
    "user_velocity",
]

# These jobs return rows, or read back an output table, even when the input is empty.
EMPTY_INPUT_JOBS = [
    "clean_transactions_job",
    "column_profile",
    "correlation_matrix",
    "describe_numeric_columns",
    "feature_drift",
    "hourly_arrivals",
    "preprocess_job",
    "stream_outcome_matching_job",
    "stream_prior_velocity",
    "training_snapshot_job",
    "validation_report",
]


@pytest.mark.parametrize("name", SIZE_SENSITIVE_JOBS)
def test_large_table_plans_match_reference_sql(spark, awkward_dir, as_if_huge, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), sql_statement(name), awkward_dir)
