"""Operator tests on small datasets with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from riskflow.models.preprocessing import FeatureSpec, fit_preprocessing
from riskflow.operators.behaviour import with_known_fraud_rate, with_travel_speed
from riskflow.operators.confusion import class_report, quality_by_segment
from riskflow.operators.encoding import min_max_scale, standardize, with_interactions
from riskflow.operators.enrichment import with_recent_browsing
from riskflow.operators.monitoring import calibration, drift
from riskflow.operators.outcomes import with_outcomes
from riskflow.operators.profiling import correlations
from riskflow.operators.selection import top_correlated_features
from riskflow.operators.summaries import entity_summary
from riskflow.operators.validation import ForeignKeyRule, UniqueRule, validate
from riskflow.sources.files import read_transactions
from tests.datasets import NOON, add_file, frame, payment, payments_frame


def at(hours: float):
    return NOON + timedelta(hours=hours)


def assert_rows(result, columns: str, expected: list[tuple]) -> None:
    names = columns.split()
    actual = [
        tuple(row.values())
        for row in result.select(*names).sort(*names).toArrow().to_pylist()
    ]
    assert actual == [
        tuple(
            pytest.approx(value, rel=1e-3) if type(value) is float else value
            for value in row
        )
        for row in expected
    ]


@pytest.fixture
def predictions(spark):
    rows = [
        ("a", 0.9, 1),
        ("b", 0.6, 0),
        ("c", 0.5, 1),
        ("d", 0.2, 1),
        ("e", 0.1, 0),
        ("f", None, 1),
        ("g", 1.0, None),
    ]
    return frame(spark, "id string, probability double, is_fraud int", rows)


def test_scaling(spark):
    df = frame(spark, "x double", [(None,), (2.0,), (4.0,), (6.0,)])
    assert_rows(standardize(df, {"z": "x"}), "z", [(None,), (-1.0,), (0.0,), (1.0,)])
    assert_rows(
        standardize(df, {"z": "x"}, centre=False),
        "z",
        [(None,), (1.0,), (2.0,), (3.0,)],
    )
    assert_rows(min_max_scale(df, {"z": "x"}), "z", [(None,), (0.0,), (0.5,), (1.0,)])


def test_constant_column_is_detected_after_merging_partial_variances(spark, tmp_path):
    for _ in range(2):
        payments = [
            payment(hour, transaction_amount=19.99, is_fraud=hour % 2)
            for hour in range(1129)
        ]
        data_dir = add_file(tmp_path, "card_transactions", payments)
    df = read_transactions(spark, data_dir)
    amount_col = "transaction_amount"
    assert_rows(
        standardize(df, {"z": amount_col}).select("z").distinct(), "z", [(0.0,)]
    )
    encoded = fit_preprocessing(df, FeatureSpec(categorical=(), calendar=())).transform(
        df
    )
    assert_rows(
        encoded.select(vector_to_array(col("features"))[0].alias("z")).distinct(),
        "z",
        [(0.0,)],
    )
    assert_rows(
        correlations(df, [amount_col, "is_fraud"]),
        "correlation",
        [(None,), (None,), (None,), (1.0,)],
    )
    assert top_correlated_features(df, [amount_col], ["device_type"], 5).isEmpty()


def test_correlations_and_feature_selection(spark):
    rows = [(1.0, "a", 0), (2.0, "a", 0), (3.0, "b", 1), (4.0, "c", 1)]
    df = frame(spark, "x double, kind string, is_fraud int", rows)
    x_correlations = correlations(df, ["x", "is_fraud"]).filter("variable_a = 'x'")
    assert_rows(
        x_correlations,
        "variable_b correlation",
        [("is_fraud", 2 / math.sqrt(5)), ("x", 1.0)],
    )
    expected = [
        (1, "kind=a", -1.0),
        (2, "x", 2 / math.sqrt(5)),
        (3, "kind=b", 1 / math.sqrt(3)),
    ]
    assert_rows(
        top_correlated_features(df, ["x"], ["kind"], 3),
        "feature_rank feature_name correlation",
        expected,
    )


def test_class_report(predictions):
    expected = [
        ("0", 1 / 3, 1 / 2, 2, 0.4),
        ("1", 1 / 2, 1 / 3, 3, 0.4),
        ("macro avg", 5 / 12, 5 / 12, 5, 0.4),
        ("weighted avg", 13 / 30, 2 / 5, 5, 0.4),
    ]
    assert_rows(
        class_report(predictions, []),
        "report_row precision recall support accuracy",
        expected,
    )


def test_quality_by_segment(spark, predictions):
    segments = frame(
        spark,
        "id string, country string",
        [("a", "GB"), ("b", "GB"), ("c", "GB"), ("e", "US")],
    )
    expected = [
        (None, 0, 0, 1, 0, 0.0, 0.0),
        ("GB", 1, 1, 1, 0, 0.5, 1.0),
        ("US", 0, 0, 0, 1, 0.0, 0.0),
    ]
    assert_rows(
        quality_by_segment(predictions, [], segments, "id"),
        "country tp fp fn tn f1 fpr",
        expected,
    )


def test_calibration(predictions):
    expected = [(0, 2, 0.15, 0.5), (1, 3, 2 / 3, 2 / 3)]
    assert_rows(
        calibration(predictions, [], bins=2),
        "score_bin row_count mean_probability fraud_rate",
        expected,
    )


def test_drift(spark):
    baseline = frame(
        spark, "x double, kind string", [(float(i), "ab"[i % 2]) for i in range(10)]
    )
    current = frame(spark, "x double, kind string", [(99.0, kind) for kind in "aaab"])
    empty_bin_psi = (0.0001 - 0.1) * math.log(0.001)
    top_bin_psi = 0.9 * math.log(10)
    expected = [("kind", 0.25 * math.log(3)), ("x", 9 * empty_bin_psi + top_bin_psi)]
    assert_rows(drift(baseline, current, ["x"], ["kind"]), "feature_name psi", expected)


def test_validation(spark):
    df = frame(spark, "id string, x int", [("a", 1), ("a", -1), ("b", None), (None, 2)])
    reference_df = frame(spark, "id string", [("a",)])
    rules = {
        "positive": col("x") > 0,
        "unique": UniqueRule("id"),
        "known": ForeignKeyRule("id", reference_df),
    }
    expected = [("known", 4, 2, 0.5), ("positive", 4, 2, 0.5), ("unique", 4, 3, 0.75)]
    assert_rows(
        validate(df, rules), "rule_name rows_checked rows_failed failure_rate", expected
    )


def test_entity_summary(spark):
    amounts = {0: 0.1, 2: 0.2, 1: None, None: 9.0}
    rows = [
        payment(hours, transaction_amount=amount) for hours, amount in amounts.items()
    ] + [payment(user_id=None)]
    columns = "user_id tx_count amount_sum amount_avg amount_min amount_max first_at last_at last_amount"
    summary = entity_summary(payments_frame(spark, rows), "user_id")
    assert_rows(summary, columns, [("u", 4, 9.3, 3.1, 0.1, 9.0, at(0), at(2), 0.2)])


def test_recent_browsing(spark):
    session_rows = [
        (
            "u",
            [
                (at(-1), "home", 7),
                (at(-0.5), "checkout", 100),
                (at(-0.25), "cart", None),
            ],
        ),
        ("u", [(at(0), "home", 300), (at(0.1), "checkout", 5)]),
        ("another", [(at(0), "checkout", 1)]),
    ]
    page_views_type = (
        "array<struct<viewed_at timestamp, page_kind string, dwell_ms int>>"
    )
    sessions = frame(
        spark, f"user_id string, page_views {page_views_type}", session_rows
    )
    result = with_recent_browsing(
        payments_frame(spark, [payment(0), payment(5)]), sessions, timedelta(minutes=30)
    )
    assert_rows(
        result,
        "view_count session_count checkout_views avg_dwell_ms",
        [(0, 0, 0, None), (3, 2, 1, 200.0)],
    )


def test_interactions(spark):
    df = frame(
        spark,
        "x double, flag boolean, days int",
        [(6.0, True, 3), (7.0, False, 0), (8.0, None, None)],
    )
    result = with_interactions(df, "x", {"product": "flag"}, {"quotient": "days"})
    assert_rows(
        result,
        "x product quotient",
        [(6.0, 6.0, 2.0), (7.0, 0.0, None), (8.0, None, None)],
    )


def test_travel_speed_flags_impossible_travel_and_skips_null_locations(spark):
    london = (51.5074, -0.1278)
    new_york = (40.7128, -74.0060)
    unknown = (None, None)
    stops = [
        (0, london),
        (1, unknown),
        (2, new_york),
        (12, london),
        (12, new_york),
        (12, new_york),
    ]
    rows = [(i, "u", at(hours), *location) for i, (hours, location) in enumerate(stops)]
    df = frame(
        spark,
        "stop int, user_id string, tx_timestamp timestamp, latitude double, longitude double",
        rows,
    )
    expected = [
        (0, None, None, None),
        (1, None, None, None),
        (2, 5570.0, 2785.0, True),
        (3, 5570.0, 557.0, False),
        (4, 5570.0, None, True),
        (5, 0.0, None, False),
    ]
    assert_rows(
        with_travel_speed(df, "user_id", ["stop"]),
        "stop travel_km travel_kmh is_impossible",
        expected,
    )


def test_known_fraud_rate(spark):
    labels = {0: 1, 1: 0, 2: None, 24: 0, 27: 1}
    df = payments_frame(
        spark, [payment(hours, is_fraud=label) for hours, label in labels.items()]
    )
    result = with_known_fraud_rate(df, "merchant_id", timedelta(days=1))
    assert_rows(
        result,
        "known_outcomes known_frauds known_fraud_rate",
        [(0, 0, None)] * 4 + [(2, 1, 0.5)],
    )


def test_outcome_join_window_is_symmetric_and_inclusive(spark):
    verdicts = [
        (1, "t", at(-10), 0),
        (3, "t", at(10), 1),
        (2, "t", at(10), 0),
        (4, "t", at(11), -1),
        (5, "", at(0), 1),
    ]
    scores = [("t", at(-21)), ("t", at(-20)), ("t", at(0)), ("t", at(21)), ("", at(1))]
    matched = with_outcomes(
        frame(spark, "transaction_id string, scored_at timestamp", scores),
        frame(
            spark,
            "verdict_id long, transaction_id string, known_at timestamp, is_fraud int",
            verdicts,
        ),
        timedelta(hours=10),
    )
    outcomes = {
        -21: (None, False),
        -20: (0, False),
        0: (1, True),
        1: (None, False),
        21: (None, False),
    }
    expected = [(at(hours), *outcome) for hours, outcome in outcomes.items()]
    assert_rows(matched, "scored_at outcome overturned", expected)
