"""Efficiency tests for payment enrichment. All payments, reports and sessions are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from riskflow import workspace
from riskflow.plans import serving
from riskflow.sources.devices import parse_device_reports
from riskflow.sources.files import read_table, read_transactions, table_path
from riskflow.sources.schemas import TABLES
from tests.comparison import assert_same_rows, physical_plan
from tests.datasets import NOON, payment


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    def make_report(hour, payload):
        return {
            "report_id": hour,
            "device_id": "till",
            "reported_at": NOON + timedelta(hours=hour),
            "payload": payload,
        }

    defaults = {"device_id": "till", "merchant_id": "shop", "location_country": "GB"}
    views = [
        {"viewed_at": NOON + timedelta(hours=hour), "page_kind": "cart"}
        for hour in range(0, 200, 2)
    ]
    tables = {
        "card_transactions": [
            payment(hour, user_id="a" if hour < 150 else "b", **defaults)
            for hour in range(200)
        ],
        "user_profiles": [
            {"user_id": "a", "customer_segment": "student", "home_country": "US"}
        ],
        "merchants": [{"merchant_id": "shop", "merchant_category": "travel"}],
        "device_reports": [
            make_report(20, '{"emulator":true}'),
            make_report(120, '{"emulator":false'),
        ],
        "web_sessions": [
            {"session_id": 1, "user_id": "a", "started_at": NOON, "page_views": views}
        ],
    }
    data_dir = str(tmp_path_factory.mktemp("shop"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(2).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


def test_enrichment_does_not_materialize_payments_between_steps(
    spark, shop_dir, at_any_size
):
    features = [
        "customer_segment",
        "is_abroad",
        "view_count",
        "users_on_device",
        "merchant_category",
        "is_emulator",
    ]
    with workspace.scratch_scope():
        enriched = serving._with_enriched_features(
            spark, shop_dir, read_transactions(spark, shop_dir)
        )
        actual = [
            row[1:]
            for row in sorted(enriched.select("tx_timestamp", *features).collect())
        ]
        assert not any(
            "transaction_id" in spark.read.parquet(table.path).columns
            for table in workspace._scratch_scope.get()
        )
    user_features = [
        ("student", True, 1 - hour % 2, 1) if hour < 150 else (None, None, 0, 2)
        for hour in range(200)
    ]
    assert actual == [
        (*user_features[hour], "travel", 20 <= hour < 120 or None)
        for hour in range(200)
    ]


def test_nested_json_is_parsed_only_when_selected_fields_require_it(spark, shop_dir):
    reports = read_table(spark, shop_dir, "device_reports")
    flags = parse_device_reports(reports, ["is_emulator"])
    assert "_nested" not in physical_plan(flags)
    assert_same_rows(flags, parse_device_reports(reports).select(*flags.columns))
