"""Builders for test table variants and small payment datasets. All IDs and values are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.sources.schemas import TABLES, TRANSACTIONS

NOON = datetime(2025, 4, 1, 12, tzinfo=UTC)

_HOT_COLUMNS = {
    "card_transactions": (
        "user_id",
        "merchant_id",
        "device_id",
        "ip_address",
        "transaction_id",
    ),
    "score_log": ("transaction_id",),
    "web_sessions": ("user_id",),
}
_NULLABLE_COLUMNS = {
    "card_transactions": [name for name in TRANSACTIONS.names if name != "ingested_at"],
    "score_log": ("transaction_id", "probability", "is_fraud"),
    "csv_feed_lines": ("raw_line",),
    "json_feed_lines": ("raw_line",),
    "gateway_responses": ("xml_body",),
    "user_profiles": TABLES["user_profiles"].names[1:],
    "merchants": TABLES["merchants"].names[1:],
}


def _replace_where(
    table: pa.Table, column: str, mask: np.ndarray, value: Any
) -> pa.Table:
    updated_column = pc.if_else(
        mask, pa.scalar(value, table[column].type), table[column]
    )
    return table.set_column(table.column_names.index(column), column, updated_column)


def write_skewed_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, adding hot keys on a third of the rows, extra nulls and many duplicates of one row."""
    rng = np.random.default_rng(7)
    payments = pq.read_table(f"{source_dir}/card_transactions.parquet").drop_null()
    hot_keys = payments.slice(payments.num_rows // 2, 1).to_pylist()[0]
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        for column in _HOT_COLUMNS.get(name, ()):
            table = _replace_where(
                table, column, rng.random(table.num_rows) < 1 / 3, hot_keys[column]
            )
        for column in _NULLABLE_COLUMNS.get(name, ()):
            table = _replace_where(
                table, column, rng.random(table.num_rows) < 0.03, None
            )
        if name in ("card_transactions", "score_log", "device_reports"):
            non_null_rows = (
                payments if name == "card_transactions" else table.drop_null()
            )
            table = pa.concat_tables(
                [
                    table,
                    non_null_rows.take(
                        [non_null_rows.num_rows // 2] * (table.num_rows // 4)
                    ),
                ]
            )
        (target_dir / f"{name}.parquet").mkdir()
        for part_id, row_indices in enumerate(
            np.array_split(rng.permutation(table.num_rows), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                target_dir / f"{name}.parquet" / f"part-{part_id}.parquet",
            )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def read_pandas(data_dir: str, table_name: str = "card_transactions") -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def payment(
    hours: float | None = 0, late_by: timedelta = timedelta(0), **overrides: Any
) -> dict[str, Any]:
    """Build a payment made ``hours`` after noon (None for a null timestamp), with optional field overrides."""
    event_time = NOON + timedelta(hours=hours or 0)
    defaults = {
        "transaction_id": "t",
        "user_id": "u",
        "tx_timestamp": None if hours is None else event_time,
        "transaction_amount": 1.0,
        "merchant_id": "m",
        "location_country": "GB",
        "device_type": "mobile",
        "ip_address": "192.0.2.1",
        "device_id": "d",
        "is_fraud": 0,
        "ingested_at": event_time + late_by,
    }
    return defaults | overrides


def payments_frame(
    spark: SparkSession, payments: Sequence[dict[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(payments, to_arrow_schema(TRANSACTIONS)), TRANSACTIONS
    )


def frame(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_file(
    data_dir: Path, table_name: str, rows: pa.Table | Sequence[dict[str, Any]]
) -> str:
    """Append a Parquet file to a declared table to simulate newly arrived data."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)
