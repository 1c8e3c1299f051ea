"""Parse JSON device reports into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from riskflow.functions.json_values import (
    array_length,
    as_boolean,
    as_int,
    as_string,
    member,
    nested_members,
    only_object,
    parse_document,
)
from riskflow.operators.reshape import with_columns_evaluated_once

_NESTED_FIELDS = {"os_name", "os_version", "screen_width", "screen_height"}


def parse_device_reports(
    reports: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``payload`` with typed columns for the given ``fields`` (all fields by default).

    ``parsed`` indicates whether the payload is a single valid JSON object. A field that is missing
    or has the wrong type becomes null without affecting the other columns.
    """
    document = parse_document(
        col("payload"), ["os", "screen", "language", "emulator", "plugins"]
    )
    payload = only_object(col("_document"))
    nested = nested_members(
        [member(payload, "os"), member(payload, "screen")],
        ["name", "version", "width", "height"],
    )
    os_info = get("_nested", 0)
    screen_info = get("_nested", 1)
    field_exprs = {
        "parsed": payload.isNotNull(),
        "os_name": as_string(member(os_info, "name")),
        "os_version": as_string(member(os_info, "version")),
        "device_language": as_string(member(payload, "language")),
        "screen_width": as_int(member(screen_info, "width")),
        "screen_height": as_int(member(screen_info, "height")),
        "is_emulator": as_boolean(member(payload, "emulator")),
        "plugin_count": array_length(member(payload, "plugins")),
    }
    selected_fields = list(field_exprs if fields is None else fields)
    parsed_df = with_columns_evaluated_once(reports, {"_document": document})
    if _NESTED_FIELDS.intersection(selected_fields):
        parsed_df = with_columns_evaluated_once(parsed_df, {"_nested": nested})
    return parsed_df.select(
        *(name for name in reports.columns if name != "payload"),
        *(field_exprs[name].alias(name) for name in selected_fields),
    )
