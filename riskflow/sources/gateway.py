"""Parse the authorisation service's XML responses into typed columns.

``from_xml`` cannot validate a response body: it ignores the root element's name and any trailing
content, matches names case-insensitively, and drops text that precedes a comment. It is therefore
used only as a fast path for bodies that match the service's standard format, which guarantees they
are valid. The few remaining bodies fall back to the standard library's strict parser.
"""

from __future__ import annotations

import re
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    from_xml,
    lit,
    nullif,
    size,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_type

from riskflow.operators.reshape import with_columns_evaluated_once
from riskflow.sources.schemas import GATEWAY_RESPONSE

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# Matches printable ASCII, Unicode letters, predefined XML entities and character references to Latin-1 letters.
_TEXT_PATTERN = r"(?:[\x20-\x7E&&[^<&\]]]|\p{L}|&(?:amp|lt|gt|quot|apos|#19[2-9]|#2[0-4][0-9]|#25[0-5]);)*+"
_FAST_PATH_PATTERN = _WHITESPACE_PATTERN.join(
    [
        r'\A(?:<\?xml version="1\.0"(?: encoding="UTF-8")?\?>)?',
        r'<response(?: transaction_id="[\w.-]++")?>',
        rf"(?:<decision>{_TEXT_PATTERN}</decision>)?",
        r"(?:<latency_ms>[0-9]{1,9}</latency_ms>)?",
        rf'(?:<checks>(?:{_WHITESPACE_PATTERN}<check name="[\w.-]++">{_TEXT_PATTERN}</check>)++{_WHITESPACE_PATTERN}</checks>)?',
        rf"(?:<message>{_TEXT_PATTERN}</message>)?",
        r"</response>",
        r"\z",
    ]
)
_DOCUMENT_SCHEMA = """_transaction_id string, decision string, latency_ms int, message string,
    checks struct<check array<struct<_name string, _VALUE string>>>"""


def is_ordinary() -> Column:
    """Return whether ``xml_body`` can be parsed on the JVM-only fast path."""
    return coalesce(col("xml_body").rlike(_FAST_PATH_PATTERN), lit(False))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``xml_body`` into a ``well_formed`` flag and the response fields, which are null for invalid bodies."""
    return _parse_fast_path(responses.where(is_ordinary())).union(
        _parse_fallback(responses.where(~is_ordinary()))
    )


def _parse_fast_path(responses: DataFrame) -> DataFrame:
    document = col("_document")
    checks = coalesce(document["checks"]["check"], array())

    def extract_text(name: str) -> Column:
        return nullif(trim(document[name]), lit(""))

    field_exprs = {
        "well_formed": lit(True),
        "transaction_id": extract_text("_transaction_id"),
        "decision": extract_text("decision"),
        "latency_ms": document["latency_ms"],
        "message": extract_text("message"),
        "check_count": size(checks),
        "failed_checks": F.filter(
            checks, lambda check: trim(check["_VALUE"]) == "fail"
        )["_name"],
    }
    parsed_df = with_columns_evaluated_once(
        responses, {"_document": from_xml("xml_body", _DOCUMENT_SCHEMA)}
    )
    return parsed_df.withColumns(field_exprs).drop("_document")


def _parse_fallback(responses: DataFrame) -> DataFrame:
    record_type = to_arrow_type(GATEWAY_RESPONSE)

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def extract_text(elements: list[ElementTree.Element]) -> str | None:
        return ("".join(elements[-1].itertext()).strip() or None) if elements else None

    def is_int32(value: str) -> bool:
        return (
            bool(re.fullmatch(r"[+-]?[0-9]+", value)) and -(2**31) <= int(value) < 2**31
        )

    def parse_body(body: str | None) -> dict:
        try:
            root = ElementTree.fromstring(body or "")
            latency = extract_text(root.findall("latency_ms"))
            is_valid = root.tag == "response" and (latency is None or is_int32(latency))
        except (ElementTree.ParseError, ValueError):
            is_valid = False
        if not is_valid:
            return {"well_formed": False}
        checks = [
            check
            for group in root.findall("checks")
            for check in group.findall("check")
        ]
        failed_checks = (
            check.get("name") for check in checks if extract_text([check]) == "fail"
        )
        return {
            "well_formed": True,
            "transaction_id": root.get("transaction_id", "").strip() or None,
            "decision": extract_text(root.findall("decision")),
            "latency_ms": latency and int(latency),
            "message": extract_text(root.findall("message")),
            "check_count": len(checks),
            "failed_checks": [name and name.strip() for name in failed_checks],
        }

    @arrow_udf(GATEWAY_RESPONSE)
    def parse_batch(bodies: pa.Array) -> pa.Array:
        return pa.array([parse_body(body) for body in bodies.to_pylist()], record_type)

    return responses.withColumn("_response", parse_batch("xml_body")).select(
        *responses.columns, "_response.*"
    )
