"""Tests for parsing feeds, device reports and gateway responses. All records, valid or malformed, are synthetic."""

from __future__ import annotations

import csv
import json
import random
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest
from riskflow.sources.devices import parse_device_reports
from riskflow.sources.gateway import is_ordinary, parse_responses
from tests.datasets import frame


def _lines_frame(spark, lines):
    return frame(spark, "raw_line string", [(line,) for line in lines])


def _corrupted_variants(text: str, tokens: list[str], count: int) -> list[str]:
    """Return distinct fuzzed variants of the text, each with up to two deletions, token insertions or replacements."""
    rng, variants = random.Random(1), set()
    while len(variants) < count:
        variant = text
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(variant) + 1)
            variant = (
                variant[:pos]
                + rng.choice(["", *tokens])
                + variant[pos + rng.choice([0, 0, 1, 2]) :]
            )
        variants.add(variant)
    return sorted(variants)


def test_device_field_type_mismatch_nulls_only_that_column(spark):
    payloads = [
        '{"os": {"name": "A\\u2122", "version": 13.1}, "screen": {"width": "360", "height": 780}, "plugins": [[], 1]}',
        '{"os": "{\\"name\\": \\"A\\"}", "screen": [{"width": 1}], '
        '"emulator": "true", "plugins": "[]", "language": ""}',
        '{"emulator": true',
        None,
    ]
    parsed_df = parse_device_reports(
        frame(spark, "payload string", [(payload,) for payload in payloads])
    )
    assert list(map(tuple, parsed_df.collect())) == [
        (True, "A™", None, None, None, 780, None, 2),
        (True, None, None, "", None, None, None, None),
        (False, *[None] * 7),
        (False, *[None] * 7),
    ]


def _parse_response_with_dom(body: str | None) -> tuple:
    """Parse a gateway response with minidom, as a reference implementation."""

    def find_children(node, name):
        return [
            child
            for child in node.childNodes
            if child.nodeType == child.ELEMENT_NODE and child.tagName == name
        ]

    def get_text(node):
        return (
            node.data
            if isinstance(node, minidom.Text)
            else "".join(map(get_text, node.childNodes))
        )

    invalid_result = (False, *[None] * 6)
    try:
        (root,) = find_children(minidom.parseString(body or ""), "response")
    except (ExpatError, ValueError):
        return invalid_result
    decision, latency, message = (
        "".join(map(get_text, find_children(root, name)[-1:])).strip() or None
        for name in ("decision", "latency_ms", "message")
    )
    if latency and not (
        re.fullmatch(r"[+-]?\d+", latency) and -(2**31) <= int(latency) < 2**31
    ):
        return invalid_result
    checks = [
        check
        for group in find_children(root, "checks")
        for check in find_children(group, "check")
    ]
    failed_checks = [
        check.getAttribute("name").strip() if check.hasAttribute("name") else None
        for check in checks
        if get_text(check).strip() == "fail"
    ]
    transaction_id = root.getAttribute("transaction_id").strip() or None
    return (
        True,
        transaction_id,
        decision,
        latency and int(latency),
        message,
        len(checks),
        failed_checks,
    )


def test_malformed_and_edge_case_responses_match_dom_parser(spark):
    body = (
        '<response transaction_id="7"><decision> Declined </decision><latency_ms>84</latency_ms><checks>'
        '<check name="address">fail</check><check name="code">pass</check></checks>'
        "<message>a &amp; <![CDATA[<b> <!-- kept -->]]></message></response>"
    )
    bodies = _corrupted_variants(
        body, ["<", ">", "/", "&", '"', " ", "x", "<!-- aside -->", "<?note x?>"], 1200
    )
    bodies += [
        None,
        "",
        "<response/>",
        "<response/><other/>",
        body + body,
        body + "</envelope>",
        f"<html>{body}</html>",
        f'<?xml version="1.0"?>\n<!DOCTYPE response>\n<!-- logged -->{body}\n',
        f' <?xml version="1.0"?>{body}',
        "<responses></responses>",
        "<response><decision>first</decision><decision/><latency_ms> </latency_ms><checks/></response>",
        "<response><extra><decision>nested</decision></extra><checks><check>fail</check><check/></checks></response>",
        "<response><Decision>another element</Decision><CHECKS><check>fail</check></CHECKS></response>",
        "<response><latency_ms>2147483648</latency_ms></response>",
        '<response><message lang="en">plain <b>bold</b> text</message></response>',
    ]
    for row in parse_responses(
        frame(spark, "xml_body string", [(text,) for text in bodies])
    ).collect():
        assert tuple(row[1:]) == _parse_response_with_dom(row.xml_body), row.xml_body


def test_ordinary_responses_use_jvm_fast_path_and_match_dom_parser(spark):
    body = (
        '<?xml version="1.0" encoding="UTF-8"?>\n<response transaction_id="07">\n <decision> Declined </decision>'
        '<latency_ms>084</latency_ms><checks> <check name="address"> fail</check><check name="code"></check></checks>'
        "<message>r&#233;essayer &amp; é &lt; </message></response>\n"
    )
    bodies = [
        body,
        "<response></response>",
        *_corrupted_variants(body, [*'<>&" x1\t\xa0', "]]>"], 2500),
    ]
    parsed_df = parse_responses(
        frame(spark, "xml_body string", [(text,) for text in bodies])
    )
    rows = parsed_df.withColumn("is_ordinary", is_ordinary()).collect()
    assert len(rows) == len(bodies) and sum(row.is_ordinary for row in rows) > 50
    assert all(row.is_ordinary for row in rows if row.xml_body == body)
    for row in rows:
        assert tuple(row[1:-1]) == _parse_response_with_dom(row.xml_body), row.xml_body
