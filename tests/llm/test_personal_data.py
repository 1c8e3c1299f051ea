"""Tests for PII detection against Python reference regexes, and for context-based identifier discovery.

All addresses, numbers and identifiers in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from riskflow.llm import jobs
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    redact_personal_data,
)
from riskflow.operators.reshape import create_report_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    row_multiset,
    documents,
    prose,
)


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def spans_by_row(spans_df):
    return Counter(
        (row.doc_id, tuple(tuple(span[:3]) for span in row.spans))
        for row in spans_df.collect()
    )


def test_job_reports_base_spans(spark, data_dir):
    texts = dict(read_corpus_table(spark, data_dir).select("doc_id", "text").collect())
    report = jobs.personal_data_spans(spark, data_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )


def test_adjacent_overlapping_and_invalid_matches(spark):
    parts = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "256",
        "0001",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        *"😀é.@ -+5\n",
    ]
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(1, 12))))
        for doc_id in range(1500)
    ]
    spans_df = find_personal_data(
        documents(spark, rows), settings=BootstrapSettings(turns=0)
    )
    assert spans_by_row(spans_df) == Counter(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_bootstrapping_discovers_patterns_and_identifiers(spark, as_if_huge):
    handles = [f"ZK-{i}77" for i in range(6)]
    badges = [f"B{i}0099" for i in range(12)]
    snippets = [f"Reach me: user{i}@example.com" for i in range(60)]
    snippets += [f"reach me {handle}," for handle in handles]
    snippets += [f"member code {handle}" for handle in [*handles, "QQ-9000"]]
    snippets += [f"{badge} signed in" for badge in badges]
    snippets += [f"ka 192.0.2.{i}" for i in range(20)]
    snippets += ["ka v2.10.44", "order 20240101", "reach me tomorrow", "just ZK-077"]
    texts = [
        f"{prose(snippet, 100)} {snippet} {prose(snippet * 2, 100)}"
        for snippet in snippets
    ]
    seeds = create_report_df(
        spark, [{"value": badge} for badge in badges[:10]], "value string"
    )

    confidence = {
        texts[row.doc_id][span.start : span.end]: span.confidence
        for row in find_personal_data(
            documents(spark, enumerate(texts)), seeds
        ).collect()
        for span in row.spans
        if span.kind == "identifier"
    }
    assert set(confidence) == {*handles, *badges, "QQ-9000"}
    assert confidence["QQ-9000"] < confidence["ZK-077"] < confidence[badges[0]] == 1


def test_redaction_handles_edge_case_rows_and_long_repetitive_text(spark):
    expected_by_input = {
        "😀 é a@b.cd, 192.0.2.1": "😀 é [EMAIL], [IP]",
        "4111111111111111@b.cd!": "[EMAIL]!",
        "+4222222222222 x": "[PHONE] x",
        "é a@b.cd" * 20_000: "é [EMAIL]" * 20_000,
        **{
            text: text
            for text in (
                "1" * 200_000,
                "1 " * 100_000,
                "a" * 200_000 + " @",
                "+1" + "(" * 100_000,
            )
        },
    }
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, *((None, text) for text in expected_by_input)] * 2,
        clashing=True,
    )
    redacted_df = redact_personal_data(docs)
    assert row_multiset(redacted_df, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, *((None, text) for text in expected_by_input.values())] * 2
    )
    assert_other_columns_untouched(redacted_df, docs)


def test_edge_case_rows_have_no_spans(odd_docs, no_docs):
    assert spans_by_row(find_personal_data(odd_docs)) == Counter(
        (doc_id, ()) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert find_personal_data(no_docs).count() == 0
