"""Tests for language identification: held-out accuracy and rejection. Languages "aa" and "bb" are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from riskflow.llm import jobs
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.language import fit_dictionaries, identify_language
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, documents, prose

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "su"],
    "bb": ["zor", "qué", "wyx", "brü", "chen"],
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    examples = [
        (prose(n, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (99, None, "cc"),
        *((100 + i, *example) for i, example in enumerate(examples)),
    ]
    return fit_dictionaries(
        documents(spark, rows, clashing=True), dictionary_bytes=16_000
    )


def test_held_out_accuracy(spark, data_dir):
    rows = (
        jobs.language_predictions(spark, data_dir)
        .join(read_corpus_table(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    outcomes = Counter(row.lang_pred == row.lang for row in rows if row.held_out)
    assert outcomes[True] > 0.97 * outcomes.total()


def test_uses_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    mixed_text = (
        prose("head", 3000, SYLLABLES["aa"])
        + " "
        + prose("tail", 60_000, SYLLABLES["bb"])
    )
    texts = [
        prose("new", 30, SYLLABLES["bb"]).upper(),
        mixed_text,
        "Это совсем другой язык",
        "12 + 34",
        None,
    ]
    result_df = identify_language(documents(spark, enumerate(texts)), dictionaries)
    assert set(
        row_multiset(result_df, "doc_id", "language", "closest", "rejected")
    ) == {
        (0, "bb", "bb", False),
        (1, "bb", "bb", False),
        (2, "und", "aa", True),
        (3, "und", "und", True),
        (4, "und", "und", True),
    }
    assert result_df.filter("rejected != (score < 0.5)").isEmpty()


def test_edge_case_rows_and_too_few_languages(odd_docs, no_docs, dictionaries):
    assert {lang: len(content) for lang, content in dictionaries.items()} == {
        "aa": 16_000,
        "bb": 16_000,
    }
    expected = Counter(
        (doc_id, "aa" if (text or "").strip() else "und", "und")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        row_multiset(
            identify_language(odd_docs, {"aa": dictionaries["aa"]}),
            "doc_id",
            "closest",
            "language",
        )
        == expected
    )
    assert fit_dictionaries(no_docs) == {}
    assert row_multiset(identify_language(odd_docs, {}), "closest", "score") == {
        ("und", 0.0): len(EDGE_CASE_ROWS)
    }
    assert identify_language(odd_docs, {"aa": b"a", "bb": b"b"}).count() == len(
        EDGE_CASE_ROWS
    )
    assert identify_language(no_docs, dictionaries).count() == 0
