"""Tests for line deduplication against a brute-force search over all runs of lines."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from riskflow.llm import jobs
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.lines import delete_repeated_runs, winnow
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    row_multiset,
    documents,
    prose,
    split_words,
)


def brute_force_line_dedup(rows, min_lines=3, min_words=50):
    seen, expected = set(), Counter()
    for doc_id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(
                    lines[i].strip() for i in nonblank_indices[first : last + 1]
                )
                if run in seen and (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                ):
                    deleted.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        expected[doc_id, deduped_text, tuple(sorted(deleted))] += 1
    return expected


def test_job_matches_brute_force(spark, tiny_dir):
    rows = read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    actual = row_multiset(
        jobs.documents_without_repeated_lines(spark, tiny_dir),
        "doc_id",
        "text",
        "deleted_lines",
    )
    assert actual == brute_force_line_dedup(rows)
    assert any(deleted for _, _, deleted in actual)


def test_high_frequency_lines_match_brute_force(spark, as_if_huge):
    rng = random.Random(1)
    lines = ["", "  ", " a", "a\r", *(prose(seed, 1 + seed % 9) for seed in range(14))]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for doc_id in range(400)
    ]
    deduped_df = delete_repeated_runs(
        documents(spark, rows), min_lines=4, min_words=9, report_as="deleted"
    )
    assert row_multiset(
        deduped_df, "doc_id", "text", "deleted"
    ) == brute_force_line_dedup(rows, 4, 9)


def test_edge_case_rows_are_unchanged(odd_docs):
    deduped_df = delete_repeated_runs(odd_docs, drop_emptied=True)
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert_other_columns_untouched(deduped_df, odd_docs)


def test_removes_long_duplicates_keeps_short_lines_and_drops_emptied_documents(spark):
    passage = prose("passage", 50)
    later_row = (3, f"Home\nown\n{passage}\nend")
    rows = [
        (1, f"Home\n{passage}"),
        (2, f"{passage}\n"),
        later_row,
        later_row,
        (None, f"{passage}\nrest"),
        (4, "a\n" * 30_000),
    ]
    deduped_df = delete_repeated_runs(documents(spark, rows), drop_emptied=True)
    expected = [rows[0], *[(3, "Home\nown\nend")] * 2, (None, "rest"), (4, "a\n")]
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_empty_input(no_docs):
    assert delete_repeated_runs(no_docs).count() == 0


@given(st.lists(st.integers(0, 5), max_size=30))
def test_winnow_selects_rightmost_minimum_of_each_window(hashes):
    windows = [range(start, start + 4) for start in range(len(hashes) - 3)]
    expected = {min(window, key=lambda i: (hashes[i], -i)) for window in windows}
    actual = winnow(
        np.array(hashes, int),
        np.ones(len(hashes), int),
        np.array([0, len(hashes)]),
        4,
        50,
    )
    assert set(actual) == expected
