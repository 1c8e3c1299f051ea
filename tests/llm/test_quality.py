"""Tests for quality metrics against a pure-Python reference, and for the false rejection rate bound."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskflow.llm import jobs
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.quality import (
    STRICTNESS_LEVELS,
    METRIC_COLUMNS,
    binomial_upper_bound,
    choose_level,
    evaluate_quality,
    measure_texts,
)
from tests.datasets import frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    prose,
    split_words,
)


def plain_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_results(rows):
    doc_metrics = ((doc_id, plain_measures(text)) for doc_id, text in rows)
    return Counter(
        (doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        for doc_id, counts in doc_metrics
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab  \n\n\t\r\x0b\x1c\xa0#|é😀", max_size=40), min_size=1, max_size=5
    )
)
def test_metrics_match_python_reference(texts):
    assert list(zip(*measure_texts(pa.array(texts))[:5])) == list(
        map(plain_measures, texts)
    )


def test_job_computes_metrics_and_rejects_mostly_low_quality_documents(spark, data_dir):
    result_df = jobs.quality_verdicts(spark, data_dir)
    rows = read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    assert row_multiset(
        result_df, "doc_id", *METRIC_COLUMNS[:5], "base_failed"
    ) == reference_quality_results(rows)
    labels = read_corpus_table(spark, data_dir, "labels")
    labelled_df = result_df.filter("NOT base_failed AND level > 0").join(
        labels, "doc_id"
    )
    outcomes = row_multiset(labelled_df, "quality", "kept")
    assert (
        outcomes[1, False] < 0.05 * outcomes[1, True]
        and outcomes[0, True] < 0.1 * outcomes[0, False]
    )


@pytest.mark.parametrize(("events", "trials"), [(0, 59), (3, 100), (40, 900)])
def test_binomial_upper_bound_matches_tail_probability(events, trials):
    rate = binomial_upper_bound(events, trials, 0.05)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert tail == pytest.approx(0.05)


def test_false_rejection_bound_holds_when_stricter_levels_always_score_better():
    probabilities = np.array(
        [0, *[0.004] * STRICTNESS_LEVELS, 1 - 0.004 * STRICTNESS_LEVELS]
    )
    samples = np.random.default_rng(1).multinomial(400, probabilities, size=300)
    true_rates = np.array(
        [
            0.004
            * choose_level(good_counts, np.full(STRICTNESS_LEVELS + 2, 999), 0.05, 0.1)[
                0
            ]
            for good_counts in samples
        ]
    )
    assert (true_rates > 0.05).mean() <= 0.1 and np.median(true_rates) > 0.025


def test_calibrates_thresholds_per_stratum_with_shared_error_probability(spark):
    def make_text(seed, num_symbols):
        return prose(seed, 100) + "#" * num_symbols

    # 70 good examples suffice for a single stratum, but not when four strata share the error probability.
    strata = {"prose": (100, 0), "code": (100, 60), None: (100, 0), "few": (70, 0)}
    examples = [
        (make_text((name, n), num_symbols), name, 1)
        for name, (size, num_symbols) in strata.items()
        for n in range(size)
    ]
    examples += [
        (make_text((name, "bad"), num_symbols + 30), name, 0)
        for name, (_, num_symbols) in strata.items()
    ]
    examples += [(make_text("copied", 0), "few", 1)] * 50
    docs = documents(
        spark, [(doc_id, text, name) for doc_id, (text, name, _) in enumerate(examples)]
    )
    labels = frame(
        spark,
        "doc_id long, quality int",
        [(doc_id, row[2]) for doc_id, row in enumerate(examples)] * 2,
    )
    result_df = evaluate_quality(docs, labels)
    rejected = row_multiset(
        result_df.filter("NOT kept"), "stratum", "n_symbols", "failed_rules"
    )
    assert rejected == Counter(
        [
            ("prose", 30, ("symbols",)),
            ("code", 90, ("symbols",)),
            (None, 30, ("symbols",)),
        ]
    )
    assert (
        result_df.count() == len(examples)
        and result_df.filter("false_rejection_bound > 0.05").isEmpty()
    )


def test_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    labels = frame(
        spark,
        "doc_id long, quality int",
        [(None, 1), (4, None), (4, 0), (4, 1), (5, 7), (999, 1)],
    )
    result_df = evaluate_quality(odd_docs, labels)
    assert row_multiset(
        result_df, "doc_id", *METRIC_COLUMNS[:5], "base_failed"
    ) == reference_quality_results(EDGE_CASE_ROWS)
    assert result_df.filter("kept = base_failed").isEmpty()
    assert evaluate_quality(no_docs, labels.limit(0)).count() == 0
