"""Tests for the toxicity classifier: gradients, sliding windows and held-out accuracy. The insults are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskflow.llm import jobs
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.toxicity import (
    PAD,
    Passages,
    ToxicitySettings,
    TokenizedTexts,
    drop_toxic,
    fit_network,
    fit_toxicity,
    score_toxicity,
)
from tests.brute_force import roc_area
from tests.datasets import frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    row_multiset,
    documents,
    prose,
)

INSULTS = ["grobwit", "grobface", "grobhead", "zlurp"]


def insulting(seed, length=100):
    words = prose(seed, length).split()
    rng = random.Random(seed)
    for index in rng.sample(range(length), 3):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


TEXTS = pa.array(
    [
        (prose if seed < 100 else insulting)(seed, 10 + seed % 4 * 30)
        for seed in range(150)
    ]
)
LABELS = np.repeat([0, 1], [100, 50])


@pytest.fixture(scope="module")
def model():
    return fit_network(TEXTS, LABELS)


def test_gradients_match_finite_differences():
    settings = ToxicitySettings(
        window=6, stride=4, embedding=2, hidden=3, passes=1, steps_per_pass=1
    )
    network = fit_network(TEXTS, LABELS, settings)
    rng = np.random.default_rng(1)
    weights = {
        name: 0.5 * rng.standard_normal(value.shape)
        for name, value in network.weights.items()
    }
    passages = Passages(TokenizedTexts(pa.array([insulting(1, 17), "ka lo"])), network)
    labels = np.array([0, 1])

    def compute_loss(overrides):
        return -np.log(
            np.abs(1 - labels - passages.worst(weights | overrides)[1])
        ).mean()

    for name, gradient in passages.gradients(
        weights, passages.worst(weights)[0], labels, 0.0, rng
    ).items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


@pytest.mark.parametrize("length", [0, 1, 32, 33, 56, 57, 1000])
def test_windows_overlap_and_cover_every_word(length):
    windows, _ = TokenizedTexts(
        pa.array([" ".join(f"w{i}" for i in range(length))])
    ).windows(32, 24)
    assert set(windows.ravel()) - {PAD} == set(range(length))
    assert np.array_equal(windows[24:, :-1], windows[:8, 1:])


def test_detects_unseen_spellings_and_toxicity_at_end_of_long_text(model):
    long_text = prose("long", 30_000)
    texts = [
        long_text,
        f"{long_text} {insulting(7, 60)}",
        "ka GROBNOSE!! lo, grobbrain mi grobfoot",
        prose("short", 20),
    ]
    assert list(model.score(pa.array(texts))[0] >= 0.5) == [False, True, True, False]


def test_held_out_auc_and_accuracy(spark, data_dir):
    labels = read_corpus_table(spark, data_dir, "labels")
    scored_pdf = jobs.toxicity_scores(spark, data_dir).join(labels, "doc_id").toPandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (
        roc_area(held_out_pdf.toxic, held_out_pdf.score) > 0.9
        and (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.93
    )


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model, no_docs):
    toxic = [
        (5, insulting(1)),
        (None, insulting(2)),
        (9, insulting(3)),
        (9, insulting(3)),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *toxic], clashing=True)
    filtered_df = drop_toxic(docs, model)
    assert row_multiset(filtered_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert_other_columns_untouched(filtered_df, docs)
    assert set(
        row_multiset(
            score_toxicity(docs, model).where("doc_id IN (1, 2, 3)"),
            "score",
            "n_windows",
        )
    ) == {(0.0, 0)}
    assert drop_toxic(no_docs, model).count() == 0


def test_scores_are_zero_when_training_data_lacks_a_class(spark, odd_docs, caplog):
    labels = frame(
        spark,
        "doc_id long, toxic int",
        [(4, 0), (4, 0), (1, 1), (3, 1), (None, 1), (5, None), (7, -1)],
    )
    untrained_model = fit_toxicity(
        odd_docs, labels, replace(ToxicitySettings(), max_rows=10)
    )
    assert "no toxicity model" in caplog.text
    assert row_multiset(score_toxicity(odd_docs, untrained_model), "score") == {
        (0.0,): len(EDGE_CASE_ROWS)
    }
