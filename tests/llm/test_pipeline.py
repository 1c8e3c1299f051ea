"""End-to-end tests covering each corpus pipeline stage. The insults and the email address are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from riskflow.llm.jobs import PACKING_TOKENIZER
from riskflow.llm.tokens import tokenizer_path
from tests.datasets import frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    reference_token_ids,
    prose,
)


def write_corpus(spark, corpus_dir, rows, labels):
    docs = documents(spark, rows, clashing=True).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    frame(spark, "doc_id long, toxic int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return docs


def test_applies_every_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    clean = [(100 + seed, prose(seed, 100)) for seed in range(60)]
    toxic = [
        (200 + seed, " grobwit ".join(prose((seed, part), 25) for part in range(4)))
        for seed in range(30)
    ]
    exact_dup = (300, clean[0][1])
    line_dup = (301, f"own line\n{clean[1][1]}")
    near_dup = (302, f"{clean[2][1]} again")
    pii_row = (303, "write to someone@example.com")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic[:-3]]
    docs = write_corpus(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, *clean, *toxic, exact_dup, line_dup, near_dup, pii_row],
        labels,
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))

    expected = {
        "toxicity": [*EDGE_CASE_ROWS, *clean, exact_dup, line_dup, near_dup, pii_row],
        "line_dedup": [*EDGE_CASE_ROWS, *clean, (301, "own line"), near_dup, pii_row],
        "near_dedup": [*set(EDGE_CASE_ROWS), *clean, (301, "own line"), pii_row],
        "pii": [
            *set(EDGE_CASE_ROWS),
            *clean,
            (301, "own line"),
            (303, "write to [EMAIL]"),
        ],
    }
    for name, rows in expected.items():
        stage_df = spark.read.parquet(str(tmp_path / "output" / name))
        assert stage_df.dtypes == docs.dtypes and row_multiset(
            stage_df, "doc_id", "text"
        ) == Counter(rows), name
        assert stage_df.filter("NOT n_chars <=> length(text)").isEmpty()
    encoded = reference_token_ids(tokenizer_path(PACKING_TOKENIZER), expected["pii"])
    expected_pieces = Counter(
        (doc_id, ids[start : start + 8192])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 8192)
    )
    assert row_multiset(pieces, "doc_id", "ids") == expected_pieces

    failing_stages = [
        (name, lambda *_: pytest.fail("a stage ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output")).count()
        == expected_pieces.total()
    )


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
