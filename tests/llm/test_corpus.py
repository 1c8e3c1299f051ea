"""Tests for the shared corpus helpers: bounded sampling, membership prefilters and connected components."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad

from riskflow.llm import buckets, corpus
from riskflow.llm.arrays import chunk_batches
from riskflow.workspace import materialize
from tests.datasets import frame
from tests.llm.corpora import components, documents


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [(n, f"{n:04d}" * (1 if n % 2 else 25)) for n in range(2000)]
        + [(2001, "x" * 5000)],
    )
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("label"))
    sample = corpus.sample_texts(docs, labels, max_rows=30, max_bytes=1000)
    assert Counter(sample["label"].to_pylist()) == {0: 10, 1: 30}
    assert sample.equals(
        corpus.sample_texts(
            docs.union(docs).repartition(5), labels, max_rows=30, max_bytes=1000
        )
    )


@pytest.mark.parametrize(("max_keys", "most_passing"), [(10**6, 1200), (10, 10_000)])
def test_prefilter_has_no_false_negatives(spark, monkeypatch, max_keys, most_passing):
    monkeypatch.setattr(corpus, "MAX_FILTER_KEYS", max_keys)
    candidates_df, unmatched_df = corpus.screen(
        spark.range(10_000), spark.range(0, 10_000, 10), ["id"]
    )
    assert candidates_df.filter("id % 10 = 0").count() == 1000
    assert 10_000 - unmatched_df.count() == candidates_df.count() <= most_passing


def test_map_batches_limits_batch_size(spark):
    texts = spark.range(1000, numPartitions=1).select(
        lpad("id", 10_000, "x").alias("text")
    )
    sizes = corpus.map_batches(
        texts, lambda batches: ([[batch.nbytes]] for batch in batches), "size long"
    )
    assert sizes.agg(F.max("size")).first()[0] < 1.1 * corpus.BATCH_BYTES


@pytest.mark.parametrize(
    "lengths", [[], [0] * 50, [10**5], [5, 10**5, 5, 10**5], [700] * 20]
)
def test_chunk_batches_yields_each_row_once(lengths):
    texts = pa.array(["x" * length for length in lengths], pa.string())
    chunks = [
        chunk["text"].to_pylist()
        for chunk in chunk_batches([pa.record_batch({"text": texts})], "text", 2000)
    ]
    assert sum(chunks, []) == texts.to_pylist() and all(
        0 < len(chunk) < 12 for chunk in chunks
    )


def test_connected_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(buckets, "LINKS_PER_TASK", 20)
    rng = random.Random(1)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(120)]
    roots = buckets.connected_components(
        materialize(frame(spark, "node long, other long", edges).repartition(6))
    )
    expected_roots = enumerate(map(min, components(150, edges)))
    assert dict(roots.collect()) == {
        node: root for node, root in expected_roots if node != root
    }
