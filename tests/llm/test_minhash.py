"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskflow.llm import jobs
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    min_hashes,
    near_duplicate_clusters,
    odd_bits,
    odd_sketches,
    shingle_sets,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    row_multiset,
    components,
    documents,
    prose,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(rows):
    shingles_by_row = [shingles(text) for _, text in rows]
    edges = (
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingles_by_row), 2)
        if left and 100 * len(left & right) >= 75 * len(left | right)
    )
    expected = Counter()
    for (doc_id, _), doc_shingles, component in zip(
        rows, shingles_by_row, components(len(rows), edges)
    ):
        min_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        expected[doc_id, len(doc_shingles), min_id, doc_id == min_id] += 1
    return expected


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_job_matches_brute_force(spark, tiny_dir):
    rows = read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    assert row_multiset(
        jobs.near_duplicate_documents(spark, tiny_dir), *COLUMNS
    ) == brute_force_dedup(rows)


def test_borderline_and_chained_clusters_with_small_blocks(spark, as_if_huge):
    original = prose("original", 200)
    chain_words = prose("chain", 1000).split()
    texts = [mutate_text(original, seed, seed % 9) for seed in range(150)]
    texts += [
        mutate_text(mutate_text(original, 1000, 7), seed, 1)
        for seed in range(2000, 2010)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 900, 12)]
    rows = list(zip(random.Random(1).sample(range(10**6), len(texts)), texts))
    clusters_df = near_duplicate_clusters(
        documents(spark, rows), MinHashSettings(block_nodes=8, cell_shingles=2000)
    )
    assert row_multiset(clusters_df, *COLUMNS) == brute_force_dedup(rows)


def test_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        *EDGE_CASE_ROWS,
        (20, " ".join(words)),
        (21, "\n".join(words[:79]).upper()),
        (22, " ".join(words[26:])),
        (23, "A TEXT without an id"),
        (24, "É"),
        (25, "é"),
    ]
    actual = row_multiset(
        near_duplicate_clusters(documents(spark, rows, clashing=True)), *COLUMNS
    )
    assert actual == brute_force_dedup(rows)
    assert {
        (21, 75, 20, False),
        (22, 74, 22, True),
        (25, 1, 25, True),
        (2, 0, 2, True),
    } <= set(actual)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = prose("copied", 100)
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (31, mutate_text(text, 1, 1)), (30, text), (32, text)],
        clashing=True,
    )
    deduped_df = drop_near_duplicates(docs)
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        {*EDGE_CASE_ROWS, (30, text)}
    )
    assert_other_columns_untouched(deduped_df, docs)


def test_empty_input(no_docs):
    assert near_duplicate_clusters(no_docs).count() == 0


@pytest.mark.parametrize(("shared", "passing"), [(900, 1.0), (750, 1.0), (500, 0.0)])
def test_odd_sketches_estimate_jaccard_without_false_negatives(shared, passing):
    settings = MinHashSettings()
    rng = np.random.default_rng(shared)
    unions = rng.integers(2**64, size=(300, 1000), dtype=np.uint64)
    num_exclusive = (1000 - shared) // 2
    left, right = (
        odd_sketches(min_hashes(list(sets), settings.samples), settings.sketch_bits)
        for sets in (unions[:, num_exclusive:], unions[:, :-num_exclusive])
    )
    hamming_distances = odd_bits(left, right)
    estimates = 1 + settings.sketch_bits / (4 * settings.samples) * np.log(
        1 - 2 * hamming_distances / settings.sketch_bits
    )
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.01)
    assert estimates.std() < 0.045
    assert (hamming_distances <= settings.max_odd_bits).mean() == passing


def test_shingles_do_not_cross_document_boundaries():
    texts = ["a b", "", "c d e f g h", "a b a b a b a b"]
    assert [len(doc_shingles) for doc_shingles in shingle_sets(pa.array(texts), 5)] == [
        1,
        0,
        2,
        2,
    ]
