"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskflow.llm import jobs
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.embeddings import PStableSettings, near_duplicate_vectors
from riskflow.operators.reshape import create_report_df
from tests.llm.corpora import row_multiset, components

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    vectors = create_report_df(
        spark, records, "vec_id long, embedding array<double>, label int"
    ).repartition(3)
    return vectors.withColumns(
        {name: lit("theirs") for name in ("key", "vector", "node", "kept", "scope")}
    )


def brute_force_dedup(rows):
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and 0 < math.hypot(*vector) < math.inf
    }
    edges = [
        (i, j)
        for i, j in combinations(unit_vectors, 2)
        if rows[i][2] == rows[j][2]
        and len(unit_vectors[i]) == len(unit_vectors[j])
        and unit_vectors[i] @ unit_vectors[j] >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    expected = Counter()
    for index, component in enumerate(components(len(rows), edges)):
        min_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        expected[rows[index][0], degrees[index], min_id, rows[index][0] == min_id] += 1
    return expected


def test_job_matches_brute_force(spark, tiny_dir):
    rows = (
        read_corpus_table(spark, tiny_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert row_multiset(
        jobs.near_duplicate_embeddings(spark, tiny_dir), *COLUMNS
    ) == brute_force_dedup(rows)


def test_dense_sparse_and_chained_clusters_with_small_blocks(spark, as_if_huge):
    rng, vectors = np.random.default_rng(1), []
    for size, spread in [(150, 0.1), (60, 0.15), (40, 0.0), (50, 5.0)]:
        vectors += list(
            rng.choice([-1.0, 1.0], 16) + spread * rng.standard_normal((size, 16))
        )
    vectors += [
        np.array([math.cos(step * 0.15), math.sin(step * 0.15), *[0] * 14]) * (step + 1)
        for step in range(30)
    ]
    vectors += vectors[:20]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    assert row_multiset(
        near_duplicate_vectors(table(spark, rows), PStableSettings(block_nodes=8)),
        *COLUMNS,
    ) == brute_force_dedup(rows)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (22, [1.0, 2.0], 1),
        (None, [1e200, 2e200], 1),
        (23, [1e-200, 2e-200], 1),
        (24, [1.0, 2.0, 0.0], 1),
        (25, [1.0, 2.0], 2),
        (26, [-1.0, -2.0], 1),
        (None, [5.0, -1.0], 1),
        (27, [0.0, 3.0], 3),
        (28, [-0.0, 3.0], 3),
    ]
    actual = row_multiset(near_duplicate_vectors(table(spark, rows)), *COLUMNS)
    assert actual == brute_force_dedup(rows)
    assert actual[22, 3, 22, True] == 2


def test_empty_input(spark):
    assert near_duplicate_vectors(table(spark, [])).count() == 0


@pytest.mark.parametrize("vectors", [0, 10**3, 10**10])
def test_lsh_parameters_meet_recall_and_collision_targets(vectors):
    settings = PStableSettings()
    num_tables, num_projections = settings.shape(vectors)
    assert (
        1 - settings.collision_probability(0.98) ** num_projections
    ) ** num_tables <= settings.miss_probability
    assert (
        vectors * settings.collision_probability(0) ** num_projections
        <= settings.stray_collisions
    )
