"""Near-duplicate embedding detection using Euclidean p-stable LSH and exact cosine similarity.

For unit vectors, cosine similarity maps to Euclidean distance, and a quantized Gaussian projection
tends to put nearby vectors in the same interval (Datar et al., "Locality-Sensitive Hashing Scheme
Based on p-Stable Distributions", 2004). Each hash table combines several projections into a bucket
key, and using several tables makes false negatives unlikely.

Duplicate groups are processed in linear time. Identical vectors collapse into one node. Nodes within
half the threshold angle of their neighbourhood's centroid form a *core*: by the triangle inequality
they are all linked, so their links are counted without pairwise comparison. All other candidate pairs
are verified by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from riskflow.llm.arrays import matrix_to_list_array, mix64, flatten_list_array
from riskflow.llm.buckets import (
    BLOCK_NODES,
    Pairs,
    compare_across_groups,
    connected_components,
    find_shared_buckets,
    union_components,
    with_component_minimum,
)
from riskflow.llm.corpus import let_bind, map_batches
from riskflow.operators.joins import lookup_join
from riskflow.workspace import materialize

VALUES_PER_BATCH = 2**20
# Prevents floating-point error from assigning two unlinked vectors to the same core.
CORE_MARGIN = 1e-9

_KEY_COLUMNS = ["key", "second_key"]


@dataclass(frozen=True)
class PStableSettings:
    """LSH parameters. ``miss_probability`` is the false negative rate for a pair exactly at ``threshold``.

    ``width`` is the interval width as a multiple of the distance at the threshold. ``stray_collisions``
    is the expected number of unrelated vectors that a vector collides with per hash table.
    """

    threshold: float = 0.98
    width: float = 6.0
    miss_probability: float = 1e-5
    stray_collisions: float = 0.1
    block_nodes: int = BLOCK_NODES
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @property
    def interval(self) -> float:
        return self.width * math.sqrt(2 - 2 * self.threshold)

    def collision_probability(self, cosine: float) -> float:
        """Return the probability that one projection maps two vectors to the same interval."""
        ratio = self.interval / math.sqrt(2 - 2 * cosine)
        return (
            math.erf(ratio / math.sqrt(2))
            - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
        )

    def shape(self, num_vectors: int) -> tuple[int, int]:
        """Return the table count and projections per table that satisfy ``miss_probability`` and ``stray_collisions``."""
        num_projections = max(
            1,
            math.ceil(
                math.log(
                    self.stray_collisions / (num_vectors + 1),
                    self.collision_probability(0),
                )
            ),
        )
        recall_per_table = self.collision_probability(self.threshold) ** num_projections
        return (
            math.ceil(math.log(self.miss_probability, 1 - recall_per_table)),
            num_projections,
        )


def _unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matching L2-normalized float64 vectors for each distinct dimension."""
    flat, offsets = flatten_list_array(vectors)
    values = flat.to_numpy()
    dimensions = np.diff(offsets)
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        matrix = (
            values[np.repeat(mask, dimensions)]
            .reshape(-1, dimension)
            .astype(np.float64)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield mask, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_buckets(
    nodes: DataFrame, num_vectors: int, settings: PStableSettings
) -> DataFrame:
    num_tables, num_projections = settings.shape(num_vectors)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        shifts = np.random.default_rng(settings.seed).random(
            num_tables * num_projections
        )
        salts = mix64(np.arange(1, len(shifts) + 1, dtype=np.uint64))
        projections = {}
        chunk_size = VALUES_PER_BATCH // len(shifts) + 1
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            buckets = np.empty((len(chunk), num_tables), np.uint64)
            for mask, normalized in _unit_vectors(chunk["vector"]):
                dimension = normalized.shape[1]
                if dimension not in projections:
                    rng = np.random.default_rng([settings.seed, dimension])
                    projections[dimension] = (
                        rng.standard_normal((dimension, len(shifts)))
                        / settings.interval
                    )
                intervals = (
                    np.floor(normalized @ projections[dimension] + shifts)
                    .astype(np.int64)
                    .view(np.uint64)
                )
                buckets[mask] = (
                    mix64(intervals + salts)
                    .reshape(-1, num_tables, num_projections)
                    .sum(axis=2)
                    + dimension
                )
            buckets = (
                mix64(buckets) ^ chunk["scope"].to_numpy().view(np.uint64)[:, None]
            )
            yield [*chunk.columns, matrix_to_list_array(buckets.view(np.int64))]

    return map_batches(
        nodes,
        hash_batches,
        StructType([*nodes.schema, *StructType.fromDDL("buckets array<long>")]),
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    def divide_elements(values: Column, divisor: Column) -> Column:
        return let_bind(
            divisor,
            lambda scale: transform(
                values, lambda value: try_divide(value.cast("double"), scale)
            ),
        )

    scaled = divide_elements(
        vector, array_max(transform(vector, lambda value: F.abs(value)))
    )
    return let_bind(
        scaled, lambda values: divide_elements(values, sqrt(_dot(values, values)))
    )


def _assign_cores(members: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return ``node``, ``core`` and ``copies`` for each node in a core. Core ids are negative, unlike node ids."""
    neighbourhoods = members.groupBy("node").agg((-1 - F.min("pivot")).alias("core"))
    unit_vector = _l2_normalize(col("vector")).alias("unit")
    candidates = materialize(
        neighbourhoods.join(nodes, "node").select("node", "core", "copies", unit_vector)
    )
    centroids = (
        candidates.select("core", posexplode("unit").alias("axis", "value"))
        .groupBy("core", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("core")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("mean"))
        .select("core", _l2_normalize(col("mean")).alias("centre"))
    )
    is_in_core = (
        _dot(col("unit"), col("centre")) >= math.sqrt((1 + threshold) / 2) + CORE_MARGIN
    )
    return materialize(
        lookup_join(candidates, materialize(centroids), ["core"])
        .filter(is_in_core)
        .select("node", "core", "copies")
    )


def _verify_candidate_pairs(
    members: DataFrame, nodes: DataFrame, settings: PStableSettings
) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and one reachable node (``other``), per batch of tiles."""

    def verify_batch(batch: pa.RecordBatch, pairs: Pairs) -> Iterator[Sequence]:
        ids, copies, scopes = (
            batch[name].to_numpy() for name in ("node", "copies", "scope")
        )
        dimension_groups = [
            (mask, np.cumsum(mask) - 1, normalized)
            for mask, normalized in _unit_vectors(batch["vector"])
        ]
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for left, right in pairs:
            cosines = np.zeros(len(left))
            for mask, row_index, normalized in dimension_groups:
                comparable = np.flatnonzero(
                    mask[left] & mask[right] & (scopes[left] == scopes[right])
                )
                for chunk in np.array_split(
                    comparable,
                    len(comparable) * normalized.shape[1] // VALUES_PER_BATCH + 1,
                ):
                    cosines[chunk] = np.einsum(
                        "ij,ij->i",
                        normalized[row_index[left[chunk]]],
                        normalized[row_index[right[chunk]]],
                    )
            left = left[cosines >= settings.threshold]
            right = right[cosines >= settings.threshold]
            np.add.at(
                link_counts, np.append(left, right), copies[np.append(right, left)]
            )
            union_components(roots, left, right)
        yield ids[link_counts > 0], ids[roots[link_counts > 0]], link_counts[
            link_counts > 0
        ]

    vectors = nodes.select("node", "buckets", "scope", "copies", "vector")
    output_schema = "node long, other long, links long"
    return materialize(
        compare_across_groups(
            members, vectors, verify_batch, output_schema, settings.block_nodes
        )
    )


def near_duplicate_vectors(
    embeddings: DataFrame, settings: PStableSettings = PStableSettings()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (its connected component's minimum id) and ``kept``.

    Two rows are linked when they have the same non-null ``label`` and the cosine similarity of their
    ``embedding`` values is at least the threshold. Vectors that are null, empty or zero, or contain a
    null or non-finite element, have no links, and vectors of different dimensions are never linked.
    Every row counts as a vector, so duplicate rows link to each other and get the same result.
    ``component_id`` is null only if all member ids are null. Empty input produces empty output, and
    other columns are ignored.
    """
    vector, label = col("embedding"), col("label")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    keyed = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        *(
            when(is_valid, xxhash64(lit(name), label, vector)).alias(name)
            for name in _KEY_COLUMNS
        ),
        xxhash64(label).alias("scope"),
        vector.alias("vector"),
    )
    distinct_vectors = (
        keyed.dropna(subset="key")
        .groupBy(*_KEY_COLUMNS, "scope", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("least"))
    )
    hashed = _with_buckets(distinct_vectors, embeddings.count(), settings)
    nodes = materialize(hashed.withColumn("node", monotonically_increasing_id()))
    members = find_shared_buckets(nodes)
    cores = _assign_cores(members, nodes, settings.threshold)
    grouped = members.join(cores, "node", "left").withColumn(
        "group", coalesce("core", "node")
    )
    verified_links = _verify_candidate_pairs(grouped, nodes, settings)

    core_sizes = materialize(cores.groupBy("core").agg(F.sum("copies").alias("size")))
    core_links = lookup_join(cores, core_sizes, ["core"]).select(
        "node", col("core").alias("other"), (col("size") - col("copies")).alias("links")
    )
    links = verified_links.unionByName(materialize(core_links))
    node_results = (
        with_component_minimum(
            nodes.select("node", *_KEY_COLUMNS, "copies", "least"),
            connected_components(links),
            "least",
        )
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            *_KEY_COLUMNS,
            "least",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )
    component_id = coalesce("least", "vec_id")
    return lookup_join(
        keyed.select("vec_id", *_KEY_COLUMNS), materialize(node_results), _KEY_COLUMNS
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
