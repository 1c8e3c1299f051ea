"""Candidate pair generation and connected components for any locality-sensitive hashing (LSH) scheme.

A *node* is one distinct item with an array of ``buckets``, one per hash table. Nodes that are
already known to be connected form a *group*, and only nodes in different groups are compared.
Comparisons run in tiles of bounded size, so no task has to hold a whole bucket in memory, and
only pairs emitted by the comparison are materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskflow.llm.arrays import list_array_to_matrix, bounded_slices, concat_ranges
from riskflow.llm.corpus import map_batches, join_lookup
from riskflow.operators.joins import lookup_join
from riskflow.operators.linking import component_roots
from riskflow.workspace import materialize

BLOCK_NODES = 512
PAIR_BATCH_SIZE = 2**14
LINKS_PER_TASK = 2**20

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

_TILE_KEY = ["bucket", "low", "high"]


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket's ``table`` and minimum node (``pivot``)."""
    members = nodes.select("node", posexplode("buckets").alias("table", "bucket"))
    sizes = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return materialize(
        join_lookup(
            members, materialize(sizes.filter("size > 1").drop("size")), ["bucket"]
        )
    )


def _replicate_to_tiles(
    members: DataFrame, nodes: DataFrame, block_nodes: int
) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate every node to its tiles (pairs of blocks).

    The largest group in an oversized bucket gets dedicated inner blocks, which are never paired with each other.
    """
    sizes = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "group")).alias("largest"),
        )
        .filter(col("size") > col("largest.count"))
    )
    inner_group = when(col("size") > block_nodes, col("largest"))
    inner_size = coalesce(inner_group["count"], lit(0))
    layouts = sizes.select(
        "bucket",
        inner_group["group"].alias("inner_group"),
        ceil((col("size") - inner_size) / block_nodes).alias("outer"),
        ceil(inner_size / block_nodes).alias("inner"),
    )
    outer = col("outer")
    inner = col("inner")
    node_hash = xxhash64("node")
    is_inner = col("group") == col("inner_group")
    return (
        join_lookup(members, materialize(layouts), ["bucket"])
        .join(nodes, "node")
        .withColumn(
            "block",
            when(is_inner, outer + pmod(node_hash, inner)).otherwise(
                pmod(node_hash, outer)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(lit(0), when(is_inner, outer).otherwise(outer + inner) - 1)
            ),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_TILE_KEY, "block", "table", "group", *nodes.columns)
    )


def _run_ends(rows: pa.RecordBatch, key_columns: Sequence[str]) -> np.ndarray:
    """Return the exclusive end index of each row's run of equal keys. Rows must be sorted by ``key_columns``."""
    keys = np.stack([rows[name].to_numpy() for name in key_columns])
    ends = (
        np.flatnonzero(np.append((keys[:, 1:] != keys[:, :-1]).any(axis=0), True)) + 1
    )
    return np.repeat(ends, np.diff(ends, prepend=0))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(np.searchsorted(_run_ends(rows, _TILE_KEY), len(rows)))
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _pairs(rows: pa.RecordBatch) -> Pairs:
    """Yield the row indices of candidate pairs. A pair is emitted only for the first hash table it collides in."""
    indices = np.arange(len(rows))
    tile_ends = _run_ends(rows, _TILE_KEY)
    is_diagonal = rows["low"].to_numpy() == rows["high"].to_numpy()
    right_starts = np.where(
        is_diagonal, indices + 1, _run_ends(rows, [*_TILE_KEY, "block"])
    )
    num_pairs = tile_ends - right_starts
    groups = rows["group"].to_numpy()
    tables = rows["table"].to_numpy()
    buckets = list_array_to_matrix(rows["buckets"])
    for chunk in bounded_slices(num_pairs, PAIR_BATCH_SIZE):
        left = np.repeat(indices[chunk], num_pairs[chunk])
        right = concat_ranges(right_starts[chunk], num_pairs[chunk])
        is_cross_group = groups[left] != groups[right]
        left = left[is_cross_group]
        right = right[is_cross_group]
        is_first_collision = (buckets[left] == buckets[right]).argmax(axis=1) == tables[
            left
        ]
        yield left[is_first_collision], right[is_first_collision]


def compare_across_groups(
    members: DataFrame,
    nodes: DataFrame,
    compare: Callable[[pa.RecordBatch, Pairs], Iterator[Sequence]],
    columns: str,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Apply ``compare`` exactly once to every pair of nodes that share a bucket but not a group.

    ``members`` is the output of ``find_shared_buckets`` plus a ``group`` column. ``compare`` receives a batch
    with the columns of ``nodes`` and pairs of row indices, and yields arrays matching the ``columns`` schema.
    """

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows in _rebatch_by_tile(batches):
            yield from compare(rows, _pairs(rows))

    tiles = _replicate_to_tiles(
        materialize(members.select("bucket", "table", "node", "group")),
        nodes,
        block_nodes,
    )
    # Sorting into a total order makes the batches, and therefore the output, deterministic across task retries.
    return map_batches(
        tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "block", "node"),
        compare_partition,
        columns,
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair, updating ``roots`` in place to the minimum index of each component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Contract each chunk of about ``LINKS_PER_TASK`` edges into star graphs with the same connectivity."""

    def contract_to_stars(edge_batches: list[np.ndarray]) -> Sequence:
        nodes, endpoints = np.unique(np.hstack(edge_batches), return_inverse=True)
        roots = np.arange(len(nodes))
        union_components(roots, *endpoints.reshape(2, -1))
        return nodes, nodes[roots]

    edge_batches, num_edges = [], 0
    for batch in batches:
        edge_batches.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= LINKS_PER_TASK:
            yield contract_to_stars(edge_batches)
            edge_batches, num_edges = [], 0
    if num_edges:
        yield contract_to_stars(edge_batches)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root``, given materialized ``node``/``other`` edges.

    Edges are first contracted within each partition, which reduces the number of distributed iterations.
    """
    coalesced = edges.select("node", "other").coalesce(
        edges.count() // LINKS_PER_TASK + 1
    )
    return component_roots(
        map_batches(coalesced, _contract_edges, "node long, other long"),
        "node",
        "other",
    )


def with_component_minimum(nodes: DataFrame, roots: DataFrame, value: str) -> DataFrame:
    """Replace each node's ``value`` with the minimum over its connected component."""
    with_roots = materialize(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    minimums = with_roots.groupBy("root").agg(F.min(value).alias(value))
    return lookup_join(with_roots.drop(value), materialize(minimums), ["root"]).drop(
        "root"
    )
