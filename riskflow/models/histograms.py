"""Histogram-based gradient boosting for large training sets, with one Spark aggregation per tree level.

Each row is stored as the bin indices of its non-zero features. Memory and time per row therefore scale with
the number of input columns, not the number of one-hot or hashed slots.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sequence, unwrap_udt

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_ROWS = 4_000_000
# Maximum (node, bin) pairs aggregated per pass; wider levels take several passes.
PASS_CELLS = 2**16
# Above this many partitions, partial histograms are merged on the executors before reaching the driver.
DIRECT_TASKS = 32
# Recompute margins from scratch at this interval, in trees, to keep the RDD lineage short.
LINEAGE_TREES = 25
# Gains within this relative tolerance differ only by summation order; ties go to the lowest bin.
TIE_TOLERANCE = 1e-10


class Bins:
    """The intervals between each feature's thresholds, indexed globally across features. Bin ``count`` is padding."""

    def __init__(self, thresholds: Sequence[Sequence[float]]):
        self.starts = np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])
        self.count = int(self.starts[-1])
        self.dtype = np.min_scalar_type(self.count)
        self.features = np.repeat(np.arange(len(thresholds)), np.diff(self.starts))
        self.upper_ends = np.concatenate([[*edges, np.inf] for edges in thresholds])
        self.of_zero = self.find(np.arange(len(thresholds)), np.zeros(len(thresholds)))

    def find(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, using binary search over its feature's bins."""
        low = self.starts[features]
        high = self.starts[features + 1] - 1
        while (low < high).any():
            middle = (low + high) >> 1
            is_above = values > self.upper_ends[middle]
            low = np.where(is_above, middle + 1, low)
            high = np.where(is_above, high, middle)
        return low


class SplitLimits(NamedTuple):
    """Stopping criteria for node splitting."""

    max_depth: int
    min_gain: float
    min_leaf_share: float


@dataclass
class Node:
    """A tree node whose children are at indices ``left`` and ``left + 1``.

    ``totals`` holds the row count and the sums of weights, weighted targets and weighted squared targets.
    """

    totals: np.ndarray
    depth: int = 0
    left: int | None = None
    last_left_bin: int = 0
    gain: float = 0.0

    @property
    def mean(self) -> float:
        return float(self.totals[2] / self.totals[1])


class _Block(NamedTuple):
    """A batch of a few thousand rows; ``codes`` has one column of bin indices per row."""

    codes: np.ndarray
    signs: np.ndarray
    weights: np.ndarray
    margins: np.ndarray | None = None

    def take(self, indices: np.ndarray) -> _Block:
        return self._make(
            None if array is None else array.take(indices, axis=-1) for array in self
        )

    def targets(self) -> np.ndarray:
        """Return the next tree's targets: signed labels for the first, then the negative logistic loss gradient."""
        if self.margins is None:
            return self.signs
        with np.errstate(over="ignore"):
            return 4 * self.signs / (1 + np.exp(2 * self.signs * self.margins))


class _ArrayTree:
    """An array-backed tree. A row takes the default (zero-value) branch unless it has a bin in the node's range."""

    def __init__(self, nodes: Sequence[Node], bins: Bins):
        self._depth = max(node.depth for node in nodes)
        self._firsts, self._spans = np.zeros((2, len(nodes)), bins.dtype)
        self._next = np.repeat(np.arange(len(nodes)), 2).reshape(-1, 2)
        for node_id, node in enumerate(nodes):
            if node.left is not None:
                feature = bins.features[node.last_left_bin]
                split_bin = node.last_left_bin + 1
                default_side = int(bins.of_zero[feature] >= split_bin)
                start, end = (
                    (bins.starts[feature], split_bin)
                    if default_side
                    else (split_bin, bins.starts[feature + 1])
                )
                self._firsts[node_id], self._spans[node_id] = start, end - start
                self._next[node_id] = (
                    node.left + default_side,
                    node.left + 1 - default_side,
                )

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(codes.shape[1], np.intp)
        for _ in range(self._depth):
            # Bin indices are unsigned, so those below the range wrap around and fail the comparison.
            in_range = (
                codes - self._firsts.take(node_ids) < self._spans.take(node_ids)
            ).any(axis=0)
            node_ids = self._next.take(2 * node_ids + in_range)
        return node_ids


def binned_blocks(examples: DataFrame, size: int, bins: Bins) -> RDD:
    """Bin ``size`` examples for ``fit_boosted_trees``. Their columns are a vector, a 0/1 label and a weight."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["values"].value_lengths().to_numpy()
            codes = np.full(
                (len(batch), lengths.max(initial=0)), bins.count, bins.dtype
            )
            bin_indices = bins.find(
                batch["slots"].flatten().to_numpy(),
                batch["values"].flatten().to_numpy(),
            )
            codes[np.arange(codes.shape[1]) < lengths[:, None]] = bin_indices
            arrays = {
                "codes": codes.T,
                "signs": batch["sign"].to_numpy(),
                "weights": batch["weight"].to_numpy(),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def decode(row: Row) -> _Block:
        signs = np.frombuffer(row.signs, np.int8)
        return _Block(
            np.frombuffer(row.codes, bins.dtype).reshape(-1, len(signs)),
            signs,
            np.frombuffer(row.weights),
        )

    features, label, weight = map(col, examples.columns)
    vector = unwrap_udt(features)
    entries_df = examples.select(
        coalesce(
            vector["indices"], sequence(lit(0), F.size(vector["values"]) - 1)
        ).alias("slots"),
        vector["values"].alias("values"),
        (2 * label - 1).cast("tinyint").alias("sign"),
        weight.cast("double").alias("weight"),
    )
    num_partitions = max(
        examples.sparkSession.sparkContext.defaultParallelism,
        math.ceil(size / TASK_ROWS),
    )
    return (
        entries_df.coalesce(num_partitions)
        .mapInArrow(encode, "codes binary, signs binary, weights binary")
        .rdd.map(decode)
    )


def _update_margins(
    parts: tuple, steps: Sequence[tuple[_ArrayTree, np.ndarray]]
) -> tuple:
    """Add the predictions of the trees in ``steps`` to a block's margins.

    Returns a plain tuple: a cached ``_Block`` would be pickled with its class, which every pass would rebuild.
    """
    block = _Block._make(parts)
    for tree, leaf_values in steps:
        predictions = leaf_values.take(tree.leaves(block.codes))
        block = block._replace(
            margins=(
                predictions if block.margins is None else block.margins + predictions
            )
        )
    return tuple(block)


def _histograms(
    blocks: RDD, nodes: Sequence[Node], wanted: list[int], bins: Bins
) -> np.ndarray:
    """Aggregate (leaf, statistic, bin) histograms for the ``wanted`` leaves.

    The last two entries on the bin axis are the padding bin and the total over all of the leaf's rows.
    """
    shape = (4, len(wanted), bins.count + 2)
    tree = _ArrayTree(nodes, bins)
    node_to_position = np.full(len(nodes), -1)
    node_to_position[wanted] = range(len(wanted))

    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[np.ndarray]:
        totals = np.zeros(shape)
        for block in map(_Block._make, partition):
            positions = node_to_position.take(tree.leaves(block.codes))
            if len(active_rows := np.flatnonzero(positions >= 0)) < len(positions):
                block = block.take(active_rows)
                positions = positions.take(active_rows)
            flat_indices = (positions * shape[2] + block.codes).ravel()
            targets = block.targets()
            weighted_targets = block.weights * targets
            for sums, values in zip(
                totals,
                (None, block.weights, weighted_targets, weighted_targets * targets),
            ):
                tiled_values = (
                    None if values is None else np.tile(values, len(block.codes))
                )
                sums += np.bincount(flat_indices, tiled_values, sums.size).reshape(
                    sums.shape
                )
                sums[:, -1] += np.bincount(positions, values, len(sums))
        yield totals.swapaxes(0, 1)

    return blocks.mapPartitions(aggregate_partition).treeReduce(
        np.add, 1 if blocks.getNumPartitions() <= DIRECT_TASKS else 2
    )


def _find_best_split(
    histogram: np.ndarray, bins: Bins, min_weight: float
) -> tuple[float, int, np.ndarray]:
    """Return the best split's variance reduction, its last left bin, and the left child's totals."""
    node_totals = histogram[:, -1:]
    bin_totals = histogram[:, : bins.count].astype(np.longdouble)
    zero_totals = node_totals - np.add.reduceat(bin_totals, bins.starts[:-1], axis=1)
    bin_totals[:, bins.of_zero] += zero_totals * (zero_totals[0] > 0)
    prefix_sums = np.pad(bin_totals.cumsum(axis=1), ((0, 0), (1, 0)))
    left = (prefix_sums[:, 1:] - prefix_sums[:, bins.starts[bins.features]]).astype(
        float
    )
    right = node_totals - left
    min_child_totals = np.minimum(left, right)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / node_totals[1]) ** 2
        )
    gains[
        (min_child_totals[0] == 0)
        | (min_child_totals[1] <= 0)
        | (min_child_totals[1] < min_weight)
    ] = -np.inf
    best_bin = int(np.argmax(gains >= gains.max() * (1 - TIE_TOLERANCE)))
    return float(gains[best_bin]), best_bin, left[:, best_bin].copy()


def _grow_tree(blocks: RDD, bins: Bins, limits: SplitLimits) -> list[Node]:
    """Grow one regression tree. Only the smaller child is aggregated; its sibling uses histogram subtraction."""
    nodes = [Node(np.zeros(4))]
    pending_splits = []
    nodes_per_pass = max(1, PASS_CELLS // bins.count)

    def split_node(node: Node, histogram: np.ndarray) -> None:
        node.totals = histogram[:, -1].copy()
        gain, last_left_bin, left_totals = _find_best_split(
            histogram, bins, limits.min_leaf_share * nodes[0].totals[1]
        )
        if gain >= limits.min_gain and node.depth < limits.max_depth:
            node.left, node.last_left_bin, node.gain = len(nodes), last_left_bin, gain
            nodes.extend(
                [
                    Node(left_totals, node.depth + 1),
                    Node(node.totals - left_totals, node.depth + 1),
                ]
            )
            if node.depth + 1 < limits.max_depth:
                children_by_size = sorted(
                    [node.left, node.left + 1], key=lambda child: nodes[child].totals[0]
                )
                pending_splits.append((*children_by_size, histogram))

    split_node(nodes[0], _histograms(blocks, nodes, [0], bins)[0])
    while pending_splits:
        # Process splits in LIFO order to keep few histograms in memory, regardless of tree width.
        batch = [
            pending_splits.pop()
            for _ in range(min(nodes_per_pass, len(pending_splits)))
        ]
        histograms = _histograms(
            blocks, nodes, [smaller for smaller, _, _ in batch], bins
        )
        for (smaller, larger, parent_hist), smaller_hist in zip(batch, histograms):
            larger_hist = parent_hist - smaller_hist
            split_node(nodes[smaller], smaller_hist)
            split_node(nodes[larger], larger_hist * (larger_hist[0] > 0))
    return nodes


def fit_boosted_trees(
    binned_rdd: RDD, bins: Bins, tree_weights: Sequence[float], limits: SplitLimits
) -> list[list[Node]]:
    """Fit one tree per entry in ``tree_weights`` on all rows of an RDD from ``binned_blocks``."""
    trees, steps, cached_rdds = [], [], []
    try:
        for index, weight in enumerate(tree_weights):
            source_rdd, pending_steps = (
                (cached_rdds[-1], steps[-1:])
                if index % LINEAGE_TREES
                else (binned_rdd, steps[:])
            )
            cached_rdds.append(
                source_rdd.map(partial(_update_margins, steps=pending_steps)).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
            )
            nodes = _grow_tree(cached_rdds[-1], bins, limits)
            trees.append(nodes)
            steps.append(
                (
                    _ArrayTree(nodes, bins),
                    weight * np.array([node.mean for node in nodes]),
                )
            )
            if index:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees
