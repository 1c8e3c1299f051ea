"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

LSH banding generates candidate pairs. An *odd sketch* (Mitzenmacher, Pagh and Pham, 2014)
compresses a MinHash signature into a parity bitmap in which shared samples cancel under XOR, so
128 bytes estimate a high similarity almost as well as a 2 KB signature. Only candidates that pass
the sketch filter have their texts fetched and their full shingle sets compared.

Duplicate clusters take linear work. Identical shingle sets collapse into one node. The first pass
compares each node only with the pivots of its buckets, which connects nearly all duplicates. The
second pass compares all pairs that share a bucket but are still in different components, so no
connection between colliding documents is lost.

Candidate pairs are never fully expanded into rows. Each node is assigned to a bounded-size *cell*
with its likely matches, and a node *probes* a cell once, however many candidates it has there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
    zip_with,
)

from riskflow.llm.arrays import (
    list_array_to_matrix,
    chunk_batches,
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from riskflow.llm.buckets import (
    BLOCK_NODES,
    Pairs,
    compare_across_groups,
    connected_components,
    find_shared_buckets,
    with_component_minimum,
)
from riskflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    to_keyed_structs,
    transform_column,
    doc_id,
    document_key,
    map_batches,
    screen,
    sanitized_text,
)
from riskflow.operators.joins import lookup_join
from riskflow.workspace import materialize

# Small enough for a chunk's shingles to stay in the CPU cache across all hash functions.
SKETCH_CHUNK_BYTES = 2**19
# Drop a candidate only if its sketch distance is this many standard deviations above the mean at the threshold.
SKETCH_DEVIATIONS = 4.5
# Per-node overhead, in shingles, so that cells of very short texts are also bounded in size.
NODE_SHINGLES = 128


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. The defaults miss about 2 in 100,000 pairs at the threshold, 1 in 8 million at 0.8."""

    shingle_words: int = 5
    threshold_percent: int = 75
    samples: int = 512
    bands: int = 40
    band_rows: int = 5
    sketch_bits: int = 1024
    block_nodes: int = BLOCK_NODES
    cell_shingles: int = 2**15

    def __post_init__(self) -> None:
        if self.bands * self.band_rows > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit the samples, and a sketch must be whole 64-bit words"
            )

    @cached_property
    def max_odd_bits(self) -> int:
        """Maximum plausible Hamming distance between the sketches of a near-duplicate pair."""
        similarity = self.threshold_percent / 100
        num_bits = self.sketch_bits
        flips = 2 * self.samples * (1 - similarity)
        slope = math.exp(-2 * flips / num_bits)
        variance = slope**2 * 2 * flips * similarity + num_bits / 4 * (
            1 - slope**2 * (1 + 4 * flips / num_bits)
        )
        return math.ceil(
            num_bits / 2 * (1 - slope) + SKETCH_DEVIATIONS * math.sqrt(variance)
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Zero-pad each text so that short texts form a full shingle and no shingle crosses a text boundary.
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = padded
    for shift in range(1, shingle_size):
        hashes = mix64(hashes[:-1]) + padded[shift:]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    sorted_shingles = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [
        np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        for shingles in sorted_shingles
    ]


def min_hashes(sets: Sequence[np.ndarray], num_samples: int) -> np.ndarray:
    """Compute one MinHash signature per set, mixing each minimum with the seed of its hash function."""
    sizes = np.array([len(shingles) for shingles in sets])
    values = (np.concatenate(sets) >> 32).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    seeds = mix64(np.arange(1, num_samples + 1, dtype=np.uint64))
    minima = np.empty((num_samples, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, row in zip(seeds.astype(np.uint32) | 1, minima):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(sets), num_samples), np.uint64)
    signatures[sizes > 0] = mix64(minima.T ^ seeds)
    return signatures


def odd_sketches(signatures: np.ndarray, num_bits: int) -> np.ndarray:
    """Build one parity bitmap per signature, packed into 64-bit words. Each sample flips one bit."""
    bit_indices = (signatures >> 32).astype(
        np.uint32
    ) % num_bits + num_bits * np.arange(len(signatures))[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=num_bits * len(signatures)) & 1
    )
    return (
        np.packbits(parities.astype(bool)).view(np.int64).reshape(len(signatures), -1)
    )


def odd_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)


def _compute_sketches(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Sequence:
        sets = shingle_sets(texts, settings.shingle_words)
        signatures = min_hashes(sets, settings.samples)
        bands = signatures[:, : settings.bands * settings.band_rows].reshape(
            len(sets), settings.bands, -1
        )
        return [
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            matrix_to_list_array(bands.sum(axis=2).view(np.int64)),
            matrix_to_list_array(odd_sketches(signatures, settings.sketch_bits)),
        ]

    texts = docs.select(
        struct(*document_key(), doc_id()).alias("doc"), sanitized_text()
    )
    output_schema = (
        "n_shingles long, set_key binary, buckets array<long>, sketch array<long>"
    )
    return transform_column(
        texts, "text", lambda: sketch_batch, output_schema, SKETCH_CHUNK_BYTES
    )


def _count_required_partitions(
    df: DataFrame, group_column: str, cell_shingles: int
) -> DataFrame:
    """Count the partitions (``parts``) each group needs for a partition to hold about ``cell_shingles`` shingles."""
    num_partitions = ceil(F.sum(col("n_shingles") + NODE_SHINGLES) / cell_shingles)
    return df.groupBy(group_column).agg(
        least(num_partitions, F.count("*")).alias("parts")
    )


def _node_partition_id(salt: str) -> Column:
    return pmod(xxhash64(lit(salt), "node"), col("parts"))


def _assign_cells(
    bucket_members: DataFrame, nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign a ``cell`` to each node in a shared bucket, co-locating nodes that have the same minimum pivot."""
    anchors = bucket_members.groupBy("node").agg(F.min("pivot").alias("anchor"))
    node_features = nodes.select("node", "first.*", "n_shingles", "buckets", "sketch")
    anchored = materialize(anchors.join(node_features, "node"))
    with_partition_counts = lookup_join(
        anchored,
        _count_required_partitions(anchored, "anchor", settings.cell_shingles),
        ["anchor"],
    )
    return materialize(
        with_partition_counts.withColumn(
            "cell", xxhash64("anchor", _node_partition_id("cell"))
        ).drop("parts")
    )


def _build_pivot_probes(
    bucket_members: DataFrame, cell_nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Pair each pivot ``node`` with every ``cell`` in which a member of its buckets passes the sketch filter."""
    pairs = (
        bucket_members.filter("node != pivot")
        .select("node", "pivot")
        .distinct()
        .join(cell_nodes, "node")
    )
    pivots = cell_nodes.select(
        col("node").alias("pivot"), col("sketch").alias("pivot_sketch")
    )
    sketch_pairs = lookup_join(
        pairs.select("pivot", "cell", "sketch"),
        pivots,
        ["pivot"],
        source=bucket_members,
    )
    bit_counts = zip_with(
        "sketch", "pivot_sketch", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    hamming_distance = aggregate(bit_counts, lit(0), lambda acc, count: acc + count)
    return sketch_pairs.filter(hamming_distance <= settings.max_odd_bits).select(
        col("pivot").alias("node"), "cell"
    )


def _build_remaining_probes(
    bucket_members: DataFrame, cell_nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Build probes covering all pairs that share a bucket, differ in ``group`` and pass the sketch filter."""

    def select_probes(batch: pa.RecordBatch, pairs: Pairs) -> Iterator[Sequence]:
        sketches = list_array_to_matrix(batch["sketch"])
        cells, row_to_cell = np.unique(batch["cell"], return_inverse=True)
        _, row_to_group, group_sizes = np.unique(
            batch["group"], return_inverse=True, return_counts=True
        )
        probe_keys = np.empty(0, np.int64)
        for left, right in pairs:
            is_candidate = (
                odd_bits(sketches[left], sketches[right]) <= settings.max_odd_bits
            )
            left = left[is_candidate]
            right = right[is_candidate]
            probe_indices = np.where(
                group_sizes[row_to_group[left]] <= group_sizes[row_to_group[right]],
                left,
                right,
            )
            probe_keys = np.append(
                probe_keys,
                np.unique(
                    probe_indices * len(cells)
                    + row_to_cell[left + right - probe_indices]
                ),
            )
        probe_indices, cell_indices = np.divmod(np.unique(probe_keys), len(cells))
        yield batch["node"].take(probe_indices), cells[cell_indices]

    members_with_group = bucket_members.join(cell_nodes.select("node", "group"), "node")
    node_sketches = cell_nodes.select("node", "cell", "buckets", "sketch")
    return compare_across_groups(
        members_with_group,
        node_sketches,
        select_probes,
        "node long, cell long",
        settings.block_nodes,
    )


class _CellIndex:
    """In-memory similarity index over one cell's nodes, built from ``(group, sketch, shingles)`` tuples."""

    def __init__(
        self,
        nodes: Sequence[tuple[int, np.ndarray, np.ndarray]],
        settings: MinHashSettings,
    ):
        groups, sketches, self._sets = zip(*nodes)
        self._groups = np.array(groups)
        self._sketches = np.stack(sketches)
        self._settings = settings
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._all_shingles = np.sort(np.concatenate(self._sets))
        self._merged_into: dict[int, int] = {}

    def _is_similar(
        self, overlap: np.ndarray | int, candidates: np.ndarray, probe_size: int
    ) -> np.ndarray:
        return 100 * overlap >= self._settings.threshold_percent * (
            probe_size + self._sizes[candidates] - overlap
        )

    def meet(
        self, group: int, sketch: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Probe the index, merging and yielding an edge for each other group that passes the exact Jaccard check."""
        while group in self._merged_into:
            group = self._merged_into[group]
        is_candidate = odd_bits(self._sketches, sketch) <= self._settings.max_odd_bits
        candidates = np.flatnonzero(is_candidate & (self._groups != group))
        # The probe's overlap with the whole cell is an upper bound on its overlap with any one node.
        positions = np.searchsorted(self._all_shingles, shingles)
        max_overlap = np.count_nonzero(
            self._all_shingles.take(positions, mode="clip") == shingles
        )
        for candidate in candidates[
            self._is_similar(
                np.minimum(max_overlap, self._sizes[candidates]),
                candidates,
                len(shingles),
            )
        ]:
            if (other_group := int(self._groups[candidate])) == group:
                continue
            overlap = len(
                np.intersect1d(shingles, self._sets[candidate], assume_unique=True)
            )
            if self._is_similar(overlap, candidate, len(shingles)):
                self._groups[self._groups == other_group] = self._merged_into[
                    other_group
                ] = group
                yield other_group, group


def _confirmed(
    probes: DataFrame, cell_nodes: DataFrame, docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Verify probes against the full texts and materialize the edges between groups as ``node`` and ``other``.

    A cell with too many probes for one task is replicated, and its probes are split across replicas by ``part``.
    """

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunk_batches(batches, "text"):
            columns = (
                chunk[name].to_pylist()
                for name in ("cell", "part", "is_guest", "group")
            )
            yield from zip(
                *columns,
                list_array_to_matrix(chunk["sketch"]),
                shingle_sets(chunk["text"], settings.shingle_words),
            )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, cell_rows in groupby(iter_shingled_rows(batches), key=itemgetter(0, 1)):
            sides = groupby(cell_rows, key=itemgetter(2))
            cell_index = _CellIndex(
                [build_row[3:] for build_row in next(sides)[1]], settings
            )
            if edges := [
                edge
                for _, probe_rows in sides
                for probe_row in probe_rows
                for edge in cell_index.meet(*probe_row[3:])
            ]:
                yield np.array(edges).T

    probes = materialize(probes.distinct())
    if probes.count() == 0:
        return probes.toDF("node", "other")
    node_columns = ["node", "group", "sketch", "n_shingles", *DOC_KEY_COLUMNS]
    probe_nodes = probes.join(cell_nodes.select(*node_columns), "node")
    partition_counts = materialize(
        _count_required_partitions(probe_nodes, "cell", settings.cell_shingles)
    )
    probe_side = lookup_join(
        probe_nodes, partition_counts, ["cell"], source=probes
    ).withColumn("part", _node_partition_id("visit"))
    build_side = cell_nodes.join(partition_counts, "cell").withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    sides = (
        df.select(
            "cell", "part", lit(df is probe_side).alias("is_guest"), *node_columns
        )
        for df in (probe_side, build_side)
    )
    assignments = materialize(DataFrame.unionByName(*sides))

    texts, _ = screen(
        docs.select(*document_key(), sanitized_text()), assignments, DOC_KEY_COLUMNS
    )
    with_text = lookup_join(
        assignments, texts.dropDuplicates(DOC_KEY_COLUMNS), DOC_KEY_COLUMNS
    ).repartition("cell", "part")
    build_side_first = with_text.sortWithinPartitions("cell", "part", "is_guest")
    return materialize(
        map_batches(build_side_first, verify_partition, "node long, other long")
    )


def _cluster_documents(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each row's ``n_shingles``, plus its ``doc`` and cluster representative ``first`` as key-and-id structs."""
    doc_sketches = materialize(_compute_sketches(docs, settings))
    nodes = materialize(
        doc_sketches.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "buckets", "sketch")
        .agg(F.min("doc").alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )
    bucket_members = find_shared_buckets(nodes)
    cell_nodes = _assign_cells(bucket_members, nodes, settings).withColumn(
        "group", col("node")
    )
    roots = connected_components(
        _confirmed(
            _build_pivot_probes(bucket_members, cell_nodes, settings),
            cell_nodes,
            docs,
            settings,
        )
    )
    cell_nodes = materialize(
        cell_nodes.join(roots, "node", "left").withColumn(
            "group", coalesce("root", "node")
        )
    )
    remaining_edges = _confirmed(
        _build_remaining_probes(bucket_members, cell_nodes, settings),
        cell_nodes,
        docs,
        settings,
    )
    if remaining_edges.count():
        roots = connected_components(
            remaining_edges.unionByName(roots.withColumnRenamed("root", "other"))
        )

    representatives = materialize(
        with_component_minimum(
            nodes.select("node", "set_key", "first"), roots, "first"
        ).drop("node")
    )
    clusters = lookup_join(
        doc_sketches.select("doc", "n_shingles", "set_key"),
        representatives,
        ["set_key"],
    )
    return clusters.select("doc", "n_shingles", coalesce("first", "doc").alias("first"))


def near_duplicate_clusters(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its cluster) and ``kept``.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two documents are connected when the
    Jaccard similarity of their full-text shingle sets is at or above the threshold. Null or blank
    texts have no shingles and no edges. Rows that share an id are each evaluated on their own text,
    so duplicate rows get the same result. ``component_id`` is null only if every member's id is
    null. Empty input produces empty output, and other columns are ignored.
    """
    document_id = col("doc.doc_id")
    component_id = col("first.doc_id")
    return _cluster_documents(docs, settings).select(
        document_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        document_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Deduplicate each cluster from ``near_duplicate_clusters``, keeping exactly one row with the minimum id.

    All columns are preserved. Null and blank texts are kept as singleton clusters. Identical rows are kept once.
    """
    duplicate_flags = _cluster_documents(docs, settings).select(
        "doc.*", (col("doc") != col("first")).alias("is_copy")
    )
    duplicate_keys = materialize(
        duplicate_flags.groupBy(*DOC_KEY_COLUMNS, "is_copy")
        .count()
        .filter("is_copy OR count > 1")
    )
    candidates, unique_docs = screen(
        to_keyed_structs(docs), duplicate_keys, DOC_KEY_COLUMNS
    )
    deduplicated = candidates.dropDuplicates(DOC_KEY_COLUMNS).join(
        duplicate_keys.filter("is_copy"), DOC_KEY_COLUMNS, "left_anti"
    )
    return deduplicated.unionByName(unique_docs).select("row.*")
