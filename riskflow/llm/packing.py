"""Pack documents into training sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing
plan is computed from a histogram of lengths, so its size depends on the sequence length rather than
the corpus size. Document pieces are then assigned to slots by their rank among equal-length pieces.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from riskflow.llm.tokens import END_ID, tokenize
from riskflow.operators.reshape import create_report_df, shuffle_partitions
from riskflow.workspace import materialize

SEQUENCE_TOKENS = 2048
ID_BYTES = 4
MAX_SHARD_PIECES = 100_000

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, first_offset long, repeats long"


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences, each with pieces of the given ``lengths`` totaling ``used`` tokens."""

    used: int
    lengths: tuple[int, ...]
    count: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs, producing at most two patterns per length.

    When no pack has room, new packs are filled with as many pieces as fit. This matches assigning
    pieces one at a time and avoids creating one pack per piece for very frequent lengths.
    """
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot be placed in sequences of {capacity}"
            )
        while remaining:
            if packs and packs[0].used + length <= capacity:
                shortest = heapq.heappop(packs)
                repeats, count = 1, min(shortest.count, remaining)
                if count < shortest.count:
                    heapq.heappush(
                        packs, shortest._replace(count=shortest.count - count)
                    )
            else:
                repeats = min(capacity // length, remaining)
                shortest = PackingPattern(0, (), 0)
                count = remaining // repeats
            lengths = shortest.lengths + (length,) * repeats
            heapq.heappush(
                packs, PackingPattern(shortest.used + repeats * length, lengths, count)
            )
            remaining -= repeats * count
    return sorted(packs, reverse=True)


def _slots(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each distinct length in each pattern.

    A pattern holds fewer than ``sqrt(2 * capacity)`` distinct lengths, which bounds the number of slots.
    """
    assigned_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats * pattern.count
            yield {
                "length": length,
                "first_rank": first_rank,
                "end_rank": assigned_counts[length],
                "first_sequence": first_sequence,
                "first_offset": offset,
                "repeats": repeats,
            }
            offset += repeats * length
        first_sequence += pattern.count


def _with_rank(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are sharded to avoid skew, then offset per shard."""
    spark = pieces.sparkSession
    shard_size = min(
        sum(histogram.values()) // shuffle_partitions(spark) + 1, MAX_SHARD_PIECES
    )
    shard_counts = [
        {"length": length, "shards": count // shard_size + 1}
        for length, count in histogram.items()
    ]
    sharded = pieces.join(
        broadcast(create_report_df(spark, shard_counts, "length long, shards long")),
        "length",
    )
    sharded = sharded.withColumn("shard", pmod(xxhash64("number"), col("shards")))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("number")
    )
    ranked = sharded.withColumn("place", rank_in_shard).join(
        shard_offsets, ["length", "shard"]
    )
    return ranked.select(
        "piece", "length", (col("before") + col("place") - 1).alias("rank")
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` into full-length pieces plus a remainder.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    and ``ids`` encoded as little-endian uint32. A null or empty text yields one piece containing
    ``end_id``. All rows are processed, including duplicates and null ids. Other columns are ignored.
    """
    doc_tokens = expr(f"length(ids) div {ID_BYTES}")
    starts = sequence(lit(0), doc_tokens - 1, lit(capacity))
    parts = transform(
        starts,
        lambda start: substring("ids", start * ID_BYTES + 1, capacity * ID_BYTES),
    )
    return (
        tokenize(docs, tokenizer_file, end_id)
        .select("doc_id", doc_tokens.alias("doc_tokens"), parts.alias("parts"))
        .select("doc_id", "doc_tokens", posexplode("parts").alias("part", "ids"))
        .select(
            "doc_id",
            (col("part").cast("long") * capacity).alias("start"),
            doc_tokens.alias("length"),
            "doc_tokens",
            "ids",
        )
    )


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are overwritten. Equal-length pieces are
    interchangeable and are assigned in stored order. Empty input produces empty output.
    """
    piece_structs = pieces.select(
        struct("*").alias("piece"), col("length").cast("long").alias("length")
    )
    numbered_pieces = materialize(
        piece_structs.withColumn("number", monotonically_increasing_id()),
        compression="zstd",
    )
    # Clamp invalid lengths into two bins so that the histogram stays bounded until validation rejects them.
    length_bin = least(greatest("length", lit(0)), lit(capacity + 1))
    histogram = dict(numbered_pieces.groupBy(length_bin).count().collect())
    slots = create_report_df(
        pieces.sparkSession,
        list(_slots(shortest_pack_first(histogram, capacity))),
        _SLOT_SCHEMA,
    )

    rank = col("rank")
    first_rank = col("first_rank")
    sequence_id = col("first_sequence") + expr("(rank - first_rank) div repeats")
    offset = col("first_offset") + (rank - first_rank) % col("repeats") * col("length")
    return (
        _with_rank(numbered_pieces, histogram)
        .join(broadcast(slots), "length")
        .filter((first_rank <= rank) & (rank < col("end_rank")))
        .select(
            col("piece")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("piece")
        )
        .select("piece.*")
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids,
                capacity * ID_BYTES,
                lit(pad_id.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
