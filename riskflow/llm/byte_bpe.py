"""Byte-level BPE encoding and decoding from a rank file, producing the same token ids as tiktoken.

``pretokenizer`` splits texts into slices (pre-tokens). Each distinct slice is merged once per task and
then cached. Slice offsets are retained so that any span of a text can be decoded independently.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas import Index
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, greatest, lit

from riskflow.llm.arrays import (
    CHUNK_BYTES,
    bounded_slices,
    concatenate_groups,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    segment_sums,
    flatten_list_array,
    unpack_binary,
)
from riskflow.llm.corpus import (
    BatchTransform,
    transform_column,
    doc_id,
    map_batches,
    sanitized_text,
)
from riskflow.llm.merges import REMOVED_ID, NO_MERGE, SHORT_SLICE_BYTES, merge_short
from riskflow.llm.pretokenizer import Pretokenizer, char_offsets
from riskflow.llm.tokens import PieceCache

ENCODE_CHUNK_BYTES = 2 * 2**20


def read_ranks(rank_file: str) -> list[bytes | None]:
    """Parse lines of a base64 token and its rank into token bytes indexed by id, with None for missing ids."""
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens.get(rank) for rank in range(max(tokens) + 1)]


class PairMerger:
    """Applies BPE merges to the lowest-ranked adjacent pair, leftmost on ties, until no mergeable pair remains."""

    def __init__(self, tokens: Sequence[bytes | None]):
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.vocabulary = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), NO_MERGE], np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_long(self, ids: np.ndarray) -> None:
        """Merge a long slice in place using a linked list and a min-heap, skipping heap entries with a stale rank."""
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), NO_MERGE]
        size = len(ids)
        tokens = ids.tolist()
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = rank, REMOVED_ID, NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]], ranks[pos] = (
                next_pos[right],
                pos,
                NO_MERGE,
            )
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        int(self._merged[self._pairs.get_loc(pair)])
                        if pair in self._pairs
                        else NO_MERGE
                    )
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        ids[:] = tokens

    def __call__(self, slices: pa.Array) -> pa.Array:
        """Encode each slice as 32-bit token ids. A slice found in the vocabulary is encoded as that single token."""
        utf8, offsets = unpack_binary(slices)
        ids = self._byte_ids[utf8]
        merge_short(ids, offsets, self._ranks, lambda ranks: ranks)
        for index in np.flatnonzero(np.diff(offsets) > SHORT_SLICE_BYTES):
            self._merge_long(ids[offsets[index] : offsets[index + 1]])
        vocab_ids = (
            pc.index_in(slices, self.vocabulary).fill_null(REMOVED_ID).to_numpy()
        )
        ids[np.repeat(vocab_ids != REMOVED_ID, np.diff(offsets))] = REMOVED_ID
        ids[offsets[:-1][vocab_ids != REMOVED_ID]] = vocab_ids[vocab_ids != REMOVED_ID]
        return pack_binary(
            ids[ids != REMOVED_ID],
            lengths_to_offsets(segment_sums(ids != REMOVED_ID, offsets)),
        )


def encode_texts(
    texts: pa.Array, pretokenizer: Pretokenizer, merge: PieceCache
) -> list[pa.Array]:
    """Return each text's token ids and the start offsets of its slices, in code points and in tokens."""
    utf8, text_byte_offsets = unpack_binary(texts)
    char_to_byte = char_offsets(utf8)
    text_char_offsets = np.searchsorted(char_to_byte, text_byte_offsets)
    bounds = pretokenizer.slice_offsets(
        np.frombuffer(str(utf8, "utf-8").encode("utf-32-le"), "<u4"), text_char_offsets
    )
    ids, id_offsets = unpack_binary(
        merge(pack_binary(utf8, char_to_byte[bounds])), "i4"
    )
    text_slices = np.searchsorted(bounds, text_char_offsets)
    first_slice = text_slices[parent_indices(text_slices)]
    rel_starts = [
        (starts[:-1] - starts[first_slice]).astype(np.int32)
        for starts in (bounds, id_offsets)
    ]
    return [
        to_list_array(ids, id_offsets[text_slices]),
        *(to_list_array(starts, text_slices) for starts in rel_starts),
    ]


def decode_ids(ids: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    flat_ids, offsets = flatten_list_array(ids)
    tokens = vocabulary.take(flat_ids)
    if tokens.null_count:
        raise IndexError("an id is null or not in the vocabulary")
    return concatenate_groups(tokens, offsets)


def encode(docs: DataFrame, rank_file: str, also_decode: bool = False) -> DataFrame:
    """Tokenize each full text, returning ``doc_id``, ``ids`` and the offsets ``slice_starts`` and ``slice_first_ids``.

    With ``also_decode``, the ids are decoded into a binary ``decoded`` column in the same pass. No special
    tokens are used. A null or empty text produces no tokens. Rows are encoded independently, so null document
    ids and duplicate rows are preserved, and empty input gives an empty result. Other columns are ignored.
    """
    pretokenizer = Pretokenizer()
    merger = PairMerger(read_ranks(rank_file))

    def make_encoder() -> BatchTransform:
        cache = PieceCache(merger)

        def encode_batch(texts: pa.Array) -> Sequence:
            encoded = encode_texts(texts, pretokenizer, cache)
            return (
                [*encoded, decode_ids(encoded[0], merger.vocabulary)]
                if also_decode
                else encoded
            )

        return encode_batch

    schema = (
        "ids array<int>, slice_starts array<int>, slice_first_ids array<int>"
        + ", decoded binary" * also_decode
    )
    return transform_column(
        docs.select(doc_id(), sanitized_text()),
        "text",
        make_encoder,
        schema,
        ENCODE_CHUNK_BYTES,
    )


def ids_between(start: Column | int, end: Column | int) -> Column:
    """Select from ``encode`` output the token ids of slices starting in the code point range ``[start, end)``."""

    def token_offset(position: Column | int) -> Column:
        slice_index = F.size(
            F.filter("slice_starts", lambda slice_start: slice_start < position)
        )
        return coalesce(get("slice_first_ids", slice_index), F.size("ids"))

    return F.slice(
        "ids",
        token_offset(start) + 1,
        greatest(token_offset(end) - token_offset(start), lit(0)),
    )


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and a binary ``decoded`` column.

    A null array decodes to empty bytes; an unknown id raises an error.
    """
    vocabulary = pa.array(read_ranks(rank_file), pa.large_binary())

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for chunk in bounded_slices(
                np.diff(flatten_list_array(batch["ids"])[1]), CHUNK_BYTES
            ):
                yield batch["doc_id"][chunk], decode_ids(
                    batch["ids"][chunk], vocabulary
                )

    return map_batches(
        encoded.select(doc_id(), "ids"), decode_partition, "doc_id long, decoded binary"
    )
