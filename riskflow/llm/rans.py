"""The block format of the token store: static, interleaved range ANS (rANS).

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Token ``i`` of a block is coded in lane ``i % LANES``, and all lanes share one stream. A block is a
sequence of little-endian unsigned 32-bit words:

- a header: the token count, at most ``BLOCK_TOKENS``, and the CRC-32 of the ids as little-endian uint32;
- a checkpoint for every ``SEGMENT_TOKENS`` tokens: the stream position, then each lane's 64-bit state;
- the encoded stream.

Decoding a block requires only the frequency table and can start at any checkpoint.
Encoding is vectorised across all blocks of a chunk, and decoding across all their segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskflow.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    subdivide,
    unpack_binary,
)

LANES = 4
SEGMENT_TOKENS = 2048
BLOCK_TOKENS = 8192
SCALE_BITS = 20
# Every state lies in [STATE_LOWER_BOUND, STATE_LOWER_BOUND << 32).
STATE_LOWER_BOUND = 1 << 31

_HEADER_WORDS = 2
_CHECKPOINT_WORDS = 1 + 2 * LANES


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalise ``counts`` to frequencies that sum to ``2 ** SCALE_BITS``, keeping nonzero counts nonzero."""
    frequencies = (counts > 0).astype(np.int64)
    remaining_slots = (1 << SCALE_BITS) - frequencies.sum()
    if remaining_slots < 0:
        raise ValueError(f"more than {1 << SCALE_BITS} distinct ids cannot be coded")
    if counts.any():
        frequencies += (counts / counts.sum() * remaining_slots).astype(np.int64)
        frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words = ids.astype("<u4", copy=False)
    return np.array(
        [zlib.crc32(words[start:stop]) for start, stop in pairwise(offsets)], np.uint32
    )


def _schedule_longest_first(
    offsets: np.ndarray,
) -> tuple[np.ndarray, Iterator[tuple[int, int]]]:
    """Return the sequence indices sorted by descending length, and the number of active sequences at each step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    return order, enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max())).tolist()
    )


class RansCodec:
    """Encodes and decodes blocks using a single frequency table from ``scaled_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)

    def _encode_rounds(
        self, rounds: np.ndarray, block_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each id's decoder state (set only at checkpoints), renormalisation word, and whether that word is emitted."""
        checkpoint_states = np.empty(rounds.shape, "<u8")
        words = np.empty(rounds.shape, np.uint32)
        is_emitted = np.empty(rounds.shape, bool)
        order, steps = _schedule_longest_first(block_offsets)
        starts = block_offsets[order]
        states = np.full((len(order), LANES), STATE_LOWER_BOUND, np.uint64)
        for step, n_active in reversed(list(steps)):
            round_indices = starts[:n_active] + step
            state = states[:n_active]
            ids = rounds.take(round_indices, axis=0)
            frequency = self._frequency.take(ids)
            needs_renorm = (state >> (63 - SCALE_BITS)) >= frequency
            words[round_indices], is_emitted[round_indices] = state, needs_renorm
            quotient, remainder = np.divmod(
                np.where(needs_renorm, state >> 32, state), frequency
            )
            states[:n_active] = (
                (quotient << SCALE_BITS) + remainder + self._first_slot.take(ids)
            )
            if step % (SEGMENT_TOKENS // LANES) == 0:
                checkpoint_states[round_indices] = states[:n_active]
        return checkpoint_states, words, is_emitted

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode each sequence of 1 to ``BLOCK_TOKENS`` ids as one block."""
        if not self._frequency.take(ids).all():
            raise ValueError("an id is missing from the frequency table")
        lengths = np.diff(offsets)
        block_offsets = lengths_to_offsets(-(-lengths // LANES))
        # A round holds one id per lane. Pad each block's last round with the most frequent id, which costs the fewest bits.
        rounds = np.full(
            (block_offsets[-1], LANES), self._frequency.argmax(), ids.dtype
        )
        rounds.ravel()[concat_ranges(block_offsets[:-1] * LANES, lengths)] = ids
        states, words, is_emitted = self._encode_rounds(rounds, block_offsets)

        emitted_indices = np.flatnonzero(is_emitted)
        stream_offsets = np.searchsorted(emitted_indices, block_offsets * LANES)
        segment_offsets, block_segments = subdivide(
            block_offsets, SEGMENT_TOKENS // LANES
        )
        positions = (
            np.searchsorted(emitted_indices, segment_offsets[:-1] * LANES)
            - stream_offsets[parent_indices(block_segments)]
        )
        checkpoints = np.column_stack(
            [positions.astype(np.uint32), states[segment_offsets[:-1]].view("<u4")]
        )

        checkpoint_words = np.diff(block_segments) * _CHECKPOINT_WORDS
        buffer_offsets = lengths_to_offsets(
            _HEADER_WORDS + checkpoint_words + np.diff(stream_offsets)
        )
        buffer = np.empty(buffer_offsets[-1], "<u4")
        header_offsets = buffer_offsets[:-1]
        buffer[header_offsets], buffer[header_offsets + 1] = lengths, _checksums(
            ids, offsets
        )
        buffer[concat_ranges(header_offsets + _HEADER_WORDS, checkpoint_words)] = (
            checkpoints.ravel()
        )
        buffer[
            concat_ranges(
                header_offsets + _HEADER_WORDS + checkpoint_words,
                np.diff(stream_offsets),
            )
        ] = words.take(emitted_indices)
        return pack_binary(buffer, buffer_offsets)

    def _decode_rounds(
        self,
        buffer: np.ndarray,
        segment_offsets: np.ndarray,
        positions: np.ndarray,
        states: np.ndarray,
    ) -> np.ndarray:
        rounds = np.empty((segment_offsets[-1], LANES), "<u4")
        order, steps = _schedule_longest_first(segment_offsets)
        starts = segment_offsets[order]
        last_read = positions[order] - 1
        states = states[order].T.copy()
        for step, n_active in steps:
            state = states[:, :n_active]
            slots = state & ((1 << SCALE_BITS) - 1)
            ids = self._id_of_slot.take(slots.view(np.int64)).astype(np.intp)
            rounds[starts[:n_active] + step] = ids.T
            state = (
                self._frequency.take(ids) * (state >> SCALE_BITS)
                + slots
                - self._first_slot.take(ids)
            )
            needs_renorm = state < STATE_LOWER_BOUND
            read_positions = last_read[:n_active] + needs_renorm.cumsum(axis=0)
            states[:, :n_active] = np.where(
                needs_renorm,
                (state << 32) | buffer.take(read_positions, mode="clip"),
                state,
            )
            last_read[:n_active] = read_positions[-1]
        return rounds

    def decode(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode one or more blocks into a flat id array and per-block offsets. Raise ValueError if a block is corrupt."""
        sizes = np.diff(unpack_binary(encoded)[1])
        if (sizes % 4).any() or (sizes < 4 * _HEADER_WORDS).any():
            raise ValueError("a token block is cut short")
        buffer, buffer_offsets = unpack_binary(encoded, "<u4")
        header_offsets = buffer_offsets[:-1]
        lengths = buffer[header_offsets].astype(np.int64)
        checkpoint_words = -(-lengths // SEGMENT_TOKENS) * _CHECKPOINT_WORDS
        if (
            (lengths == 0)
            | (lengths > BLOCK_TOKENS)
            | (_HEADER_WORDS + checkpoint_words > np.diff(buffer_offsets))
        ).any():
            raise ValueError("a token block has a damaged header")

        block_offsets = lengths_to_offsets(-(-lengths // LANES))
        segment_offsets, block_segments = subdivide(
            block_offsets, SEGMENT_TOKENS // LANES
        )
        checkpoints = buffer[
            concat_ranges(header_offsets + _HEADER_WORDS, checkpoint_words)
        ].reshape(-1, _CHECKPOINT_WORDS)
        positions = (header_offsets + _HEADER_WORDS + checkpoint_words)[
            parent_indices(block_segments)
        ] + checkpoints[:, 0]
        rounds = self._decode_rounds(
            buffer, segment_offsets, positions, checkpoints[:, 1:].copy().view("<u8")
        )
        ids = rounds.take(concat_ranges(block_offsets[:-1] * LANES, lengths))
        offsets = lengths_to_offsets(lengths)
        if (_checksums(ids, offsets) != buffer[header_offsets + 1]).any():
            raise ValueError("a token block fails its checksum")
        return ids, offsets
