"""Vectorized byte-pair encoding (BPE) merges for batches of short sequences."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import ascii_lowercase
from typing import Any

import numpy as np
import pyarrow as pa
from pandas import Index

from riskflow.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    segment_sums,
    unpack_binary,
)

# Maximum sequence length, in token ids, for vectorized merging.
SHORT_SLICE_BYTES = 48
NO_MERGE = np.iinfo(np.int32).max
REMOVED_ID = -1


def merge_short(
    ids: np.ndarray,
    offsets: np.ndarray,
    get_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray],
    get_merged_ids: Callable[[np.ndarray], np.ndarray],
) -> None:
    """Merge each short sequence in place, lowest rank and leftmost first, and right-pad it with ``REMOVED_ID``.

    Sequences of equal length are stacked into a matrix. Each iteration applies one merge per row and
    moves the merged rows to the matrix that is one column narrower.
    """
    lengths = np.diff(offsets)
    max_width = min(lengths.max(initial=0), SHORT_SLICE_BYTES)
    starts = np.empty(0, np.int64)
    tokens = np.empty((0, max_width), np.int32)
    for width in range(max_width, 0, -1):
        new_starts = offsets[:-1][lengths == width]
        positions = new_starts[:, None] + np.arange(width)
        starts = np.append(starts, new_starts)
        tokens = np.vstack([tokens, ids[positions]])
        ids[positions] = REMOVED_ID
        ranks = np.column_stack(
            [get_ranks(tokens[:, :-1], tokens[:, 1:]), np.full(len(tokens), NO_MERGE)]
        )
        merge_positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(tokens)), merge_positions]
        done = min_ranks == NO_MERGE
        ids[starts[done, None] + np.arange(width)] = tokens[done]
        starts = starts[~done]
        tokens = tokens[~done]
        merge_positions = merge_positions[~done]
        tokens = np.where(
            np.arange(width - 1) < merge_positions[:, None],
            tokens[:, :-1],
            tokens[:, 1:],
        )
        tokens[np.arange(len(tokens)), merge_positions] = get_merged_ids(
            min_ranks[~done]
        )


class WordMerger:
    """Encodes short lowercase ASCII words with a tokenizer file's ``model``. Check compatibility with ``suits`` first."""

    def __init__(self, model: Mapping[str, Any], dtype: str):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ranks = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._pairs = Index(list(ranks), np.int64)
        self._ranks = np.array([*ranks.values(), NO_MERGE], np.int32)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self._inner, self._last = np.array(
            [
                [vocabulary[letter + end] for letter in ascii_lowercase]
                for end in ("", suffix)
            ],
            np.int32,
        )
        self._dtype = dtype

    @staticmethod
    def suits(model: Mapping[str, Any]) -> bool:
        """Check whether the model is plain BPE with an end-of-word suffix and all of a-z in its vocabulary."""
        suffix = model.get("end_of_word_suffix")
        if not suffix or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            return False
        return all(
            letter + end in model["vocab"]
            for letter in ascii_lowercase
            for end in ("", suffix)
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def __call__(self, words: pa.Array) -> pa.Array:
        letters, offsets = unpack_binary(words)
        ids = self._inner[letters - ord("a")]
        ends = offsets[1:] - 1
        ids[ends] = self._last[letters[ends] - ord("a")]
        merge_short(ids, offsets, self._rank_of, self._merged.take)
        return pack_binary(
            ids[ids != REMOVED_ID].astype(self._dtype),
            lengths_to_offsets(segment_sums(ids != REMOVED_ID, offsets)),
        )
