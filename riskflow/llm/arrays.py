"""NumPy and Arrow helpers for the work inside a task.

Many short sequences are held as one flat array and *offsets*: sequence ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
# What a row counts for besides its own bytes, so that a chunk of empty rows is bounded too.
ROW_BYTES = 256


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The total of each sequence of integers or flags."""
    filled = np.diff(offsets) > 0
    totals = np.zeros(len(filled), np.int64)
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.int64)
    return totals


def subdivide(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut sequences into parts of at most ``size``: the parts' offsets, and each sequence's offsets among the parts."""
    counts = -(-np.diff(offsets) // size)
    starts = np.repeat(offsets[:-1], counts) + size * concat_ranges(0, counts)
    return np.append(starts, offsets[-1]), lengths_to_offsets(counts)


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit`` each. A heavier element is a slice of its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Whole rows in portions of about ``limit`` bytes of one column, which bounds a task's working memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy() + ROW_BYTES)
        if len(ends):
            portions = max(1, round(ends[-1] / limit))
            cuts = np.unique(
                np.searchsorted(ends, np.linspace(0, ends[-1], portions + 1), "right")
            )
            yield from (batch[start:stop] for start, stop in pairwise(cuts))


def release_memory() -> None:
    """Hand freed memory back to the system. Python workers outlive their tasks, and would else keep their peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def unpack_binary(
    strings: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary array without nulls, viewed as flat numbers and offsets."""
    wide = strings.cast(pa.large_binary())
    width = np.dtype(dtype).itemsize
    _, bounds, content = wide.buffers()
    offsets = np.frombuffer(bounds, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    flat = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    return flat.view(dtype), (offsets - offsets[0]) // width


def pack_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``unpack``: one binary value per sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_groups(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """One binary value for each sequence of consecutive strings."""
    flat, bounds = unpack_binary(strings)
    return pack_binary(flat, bounds[offsets])


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def flatten_list_array(nested: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The reverse of ``lists``. A null list is empty."""
    return nested.flatten(), lengths_to_offsets(
        pc.list_value_length(nested).fill_null(0).to_numpy()
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(nested: pa.Array) -> np.ndarray:
    """The reverse of ``matrix_rows``, for at least one row."""
    return nested.flatten().to_numpy().reshape(len(nested), -1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of anything but ASCII white space, and each text's offsets among them."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return flatten_list_array(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Number the distinct rows of 32-bit columns in order of first appearance."""
    rows = np.stack(columns, axis=1, dtype=np.int32, casting="same_kind")
    keys = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows)]
    )
    return keys.dictionary_encode().indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one. The constants are those of the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
