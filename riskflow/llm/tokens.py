"""Tokenisation using a ``tokenizers`` file, with ids cached per distinct word instead of computed per occurrence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from string import ascii_letters
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskflow.llm.arrays import (
    bounded_slices,
    concatenate_groups,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from riskflow.llm.corpus import BatchTransform, transform_column, doc_id, sanitized_text
from riskflow.llm.merges import SHORT_SLICE_BYTES, WordMerger

END_ID = 1
TOKEN_CHUNK_BYTES = 2 * 2**20
CACHE_BYTES = 32 * 2**20
ENCODE_CALL_BYTES = 2**13
ENCODE_CALL_WORDS = 256

_PROBE_TEXT = "It's 12345 o'clock,  and we'll go.\n\nOn a_b9 (Straße) \u00a0x\t y:\r\n e\u0301 of the 日本語 END!! "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Caches the result of ``encode`` for each piece of text, up to ``max_bytes``.

    When full, it evicts the newest half of its entries, since frequent pieces tend to appear first.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._capacity = max_bytes
        self._pieces = self._encoded = pa.array([], pa.large_binary())

    def __call__(self, pieces: pa.Array) -> pa.Array:
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        n_cached = len(self._pieces)
        # Build the hash table on the chunk's pieces, which are far fewer than the cached ones.
        match_indices = pc.index_in(self._pieces, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        if len(cache_misses := distinct.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = np.arange(
                n_cached, n_cached + len(cache_misses)
            )
            self._pieces = pa.concat_arrays([self._pieces, cache_misses])
            self._encoded = pa.concat_arrays(
                [self._encoded, self._encode(cache_misses)]
            )
        encoded = self._encoded.take(cache_indices).take(dict_encoded.indices)
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._encoded.nbytes > self._capacity
        ):
            half = len(self._pieces) // 2
            self._pieces, self._encoded = self._pieces[:half], self._encoded[:half]
        return encoded


def _fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase A to Z, except before a non-ASCII character, which may combine differently with an uppercase letter."""
    utf8, offsets = unpack_binary(texts)
    is_upper = utf8 - ord("A") < 26
    is_upper[:-1] &= utf8[1:] < 0x80
    return pack_binary(utf8 | is_upper * np.uint8(0x20), offsets)


def _split_at_word_boundaries(
    texts: pa.Array, keep_leading_space: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split after ASCII words and before each word, returning the pieces and per-text offsets.

    With ``keep_leading_space``, a space stays attached to the following word. Otherwise spaces and
    line feeds act only as delimiters and are dropped.
    """
    utf8, offsets = unpack_binary(texts)
    is_letter = (utf8 | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (utf8[1:] < 0x80)
    is_boundary[offsets] = True
    if keep_leading_space:
        # Non-ASCII whitespace starts with the byte C2, E1, E2 or E3 in UTF-8.
        is_visible = (utf8 > 0x20) & (utf8 != 0xC2) & ((utf8 < 0xE1) | (utf8 > 0xE3))
        is_boundary[:-2] |= (utf8[:-1] == 0x20) & is_visible[1:]
    else:
        is_space = (utf8 == 0x20) | (utf8 == 0x0A)
        is_boundary[1:] |= is_space
        offsets = offsets - np.searchsorted(np.flatnonzero(is_space), offsets)
        utf8 = utf8[~is_space]
        is_boundary = is_boundary[np.append(~is_space, True)]
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(utf8, boundaries), np.searchsorted(boundaries, offsets)


class TextEncoder:
    """Produces the same ids as running the tokenizer on whole texts. Special token strings are treated as ordinary text.

    Word-splitting tokenizers never merge across the boundaries from ``_split_at_word_boundaries``, so their
    pieces can be cached. If splitting changes the ids of a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer_json: str, dtype: str = "<u4"):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        probe = pa.array([_PROBE_TEXT, ascii_letters])
        # Non-special added tokens are matched against the raw text, so preprocessing can only be skipped if there are none.
        all_added_are_special = all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._ignores_case = all_added_are_special and self._encode_each(
            _fold_case(probe)
        ).equals(self._encode_each(probe))
        # If spaces produce no tokens, dropping them leaves fewer pieces that are cheaper to encode.
        self._spaces_lead = bool(
            self._tokenizer.encode(" ", add_special_tokens=False).ids
        )
        suffix = (
            None
            if self._spaces_lead
            else getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        use_fast_path = (
            suffix
            and all_added_are_special
            and WordMerger.suits(model := json.loads(tokenizer_json)["model"])
        )
        if use_fast_path:
            vocabulary = model["vocab"]
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._merge = WordMerger(model, dtype)
        # Avoid a reference cycle through the cache, so the encoder is freed before its task releases memory to the OS.
        encode_ref = WeakMethod(
            self._encode_by_kind if use_fast_path else self._encode_each
        )
        self._cache = PieceCache(lambda pieces: encode_ref()(pieces))
        self.splits_words = self._encode_cut(probe).equals(self._encode_each(probe))

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        ids, counts = [], []
        for batch_slice in bounded_slices(
            np.diff(unpack_binary(pieces)[1]), ENCODE_CALL_BYTES
        ):
            words = (
                pieces[batch_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self._dtype))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
            )
        return pack_binary(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )

    def _encode_together(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode each batch of words as one string without offset tracking, then split the ids at end-of-word tokens."""
        for start in range(0, len(words), ENCODE_CALL_WORDS):
            batch = words[start : start + ENCODE_CALL_WORDS]
            joined = " ".join(batch.to_numpy(zero_copy_only=False))
            ids = np.array(
                self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                    0
                ].ids,
                self._dtype,
            )
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            yield (
                pack_binary(ids, np.append(0, word_ends))
                if len(word_ends) == len(batch)
                else self._encode_each(batch)
            )

    def _encode_by_kind(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, batching alphabetic words. Short lowercase ASCII words skip normalisation and pre-tokenisation."""
        texts = pieces.cast(pa.large_string())
        is_word = np.asarray(pc.utf8_is_alpha(texts))
        is_simple_word = np.asarray(
            pc.and_(pc.ascii_is_alpha(texts), pc.ascii_is_lower(texts))
        )
        is_simple_word = is_simple_word & (
            np.asarray(pc.binary_length(texts)) <= SHORT_SLICE_BYTES
        )
        encoded = [] if is_word.all() else [self._encode_each(texts.filter(~is_word))]
        encoded += self._encode_together(texts.filter(is_word & ~is_simple_word))
        encoded.append(self._merge(texts.filter(is_simple_word)))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.lexsort((is_word, is_simple_word)))
        )

    def _encode_cut(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = _split_at_word_boundaries(
            _fold_case(texts) if self._ignores_case else texts, self._spaces_lead
        )
        return concatenate_groups(self._cache(pieces), offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        return unpack_binary(
            self._encode_cut(texts) if self.splits_words else self._encode_each(texts),
            self._dtype,
        )


def get_vocab_size(tokenizer_file: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values()) + 1


def tokenize(
    docs_df: DataFrame, tokenizer_file: str, end_id: int = END_ID, dtype: str = "<u4"
) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``: its full text's token ids followed by ``end_id``, packed as ``dtype`` bytes.

    A null or empty text produces just ``end_id``. The tokenizer file is read on the driver and sent to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")

    def create_transform() -> BatchTransform:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TextEncoder(tokenizer_json, dtype)

        def encode_batch(texts: pa.Array) -> Sequence:
            ids, offsets = encoder.encode(texts)
            return [
                pack_binary(
                    np.insert(ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )
            ]

        return encode_batch

    return transform_column(
        docs_df.select(doc_id(), sanitized_text()),
        "text",
        create_transform,
        "ids binary",
        TOKEN_CHUNK_BYTES,
    )
