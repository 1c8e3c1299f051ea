"""Lossless round-trip tests for the rANS codec and the token store. Corrupted blocks are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from riskflow.llm import jobs
from riskflow.llm.arrays import lengths_to_offsets
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.rans import (
    BLOCK_TOKENS,
    SEGMENT_TOKENS,
    RansCodec,
    scaled_frequencies,
)
from riskflow.llm.token_store import read_token_store, write_token_store
from riskflow.llm.tokens import tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, reference_token_ids

LENGTHS = np.array(
    [
        1,
        2,
        3,
        4,
        5,
        SEGMENT_TOKENS - 1,
        SEGMENT_TOKENS,
        SEGMENT_TOKENS + 1,
        *[BLOCK_TOKENS] * 8,
    ]
)


def encode_sample_tokens(vocab_size):
    ids = (np.random.default_rng(1).zipf(1.2, LENGTHS.sum()) % vocab_size).astype("<u4")
    codec = RansCodec(scaled_frequencies(np.bincount(ids)))
    return ids, codec, codec.encode(ids, lengths_to_offsets(LENGTHS))


@pytest.mark.parametrize("vocabulary", [1, 2, 256, 100_000])
def test_decodes_blocks_in_batch_and_individually(vocabulary):
    ids, codec, blocks = encode_sample_tokens(vocabulary)
    decoded, offsets = codec.decode(blocks)
    assert np.array_equal(decoded, ids) and np.array_equal(np.diff(offsets), LENGTHS)
    assert np.array_equal(codec.decode(blocks[7:8])[0], ids[offsets[7] : offsets[8]])


def test_compressed_size_is_close_to_entropy():
    ids, _, blocks = encode_sample_tokens(50_000)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert entropy_bytes < sum(map(len, blocks.to_pylist())) < 1.03 * entropy_bytes


@pytest.mark.parametrize("place", [0, 3, 5, 8, 15, 50, 500, None])
def test_decode_rejects_corrupted_block(place):
    _, codec, blocks = encode_sample_tokens(256)
    corrupted = bytearray(blocks[-1].as_py())
    if place is None:
        del corrupted[-9:]
    else:
        corrupted[place] ^= 0x10
    with pytest.raises(ValueError, match="token block"):
        codec.decode(pa.array([bytes(corrupted)]))


def test_job_round_trips_reference_token_ids_in_order(spark, tiny_dir, tmp_path):
    rows = read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    encoded = sorted(reference_token_ids(tokenizer_path(jobs.STORE_TOKENIZER), rows))
    starts = accumulate((len(ids) // 4 for _, ids in encoded), initial=0)
    expected = Counter(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    )
    assert (
        row_multiset(jobs.token_store_round_trip(spark, tiny_dir, str(tmp_path)), "*")
        == expected
    )


def test_edge_case_rows_round_trip_across_shards(spark, odd_docs, tmp_path, as_if_huge):
    tokenizer_file = tokenizer_path(jobs.STORE_TOKENIZER)
    write_token_store(odd_docs, tokenizer_file, str(tmp_path))
    stored_rows = read_token_store(spark, str(tmp_path)).sort("start").collect()
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        reference_token_ids(tokenizer_file, EDGE_CASE_ROWS)
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )

    shards = sorted((tmp_path / "shards").glob("part-*"))
    shard_doc_ids = [
        doc_id
        for shard in shards
        for doc_id in pq.read_table(shard)["doc_id"].to_pylist()
    ]
    assert len(shards) > 1 and shard_doc_ids == [row.doc_id for row in stored_rows] == [
        *sorted(shard_doc_ids[:-3]),
        None,
        None,
        None,
    ]
    assert row_multiset(
        read_token_store(spark, str(tmp_path), 3, 4), "doc_id"
    ) == Counter([(3,), (4,), (4,)])


def test_empty_store_round_trips_and_is_not_overwritten(spark, no_docs, tmp_path):
    write_token_store(no_docs, tokenizer_path(jobs.STORE_TOKENIZER), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(no_docs, tokenizer_path(jobs.STORE_TOKENIZER), str(tmp_path))
