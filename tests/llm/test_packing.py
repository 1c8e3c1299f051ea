"""Tests that sequence packing places every token exactly once, with no gaps and little padding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from riskflow.llm import jobs
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.packing import (
    assemble_sequences,
    assign_sequences,
    split_into_pieces,
    shortest_pack_first,
)
from riskflow.llm.tokens import tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, reference_token_ids


def expected_pieces(rows, capacity):
    for doc_id, ids in reference_token_ids(
        tokenizer_path(jobs.PACKING_TOKENIZER), rows
    ):
        for start in range(0, len(ids), 4 * capacity):
            yield doc_id, start // 4, len(ids) // 4, ids[start : start + 4 * capacity]


def checked_fill_ratio(packed_df, capacity):
    """Assert that sequences have no gaps or overlaps, then return the fraction of token slots filled."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        row_multiset(packed_df, "sequence_id", "offset", "length").elements()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_assigns_each_length_to_shortest_pack():
    patterns = shortest_pack_first({7: 2, 6: 1, 3: 2, 1: 1}, 10)
    assert {pattern.lengths: pattern.count for pattern in patterns} == {
        (7, 3): 1,
        (6, 3): 1,
        (7, 1): 1,
    }


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**12)))
def test_patterns_cover_histogram_and_pattern_count_is_bounded(histogram):
    patterns = shortest_pack_first(histogram, 40)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.used == sum(pattern.lengths) <= 40
        for length in pattern.lengths:
            packed_counts[length] += pattern.count
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_job_packs_reference_token_ids_with_high_fill_ratio(spark, data_dir):
    packed_df = jobs.packed_pieces(spark, data_dir)
    pieces = expected_pieces(
        read_corpus_table(spark, data_dir).select("doc_id", "text").collect(), 2048
    )
    expected = Counter(
        (*metadata, len(ids) // 4, zlib.crc32(ids)) for *metadata, ids in pieces
    )
    assert (
        row_multiset(packed_df, "doc_id", "start", "doc_tokens", "length", "ids_crc32")
        == expected
    )
    assert checked_fill_ratio(packed_df, 2048) > 0.98


def test_skewed_piece_lengths(spark, as_if_huge):
    length = when(col("id") % 4 > 0, 10).otherwise(col("id") % 97 + 1)
    pieces = spark.range(5000).withColumns(
        {"length": length, "offset": lit("stale"), "rank": lit("theirs")}
    )
    packed_df = assign_sequences(pieces, 100)
    assert row_multiset(packed_df, "id", "length", "rank") == row_multiset(
        pieces, "id", "length", "rank"
    )
    assert checked_fill_ratio(packed_df, 100) > 0.95
    with pytest.raises(ValueError, match="cannot be placed"):
        assign_sequences(pieces, 50)


def test_edge_case_rows_round_trip_through_padded_sequences(odd_docs, no_docs):
    tokenizer_file = tokenizer_path(jobs.PACKING_TOKENIZER)
    unpacked = Counter()
    for row in assemble_sequences(
        assign_sequences(split_into_pieces(odd_docs, tokenizer_file, 64), 64), 64, 7
    ).collect():
        assert len(remaining := bytes(row.ids)) == 4 * 64
        for doc_id, length in zip(row.doc_ids, row.lengths):
            unpacked[doc_id, remaining[: 4 * length]] += 1
            remaining = remaining[4 * length :]
        assert remaining == b"\7\0\0\0" * (len(remaining) // 4)
    assert unpacked == Counter(
        (doc_id, ids) for doc_id, _, _, ids in expected_pieces(EDGE_CASE_ROWS, 64)
    )
    assert assign_sequences(split_into_pieces(no_docs, tokenizer_file)).count() == 0
