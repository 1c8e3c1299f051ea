"""Test the pre-tokenizer against its reference regex and the token IDs against tiktoken."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from riskflow.llm import byte_bpe, jobs
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.pretokenizer import Pretokenizer
from riskflow.llm.tokens import PieceCache, tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, documents

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"''  stmdlS1²é.\n\t\xa0\x1c日😀", "re", "ve", "ll"])
).map("".join)


@pytest.fixture(scope="module")
def rank_file():
    return tokenizer_path(jobs.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(rank_file))}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encode(rank_file):
    """Return an encoder with a cache small enough to force frequent eviction."""
    pretokenizer = Pretokenizer()
    cache = PieceCache(byte_bpe.PairMerger(byte_bpe.read_ranks(rank_file)), 2000)
    return lambda texts: [
        column.to_pylist()
        for column in byte_bpe.encode_texts(pa.array(texts), pretokenizer, cache)
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
@example(["a'", "s ", "x", "", "'l", "l"])
def test_pretokenizer_splits_match_regex(encode, texts):
    for text, offsets in zip(texts, encode(texts)[1]):
        assert [
            text[start:end] for start, end in pairwise([*offsets, len(text)])
        ] == regex.findall(PATTERN, text)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | EDGE_CASE_TEXTS, min_size=1, max_size=4))
@example(["a" * 5000, " " * 3000 + "x", "international" * 300, "日本語" * 500])
def test_token_ids_match_tiktoken(encode, library, texts):
    assert encode(texts)[0] == list(map(library.encode_ordinary, texts))


def test_round_trip_job_hashes_match_tiktoken_ids_and_original_bytes(
    spark, tiny_dir, library
):
    expected = Counter()
    for doc_id, text in (
        read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    ):
        token_ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected[doc_id, len(token_ids), *digests] += 1
    result = jobs.byte_bpe_round_trip(spark, tiny_dir)
    assert (
        row_multiset(result, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_round_trip_handles_edge_cases_and_empty_input(odd_docs, no_docs, rank_file):
    decoded = byte_bpe.decode(byte_bpe.encode(odd_docs, rank_file), rank_file)
    assert row_multiset(decoded, "doc_id", "decoded") == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert byte_bpe.decode(byte_bpe.encode(no_docs, rank_file), rank_file).count() == 0


def test_offsets_allow_decoding_a_span_independently(spark, rank_file):
    encoded = byte_bpe.encode(
        documents(spark, [(1, "😀😀 naïve café, then"), (2, "ab cd"), (3, None)]),
        rank_file,
    )
    decoded = byte_bpe.decode(
        encoded.withColumn("ids", byte_bpe.ids_between(2, 13)), rank_file
    )
    assert row_multiset(decoded, "doc_id", "decoded") == Counter(
        [(1, " naïve café".encode()), (2, b" cd"), (3, b"")]
    )
