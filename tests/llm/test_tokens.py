"""Tests for cached tokenisation against full-text encoding with the tokenizers library."""

from __future__ import annotations

import random
import weakref
from itertools import pairwise
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from riskflow.llm import jobs
from riskflow.llm.tokens import TextEncoder, tokenizer_path

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"''   aZs1é.,\n\t\xa0 　̸́<=Σİ\x1c\x00日", "re"])
).map("".join)


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module", params=[jobs.PACKING_TOKENIZER, jobs.STORE_TOKENIZER])
def both(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    tokenizer.encode_special_tokens = True
    return tokenizer, TextEncoder(tokenizer.to_str())


def test_production_tokenizers_use_cache(both):
    assert both[1].splits_words


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text() | EDGE_CASE_TEXTS, min_size=1, max_size=4))
@example(["a<|endoftext|> b", "", "x  \n y "])
@example(
    [
        "J\u030c j\u030c aT\u0308 I\u0307",
        "WE'RE We'Ll éA'S Word WORD word",
        "<|ENDOFTEXT|>",
    ]
)
def test_word_splitting_preserves_token_ids(both, texts):
    tokenizer, encoder = both
    assert encode(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_falls_back_to_full_text_when_splitting_would_change_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert encode(TextEncoder(tokenizer.to_str()), ["Well, then."]) == [
        tokenizer.encode("Well, then.").ids
    ]


@pytest.mark.parametrize(
    "added", [AddedToken("quuxly"), AddedToken("Quux", normalized=False)]
)
def test_preserves_added_token_ids(added):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.STORE_TOKENIZER))
    tokenizer.add_tokens([added])
    text = "a quuxly Quux and a quux"
    assert encode(TextEncoder(tokenizer.to_str()), [text]) == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_vectorized_bpe_matches_reference_for_ascii_words():
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.STORE_TOKENIZER))
    rng = random.Random(1)
    # Cover random words, some with runs of a single letter, and words from the vocabulary.
    words = [
        "".join(rng.choices(letters, k=rng.randint(1, 48)))
        for letters in (ascii_lowercase, "ah", "o") * 2000
    ]
    stems = (token.removesuffix("</w>") for token in tokenizer.get_vocab())
    text = " ".join(
        words + [stem for stem in stems if stem.isascii() and stem.isalpha()]
    )
    encoder = TextEncoder(tokenizer.to_str())
    oversized_word = "ha" * 24 + "h"
    assert encode(encoder, [oversized_word]) == [
        tokenizer.encode(oversized_word, add_special_tokens=False).ids
    ]
    del encoder._tokenizer
    assert encode(encoder, [text]) == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_encoder_is_freed_without_cyclic_gc(both):
    encoder = TextEncoder(both[0].to_str())
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None
