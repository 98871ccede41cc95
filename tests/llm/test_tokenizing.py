"""Tests that cached per-word tokenization produces the same IDs as whole-text tokenization."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscope.llm import recipe, tokenizing
from stayscope.llm.tokenizing import CachingTokenizer, Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, plain_ids, prose

# Synthetic fragments covering every boundary in the pre-tokenizer's split pattern.
FRAGMENTS = [
    *"  \n\n\r\t\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000",
    *"ast5٣é中🙂\u0301'.,!_—",
    *("'ll", "'re", "the", " the", "<|endoftext|>"),
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def encoder() -> CachingTokenizer:
    assert recipe.vocabulary().splits_at_words
    return CachingTokenizer(recipe.vocabulary())


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(encoder, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(plain_ids, texts)
    )


def test_full_word_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    for text in (prose(1, 30_000), prose(2), prose(1)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_falls_back_to_whole_text_encoding_without_word_splitting():
    name = "word_bpe_49k.json"
    texts = [*EDGE_CASE_TEXTS[1:], prose(1)]
    vocabulary = Vocabulary.load(name, end_id=2)
    assert not vocabulary.splits_at_words
    encoded = CachingTokenizer(vocabulary).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        plain_ids(text, name) for text in texts
    ]
