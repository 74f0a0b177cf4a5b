"""Test that per-word encoding matches full-text encoding by the `tokenizers` library."""

import random
from pathlib import Path

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import random_words
from tickwarden.llm import tokenizing

TEXT_FRAGMENTS = [
    *"aAJsStßẞÉéÿŸ×÷Þµªİıςσ Σ'’.,!?$<|>07\t\n\x1c\x00\x85\xa0 ̸́̌🙂中",
    *["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "'ll", "'RE", "the", "é"],
]
TEXTS = st.one_of(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    st.text(max_size=12),
)


@pytest.fixture(scope="module")
def both(word_tokenizer):
    return tokenizing.make_encoder(
        Path(word_tokenizer).read_text()
    ), Tokenizer.from_file(word_tokenizer)


def assert_matches_reference_tokenizer(encoder, tokenizer, texts):
    actual = [
        row.tolist() for row in encoder.encode(pa.array(texts, pa.string()), 2).rows()
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


@hypothesis.settings(deadline=None, database=None, max_examples=500)
@hypothesis.given(st.lists(TEXTS, max_size=8))
def test_edge_case_texts_match_reference_tokenizer(both, texts):
    assert isinstance(both[0], tokenizing.WordEncoder)
    assert_matches_reference_tokenizer(*both, texts)


def test_all_latin_character_pairs_match_reference_tokenizer(both):
    characters = [*map(chr, range(0x100)), "́", "̌", "œ"]
    assert_matches_reference_tokenizer(
        *both, [" ".join(f"{a}{b}s" for b in characters) for a in characters]
    )


def test_word_cache_reset_does_not_change_ids(both, word_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    encoder = tokenizing.make_encoder(Path(word_tokenizer).read_text())
    rng = random.Random(0)
    for count in [10, 30, 5, 400, 20, 20, 20]:
        texts = [" ".join(random_words(rng, count, 300)), "long" * count]
        assert_matches_reference_tokenizer(encoder, both[1], texts)


def test_whitespace_preserving_tokenizer_encodes_full_texts(word_tokenizer):
    path = Path(word_tokenizer).with_name("byte_bpe_50k.json")
    encoder = tokenizing.make_encoder(path.read_text())
    assert_matches_reference_tokenizer(
        encoder, Tokenizer.from_file(str(path)), ["Two  words.\n", "", "É"]
    )
