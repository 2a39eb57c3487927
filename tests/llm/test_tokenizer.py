from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from nearlab.llm import tokenizer
from nearlab.llm.tokenizer import Encoder
from tests.llm.corpus import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    WORD_VOCABULARY,
    reference_token_ids,
    library_tokenizer,
    generate_prose,
)

PIECES = [
    *"aZ1'.,!#<|> \n\t\r\x00\x01\x7f\x85\xa0é\u0301\u2003\u3000Σ語😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]
TEXTS = st.one_of(
    st.lists(st.sampled_from(PIECES), max_size=30).map("".join), st.text(max_size=30)
)


@cache
def encoder_of(name: str) -> Encoder:
    return Encoder(library_tokenizer(name).to_str())


def encode_to_ids(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    encoded = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [
        encoded.ids[start:end].tolist() for start, end in pairwise(encoded.id_bounds)
    ]


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, max_size=5))
def test_segmented_encoding_matches_full_text_encoding(name, texts):
    assert encoder_of(name).cuts_texts
    assert encode_to_ids(encoder_of(name), texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_segment_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_SEGMENTS", 50)
    for text in [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 2000),
        generate_prose(2, 2000),
        "x" * 5000,
    ]:
        assert encode_to_ids(encoder_of(WORD_VOCABULARY), [text]) == [
            reference_token_ids(text)
        ]


def test_falls_back_to_full_text_when_segmentation_is_unsupported():
    prefix_tokenizer = Tokenizer.from_str(library_tokenizer(BYTE_VOCABULARY).to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(prefix_tokenizer.to_str())
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert not encoder.cuts_texts
    assert encode_to_ids(encoder, texts) == [
        prefix_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
