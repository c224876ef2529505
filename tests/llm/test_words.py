"""Tests that batch tokenization matches tokenizing each text individually."""

from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dinemart.llm.words import TokenizedTexts, chunk_slices, split_by_byte_rule

TEXT_LIST_STRATEGY = st.lists(
    st.text("aB1.é😀\x00\x1c\xa0 \t\n\x0b\x0c\r", max_size=12), max_size=6
)
deterministic_settings = settings(database=None, deadline=None, derandomize=True)


def make_sliced_array(texts: list[str]) -> pa.Array:
    return pa.array(["before", *texts, "after"])[1:-1]


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    return [
        tokenized.vocabulary.take(tokenized.codes[start:stop]).to_pylist()
        for start, stop in pairwise(tokenized.bounds)
    ]


@deterministic_settings
@given(TEXT_LIST_STRATEGY)
def test_tokenizes_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(make_sliced_array(texts))
    assert decode_words(tokenized) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    assert (
        tokenized.totals([1] * len(tokenized.vocabulary)).tolist()
        == tokenized.counts.tolist()
    )


@deterministic_settings
@given(TEXT_LIST_STRATEGY)
def test_splitting_and_chunking_are_lossless(texts):
    split_texts = split_by_byte_rule(
        make_sliced_array(texts), lambda prev_byte, next_byte: next_byte == ord(" ")
    )
    assert ["".join(segments) for segments in split_texts.to_pylist()] == texts
    assert [
        text
        for chunk in chunk_slices(make_sliced_array(texts), 10)
        for text in texts[chunk]
    ] == texts


def test_bare_lowercases_and_strips_punctuation():
    assert decode_words(
        TokenizedTexts.of(pa.array(["«École», -- It's 42!", "..."])).bare()
    ) == [["école", "its", "42"], []]
