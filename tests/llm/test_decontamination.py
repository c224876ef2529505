"""Tests for spaced-seed decontamination, checked against a brute-force comparison of all windows."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from dinemart.llm import decontamination
from dinemart.llm.decontamination import (
    MASKS,
    SUBSTITUTIONS,
    WINDOW,
    drop_contaminated,
    flag_contaminated,
    find_overlaps,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_DOCUMENTS, WORDS, documents, table

pytestmark = pytest.mark.usefixtures("as_if_large")

PASSAGE = " ".join(WORDS[200:220])


def benchmark(rows):
    return table(rows, "item_id long, text string")


def has_overlap_brute_force(doc_words: list[str], item_words: list[str]) -> bool:
    window_size, max_substitutions = (
        (WINDOW, SUBSTITUTIONS) if len(item_words) >= WINDOW else (len(item_words), 0)
    )
    if window_size < 8 or len(doc_words) < window_size:
        return False
    doc_windows, item_windows = (
        sliding_window_view(np.array(words), window_size)
        for words in (doc_words, item_words)
    )
    return bool(
        ((doc_windows[:, None] != item_windows).sum(axis=2) <= max_substitutions).any()
    )


def test_masks_tolerate_substitutions_at_any_positions():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(WINDOW), SUBSTITUTIONS):
        assert any(
            placement.isdisjoint(substituted_positions) for placement in placements
        )


@pytest.mark.parametrize(
    "filter_bits",
    [64, decontamination.MAX_FILTER_BITS],
    ids=["full filter", "roomy filter"],
)
def test_overlaps_match_brute_force(monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    items = [rng.choices(WORDS, k=length) for length in (5, 8, 12, 13, 14, 30, 300)]
    texts = []
    for _ in range(300):
        item = rng.choice(items)
        start = rng.choice([0, max(len(item) - rng.randint(40, 60), 0)])
        excerpt = [
            rng.choice(WORDS) if rng.random() < 0.15 else word
            for word in item[start:][: rng.randint(10, 22)]
        ]
        prefix = rng.choices(WORDS, k=rng.choice([0, 3, 250]))
        suffix = rng.choices(WORDS, k=rng.randrange(3))
        texts.append(prefix + excerpt + suffix)
    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in pairs
        if has_overlap_brute_force(text, item)
    ]
    assert 60 < len(expected) < 240
    overlaps_df = find_overlaps(
        documents(enumerate(map(" ".join, texts))),
        benchmark(enumerate(map(" ".join, items))),
    )
    assert_rows_equal(overlaps_df.select("doc_id", "item_id"), expected)


def test_locates_overlap_ignoring_case_and_punctuation():
    text = f"One two -- three: «{PASSAGE.upper().replace(' ', ',  ')}» end"
    overlaps_df = find_overlaps(documents([(1, text)]), benchmark([(7, PASSAGE)]))
    assert_rows_equal(overlaps_df.drop("text_hash"), [(1, 7, 3, 22)])


def test_edge_case_rows_are_flagged_by_their_own_text():
    contaminated_rows = [
        (None, PASSAGE),
        (9004, PASSAGE),
        (1, "la " * 20_000),
        (2, f"{'filler ' * 400_000}{PASSAGE}"),
    ]
    docs_df = documents([*EDGE_CASE_DOCUMENTS, *contaminated_rows])
    benchmark_df = benchmark(
        [(1, PASSAGE), (1, PASSAGE), (None, "la " * 15), (2, None), (3, "")]
    )
    expected = [(doc_id, False, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
        (doc_id, True, 1) for doc_id, _ in contaminated_rows
    ]
    assert_rows_equal(flag_contaminated(docs_df, benchmark_df), expected)
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df), documents(EDGE_CASE_DOCUMENTS)
    )


def test_no_overlaps_when_either_input_is_empty():
    assert_rows_equal(
        flag_contaminated(documents([(1, PASSAGE)]), benchmark([])), [(1, False, 0)]
    )
    assert flag_contaminated(documents([]), benchmark([(1, PASSAGE)])).collect() == []
