"""Tests for near-duplicate clustering, checked against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dinemart.llm import near_duplicates
from dinemart.llm.minhash import MinHasher, iter_shingle_sets
from dinemart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_DOCUMENTS, WORDS, documents
from tests.traffic import shuffled_rows

pytestmark = pytest.mark.usefixtures("spark")


def cluster_brute_force(texts: list[str], config: SimilarityConfig) -> list[tuple]:
    shingle_size, (numerator, denominator) = config.shingle_words, config.ratio
    tokenized_docs = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        }
        for words in tokenized_docs
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if intersection_size * denominator >= numerator * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            merged_ids = {component_ids[a], component_ids[b]}
            component_ids = [
                min(merged_ids) if component_id in merged_ids else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = words[:]
    for i in rng.sample(range(len(words)), num_edits):
        words[i : i + 1] = rng.choices(WORDS[:3], k=rng.randrange(3))
    return words


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(size):
    hasher, estimates = MinHasher(), []
    for trial in range(60):
        words = [f"{trial}-{number}" for number in range(size * 4 // 3)]
        left, right = iter_shingle_sets(
            pa.array([" ".join(words[:size]), " ".join(words[-size:])]), 1
        )
        estimates.append(np.mean(hasher.sign(left) == hasher.sign(right)))
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.02) and np.std(estimates) < 0.06
    )


@pytest.mark.parametrize(
    ("likeness", "is_large"),
    [(SimilarityConfig(3, 0.85), True), (SimilarityConfig(), False)],
)
def test_groups_match_brute_force_for_variants_chains_and_shared_passages(
    monkeypatch, set_conf, likeness, is_large
):
    if is_large:
        set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 100)
        monkeypatch.setattr(near_duplicates, "_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    original = rng.choices(WORDS, k=100)
    passage = rng.choices(WORDS, k=60)
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(120)
    ]
    edited_variants = [apply_random_edits(rng, variant, 1) for variant in variants[:60]]
    edit_chain = [rng.choices(WORDS, k=80)]
    while len(edit_chain) < 40:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    shared_passage_docs = [
        passage + rng.choices(WORDS, k=rng.randint(4, 30)) for _ in range(60)
    ]
    texts = [
        *map(" ".join, variants + edited_variants + edit_chain + shared_passage_docs),
        *["Two words", "two\tWORDS", "É", "é"] * 30,
    ]
    rng.shuffle(texts)
    assert_rows_equal(
        find_near_duplicate_groups(documents(enumerate(texts)), likeness),
        cluster_brute_force(texts, likeness),
    )


def test_groups_pair_at_similarity_threshold_but_not_below():
    texts = [WORDS[:22], WORDS[:19], WORDS[100:202], WORDS[100:186]]
    groups_df = find_near_duplicate_groups(
        documents(enumerate(map(" ".join, texts))), SimilarityConfig(3, 0.85)
    )
    assert_rows_equal(
        groups_df,
        [(0, 20, 0, True), (1, 17, 0, False), (2, 100, 2, True), (3, 84, 3, True)],
    )


def test_large_group_avoids_quadratic_shuffle_when_earlier_documents_quote_it(spark):
    rng = random.Random(1)
    num_quoting_docs = 300
    num_duplicates = 3000
    texts = [WORDS[:40] + rng.choices(WORDS, k=16) for _ in range(num_quoting_docs)]
    texts += [[*WORDS[:40], f"copy{number}"] for number in range(num_duplicates)]
    with shuffled_rows(spark) as shuffle_row_counts:
        group_sizes_df = (
            find_near_duplicate_groups(documents(enumerate(map(" ".join, texts))))
            .groupBy("component_id")
            .count()
        )
        assert_rows_equal(
            group_sizes_df,
            [
                *((doc_id, 1) for doc_id in range(num_quoting_docs)),
                (num_quoting_docs, num_duplicates),
            ],
        )
    assert max(shuffle_row_counts) < 50 * len(texts)


def test_groups_edge_case_documents_and_deduplicates_identical_rows():
    long_text = dict(EDGE_CASE_DOCUMENTS)[9005]
    docs_df = documents(
        [
            *EDGE_CASE_DOCUMENTS,
            (9007, f"{long_text} and more"),
            (9008, "a row without an id"),
        ]
    )
    representatives = [
        (9001, 0),
        (9002, 0),
        (9003, 0),
        (None, 1),
        (9004, 1),
        (9004, 1),
        (9005, 299_996),
        (9006, 1),
        (9008, 1),
    ]
    expected = [
        *(
            (doc_id, num_shingles, doc_id, True)
            for doc_id, num_shingles in representatives
        ),
        (9007, 299_998, 9005, False),
    ]
    assert_rows_equal(find_near_duplicate_groups(docs_df), expected)
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        documents([*set(EDGE_CASE_DOCUMENTS), (9008, "a row without an id")]),
    )


def test_empty_input_returns_no_groups():
    assert find_near_duplicate_groups(documents([])).collect() == []
