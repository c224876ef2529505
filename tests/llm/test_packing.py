"""Tests for length bucket optimality and token coverage in packed batches."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dinemart.llm.packing import find_optimal_boundaries, pack_sequences
from dinemart.llm.vocabularies import token_count, resolve_vocabulary_path
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, table

pytestmark = pytest.mark.usefixtures("as_if_large")


def compute_padded_size(histogram: Counter, boundaries) -> int:
    return sum(
        count * min(limit for limit in boundaries if limit >= length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("buckets", [1, 2, 4, 50])
def test_bucket_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    for _ in range(20):
        histogram = Counter(
            {rng.randint(1, 60): rng.choice([1, 2, 500]) for _ in range(11)}
        )
        *shorter, longest = sorted(histogram)
        candidates = (
            (*inner, longest)
            for inner in combinations(shorter, min(buckets - 1, len(shorter)))
        )
        boundaries = find_optimal_boundaries(histogram, buckets)
        assert len(boundaries) <= buckets
        assert compute_padded_size(histogram, boundaries) == min(
            compute_padded_size(histogram, candidate) for candidate in candidates
        )


def test_batches_fill_token_budget_and_are_independent_of_partitioning():
    rng = random.Random(0)
    lengths = [
        (doc_id, rng.choice([9, rng.randrange(200)])) for doc_id in range(600)
    ] + [(600, None), (601, 63)]
    docs_df = table(lengths, "doc_id long, counted long")
    options = {
        "tokens": F.col("counted"),
        "max_length": 64,
        "buckets": 4,
        "token_budget": 200,
    }
    rows = pack_sequences(docs_df, **options).collect()

    tokens = [
        (row.doc_id, row.token_start + offset)
        for row in rows
        for offset in range(row.n_tokens)
    ]
    assert sorted(tokens) == [
        (doc_id, position)
        for doc_id, length in lengths
        for position in range((length or 0) + 1)
    ]
    boundaries = find_optimal_boundaries(Counter(row.n_tokens for row in rows), 4)
    assert all(
        row.padded_length == min(limit for limit in boundaries if limit >= row.n_tokens)
        for row in rows
    )

    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    unused_slots = [
        200 // length - len(slots) for (_, length), slots in batches.items()
    ]
    assert min(unused_slots) == 0 and sum(map(bool, unused_slots)) <= 4
    assert_rows_equal(pack_sequences(docs_df.repartition(3), **options), rows)


def test_packed_token_counts_match_reference_tokenizer_for_edge_cases():
    rows = [*EDGE_CASE_DOCUMENTS, (1, "It's  <|endoftext|>\n\n 1234 déjà vu ")]
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(None, "byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in rows:
        expected[doc_id] += (
            len(reference_tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    assert_rows_equal(
        pack_sequences(documents(rows)).groupBy("doc_id").sum("n_tokens"),
        expected.items(),
    )


def test_token_count_handles_long_whitespace_run():
    assert (
        documents([(1, " " * 1_100_000 + "a")]).select(token_count()).first()[0]
        == 1_100_000
    )


def test_empty_input_returns_no_batches():
    assert pack_sequences(documents([])).collect() == []


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="cannot hold"):
        pack_sequences(documents([]), max_length=10, token_budget=9)
