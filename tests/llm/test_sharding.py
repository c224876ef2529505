"""Tests for sharding by the differencing method: size balance, group co-location and contiguous slots."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from dinemart.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    shard_documents,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.rows import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def compute_reference_partition_sums(
    sizes: list[int], num_partitions: int
) -> list[int]:
    partitions = [[size] + [0] * (num_partitions - 1) for size in sizes]
    while len(partitions) > 1:
        first, second, *rest = sorted(partitions, key=lambda sums: sums[-1] - sums[0])
        partitions = [
            sorted(map(sum, zip(first, reversed(second))), reverse=True),
            *rest,
        ]
    return partitions[0]


@pytest.mark.parametrize(
    ("count", "parts"), [(1, 3), (5, 8), (40, 1), (40, 2), (200, 8)]
)
def test_differencing_matches_reference_partition_sums(count, parts):
    sizes = random.Random(count).sample(range(1, 10**12), count)
    assert np.bincount(
        partition_by_differencing(sizes, parts), sizes, parts
    ).tolist() == compute_reference_partition_sums(sizes, parts)


def test_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(0).sample(range(10**6), 500)
    greedy_sums = [0] * 8
    for size in sorted(sizes, reverse=True):
        greedy_sums[np.argmin(greedy_sums)] += size
    assert (
        np.ptp(np.bincount(partition_by_differencing(sizes, 8), sizes))
        < np.ptp(greedy_sums) / 10
    )


@pytest.mark.parametrize(("heavy", "even_shards"), [(200_000, 8), (1_500_000, 7)])
def test_multilevel_sharding_compensates_for_skewed_group(heavy, even_shards):
    rng = random.Random(1)
    sizes = [heavy, *(rng.randint(1, 1000) for _ in range(6000))]
    assignments = assign_shards(
        make_df(enumerate(sizes), "item long, size long"), 8, cell_items=128
    ).collect()
    assert sorted(row.item for row in assignments) == list(range(len(sizes)))
    shard_sizes = np.sort(
        np.bincount(
            [row.shard for row in assignments], [sizes[row.item] for row in assignments]
        )
    )
    assert np.ptp(shard_sizes[:even_shards]) < 0.001 * shard_sizes[0]


def test_assigns_contiguous_slots_and_colocates_duplicate_texts():
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng) if doc_id % 3 else "a hot text")
        for doc_id in range(300)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, (300, None)]
    assignments = shard_documents(documents(rows), 8).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        [row[:3] for row in assignments],
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded],
    )
    rows_per_shard = Counter(row.shard for row in assignments)
    assert_rows_equal(
        [row[3:] for row in assignments],
        [(shard, slot) for shard in range(8) for slot in range(rows_per_shard[shard])],
    )
    text_by_id = dict(rows)
    assert len({(text_by_id[row.doc_id], row.shard) for row in assignments}) == len(
        set(text_by_id.values())
    )


def test_empty_input_returns_no_shards():
    assert shard_documents(documents([]), 8).collect() == []
