"""Tests for Hilbert curve indexing and approximate nearest neighbour search, checked against brute force."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from dinemart.llm.hilbert import hilbert_index
from dinemart.llm.neighbours import find_nearest_neighbours
from tests.compare import assert_rows_equal
from tests.llm.texts import table

pytestmark = pytest.mark.usefixtures("spark")


def embeddings(rows):
    return table(rows, "vec_id long, embedding array<float>")


def find_nearest_brute_force(
    points: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(np.float64) - points[query_id], axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids, start=1)
        ]
    return results


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_index(cells, bits)]
    assert len(set(keys)) == len(cells)
    assert (
        np.abs(
            np.diff(cells[sorted(range(len(cells)), key=keys.__getitem__)], axis=0)
        ).sum(axis=1)
        == 1
    ).all()


@pytest.mark.parametrize(("inner_dimensions", "widest_window"), [(2, 2), (32, 50)])
def test_window_adapts_to_data_and_recall_generalizes_beyond_tuning_queries(
    set_conf, inner_dimensions, widest_window
):
    set_conf(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "333",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(6000, inner_dimensions))
        @ rng.normal(size=(inner_dimensions, 32))
    ).astype(np.float32)
    vectors_df = embeddings(enumerate(points.tolist()))
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        block_rows=60,
        trial_queries=60,
    )

    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in find_nearest_brute_force(
            points, range(0, 6000, 20), 10
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score for row in result.neighbours.collect()
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.93 * len(expected)
    assert all(
        math.isclose(actual[pair], expected[pair], rel_tol=1e-12) for pair in hits
    )
    assert result.recall >= 0.97 and result.window <= widest_window


def test_breaks_ties_between_duplicate_vectors_by_smallest_id():
    points = np.random.default_rng(1).integers(1, 4, (900, 4)).astype(np.float32)
    points[::3] = points[0]
    vectors_df = embeddings(enumerate(points.tolist()))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    ).neighbours
    assert_rows_equal(
        neighbours_df, find_nearest_brute_force(points, range(0, 900, 20), 10)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3.0]),
        (3, [6.0, 8.0]),
        (None, [3.0, 4.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = embeddings(rows)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)")
    ).neighbours
    assert_rows_equal(neighbours_df, [(1, 1, 2, 4.0), (1, 2, 3, 5.0)])
    empty_df = find_nearest_neighbours(embeddings([]), vectors_df).neighbours
    assert empty_df.collect() == [] and empty_df.dtypes == neighbours_df.dtypes


def test_deduplicates_neighbours_by_id_before_taking_top_k():
    same_id_rows = [(7, [1.0, step / 64]) for step in range(1, 41)]
    vectors_df = embeddings(
        [
            (0, [1.0, 0.0]),
            *same_id_rows,
            (8, [1.0, 2.0]),
            (9, [1.0, 3.0]),
            (10, [1.0, 4.0]),
        ]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), k=3
    ).neighbours
    assert_rows_equal(
        neighbours_df, [(0, 1, 7, 1 / 64), (0, 2, 8, 2.0), (0, 3, 9, 3.0)]
    )
