"""Tests that peak task memory stays low even with far too few shuffle partitions for the data volume."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators import nearest_sets, shortlist, spread, upsert
from dinemart.plans import gaps, sales
from dinemart.recommend import neighbours
from tests.traffic import task_megabytes


@pytest.fixture(autouse=True)
def one_partition(set_conf, monkeypatch) -> None:
    set_conf(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(spread, "TASK_ROWS", 20_000)


def generate_df(count: int, **columns: str) -> DataFrame:
    """Generate `count` rows with columns defined by SQL expressions over the row index `id`."""
    range_df = SparkSession.active().range(count, numPartitions=8)
    return range_df.select(
        *(F.expr(expression).alias(name) for name, expression in columns.items())
    )


def measure_rows_and_peak_memory(job: Callable[[], DataFrame]) -> tuple[int, float]:
    """Run the job, evaluating every column, and return its row count and peak task memory in MB."""
    with task_megabytes(SparkSession.active()) as peaks_mb:
        row_count, _ = job().agg(F.count("*"), F.max(F.hash("*"))).first()
    return row_count, max(peaks_mb)


def test_sessionize_visits():
    timestamp_expr = "concat('2020-05-1', id % 10, ' 12:00:00')"
    visits_df = generate_df(
        300_000,
        userid="concat('U', id div 10)",
        placeid="'P1'",
        salesamount="1.5F",
        visitdate=timestamp_expr,
    )
    row_count, peak_mb = measure_rows_and_peak_memory(
        lambda: gaps.sessionize_visits(visits_df, 10_800)
    )
    assert row_count == 300_000
    assert peak_mb < 50


def test_rolling_top_sellers():
    places_df = generate_df(
        40_000, placeid="concat('P', id)", servedcuisines="array('Grill', 'Soups')"
    )
    visits_df = generate_df(
        40_000,
        placeid="concat('P', id)",
        salesamount="float(id)",
        visitdt="'2020-05-10'",
    )
    row_count, peak_mb = measure_rows_and_peak_memory(
        lambda: sales.get_rolling_top_sellers(places_df, visits_df, 7, 3)
    )
    assert row_count == 7 * 2 * 3
    assert peak_mb < 50


def test_recommendations_from_neighbours():
    location_exprs = {
        "latitude": "string(1 + id % 100 * 0.002)",
        "longitude": "string(11 + (id div 100) * 0.002)",
    }
    users_df = generate_df(10_000, userid="concat('U', id)", **location_exprs)
    places_df = generate_df(4001, placeid="concat('P', id)")
    visits_df = generate_df(
        100_000, userid="concat('U', id div 10)", placeid="concat('P', id % 4001)"
    )
    row_count, peak_mb = measure_rows_and_peak_memory(
        lambda: neighbours.recommend_by_neighbour_visits(
            users_df, places_df, visits_df, 1.0, 3
        )
    )
    assert row_count == 10_000 * 3
    assert peak_mb < 40


@pytest.mark.parametrize("popular_owners", [0, 300])
def test_top_k_similar_sets(popular_owners):
    base_df = generate_df(
        20_000, owner="concat('P', id div 2)", item="id div 160 * 2 + id % 2"
    )
    sets_df = base_df.union(
        generate_df(popular_owners, owner="concat('P', id)", item="-1L")
    )
    row_count, peak_mb = measure_rows_and_peak_memory(
        lambda: nearest_sets.find_top_k_similar(sets_df, 1, 2)
    )
    assert row_count == 10_000
    assert peak_mb < 25


def test_unseen_candidates_with_skewed_list_key():
    candidates_df = generate_df(100, list="'all'", item="id")
    readers_df = generate_df(20_000, reader="id", list="'all'")
    seen_df = generate_df(20_000 * 5, reader="id div 5", item="id % 5")
    row_count, peak_mb = measure_rows_and_peak_memory(
        lambda: shortlist.get_unseen_candidates(
            candidates_df, readers_df, seen_df, list_key="list", order=["item"], n=20
        )
    )
    assert row_count == 20_000 * 20
    assert peak_mb < 15


def test_filter_new_records_with_batch_too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(upsert, "is_small", lambda df: False)
    existing_df = generate_df(600_000, key="string(id)")
    batch_df = generate_df(30_000, key="string(id + 590000)")
    row_count, peak_mb = measure_rows_and_peak_memory(
        lambda: upsert.filter_new_records(batch_df, existing_df, ["key"])
    )
    assert row_count == 20_000
    assert peak_mb < 20
