"""Tests for rolling top sellers: consistent results and bounded shuffle size for high- and low-volume places."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from dinemart.plans import sales
from tests.compare import assert_rows_equal
from tests.rows import place, places, visit, visits
from tests.traffic import shuffled_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_noon_timestamp(day_offset: int) -> str:
    return f"{date(2020, 5, 1) + timedelta(day_offset)} 12:00:00"


def test_shuffles_low_volume_places_once_and_preaggregates_hot_key_by_day(spark):
    places_df = places(
        *(place(f"P{index}", "Grill") for index in range(200)), place("busy", "Grill")
    )
    low_volume_rows = [
        visit("U1", f"P{index}", make_noon_timestamp(day), float(index))
        for day in range(50)
        for index in range(200)
    ]
    hot_key_rows = [
        visit("U1", "busy", make_noon_timestamp(day), 2.0) for day in range(50)
    ] * 200
    with shuffled_rows(spark) as shuffle_counts:
        result = sales.get_rolling_top_sellers(
            places_df, visits(*low_volume_rows, *hot_key_rows), 7, 2
        ).collect()
    assert len(result) == 56 * 2
    assert {(row.placeid, row.sales_rank) for row in result} == {
        ("busy", 1),
        ("P199", 2),
    }
    assert sum(shuffle_counts) < 1.5 * len(low_volume_rows)


@pytest.mark.parametrize("copies", [1, 20], ids=["quiet", "busy"])
def test_handles_null_duplicate_and_malformed_rows(copies):
    places_df = places(
        place("P1", "Grill", "Grill", None),
        *[place("P2", "Grill")] * 2,
        place("P3", "Grill"),
    )
    visit_rows = [
        visit(None, "P1", make_noon_timestamp(0), 0.125),
        visit("U1", "P1", make_noon_timestamp(1), -1.0),
        visit("U1", "P2", make_noon_timestamp(0), 2.0**100),
        visit("U1", "P3", make_noon_timestamp(1), float("nan")),
        visit("U1", "P3", make_noon_timestamp(1), None),
        *(
            visit("U1", placeid, make_noon_timestamp(0), 9.0)
            for placeid in (None, "unknown")
        ),
        *(
            visit("U1", "P1", visit_ts, 9.0)
            for visit_ts in (None, "2020-02-30 12:00:00")
        ),
    ]
    rankings_by_day = {
        1: [("P2", 2.0**100), ("P2", 2.0**100), ("P1", 0.13)],
        2: [("P2", 2.0**100), ("P2", 2.0**100), ("P1", -0.87), ("P3", None)],
        3: [("P1", -1.0), ("P3", None)],
    }
    expected = [
        (date(2020, 5, day), "Grill", placeid, total and total * copies, rank)
        for day, entries in rankings_by_day.items()
        for rank, (placeid, total) in enumerate(entries, start=1)
    ]
    assert_rows_equal(
        sales.get_rolling_top_sellers(places_df, visits(*visit_rows * copies), 2, 4),
        expected,
    )


def test_empty_visits_return_empty_result():
    assert sales.get_rolling_top_sellers(
        places(place("P1", "Grill")), visits(), 7, 3
    ).isEmpty()
