"""Tests for neighbour-based recommendations: correctness against brute force and shuffle scaling."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from dinemart.operators.proximity import EARTH_RADIUS_KM, LEAF_POINTS
from dinemart.recommend import neighbours
from tests.compare import assert_rows_equal
from tests.rows import place, places, user, users, visit, visits
from tests.traffic import shuffled_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

Coordinates = tuple[float, float]


def great_circle_km(a: Coordinates, b: Coordinates) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(haversine)))


def generate_visited_places(locations: list[Coordinates]) -> list[set[str]]:
    rng = random.Random(0)
    return [
        {f"P{rng.randrange(len(locations) // 3)}" for _ in range(rng.randrange(9))}
        for _ in locations
    ]


def recommend(
    locations: list[Coordinates],
    visited_places: list[set[str]],
    leaf_size: int = LEAF_POINTS,
) -> list:
    user_rows = (
        user(f"U{i}", latitude=f"{lat:.15f}", longitude=f"{lon:.15f}")
        for i, (lat, lon) in enumerate(locations)
    )
    visits_df = visits(
        *(
            visit(f"U{i}", placeid)
            for i, user_places in enumerate(visited_places)
            for placeid in user_places
        )
    )
    places_df = places(*map(place, set().union(*visited_places)))
    return neighbours.recommend_by_neighbour_visits(
        users(*user_rows), places_df, visits_df, 1.0, 3, leaf_size
    ).collect()


@pytest.mark.parametrize("leaf_points", [3, 40, 1000])
def test_matches_brute_force_at_antimeridian_pole_and_duplicate_locations(
    set_conf, monkeypatch, leaf_points
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(neighbours, "_DISTANCES_AT_ONCE", 300)
    rng = random.Random(3)
    locations = [
        (10 + rng.gauss(0, 0.008), (rng.gauss(0, 0.008) % 360) - 180)
        for _ in range(120)
    ]
    locations += [
        (90 - abs(rng.gauss(0, 0.006)), rng.uniform(-180, 180)) for _ in range(30)
    ]
    locations += [locations[0]] * 70
    visited_places = generate_visited_places(locations)
    visited_places[0] = {f"P{place_index}" for place_index in range(68)}

    expected = []
    for i, location in enumerate(locations):
        neighbour_places = (
            place_ids
            for other, place_ids in zip(locations, visited_places)
            if great_circle_km(location, other) <= 1
        )
        counts = Counter(
            placeid
            for place_ids in neighbour_places
            for placeid in place_ids - visited_places[i]
        )
        top_places = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:3]
        expected += [
            (f"U{i}", *entry, rank) for rank, entry in enumerate(top_places, start=1)
        ]
    assert_rows_equal(recommend(locations, visited_places, leaf_points), expected)


@pytest.mark.parametrize(
    ("degrees", "leaf_points"),
    [(0.027, LEAF_POINTS), (0.001, 20)],
    ids=["town", "dense block"],
)
def test_shuffled_rows_scale_linearly_with_users_and_places(
    spark, degrees, leaf_points
):
    rng, shuffle_totals = random.Random(4), []
    for num_users in (1000, 2000):
        locations = [
            (1 + rng.uniform(0, degrees), 11 + rng.uniform(0, degrees))
            for _ in range(num_users)
        ]
        with shuffled_rows(spark) as row_counts:
            assert (
                len(
                    recommend(
                        locations, generate_visited_places(locations), leaf_points
                    )
                )
                == 3 * num_users
            )
        shuffle_totals.append(sum(row_counts))
    assert shuffle_totals[1] < 2.2 * shuffle_totals[0]
