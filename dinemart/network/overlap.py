"""Jaccard similarity between places by shared diners, and between diners by shared places."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinemart.operators.nearest_sets import find_top_k_similar
from dinemart.operators.similarity import find_similar_pairs
from dinemart.plans.common import (
    filter_known_places,
    filter_known_users,
    get_user_place_pairs,
)
from dinemart.session import materialize


def find_similar_places(
    users: DataFrame, places: DataFrame, visits: DataFrame, n: int, min_shared: int
) -> DataFrame:
    """Return the top `n` similar places for each place, ranked by the Jaccard similarity of their diners."""
    diner_sets = (
        _get_known_user_place_pairs(users, places, visits)
        .select("placeid", "userid")
        .toDF("owner", "item")
    )
    similar = find_top_k_similar(diner_sets, n, min_shared)
    return similar.toDF(
        "placeid", "other_placeid", "shared_diners", "similarity", "similar_rank"
    )


def find_similar_diners(
    users: DataFrame,
    places: DataFrame,
    visits: DataFrame,
    threshold: float,
    min_places: int,
) -> DataFrame:
    """Return all pairs of users, each with at least `min_places` places, whose similarity meets `threshold`."""
    place_sets = (
        _get_known_user_place_pairs(users, places, visits)
        .select("userid", "placeid")
        .toDF("owner", "item")
    )
    return find_similar_pairs(place_sets, threshold, min_places).toDF(
        "userid", "other_userid", "shared_places", "similarity"
    )


def _get_known_user_place_pairs(
    users: DataFrame, places: DataFrame, visits: DataFrame
) -> DataFrame:
    return materialize(
        filter_known_users(
            filter_known_places(get_user_place_pairs(visits), places), users
        )
    )
