"""Predict the places a user will visit next from the visits of users in the same region.

Users tend to eat near home and prefer their favourite cuisine. The model assigns each user a region
and scores a place by the maximum of three estimates: its share of the region's user-place pairs, that
share boosted if it serves the user's favourite cuisine, and its global share discounted by the
probability of visiting a place unseen in the region. Each estimate is a candidate list shared by many
users, so the exact top places are found without scoring every place for every user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import favourite
from dinemart.operators.joins import skew_join
from dinemart.operators.ranking import first_per_group, top_k
from dinemart.operators.shortlist import get_unseen_candidates
from dinemart.plans.common import (
    filter_known_places,
    filter_known_users,
    join_place_cuisines,
    get_user_place_pairs,
)
from dinemart.recommend.neighbours import get_user_locations
from dinemart.session import materialize

# Resolution of the grid that buckets home locations into initial regions.
CELLS_PER_DEGREE = 2


def recommendations(
    users: DataFrame, places: DataFrame, train_visits: DataFrame, n: int
) -> DataFrame:
    """Return the top `n` unvisited places for each known user in `train_visits`."""
    visited = materialize(
        filter_known_users(
            filter_known_places(get_user_place_pairs(train_visits), places), users
        )
    )
    favourite_cuisines = users.select("userid", favourite().alias("cuisine"))
    user_profiles = materialize(
        infer_user_regions(users, visited).join(favourite_cuisines, "userid")
    )
    interactions = skew_join(visited, user_profiles, ["userid"])

    counts = materialize(interactions.groupBy("region", "placeid").count())
    region_totals = counts.groupBy("region").agg(F.sum("count").alias("total"))
    regional_shares = skew_join(counts, region_totals, ["region"]).withColumn(
        "share", F.col("count") / F.col("total")
    )
    cuisine_shares = join_place_cuisines(regional_shares, places)
    odds_ratio = _estimate_favourite_odds_ratio(interactions, cuisine_shares, places)

    # Good-Turing estimate: the share of interactions seen only once in a region gives the probability of a new place.
    total, singletons = counts.agg(
        F.sum("count"), F.count_if(F.col("count") == 1)
    ).first()
    interaction_weight = (singletons + 1) / ((total or 0) + 1) ** 2
    global_shares = counts.groupBy("placeid").agg(
        (F.sum("count") * interaction_weight).alias("share")
    )

    candidate_lists = (
        cuisine_shares.select(
            _candidate_list_key("region", "cuisine"),
            "placeid",
            (F.col("share") * odds_ratio).alias("score"),
        )
        .union(
            regional_shares.select(
                _candidate_list_key("region", None), "placeid", "share"
            )
        )
        .union(
            global_shares.select(_candidate_list_key(None, None), "placeid", "share")
        )
    )
    list_keys = F.array_distinct(
        F.array(
            _candidate_list_key("region", "cuisine"),
            _candidate_list_key("region", None),
            _candidate_list_key(None, None),
        )
    )
    user_lists = user_profiles.select("userid", F.explode(list_keys).alias("list"))
    order = [F.desc("score"), F.asc("placeid")]
    scored = (
        get_unseen_candidates(
            candidate_lists, user_lists, visited, list_key="list", order=order, n=n
        )
        .groupBy("userid", "placeid")
        .agg(F.max("score").alias("score"))
    )
    return top_k(scored, ["userid"], order, n, "place_rank").select(
        "userid", "place_rank", "placeid", "score"
    )


def infer_user_regions(users: DataFrame, visited: DataFrame) -> DataFrame:
    """Infer the `region` of each `userid` in `visited`; null if no visitor of their places has a location.

    Each place is assigned the grid cell where most of its visitors live, and each user the cell of most
    of their places. This merges towns split by a grid line and covers users without an address.
    Votes are weighted, so a place whose visitors are spread over many cells has little influence.
    """
    cell = F.struct(
        *(
            F.floor(F.col(axis) * CELLS_PER_DEGREE).alias(axis)
            for axis in ("latitude", "longitude")
        )
    )
    home_cells = get_user_locations(users).select("userid", cell.alias("region"))
    top_region = F.max(F.struct("count", "region"))
    place_regions = (
        skew_join(visited, home_cells, ["userid"])
        .groupBy("placeid", "region")
        .count()
        .groupBy("placeid")
        .agg(
            top_region["region"].alias("region"),
            F.ceil(top_region["count"] * 1000 / F.sum("count")).alias("say"),
        )
    )
    visited_regions = skew_join(visited, place_regions, ["placeid"], "left")
    votes = visited_regions.groupBy("userid", "region").agg(F.sum("say").alias("say"))
    return first_per_group(
        votes, ["userid"], [F.desc_nulls_last("say"), "region"]
    ).drop("say")


def _estimate_favourite_odds_ratio(
    interactions: DataFrame, cuisine_shares: DataFrame, places: DataFrame
) -> float:
    """Return the observed odds of visiting a favourite-cuisine place divided by the odds expected from popularity."""
    expected_shares = cuisine_shares.groupBy("region", "cuisine").agg(
        F.sum("share").alias("chance")
    )
    joined = skew_join(interactions, expected_shares, ["region", "cuisine"])
    joined = skew_join(joined, places.select("placeid", "servedcuisines"), ["placeid"])
    is_favourite = F.array_contains("servedcuisines", F.col("cuisine"))
    count, observed, expected = joined.agg(
        F.count("*"), F.count_if(is_favourite), F.sum("chance")
    ).first()

    def smoothed_odds(hits: float) -> float:
        return (hits + 1) / (count - hits + 1)

    return round(smoothed_odds(observed) / smoothed_odds(expected or 0), 3)


def _candidate_list_key(region_col: str | None, cuisine_col: str | None) -> Column:
    fields = {"region": region_col, "cuisine": cuisine_col}
    return F.struct(
        *(
            (F.col(name) if name else F.lit(None)).alias(field)
            for field, name in fields.items()
        )
    ).alias("list")
