"""Recommend top-rated places based on each user's favourite cuisines.

Places are ranked once per cuisine and users are joined to the top entries only, which avoids a
Cartesian product of users and places within a cuisine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import distinct_entries, favourite
from dinemart.operators.joins import skew_join
from dinemart.operators.ranking import top_k
from dinemart.operators.shortlist import get_unseen_candidates_from_long_lists
from dinemart.plans.common import get_user_place_pairs
from dinemart.recommend.ratings import (
    rating_rank_order,
    get_favourite_pools,
    explode_candidate_pools,
    candidate_pool_key,
    build_candidate_pools,
    get_rated_places,
    get_candidate_ratings,
)

# Parking types suitable for cars.
CAR_PARKING = ("street", "own lot", "garage", "valet")

_RESULT_COLUMNS = ("placeid", "avg_rating", "rating_rank")


def recommend_for_user(
    users: DataFrame,
    places: DataFrame,
    visits: DataFrame,
    userid: str,
    n: int,
    *,
    unvisited: bool = False,
    fallback: bool = True,
    ratings: DataFrame | None = None,
) -> DataFrame:
    """Return the `n` top-rated places serving a user's favourite cuisine.

    With `unvisited`, places the user has already visited are excluded before ranking. With `fallback`,
    a user who is unknown or lists no cuisine gets the top places overall instead of an empty result.
    Passing precomputed `ratings` from a `PlaceRatings` avoids reading other users' visits.
    """
    candidates = get_user_candidates(users, places, userid, fallback)
    rated = (
        get_candidate_ratings(candidates, visits)
        if ratings is None
        else ratings.join(candidates, "placeid", "left_semi")
    )
    if unvisited:
        rated = rated.join(
            visits.filter(F.col("userid") == userid).select("placeid").distinct(),
            "placeid",
            "left_anti",
        )
    return _top_n_per_user(rated.withColumn("userid", F.lit(userid)), n).select(
        *_RESULT_COLUMNS
    )


def get_user_candidates(
    users: DataFrame, places: DataFrame, userid: str, fallback: bool
) -> DataFrame:
    """Return the candidate `placeid`s for `recommend_for_user`, including places with no visits."""
    # A global aggregate returns exactly one row, even for an unknown user, so the broadcast is bounded.
    favourite_cuisines = F.first("favcuisine").alias("favcuisine")
    user = users.filter(F.col("userid") == userid).agg(
        F.lit(userid).alias("userid"), favourite_cuisines
    )
    user_pool = F.broadcast(get_favourite_pools(user, fallback))
    return (
        explode_candidate_pools(places, fallback)
        .join(user_pool, "pool", "left_semi")
        .select("placeid")
    )


def get_top_rated_overall(places: DataFrame, visits: DataFrame, n: int) -> DataFrame:
    """Return the `n` top-rated places across all cuisines."""
    overall_pool = get_rated_places(places, visits).withColumn("pool", F.lit("all"))
    return top_k(overall_pool, ["pool"], rating_rank_order(), n, "rating_rank").select(
        *_RESULT_COLUMNS
    )


def recommend_for_all_users(
    users: DataFrame,
    places: DataFrame,
    visits: DataFrame,
    n: int,
    *,
    unvisited: bool = False,
    fallback: bool = True,
    ratings: DataFrame | None = None,
) -> DataFrame:
    """Compute the `recommend_for_user` results for every user in the dimension in one batch."""
    candidate_pools = build_candidate_pools(
        get_rated_places(places, visits, ratings), fallback
    )
    user_pools = get_favourite_pools(users, fallback)
    if unvisited:
        ranked = _top_n_per_user(
            _get_unvisited_candidates(candidate_pools, user_pools, visits, n), n
        )
    else:
        ranked = skew_join(
            user_pools,
            top_k(candidate_pools, ["pool"], rating_rank_order(), n, "rating_rank"),
            ["pool"],
        )
    return ranked.select("userid", *_RESULT_COLUMNS)


def recommend_from_liked_cuisines(
    users: DataFrame, places: DataFrame, visits: DataFrame, n: int
) -> DataFrame:
    """Return each user's `n` top-rated unvisited places across all cuisines they like.

    `cuisine` is the first of the user's cuisines that the place serves. A place in the user's top `n` is
    also in their top `n` for each matching cuisine, so only the top candidates per cuisine are needed.
    """
    user_pools = (
        users.select("userid", distinct_entries("favcuisine").alias("liked"))
        .select("*", F.posexplode("liked").alias("choice", "cuisine"))
        .select(
            "userid",
            candidate_pool_key("cuisine"),
            F.slice("liked", 1, "choice").alias("liked_more"),
        )
    )
    candidate_pools = build_candidate_pools(
        get_rated_places(places, visits), with_overall=False
    )
    candidates = (
        _get_unvisited_candidates(candidate_pools, user_pools, visits, n)
        .filter(~F.arrays_overlap("liked_more", "cuisines"))
        .select("userid", "placeid", "pool.cuisine", "avg_rating")
    )
    return _top_n_per_user(candidates, n)


def recommend_by_payment_and_parking(
    users: DataFrame, places: DataFrame, visits: DataFrame, n: int
) -> DataFrame:
    """Return each user's `n` top-rated places matching their favourite cuisine, payment methods and parking needs.

    The top `n` is computed once per cuisine, payment method and parking requirement. Each user's
    matches across their few payment methods are then deduplicated and re-ranked.
    """
    join_keys = ["cuisine", "payment", "by_car"]
    has_parking = F.arrays_overlap("parkingtype", F.lit(list(CAR_PARKING)))
    place_options = (
        get_rated_places(places, visits)
        .withColumn("cuisine", F.explode(distinct_entries("servedcuisines")))
        .withColumn("payment", F.explode(distinct_entries("acceptedpayments")))
        .withColumn(
            "by_car",
            F.explode(
                F.when(has_parking, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .select(*join_keys, "placeid", "avg_rating")
    )
    user_requirements = users.select(
        "userid",
        favourite().alias("cuisine"),
        F.explode(distinct_entries("userpaymentmethods")).alias("payment"),
        F.col("transport").eqNullSafe("car").alias("by_car"),
    )
    matches = skew_join(
        user_requirements,
        top_k(place_options, join_keys, rating_rank_order(), n, "_nth"),
        join_keys,
    )
    return _top_n_per_user(
        matches.select("userid", "placeid", "avg_rating")
        .repartition("userid")
        .distinct(),
        n,
    )


def backtest(
    users: DataFrame,
    places: DataFrame,
    train_visits: DataFrame,
    holdout_visits: DataFrame,
    n: int,
) -> DataFrame:
    """Recommend unvisited places from `train_visits` and measure the hit rate per cuisine on `holdout_visits`."""
    recommendations = recommend_for_all_users(
        users, places, train_visits, n, unvisited=True, fallback=False
    )
    user_metrics = (
        recommendations.join(
            get_user_place_pairs(holdout_visits).withColumn("hit", F.lit(True)),
            ["userid", "placeid"],
            "left",
        )
        .groupBy("userid")
        .agg(F.count("*").alias("recommendations"), F.count("hit").alias("hits"))
    )
    return (
        users.select("userid", favourite().alias("cuisine"))
        .dropna(subset="cuisine")
        .join(user_metrics, "userid", "left")
        .fillna(0, ["recommendations", "hits"])
        .groupBy("cuisine")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("recommendations") > 0).alias("users_served"),
            F.sum("recommendations").alias("recommendations"),
            F.sum("hits").alias("hits"),
        )
        .withColumn("hit_rate", F.try_divide("hits", "recommendations"))
    )


def _get_unvisited_candidates(
    candidate_pools: DataFrame, user_pools: DataFrame, visits: DataFrame, n: int
) -> DataFrame:
    visited_pairs = visits.select("userid", "placeid").dropna()
    return get_unseen_candidates_from_long_lists(
        candidate_pools,
        user_pools,
        visited_pairs,
        list_key="pool",
        order=rating_rank_order(),
        n=n,
    )


def _top_n_per_user(candidates: DataFrame, n: int) -> DataFrame:
    return top_k(candidates, ["userid"], rating_rank_order(), n, "rating_rank")
