"""Place ratings and candidate pools for recommendations.

A pool is the set of candidate places for a user. Its key is a struct wrapping the cuisine, with a null
cuisine for the overall pool. Structs with null fields compare equal, so one join handles both cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import (
    ColumnOrName,
    as_column,
    distinct_entries,
    favourite,
)
from dinemart.functions.numbers import compute_exact_means, compute_exact_sums
from dinemart.operators.joins import can_broadcast


def rating_rank_order() -> list[Column]:
    """Return the sort order for recommendations. Places that were visited but never rated sort last."""
    return [F.desc_nulls_last("avg_rating"), F.asc("placeid")]


def place_ratings(visits: DataFrame) -> DataFrame:
    """Return the rounded `avg_rating` and the number of `ratings` for each visited `placeid`."""
    return compute_mean_ratings(sum_ratings(visits))


def get_candidate_ratings(candidates: DataFrame, visits: DataFrame) -> DataFrame:
    """Return `place_ratings` for the candidate `placeid`s only.

    If the candidates can be broadcast, visits are filtered before aggregation to skip all other places.
    Otherwise the filter is applied after aggregation. Neither path shuffles a popular place's raw visits.
    """
    if can_broadcast(candidates):
        return place_ratings(
            visits.join(F.broadcast(candidates), "placeid", "left_semi")
        )
    return place_ratings(visits).join(candidates, "placeid", "left_semi")


def sum_ratings(visits: DataFrame) -> DataFrame:
    """Sum ratings per place. This first step of `place_ratings` is a single aggregation, so it supports streaming."""
    return compute_exact_sums(visits, ["placeid"], "restrating")


def compute_mean_ratings(sums: DataFrame) -> DataFrame:
    """Compute mean ratings from the output of `sum_ratings`, the second step of `place_ratings`."""
    return compute_exact_means(sums, ["placeid"]).selectExpr(
        "placeid", "mean AS avg_rating", "numbers AS ratings"
    )


def get_rated_places(
    places: DataFrame, visits: DataFrame, ratings: DataFrame | None = None
) -> DataFrame:
    """Return places with at least one cuisine and one visit, joined with their ratings.

    Ratings are computed from `visits` unless precomputed `ratings` are provided.
    """
    ratings = place_ratings(visits) if ratings is None else ratings
    return places.filter(F.array_size("servedcuisines") > 0).join(ratings, "placeid")


def candidate_pool_key(cuisine: ColumnOrName) -> Column:
    """Build the `pool` join key for a cuisine. A null cuisine identifies the overall pool."""
    return F.struct(as_column(cuisine).alias("cuisine")).alias("pool")


def explode_candidate_pools(places: DataFrame, with_overall: bool) -> DataFrame:
    """Explode each place with at least one cuisine into one row per `pool`, keeping all its `cuisines`."""
    pool_cuisines = (
        F.array_append("cuisines", None) if with_overall else F.col("cuisines")
    )
    return (
        places.filter(F.array_size("servedcuisines") > 0)
        .withColumn("cuisines", distinct_entries("servedcuisines"))
        .withColumn("cuisine", F.explode(pool_cuisines))
        .select("*", candidate_pool_key("cuisine"))
    )


def build_candidate_pools(rated_places: DataFrame, with_overall: bool) -> DataFrame:
    """Return one row of `pool`, `placeid`, `avg_rating` and `cuisines` for each pool a rated place belongs to."""
    return explode_candidate_pools(rated_places, with_overall).select(
        "pool", "placeid", "avg_rating", "cuisines"
    )


def get_favourite_pools(users: DataFrame, fallback: bool) -> DataFrame:
    """Map each `userid` to the `pool` of their first liked cuisine.

    With `fallback`, users with a null or empty list get the overall pool. A list whose first element is
    null counts as having a favourite that matches nothing, so the fallback does not apply.
    """
    has_no_favourites = F.coalesce(F.array_size("favcuisine"), F.lit(0)) == 0
    is_eligible = favourite().isNotNull() | (has_no_favourites & F.lit(fallback))
    return users.filter(is_eligible).select("userid", candidate_pool_key(favourite()))
