"""Named recommendation queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinemart import defaults
from dinemart.loads.summary import PlaceRatings
from dinemart.plans.common import split_visits_at_cutoff
from dinemart.recommend import favourites, neighbours
from dinemart.sources.tables import Tables


def recommend_places(
    spark: SparkSession,
    data_dir: str,
    userid: str = defaults.USER,
    n: int = 3,
    fallback: bool = True,
    ratings_dir: str | None = None,
) -> DataFrame:
    """Return the top-rated places for a user's favourite cuisine, or the top-rated overall if they have none."""
    return _recommend_for_user(
        Tables(spark, data_dir), userid, n, ratings_dir, fallback=fallback
    )


def recommend_unvisited_places(
    spark: SparkSession,
    data_dir: str,
    userid: str = defaults.USER,
    n: int = 3,
    fallback: bool = True,
    ratings_dir: str | None = None,
) -> DataFrame:
    """Return the top-rated unvisited places for a user's favourite cuisine."""
    return _recommend_for_user(
        Tables(spark, data_dir),
        userid,
        n,
        ratings_dir,
        fallback=fallback,
        unvisited=True,
    )


def recommend_for_unknown_user(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return the top-rated places overall, the fallback for unknown users and those with no favourite cuisine."""
    tables = Tables(spark, data_dir)
    return favourites.get_top_rated_overall(tables.places, tables.visits, n)


def recommend_all_users(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top-rated places for each user's favourite cuisine, skipping users who have none."""
    tables = Tables(spark, data_dir)
    return favourites.recommend_for_all_users(
        tables.users, tables.places, tables.visits, n, fallback=False
    )


def recommend_unvisited_all_users(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return the top-rated unvisited places for each user's favourite cuisine, falling back to all cuisines."""
    tables = Tables(spark, data_dir)
    return favourites.recommend_for_all_users(
        tables.users, tables.places, tables.visits, n, unvisited=True
    )


def recommend_any_favourite(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return each user's top-rated unvisited places across all the cuisines they like."""
    tables = Tables(spark, data_dir)
    return favourites.recommend_from_liked_cuisines(
        tables.users, tables.places, tables.visits, n
    )


def recommend_usable_places(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return the top-rated places for each user's favourite cuisine that meet their payment and parking needs."""
    tables = Tables(spark, data_dir)
    return favourites.recommend_by_payment_and_parking(
        tables.users, tables.places, tables.visits, n
    )


def recommend_from_neighbours(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0, n: int = 3
) -> DataFrame:
    """Return each user's unvisited places that are most popular among users who live nearby."""
    tables = Tables(spark, data_dir)
    return neighbours.recommend_by_neighbour_visits(
        tables.users, tables.places, tables.visits, radius_km, n
    )


def recommendation_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = defaults.TRAINING_CUTOFF,
    n: int = 10,
) -> DataFrame:
    """Measure, per cuisine, how often users later visited the places recommended to them at `cutoff`."""
    tables = Tables(spark, data_dir)
    train_visits, test_visits = split_visits_at_cutoff(tables.visits, cutoff)
    return favourites.backtest(
        tables.users, tables.places, train_visits, test_visits, n
    )


def _recommend_for_user(
    tables: Tables, userid: str, n: int, ratings_dir: str | None, **options: bool
) -> DataFrame:
    ratings = PlaceRatings(tables.spark, ratings_dir).read() if ratings_dir else None
    return favourites.recommend_for_user(
        tables.users,
        tables.places,
        tables.visits,
        userid,
        n,
        ratings=ratings,
        **options,
    )
