"""Named queries that run the models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinemart import defaults
from dinemart.functions.numbers import parse_star_rating
from dinemart.models import demand, next_places, retention, segments, visit_values
from dinemart.plans.common import split_visits_at_cutoff
from dinemart.sources.tables import Tables


def debiased_place_ratings(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 10,
    shrinkage: float = 5.0,
) -> DataFrame:
    """Return each place's rating, adjusted for rater bias and small sample size."""
    tables = Tables(spark, data_dir)
    return visit_values.compute_debiased_ratings(
        tables.users, tables.places, tables.visits, iterations, shrinkage
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: str = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Predict the rating of each user-place pair rated on or after `cutoff`, training on earlier ratings."""
    tables = Tables(spark, data_dir)
    train_visits, test_visits = split_visits_at_cutoff(tables.visits, cutoff)
    return visit_values.predict_user_place_ratings(
        tables.users,
        tables.places,
        train_visits,
        test_visits.filter(parse_star_rating().isNotNull()),
    )


def predict_visit_spend(
    spark: SparkSession, data_dir: str, cutoff: str = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Predict the spend of each visit on or after `cutoff`, training on earlier visits."""
    tables = Tables(spark, data_dir)
    train_visits, test_visits = split_visits_at_cutoff(tables.visits, cutoff)
    return visit_values.predict_sales_amounts(
        tables.users, tables.places, train_visits, test_visits
    )


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = defaults.TRAINING_CUTOFF,
    n: int = 10,
) -> DataFrame:
    """Recommend unvisited places to each user, training on visits before `cutoff`."""
    tables = Tables(spark, data_dir)
    train_visits, _ = split_visits_at_cutoff(tables.visits, cutoff)
    return next_places.recommendations(tables.users, tables.places, train_visits, n)


def predict_diner_return(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = defaults.TRAINING_CUTOFF,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict each diner's probability of returning within `horizon_days` of `cutoff`."""
    tables = Tables(spark, data_dir)
    return retention.predict_return_probabilities(
        tables.users, tables.visits, cutoff, horizon_days
    )


def forecast_cuisine_visits(
    spark: SparkSession, data_dir: str, first_day: str = "2020-05-11"
) -> DataFrame:
    """Forecast daily visits per cuisine for the seven days starting on `first_day`."""
    tables = Tables(spark, data_dir)
    return demand.forecast_weekly_visits(tables.places, tables.visits, first_day)


def cluster_diners(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster diners into `count` segments by visit count, mean spend and mean rating."""
    tables = Tables(spark, data_dir)
    return segments.segment_diners(tables.users, tables.visits, count)
