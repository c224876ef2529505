"""Named queries that run the network analyses on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinemart.network import circles, flow, overlap
from dinemart.sources.tables import Tables


def co_visited_places(
    spark: SparkSession, data_dir: str, n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the most similar places for each place, ranked by diner overlap."""
    tables = Tables(spark, data_dir)
    return overlap.find_similar_places(
        tables.users, tables.places, tables.visits, n, min_shared
    )


def approx_similar_diners(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_places: int = 5
) -> DataFrame:
    """Return pairs of users who visit mostly the same places. Candidates are pruned, but the result is exact."""
    tables = Tables(spark, data_dir)
    return overlap.find_similar_diners(
        tables.users, tables.places, tables.visits, threshold, min_places
    )


def place_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score places by PageRank over the transitions between diners' consecutive visits."""
    tables = Tables(spark, data_dir)
    return flow.compute_place_page_rank(
        tables.places, tables.visits, iterations, damping
    )


def dining_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked by dining together at more than one place."""
    tables = Tables(spark, data_dir)
    return circles.find_dining_circles(tables.users, tables.visits)
