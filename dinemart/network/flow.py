"""Transitions between places in diners' consecutive visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import or_zero
from dinemart.operators.graph import page_rank
from dinemart.operators.ordered import with_previous_value
from dinemart.plans.common import filter_known_places, parse_user_visit_times
from dinemart.session import materialize


def moves(places: DataFrame, visits: DataFrame) -> DataFrame:
    """Count (as `weight`) how often a user's visit to `source` is followed by a visit to a different `target`."""
    distinct_visits = filter_known_places(
        parse_user_visit_times(visits)
        .select("userid", "visit_time", "placeid")
        .distinct(),
        places,
    )
    return (
        with_previous_value(
            distinct_visits, ["userid"], ["visit_time", "placeid"], "placeid", "source"
        )
        .filter(F.col("source") != F.col("placeid"))
        .groupBy("source", F.col("placeid").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def compute_place_page_rank(
    places: DataFrame, visits: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each place's PageRank `score` on the `moves` graph and its number of incoming transitions."""
    edges = materialize(moves(places, visits))
    arrivals = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    return (
        page_rank(
            places.select(F.col("placeid").alias("node")), edges, iterations, damping
        )
        .join(arrivals, "node", "left")
        .select(F.col("node").alias("placeid"), "score", or_zero("arrivals"))
    )
