"""Per-restaurant reports: rating scorecards and visits outside opening hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import with_optimizer_barrier, or_zero
from dinemart.functions.numbers import compute_exact_means, compute_exact_sums
from dinemart.functions.opening_hours import (
    is_open,
    minute_of_week,
    open_minutes,
    parse_opening_intervals,
)
from dinemart.plans.common import parse_visit_times


def build_scorecards(places: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute visits, diners, returning diners (two or more days) and the three mean ratings per place."""
    raw_ratings = visits.unpivot(
        "placeid", ["restrating", "foodrating", "servicerating"], "aspect", "rating"
    )
    rating_sums = compute_exact_sums(
        raw_ratings, ["placeid", "aspect"], "rating", F.count("*").alias("visits")
    )

    def pivot_aspect(aspect: str, value_col: str) -> Column:
        return F.max(F.when(F.col("aspect") == aspect, F.col(value_col)))

    rating_means = compute_exact_means(
        rating_sums, ["placeid", "aspect"], F.max("visits").alias("visits")
    )
    ratings = rating_means.groupBy("placeid").agg(
        F.max("visits").alias("visits"),
        pivot_aspect("restrating", "numbers").alias("rated_visits"),
        pivot_aspect("restrating", "mean").alias("avg_rating"),
        pivot_aspect("foodrating", "mean").alias("avg_food"),
        pivot_aspect("servicerating", "mean").alias("avg_service"),
    )
    diner_counts = (
        visits.filter(F.col("userid").isNotNull())
        .groupBy("placeid", "userid")
        .agg((F.min("visitdt") != F.max("visitdt")).alias("returned"))
        .groupBy("placeid")
        .agg(
            F.count("*").alias("diners"),
            F.count_if("returned").alias("returning_diners"),
        )
    )
    count_cols = map(or_zero, ("visits", "diners", "returning_diners", "rated_visits"))
    return (
        places.join(ratings, "placeid", "left")
        .join(diner_counts, "placeid", "left")
        .select("placeid", *count_cols, "avg_rating", "avg_food", "avg_service")
    )


def count_visits_outside_hours(places: DataFrame, visits: DataFrame) -> DataFrame:
    """Count weekly open minutes and out-of-hours visits for each place with parseable opening hours.

    Visits are pre-aggregated by minute of the week, limiting the join to 10,080 rows per place.
    """
    opening_hours = (
        places.select(
            "placeid",
            with_optimizer_barrier(parse_opening_intervals("openhours")).alias("spans"),
        )
        .filter(F.array_size("spans") > 0)
        .withColumn("open_minutes", open_minutes("spans"))
    )
    visits_per_minute = (
        parse_visit_times(visits)
        .groupBy("placeid", minute_of_week("visit_time").alias("minute"))
        .agg(F.count("*").alias("visits"))
    )
    visits_outside_hours = F.when(~is_open("spans", F.col("minute")), F.col("visits"))
    return (
        opening_hours.join(visits_per_minute, "placeid", "left")
        .groupBy("placeid", "open_minutes")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum(visits_outside_hours).alias("outside_visits"),
        )
        .select("placeid", "open_minutes", or_zero("visits"), or_zero("outside_visits"))
    )
