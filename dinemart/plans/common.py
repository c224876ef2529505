"""Shared transformations of the user, place and visit tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import distinct_entries, with_optimizer_barrier
from dinemart.functions.times import DateLike, as_date, real_date, real_time
from dinemart.operators.joins import skew_join


def explode_served_cuisines(places: DataFrame) -> DataFrame:
    """Return one row per `placeid` and distinct `cuisine` served."""
    return places.select(
        "placeid", F.explode(distinct_entries("servedcuisines")).alias("cuisine")
    )


def join_place_cuisines(df: DataFrame, places: DataFrame) -> DataFrame:
    """Join each row to every `cuisine` of its `placeid`, dropping rows with no matching place.

    Cuisines are exploded after the join so that no row is shuffled more than once.
    """
    cuisines = places.select(
        "placeid", distinct_entries("servedcuisines").alias("cuisine")
    )
    return skew_join(df, cuisines, ["placeid"]).withColumn(
        "cuisine", F.explode("cuisine")
    )


def parse_visit_times(visits: DataFrame) -> DataFrame:
    """Parse `visitdate` into `visit_time`, dropping rows with an invalid timestamp."""
    return visits.withColumn("visit_time", with_optimizer_barrier(real_time())).dropna(
        subset="visit_time"
    )


def parse_user_visit_times(visits: DataFrame) -> DataFrame:
    """Apply `parse_visit_times` to visits with a non-null `userid`, even if it is not in the user dimension."""
    return parse_visit_times(visits.filter(F.col("userid").isNotNull()))


def split_visits_at_cutoff(
    visits: DataFrame, cutoff: DateLike
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `parse_visit_times` into visits before the `cutoff` date and visits on or after it."""
    parsed_visits = parse_visit_times(visits)
    is_before_cutoff = F.to_date("visit_time") < F.lit(as_date(cutoff))
    return parsed_visits.filter(is_before_cutoff), parsed_visits.filter(
        ~is_before_cutoff
    )


def parse_visit_dates(visits: DataFrame) -> DataFrame:
    """Parse `visitdt` into `visit_day`, dropping rows with an invalid date."""
    return visits.withColumn("visit_day", with_optimizer_barrier(real_date())).dropna(
        subset="visit_day"
    )


def filter_known_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose `userid` is in the user dimension."""
    return skew_join(df, users.select("userid"), ["userid"], "left_semi").select(
        *df.columns
    )


def filter_known_places(df: DataFrame, places: DataFrame) -> DataFrame:
    """Keep rows whose `placeid` is in the place dimension."""
    return skew_join(df, places.select("placeid"), ["placeid"], "left_semi").select(
        *df.columns
    )


def get_user_place_pairs(visits: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null `userid` and `placeid`."""
    valid_visits = visits.filter(
        F.col("userid").isNotNull() & F.col("placeid").isNotNull()
    )
    return valid_visits.select("userid", "placeid").distinct()


def has_visit_key() -> Column:
    """Check that every column of the visit's natural key (user, place and time) is non-null."""
    return (
        F.col("userid").isNotNull()
        & F.col("placeid").isNotNull()
        & F.col("visitdate").isNotNull()
    )
