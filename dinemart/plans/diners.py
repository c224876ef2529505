"""Diner reports: segmentation, cohort retention, RFM scores and cuisine loyalty."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinemart.functions.columns import (
    distinct_entries,
    favourite,
    or_zero,
    clean_profile_text,
)
from dinemart.functions.money import (
    CENTS_TYPE,
    cents,
    finite_or_null,
    sum_cents,
    total_sales,
)
from dinemart.functions.numbers import integer_divide
from dinemart.functions.times import DateLike, as_date, week_start
from dinemart.operators.joins import skew_join
from dinemart.operators.ordered import with_preceding_sum
from dinemart.plans.common import parse_user_visit_times
from dinemart.session import materialize

SCORE_LEVELS = 5


def aggregate_sales_by_segment(
    users: DataFrame, visits: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Aggregate visits, diners and sales for all combinations of the profile `attributes`, with subtotals.

    The cube is built over one row per user, so counting diners needs no distinct count.
    """
    user_totals = visits.groupBy("userid").agg(
        F.count("*").alias("visits"), sum_cents(cents())
    )
    segment_labels = {
        name: F.coalesce(F.lower(clean_profile_text(name)), F.lit("unknown"))
        for name in attributes
    }
    return (
        user_totals.join(users.select("userid", *attributes), "userid", "left")
        .withColumns(segment_labels)
        .cube(*attributes)
        .agg(
            F.sum("visits").alias("visits"),
            F.count("userid").alias("diners"),
            total_sales(sum_cents()),
        )
    )


def compute_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute weekly active users and retention for cohorts defined by the week of the first visit.

    Both windows have at most one row per calendar week in each partition, regardless of data volume.
    """
    week = week_start(F.to_date("visit_time")).alias("week")
    weeks_since = (
        integer_divide(F.datediff("week", "cohort_week"), 7)
        .cast("int")
        .alias("weeks_since")
    )
    return (
        parse_user_visit_times(visits)
        .select("userid", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_rfm_scores(
    users: DataFrame, visits: DataFrame, as_of: DateLike
) -> DataFrame:
    """Score each diner from 1 to 5 on recency, frequency and spend, using visits before the `as_of` date.

    The score is the diner's quintile, based on the number of diners who rank strictly lower, so
    ties get the same score. Values are compared with per-score thresholds instead of ranking
    individual diners.
    """
    as_of = F.lit(as_date(as_of))
    visit_day = F.to_date("visit_time")
    recency = F.datediff(as_of, F.max(visit_day)).alias("recency_days")
    diners = materialize(
        parse_user_visit_times(visits)
        .filter(visit_day < as_of)
        .groupBy("userid")
        .agg(
            recency,
            F.count("*").alias("visits"),
            sum_cents(cents(F.coalesce(finite_or_null(), F.lit(0)))),
        )
        .join(users, "userid", "left_semi")
    )
    # All measures use the cents struct type so that they can be unpivoted into one column.
    measures = {
        "recency_score": _cents_literal(0, -F.col("recency_days")),
        "frequency_score": _cents_literal(0, F.col("visits")),
        "spend_score": F.col("cents"),
    }
    thresholds = _compute_score_thresholds(diners, measures)

    def compute_score(name: str) -> Column:
        eligible_scores = [
            F.when(measures[name] >= _cents_literal(*threshold), score)
            for measure, score, threshold in thresholds
            if measure == name
        ]
        return F.array_max(F.array(F.lit(1), *eligible_scores)).alias(name)

    return diners.select(
        "userid", "recency_days", "visits", total_sales(), *map(compute_score, measures)
    )


def compute_cuisine_loyalty(
    users: DataFrame, places: DataFrame, visits: DataFrame
) -> DataFrame:
    """Compare each user's stated favourite cuisine with their most visited cuisine."""
    # Also count every visit under a null cuisine to get the user's total in the same pass.
    cuisines = F.array_append(
        F.coalesce(distinct_entries("servedcuisines"), F.array()), None
    )
    user_place_counts = visits.groupBy("userid", "placeid").agg(
        F.count("*").alias("visits")
    )
    user_cuisine_counts = (
        skew_join(
            user_place_counts,
            places.select("placeid", cuisines.alias("cuisines")),
            ["placeid"],
        )
        .withColumn("cuisine", F.explode("cuisines"))
        .groupBy("userid", "cuisine")
        .agg(F.sum("visits").alias("visits"))
    )
    cuisine = F.col("cuisine")
    visit_count = F.col("visits")
    sort_key = F.struct((-visit_count).alias("order"), cuisine, visit_count)
    return (
        users.select("userid", favourite().alias("favourite"))
        .join(user_cuisine_counts, "userid", "left")
        .groupBy("userid", "favourite")
        .agg(
            F.max(F.when(cuisine.isNull(), visit_count)).alias("visits"),
            F.max(F.when(cuisine == F.col("favourite"), visit_count)).alias(
                "favourite_visits"
            ),
            F.min(F.when(cuisine.isNotNull(), sort_key)).alias("top"),
        )
        .select(
            "userid",
            "favourite",
            or_zero("visits"),
            or_zero("favourite_visits"),
            F.col("top.cuisine").alias("top_cuisine"),
            or_zero("top.visits").alias("top_cuisine_visits"),
        )
    )


def _cents_literal(high: int, low: Column | Decimal) -> Column:
    return F.struct(F.lit(high), F.lit(low)).cast(CENTS_TYPE)


def _compute_score_thresholds(
    diners: DataFrame, measures: dict[str, Column]
) -> list[tuple]:
    """Collect the minimum value for each measure and score, at most five rows per measure."""
    measure_values = diners.select(
        *(value.alias(name) for name, value in measures.items())
    )
    histogram = (
        measure_values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    score = integer_divide(F.col("worse") * SCORE_LEVELS, max(diners.count(), 1)) + 1
    return (
        with_preceding_sum(histogram, ["measure"], ["value"], "count", "worse")
        .groupBy("measure", score)
        .agg(F.min("value"))
        .collect()
    )
