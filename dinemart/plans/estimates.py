"""Metrics built from mergeable aggregates: distinct diners, bill quantiles and the busiest places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.money import finite_or_null
from dinemart.functions.times import week_start
from dinemart.plans.common import parse_visit_dates, join_place_cuisines

# 2^14 registers: a sketch takes 16 KB at most, and its standard error is 0.8%.
SKETCH_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def diner_sketches(places: DataFrame, visits: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of diners per `cuisine` and `week_start`."""
    weekly_visits = parse_visit_dates(
        visits.filter(F.col("userid").isNotNull())
    ).select(
        "placeid",
        week_start("visit_day").alias("week_start"),
        # Hash the ID because sketches ignore empty strings, which are valid user IDs here.
        F.xxhash64("userid").alias("diner"),
    )
    sketch = F.hll_sketch_agg("diner", SKETCH_REGISTER_BITS).alias("sketch")
    return (
        join_place_cuisines(weekly_visits, places)
        .groupBy("cuisine", "week_start")
        .agg(sketch)
    )


def estimate_distinct_diners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct diners per cuisine for each week, and merge the sketches for the `all` period."""
    weekly_sketches = sketches.select(
        "cuisine", F.col("week_start").cast("string").alias("period"), "sketch"
    )
    merged_sketches = sketches.groupBy("cuisine").agg(
        F.lit("all").alias("period"), F.hll_union_agg("sketch").alias("sketch")
    )
    return weekly_sketches.unionByName(merged_sketches).select(
        "cuisine", "period", F.hll_sketch_estimate("sketch").alias("diners")
    )


def estimate_bill_quantiles(places: DataFrame, visits: DataFrame) -> DataFrame:
    """Count bills per cuisine and estimate their `QUANTILES`. Each estimate is an observed bill amount."""
    bills = visits.select("placeid", finite_or_null().alias("bill")).dropna()
    quantiles = F.percentile_approx("bill", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        join_place_cuisines(bills, places)
        .groupBy("cuisine")
        .agg(
            F.count("*").alias("bills"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_busiest_places(visits: DataFrame, share_denominator: int) -> DataFrame:
    """Return the places that account for at least 1 / `share_denominator` of all visits.

    The counts are exact. They support partial aggregation within each task just as a sketch does,
    but do not need a final single-task merge.
    """
    visit_counts = (
        visits.filter(F.col("placeid").isNotNull())
        .groupBy("placeid")
        .agg(F.count("*").alias("visits"))
    )
    counts_with_total = visit_counts.withColumn(
        "all_visits", visit_counts.agg(F.sum("visits")).scalar()
    )
    return counts_with_total.filter(
        F.col("visits") * share_denominator >= F.col("all_visits")
    )
