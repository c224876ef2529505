"""Dining circles: connected components of users who dine together.

Two users co-visit if they visit the same place in the same second, and share an edge if they co-visit
two different places. A POS terminal with a stuck clock can give many visits the same timestamp, so a
naive self-join is avoided. Users with identical co-visit sets are collapsed into one group, and each
group skips its busiest place when generating candidate pairs: an edge always has a second place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import or_zero
from dinemart.operators.graph import connected_components
from dinemart.operators.joins import skew_join, tiled_join
from dinemart.operators.sets import (
    symmetrize_pairs,
    deduplicate_sets,
    assign_set_representatives,
)
from dinemart.plans.common import filter_known_users, parse_user_visit_times
from dinemart.session import materialize


def find_dining_circles(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each user's circle ID (its minimum user ID), circle size and number of direct `companions`."""
    co_visits = _find_co_visits(users, visits)
    representatives = materialize(assign_set_representatives(co_visits))
    edges = materialize(
        _build_edges(materialize(deduplicate_sets(co_visits, representatives)))
    )

    group_sizes = representatives.groupBy(F.col("twin").alias("owner")).agg(
        F.count("*").alias("heads")
    )
    neighbour_counts = (
        skew_join(
            symmetrize_pairs(edges), group_sizes.toDF("other", "heads"), ["other"]
        )
        .groupBy("owner")
        .agg(F.sum("heads").alias("linked"))
    )
    groups = materialize(
        group_sizes.join(neighbour_counts, "owner", "left")
        .join(connected_components(edges).toDF("owner", "root"), "owner", "left")
        .select(
            F.col("owner").alias("twin"),
            "heads",
            F.coalesce("root", "owner").alias("circle_id"),
            (F.col("heads") - 1 + or_zero("linked")).alias("companions"),
        )
    )
    circle_sizes = groups.groupBy("circle_id").agg(F.sum("heads").alias("circle_size"))
    members = skew_join(
        representatives.withColumnRenamed("owner", "userid"),
        skew_join(groups, circle_sizes, ["circle_id"]),
        ["twin"],
    )
    return users.join(members, "userid", "left").select(
        "userid",
        F.coalesce("circle_id", "userid").alias("circle_id"),
        F.coalesce("circle_size", F.lit(1)).alias("circle_size"),
        or_zero("companions"),
    )


def _find_co_visits(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Return user (`owner`) and co-visit (`item`) rows for users with candidate co-visits at two or more places."""
    co_visit_keys = ["visit_time", "placeid"]
    valid_visits = parse_user_visit_times(visits.filter(F.col("placeid").isNotNull()))
    shared_keys = (
        valid_visits.groupBy(*co_visit_keys).count().filter(F.col("count") > 1)
    )
    co_visits = skew_join(valid_visits, shared_keys, co_visit_keys, "left_semi").select(
        "userid", F.struct(*co_visit_keys).alias("item")
    )
    co_visits = materialize(
        filter_known_users(co_visits.distinct(), users).withColumnRenamed(
            "userid", "owner"
        )
    )
    multi_place_users = (
        co_visits.groupBy("owner")
        .agg(_has_multiple_values("item.placeid"))
        .filter("varies")
    )
    return materialize(skew_join(co_visits, multi_place_users, ["owner"], "left_semi"))


def _build_edges(group_visits: DataFrame) -> DataFrame:
    """Return one row per pair of groups (`owner`, `other`) that co-visit two or more places."""
    group_counts = group_visits.groupBy("item").agg(F.count("*").alias("crowd"))
    busiest_place = F.max(F.struct("crowd", "item.placeid"))["placeid"].alias("spared")
    skipped_places = (
        skew_join(group_visits, group_counts, ["item"])
        .groupBy("owner")
        .agg(busiest_place)
    )
    group_visits = materialize(skew_join(group_visits, skipped_places, ["owner"]))
    is_skipped = F.col("item.placeid") == F.col("spared")

    def build_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select("item", F.struct("size", "owner").alias(alias))

    candidates = materialize(
        tiled_join(
            build_join_side(group_visits.filter(~is_skipped), "small"),
            build_join_side(group_visits, "large"),
            "item",
        )
        .filter(F.col("small") < F.col("large"))
        .groupBy("small.owner", F.col("large.owner").alias("other"))
        .agg(_has_multiple_values("item.placeid"))
    )
    to_verify = skew_join(
        candidates.filter(~F.col("varies")), group_visits.filter(is_skipped), ["owner"]
    )
    verified = to_verify.join(
        group_visits.withColumnRenamed("owner", "other"), ["other", "item"], "left_semi"
    )
    return (
        candidates.filter("varies")
        .select("owner", "other")
        .union(verified.select("owner", "other").distinct())
    )


def _has_multiple_values(col_name: str) -> Column:
    """Return an aggregate expression that is true if the column has more than one distinct value."""
    return (F.min(col_name) != F.max(col_name)).alias("varies")
