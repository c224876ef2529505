"""Checks that each load ran exactly once. The fact table has no primary key to reveal violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinemart.functions.columns import or_zero
from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.plans.common import has_visit_key
from dinemart.schemas import TABLE_SCHEMAS, USER_FEED, VISIT_FACT, VISIT_KEY_COLUMNS
from dinemart.session import materialize
from dinemart.sources.feeds import parse_valid_documents, flatten_visits


def reconcile(user_lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Reconcile each delivery's visits with the fact rows that share its timestamp, comparing all columns.

    A delivery that was loaded once and not modified since has no missing or surplus visits.
    """
    columns = TABLE_SCHEMAS[VISIT_FACT].names
    delivery_timestamps = materialize(
        user_lines.select(F.col("delivered_at").alias("dw_created_ts")).distinct()
    )
    delivered = flatten_visits(parse_valid_documents(user_lines, USER_FEED))
    stored = skew_join(
        visits, broadcast_if_small(delivery_timestamps), ["dw_created_ts"], "left_semi"
    )
    combined = delivered.select(*columns, F.lit(False).alias("is_stored")).union(
        stored.select(*columns, F.lit(True))
    )

    delivered_count = F.col("sent")
    stored_count = F.col("held")
    metrics = {
        "delivered_visits": delivered_count,
        "stored_visits": stored_count,
        "missing_visits": F.greatest(delivered_count - stored_count, F.lit(0)),
        "surplus_visits": F.greatest(stored_count - delivered_count, F.lit(0)),
    }
    delivery_totals = (
        combined.groupBy(*columns)
        .agg(
            F.count_if(~F.col("is_stored")).alias("sent"),
            F.count_if("is_stored").alias("held"),
        )
        .groupBy("dw_created_ts")
        .agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
    )
    delivered_at = F.col("dw_created_ts").alias("delivered_at")
    return delivery_timestamps.join(delivery_totals, "dw_created_ts", "left").select(
        delivered_at, *map(or_zero, metrics)
    )


def count_duplicates_per_load(visits: DataFrame) -> DataFrame:
    """Count each load's rows with a visit key and its new visits, and find the earlier load it duplicates most.

    A rerun load has a `repeated_share` near 1. Each window partition has at most one row per load.
    """
    first_load_ts = F.min("dw_created_ts").over(Window.partitionBy(*VISIT_KEY_COLUMNS))
    is_new = F.col("origin") == F.col("dw_created_ts")
    return (
        visits.filter(has_visit_key())
        .groupBy(*VISIT_KEY_COLUMNS, "dw_created_ts")
        .count()
        .withColumn("origin", first_load_ts)
        .groupBy("dw_created_ts", "origin")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("visits"))
        .groupBy("dw_created_ts")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_new, F.col("visits")).otherwise(0)).alias("new_visits"),
            F.max(F.when(~is_new, F.struct("rows", "origin")))["origin"].alias(
                "repeated_load"
            ),
            F.max(F.when(~is_new, F.col("rows")).otherwise(0)).alias("repeated_rows"),
        )
        .withColumn("repeated_share", F.col("repeated_rows") / F.col("row_count"))
    )
