"""Enforce personal data retention by dropping lapsed users' profiles and nulling the user ID on their visits.

Data files are immutable and the library never deletes them, so user IDs remain in a warehouse's
old versions. A purge therefore populates a new warehouse, to which no lapsed user ID is ever written.
The old warehouse remains intact until the operator cuts over and decommissions it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.times import TimestampLike, timestamp_literal
from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.schemas import PLACE_DIM, TABLE_SCHEMAS, USER_DIM
from dinemart.session import materialize, run_concurrently
from dinemart.sources.tables import Tables
from dinemart.sources.warehouse import Warehouse


def find_lapsed_users(
    users: DataFrame, visits: DataFrame, cutoff: TimestampLike
) -> DataFrame:
    """Return the `userid`s whose latest load timestamp across both tables is before `cutoff`."""
    load_timestamps = users.select("userid", "dw_created_ts").union(
        visits.select("userid", "dw_created_ts")
    )
    latest_loads = (
        load_timestamps.dropna(subset="userid")
        .groupBy("userid")
        .agg(F.max("dw_created_ts").alias("last_loaded"))
    )
    return latest_loads.filter(F.col("last_loaded") < timestamp_literal(cutoff)).select(
        "userid"
    )


def purge_into(
    target: Warehouse, source: Tables | Warehouse, cutoff: TimestampLike
) -> None:
    """Copy `source` into `target`, dropping lapsed users' profiles and nulling the user ID on their visits.

    All visits are retained, including sales and ratings. `target` must be new or contain an earlier attempt
    at the same purge, which is then completed. Stop all loads into `source` first.
    """
    start_marker = (
        target.root
        / "progress"
        / f"purge-{datetime.fromisoformat(str(cutoff)):%Y%m%dT%H%M%S%f}"
    )
    if not start_marker.exists() and not (
        target.users.isEmpty() and target.visits.isEmpty()
    ):
        raise ValueError(f"{target.root} holds rows that this purge did not write")
    start_marker.make()

    lapsed_users = materialize(
        find_lapsed_users(source.users, source.visits, cutoff).withColumn(
            "_lapsed", F.lit(True)
        )
    )
    lapsed_users = broadcast_if_small(lapsed_users)
    flagged_visits = skew_join(source.visits, lapsed_users, ["userid"], "left")
    deidentified_visits = flagged_visits.withColumn(
        "userid", F.when(F.col("_lapsed").isNull(), F.col("userid"))
    )
    for table, df in zip(TABLE_SCHEMAS, (source.places, source.users, source.visits)):
        target.add_columns(table, df.schema.fields)
    run_concurrently(
        target.spark,
        lambda: target.replace_dimension(PLACE_DIM, source.places),
        lambda: target.replace_dimension(
            USER_DIM, source.users.join(lapsed_users, "userid", "left_anti")
        ),
        lambda: target.append_visits(deidentified_visits, label="purged-fill"),
    )
