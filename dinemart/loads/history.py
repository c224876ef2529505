"""Reconstruct the history that upserts overwrite: per-line change logs and effective-dated versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import distinct_entries, favourite
from dinemart.operators.ordered import with_row_number, with_previous_value

PLACE_ARRAY_COLUMNS = ("acceptedpayments", "openhours", "parkingtype", "servedcuisines")

# An existing row sorts before all incoming lines, regardless of its timestamp.
_STATE_ORDER = ("is_line", "since", "line_id")


def detect_place_changes(places: DataFrame, documents: DataFrame) -> DataFrame:
    """Classify each document as `insert`, `update` or `unchanged`, and list the changed columns and cuisines."""
    matched_places = places.join(
        documents.select("placeid").distinct(), "placeid", "left_semi"
    )
    lines = _build_state_history(
        matched_places, documents, "placeid", F.struct(*PLACE_ARRAY_COLUMNS)
    ).filter("is_line")

    current = F.col("state")
    previous = F.col("before")
    change_type = (
        F.when(previous.isNull(), "insert")
        .when(current == previous, "unchanged")
        .otherwise("update")
    )
    changed_columns = [
        F.when(previous.isNotNull() & ~current[name].eqNullSafe(previous[name]), name)
        for name in PLACE_ARRAY_COLUMNS
    ]
    current_cuisines, previous_cuisines = (
        F.coalesce(distinct_entries(state["servedcuisines"]), F.array())
        for state in (current, previous)
    )
    return lines.select(
        "line_id",
        "placeid",
        F.col("since").alias("delivered_at"),
        change_type.alias("change"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        F.sort_array(F.array_except(current_cuisines, previous_cuisines)).alias(
            "cuisines_added"
        ),
        F.sort_array(F.array_except(previous_cuisines, current_cuisines)).alias(
            "cuisines_removed"
        ),
    )


def build_profile_versions(users: DataFrame, documents: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension of each user's favourite cuisine, budget and transport.

    A new `version` starts whenever any of the three changes. The current version has a null `valid_to`.
    """
    tracked_attributes = F.struct(favourite().alias("favourite"), "budget", "transport")
    changes = _build_state_history(
        users, documents, "userid", tracked_attributes
    ).filter(~F.col("state").eqNullSafe(F.col("before")))
    versions = with_row_number(
        changes.drop("before"), ["userid"], _STATE_ORDER, "version"
    )
    end_timestamps = versions.filter(F.col("version") > 1).select(
        "userid", F.col("version") - 1, "since"
    )
    return versions.join(
        end_timestamps.toDF("userid", "version", "valid_to"),
        ["userid", "version"],
        "left",
    ).select(
        "userid",
        F.col("version").cast("int"),
        "state.*",
        F.col("since").alias("valid_from"),
        "valid_to",
    )


def _build_state_history(
    existing_rows: DataFrame, documents: DataFrame, key: str, state: Column
) -> DataFrame:
    """Return each existing and incoming `state` per key, with its timestamp (`since`) and previous state (`before`)."""

    def select_states(
        df: DataFrame, timestamp_column: str, is_line: bool, *extra_columns: str
    ) -> DataFrame:
        valid_from = F.col(timestamp_column).alias("since")
        return df.select(
            key,
            F.lit(is_line).alias("is_line"),
            valid_from,
            state.alias("state"),
            *extra_columns,
        )

    incoming_states = select_states(documents, "delivered_at", True, "line_id")
    states = incoming_states.unionByName(
        select_states(existing_rows, "dw_created_ts", False), allowMissingColumns=True
    )
    return with_previous_value(states, [key], _STATE_ORDER, "state", "before")
