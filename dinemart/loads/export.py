"""Export the warehouse as user documents that can be loaded into another warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.money import finite_or_null
from dinemart.operators.hot import apply_by_group_size
from dinemart.operators.joins import skew_join
from dinemart.operators.spread import spread
from dinemart.plans.common import filter_known_users
from dinemart.schemas import (
    USER_DOCUMENT_SCHEMA,
    VISIT_DOCUMENT_SCHEMA,
    VISIT_LIST_FIELD,
)
from dinemart.session import materialize_as_table
from dinemart.sources.deliveries import (
    format_delivery_name,
    read_lines,
    write_deliveries,
)

# Users with more visits than this have them serialized across multiple tasks, in chunks of this size.
PIECE_VISITS = 50_000

# Spark limits a single value to just under 2 GiB. This cap leaves headroom for the profile.
MAX_LIST_BYTES = 2_000_000_000

# Every document repeats the profile and all field names, so uncompressed files are several times larger.
COMPRESSION = "gzip"

_LOAD = ("userid", "loaded_at")


def build_user_documents(
    users: DataFrame, visits: DataFrame, piece_visits: int = PIECE_VISITS
) -> DataFrame:
    """Build one `json_line` per user and load (`loaded_at`), with the profile and all of that load's visits.

    A user without visits gets one document with the profile's load timestamp. Raises `ValueError`,
    identifying the user and load, if a document's visits exceed the size limit for one line.
    """

    def build_for_regular_keys(rows: DataFrame) -> DataFrame:
        # Shuffle profiles and visits once, before expanding them into larger JSON documents.
        profiles, user_visits = _split_profiles_and_visits(rows)
        visit_lists = _concat_visit_json(
            _serialize_visits(
                spread(user_visits, ["userid"], users.count() + visits.count())
            )
        )
        return _build_json_lines(visit_lists.join(profiles, "userid", "right"))

    def build_for_hot_keys(rows: DataFrame) -> DataFrame:
        profiles, user_visits = _split_profiles_and_visits(rows)
        serialized_visits = _serialize_visits(filter_known_users(user_visits, profiles))
        # Materialize the row IDs so that a retried task assigns each row to the same chunk.
        visits_with_ids = materialize_as_table(
            serialized_visits.withColumn("row", F.monotonically_increasing_id())
        )
        chunks = materialize_as_table(
            _concat_visit_json(visits_with_ids, F.floor(F.col("row") / piece_visits))
        )
        sizes = chunks.groupBy(*_LOAD).agg(
            F.sum(F.octet_length("listed") + 1).alias("size")
        )
        if oversized := sizes.filter(F.col("size") > MAX_LIST_BYTES).first():
            raise ValueError(
                f"the visits of {oversized.userid} loaded at {oversized.loaded_at} do not fit into one line"
            )
        return _build_json_lines(
            skew_join(_concat_visit_json(chunks), profiles, ["userid"], "right")
        )

    profile_json_prefix = F.regexp_replace(
        _as_json(
            name for name in USER_DOCUMENT_SCHEMA.names if name != VISIT_LIST_FIELD
        ),
        r"\}\z",
        "",
    )
    profile_rows = users.select(
        "userid",
        "dw_created_ts",
        profile_json_prefix.alias("profile"),
        F.lit(True).alias("is_profile"),
    )
    visit_rows = visits.filter(F.col("userid").isNotNull()).withColumn(
        "salesamount", finite_or_null()
    )
    visit_rows = visit_rows.select(
        "userid", "dw_created_ts", *map(str.lower, VISIT_DOCUMENT_SCHEMA.names)
    )
    combined_rows = profile_rows.unionByName(
        visit_rows.withColumn("is_profile", F.lit(False)), allowMissingColumns=True
    )
    return apply_by_group_size(
        combined_rows,
        ["userid"],
        ordinary=build_for_regular_keys,
        hot=build_for_hot_keys,
        hot_rows=piece_visits + 1,
    )


def export_users(
    users: DataFrame,
    visits: DataFrame,
    path: str,
    piece_visits: int = PIECE_VISITS,
    compression: str = COMPRESSION,
) -> None:
    """Write the output of `build_user_documents` to the new directory `path`, as one delivery per load.

    Each document is written by the task that builds it, so a delivery has one file per task.
    Pass `compression="none"` to write plain text.
    """
    documents = build_user_documents(users, visits, piece_visits).withColumn(
        "delivery", format_delivery_name("loaded_at")
    )
    write_deliveries(documents, path, compression)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported documents as raw JSON, with their user ID, load timestamp, visit count and place IDs."""
    parsed_ids = F.from_json(
        "json_line", f"userID string, {VISIT_LIST_FIELD} array<struct<placeID: string>>"
    )
    place_ids = F.col(f"outline.{VISIT_LIST_FIELD}.placeID")
    return (
        read_lines(spark, path)
        .withColumn("outline", parsed_ids)
        .select(
            F.col("outline.userID").alias("userid"),
            F.col("delivered_at").alias("loaded_at"),
            F.array_size(place_ids).cast("long").alias("visit_count"),
            F.sort_array(F.array_compact(place_ids)).alias("placeids"),
            "json_line",
        )
    )


def _split_profiles_and_visits(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter("is_profile").select(
        "userid", "dw_created_ts", "profile"
    ), rows.filter(~F.col("is_profile"))


def _serialize_visits(visits: DataFrame) -> DataFrame:
    return visits.select(
        "userid", "dw_created_ts", _as_json(VISIT_DOCUMENT_SCHEMA.names)
    ).toDF(*_LOAD, "listed")


def _build_json_lines(profiles_with_visits: DataFrame) -> DataFrame:
    line = F.concat(
        "profile",
        F.lit(f',"{VISIT_LIST_FIELD}":['),
        F.coalesce("listed", F.lit("")),
        F.lit("]}"),
    )
    return profiles_with_visits.select(
        F.coalesce("loaded_at", "dw_created_ts").alias("loaded_at"),
        line.alias("json_line"),
    )


def _as_json(fields: Iterable[str]) -> Column:
    return F.to_json(F.struct(*(F.col(name.lower()).alias(name) for name in fields)))


def _concat_visit_json(rows: DataFrame, *piece: Column) -> DataFrame:
    visits_json = F.concat_ws(",", F.collect_list("listed")).alias("listed")
    return rows.groupBy(*_LOAD, *piece).agg(visits_json).select(*_LOAD, "listed")
