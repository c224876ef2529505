"""Nightly batch loads for the place and user feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.times import TimestampLike
from dinemart.operators.ranking import first_per_group
from dinemart.operators.upsert import filter_new_records, upsert
from dinemart.schemas import (
    PLACE_FEED,
    TABLE_SCHEMAS,
    USER_FEED,
    VISIT_FACT,
    VISIT_KEY_COLUMNS,
    Feed,
)
from dinemart.session import materialize, run_concurrently
from dinemart.sources.deliveries import read_lines
from dinemart.sources.feeds import (
    LineCounts,
    flatten_visits,
    get_latest_profiles,
    ingest_lines,
)
from dinemart.sources.partitioned import prune_partitions
from dinemart.sources.warehouse import Warehouse


def load_place_files(
    warehouse: Warehouse,
    input_path: str,
    *,
    loaded_at: TimestampLike | None = None,
    multiline: bool = False,
) -> LineCounts:
    """Upsert incoming places into the place dimension, leaving all other rows unchanged.

    The load is idempotent. See `read_lines` for the options.
    """
    documents, counts = ingest_lines(
        read_lines(warehouse.spark, input_path, loaded_at, multiline), PLACE_FEED
    )
    if counts.accepted:
        upsert_profiles(warehouse, PLACE_FEED, documents)
    return counts


def load_user_files(
    warehouse: Warehouse,
    input_path: str,
    *,
    loaded_at: TimestampLike | None = None,
    multiline: bool = False,
    only_new_visits: bool = False,
) -> LineCounts:
    """Append the visits from incoming user documents to the fact table and upsert the user profiles.

    All visits are appended, including previously loaded ones, unless `only_new_visits` is set.
    """
    documents, counts = ingest_lines(
        read_lines(warehouse.spark, input_path, loaded_at, multiline), USER_FEED
    )
    if counts.accepted:
        write_user_documents(warehouse, documents, only_new_visits)
    return counts


def load_both_feeds(warehouse: Warehouse, place_path: str, user_path: str) -> None:
    """Run the place and user loads concurrently, as they write to different tables."""
    run_concurrently(
        warehouse.spark,
        lambda: load_place_files(warehouse, place_path),
        lambda: load_user_files(warehouse, user_path),
    )


def write_user_documents(
    warehouse: Warehouse, documents: DataFrame, only_new_visits: bool = False
) -> None:
    """Write materialized user documents to the visit fact table and the user dimension."""
    append_fn = append_unseen_visits if only_new_visits else append_all_visits
    run_concurrently(
        warehouse.spark,
        lambda: append_fn(warehouse, documents),
        lambda: upsert_profiles(warehouse, USER_FEED, documents),
    )


def upsert_profiles(warehouse: Warehouse, feed: Feed, documents: DataFrame) -> None:
    """Upsert the latest document per key into the feed's dimension, replacing matched rows in full."""
    latest = materialize(get_latest_profiles(documents, feed).drop("line_id"))
    warehouse.replace_dimension(
        feed.dimension, upsert(warehouse.table(feed.dimension), latest, [feed.key])
    )


def append_all_visits(warehouse: Warehouse, documents: DataFrame) -> None:
    """Append all incoming visits, including those already in the fact table."""
    warehouse.append_visits(flatten_visits(documents))


def append_unseen_visits(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Deduplicate incoming visits (keeping the first), then append and return those not yet in the fact table.

    Visits are matched on user, place and time with null-safe equality. Only partitions for incoming dates are read.
    """
    incoming = flatten_visits(documents)
    deduplicated = materialize(
        first_per_group(
            incoming, VISIT_KEY_COLUMNS, ["dw_created_ts", "line_id", "position"]
        )
    )
    visit_key = F.struct(*VISIT_KEY_COLUMNS).alias("identity")
    existing_keys = prune_partitions(warehouse.visits, deduplicated, "visitdt").select(
        visit_key
    )
    new_visits = filter_new_records(
        deduplicated.select("*", visit_key), existing_keys, ["identity"]
    )
    new_visits = materialize(new_visits.select(*TABLE_SCHEMAS[VISIT_FACT].names))
    warehouse.append_visits(new_visits)
    return new_visits
