"""Streaming ingestion of the place and user feeds. Files may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dinemart.operators.upsert import upsert
from dinemart.schemas import PLACE_FEED, USER_FEED, Feed
from dinemart.session import materialize, run_concurrently
from dinemart.sources.deliveries import assign_line_ids
from dinemart.sources.feeds import flatten_visits, get_latest_profiles, ingest_lines
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.batches import foreach_batch_writer

# Private column in the dimension files that identifies the source line of each row written by a stream.
_SOURCE_LINE = "_source_line"


def keep_places_loaded(
    warehouse: Warehouse, lines: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Return a writer that upserts each batch of place `lines` from `stream_lines` into the dimension."""

    def load_batch(batch_df: DataFrame, label: str) -> None:
        documents_df, _ = ingest_lines(assign_line_ids(batch_df), PLACE_FEED)
        merge_newer_profiles(warehouse, PLACE_FEED, documents_df)

    return foreach_batch_writer(lines, checkpoint, load_batch)


def keep_users_loaded(
    warehouse: Warehouse, lines: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Return a writer that appends visits exactly once and upserts profiles for each batch of user `lines`."""

    def load_batch(batch_df: DataFrame, label: str) -> None:
        documents_df, _ = ingest_lines(assign_line_ids(batch_df), USER_FEED)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append_visits(flatten_visits(documents_df), label),
            lambda: merge_newer_profiles(warehouse, USER_FEED, documents_df),
        )

    return foreach_batch_writer(lines, checkpoint, load_batch)


def merge_newer_profiles(
    warehouse: Warehouse, feed: Feed, documents_df: DataFrame
) -> None:
    """Upsert the latest profile per key into the feed's dimension, skipping stale updates.

    Each row is stored with its source line's timestamp and ID, which makes the merge idempotent and
    independent of batch order. Existing rows without a source line are treated as older than any update.
    """
    existing_df = warehouse.dimension_files(feed.dimension)
    latest_df = get_latest_profiles(documents_df, feed).withColumn(
        _SOURCE_LINE, F.struct("dw_created_ts", "line_id")
    )
    if _SOURCE_LINE in existing_df.columns:
        merged_lines_df = existing_df.select(
            feed.key, F.col(_SOURCE_LINE).alias("merged_line")
        ).dropna()
        is_newer = F.col("merged_line").isNull() | (
            F.col(_SOURCE_LINE) > F.col("merged_line")
        )
        latest_df = latest_df.join(merged_lines_df, feed.key, "left").filter(is_newer)
    updates_df = materialize(latest_df.drop("line_id", "merged_line"))
    if not updates_df.isEmpty():
        warehouse.replace_dimension(
            feed.dimension,
            upsert(existing_df, updates_df, [feed.key]),
            private=[_SOURCE_LINE],
        )
