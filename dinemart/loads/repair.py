"""Fact table maintenance: visit deduplication and small-file compaction."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.money import finite_or_null
from dinemart.operators.ranking import first_per_group
from dinemart.plans.common import has_visit_key
from dinemart.schemas import VISIT_KEY_COLUMNS
from dinemart.session import materialize
from dinemart.sources.partitioned import prune_partitions
from dinemart.sources.warehouse import Warehouse

SMALL_FILE_BYTES = 8 * 1024 * 1024


def without_copies(visits: DataFrame) -> DataFrame:
    """Deduplicate visits, keeping the most recently loaded row and breaking ties by the largest finite amount.

    Rows missing a user, place or visit time cannot be identified as duplicates and are always kept.
    """
    latest_first = [F.desc("dw_created_ts"), finite_or_null().desc_nulls_last()]
    deduplicated = first_per_group(
        visits.filter(has_visit_key()), VISIT_KEY_COLUMNS, latest_first
    )
    return deduplicated.union(visits.filter(~has_visit_key()))


def remove_copies(warehouse: Warehouse) -> None:
    """Deduplicate the fact table using `without_copies`, rewriting only the partitions that contain duplicates."""
    duplicate_keys = (
        warehouse.visits.filter(has_visit_key())
        .groupBy(*VISIT_KEY_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
    )
    _rewrite_affected_partitions(warehouse, duplicate_keys, without_copies, "repair")


def describe_file_layout(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Count the `visits`, `files` and `small_files` in each `visitdt` partition of the fact table."""
    return (
        warehouse.visits.select("visitdt", "_metadata.file_name", "_metadata.file_size")
        .groupBy("visitdt", "file_name", "file_size")
        .count()
        .groupBy("visitdt")
        .agg(
            F.sum("count").alias("visits"),
            F.count("*").alias("files"),
            F.count_if(F.col("file_size") < small_file_bytes).alias("small_files"),
        )
    )


def compact(warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
    """Compact partitions where multiple small files make up at least half of the files. Rows are unchanged.

    Late-arriving visits make every load add a small file to many old partitions, and every scan must open them all.
    """
    small_file_count = F.col("small_files")
    fragmented_partitions = describe_file_layout(warehouse, small_file_bytes).filter(
        (small_file_count > 1) & (small_file_count * 2 >= F.col("files"))
    )
    _rewrite_affected_partitions(
        warehouse, fragmented_partitions, lambda visits: visits, "compaction"
    )


def _rewrite_affected_partitions(
    warehouse: Warehouse,
    affected_partitions: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    label_prefix: str,
) -> None:
    dates = materialize(affected_partitions.select("visitdt").distinct())
    if not dates.isEmpty():
        existing_visits = prune_partitions(warehouse.visits, dates, "visitdt")
        warehouse.replace_visit_dates(
            transform(existing_visits), f"{label_prefix}-{uuid.uuid4().hex}"
        )
