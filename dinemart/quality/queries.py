"""Data quality checks exposed as named queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinemart.quality.feeds import quarantine, detect_schema_drift
from dinemart.quality.loads import reconcile, count_duplicates_per_load
from dinemart.quality.tables import audit_loads, find_orphan_keys, parse_profiles
from dinemart.schemas import PLACE_FEED, USER_FEED
from dinemart.session import new_scratch_path
from dinemart.sources.tables import Tables
from dinemart.sources.versioned import VersionedTable


def quarantine_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected feed lines and their rejection reasons to `output_dir`, and return the stored rows."""
    tables = Tables(spark, data_dir)
    quarantine_table = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "quarantine")
    )
    quarantine(
        {feed: tables.archive(feed) for feed in (PLACE_FEED, USER_FEED)},
        quarantine_table,
    )
    return quarantine_table.read()


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the feeds, and when each first appeared."""
    tables = Tables(spark, data_dir)
    place_drift, user_drift = (
        detect_schema_drift(tables.archive(feed), feed)
        for feed in (PLACE_FEED, USER_FEED)
    )
    return place_drift.union(user_drift)


def validate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing ids, invalid values, refunds and late-arriving rows per fact table load."""
    return audit_loads(Tables(spark, data_dir).visits)


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each fact table load duplicates an earlier one, to detect reruns."""
    return count_duplicates_per_load(Tables(spark, data_dir).visits)


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and surplus visits in the fact table for each past or new user delivery."""
    tables = Tables(spark, data_dir)
    return reconcile(
        tables.past_user_deliveries().union(tables.archive(USER_FEED)), tables.visits
    )


def orphan_visit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and place ids in the fact table with no dimension match, and the sales that joins drop."""
    tables = Tables(spark, data_dir)
    return find_orphan_keys(tables.users, tables.places, tables.visits)


def type_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user profile strings into typed values and list the fields that fail validation."""
    return parse_profiles(Tables(spark, data_dir).users)
