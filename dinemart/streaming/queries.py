"""Named queries that replay a data directory through a streaming job and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinemart.loads.rehearsal import sandbox_with, get_users_with_totals
from dinemart.schemas import (
    PLACE_DIM,
    PLACE_FEED,
    USER_DIM,
    USER_FEED,
    VISIT_FACT,
    Feed,
)
from dinemart.session import new_scratch_path, run_concurrently
from dinemart.sources.tables import Tables
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.boards import HourlySales, SalesLeaderboard, TopRatedLists
from dinemart.streaming.loads import keep_places_loaded, keep_users_loaded
from dinemart.streaming.replay import Replay
from dinemart.streaming.visits import DistinctVisits, VisitGaps

VisitJob = DistinctVisits | VisitGaps | SalesLeaderboard | HourlySales | TopRatedLists


def stream_load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the place feed into a sandbox warehouse and return the place dimension."""
    warehouse, replay = _create_sandbox_and_replay(
        Tables(spark, data_dir), PLACE_FEED, PLACE_DIM
    )
    replay.run(
        [
            keep_places_loaded(
                warehouse, replay.stream, new_scratch_path(spark, "checkpoint")
            )
        ]
    )
    return warehouse.places


def stream_load_users_and_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user feed into a sandbox warehouse and return the users with their visit totals."""
    warehouse, replay = _create_sandbox_and_replay(
        Tables(spark, data_dir), USER_FEED, USER_DIM, VISIT_FACT
    )
    replay.run(
        [
            keep_users_loaded(
                warehouse, replay.stream, new_scratch_path(spark, "checkpoint")
            )
        ]
    )
    return get_users_with_totals(warehouse).select(
        "userid", "favcuisine", "budget", "dw_created_ts", "visit_rows", "total_sales"
    )


def stream_distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream that contains redelivered visits."""
    return _run_visit_job(
        Tables(spark, data_dir),
        DistinctVisits(spark, new_scratch_path(spark, "distinct-visits")),
    )


def stream_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean and longest gap between visits per day from an out-of-order stream."""
    return _run_visit_job(
        Tables(spark, data_dir), VisitGaps(spark, new_scratch_path(spark, "visit-gaps"))
    )


def stream_top_places_by_sales(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Compute the daily top `n` places by sales per cuisine, accounting for late visits and refunds."""
    tables = Tables(spark, data_dir)
    return _run_visit_job(
        tables,
        SalesLeaderboard(tables.places, new_scratch_path(spark, "leaderboard"), n),
    )


def stream_hourly_cuisine_sales(
    spark: SparkSession, data_dir: str, late_hours: int = 72
) -> DataFrame:
    """Compute hourly visit counts and sales per cuisine, quarantining rows that arrive too late."""
    tables = Tables(spark, data_dir)
    return _run_visit_job(
        tables,
        HourlySales(tables.places, new_scratch_path(spark, "hourly-sales"), late_hours),
    )


def stream_top_rated_places(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Compute the `n` top-rated places per cuisine from a stream of ratings."""
    tables = Tables(spark, data_dir)
    return _run_visit_job(
        tables, TopRatedLists(tables.places, new_scratch_path(spark, "top-rated"), n)
    )


def _create_sandbox_and_replay(
    source: Tables, feed: Feed, *table_names: str
) -> tuple[Warehouse, Replay]:
    warehouse, replay = run_concurrently(
        source.spark,
        lambda: sandbox_with(source, *table_names),
        lambda: Replay.of_deliveries(source.archive(feed)),
    )
    return warehouse, replay


def _run_visit_job(tables: Tables, job: VisitJob) -> DataFrame:
    replay = Replay.of_visits(tables.visits)
    replay.run(job.writers(replay.stream))
    return job.read()
