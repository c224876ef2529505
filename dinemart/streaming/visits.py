"""Streaming tables built from visit fact rows: deduplicated visits and the gaps between visits.

Duplicate or late visits can arrive at any time, so no watermark could safely evict state from a state store.
Instead, each job uses its own output table as state, and a micro-batch reads only the day partitions it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dinemart.operators.joins import broadcast_if_small
from dinemart.operators.ranking import first_per_group
from dinemart.operators.upsert import filter_new_records
from dinemart.plans.common import parse_user_visit_times
from dinemart.plans.gaps import (
    consecutive_gaps,
    avg_gap_hours_column,
    aggregate_user_days,
)
from dinemart.session import materialize
from dinemart.sources.partitioned import PartitionedTable
from dinemart.streaming.batches import foreach_batch_writer


class DistinctVisits:
    """Deduplicate visits by user, place and time, keeping the first record of each visit."""

    _KEY = ("userid", "placeid", "visit_time")
    _SCHEMA = "userid string, placeid string, visit_time timestamp_ntz, restrating string, salesamount float, visit_day date"

    def __init__(self, spark: SparkSession, location: str):
        self._table = PartitionedTable(
            spark, f"{location}/visits", self._SCHEMA, "visit_day"
        )
        self._checkpoint = f"{location}/checkpoint"

    def writers(self, visits_df: DataFrame) -> list[DataStreamWriter]:
        return [foreach_batch_writer(visits_df, self._checkpoint, self.add)]

    def add(self, batch_df: DataFrame, batch_label: str) -> None:
        """Append the visits in a micro-batch that are not already in the table."""
        valid_df = parse_user_visit_times(batch_df.filter(F.col("placeid").isNotNull()))
        incoming_df = materialize(
            first_per_group(
                valid_df, self._KEY, ["dw_created_ts", "restrating", "salesamount"]
            ).select(
                *self._KEY,
                "restrating",
                "salesamount",
                F.to_date("visit_time").alias("visit_day"),
            )
        )
        self._table.append(
            filter_new_records(
                incoming_df, self._table.read_partitions_of(incoming_df), self._KEY
            ),
            batch_label,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("visit_day")


class VisitGaps:
    """Maintain the average and longest gap between visits for each user and day.

    A late visit can split an existing gap, so each row stores its visit times in seconds (at most 86,400 values).
    """

    _SCHEMA = (
        "userid string, visits bigint, seconds array<bigint>, avg_hours double, longest_gap_seconds bigint, "
        "visit_day date"
    )

    def __init__(self, spark: SparkSession, location: str):
        self._table = PartitionedTable(
            spark, f"{location}/gaps", self._SCHEMA, "visit_day"
        )
        self._checkpoint = f"{location}/checkpoint"

    def writers(self, visits_df: DataFrame) -> list[DataStreamWriter]:
        return [foreach_batch_writer(visits_df, self._checkpoint, self.add)]

    def add(self, batch_df: DataFrame, batch_label: str) -> None:
        """Upsert the visits in a micro-batch into the user-day aggregates, leaving other rows unchanged."""
        join_keys = ["userid", "visit_day"]
        incoming_df = materialize(aggregate_user_days(batch_df))
        existing_df = self._table.read_partitions_of(incoming_df)
        affected_keys_df = broadcast_if_small(incoming_df.select(*join_keys))
        # Each group has at most two rows: the existing row and the incoming row.
        merged_seconds = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("seconds")))
        )
        span_seconds = F.element_at("seconds", -1) - F.element_at("seconds", 1)
        updated_df = (
            existing_df.join(affected_keys_df, join_keys, "left_semi")
            .select(*incoming_df.columns)
            .union(incoming_df)
            .groupBy(*join_keys)
            .agg(F.sum("visits").alias("visits"), merged_seconds.alias("seconds"))
            .select(
                "*",
                avg_gap_hours_column(span_seconds),
                F.when(F.col("visits") > 1, _longest_gap()).alias(
                    "longest_gap_seconds"
                ),
            )
        )
        self._table.replace(
            updated_df.unionByName(
                existing_df.join(affected_keys_df, join_keys, "left_anti")
            ),
            batch_label,
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "userid", "visit_day", "visits", "avg_hours", "longest_gap_seconds"
        )


def _longest_gap() -> Column:
    return F.coalesce(F.array_max(consecutive_gaps()), F.lit(0))
