"""Incrementally refreshed summaries of the fact table: daily sales and ratings per place.

A refresh gives the same result as a full rebuild. Each summary keeps a manifest of the fact parts it
covers, where a part is the rows of one load, or one file, for one date. New parts are added to the
aggregates regardless of arrival order. If a covered part is modified or removed, e.g. by a repair,
the affected aggregates are recomputed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.money import CENTS_TYPE, cents, sum_cents, total_sales
from dinemart.functions.numbers import compute_exact_means, compute_exact_sums
from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.plans.common import parse_visit_dates
from dinemart.session import materialize
from dinemart.sources.partitioned import PartitionedTable, prune_partitions
from dinemart.sources.versioned import VersionedTable
from dinemart.sources.warehouse import Warehouse


class FactParts(Protocol):
    """The fact table, split into parts for change detection."""

    listing: DataFrame
    """Manifest with one row per part: `visitdt`, the `part` name, and a `state` that changes with its rows."""

    def rows_of(self, parts: DataFrame) -> DataFrame:
        """Return the fact rows that belong to `parts`, a subset of the manifest."""


class LoadParts:
    """Fact rows split by load timestamp. Building the manifest scans all rows but does not shuffle them."""

    def __init__(self, visits: DataFrame):
        self._visits = visits.withColumn("part", F.col("dw_created_ts").cast("string"))
        checksum = F.sum(
            F.xxhash64("placeid", "restrating", "salesamount").cast("decimal(20,0)")
        )
        state = F.concat_ws(" ", F.count("*"), checksum).alias("state")
        self.listing = materialize(self._visits.groupBy("visitdt", "part").agg(state))

    def rows_of(self, parts: DataFrame) -> DataFrame:
        return _filter_to_parts(self._visits, parts)


class Files:
    """A warehouse's fact table split by file. Old files are not opened to list parts or read new ones."""

    def __init__(self, warehouse: Warehouse):
        self._visits = warehouse.visits
        self._files = materialize(
            warehouse.visit_files().withColumnRenamed("file_name", "part")
        )
        self.listing = self._files.select(
            "visitdt", "part", F.col("file_size").cast("string").alias("state")
        )

    def rows_of(self, parts: DataFrame) -> DataFrame:
        min_mtime = (
            _filter_to_parts(self._files, parts)
            .agg(F.unix_micros(F.min("file_modification_time")))
            .first()[0]
        )
        recent = self._visits.filter(
            F.col("_metadata.file_modification_time")
            >= F.timestamp_micros(F.lit(min_mtime or 0))
        )
        return _filter_to_parts(
            recent.withColumn("part", F.col("_metadata.file_name")), parts
        )


class IncrementalSummary(ABC):
    """Base class for a summary stored at `location`. Refresh after a load, not concurrently with it.

    The manifest of covered parts is written first, and the aggregates then reference its version.
    Both therefore take effect together, and a refresh that fails at any point never double-counts.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._listings = VersionedTable(spark, f"{location}/_coverage")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the summary as of the last refresh."""

    def last_load(self) -> datetime | None:
        """Return the timestamp of the latest load included in the summary."""
        return (
            self.read().agg(F.max("last_loaded")).first()[0]
            if self._coverage()
            else None
        )

    def refresh(self, visits: DataFrame) -> None:
        """Refresh the summary from `visits`, which must be the entire fact table."""
        self.refresh_from(LoadParts(visits))

    def refresh_from(self, fact: FactParts) -> None:
        """Refresh the summary from `fact`. Nothing is written if no part was added, modified or removed."""
        manifest_version = self._coverage()
        covered = (
            self._listings.read(manifest_version)
            if manifest_version
            else fact.listing.limit(0)
        )
        combined = fact.listing.withColumn("is_new", F.lit(True)).union(
            covered.withColumn("is_new", F.lit(False))
        )
        compared = combined.groupBy(*covered.columns).agg(
            F.count("*").alias("sides"), F.every("is_new").alias("is_new")
        )
        changes = materialize(compared.filter(F.col("sides") == 1))
        if not manifest_version or not changes.isEmpty():
            new_version = self._listings.write(fact.listing).rpartition("/")[2]
            self._update(
                fact,
                changes.filter("is_new"),
                changes.filter(~F.col("is_new")),
                new_version,
            )

    @abstractmethod
    def _coverage(self) -> str | None:
        """Return the manifest version that the stored aggregates cover."""

    @abstractmethod
    def _update(
        self,
        fact: FactParts,
        added: DataFrame,
        removed: DataFrame,
        manifest_version: str,
    ) -> None:
        """Write aggregates that include the `added` parts and exclude the `removed` parts."""


class DailySales(IncrementalSummary):
    """Visits and sales per day and place. Only the days with new or changed parts are rewritten."""

    _SCHEMA = f"placeid string, visits bigint, cents {CENTS_TYPE}, last_loaded timestamp_ntz, visit_day date"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = PartitionedTable(spark, location, self._SCHEMA, "visit_day")

    def read(self) -> DataFrame:
        return _drop_null_place_ids(self._table.read()).select(
            "visit_day", "placeid", "visits", total_sales(), "last_loaded"
        )

    def _coverage(self) -> str | None:
        return max(self._table.labels(), default=None)

    def _update(
        self,
        fact: FactParts,
        added: DataFrame,
        removed: DataFrame,
        manifest_version: str,
    ) -> None:
        parts_to_read = added.select(*fact.listing.columns).union(
            prune_partitions(fact.listing, removed, "visitdt")
        )
        aggregates = (
            F.count("*").alias("visits"),
            sum_cents(cents()),
            F.max("dw_created_ts").alias("last_loaded"),
        )
        updates = (
            _drop_null_place_ids(fact.rows_of(parts_to_read))
            .groupBy("visitdt", "placeid")
            .agg(*aggregates)
        )
        updates = materialize(parse_visit_dates(updates).drop("visitdt"))
        # Add a null-place row for each stale day, so its partition is overwritten even if no visits remain.
        stale_days = parse_visit_dates(removed).select("visit_day")
        merged = (
            self._table.read_partitions_of(
                updates.join(stale_days, "visit_day", "left_anti")
            )
            .unionByName(updates)
            .unionByName(stale_days, allowMissingColumns=True)
            .groupBy("visit_day", "placeid")
            .agg(
                F.sum("visits").alias("visits"),
                sum_cents(),
                F.max("last_loaded").alias("last_loaded"),
            )
        )
        self._table.replace(merged, manifest_version)


class PlaceRatings(IncrementalSummary):
    """Rating sums per visited place, stored so that recommendations avoid a full scan of the visits.

    The sums are not grouped by date, so the first refresh after a fact rewrite scans the whole table.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = VersionedTable(spark, location)

    def read(self) -> DataFrame:
        means = compute_exact_means(
            self._table.read(), ["placeid"], F.max("last_loaded").alias("last_loaded")
        )
        return means.selectExpr(
            "placeid", "mean AS avg_rating", "numbers AS ratings", "last_loaded"
        )

    def _coverage(self) -> str | None:
        first_row = (
            self._table.current() and self._table.read().select("coverage").first()
        )
        return first_row.coverage if first_row else None

    def _update(
        self,
        fact: FactParts,
        added: DataFrame,
        removed: DataFrame,
        manifest_version: str,
    ) -> None:
        is_incremental = self._coverage() and removed.isEmpty()
        visits = _drop_null_place_ids(
            fact.rows_of(added if is_incremental else fact.listing)
        )
        sums = compute_exact_sums(
            visits,
            ["placeid"],
            "restrating",
            F.max("dw_created_ts").alias("last_loaded"),
        )
        if is_incremental:
            grouped = sums.unionByName(self._table.read().drop("coverage")).groupBy(
                "placeid", "position"
            )
            sums = grouped.agg(
                F.sum("total"), F.sum("numbers"), F.max("last_loaded")
            ).toDF(*sums.columns)
        self._table.write(sums.withColumn("coverage", F.lit(manifest_version)))


def _filter_to_parts(df: DataFrame, parts: DataFrame) -> DataFrame:
    join_key = F.struct("visitdt", "part").alias("key")
    pruned = prune_partitions(df, parts, "visitdt")
    return skew_join(
        pruned.select("*", join_key),
        broadcast_if_small(parts.select(join_key)),
        ["key"],
        "left_semi",
    )


def _drop_null_place_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("placeid").isNotNull())
