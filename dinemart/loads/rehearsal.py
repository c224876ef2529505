"""Dry-run helpers for loads: sandbox warehouses, restored deliveries and validation metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import or_zero
from dinemart.functions.money import cents, sum_cents, total_sales
from dinemart.schemas import PLACE_DIM, USER_DIM, VISIT_FACT, Feed
from dinemart.session import new_scratch_path, run_concurrently
from dinemart.sources.deliveries import restore_deliveries
from dinemart.sources.tables import Tables
from dinemart.sources.warehouse import Warehouse


def copy_tables(warehouse: Warehouse, source: Tables, *tables: str) -> Warehouse:
    """Copy the named tables into a warehouse. This operation is idempotent."""
    copy_tasks = {
        PLACE_DIM: lambda: warehouse.replace_dimension(PLACE_DIM, source.places),
        USER_DIM: lambda: warehouse.replace_dimension(USER_DIM, source.users),
        VISIT_FACT: lambda: warehouse.append_visits(
            source.visits, label="initial-fill"
        ),
    }
    run_concurrently(source.spark, *(copy_tasks[table] for table in tables))
    return warehouse


def sandbox_with(source: Tables, *tables: str) -> Warehouse:
    """Create a sandbox warehouse in the shared directory with copies of the named tables."""
    return copy_tables(Warehouse.sandbox(source.spark), source, *tables)


def delivered_files(source: Tables, feed: Feed) -> str:
    """Restore a feed's archived deliveries as files in a new directory and return its path."""
    return restore_deliveries(
        source.archive(feed), new_scratch_path(source.spark, feed.name)
    )


def prepare_sandbox_and_files(
    source: Tables, tables: Sequence[str], *feeds: Feed
) -> tuple[Warehouse, *tuple[str, ...]]:
    """Return a sandbox containing the named tables, followed by the path to each feed's restored deliveries."""
    restore_tasks = (partial(delivered_files, source, feed) for feed in feeds)
    return tuple(
        run_concurrently(
            source.spark, partial(sandbox_with, source, *tables), *restore_tasks
        )
    )


def get_users_with_totals(warehouse: Warehouse) -> DataFrame:
    """Return the user dimension with each user's fact row count, distinct visit date count and total sales."""
    totals = (
        warehouse.visits.groupBy("userid", "visitdt")
        .agg(F.count("*").alias("rows"), sum_cents(cents()))
        .groupBy("userid")
        .agg(
            F.sum("rows").alias("visit_rows"),
            F.count("visitdt").alias("visit_days"),
            sum_cents(),
        )
    )
    users = warehouse.users
    return users.join(totals, "userid", "left").select(
        *users.columns, or_zero("visit_rows"), or_zero("visit_days"), total_sales()
    )


def count_rows_per_load(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct keys and cuisine array elements per table and load timestamp."""
    metric_columns_by_table = {
        PLACE_DIM: ("placeid", F.array_size("servedcuisines")),
        USER_DIM: ("userid", F.array_size("favcuisine")),
        VISIT_FACT: ("userid", F.lit(0)),
    }
    counts = [
        warehouse.table(table)
        .groupBy(F.lit(table).alias("table_name"), "dw_created_ts")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("key_count"),
            F.sum(F.coalesce(cuisine_count, F.lit(0))).alias("cuisine_entries"),
        )
        for table, (key, cuisine_count) in metric_columns_by_table.items()
    ]
    return reduce(DataFrame.union, counts)
