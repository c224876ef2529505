"""Named queries that run the loads against the tables and feed archives in a data directory.

The data directory is never modified. Queries that write use a sandbox under `spark.checkpoint.dir`
and compute their results from the written data, providing a dry run of the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart import defaults
from dinemart.functions.money import cents, sum_cents, total_sales
from dinemart.functions.times import timestamp_literal
from dinemart.loads import (
    batch,
    evolving,
    export,
    history,
    repair,
    resumable,
    retention,
)
from dinemart.loads.rehearsal import (
    count_rows_per_load,
    prepare_sandbox_and_files,
    sandbox_with,
    get_users_with_totals,
)
from dinemart.loads.summary import DailySales, PlaceRatings, IncrementalSummary
from dinemart.report import build_summary_report
from dinemart.schemas import (
    PLACE_DIM,
    PLACE_FEED,
    TABLE_SCHEMAS,
    USER_DIM,
    USER_FEED,
    VISIT_FACT,
)
from dinemart.session import materialize, new_scratch_path
from dinemart.sources.feeds import parse_valid_documents, flatten_visits
from dinemart.sources.tables import Tables
from dinemart.sources.versioned import VersionedTable
from dinemart.sources.warehouse import Warehouse


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate both dimensions and the partitioned fact table, then describe every column."""
    return (
        sandbox_with(Tables(spark, data_dir), PLACE_DIM, USER_DIM, VISIT_FACT)
        .describe()
        .drop("data_type")
    )


def load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered place files and return the resulting place dimension."""
    warehouse, input_path = prepare_sandbox_and_files(
        Tables(spark, data_dir), [PLACE_DIM], PLACE_FEED
    )
    batch.load_place_files(warehouse, input_path)
    return warehouse.places


def load_users_and_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered user files and return the users with their visit totals."""
    warehouse, input_path = prepare_sandbox_and_files(
        Tables(spark, data_dir), [USER_DIM, VISIT_FACT], USER_FEED
    )
    batch.load_user_files(warehouse, input_path)
    return get_users_with_totals(warehouse)


def resume_user_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a user load mid-delivery, resume it, and return row counts per table and load."""
    warehouse, input_path = prepare_sandbox_and_files(
        Tables(spark, data_dir), [USER_DIM, VISIT_FACT], USER_FEED
    )
    # Each delivery has two steps, so an odd step count stops between an append and its upsert.
    first_run_steps = (
        len(resumable.get_pending_steps(warehouse, input_path)) // 4 * 2 + 1
    )
    resumable.load_user_deliveries(warehouse, input_path, max_steps=first_run_steps)

    reopened_warehouse = Warehouse(spark, str(warehouse.root), warehouse.database)
    resumable.load_user_deliveries(reopened_warehouse, input_path)
    return (
        count_rows_per_load(reopened_warehouse)
        .withColumnRenamed("key_count", "user_count")
        .drop("cuisine_entries")
    )


def first_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into empty tables and return row counts per table and load."""
    return count_rows_per_load(_load_feeds_into_sandbox(Tables(spark, data_dir)))


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds, then run the five standard report queries on the loaded tables."""
    return build_summary_report(
        _load_feeds_into_sandbox(
            Tables(spark, data_dir), PLACE_DIM, USER_DIM, VISIT_FACT
        )
    )


def flatten_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the visits in the delivered user documents into fact rows with their source line IDs."""
    return flatten_visits(
        parse_valid_documents(Tables(spark, data_dir).archive(USER_FEED), USER_FEED)
    )


def append_new_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return only the delivered visits that are not already in the fact table."""
    tables = Tables(spark, data_dir)
    documents = parse_valid_documents(tables.archive(USER_FEED), USER_FEED)
    return batch.append_unseen_visits(
        sandbox_with(tables, VISIT_FACT), materialize(documents)
    )


def load_users_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user files with schema evolution, then describe every column of the user and visit tables."""
    warehouse, input_path = prepare_sandbox_and_files(
        Tables(spark, data_dir), [USER_DIM, VISIT_FACT], USER_FEED
    )
    evolving.load_user_files_evolving(warehouse, input_path)
    declared_columns = [
        *TABLE_SCHEMAS[USER_DIM].names,
        *TABLE_SCHEMAS[VISIT_FACT].names,
    ]
    return warehouse.describe([USER_DIM, VISIT_FACT]).withColumn(
        "is_new", ~F.col("column_name").isin(declared_columns)
    )


def place_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension change for each delivered place line, including cuisines added and removed."""
    tables = Tables(spark, data_dir)
    return history.detect_place_changes(
        tables.places,
        materialize(parse_valid_documents(tables.archive(PLACE_FEED), PLACE_FEED)),
    )


def user_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's favourite cuisine, budget and transport history (SCD Type 2) to `output_dir` and return it."""
    tables = Tables(spark, data_dir)
    documents = parse_valid_documents(tables.archive(USER_FEED), USER_FEED)
    profile_updates = materialize(
        documents.select(
            "line_id", "delivered_at", "userid", "favcuisine", "budget", "transport"
        )
    )
    table = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "profile-history")
    )
    table.write(history.build_profile_versions(tables.users, profile_updates))
    return table.read()


def dedupe_visit_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visits and return, per date, the row counts before and after and the remaining sales."""
    tables = Tables(spark, data_dir)
    warehouse = sandbox_with(tables, VISIT_FACT)
    repair.remove_copies(warehouse)
    before = tables.visits.select(
        F.nullif("visitdt", F.lit("")).alias("visitdt"), F.lit(False).alias("kept")
    )
    after = warehouse.visits.select(
        "visitdt", F.lit(True).alias("kept"), cents().alias("cents")
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("visitdt")
        .agg(
            F.count_if(~F.col("kept")).alias("rows_before"),
            F.count_if("kept").alias("rows_after"),
            total_sales(sum_cents()),
        )
    )


def load_and_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user files, compact small files from late-arriving visits, and return before/after file counts per date."""
    warehouse, input_path = prepare_sandbox_and_files(
        Tables(spark, data_dir), [USER_DIM, VISIT_FACT], USER_FEED
    )
    batch.load_user_files(warehouse, input_path)
    before = (
        materialize(repair.describe_file_layout(warehouse))
        .select("visitdt", "files")
        .toDF("date", "files_before")
    )
    repair.compact(warehouse)
    after = repair.describe_file_layout(warehouse).join(
        before, F.col("visitdt").eqNullSafe(F.col("date"))
    )
    return after.select(
        "visitdt", "visits", "files_before", F.col("files").alias("files_after")
    )


def refresh_daily_place_sales(
    spark: SparkSession,
    data_dir: str,
    last_refresh: str = defaults.LAST_REFRESH,
) -> DataFrame:
    """Build the daily sales summary as of `last_refresh`, then refresh it incrementally with newer loads."""
    summary = DailySales(spark, new_scratch_path(spark, "daily-sales"))
    return _build_and_refresh(summary, Tables(spark, data_dir).visits, last_refresh)


def refresh_place_ratings(
    spark: SparkSession, data_dir: str, last_refresh: str = defaults.LAST_REFRESH
) -> DataFrame:
    """Build the place ratings summary as of `last_refresh`, then refresh it incrementally with newer loads."""
    summary = PlaceRatings(spark, new_scratch_path(spark, "place-ratings"))
    return _build_and_refresh(summary, Tables(spark, data_dir).visits, last_refresh)


def purge_lapsed_users(
    spark: SparkSession, data_dir: str, cutoff: str = defaults.RETENTION_CUTOFF
) -> DataFrame:
    """Purge users last loaded before `cutoff`, then summarize the remaining profile, visits and sales per user."""
    warehouse = Warehouse.sandbox(spark)
    retention.purge_into(warehouse, Tables(spark, data_dir), cutoff)
    profiles = warehouse.users.select("userid", F.lit(True).alias("is_profile"))
    visits = warehouse.visits.select(
        "userid", F.lit(False).alias("is_profile"), "salesamount"
    )
    return (
        profiles.unionByName(visits, allowMissingColumns=True)
        .groupBy("userid")
        .agg(
            F.some("is_profile").alias("has_profile"),
            F.count_if(~F.col("is_profile")).alias("visit_rows"),
            total_sales(sum_cents(cents())),
        )
    )


def export_user_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = export.COMPRESSION,
) -> DataFrame:
    """Export one nested JSON document per user and load to `output_dir`, and return the exported documents."""
    tables = Tables(spark, data_dir)
    path = output_dir or new_scratch_path(spark, "user-export")
    export.export_users(tables.users, tables.visits, path, compression=compression)
    return export.read_export(spark, path)


def _load_feeds_into_sandbox(source: Tables, *tables: str) -> Warehouse:
    warehouse, place_path, user_path = prepare_sandbox_and_files(
        source, tables, PLACE_FEED, USER_FEED
    )
    batch.load_both_feeds(warehouse, place_path, user_path)
    return warehouse


def _build_and_refresh(
    summary: IncrementalSummary, visits: DataFrame, last_refresh: str
) -> DataFrame:
    summary.refresh(
        visits.filter(F.col("dw_created_ts") < timestamp_literal(last_refresh))
    )
    summary.refresh(visits)
    return summary.read()
