"""Tests for warehouse table definitions and failure recovery without lost or duplicated rows."""

from __future__ import annotations

import os
from datetime import date, datetime
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dinemart.loads import repair, resumable, retention
from dinemart.loads.duckdb_sql import LOADED_VISITS_PER_DATE
from dinemart.loads.queries import load_and_compact
from dinemart.loads.rehearsal import copy_tables
from dinemart.loads.summary import DailySales, Files, LoadParts, PlaceRatings
from dinemart.quality.loads import reconcile, count_duplicates_per_load
from dinemart.schemas import PLACE_DIM, TABLE_SCHEMAS, USER_DIM
from dinemart.sources import partitioned
from dinemart.sources.deliveries import read_lines
from dinemart.sources.files import HadoopPath
from dinemart.sources.tables import Tables
from dinemart.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.rows import (
    NOON,
    write_delivery,
    make_delivery_timestamp,
    place,
    places,
    user,
    make_user_document,
    users,
    visit,
    visits,
)
from tests.storage import failing_after_moves, list_files, reopen_warehouse

NEXT_NOON = "2020-05-11 12:00:00"


def test_copy_tables_is_idempotent_and_matches_declared_schemas(
    spark, awkward_dir, tmp_path
):
    source = Tables(spark, awkward_dir)
    root = str(tmp_path / "it's a folder")
    for _ in range(2):
        warehouse = copy_tables(
            Warehouse(spark, root, "filled_twice"), source, *TABLE_SCHEMAS
        )

    for table, schema in TABLE_SCHEMAS.items():
        assert spark.table(f"filled_twice.{table}").schema == schema
    expected_visits_df = source.visits.withColumn(
        "visitdt", F.nullif("visitdt", F.lit(""))
    )
    for reader in (warehouse, reopen_warehouse(warehouse), Tables(spark, root)):
        assert_rows_equal(reader.visits, expected_visits_df)
        assert_rows_equal(reader.users, source.users)
    assert all(
        file.name.endswith(".snappy.parquet")
        for file in list_files(warehouse.root, "**/part-*")
    )


def test_rejects_existing_database_at_different_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="lies at"):
        Warehouse(spark, str(tmp_path), warehouse.database)


def test_failed_write_preserves_existing_dimension(warehouse):
    old_df = places(place("P1", "Grill"))
    new_df = places(place("P1", "Soup"), place("P2"))
    warehouse.replace_dimension(PLACE_DIM, old_df)
    with pytest.raises(Exception, match="disk full"):
        failing_predicate = F.assert_true(
            F.col("placeid") != "P2", "disk full"
        ).isNull()
        warehouse.replace_dimension(
            PLACE_DIM, new_df.checkpoint().filter(failing_predicate)
        )
    assert_rows_equal(warehouse.places, old_df)
    assert_rows_equal(reopen_warehouse(warehouse).places, old_df)

    warehouse.replace_dimension(PLACE_DIM, new_df)
    assert_rows_equal(warehouse.places, new_df)


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_interrupted_labelled_append_commits_exactly_once(warehouse, moves):
    existing_row = visit("U0", "P1")
    new_rows = [visit("U1", "P1"), visit("U1", "P1"), visit("U2", "P1", NEXT_NOON)]
    warehouse.append_visits(visits(existing_row))
    with failing_after_moves(moves):
        warehouse.append_visits(visits(*new_rows), "night-1")
    assert_rows_equal(
        Tables(warehouse.spark, str(warehouse.root)).visits,
        visits(existing_row, *new_rows),
    )
    warehouse = reopen_warehouse(warehouse)
    warehouse.append_visits(visits(*new_rows), "night-1")
    assert_rows_equal(warehouse.visits, visits(existing_row, *new_rows))


def test_date_partition_accepts_arbitrary_strings(warehouse):
    partition_values = [
        "it's",
        "a\\b",
        "${env:PWD}",
        "%41",
        "x=y/z",
        " ",
        "null",
        "1.0",
        None,
    ]
    rows = [visit("U1", "P1", value) for value in partition_values]
    warehouse.append_visits(visits(*rows), "odd-dates")
    assert_rows_equal(warehouse.visits, visits(*rows))
    assert_rows_equal(
        reopen_warehouse(warehouse).visits.filter(F.col("visitdt") == "%41"),
        visits(rows[3]),
    )


@pytest.fixture
def two_deliveries(tmp_path) -> str:
    write_delivery(
        tmp_path,
        19,
        make_user_document("U1", ("P1", NOON), budget="tight"),
        make_user_document("U2", ("P1", NOON)),
    )
    write_delivery(
        tmp_path, 20, make_user_document("U1", ("P1", NOON), budget="generous")
    )
    return str(tmp_path)


def assert_both_are_loaded_once(warehouse: Warehouse):
    assert_rows_equal(
        warehouse.visits.select("userid", "dw_created_ts"),
        [
            ("U1", make_delivery_timestamp(19)),
            ("U2", make_delivery_timestamp(19)),
            ("U1", make_delivery_timestamp(20)),
        ],
    )
    assert_rows_equal(
        warehouse.users.select("userid", "budget"), [("U1", "generous"), ("U2", None)]
    )


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_user_load_resumes_from_any_step(warehouse, two_deliveries, steps):
    resumable.load_user_deliveries(warehouse, two_deliveries, max_steps=steps)
    warehouse = reopen_warehouse(warehouse)
    assert len(resumable.load_user_deliveries(warehouse, two_deliveries)) == 4 - steps
    assert resumable.load_user_deliveries(warehouse, two_deliveries) == []
    assert_both_are_loaded_once(warehouse)


@pytest.mark.parametrize("write", ["append_visits", "replace_dimension"])
def test_user_load_recovers_from_crash_between_write_and_checkpoint(
    warehouse, two_deliveries, monkeypatch, write
):
    original_write = getattr(warehouse, write)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("killed")

    monkeypatch.setattr(warehouse, write, write_then_fail)
    with pytest.raises(OSError, match="killed"):
        resumable.load_user_deliveries(warehouse, two_deliveries)
    warehouse = reopen_warehouse(warehouse)
    resumable.load_user_deliveries(warehouse, two_deliveries)
    assert_both_are_loaded_once(warehouse)


def test_rejects_files_outside_delivery_directories(
    warehouse, two_deliveries, tmp_path
):
    (tmp_path / "stray.json").write_text("{}")
    with pytest.raises(ValueError, match="stray.json"):
        resumable.load_user_deliveries(warehouse, two_deliveries)


RETAINED_VISITS = [
    visit("U1", "P1", amount=2, dw_created_ts=make_delivery_timestamp(20)),
    visit("U1", "P1", NEXT_NOON),
    visit(None, "P1"),
    visit(None, "P1"),
    visit("U1", "P1", "2020-05-12 12:00:00"),
]
DUPLICATE_VISITS = [
    visit("U1", "P1", amount=9, dw_created_ts=make_delivery_timestamp(19)),
    visit("U1", "P1", amount=1, dw_created_ts=make_delivery_timestamp(20)),
    visit("U1", "P1", amount=float("nan"), dw_created_ts=make_delivery_timestamp(20)),
    visit("U1", "P1", NEXT_NOON),
]


def test_deduplication_rewrites_only_affected_partitions_and_is_idempotent(warehouse):
    warehouse.append_visits(visits(*RETAINED_VISITS, *DUPLICATE_VISITS))
    clean_partition_glob = "visit_fact/data/visitdt=2020-05-12/*"
    files_before = list_files(warehouse.root, clean_partition_glob)
    repair.remove_copies(warehouse)
    assert_rows_equal(warehouse.visits, visits(*RETAINED_VISITS))
    assert (
        files_before
        and list_files(warehouse.root, clean_partition_glob) == files_before
    )

    files_after_dedup = list_files(warehouse.root)
    repair.remove_copies(warehouse)
    assert list_files(warehouse.root) == files_after_dedup


@pytest.mark.parametrize("moves", range(5))
def test_interrupted_deduplication_loses_no_visits(spark, warehouse, moves):
    warehouse.append_visits(visits(*RETAINED_VISITS, *DUPLICATE_VISITS))
    with failing_after_moves(moves):
        repair.remove_copies(warehouse)
    files_after_failure = list_files(warehouse.root)
    assert_rows_equal(
        Tables(spark, str(warehouse.root)).visits, visits(*RETAINED_VISITS)
    )
    assert list_files(warehouse.root) == files_after_failure

    warehouse.append_visits(visits(visit("U9", "P9")))
    assert_rows_equal(
        reopen_warehouse(warehouse).visits, visits(*RETAINED_VISITS, visit("U9", "P9"))
    )


def test_refresh_adds_late_visits_once_and_skips_unaffected_partitions(spark, tmp_path):
    initial_rows = [
        visit("U1", "P1", amount=1.1, dw_created_ts=make_delivery_timestamp(12)),
        visit("U1", "P1", NEXT_NOON, dw_created_ts=make_delivery_timestamp(12)),
    ]
    late_load_ts = datetime(2020, 5, 20, 2, 0, 0, 250)
    all_visits_df = visits(
        *initial_rows, visit("U2", "P1", amount=2.2, dw_created_ts=late_load_ts)
    )
    DailySales(spark, str(tmp_path)).refresh(visits(*initial_rows))
    unaffected_files = list_files(tmp_path, "data/visit_day=2020-05-11/*")

    with failing_after_moves(1):
        DailySales(spark, str(tmp_path)).refresh(all_visits_df)
    summary = DailySales(spark, str(tmp_path))
    for _ in range(2):
        summary.refresh(all_visits_df)
    expected = [
        (date(2020, 5, 10), "P1", 2, 3.3, late_load_ts),
        (date(2020, 5, 11), "P1", 1, None, make_delivery_timestamp(12)),
    ]
    assert_rows_equal(summary.read(), expected)
    assert summary.last_load() == late_load_ts
    assert (
        unaffected_files
        and list_files(tmp_path, "data/visit_day=2020-05-11/*") == unaffected_files
    )


def test_ratings_summary_applies_each_load_once_without_precision_loss(spark, tmp_path):
    initial_rows = [
        visit("U1", "P1", rating="4", dw_created_ts=make_delivery_timestamp(12)),
        visit("U1", "P2", dw_created_ts=make_delivery_timestamp(12)),
    ]
    summary = PlaceRatings(spark, str(tmp_path))
    summary.refresh(visits(*initial_rows))
    for _ in range(2):
        summary.refresh(
            visits(
                *initial_rows,
                visit(
                    "U2", "P1", rating="4.01", dw_created_ts=make_delivery_timestamp(13)
                ),
            )
        )
    assert_rows_equal(
        summary.read(),
        [
            ("P1", 4.01, 2, make_delivery_timestamp(13)),
            ("P2", None, 0, make_delivery_timestamp(12)),
        ],
    )


def test_refresh_skips_processed_files_and_does_not_recount_compacted_rows(
    spark, warehouse, tmp_path
):
    def load_and_refresh(load_day: int, visit_ts: str) -> None:
        warehouse.append_visits(
            visits(
                visit(
                    "U1",
                    "P1",
                    visit_ts,
                    rating="4",
                    dw_created_ts=make_delivery_timestamp(load_day),
                )
            )
        )
        summary.refresh_from(Files(warehouse))

    summary = PlaceRatings(spark, str(tmp_path))
    load_and_refresh(12, NOON)
    load_and_refresh(13, NOON)
    repair.compact(warehouse)
    load_and_refresh(14, NEXT_NOON)

    # Corrupt the already processed file so that any attempt to read it fails.
    (processed_file,) = list_files(
        warehouse.root, "visit_fact/data/visitdt=2020-05-10/part-*"
    )
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    load_and_refresh(15, NOON)
    assert_rows_equal(summary.read(), [("P1", 4.0, 4, make_delivery_timestamp(15))])


@pytest.mark.parametrize(
    "parts_of",
    [Files, lambda warehouse: LoadParts(warehouse.visits)],
    ids=["files", "loads"],
)
def test_incremental_refresh_matches_full_rebuild_after_fact_table_changes(
    spark, warehouse, tmp_path, parts_of
):
    sales = DailySales(spark, str(tmp_path / "sales"))
    ratings = PlaceRatings(spark, str(tmp_path / "ratings"))

    def refresh_and_verify(
        visit_count: int, total_sales: float, mean_rating: float
    ) -> None:
        for summary in (sales, ratings):
            summary.refresh_from(parts_of(warehouse))
        unaffected_row = (date(2020, 5, 11), "P2", 1, None, make_delivery_timestamp(21))
        assert_rows_equal(
            sales.read(),
            [
                (
                    date(2020, 5, 10),
                    "P1",
                    visit_count,
                    total_sales,
                    make_delivery_timestamp(21),
                ),
                unaffected_row,
            ],
        )
        assert_rows_equal(
            ratings.read(),
            [
                ("P1", mean_rating, visit_count, make_delivery_timestamp(21)),
                ("P2", None, 0, make_delivery_timestamp(21)),
            ],
        )

    other_rows = [
        visit("U1", "P2", visit_ts, dw_created_ts=make_delivery_timestamp(21))
        for visit_ts in (NEXT_NOON, None)
    ]
    warehouse.append_visits(
        visits(
            visit(
                "U1",
                "P1",
                amount=10,
                rating="5",
                dw_created_ts=make_delivery_timestamp(21),
            ),
            *other_rows,
        )
    )
    refresh_and_verify(1, 10.0, 5.0)
    unaffected_files = list_files(tmp_path, "sales/data/visit_day=2020-05-11/*")

    backfill_df = visits(
        visit(
            "U2", "P1", amount=7, rating="1", dw_created_ts=make_delivery_timestamp(20)
        )
    )
    warehouse.append_visits(backfill_df)
    refresh_and_verify(2, 17.0, 3.0)
    warehouse.append_visits(backfill_df)
    refresh_and_verify(3, 24.0, 2.33)
    repair.compact(warehouse)
    refresh_and_verify(3, 24.0, 2.33)
    repair.remove_copies(warehouse)
    refresh_and_verify(2, 17.0, 3.0)
    assert (
        unaffected_files
        and list_files(tmp_path, "sales/data/visit_day=2020-05-11/*")
        == unaffected_files
    )


@pytest.mark.parametrize("kind", [DailySales, PlaceRatings])
def test_fact_table_deletes_propagate_to_summary(spark, tmp_path, kind):
    summary = kind(spark, str(tmp_path))
    retained_row = visit("U1", "P2", NEXT_NOON)
    for rows in ([visit("U1", "P1"), retained_row], [retained_row], [], [retained_row]):
        summary.refresh(visits(*rows))
        assert_rows_equal(
            summary.read().select("placeid"), [(row["placeid"],) for row in rows]
        )


def test_many_partitions_are_registered_in_batches_and_pruned_by_join(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(partitioned, "PARTITIONS_AT_ONCE", 4)
    original_register = warehouse._register_partitions
    batch_sizes = []
    monkeypatch.setattr(
        warehouse,
        "_register_partitions",
        lambda partitions: batch_sizes.append(len(partitions))
        or original_register(partitions),
    )
    rows = [
        visit("U1", "P1", visit_ts)
        for visit_ts in (None, *map(str, range(1589112000, 1589112009)))
    ]
    warehouse.append_visits(visits(*rows), "epoch-times")
    warehouse.append_visits(visits(rows[-1]), "one-more")
    assert batch_sizes == [4, 4, 2, 1]
    assert_rows_equal(
        partitioned.prune_partitions(warehouse.visits, visits(*rows[:6]), "visitdt"),
        visits(*rows[:6]),
    )


def test_commit_moves_files_concurrently(warehouse, monkeypatch):
    visits_df = visits(visit("U1", "P1"), visit("U1", "P1", NEXT_NOON))
    warehouse.append_visits(visits_df)
    original_move = HadoopPath.move_to
    both_started = Barrier(2, timeout=30)

    def move_after_barrier(source: HadoopPath, target: HadoopPath) -> None:
        if str(source).endswith(".parquet"):
            both_started.wait()
        original_move(source, target)

    monkeypatch.setattr(HadoopPath, "move_to", move_after_barrier)
    warehouse.append_visits(visits_df, "again")
    assert warehouse.visits.count() == 4


def test_purge_resumes_after_failure_and_removes_expired_ids_from_all_files(
    spark, warehouse
):
    warehouse.replace_dimension(
        USER_DIM,
        users(
            *(
                user(userid, dw_created_ts=make_delivery_timestamp(1))
                for userid in ("lapsed", "dining")
            )
        ),
    )
    loads = [
        ("lapsed", 1),
        ("lapsed-guest", 9),
        ("dining", 1),
        ("dining", 10),
        (None, 1),
    ]
    warehouse.append_visits(
        visits(
            *(
                visit(
                    userid, "P1", amount=5, dw_created_ts=make_delivery_timestamp(day)
                )
                for userid, day in loads
            )
        )
    )
    target = Warehouse.sandbox(spark)
    with failing_after_moves(0):
        retention.purge_into(target, warehouse, make_delivery_timestamp(10))
    for _ in range(2):
        retention.purge_into(target, warehouse, make_delivery_timestamp(10))
        assert_rows_equal(target.users.select("userid"), [("dining",)])
        assert_rows_equal(
            target.visits.groupBy("userid").sum("salesamount"),
            [("dining", 10.0), (None, 15.0)],
        )
    assert not any(
        "lapsed" in str(pq.ParquetFile(file).read())
        for file in list_files(target.root, "**/part-*")
    )
    with pytest.raises(ValueError, match="did not write"):
        retention.purge_into(warehouse, warehouse, make_delivery_timestamp(10))


def test_compaction_preserves_rows_and_skips_single_file_partitions(warehouse):
    nightly_rows = [visit("U1", "P1"), visit("U2", "P1", None)]
    single_row = visit("U3", "P1", NEXT_NOON)
    for rows in (nightly_rows, nightly_rows, [single_row]):
        warehouse.append_visits(visits(*rows))
    compact_partition_glob = "visit_fact/data/visitdt=2020-05-11/*"
    files_before = list_files(warehouse.root, compact_partition_glob)
    repair.compact(warehouse)
    assert_rows_equal(
        warehouse.visits, visits(*nightly_rows, *nightly_rows, single_row)
    )
    assert_rows_equal(
        repair.describe_file_layout(warehouse).select("files").distinct(), [(1,)]
    )
    assert (
        files_before
        and list_files(warehouse.root, compact_partition_glob) == files_before
    )


def test_load_and_compact_writes_all_visits_with_one_file_per_partition(
    spark, awkward_dir
):
    layout_df = load_and_compact(spark, awkward_dir)
    assert_matches_sql(
        layout_df.select("visitdt", "visits"), awkward_dir, LOADED_VISITS_PER_DATE
    )
    assert_rows_equal(
        layout_df.agg(F.max("files_before"), F.max("files_after")), [(2, 1)]
    )


def test_reconcile_detects_missing_modified_and_duplicate_visits(spark, tmp_path):
    for day in (19, 20, 21):
        write_delivery(
            tmp_path, day, make_user_document("U1", ("P1", NOON), ("P2", None))
        )
    write_delivery(tmp_path, 22, make_user_document("U1"))
    rows_by_load_day = {
        19: [visit("U1", "P1"), visit("U1", "P2", None)],
        20: [visit("U1", "P1", amount=1)],
        21: [visit("U1", "P1"), visit("U1", "P2", None)] * 2,
        1: [visit("U1", "P1")],
    }
    visits_df = visits(
        *(
            {**row, "dw_created_ts": make_delivery_timestamp(day)}
            for day, rows in rows_by_load_day.items()
            for row in rows
        )
    )
    expected = [
        (make_delivery_timestamp(19), 2, 2, 0, 0),
        (make_delivery_timestamp(20), 2, 1, 2, 1),
        (make_delivery_timestamp(21), 2, 4, 0, 2),
        (make_delivery_timestamp(22), 0, 0, 0, 0),
    ]
    assert_rows_equal(reconcile(read_lines(spark, str(tmp_path)), visits_df), expected)


def test_duplicate_load_reports_original_load_timestamp(spark):
    userids_by_load_day = {
        11: ["U1", "U2"],
        12: ["U1", "U2"],
        13: ["U1", "U3", "U3", "U4", None],
    }
    visits_df = visits(
        *(
            visit(userid, "P1", dw_created_ts=make_delivery_timestamp(day))
            for day, userids in userids_by_load_day.items()
            for userid in userids
        )
    )
    expected = [
        (make_delivery_timestamp(11), 2, 2, None, 0, 0.0),
        (make_delivery_timestamp(12), 2, 0, make_delivery_timestamp(11), 2, 1.0),
        (make_delivery_timestamp(13), 4, 2, make_delivery_timestamp(11), 1, 0.25),
    ]
    assert_rows_equal(count_duplicates_per_load(visits_df), expected)
