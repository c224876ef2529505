"""Tests for streaming jobs with out-of-order data, restarts and replayed batches."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from dinemart.schemas import PLACE_DIM
from dinemart.sources.deliveries import stream_lines
from dinemart.sources.tables import Tables
from dinemart.streaming import duckdb_sql
from dinemart.streaming.boards import HourlySales, SalesLeaderboard, TopRatedLists
from dinemart.streaming.loads import keep_places_loaded, keep_users_loaded
from dinemart.streaming.replay import Replay
from dinemart.streaming.visits import DistinctVisits, VisitGaps
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.rows import (
    NOON,
    write_delivery,
    make_delivery_timestamp,
    place,
    places,
    make_user_document,
    visit,
    visits,
)
from tests.storage import reopen_warehouse

DAY = date(2020, 5, 10)


def run_available_now(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def test_late_arriving_record_does_not_overwrite_newer_record(
    spark, warehouse, tmp_path
):
    warehouse.replace_dimension(
        PLACE_DIM,
        places(place("P2", "stored", dw_created_ts=make_delivery_timestamp(30))),
    )
    input_dir = tmp_path / "inbox"
    for day, filename, placeids in [
        (20, "b.json", ["P1"]),
        (20, "a.json", ["P1"]),
        (19, "z.json", ["P1", "P2"]),
    ]:
        write_delivery(
            input_dir,
            day,
            *(
                {"placeId": placeid, "servedCuisines": [filename]}
                for placeid in placeids
            ),
            name=filename,
        )
        run_available_now(
            keep_places_loaded(
                warehouse,
                stream_lines(spark, str(input_dir)),
                str(tmp_path / "checkpoint"),
            )
        )
    loaded_df = warehouse.places.select("placeid", "servedcuisines", "dw_created_ts")
    assert_rows_equal(
        loaded_df,
        [
            ("P1", ["b.json"], make_delivery_timestamp(20)),
            ("P2", ["z.json"], make_delivery_timestamp(19)),
        ],
    )


def test_retrying_batch_that_failed_after_append_does_not_duplicate_visits(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail(*args, **kwargs):
        raise OSError("killed")

    write_delivery(
        tmp_path / "inbox", 19, make_user_document("U1", ("P1", NOON), ("P1", NOON))
    )
    lines_df = stream_lines(spark, str(tmp_path / "inbox"))
    checkpoint_dir = str(tmp_path / "checkpoint")
    monkeypatch.setattr(warehouse, "replace_dimension", fail)
    with pytest.raises(StreamingQueryException, match="killed"):
        run_available_now(keep_users_loaded(warehouse, lines_df, checkpoint_dir))
    assert (warehouse.visits.count(), warehouse.users.count()) == (2, 0)

    warehouse = reopen_warehouse(warehouse)
    run_available_now(keep_users_loaded(warehouse, lines_df, checkpoint_dir))
    assert (warehouse.visits.count(), warehouse.users.count()) == (2, 1)


def test_deduplicates_across_batches(spark, tmp_path):
    job = DistinctVisits(spark, str(tmp_path))
    job.add(visits(visit("U1", "P1", amount=1, rating="3")), "first")
    job.add(
        visits(
            visit("U1", "P1", amount=2, rating="1"),
            visit("U2", "P1"),
            visit("U3", None),
        ),
        "second",
    )
    noon = datetime.fromisoformat(NOON)
    assert_rows_equal(
        job.read(), [("U1", "P1", noon, "3", 1.0), ("U2", "P1", noon, None, None)]
    )


def test_deduplicates_visits_with_pre_epoch_timestamps(spark, tmp_path):
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "1969-12-31 23:59:59"]
    job = DistinctVisits(spark, str(tmp_path))
    for label in ("first", "second"):
        job.add(
            visits(*(visit("U1", "P1", visit_ts) for visit_ts in timestamps)), label
        )
    assert_rows_equal(job.read().selectExpr("string(visit_time)"), zip(timestamps))


def test_late_visit_splits_gap_and_replay_is_idempotent(spark, tmp_path):
    job = VisitGaps(spark, str(tmp_path))
    job.add(
        visits(
            visit("U1", "P1", "2020-05-10 08:00:00"),
            visit("U1", "P1", "2020-05-10 18:00:00"),
        ),
        "first",
    )
    assert_rows_equal(job.read(), [("U1", DAY, 2, 10.0, 36_000)])
    for _ in range(2):
        job.add(visits(visit("U1", "P1")), "second")
    assert_rows_equal(job.read(), [("U1", DAY, 3, 5.0, 21_600)])


def test_place_reenters_leaderboard_after_refund(spark, tmp_path):
    job = SalesLeaderboard(
        places(place("P1", "Grill"), place("P2", "Grill")), str(tmp_path), n=1
    )
    job.add(visits(visit("U1", "P1", amount=10), visit("U1", "P2", amount=30)), "first")
    assert_rows_equal(job.read(), [(DAY, "Grill", "P2", 30.0, 1)])
    for _ in range(2):
        job.add(
            visits(visit("U1", "P2", amount=-25), visit("U2", "P1", amount=1)), "second"
        )
    assert_rows_equal(job.read(), [(DAY, "Grill", "P1", 11.0, 1)])


def test_place_reenters_top_rated_list(spark, tmp_path):
    ratings = [("P1", "4", 11), ("P2", "5", 12), ("P2", "1", 13)]
    visit_rows = [
        visit("U1", placeid, rating=rating, dw_created_ts=make_delivery_timestamp(day))
        for placeid, rating, day in ratings
    ]
    replay = Replay.of_visits(visits(*visit_rows))
    job = TopRatedLists(
        places(place("P1", "Grill"), place("P2", "Grill")), str(tmp_path), n=1
    )
    replay.run(job.writers(replay.stream))
    top_placeids = [
        spark.read.parquet(str(version_dir)).first().placeid
        for version_dir in sorted((tmp_path / "lists").iterdir())
    ]
    assert top_placeids == ["P1", "P2", "P1"]


def test_accepts_rows_at_lateness_threshold_and_quarantines_late_or_invalid_rows(
    spark, tmp_path
):
    def make_delayed_visit(event_time: datetime, delay_hours: float) -> dict:
        return visit(
            "U1",
            "P1",
            str(event_time),
            1,
            dw_created_ts=event_time + timedelta(hours=delay_hours),
        )

    end_of_hour_ts = datetime(2020, 3, 6, 12, 59, 59)
    later_ts = datetime(2020, 3, 9, 12, 59, 58)
    accepted_rows = [
        make_delayed_visit(end_of_hour_ts, 0),
        make_delayed_visit(later_ts, 0),
        make_delayed_visit(end_of_hour_ts, 72),
    ]
    quarantined_rows = [
        make_delayed_visit(end_of_hour_ts, 72.001),
        make_delayed_visit(later_ts, -0.001),
        visit("U1", "P1", "unknown"),
    ]
    replay = Replay.of_visits(visits(*accepted_rows, *quarantined_rows), waves=6)
    job = HourlySales(places(place("P1", "Grill")), str(tmp_path), late_hours=72)
    replay.run(job.writers(replay.stream))
    assert_rows_equal(
        job.read(),
        [
            ("Grill", datetime(2020, 3, 6, 12), 2, 2.0),
            ("Grill", datetime(2020, 3, 9, 12), 1, 1.0),
        ],
    )
    assert_rows_equal(job.read_set_aside(), visits(*quarantined_rows))


def test_hourly_sales_count_out_of_order_loads_exactly_once(spark, tmp_path):
    job = HourlySales(places(place("P1", "Grill")), str(tmp_path))
    days = (24, 25, 18)
    for day in (*days, 18):
        timestamps = [f"2020-05-{day} 12:30:00", "unknown"]
        job.add(
            visits(
                *(
                    visit(
                        "U1",
                        "P1",
                        visit_ts,
                        2,
                        dw_created_ts=make_delivery_timestamp(day + 1),
                    )
                    for visit_ts in timestamps
                )
            ),
            f"load-{day}",
        )
    assert_rows_equal(
        job.read(), [("Grill", datetime(2020, 5, day, 12), 1, 2.0) for day in days]
    )
    assert_rows_equal(
        job.read_set_aside().select("dw_created_ts"),
        [(make_delivery_timestamp(day + 1),) for day in days],
    )


def test_results_are_independent_of_batch_boundaries_and_order(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    reference_sql_by_job = {
        VisitGaps(spark, str(tmp_path / "gaps")): duckdb_sql.MEAN_AND_LONGEST_GAPS,
        SalesLeaderboard(
            tables.places, str(tmp_path / "board"), n=3
        ): duckdb_sql.DAILY_TOP_PLACES,
        HourlySales(
            tables.places, str(tmp_path / "hours")
        ): duckdb_sql.HOURLY_CUISINE_SALES,
    }
    for job, sql in reference_sql_by_job.items():
        for batch_id, batch_df in enumerate(
            tables.visits.randomSplit([1.0, 5.0, 2.0], seed=1)
        ):
            job.add(batch_df, f"part-{batch_id}")
        assert_matches_sql(job.read(), awkward_dir, sql)
