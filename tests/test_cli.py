"""End-to-end CLI tests, from file ingestion to query results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from dinemart.cli import main
from dinemart.loads.summary import DailySales
from dinemart.registry import discover_queries
from dinemart.schemas import VISIT_LIST_FIELD
from dinemart.sources.versioned import VersionedTable
from tests.awkward_data import write_tables
from tests.compare import assert_rows_equal
from tests.rows import NOON, write_delivery, make_delivery_timestamp, place

SAMPLE_VISIT = {
    "placeID": "P1",
    "restRating": 4,
    "salesAmount": 12.5,
    "visitDate": NOON,
}


def test_cli_end_to_end(spark, tmp_path, capsys):
    places_dir, users_dir, warehouse_dir = (
        str(tmp_path / name) for name in ("places", "users", "warehouse")
    )
    write_delivery(
        tmp_path / "places", 19, {"placeId": "P1", "servedCuisines": ["Grill"]}
    )
    write_delivery(
        tmp_path / "users",
        19,
        {"userID": "1042", "favCuisine": ["Grill"], VISIT_LIST_FIELD: [SAMPLE_VISIT]},
        "[]",
    )
    warehouse_args = ["--warehouse", warehouse_dir, "--database", "from_files"]

    def run_and_read_output(*command: str):
        output_dir = str(tmp_path / f"answer-{len(list(tmp_path.iterdir()))}")
        main([*command, "--data", warehouse_dir, "--output", output_dir])
        return spark.read.parquet(output_dir)

    main(["create", *warehouse_args])
    main(["load-places", places_dir, *warehouse_args])
    for load_command in (
        ["load-users"],
        ["load-users-evolving"],
        ["load-user-deliveries"],
        ["follow", "users"],
    ):
        main([*load_command, users_dir, *warehouse_args])
    large_sales_count_df = run_and_read_output(
        "sql",
        "SELECT count(*) FROM visit_fact WHERE salesamount > :least",
        "--set",
        "least=10",
    )
    assert_rows_equal(large_sales_count_df, [(4,)])
    assert_rows_equal(
        run_and_read_output("check-deliveries", users_dir),
        [(make_delivery_timestamp(19), 1, 4, 0, 3)],
    )

    main(["compact", *warehouse_args])
    main(["remove-copies", *warehouse_args])
    main(["refresh-place-ratings", *warehouse_args])
    summary_args = [
        "--set",
        "userid=1042",
        "--set",
        f"ratings_dir={warehouse_dir}/place_ratings",
    ]
    assert_rows_equal(
        run_and_read_output("query", "recommend_places", *summary_args),
        [("P1", 4.0, 1)],
    )
    main(["refresh-daily-sales", *warehouse_args])
    assert (
        DailySales(spark, f"{warehouse_dir}/daily_place_sales")
        .read()
        .first()
        .total_sales
        == 12.5
    )
    assert_rows_equal(
        run_and_read_output(
            "query", "recommend_places", "--set", "userid=1042", "--set", "n=1"
        ),
        [("P1", 4.0, 1)],
    )
    assert_rows_equal(
        run_and_read_output("report", "--user", "1042", "-n", "1"),
        [
            (1, "Grill", "P1", 12.5, 1),
            (2, "Grill", "P1", 12.5, 1),
            (3, "1042", None, -9994.0, None),
            (4, "1042", "P1", 4.0, 1),
        ],
    )

    main(["set-aside", "users", users_dir, "--table", str(tmp_path / "quarantine")])
    assert (
        VersionedTable(spark, str(tmp_path / "quarantine")).read().first().reason
        == "not_object"
    )

    main(
        [
            "purge",
            *warehouse_args,
            "--cutoff",
            "2020-06-01",
            "--into",
            str(tmp_path / "purged"),
        ]
    )
    assert_rows_equal(
        spark.table("from_files_purged.visit_fact").select("userid", "salesamount"),
        [(None, 12.5)],
    )

    main(["query", "top_places_by_sales", "--data", warehouse_dir])
    assert "Grill" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("distinct-visits", ("U1", "P1", datetime.fromisoformat(NOON), "4", 12.5)),
        ("visit-gaps", ("U1", date(2020, 5, 10), 2, 0.0, 0)),
        ("leaderboard", (date(2020, 5, 10), "Grill", "P1", 25.0, 1)),
        ("hourly-sales", ("Grill", datetime.fromisoformat(NOON), 2, 25.0)),
        ("top-rated", ("Grill", "P1", 4.0, 2, 1)),
    ],
)
def test_watch_processes_all_delivered_files(spark, tmp_path, kind, expected):
    data_dir = write_tables(tmp_path, {"place_dim": [place("P1", "Grill")]})
    input_dir, table_dir, output_dir = (
        str(tmp_path / name) for name in ("inbox", "table", "output")
    )
    for day in (11, 12):
        write_delivery(
            tmp_path / "inbox", day, {"userID": "U1", VISIT_LIST_FIELD: [SAMPLE_VISIT]}
        )
    main(
        [
            "watch",
            kind,
            input_dir,
            "--data",
            data_dir,
            "--table",
            table_dir,
            "--max-files",
            "1",
            "--output",
            output_dir,
        ]
    )
    assert_rows_equal(spark.read.parquet(output_dir), [expected])


@pytest.mark.parametrize("command", ["load-places", "load-users"])
@pytest.mark.parametrize("paths", [[], ["one", "two"]])
def test_load_requires_exactly_one_input_path(tmp_path, command, paths):
    with pytest.raises(SystemExit) as exc_info:
        main([command, *paths, "--warehouse", str(tmp_path)])
    assert exc_info.value.code == 2


def test_reports_unknown_query_parameter(tmp_path):
    with pytest.raises(SystemExit, match="no parameter top; it has: start, end, n"):
        main(
            ["query", "top_places_by_sales", "--data", str(tmp_path), "--set", "top=3"]
        )


def test_list_queries_prints_every_query_with_its_docstring(capsys):
    main(["list-queries"])
    listing = capsys.readouterr().out
    assert all(
        f"{name}(" in listing and query.__doc__ in listing
        for name, query in discover_queries().items()
    )
