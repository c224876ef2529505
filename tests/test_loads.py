"""Tests for batch loads using generated input files. Malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dinemart.functions.money import finite_or_null
from dinemart.loads import batch, evolving, export
from dinemart.loads.duckdb_sql import EXPORTED_DOCUMENTS
from dinemart.loads.queries import export_user_documents
from dinemart.schemas import (
    ARCHIVE_SCHEMA,
    PLACE_DIM,
    TABLE_SCHEMAS,
    USER_FEED,
    VISIT_LIST_FIELD,
)
from dinemart.sources.deliveries import read_lines, restore_deliveries, get_session_time
from dinemart.sources.feeds import parse_valid_documents, get_rejected_lines
from dinemart.sources.tables import Tables
from dinemart.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.rows import (
    NOON,
    STORED_AT,
    write_delivery,
    make_df,
    make_delivery_timestamp,
    place,
    places,
    user,
    make_user_document,
    users,
    visit,
    visits,
)
from tests.storage import list_files, reopen_warehouse
from tests.traffic import stages_run


def select_cuisines(warehouse: Warehouse):
    return warehouse.places.select("placeid", "servedcuisines", "dw_created_ts")


def test_place_load_upserts_and_is_idempotent(warehouse, tmp_path):
    warehouse.replace_dimension(
        PLACE_DIM, places(place("kept", "Old"), place("replaced", "Old"))
    )
    write_delivery(
        tmp_path,
        20,
        {"placeId": "new", "servedCuisines": ["B", None, "B"]},
        {"servedCuisines": ["keyless"]},
        "{",
    )
    write_delivery(
        tmp_path,
        1,
        {"placeId": "replaced"},
        {"placeId": "new", "servedCuisines": ["A"]},
    )
    expected = [
        ("kept", ["Old"], STORED_AT),
        ("replaced", None, make_delivery_timestamp(1)),
        ("new", ["B", None, "B"], make_delivery_timestamp(20)),
    ]
    for _ in range(2):
        batch.load_place_files(warehouse, str(tmp_path))
        assert_rows_equal(select_cuisines(warehouse), expected)
    assert warehouse.dimension_files(PLACE_DIM).schema == TABLE_SCHEMAS[PLACE_DIM]


def test_deduplication_keeps_last_line_across_file_splits(
    warehouse, tmp_path, set_conf
):
    set_conf({"spark.sql.files.maxPartitionBytes": "4000"})
    lines = [{"placeId": f"P{i % 2}", "servedCuisines": [str(i)]} for i in range(1000)]
    write_delivery(tmp_path, 19, *lines, name="a.json")
    write_delivery(
        tmp_path, 19, {"placeId": "P0", "servedCuisines": ["next file"]}, name="b.json"
    )
    batch.load_place_files(warehouse, str(tmp_path))
    assert_rows_equal(
        select_cuisines(warehouse),
        [
            ("P0", ["next file"], make_delivery_timestamp(19)),
            ("P1", ["999"], make_delivery_timestamp(19)),
        ],
    )


def test_file_outside_delivery_uses_loaded_at_or_current_time(
    spark, warehouse, tmp_path
):
    path = tmp_path / "places.json.gz"
    path.write_bytes(gzip.compress(b'{"placeId": "P1"}\r\n'))
    batch.load_place_files(warehouse, str(path), loaded_at="2020-03-08 02:30:00")
    assert warehouse.places.first().dw_created_ts == datetime(2020, 3, 8, 2, 30)

    start_time = get_session_time(spark)
    batch.load_place_files(warehouse, str(path))
    assert (
        start_time <= warehouse.places.first().dw_created_ts <= get_session_time(spark)
    )


def test_multiline_json_array_loads_each_element_as_a_record(warehouse, tmp_path):
    escaped_document = {"placeId": "P1", "servedCuisines": ['é "q"\n']}
    elements = [
        {"placeId": "P1"},
        escaped_document,
        {"placeId": "P2", "openHours": 1},
        None,
    ]
    write_delivery(tmp_path, 19, json.dumps(elements, indent=2), name="array.json")
    write_delivery(
        tmp_path, 19, json.dumps({"placeId": "P3"}, indent=2), name="object.json"
    )
    assert batch.load_place_files(warehouse, str(tmp_path), multiline=True) == (3, 2)
    assert_rows_equal(
        select_cuisines(warehouse),
        [
            ("P1", ['é "q"\n'], make_delivery_timestamp(19)),
            ("P3", None, make_delivery_timestamp(19)),
        ],
    )


def test_truncated_json_array_raises_with_file_name(warehouse, tmp_path):
    valid_json = json.dumps([{"placeId": f"P{i}"} for i in range(100)], indent=2)
    write_delivery(tmp_path, 19, valid_json, name="whole.json")
    write_delivery(tmp_path, 19, valid_json[:-5], name="cut.json")
    with pytest.raises(Exception, match="cut.json is not one whole JSON array"):
        batch.load_place_files(warehouse, str(tmp_path), multiline=True)
    assert warehouse.places.isEmpty()


@pytest.mark.parametrize("multiline", [False, True])
def test_unquoted_numbers_keep_original_formatting(warehouse, tmp_path, multiline):
    line = f'{{"userID": 1e0, "height": 1.70, "{VISIT_LIST_FIELD}": [{{"restRating": 4.50, "salesAmount": 12.50}}]}}'
    write_delivery(tmp_path, 19, f"[{line}]" if multiline else line)
    batch.load_user_files(warehouse, str(tmp_path), multiline=multiline)
    assert_rows_equal(warehouse.users.select("userid", "height"), [("1e0", "1.70")])
    assert_rows_equal(
        warehouse.visits.select("restrating", "salesamount"), [("4.50", 12.5)]
    )


@pytest.mark.parametrize("longer", ["2020-05-19", "2020-05-20"])
def test_later_path_takes_precedence_for_identical_file_names(
    warehouse, tmp_path, longer
):
    for day in ("2020-05-19", "2020-05-20"):
        document = {
            "placeId": "P1",
            "servedCuisines": [day],
            "note": "x" * 500 * (day == longer),
        }
        (tmp_path / day).mkdir()
        (tmp_path / day / "places.json").write_text(json.dumps(document))
    batch.load_place_files(
        warehouse, str(tmp_path), loaded_at=make_delivery_timestamp(21)
    )
    assert_rows_equal(
        select_cuisines(warehouse),
        [("P1", ["2020-05-20"], make_delivery_timestamp(21))],
    )


@pytest.mark.parametrize(
    "load",
    [batch.load_place_files, batch.load_user_files, evolving.load_user_files_evolving],
)
def test_input_without_valid_lines_writes_nothing(warehouse, tmp_path, load):
    files_before = list_files(warehouse.root)
    assert load(warehouse, str(tmp_path)) == (0, 0)
    assert load(warehouse, str(write_delivery(tmp_path, 19, "", "[]", "{}"))) == (0, 3)
    assert list_files(warehouse.root) == files_before


def test_load_rejects_multiple_paths(warehouse, tmp_path):
    with pytest.raises(TypeError, match="exactly one"):
        batch.load_user_files(warehouse, [str(tmp_path), str(tmp_path)])


@pytest.mark.parametrize(
    ("only_new_visits", "counts"), [(False, [4, 8]), (True, [3, 3])]
)
def test_reloading_user_files_appends_or_deduplicates_visits(
    warehouse, tmp_path, only_new_visits, counts
):
    user_visits = [("P1", NOON), ("P1", NOON), ("P1", "10/05/2020 13:05:00")]
    write_delivery(
        tmp_path,
        19,
        make_user_document("U1", *user_visits),
        {"userID": "U2", VISIT_LIST_FIELD: [None]},
        {"userID": "U3"},
    )
    for expected_count in counts:
        batch.load_user_files(warehouse, str(tmp_path), only_new_visits=only_new_visits)
        assert (warehouse.visits.count(), warehouse.users.count()) == (
            expected_count,
            3,
        )
    assert_rows_equal(
        warehouse.visits.select("visitdt").distinct(),
        [("2020-05-10",), ("10/05/2020",), (None,)],
    )


def test_every_line_is_either_accepted_or_rejected(spark, awkward_dir):
    lines_df = Tables(spark, awkward_dir).archive(USER_FEED)
    accepted_df = parse_valid_documents(lines_df, USER_FEED)
    rejected_df = get_rejected_lines(lines_df, USER_FEED)
    assert_rows_equal(
        accepted_df.select("line_id").union(rejected_df.select("line_id")),
        lines_df.select("line_id"),
    )
    assert {row.reason for row in rejected_df.collect()} == {
        "blank",
        "not_object",
        "wrong_type",
        "missing_key",
    }


def test_restored_lines_with_bom_or_newline_validate_like_archived_lines(
    spark, tmp_path
):
    archive_df = make_df(
        [
            (1, make_delivery_timestamp(19), '\ufeff{"userID": "U1"}'),
            (2, make_delivery_timestamp(19), '{"userID":\n"U2"}'),
        ],
        ARCHIVE_SCHEMA,
    )
    restored_df = read_lines(
        spark, restore_deliveries(archive_df, str(tmp_path / "files"))
    )
    for lines_df in (archive_df, restored_df):
        assert_rows_equal(
            parse_valid_documents(lines_df, USER_FEED).select("userid"), [("U2",)]
        )


def test_schema_evolution_handles_special_field_names_and_numeric_overflow(
    warehouse, tmp_path
):
    line = '{"userID": "U1", "": 1, "a.b`c": 2, "json_line": 3, "select": 4, "huge": 1e999}'
    evolving.load_user_files_evolving(
        warehouse, str(write_delivery(tmp_path, 19, line))
    )
    assert_rows_equal(
        warehouse.users.select("extra_", "a_b_c", "json_line", "select", "huge"),
        [(1, 2, 3, 4, None)],
    )


def test_schema_evolution_handles_many_new_fields(warehouse, tmp_path):
    fields = {f"field{i}": i for i in range(501)}
    evolving.load_user_files_evolving(
        warehouse, str(write_delivery(tmp_path, 19, make_user_document("U1", **fields)))
    )
    assert warehouse.users.select(*fields).first().asDict() == fields


def test_schema_evolution_adds_typed_columns_that_persist_across_loads(
    warehouse, tmp_path
):
    batch.load_user_files(
        warehouse,
        str(write_delivery(tmp_path, 18, make_user_document("old", ("P1", NOON)))),
    )
    first_document = {
        "userID": "U1",
        "loyaltyTier": "gold",
        "points": 1,
        "Budget": True,
        VISIT_LIST_FIELD: [{"partySize": 4}, None],
    }
    second_document = {
        "points": 2.5,
        "LoyaltyTier": 7,
        "home town": {"a": [1]},
        "userID": "U2",
    }
    invalid_document = {"userID": "U3", "favCuisine": "Grill", "neverSeen": 1}
    evolving.load_user_files_evolving(
        warehouse,
        str(
            write_delivery(
                tmp_path, 19, first_document, second_document, invalid_document
            )
        ),
    )

    warehouse = reopen_warehouse(warehouse)
    batch.load_user_files(
        warehouse,
        str(write_delivery(tmp_path, 20, make_user_document("later", ("P1", NOON)))),
    )
    added_columns_df = warehouse.users.drop(
        *TABLE_SCHEMAS[USER_FEED.dimension].names[1:]
    )
    assert dict(added_columns_df.dtypes) == {
        "userid": "string",
        "extra_budget": "boolean",
        "loyaltytier": "string",
        "home_town": "string",
        "points": "double",
    }
    nulls = (None,) * 4
    assert_rows_equal(
        added_columns_df.select(
            "userid", "extra_budget", "loyaltytier", "home_town", "points"
        ),
        [
            ("old", *nulls),
            ("U1", True, "gold", None, 1.0),
            ("U2", None, "7", '{"a":[1]}', 2.5),
            ("later", *nulls),
        ],
    )
    party_sizes_df = warehouse.visits.select("userid", "partysize")
    assert_rows_equal(
        party_sizes_df, [("old", None), ("U1", 4), ("U1", None), ("later", None)]
    )


def test_type_mismatch_in_added_column_fails_before_writing(warehouse, tmp_path):
    evolving.load_user_files_evolving(
        warehouse, str(write_delivery(tmp_path, 19, make_user_document("U1", points=1)))
    )
    files_before = list_files(warehouse.root)
    with pytest.raises(ValueError, match="points is stored as bigint"):
        evolving.load_user_files_evolving(
            warehouse,
            str(write_delivery(tmp_path, 20, make_user_document("U1", points="many"))),
        )
    assert list_files(warehouse.root) == files_before


def test_export_round_trip_preserves_users_and_visits(
    spark, awkward_dir, warehouse, tmp_path
):
    source = Tables(spark, awkward_dir)
    path = str(tmp_path / "export")
    export.export_users(source.users, source.visits, path)
    batch.load_user_files(warehouse, path)

    # The user with an empty ID is exported too, but loads reject empty keys.
    expected_users_df = source.users.filter(F.col("userid") != "")
    expected_visits_df = source.visits.join(
        expected_users_df, "userid", "left_semi"
    ).withColumn("salesamount", finite_or_null())
    assert_rows_equal(
        warehouse.visits.drop("visitdt"), expected_visits_df.drop("visitdt")
    )
    assert_rows_equal(
        warehouse.users.drop("dw_created_ts"), expected_users_df.drop("dw_created_ts")
    )


def test_export_merges_visit_chunks_into_one_document(spark, tmp_path):
    path = str(tmp_path / "export")
    visits_df = visits(
        *[visit("U1", "P1"), visit("unknown", "P1")] * 400, visit("U2", "P2")
    )
    export.export_users(
        users(user("U1"), user("U2"), user("U3")), visits_df, path, piece_visits=100
    )
    expected = [
        ("U1", STORED_AT, 400, ["P1"] * 400),
        ("U2", STORED_AT, 1, ["P2"]),
        ("U3", STORED_AT, 0, []),
    ]
    assert_rows_equal(export.read_export(spark, path).drop("json_line"), expected)


def test_export_shuffle_and_output_are_smaller_than_uncompressed_text(spark, tmp_path):
    # The long profile strings are synthetic test data.
    users_df = users(
        *(
            user(f"U{n}", interest=random.Random(n).randbytes(500).hex())
            for n in range(100)
        )
    )
    visits_df = visits(
        *(
            visit(f"U{n}", "P1", dw_created_ts=make_delivery_timestamp(day))
            for n in range(100)
            for day in range(1, 21)
        )
    )
    with stages_run(spark) as stages:
        export.export_users(users_df, visits_df, str(tmp_path / "packed"))
    export.export_users(
        users_df, visits_df, str(tmp_path / "plain"), compression="none"
    )
    compressed_bytes, uncompressed_bytes = (
        sum(f.stat().st_size for f in tmp_path.glob(f"{name}/*/part-*"))
        for name in ("packed", "plain")
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < uncompressed_bytes / 5
    assert compressed_bytes < uncompressed_bytes * 0.7
    assert_rows_equal(
        export.read_export(spark, str(tmp_path / "packed")),
        export.read_export(spark, str(tmp_path / "plain")),
    )


def test_oversized_export_document_raises_with_user_and_load_time(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "MAX_LIST_BYTES", 10_000)
    with pytest.raises(ValueError, match="U1 loaded at 2020-05-18 02:00:00"):
        export.export_users(
            users(user("U1")),
            visits(*[visit("U1", "P1")] * 400),
            str(tmp_path / "export"),
            100,
        )


def test_export_has_one_document_per_user_and_load(spark, awkward_dir):
    documents_df = export_user_documents(spark, awkward_dir)
    assert_matches_sql(documents_df.drop("json_line"), awkward_dir, EXPORTED_DOCUMENTS)
