"""Tests for the five core queries on hand-written rows, covering ties, nulls, empty groups and all options."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from dinemart.plans import gaps, sales
from dinemart.recommend import favourites
from dinemart.registry import discover_queries
from dinemart.sources.tables import Tables
from dinemart.sql import queries as sql
from tests.awkward_data import write_tables
from tests.compare import assert_rows_equal
from tests.rows import place, places, user, users, visit, visits

pytestmark = pytest.mark.usefixtures("spark")

PERIOD = ("2020-05-09", "2020-05-10")
EMPTY_SOUP_ROW = ("Soup", None, None, None)


@pytest.fixture
def tied():
    grill_rows = [
        place("P1", "Grill", "Grill"),
        place("P2", "Grill"),
        place("P3", "Grill", None),
    ]
    visit_rows = [
        visit("U1", placeid, amount=amount)
        for placeid, amount in [("P2", 100), ("P1", 100), ("P3", 50)]
    ]
    return places(*grill_rows, place("P4", "Soup")), visits(*visit_rows)


def test_ranking_breaks_ties_by_smaller_id_and_keeps_empty_cuisines(tied):
    assert_rows_equal(
        sales.top_places(*tied, *PERIOD, 2),
        [("Grill", "P1", 100.0, 1), ("Grill", "P2", 100.0, 2), EMPTY_SOUP_ROW],
    )
    assert_rows_equal(
        sales.nth_place(*tied, *PERIOD, 2), [("Grill", "P2", 100.0, 2), EMPTY_SOUP_ROW]
    )


def test_shared_ranks_keep_every_tied_place(tied):
    options = {"ties": "shared", "keep_empty": False}
    assert_rows_equal(
        sales.top_places(*tied, *PERIOD, 1, **options),
        [("Grill", "P1", 100.0, 1), ("Grill", "P2", 100.0, 1)],
    )
    assert_rows_equal(
        sales.nth_place(*tied, *PERIOD, 2, **options), [("Grill", "P3", 50.0, 2)]
    )


def test_out_of_range_rank_returns_nulls(tied):
    assert_rows_equal(
        sales.nth_place(*tied, *PERIOD, 4),
        [("Grill", None, None, None), EMPTY_SOUP_ROW],
    )


def test_rejects_unknown_tie_strategy(tied):
    with pytest.raises(ValueError, match="ties"):
        sales.top_places(*tied, *PERIOD, 2, ties="random")


def test_date_range_is_inclusive_and_sales_count_for_each_cuisine():
    timestamps = [
        "2020-05-08 23:59:59",
        "2020-05-09 00:00:00",
        "2020-05-10 23:59:59",
        "2020-05-11 00:00:00",
    ]
    visits_df = visits(
        *(
            visit("U1", "P1", visit_ts, 10**index)
            for index, visit_ts in enumerate(timestamps)
        )
    )
    top_df = sales.top_places(places(place("P1", "A", "B")), visits_df, *PERIOD, 1)
    assert_rows_equal(top_df, [("A", "P1", 110.0, 1), ("B", "P1", 110.0, 1)])


def test_place_without_valid_amounts_ranks_below_negative_sales():
    visits_df = visits(
        visit("U1", "P1", amount=float("nan")), visit("U1", "P2", amount=-5)
    )
    top_df = sales.top_places(
        places(place("P1", "A"), place("P2", "A")), visits_df, *PERIOD, 2
    )
    assert_rows_equal(top_df, [("A", "P2", -5.0, 1), ("A", "P1", None, 2)])


@pytest.mark.parametrize(("round_gaps", "of_short_gaps"), [(True, 0.01), (False, 0.0)])
def test_mean_gaps(round_gaps, of_short_gaps):
    times_by_user = {
        "single": ["10:00:00"],
        "two": ["13:00:00", "10:00:00"],
        "equal": ["10:00:00", "10:00:00"],
        "midnight": ["01:00:00"],
        "short": ["10:00:00", "10:00:18", "10:00:18"],
        "unreadable": ["25:61:00"],
        None: ["10:00:00"],
    }
    rows = [
        visit(userid, None, f"2020-05-10 {time_of_day}")
        for userid, times in times_by_user.items()
        for time_of_day in times
    ]
    visits_df = visits(*rows, visit("midnight", None, "2020-05-09 23:00:00"))
    expected = {
        "single": -9994.0,
        "two": 3.0,
        "equal": 0.0,
        "midnight": -9994.0,
        "short": of_short_gaps,
    }
    assert_rows_equal(
        gaps.compute_mean_gap_hours(visits_df, "2020-05-10", round_gaps=round_gaps),
        expected.items(),
    )


@pytest.fixture
def town():
    return (
        users(
            user("fan", "Grill", "Soup"),
            user("regular", "Soup"),
            user("undecided"),
            user("blank", None, "Grill"),
        ),
        places(
            place("P1", "Grill"),
            place("P2", "Grill"),
            place("P3", "Soup"),
            place("P4"),
            place("unvisited", "Grill"),
        ),
        visits(
            *(visit("other", "P1", rating=rating) for rating in ("4", "5", "x")),
            visit("fan", "P1"),
            visit("other", "P2", rating="?"),
            visit("regular", "P3", rating="5"),
            visit("other", "P4", rating="5"),
        ),
    )


BEST_OVERALL = [("P3", 5.0, 1), ("P1", 4.5, 2), ("P2", None, 3)]


@pytest.mark.parametrize(
    ("userid", "options", "expected"),
    [
        ("fan", {}, [("P1", 4.5, 1), ("P2", None, 2)]),
        ("fan", {"unvisited": True}, [("P2", None, 1)]),
        ("regular", {"unvisited": True}, []),
        ("undecided", {}, BEST_OVERALL),
        ("stranger", {}, BEST_OVERALL),
        ("stranger", {"fallback": False}, []),
        ("other", {"unvisited": True}, [("P3", 5.0, 1)]),
        ("blank", {}, []),
    ],
)
def test_recommendations_for_one_user(town, userid, options, expected):
    assert_rows_equal(
        favourites.recommend_for_user(*town, userid, 5, **options), expected
    )


@pytest.mark.parametrize("unvisited", [False, True])
def test_batch_recommendations_match_per_user_results(town, unvisited):
    userids = [row.userid for row in town[0].collect()]
    expected = [
        (userid, *row)
        for userid in userids
        for row in favourites.recommend_for_user(
            *town, userid, 2, unvisited=unvisited
        ).collect()
    ]
    assert_rows_equal(
        favourites.recommend_for_all_users(*town, 2, unvisited=unvisited), expected
    )


def test_sql_queries_match_dataframe_api_with_same_options(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    input_dfs = (tables.users, tables.places, tables.visits)
    period = ("2020-03-08", "2020-05-03")
    options = {"ties": "shared", "keep_empty": False}
    equivalent_queries = {
        sql.sql_top_places_by_sales: sales.top_places,
        sql.sql_nth_place_by_sales: sales.nth_place,
    }
    for sql_query, df_query in equivalent_queries.items():
        assert_rows_equal(
            sql_query(spark, awkward_dir, *period, 2),
            df_query(*input_dfs[1:], *period, 2, **options),
        )
    assert_rows_equal(
        sql.sql_mean_visit_gap_hours(spark, awkward_dir, "2020-03-08"),
        gaps.compute_mean_gap_hours(tables.visits, "2020-03-08", round_gaps=False),
    )
    for userid in ("U1031", "U1035", "nobody"):
        assert_rows_equal(
            sql.sql_recommend_unvisited_places(spark, awkward_dir, userid, 2),
            favourites.recommend_for_user(
                *input_dfs, userid, 2, unvisited=True, fallback=False
            ),
        )


def test_parameter_binding_prevents_sql_injection(spark, awkward_dir):
    query = "SELECT count(*) FROM user_dim WHERE userid = :who"
    assert_rows_equal(
        sql.sql_adhoc_question(spark, awkward_dir, query, {"who": "U1042"}), [(1,)]
    )
    assert_rows_equal(
        sql.sql_adhoc_question(spark, awkward_dir, query, {"who": "x' OR '1' = '1"}),
        [(0,)],
    )


def test_large_amounts_and_ratings_keep_precision_in_sql_and_dataframe_api(
    spark, tmp_path
):
    rows = [
        ("P1", 2e36, "100000000000000001"),
        ("P1", 1, "-100000000000000000"),
        ("P2", 5, "4.0049999999999999999"),
    ]
    tables = {
        "place_dim": [place("P1", "Grill"), place("P2", "Grill")],
        "user_dim": [user("U1042", "Grill")],
        "visit_fact": [
            visit("U1", placeid, amount=amount, rating=rating)
            for placeid, amount, rating in rows
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    queries = discover_queries()
    for prefix in ("", "sql_"):
        ranking = [("Grill", "P1", float(np.float32(2e36)), 1), ("Grill", "P2", 5.0, 2)]
        assert_rows_equal(
            queries[f"{prefix}top_places_by_sales"](spark, data_dir), ranking
        )
        assert_rows_equal(
            queries[f"{prefix}recommend_places"](spark, data_dir),
            [("P2", 4.0, 1), ("P1", 0.5, 2)],
        )


def test_flags_outliers_only_beyond_threshold_with_nonzero_deviation():
    daily_sales = {
        "varied": [9, 10, 10, 11, 15, 4.99, 10],
        "steady": [10] * 6 + [99],
        "young": [9, 10, 11, 99],
    }
    visit_rows = [
        visit("U1", placeid, f"2020-05-0{day} 12:00:00", amount)
        for placeid, amounts in daily_sales.items()
        for day, amount in enumerate(amounts, start=1)
    ]
    assert_rows_equal(
        sales.detect_sales_outliers(visits(*visit_rows), 7, 5),
        [("varied", date(2020, 5, 6), 1, 4.99, 10.0, 1.0, -5.01)],
    )
