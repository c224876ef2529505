"""Compare every deterministic query with its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrame, SparkSession

from dinemart.loads import duckdb_sql as loads_sql
from dinemart.network import duckdb_sql as network_sql
from dinemart.plans import duckdb_sql as plans_sql
from dinemart.registry import discover_queries
from dinemart.session import materialize
from dinemart.sql import duckdb_sql as statements_sql
from dinemart.streaming import duckdb_sql as streaming_sql
from tests.awkward_data import write_tables
from tests.compare import assert_matches_sql

QUERIES = discover_queries()


def _find_reference_sql(query_name: str) -> str | None:
    reference_module = import_module(
        QUERIES[query_name].__module__.replace("queries", "duckdb_sql")
    )
    return getattr(reference_module, query_name.upper(), None)


SQL = {
    **{name: sql for name in QUERIES if (sql := _find_reference_sql(name))},
    "approx_busiest_places": plans_sql.BUSIEST_PLACES,
    "approx_similar_diners": network_sql.SIMILAR_DINERS,
    "sql_top_places_by_sales": statements_sql.TOP_PLACES_WITH_TIES,
    "sql_nth_place_by_sales": statements_sql.NTH_PLACES_WITH_TIES,
    "sql_mean_visit_gap_hours": statements_sql.MEAN_OF_UNROUNDED_GAPS,
    "sql_recommend_places": statements_sql.TOP_RATED_IN_FAVOURITE_CUISINE,
    "sql_recommend_unvisited_places": statements_sql.TOP_UNVISITED_IN_FAVOURITE_CUISINE,
    "sql_adhoc_question": statements_sql.CUISINE_SALES_BY_BUDGET,
    "stream_load_places": loads_sql.LOAD_PLACES,
    "stream_load_users_and_visits": streaming_sql.LOADED_USER_TOTALS,
    "stream_distinct_visits": streaming_sql.DEDUPLICATED_VISITS,
    "stream_visit_gaps": streaming_sql.MEAN_AND_LONGEST_GAPS,
    "stream_top_places_by_sales": streaming_sql.DAILY_TOP_PLACES,
    "stream_hourly_cuisine_sales": streaming_sql.HOURLY_CUISINE_SALES,
    "stream_top_rated_places": streaming_sql.TOP_RATED_PLACES,
}


def _query_results(
    request, spark: SparkSession, data_dir: str
) -> dict[str, Future[DataFrame]]:
    """Run the queries needed by the selected tests, four at a time because small tables leave cores idle."""
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_query(name: str) -> DataFrame:
        return materialize(QUERIES[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_answers(request, spark, sample_dir):
    return _query_results(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_answers(request, spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return _query_results(request, session, awkward_dir)


@pytest.fixture(scope="module")
def empty_answers(request, spark, tmp_path_factory):
    return _query_results(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", SQL)
def test_matches_reference_sql_on_sample_tables(sample_answers, sample_dir, name):
    assert_matches_sql(sample_answers[name].result(), sample_dir, SQL[name])


@pytest.mark.parametrize("name", SQL)
def test_matches_reference_sql_on_edge_case_tables_without_auto_broadcast(
    awkward_answers, awkward_dir, name
):
    assert_matches_sql(awkward_answers[name].result(), awkward_dir, SQL[name])


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_answers, name):
    rows = empty_answers[name].result().collect()
    if name in ("create_star_schema", "load_users_evolving_schema"):
        assert {row.row_count for row in rows} == {0}
    else:
        assert rows == []
