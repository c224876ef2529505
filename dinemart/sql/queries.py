"""Named queries that run the SQL statements against the tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dinemart import defaults
from dinemart.functions.times import as_date
from dinemart.operators.ranking import require_positive
from dinemart.plans.gaps import SINGLE_VISIT_SENTINEL
from dinemart.recommend.favourites import get_user_candidates
from dinemart.recommend.ratings import get_candidate_ratings
from dinemart.sources.tables import Tables
from dinemart.sql.views import run_sql, statement


def sql_top_places_by_sales(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.SALES_START,
    end: str = defaults.SALES_END,
    n: int = 3,
) -> DataFrame:
    """Return the places with the `n` highest sales totals per cuisine in a date range, including ties."""
    parameters = {
        **_date_range_params(start, end),
        "first_rank": 1,
        "last_rank": require_positive(n),
    }
    return run_sql(
        Tables(spark, data_dir), statement("places_by_sales_rank"), parameters
    )


def sql_nth_place_by_sales(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.SALES_START,
    end: str = defaults.SALES_END,
    n: int = 10,
) -> DataFrame:
    """Return all places with the `n`th highest sales total per cuisine in a date range."""
    parameters = {
        **_date_range_params(start, end),
        "first_rank": n,
        "last_rank": require_positive(n),
    }
    return run_sql(
        Tables(spark, data_dir), statement("places_by_sales_rank"), parameters
    )


def sql_mean_visit_gap_hours(
    spark: SparkSession, data_dir: str, day: str = defaults.VISIT_DAY
) -> DataFrame:
    """Return the mean hours between each user's visits on `day`, rounding only the mean."""
    parameters = {
        "day": as_date(day).isoformat(),
        "single_visit": SINGLE_VISIT_SENTINEL,
    }
    return run_sql(Tables(spark, data_dir), statement("mean_visit_gap"), parameters)


def sql_recommend_places(
    spark: SparkSession, data_dir: str, userid: str = defaults.USER, n: int = 10
) -> DataFrame:
    """Return the top-rated places serving a user's favourite cuisine, or no rows if the user has no favourite."""
    return _query_top_rated(Tables(spark, data_dir), userid, n, unvisited=False)


def sql_recommend_unvisited_places(
    spark: SparkSession,
    data_dir: str,
    userid: str = defaults.USER,
    n: int = 10,
) -> DataFrame:
    """Return the top-rated places serving a user's favourite cuisine, excluding places the user has visited."""
    return _query_top_rated(Tables(spark, data_dir), userid, n, unvisited=True)


def sql_adhoc_question(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL statement against the views. Defaults to sales by cuisine and budget."""
    if text is None:
        text = statement("cuisine_sales_by_budget")
        parameters = {
            **_date_range_params(defaults.SALES_START, defaults.SALES_END),
            "min_visits": 1,
            **(parameters or {}),
        }
    return run_sql(Tables(spark, data_dir), text, parameters)


def _query_top_rated(tables: Tables, userid: str, n: int, unvisited: bool) -> DataFrame:
    """Query top-rated places, prefiltering ratings to the candidates since Spark does not push the join into the view."""
    ratings_df = get_candidate_ratings(
        get_user_candidates(tables.users, tables.places, userid, fallback=False),
        tables.visits,
    )
    parameters = {"userid": userid, "n": require_positive(n), "unvisited": unvisited}
    return run_sql(
        tables, statement("best_rated_for_user"), parameters, place_ratings=ratings_df
    )


def _date_range_params(start: str, end: str) -> dict[str, str]:
    return {"start": as_date(start).isoformat(), "end": as_date(end).isoformat()}
