"""Evaluate models on held-out visits and approximate aggregations against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from dinemart.defaults import TRAINING_CUTOFF
from dinemart.models import demand, duckdb_sql, queries, segments
from dinemart.plans import duckdb_sql as plans_sql
from dinemart.plans.queries import approx_distinct_diners, approx_spend_quantiles
from tests.awkward_data import write_tables
from tests.compare import TABLES, assert_matches_sql, assert_rows_equal, open_in_duckdb
from tests.rows import place, places, user, users, visit, visits

USER_PLACE_KEY = ["userid", "placeid"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, sample_dir) -> bool:
    """Whether model quality can be evaluated. The edge-case tables are random, so they only allow structural checks."""
    return data_dir == sample_dir


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    with open_in_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def split_train_test(
    data_dir: str, condition: str = "true"
) -> tuple[pd.DataFrame, pd.DataFrame]:
    visits_df = query_duckdb(
        data_dir,
        f"SELECT * FROM ({duckdb_sql.VISITS_OF_KNOWN_USERS}) WHERE {condition}",
    )
    is_train = visits_df.visit_time < TRAINING_CUTOFF
    return visits_df[is_train], visits_df[~is_train]


def join_predictions(
    actuals_df: pd.DataFrame, predictions_df: pd.DataFrame, join_keys: list[str]
) -> pd.DataFrame:
    """Join actuals to predictions, asserting one prediction per key and no unmatched keys."""
    joined_df = actuals_df.merge(
        predictions_df,
        on=join_keys,
        how="outer",
        validate="many_to_one",
        indicator=True,
    )
    assert (joined_df["_merge"] == "both").all()
    return joined_df


def test_predicted_ratings_beat_mean_baseline(spark, data_dir, has_signal):
    train_df, test_df = split_train_test(
        data_dir, "at_known_place AND rating IS NOT NULL"
    )
    eval_df = join_predictions(
        test_df, queries.predict_ratings(spark, data_dir).toPandas(), USER_PLACE_KEY
    )
    assert eval_df.predicted_rating.between(1, 5).all()
    if has_signal:
        error = np.linalg.norm(eval_df.rating - eval_df.predicted_rating)
        assert error <= 0.75 * np.linalg.norm(eval_df.rating - train_df.rating.mean())


def test_predicted_spend_beats_median_baseline(spark, data_dir, has_signal):
    train_df, test_df = split_train_test(data_dir, "at_known_place")
    eval_df = join_predictions(
        test_df,
        queries.predict_visit_spend(spark, data_dir).toPandas(),
        [*USER_PLACE_KEY, "visitdate"],
    )
    assert np.isfinite(np.log(eval_df.predicted_amount)).all()
    if has_signal:
        error = np.log(eval_df.predicted_amount / eval_df.amount).abs().mean()
        assert (
            error
            <= 0.55 * np.log(train_df.amount.median() / eval_df.amount).abs().mean()
        )


def test_return_probabilities_meet_auc_and_calibration_thresholds(
    spark, data_dir, has_signal
):
    train_df, test_df = split_train_test(data_dir)
    visit_counts_df = train_df.groupby("userid", as_index=False).size()
    eval_df = join_predictions(
        visit_counts_df,
        queries.predict_diner_return(spark, data_dir).toPandas(),
        ["userid"],
    )
    assert (eval_df.past_visits == eval_df["size"]).all()
    assert eval_df.return_probability.between(0, 1).all()
    if has_signal:
        has_returned = eval_df.userid.isin(
            test_df[test_df.visit_time < "2020-05-18"].userid
        )
        mean_rank = eval_df.return_probability.rank()[has_returned].mean()
        area_under_roc = (mean_rank - (has_returned.sum() + 1) / 2) / (
            ~has_returned
        ).sum()
        assert area_under_roc >= 0.85
        assert eval_df.return_probability.mean() == pytest.approx(
            has_returned.mean(), abs=0.08
        )


def test_learned_recommendations_are_unvisited_and_beat_popularity_baseline(
    spark, data_dir, has_signal
):
    train_df, test_df = split_train_test(data_dir, "at_known_place")
    train_places, test_places = (
        df.groupby("userid").placeid.agg(set).to_dict() for df in (train_df, test_df)
    )
    places_by_popularity = list(
        train_df.groupby("placeid")
        .userid.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recommendations_df = queries.learned_recommendations(spark, data_dir).toPandas()
    recommendations_by_user = dict(
        list(recommendations_df.sort_values("place_rank").groupby("userid"))
    )
    assert recommendations_by_user.keys() == {
        userid
        for userid in train_places
        if len(train_places[userid]) < len(places_by_popularity)
    }

    hits = baseline_hits = 0
    for userid, user_df in recommendations_by_user.items():
        candidates = set(places_by_popularity) - train_places[userid]
        assert list(user_df.place_rank) == list(range(1, min(10, len(candidates)) + 1))
        assert user_df.placeid.is_unique and set(user_df.placeid) <= candidates
        assert (
            np.isfinite(user_df.score).all() and user_df.score.is_monotonic_decreasing
        )
        hits += not test_places.get(userid, set()).isdisjoint(user_df.placeid)
        baseline_hits += not test_places.get(userid, set()).isdisjoint(
            islice(filter(candidates.__contains__, places_by_popularity), 10)
        )
    if has_signal:
        assert hits >= 1.5 * baseline_hits


def test_forecast_beats_mean_baseline(spark, data_dir, has_signal):
    daily_visits_df = query_duckdb(data_dir, duckdb_sql.DAILY_CUISINE_VISITS)
    visit_days = daily_visits_df.visit_day.astype(str)
    forecast_df = queries.forecast_cuisine_visits(spark, data_dir).toPandas()
    forecast_days = [f"2020-05-{day}" for day in range(11, 18)]
    expected = [
        (cuisine, day)
        for cuisine in set(daily_visits_df[visit_days < forecast_days[0]].cuisine)
        for day in forecast_days
    ]
    assert_rows_equal(
        zip(forecast_df.cuisine, forecast_df.visit_day.astype(str)), expected
    )

    baseline = (
        daily_visits_df[visit_days.between("2020-04-13", "2020-05-10")]
        .groupby("cuisine")
        .visits.sum()
        / 28
    )
    assert list(forecast_df.flat_visits) == pytest.approx(
        list(forecast_df.cuisine.map(baseline).fillna(0))
    )
    assert (forecast_df.predicted_visits >= 0).all()
    if has_signal:
        actual_visits = forecast_df.merge(daily_visits_df, how="left").visits.fillna(0)
        assert (forecast_df.predicted_visits - actual_visits).abs().sum() <= 0.75 * (
            forecast_df.flat_visits - actual_visits
        ).abs().sum()


def test_forecast_uses_full_history_and_favours_recent_days(spark):
    def run_forecast(daily_counts: dict[str, int]) -> list[float]:
        visits_df = visits(
            *(
                visit("U1", "P1", f"{day} 12:00:00")
                for day, count in daily_counts.items()
                for _ in range(count)
            )
        )
        forecast_df = demand.forecast_weekly_visits(
            places(place("P1", "Grill")), visits_df, "2020-05-11"
        ).orderBy("visit_day")
        return [row.predicted_visits for row in forecast_df.collect()]

    old_monday_counts = {"2019-01-07": 5, "2020-02-03": 5, "2020-03-02": 5}
    assert run_forecast(old_monday_counts) == pytest.approx([5, 0, 0, 0, 0, 0, 0])
    assert run_forecast({**old_monday_counts, "2020-05-04": 9}) == pytest.approx(
        [9, 0, 0, 0, 0, 0, 0]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_ratings,
        queries.predict_visit_spend,
        queries.predict_diner_return,
        queries.learned_recommendations,
    ],
)
def test_no_data_leakage_from_held_out_visits(spark, awkward_dir, tmp_path, query):
    tables = {
        name: pq.read_table(Path(awkward_dir, f"{name}.parquet")).to_pylist()
        for name in TABLES
    }
    four_star_visits = [row for row in tables["visit_fact"] if row["restrating"] == "4"]
    held_out_visits = [
        row for row in four_star_visits if (row["visitdate"] or "") >= TRAINING_CUTOFF
    ]
    tables["visit_fact"] += [
        {**row, "restrating": "1", "salesamount": 999.0} for row in held_out_visits * 5
    ]
    assert_rows_equal(
        query(spark, write_tables(tmp_path, tables)), query(spark, awkward_dir)
    )


def test_clusters_are_compact_and_converged(spark, data_dir, has_signal):
    result_df = queries.cluster_diners(spark, data_dir)
    assert_matches_sql(result_df.drop("segment"), data_dir, duckdb_sql.DINER_HABITS)
    if has_signal:
        diners_df = result_df.toPandas()
        features = np.column_stack(
            [
                np.log(diners_df.visits),
                np.log(diners_df.mean_amount),
                diners_df.mean_rating,
            ]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(diners_df.segment) == set(range(5))
        centroids = np.array(
            [
                features[diners_df.segment == segment].mean(axis=0)
                for segment in range(5)
            ]
        )
        assert ((features - centroids[diners_df.segment]) ** 2).sum() <= 0.5 * (
            features**2
        ).sum()
        assert (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == diners_df.segment
        ).mean() >= 0.97


def test_identical_diners_form_one_segment(spark):
    visits_df = visits(
        *(visit(userid, "P1", amount=20.2, rating="4") for userid in "abc")
    )
    assert (
        segments.segment_diners(users(*map(user, "abc")), visits_df, 5)
        .select("segment")
        .distinct()
        .count()
        == 1
    )


def test_approx_distinct_diners_is_within_tolerance(spark, data_dir):
    exact_df = query_duckdb(data_dir, plans_sql.EXACT_DISTINCT_DINERS).rename(
        columns={"diners": "exact"}
    )
    eval_df = join_predictions(
        exact_df,
        approx_distinct_diners(spark, data_dir).toPandas(),
        ["cuisine", "period"],
    )
    assert ((eval_df.diners - eval_df.exact).abs() <= 0.03 * eval_df.exact).all()


def test_approx_spend_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    bills_by_cuisine = dict(query_duckdb(data_dir, plans_sql.SORTED_BILLS).values)
    rows = approx_spend_quantiles(spark, data_dir).collect()
    assert {row.cuisine: row.bills for row in rows} == {
        cuisine: len(values) for cuisine, values in bills_by_cuisine.items()
    }
    for row in rows:
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in bills_by_cuisine[row.cuisine]
            assert (
                bisect_left(bills_by_cuisine[row.cuisine], value)
                <= (quantile + 0.001) * row.bills + 1
            )
            assert (
                bisect_right(bills_by_cuisine[row.cuisine], value)
                >= (quantile - 0.001) * row.bills - 1
            )
