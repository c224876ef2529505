"""Tests that job results do not depend on which groups are treated as hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dinemart.operators.hot import apply_by_group_size
from dinemart.plans import gaps
from dinemart.plans.duckdb_sql import DINING_OUTINGS
from dinemart.recommend import neighbours
from dinemart.recommend.duckdb_sql import RECOMMEND_FROM_NEIGHBOURS
from dinemart.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.rows import make_df


def test_routes_rows_by_group_size(spark):
    df = make_df(
        [("a",), ("a",), ("b",), ("b",), ("b",), (None,), (None,), (None,)],
        "key string",
    )
    routed_df = apply_by_group_size(
        df,
        ["key"],
        ordinary=lambda subset_df: subset_df.withColumn("is_hot", F.lit(False)),
        hot=lambda subset_df: subset_df.withColumn("is_hot", F.lit(True)),
        hot_rows=2,
    )
    assert_rows_equal(
        routed_df, [("a", False)] * 2 + [("b", True)] * 3 + [(None, True)] * 3
    )


@pytest.mark.parametrize("hot_rows", [0, 12, 100])
def test_sessionization_matches_sql_across_hot_key_thresholds(
    spark, awkward_dir, hot_rows
):
    assert_matches_sql(
        gaps.sessionize_visits(Tables(spark, awkward_dir).visits, 10_800, hot_rows),
        awkward_dir,
        DINING_OUTINGS,
    )


def test_neighbour_recommendations_match_sql_in_dense_cells(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    recommendations_df = neighbours.recommend_by_neighbour_visits(
        tables.users, tables.places, tables.visits, 1.0, 3, leaf_points=2
    )
    assert_matches_sql(recommendations_df, awkward_dir, RECOMMEND_FROM_NEIGHBOURS)
