"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.loads.queries import flatten_user_visits
from dinemart.loads.rehearsal import sandbox_with
from dinemart.operators import joins
from dinemart.operators.upsert import upsert
from dinemart.registry import discover_queries
from dinemart.schemas import TABLE_SCHEMAS
from dinemart.sources.partitioned import PartitionedTable
from dinemart.sources.tables import Tables
from tests.compare import assert_rows_equal

QUERIES = discover_queries()
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("plans", "recommend", "sql")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def warehouse_dir(spark, awkward_dir) -> str:
    return str(sandbox_with(Tables(spark, awkward_dir), *TABLE_SCHEMAS).root)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_places_by_sales", "placeid:string,salesamount:float"),
        ("sql_nth_place_by_sales", "placeid:string,salesamount:float"),
        ("mean_visit_gap_hours", "userid:string,visitdate:string"),
        ("sql_mean_visit_gap_hours", "userid:string,visitdate:string"),
    ],
)
def test_date_range_query_prunes_partitions_and_columns(
    spark, warehouse_dir, plan_of, name, columns
):
    plan = plan_of(QUERIES[name](spark, warehouse_dir))
    assert re.search(r"PartitionFilters: .*visitdt#\d+ <?= 2020-05-10", plan)
    assert f"ReadSchema: struct<{columns}>" in plan


@pytest.mark.parametrize(
    ("name", "cut"),
    [
        ("top_places_by_sales", "row_number(), 3, Partial"),
        ("nth_place_by_sales", "row_number(), 3, Partial"),
        ("sql_top_places_by_sales", "row_number(), 3, Partial"),
        ("sql_recommend_places", "TakeOrderedAndProject"),
        ("recommend_places", "TakeOrderedAndProject"),
    ],
)
def test_top_k_limit_is_applied_before_shuffle(
    spark, warehouse_dir, as_if_large, plan_of, name, cut
):
    assert cut in plan_of(QUERIES[name](spark, warehouse_dir))


def test_sql_top_k_stays_distributed_for_large_limits(
    spark, warehouse_dir, as_if_large, plan_of
):
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["sql_recommend_places"](spark, warehouse_dir, n=1001)
    )
    at_threshold_df, above_threshold_df = (
        QUERIES["sql_top_places_by_sales"](spark, warehouse_dir, n=n)
        for n in (1000, 1001)
    )
    salted_pattern = r"hashpartitioning\(cuisine#\d+, _w\d"
    assert re.search(salted_pattern, plan_of(above_threshold_df)) and not re.search(
        salted_pattern, plan_of(at_threshold_df)
    )
    assert_rows_equal(above_threshold_df, at_threshold_df)


@pytest.mark.parametrize("dialect", ["", "sql_"])
@pytest.mark.parametrize("name", ["recommend_places", "recommend_unvisited_places"])
def test_ratings_are_filtered_to_candidates_before_aggregation(
    spark, warehouse_dir, as_if_large, capsys, dialect, name
):
    QUERIES[dialect + name](spark, warehouse_dir).explain()
    agg_input_plan = (
        capsys.readouterr().out.partition("partial_sum(")[2].partition("FileScan")[0]
    )
    assert (
        re.search("BroadcastHashJoin .*LeftSemi", agg_input_plan)
        and "Exchange" not in agg_input_plan
    )


@pytest.mark.parametrize("name", ["recommend_places", "sql_recommend_places"])
def test_visits_are_aggregated_before_shuffle_when_candidates_exceed_broadcast_limit(
    spark, warehouse_dir, as_if_large, capsys, monkeypatch, name
):
    monkeypatch.setattr(joins, "is_small", lambda *args: False)
    QUERIES[name](spark, warehouse_dir).explain()
    agg_input_plan = (
        capsys.readouterr().out.partition("partial_sum(")[2].partition("FileScan")[0]
    )
    assert agg_input_plan and not re.search("Join|Exchange", agg_input_plan)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_and_nested_loop_joins(
    spark, awkward_dir, plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(QUERIES[name](spark, awkward_dir))
    )


def test_batch_reads_only_affected_partitions(spark, tmp_path, plan_of):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, day date", "day")
    days_df = spark.range(3).withColumn(
        "day", F.date_from_unix_date(F.col("id").cast("int"))
    )
    table.append(days_df, "all")
    assert re.search(
        r"PartitionFilters: .*1970-01-02",
        plan_of(table.read_partitions_of(days_df.filter("id = 1"))),
    )


def test_json_is_parsed_once_per_line(spark, awkward_dir, plan_of):
    assert plan_of(flatten_user_visits(spark, awkward_dir)).count("from_json(") == 1


def test_upsert_broadcasts_small_batch_without_shuffling_target(
    spark, as_if_large, plan_of
):
    plan = plan_of(upsert(spark.range(1000), spark.range(5), ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_dataframe_above_size_limit_is_not_broadcast(spark, as_if_large, plan_of):
    joined_df = spark.range(9).join(
        joins.broadcast_if_small(spark.range(1000), limit_bytes=1000), "id"
    )
    assert "Broadcast" not in plan_of(joined_df)


def test_skew_join_splits_hot_key_with_aggregated_lookup(
    spark, as_if_large, set_conf, plan_of
):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    joined_df = joins.skew_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).agg(F.sum(F.col("id") + F.col("count")))
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
