"""Tests for session configuration, the shared checkpoint directory and concurrent jobs."""

from __future__ import annotations

from threading import Barrier

import pytest

from dinemart.session import (
    SQL_DEFAULTS,
    apply_defaults,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from tests.storage import list_files


def test_defaults_do_not_override_caller_config(spark, set_conf):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(conf_key) == SQL_DEFAULTS[conf_key]
    set_conf({conf_key: "false"})
    assert apply_defaults(spark).conf.get(conf_key) == "false"


def test_defaults_exclude_small_table_tuning():
    assert not [
        conf_key
        for conf_key in SQL_DEFAULTS
        if "parallelPartitionDiscovery" in conf_key or "coalescePartitions" in conf_key
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_files(checkpoint_dir, "*/rdd-*")
    df = materialize(spark.range(3))
    assert list_files(checkpoint_dir, "*/rdd-*") - files_before and df.count() == 3
    assert new_scratch_path(spark, "anything").startswith(f"{checkpoint_dir}/")


def test_jobs_run_concurrently_and_return_results_in_order(spark):
    both_started = Barrier(2, timeout=30)

    def count_rows(num_rows: int) -> int:
        both_started.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(1)) == [
        3,
        1,
    ]


def test_job_error_is_raised_after_other_jobs_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]
