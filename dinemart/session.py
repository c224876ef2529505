"""SparkSession configuration and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark SQL settings that the jobs expect. Values set by the caller take precedence.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep one sketch per cuisine and week in memory; Spark defaults to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Let identical stages of an iterative job share generated code, so it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Arrow batches sent to Python are copied several times off-heap, where executor memory is limited.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # JSON objects may contain duplicate keys. The last value wins, consistent with the load jobs.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Static settings that can only be set at session startup. Values set by the caller take precedence.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load needs more than the default 100 codegen cache entries to reuse generated code across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. Omit `master` under `spark-submit`."""
    # `SparkConf` only picks up `spark-submit` settings once the JVM gateway is initialized.
    SparkContext._ensure_initialized()
    submit_conf = SparkConf()
    defaults = {
        name: value
        for name, value in STARTUP_DEFAULTS.items()
        if not submit_conf.contains(name)
    }
    builder = SparkSession.builder.appName("dinemart").config(
        map={**defaults, **(conf or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `SQL_DEFAULTS` to the session without overriding explicitly set values."""
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it gets a temporary folder that goes when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="dinemart-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` by writing it to Parquet and reading it back. Use this for iterative self-joins.

    A checkpoint retains the size estimate of its plan. Each self-join squares that estimate, and after
    a dozen iterations it has so many digits that query planning hangs.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in input order.

    This keeps the cluster busy during one job's straggler tasks. A failure is raised only after all jobs finish.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
