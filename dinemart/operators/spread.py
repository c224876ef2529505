"""Repartitioning with a partition count based on the expected number of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Target rows per task. Sorting and aggregating this many rows takes a few hundred megabytes.
TASK_ROWS = 400_000


def spread(rows: DataFrame, key: Sequence[str], estimated_rows: int) -> DataFrame:
    """Repartition `rows` by `key`, sized for downstream steps that hold about `estimated_rows` rows in total.

    AQE sizes partitions by compressed input bytes, but sorts and hash tables can need many times that
    much memory. An explicit partition count scales with the row count and stops Spark from coalescing.
    All rows with the same key go to one partition.
    """
    num_partitions = max(
        math.ceil(estimated_rows / TASK_ROWS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *key)
