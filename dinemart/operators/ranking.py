"""Top-k selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName
from dinemart.operators.ordered import with_row_number


def require_positive(n: int) -> int:
    """Validate that the top-k limit `n` is a positive integer and return it."""
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"expected a whole number from 1 up, got {n!r}")
    return n


def get_window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest k for which Spark applies a window group limit before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `rank_col`.

    Up to the window group limit threshold, Spark keeps only `k` rows per group in each task before the
    shuffle, so a native window is safe for groups of any size. Larger `k` falls back to range partitioning.
    """
    if require_positive(k) <= get_window_group_limit_threshold(df.sparkSession):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked = df.withColumn(rank_col, F.row_number().over(window))
    else:
        ranked = with_row_number(df, group_cols, order_by, rank_col)
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to `order_by`."""
    return top_k(df, group_cols, order_by, 1, "_first").drop("_first")
