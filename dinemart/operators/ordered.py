"""Window functions for groups that are too large for one task.

A native window processes each group in a single task. These operators instead range-partition by the
grouping and ordering columns, splitting a large group into consecutive slices across tasks. Each slice is
processed independently, then adjusted for preceding slices using a summary with one row per group and slice.

Rows that tie on `order_by` cannot be split across slices, so the ordering should be unique within a group.
Null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName, or_zero
from dinemart.session import materialize


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group, like `row_number`."""
    partitioned = _range_partition(df, group_cols, order_by)
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first_row"))
        .withColumn("_earlier", F.sum("_rows").over(_preceding_slices_window()))
        .select(
            "_group",
            "_slice",
            (or_zero("_earlier") - F.col("_first_row") + 1).alias("_shift"),
        )
    )
    row_number = F.col("_row") + F.col("_shift")
    return partitioned.join(offsets, ["_group", "_slice"]).select(
        *df.columns, row_number.alias(output_col)
    )


def with_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the running total of `value_col` over the group's preceding rows, defaulting to 0."""
    partitioned = _range_partition(df, group_cols, order_by)
    preceding_totals = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            "_group",
            "_slice",
            F.sum("_total").over(_preceding_slices_window()).alias("_carried"),
        )
    )
    return (
        partitioned.withColumn(
            "_local", F.sum(value_col).over(_preceding_rows_in_slice_window())
        )
        .join(
            preceding_totals.filter(F.col("_carried").isNotNull()),
            ["_group", "_slice"],
            "left",
        )
        .select(
            *df.columns, (or_zero("_carried") + or_zero("_local")).alias(output_col)
        )
    )


def with_previous_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value_col` among the group's preceding rows.

    Equivalent to `lag` if `value_col` is never null. On a union of version rows (with a value) and
    event rows (without one), this performs an as-of join.
    """
    partitioned = _range_partition(df, group_cols, order_by)
    last_value = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col("_row"))
    )
    forward_fill = F.last("_last", ignorenulls=True).over(_preceding_slices_window())
    preceding_values = (
        partitioned.groupBy("_group", "_slice")
        .agg(last_value.alias("_last"))
        .select("_group", "_slice", forward_fill.alias("_carried"))
    )
    return (
        partitioned.withColumn(
            "_local",
            F.last(value_col, ignorenulls=True).over(_preceding_rows_in_slice_window()),
        )
        .join(
            preceding_values.filter(F.col("_carried").isNotNull()),
            ["_group", "_slice"],
            "left",
        )
        .select(*df.columns, F.coalesce("_local", "_carried").alias(output_col))
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort `df`, adding `_group`, `_slice` (partition ID) and `_row` (sequential per slice).

    Range boundaries are sampled, so the result is materialized to ensure that the rows and their
    summary use the same boundaries, even if a task is retried.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    return partitioned.withColumn("_group", F.struct(*group_cols))


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_rows_in_slice_window() -> WindowSpec:
    slice_window = Window.partitionBy("_group", "_slice").orderBy("_row")
    return slice_window.rowsBetween(Window.unboundedPreceding, -1)
