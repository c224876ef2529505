"""Hot key detection, so that groups too large for a single task can be processed separately."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.session import materialize

# A grouping key with more rows than this is treated as a hot key.
HOT_KEY_ROW_THRESHOLD = 200_000

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    *,
    ordinary: Transform,
    hot: Transform,
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Apply `hot` to groups with more than `hot_rows` rows and `ordinary` to the rest, then union the results.

    Group sizes are counted first, so `ordinary` can safely use the cheaper approach of processing each
    group in a single task. `df` is scanned up to three times. Null keys form their own group.
    """
    keyed = df.withColumn("_group", F.xxhash64(*group_cols))
    hot_keys = materialize(
        keyed.groupBy("_group")
        .count()
        .filter(F.col("count") > hot_rows)
        .select("_group")
    )
    if hot_keys.isEmpty():
        return ordinary(df)
    hot_keys = broadcast_if_small(hot_keys)

    def filter_by_hot_keys(how: str) -> DataFrame:
        return skew_join(keyed, hot_keys, ["_group"], how).drop("_group")

    return ordinary(filter_by_hot_keys("left_anti")).unionByName(
        hot(filter_by_hot_keys("left_semi"))
    )
