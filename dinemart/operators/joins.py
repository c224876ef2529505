"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import with_optimizer_barrier
from dinemart.session import apply_defaults, materialize

BROADCAST_BYTES = 64 * 1024 * 1024
TILE_ROWS = 2_000

_ROW_OVERHEAD_BYTES = 32


def is_small(rows: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether `rows` is small enough to broadcast. Triggers a scan, so pass stored or materialized data."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def can_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """Like `is_small`, but skip the scan if plan statistics already qualify `rows` for auto-broadcast."""
    auto_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= min(auto_threshold, limit_bytes) or is_small(
        rows, limit_bytes
    )


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough; otherwise the join will shuffle."""
    return F.broadcast(rows) if can_broadcast(rows, limit_bytes) else rows


def hint_shuffle_hash(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with `lookup`, the much smaller input, as the build side.

    Each task holds one `lookup` partition and streams the other side, which a sort-merge join would sort in memory.
    """
    return lookup.hint("shuffle_hash")


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a `lookup` with few rows per key.

    Adaptive query execution (AQE) broadcasts a small lookup, and otherwise splits the skewed
    partitions of `rows`. Splitting requires both sides to come directly from a shuffle, which is not
    the case for a side just grouped by the join key. An optimizer barrier on the key forces that shuffle.
    """
    apply_defaults(rows.sparkSession)
    barrier_key = with_optimizer_barrier(on[0])
    return rows.withColumn(on[0], barrier_key).join(
        lookup.withColumn(on[0], barrier_key), list(on), how
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on both sides.

    AQE detects skew from input bytes, so it misses partitions where only the join output is large.
    The rows of each hot key are salted into buckets of about `tile_rows` on each side, and each
    pair of buckets (a tile) is joined independently. Both sides are scanned twice.
    """
    tagged_keys = left.select(on, F.lit(True).alias("_left")).union(
        right.select(on, F.lit(False))
    )
    hot_keys = materialize(
        tagged_keys.groupBy(on)
        .agg(
            F.ceil(F.count_if("_left") / tile_rows).alias("_left_bands"),
            F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_right_bands"),
        )
        .filter(F.col("_left_bands") * F.col("_right_bands") > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, on)
    hot_keys = broadcast_if_small(hot_keys)

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        num_buckets, num_other_buckets = (
            F.coalesce(f"{name}_bands", F.lit(1)) for name in (salt_col, other_salt_col)
        )
        return skew_join(df, hot_keys, [on], "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), num_buckets).alias(salt_col),
            F.explode(F.sequence(F.lit(0), num_other_buckets - 1)).alias(
                other_salt_col
            ),
        )

    return (
        salt_and_replicate(left, "_left", "_right")
        .join(salt_and_replicate(right, "_right", "_left"), [on, "_left", "_right"])
        .drop("_left", "_right")
    )
