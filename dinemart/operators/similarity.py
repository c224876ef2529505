"""Exact Jaccard similarity join that avoids generating all owner pairs for popular items.

Sets are represented as distinct (`owner`, `item`) rows. They are scanned many times, so they
should be materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import skew_join, tiled_join
from dinemart.operators.ordered import with_row_number
from dinemart.operators.sets import find_shared_items
from dinemart.session import materialize

# Tolerance applied to floating-point bounds so that rounding never drops a valid pair.
EPSILON = 1e-6


def find_similar_pairs(
    sets: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs (`owner` < `other`) with `similarity` of at least `threshold`, and their `shared` count.

    Uses prefix filtering: with items sorted by ascending frequency, two similar sets must share an
    item in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008), so only prefixes are joined. A 64-bit bitmap signature of each set then prunes
    most candidates, and the exact overlap is computed for the rest.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    signature = F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("item"), F.lit(64))
        )
    )
    set_stats = sets.groupBy("owner").agg(
        F.count("*").alias("size"), signature.alias("outline")
    )
    item_counts = sets.groupBy("item").agg(F.count("*").alias("owners"))
    entries = skew_join(
        skew_join(sets, set_stats.filter(F.col("size") >= min_size), ["owner"]),
        item_counts,
        ["item"],
    )
    ranked_items = with_row_number(entries, ["owner"], ["owners", "item"], "position")
    remaining = (F.col("size") - F.col("position") + 1).alias("remaining")
    long_prefixes = materialize(
        ranked_items.filter(remaining >= F.col("size") * threshold - EPSILON)
    )
    short_prefixes = long_prefixes.filter(
        remaining >= F.col("size") * (2 * threshold / (1 + threshold)) - EPSILON
    )

    def prepare_join_side(prefixes: DataFrame, alias: str) -> DataFrame:
        return prefixes.select(
            "item", F.struct("size", "owner", "outline", remaining).alias(alias)
        )

    small, large = F.col("small"), F.col("large")
    sum_of_sizes = small["size"] + large["size"]
    required_overlap = sum_of_sizes * (threshold / (1 + threshold)) - EPSILON
    candidates = (
        tiled_join(
            prepare_join_side(short_prefixes, "small"),
            prepare_join_side(long_prefixes, "large"),
            "item",
        )
        .filter(F.least(small["remaining"], large["remaining"]) >= required_overlap)
        .filter(
            F.bit_count(small["outline"].bitwiseXOR(large["outline"]))
            <= sum_of_sizes - 2 * required_overlap
        )
        .filter(
            F.struct("small.size", "small.owner")
            < F.struct("large.size", "large.owner")
        )
        .select(
            "small.owner", large["owner"].alias("other"), sum_of_sizes.alias("sizes")
        )
        .distinct()
    )
    return (
        find_shared_items(candidates, sets)
        .groupBy("owner", "other", "sizes")
        .agg(F.count("*").alias("shared"))
        .select(
            F.least("owner", "other").alias("owner"),
            F.greatest("owner", "other").alias("other"),
            "shared",
            jaccard(F.col("sizes")),
        )
        .filter(F.col("similarity") >= threshold)
    )


def jaccard(sum_of_sizes: Column) -> Column:
    """Compute the Jaccard `similarity` of two sets whose intersection size is in the `shared` column."""
    return (F.col("shared") / (sum_of_sizes - F.col("shared"))).alias("similarity")
