"""Operations on sets represented as distinct (`owner`, `item`) rows, so that no set is ever collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import skew_join


def assign_set_representatives(sets: DataFrame) -> DataFrame:
    """Return each `owner` with its set `size` and its representative `twin`, the smallest owner with the same set.

    This lets computations that depend only on the set run once per distinct set. Sets are
    identified by their size and an order-independent 128-bit hash of their items.
    """
    fingerprint = F.struct(
        F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("high"),
        F.bit_xor(F.xxhash64(F.lit(2), "item")).alias("low"),
        F.count("*").alias("size"),
    )
    owner_fingerprints = sets.groupBy("owner").agg(fingerprint.alias("fingerprint"))
    representatives = owner_fingerprints.groupBy("fingerprint").agg(
        F.min("owner").alias("twin")
    )
    return skew_join(owner_fingerprints, representatives, ["fingerprint"]).select(
        "owner", "fingerprint.size", "twin"
    )


def deduplicate_sets(sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Keep only the rows of each set's representative owner (`twin`), and add the set `size`."""
    representative_sizes = representatives.filter(
        F.col("owner") == F.col("twin")
    ).select("owner", "size")
    return skew_join(sets, representative_sizes, ["owner"])


def find_shared_items(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per `item` in the intersection of each (`owner`, `other`) pair.

    Every item of `owner` is looked up, so `owner` should be the side with the smaller set.
    """
    sets = sets.select("owner", "item")
    other_sets = sets.withColumnRenamed("owner", "other")
    return skew_join(pairs, sets, ["owner"]).join(
        other_sets, ["other", "item"], "left_semi"
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair twice: once unchanged and once with `owner` and `other` swapped."""
    original = F.struct("owner", "other")
    swapped = F.struct(F.col("other").alias("owner"), F.col("owner").alias("other"))
    return pairs.select(
        F.inline(F.array(original, swapped)), *pairs.drop("owner", "other").columns
    )
