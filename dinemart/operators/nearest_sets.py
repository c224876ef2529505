"""For every set the few others that are most like it, exactly, even where some items are in nearly all sets.

The sets come as rows of `owner` and `item`, with no row twice, and should be materialized.

An ordinary item links each of its owners to a bounded number of others. Those pairs are counted in
full, and their kth best similarity is a floor for the owner. Only an owner whose popular items alone
could reach its floor looks further, among those who hold one of its rarer popular items and are not
too large. These are compared in tiles, and a tile passes on no more than its best for each owner.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import hint_shuffle_hash, skew_join
from dinemart.operators.ordered import with_row_number
from dinemart.operators.ranking import top_k
from dinemart.operators.sets import symmetrize_pairs, assign_set_representatives
from dinemart.operators.similarity import EPSILON, jaccard
from dinemart.operators.spread import TASK_ROWS, spread
from dinemart.session import materialize

# An item with more owners than this is popular, and its owners are not paired up.
POPULAR_ABOVE = 256

# A set with more items than this is large: alone it could meet others more often than one task has rows.
LARGE_ABOVE = TASK_ROWS // POPULAR_ABOVE

# A tile compares about this many owners with as many others.
TILE_OWNERS = 1024

_PAIR = ("owner", "other", "sizes")


def find_top_k_similar(
    sets: DataFrame,
    k: int,
    min_shared: int,
    popular_above: int = POPULAR_ABOVE,
    tile_owners: int = TILE_OWNERS,
) -> DataFrame:
    """For each `owner` the `k` most similar `other`s that share at least `min_shared` items.

    The result has `shared`, `similarity` and a `rank`, ties going to the smaller `other`.
    """

    def scored(pairs: DataFrame) -> DataFrame:
        return pairs.where(F.col("shared") >= min_shared).select(
            "owner", "other", "shared", jaccard(F.col("sizes"))
        )

    def best(pairs: DataFrame) -> DataFrame:
        return top_k(pairs, ["owner"], [F.desc("similarity"), "other"], k, "rank")

    def best_of_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _top_k_in_tile(tile, k + 1, min_shared)

    sized = skew_join(
        sets,
        materialize(sets.groupBy("owner").agg(F.count("*").alias("size"))),
        ["owner"],
    )
    items = materialize(sets.groupBy("item").count())
    owners = F.col("count")
    work_rows = (
        items.where(owners <= popular_above)
        .agg(F.sum(owners * (owners + 1) / 2).cast("long"))
        .first()[0]
        or 0
    )
    by_popularity = items.where(owners > popular_above).orderBy(owners.desc(), "item")
    popular = materialize(
        by_popularity.select("item", F.monotonically_increasing_id().alias("number"))
    )
    if popular.isEmpty():
        return best(scored(symmetrize_pairs(_count_pair_overlaps(sized, work_rows))))

    entries = materialize(skew_join(sized, popular, ["item"], "left"))
    held = entries.where(F.col("number").isNotNull()).select(
        "owner", "size", F.col("number").alias("item")
    )
    bits = F.bit_or(F.expr("shiftleft(1L, int(item & 63))")).alias("bits")
    words = materialize(
        held.groupBy("owner", F.shiftright("item", 6).alias("word")).agg(bits)
    )
    ordinary = _count_pair_overlaps(entries.where(F.col("number").isNull()), work_rows)
    counted = symmetrize_pairs(_add_popular_item_counts(ordinary, words, work_rows))
    linked = materialize(best(scored(counted)))

    classes = materialize(_group_by_popular_items(held))
    askers = materialize(
        _select_query_owners(classes, linked.where(F.col("rank") == k), min_shared)
    )
    if askers.isEmpty():
        return linked
    # Owners with the same popular items and size ask as one, and may find themselves: hence one more than `k`.
    kinds = askers.groupBy("twin", "size").agg(
        F.min("owner"), F.min("needed"), F.max("reach")
    )
    kinds = materialize(kinds.toDF("twin", "size", "owner", "needed", "reach"))
    partners = top_k(classes, ["twin"], ["size", "owner"], k + 1, "_nth").select(
        "owner"
    )
    tiles = _build_tiles(
        kinds,
        held,
        skew_join(held, partners, ["owner"], "left_semi"),
        words,
        tile_owners,
    )
    found = tiles.groupBy("band", "tile").applyInPandas(best_of_tile, counted.schema)
    best_by_kind = top_k(
        found, ["owner"], [jaccard(F.col("sizes")).desc(), "other"], k + 1, "_nth"
    )
    of_kind = best_by_kind.join(kinds, "owner").select(
        "twin", "size", "other", "sizes", "shared"
    )
    unlinked = skew_join(askers, of_kind, ["twin", "size"]).where(
        F.col("owner") != F.col("other")
    )
    # A count of popular items alone is too low for a linked pair, whose full count is in `linked` if it matters.
    merged = linked.drop("rank").union(scored(unlinked)).groupBy("owner", "other")
    return best(
        merged.agg(
            F.max("shared").alias("shared"), F.max("similarity").alias("similarity")
        )
    )


def _count_pair_overlaps(entries: DataFrame, work_rows: int) -> DataFrame:
    """Each pair once, the smaller set first, with the sum of their `sizes` and the items `shared` among `entries`.

    The tasks are sized by `work_rows`, the entries and their meetings together. A pair is counted in the
    one task of its `owner`, rather than in every task where it meets. Only two large sets can meet
    too often for that, so those are counted before the shuffle.
    """
    entries = spread(entries.select("item", "owner", "size"), ["item"], work_rows)
    small = entries.where(F.col("size") <= LARGE_ABOVE)
    large = entries.where(F.col("size") > LARGE_ABOVE)
    shared = F.count("*").alias("shared")
    of_small = (
        spread(_join_on_shared_items(small, entries), ["owner"], work_rows)
        .groupBy(*_PAIR)
        .agg(shared)
    )
    return of_small.union(
        _join_on_shared_items(large, large).groupBy(*_PAIR).agg(shared)
    )


def _join_on_shared_items(entries: DataFrame, others: DataFrame) -> DataFrame:
    """A row of `owner`, `other` and `sizes` for each item that they share, where `owner` has the smaller set."""
    size = F.col("size")
    other_size = F.col("other_size")
    return (
        entries.join(others.toDF("item", "other", "other_size"), "item")
        .where(
            (size < other_size)
            | ((size == other_size) & (F.col("owner") < F.col("other")))
        )
        .select("owner", "other", (size + other_size).alias("sizes"))
    )


def _add_popular_item_counts(
    pairs: DataFrame, words: DataFrame, work_rows: int
) -> DataFrame:
    """Add the popular items to the `shared` counts. A `word` holds 64 of them as `bits`."""
    own = skew_join(pairs, hint_shuffle_hash(words), ["owner"], "left")
    both = skew_join(
        own,
        hint_shuffle_hash(words.toDF("other", "word", "other_bits")),
        ["other", "word"],
        "left",
    )
    common = F.coalesce(
        F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits"))), F.lit(0)
    )
    by_owner = spread(
        both.select(*_PAIR, "shared", common.alias("common")), ["owner"], work_rows
    )
    return by_owner.groupBy(*_PAIR).agg(
        (F.max("shared") + F.sum("common")).alias("shared")
    )


def _group_by_popular_items(held: DataFrame) -> DataFrame:
    """Per `owner`: its `size`, how many `popular` items it has, and the least owner with the same ones, its `twin`."""
    return (
        assign_set_representatives(held)
        .withColumnRenamed("size", "popular")
        .join(held.select("owner", "size").distinct(), "owner")
    )


def _select_query_owners(
    classes: DataFrame, last_ranked: DataFrame, min_shared: int
) -> DataFrame:
    """The owners who may gain by popular items alone: if `needed` are shared with a set no larger than `reach`."""
    floor = F.coalesce("similarity", F.lit(0.0))
    popular = F.col("popular")
    size = F.col("size")
    needed = F.greatest(F.ceil(floor * size - EPSILON), F.lit(min_shared))
    reach = (
        F.coalesce(F.try_divide(popular, floor), F.lit(float("inf")))
        + popular
        - size
        + EPSILON
    )
    with_floor = classes.join(
        last_ranked.select("owner", "similarity"), "owner", "left"
    ).where(popular >= needed)
    return with_floor.select(
        "owner", "twin", "size", needed.alias("needed"), reach.alias("reach")
    )


def _build_tiles(
    kinds: DataFrame,
    held: DataFrame,
    offered: DataFrame,
    words: DataFrame,
    tile_owners: int,
) -> DataFrame:
    """Per `band` and `tile` the words of the owners who ask, and of those in `offered` who could answer.

    Who shares `needed` items with an owner shares one that is not among its `needed` - 1 most popular.
    Owners that have the same of those come into one band, so that a band has few partners.
    """
    numbered = with_row_number(
        skew_join(held, kinds.drop("size"), ["owner"]), ["owner"], ["item"], "position"
    )
    probes = numbered.where(F.col("position") >= F.col("needed"))
    firsts = probes.groupBy("owner", "size").agg(
        F.min("item").alias("first"), F.lit(True).alias("asks")
    )
    band = F.ceil(F.col("position") / tile_owners).alias("band")
    bands = with_row_number(firsts, ["asks"], ["first", "owner"], "position").select(
        "owner", "size", "asks", band
    )

    wanted = (
        skew_join(probes, bands, ["owner"])
        .groupBy("band", "item")
        .agg(F.max("reach").alias("reach"))
    )
    in_reach = skew_join(offered, wanted, ["item"]).where(
        F.col("size") <= F.col("reach")
    )
    partners = materialize(in_reach.select("band", "owner", "size").distinct())
    counts = partners.groupBy("band").agg(
        F.ceil(F.count("*") / tile_owners).alias("tiles")
    )
    answering = skew_join(partners, counts, ["band"]).withColumn(
        "tile", F.pmod(F.xxhash64("owner"), "tiles")
    )
    asking = bands.join(counts, "band").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    return skew_join(
        asking.unionByName(answering.withColumn("asks", F.lit(False))), words, ["owner"]
    )


def _top_k_in_tile(tile: pd.DataFrame, k: int, min_shared: int) -> pd.DataFrame:
    """For each owner who asks, the `k` others of the tile that are most similar by popular items alone."""
    (owners, sizes, own_words), (others, other_sizes, other_words) = (
        _build_bitset_index(tile[tile.asks]),
        _build_bitset_index(tile[~tile.asks]),
    )
    shared = np.zeros((len(owners), len(others)), np.int64)
    for word in own_words.keys() & other_words.keys():
        (rows, bits), (columns, other_bits) = own_words[word], other_words[word]
        shared[np.ix_(rows, columns)] += np.bitwise_count(bits[:, None] & other_bits)
    shared[shared < min_shared] = 0
    sums = sizes[:, None] + other_sizes
    column = np.argsort(-shared / (sums - shared), axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(owners)), column.shape[1])
    column = column.ravel()
    pairs = {
        "owner": owners[row],
        "other": others[column],
        "sizes": sums[row, column],
        "shared": shared[row, column],
    }
    return pd.DataFrame(pairs)[shared[row, column] > 0]


def _build_bitset_index(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, dict]:
    """The sorted owners, their sizes, and for each word the places of its holders among them, with their bits."""
    owners, firsts, places = np.unique(
        rows["owner"].to_numpy(), return_index=True, return_inverse=True
    )
    bits = rows["bits"].to_numpy().view(np.uint64)
    words = {
        word: (places[at], bits[at])
        for word, at in rows.groupby("word").indices.items()
    }
    return owners, rows["size"].to_numpy()[firsts], words
