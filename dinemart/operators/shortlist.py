"""Candidate generation from shared ranked lists, excluding items each user has already seen.

`seen` has two columns: user and item. `lists` has one row per `list_key` and item, and `user_lists`
has one per user and `list_key`. Results have the columns of both, and contain unseen candidates
for each user and list that are guaranteed to include the top `n` unseen items.

For a user who has seen s items, the top n unseen lie within the first n + s positions of any list. Users
are joined to those positions only, so the cost scales with `seen` rather than with users times items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName
from dinemart.operators.joins import (
    broadcast_if_small,
    hint_shuffle_hash,
    is_small,
    skew_join,
)
from dinemart.operators.ranking import (
    get_window_group_limit_threshold,
    require_positive,
    top_k,
)
from dinemart.operators.spread import spread
from dinemart.session import materialize

PAGE_SIZE = 10_000

# Extra positions, beyond the requested `n`, included in the head of a long list.
OVERFETCH_POSITIONS = 50


def get_unseen_candidates(
    lists: DataFrame,
    user_lists: DataFrame,
    seen: DataFrame,
    *,
    list_key: str,
    order: Sequence[ColumnOrName],
    n: int,
    page_positions: int = PAGE_SIZE,
) -> DataFrame:
    """Return unseen candidates, scanning lists as deep as each user needs. Deep scans are paginated across tasks.

    `seen` must be deduplicated. It is scanned more than once, so it should be materialized.
    """
    user_col = seen.columns[0]
    scans = materialize(
        user_lists.join(_compute_scan_depths(seen, n), user_col, "left").fillna(
            n, "_depth"
        )
    )
    ranked = _rank_to_depth(
        lists, scans.groupBy(list_key).agg(F.max("_depth").alias("_depth")), order
    )
    page_starts = F.explode(F.sequence(F.lit(1), "_depth", F.lit(page_positions)))
    pages = scans.withColumn("_page", page_starts).repartition(user_col, "_page")
    page_end = F.least(F.col("_page") + (page_positions - 1), "_depth")
    candidates = _lookup_items_by_position(
        pages.select(*user_lists.columns, _explode_positions("_page", page_end)),
        hint_shuffle_hash(ranked),
        list_key,
    )
    estimated_rows = (scans.agg(F.sum("_depth")).first()[0] or 0) + seen.count()
    # The join co-partitions `candidates` with `seen`. If `candidates` were repartitioned instead, Spark would join first.
    return _exclude_seen(candidates, spread(seen, seen.columns, estimated_rows))


def get_unseen_candidates_from_long_lists(
    lists: DataFrame,
    user_lists: DataFrame,
    seen: DataFrame,
    *,
    list_key: str,
    order: Sequence[ColumnOrName],
    n: int,
    spare_positions: int = OVERFETCH_POSITIONS,
) -> DataFrame:
    """Like `get_unseen_candidates`, but for a few long lists whose heads contain a tiny fraction of all items.

    Nearly all users need only the heads, so only the `seen` rows for those items are shuffled. Heavy
    users who have seen too many head items are processed separately. `seen` may contain duplicates.
    """
    user_col, item_col = seen.columns
    lists = materialize(lists)
    heads = materialize(
        top_k(
            lists, [list_key], order, require_positive(n) + spare_positions, "_position"
        )
    )
    head_items = heads.select(item_col).distinct()
    if is_small(heads):
        heads = F.broadcast(heads)
        head_items = F.broadcast(head_items)
    seen_in_heads = _filter_seen_by_keys(seen, head_items)
    depths = _compute_scan_depths(seen_in_heads, n)

    is_heavy_user = F.col("_depth") > n + spare_positions
    light_users = (
        user_lists.repartition(user_col)
        .join(depths, user_col, "left")
        .fillna(n, "_depth")
        .filter(~is_heavy_user)
    )
    positions = light_users.select(
        *user_lists.columns, _explode_positions(F.lit(1), "_depth")
    )
    candidates = _exclude_seen(
        _lookup_items_by_position(positions, heads, list_key),
        broadcast_if_small(seen_in_heads),
    )

    heavy_users = depths.filter(is_heavy_user).select(user_col)
    if heavy_users.isEmpty():
        return candidates
    heavy_users = broadcast_if_small(heavy_users)
    heavy_user_lists = user_lists.join(heavy_users, user_col, "left_semi")
    heavy_user_seen = _filter_seen_by_keys(seen, heavy_users)
    return candidates.unionByName(
        get_unseen_candidates(
            lists,
            heavy_user_lists,
            heavy_user_seen,
            list_key=list_key,
            order=order,
            n=n,
        )
    )


def _rank_to_depth(
    lists: DataFrame, depths: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign `_position` within each list, up to its `_depth`. Only lists with very deep scans are fully sorted."""
    list_key = depths.columns[0]
    depth = F.col("_depth")
    depths = materialize(depths)
    is_deep = depth > get_window_group_limit_threshold(lists.sparkSession)
    max_shallow_depth, max_deep_depth = depths.agg(
        F.max(F.when(~is_deep, depth)), F.max(F.when(is_deep, depth))
    ).first()

    def rank_lists(condition: Column, k: int) -> DataFrame:
        selected = skew_join(
            lists, broadcast_if_small(depths.filter(condition)), [list_key]
        )
        return (
            top_k(selected, [list_key], order, k, "_position")
            .filter(F.col("_position") <= depth)
            .drop("_depth")
        )

    heads = rank_lists(~is_deep, max_shallow_depth or 1)
    return (
        heads.unionByName(rank_lists(is_deep, max_deep_depth))
        if max_deep_depth
        else heads
    )


def _filter_seen_by_keys(seen: DataFrame, keys: DataFrame) -> DataFrame:
    return materialize(
        skew_join(seen, keys, keys.columns, "left_semi")
        .select(*seen.columns)
        .distinct()
    )


def _compute_scan_depths(seen: DataFrame, n: int) -> DataFrame:
    """Compute the maximum scan depth for each user in `seen`: their seen count plus `n`."""
    depth = (F.count("*") + require_positive(n)).cast("int")
    return materialize(seen.groupBy(seen.columns[0]).agg(depth.alias("_depth")))


def _explode_positions(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.explode(F.sequence(start, end)).alias("_position")


def _lookup_items_by_position(
    positions: DataFrame, ranked: DataFrame, list_key: str
) -> DataFrame:
    return skew_join(positions, ranked, ["_position", list_key]).drop("_position")


def _exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    return candidates.join(seen, seen.columns, "left_anti")
