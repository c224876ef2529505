"""Recommend places visited by users who live nearby.

Avoids shuffling user-place pairs. Users in each spatial partition (`patch`) are bucketed into tiles of
bounded size, and each tile receives the votes within range: visitor counts per place and home location.
Places are scanned in descending vote order, stopping early for a user once no remaining place can
enter their top N.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinemart.functions.numbers import parse_number_in_range
from dinemart.operators.joins import hint_shuffle_hash, skew_join
from dinemart.operators.ordered import with_preceding_sum
from dinemart.operators.proximity import (
    AXES,
    LEAF_POINTS,
    chord_km,
    distance_to_box,
    build_spatial_partitions,
)
from dinemart.operators.ranking import require_positive
from dinemart.operators.spread import spread
from dinemart.plans.common import get_user_place_pairs
from dinemart.session import materialize

# Approximate number of distances that a task computes per chunk.
_DISTANCES_AT_ONCE = 1 << 20

# Approximate number of tiles within range of a location, since a cell is twice as wide as the search radius.
_TILES_IN_REACH = 4

_TILE = ("group", "tile")


def get_user_locations(users: DataFrame) -> DataFrame:
    """Return `userid`, `latitude` and `longitude` for users with valid coordinates; (0, 0) is treated as missing."""
    locations = users.select(
        "userid",
        parse_number_in_range("latitude", -90, 90).alias("latitude"),
        parse_number_in_range("longitude", -180, 180).alias("longitude"),
    )
    return locations.dropna().where(
        (F.col("latitude") != 0) | (F.col("longitude") != 0)
    )


def recommend_by_neighbour_visits(
    users: DataFrame,
    places: DataFrame,
    visits: DataFrame,
    radius_km: float,
    n: int,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Return the top `n` unvisited places for each user with a location, ranked by how many neighbours visited.

    A user counts as their own neighbour, which only affects places they have visited, and those are
    excluded anyway. `leaf_points` is the approximate maximum number of users per tile.
    """
    reach = chord_km(radius_km)
    partitioned_users, patch_links = build_spatial_partitions(
        get_user_locations(users), radius_km, leaf_points
    )
    locations = _with_unique_id(
        partitioned_users.select("userid", "at", "patch"), "user"
    )
    # Assign surrogate keys in `placeid` order, since they are used to break ties.
    place_ids = _with_unique_id(places.select("placeid").orderBy("placeid"), "place")
    user_places = skew_join(
        skew_join(get_user_place_pairs(visits), place_ids, ["placeid"]),
        locations,
        ["userid"],
    )
    user_places = materialize(user_places.select("user", "place", "patch", "at"))

    tiled_users, groups = _assign_tiles(
        locations, user_places, require_positive(n), leaf_points
    )
    votes = _get_tile_votes(groups, _count_votes(user_places, patch_links, reach))
    visited = skew_join(
        user_places.select("user", "place"),
        hint_shuffle_hash(tiled_users.drop("at")),
        ["user"],
    )
    rows = tiled_users.unionByName(votes, allowMissingColumns=True).unionByName(
        visited, allowMissingColumns=True
    )
    top_places = _partition_and_sort_tiles(
        rows, locations.count() + _TILES_IN_REACH * user_places.count()
    ).mapInArrow(
        partial(_rank_places_in_tiles, n=n, reach=reach),
        "user long, place long, neighbours long, place_rank int",
    )
    recommendations = skew_join(
        top_places.join(locations, "user"), place_ids, ["place"]
    )
    return recommendations.select("userid", "placeid", "neighbours", "place_rank")


def _with_unique_id(rows: DataFrame, name: str) -> DataFrame:
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


def _assign_tiles(
    locations: DataFrame, user_places: DataFrame, n: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the users with their `group` and `tile`, and the groups with their `patch`, `tiles` and `depth`.

    `depth` is the number of top places needed to find `n` unvisited ones. In a crowded patch, users are
    grouped by depth so that one very active user does not force a deep scan in every tile.
    """
    visited_counts = user_places.groupBy("user").count()
    depth = F.coalesce("count", F.lit(0)) + n
    depth_bucket = F.when(
        F.col("patch.crowded"), F.floor(F.log(32.0, depth))
    ).otherwise(0)
    bucketed = locations.join(visited_counts, "user", "left").withColumns(
        {"depth": depth, "grade": depth_bucket}
    )
    group_sizes = bucketed.groupBy("patch", "grade").agg(
        F.max("depth"), F.ceil(F.count("*") / tile_size)
    )
    groups = _with_unique_id(
        group_sizes.toDF("patch", "grade", "depth", "tiles"), "group"
    )
    tile = F.pmod(F.xxhash64("user"), "tiles").alias("tile")
    return (
        materialize(
            skew_join(bucketed, groups, ["patch", "grade"]).select(
                "group", tile, "user", "at"
            )
        ),
        groups,
    )


def _count_votes(
    user_places: DataFrame, patch_links: DataFrame, reach: float
) -> DataFrame:
    """Count `diners` per `patch`, `place` and home location `at`, which is null if in range of the whole patch."""
    source_visits = user_places.withColumnRenamed("patch", "source")
    by_patch, by_location = (
        source_visits.groupBy("source", "place", *extra_keys).count()
        for extra_keys in ([], ["at"])
    )
    guaranteed_votes = skew_join(
        by_patch, hint_shuffle_hash(patch_links.where("whole")), ["source"]
    )
    candidate_votes = skew_join(
        by_location, hint_shuffle_hash(patch_links.where(~F.col("whole"))), ["source"]
    )
    candidate_votes = candidate_votes.where(
        distance_to_box(F.col("at"), F.col("box")) <= reach
    )
    all_votes = candidate_votes.unionByName(guaranteed_votes, allowMissingColumns=True)
    return all_votes.select("patch", "place", "at", F.col("count").alias("diners"))


def _get_tile_votes(groups: DataFrame, votes: DataFrame) -> DataFrame:
    """Replicate votes to each tile. In crowded patches, prune places dominated by at least `depth` others."""
    group_votes = skew_join(votes, hint_shuffle_hash(groups), ["patch"])
    if not groups.where("patch.crowded").isEmpty():
        joined = skew_join(
            group_votes,
            _count_dominating_places(votes.where("patch.crowded")),
            ["patch", "place"],
            "left",
        )
        group_votes = joined.where(
            F.col("beaten").isNull() | (F.col("beaten") < F.col("depth"))
        )
    tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    return group_votes.select("group", tile, "place", "at", "diners")


def _count_dominating_places(votes: DataFrame) -> DataFrame:
    """Per `patch` and `place`, count as `beaten` the places whose lower vote bound outranks its upper bound."""
    lower_bound = F.sum(F.when(F.col("at").isNull(), F.col("diners")))
    totals = votes.groupBy("patch", "place").agg(
        F.array(F.sum("diners"), lower_bound).alias("bounds")
    )
    bounds = totals.select(
        "patch", "place", F.posexplode("bounds").alias("is_lower", "bound")
    ).dropna()
    counted = with_preceding_sum(
        bounds, ["patch"], [F.desc("bound"), "place", "is_lower"], "is_lower", "beaten"
    )
    return counted.where(F.col("is_lower") == 0).select("patch", "place", "beaten")


def _partition_and_sort_tiles(rows: DataFrame, expected_rows: int) -> DataFrame:
    """Partition and sort by tile: user rows (`place` = -1) first, then places by descending `bound` (total diners)."""
    flattened = rows.select(*_TILE, "user", "place", "diners", "at.*").fillna(
        {"user": -1, "place": -1, "diners": 0}
    )
    upper_bound = F.sum("diners").over(Window.partitionBy(*_TILE, "place"))
    with_bounds = spread(flattened, _TILE, expected_rows).withColumn(
        "bound", upper_bound
    )
    return with_bounds.sortWithinPartitions(
        *_TILE, F.col("place") >= 0, F.desc("bound"), "place"
    )


def _rank_places_in_tiles(
    batches: Iterable[pa.RecordBatch], n: int, reach: float
) -> Iterator[pa.RecordBatch]:
    for _, runs in groupby(_runs(batches), itemgetter(0)):
        user_chunks, accumulator = [], None
        for _, rows in runs:
            if rows["place"][0] < 0:
                user_chunks.append(rows)
            elif user_chunks:
                accumulator = accumulator or _TopPlacesAccumulator(
                    np.concatenate(user_chunks), n, reach
                )
                accumulator.read(rows)
        if accumulator:
            yield accumulator.result()


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield (tile key, rows) for each run of consecutive rows with the same tile and row type (user or place)."""
    for batch in batches:
        rows = np.asarray(batch.to_pandas().to_records(index=False))
        keys = np.column_stack([rows["group"], rows["tile"], rows["place"] < 0])
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1), len(rows)]
        ):
            yield tuple(keys[start, :2]), rows[start:stop]


class _TopPlacesAccumulator:
    """Running top-N places per user in a tile. The last place read stays pending, as its rows may span chunks."""

    def __init__(self, users: np.ndarray, n: int, reach: float):
        self._users = users
        self._n = n
        self._reach = reach
        self._counts = np.zeros((len(users), n))
        self._places = np.zeros((len(users), n), np.int64)
        self._open_place = -1
        self._open_bound = np.inf
        self._open_counts = np.zeros(len(users))

    def read(self, rows: np.ndarray) -> None:
        while len(rows) and len(
            active_indices := np.flatnonzero(self._counts[:, -1] <= self._open_bound)
        ):
            chunk, rows = np.split(
                rows, [_DISTANCES_AT_ONCE // len(active_indices) + 1]
            )
            users = self._users[active_indices, None]
            out_of_range = (
                np.sqrt(sum((users[axis] - chunk[axis]) ** 2 for axis in AXES))
                > self._reach
            )
            votes = np.where(
                users["user"] == chunk["user"], -np.inf, ~out_of_range * chunk["diners"]
            )
            places = np.append(self._open_place, chunk["place"])
            place_offsets = np.flatnonzero(np.diff(places, prepend=-2))
            counts = np.add.reduceat(
                np.column_stack([self._open_counts[active_indices], votes]),
                place_offsets,
                axis=1,
            )
            self._enter(active_indices, counts[:, :-1], places[place_offsets[:-1]])
            self._open_place, self._open_bound, self._open_counts[:] = (
                places[-1],
                chunk["bound"][-1],
                0,
            )
            self._open_counts[active_indices] = counts[:, -1]

    def result(self) -> pa.RecordBatch:
        self._enter(
            np.arange(len(self._users)),
            self._open_counts[:, None],
            np.array([self._open_place]),
        )
        user_indices, rank_indices = np.nonzero(self._counts > 0)
        return pa.record_batch(
            {
                "user": self._users["user"][user_indices],
                "place": self._places[user_indices, rank_indices],
                "neighbours": self._counts[user_indices, rank_indices].astype(np.int64),
                "place_rank": rank_indices.astype(np.int32) + 1,
            }
        )

    def _enter(self, users: np.ndarray, counts: np.ndarray, places: np.ndarray) -> None:
        places = np.column_stack(
            [self._places[users], np.broadcast_to(places, counts.shape)]
        )
        counts = np.column_stack([self._counts[users], counts])
        top_indices = np.lexsort([places, -counts])[:, : self._n]
        self._counts[users], self._places[users] = (
            np.take_along_axis(arr, top_indices, 1) for arr in (counts, places)
        )
