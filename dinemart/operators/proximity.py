"""Spatial partitioning for radius searches, comparing partitions (patches) rather than individual points.

Patches are cells of a 3D Cartesian grid, so the poles and the antimeridian need no special handling.
Distances are chord lengths.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import hint_shuffle_hash, skew_join
from dinemart.session import materialize

EARTH_RADIUS_KM = 6371.0

# Cells with more points than this are subdivided, and their patches are flagged as `crowded`.
LEAF_POINTS = 8192

AXES = ("x", "y", "z")


class SpatialPartitions(NamedTuple):
    """Patch assignments and adjacency. All neighbours within a point's radius lie in its patch's `source` patches."""

    members: DataFrame
    """The input rows with their 3D position `at` and their `patch`, a struct that includes a `crowded` flag."""

    links: DataFrame
    """Each `patch`, its bounding `box` and a nearby `source` patch; `whole` if all point pairs are within the radius."""


def chord_km(radius_km: float) -> float:
    """Convert the great-circle distance `radius_km` to a chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def build_spatial_partitions(
    points: DataFrame, radius_km: float, leaf_points: int = LEAF_POINTS
) -> SpatialPartitions:
    """Partition points by `latitude` and `longitude` into patches, each with a bounded number of source patches.

    Dense cells are subdivided into patches small enough that all their points are within the radius of each other.
    """
    reach = chord_km(radius_km)
    with_cells = points.withColumn("at", _position()).withColumn(
        "cell", _grid_cell(2 * reach, crowded=False)
    )
    patch = F.when(
        F.col("count") > leaf_points, _grid_cell(reach / 2, crowded=True)
    ).otherwise(F.col("cell"))
    with_counts = skew_join(
        with_cells, hint_shuffle_hash(with_cells.groupBy("cell").count()), ["cell"]
    )
    members = materialize(with_counts.withColumn("patch", patch))

    corners = (
        F.struct(*(agg_fn(f"at.{axis}").alias(axis) for axis in AXES))
        for agg_fn in (F.min, F.max)
    )
    boxes = members.groupBy("cell", "patch").agg(_bounding_box(*corners).alias("box"))
    candidates = _explode_nearby_cells(boxes, reach).join(
        boxes.toDF("cell", "source", "source_box"), "cell"
    )
    box = F.col("box")
    source_box = F.col("source_box")
    all_in_range = (_max_box_distance(box, source_box) <= reach).alias("whole")
    links = candidates.filter(_min_box_distance(box, source_box) <= reach).select(
        "patch", "box", "source", all_in_range
    )
    return SpatialPartitions(
        members.select(*points.columns, "at", "patch"), materialize(links)
    )


def distance_to_box(point: Column, box: Column) -> Column:
    """Return the minimum distance from `point` to the bounding box `box`."""
    return _min_box_distance(_bounding_box(point, point), box)


def _position() -> Column:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return F.struct(
        *(
            (value * EARTH_RADIUS_KM).alias(axis)
            for axis, value in zip(AXES, unit_vector)
        )
    )


def _grid_cell(size_km: float, crowded: bool) -> Column:
    return F.struct(
        *(F.floor(F.col("at")[axis] / size_km).alias(axis) for axis in AXES),
        F.lit(crowded).alias("crowded"),
    )


def _bounding_box(min_corner: Column, max_corner: Column) -> Column:
    return F.struct(min_corner.alias("low"), max_corner.alias("high"))


def _explode_nearby_cells(boxes: DataFrame, reach: float) -> DataFrame:
    """Explode each patch into one row per `cell` within `reach` of its bounding box, typically 8 to 27."""
    for axis in AXES:
        bounds = F.col(f"box.low.{axis}") - reach, F.col(f"box.high.{axis}") + reach
        boxes = boxes.withColumn(
            axis,
            F.explode(F.sequence(*(F.floor(bound / (2 * reach)) for bound in bounds))),
        )
    return boxes.select(
        "patch", "box", F.struct(*AXES, F.lit(False).alias("crowded")).alias("cell")
    )


def _min_box_distance(box_a: Column, box_b: Column) -> Column:
    gaps = (
        (
            box_a["low"][axis] - box_b["high"][axis],
            box_b["low"][axis] - box_a["high"][axis],
        )
        for axis in AXES
    )
    return _euclidean_norm([F.greatest(*gap, F.lit(0.0)) for gap in gaps])


def _max_box_distance(box_a: Column, box_b: Column) -> Column:
    spans = (
        (
            box_a["high"][axis] - box_b["low"][axis],
            box_b["high"][axis] - box_a["low"][axis],
        )
        for axis in AXES
    )
    return _euclidean_norm([F.greatest(*span) for span in spans])


def _euclidean_norm(offsets: list[Column]) -> Column:
    return F.sqrt(sum(offset * offset for offset in offsets))
