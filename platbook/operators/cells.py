"""An adaptive spatial grid over the globe that recursively subdivides dense cells.

A point's `site` is its Cartesian position, in metres from the Earth's centre. Chord distance increases with
great-circle distance, so neither the poles nor the antimeridian need special handling.
A `cell` is an array of indices: those of a top-level grid cube, followed by the path to one of its subdivisions.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.geo import EARTH_RADIUS_M
from platbook.functions.logic import sum_columns
from platbook.operators.skew import skew_join
from platbook.settings import DENSE_CELL_POINTS
from platbook.sources.scratch import materialize, materialize_with_count

AXES = ("x", "y", "z")


def to_cartesian(
    longitude: Column | str = "longitude", latitude: Column | str = "latitude"
) -> Column:
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    parallel_radius = EARTH_RADIUS_M * F.cos(lat_rad)
    position = (
        parallel_radius * F.cos(lon_rad),
        parallel_radius * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    )
    return F.struct(*(value.alias(axis) for value, axis in zip(position, AXES)))


def arc_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(metres / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord: Column) -> Column:
    return 2 * EARTH_RADIUS_M * F.asin(chord / (2 * EARTH_RADIUS_M))


def _euclidean_norm(offsets: Sequence[Column]) -> Column:
    return F.sqrt(sum_columns(offset * offset for offset in offsets))


def chord_distance(a: Column, b: Column) -> Column:
    return _euclidean_norm([a[axis] - b[axis] for axis in AXES])


@dataclass(frozen=True)
class Box:
    """An axis-aligned bounding box, defined by its minimum and maximum coordinates."""

    low: Column
    high: Column

    @classmethod
    def named(cls, name: str) -> "Box":
        return cls(F.col(f"{name}.low"), F.col(f"{name}.high"))

    @classmethod
    def at(cls, site: Column) -> "Box":
        return cls(site, site)

    def nearest(self, other: "Box") -> Column:
        """Return a lower bound on the distance between a point in this box and one in `other`."""
        return _euclidean_norm(
            [
                F.greatest(
                    self.low[a] - other.high[a], other.low[a] - self.high[a], F.lit(0.0)
                )
                for a in AXES
            ]
        )

    def farthest(self, other: "Box") -> Column:
        """Return an upper bound on the distance between a point in this box and one in `other`."""
        return _euclidean_norm(
            [
                F.greatest(self.high[a] - other.low[a], other.high[a] - self.low[a])
                for a in AXES
            ]
        )

    def extent(self, *axes: str) -> Column:
        return F.greatest(
            F.lit(0), *(self.high[axis] - self.low[axis] for axis in axes)
        )


def bounding_box(axes: Sequence[str] = AXES) -> Column:
    """Aggregate the `site` column into a bounding box struct that `Box.named` can read."""
    low, high = (
        F.struct(*(agg_func(f"site.{axis}").alias(axis) for axis in axes))
        for agg_func in (F.min, F.max)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def cell_of(site: Column, cell_sizes: dict[str, float]) -> Column:
    return F.array(
        *(F.floor(site[axis] / cell_size) for axis, cell_size in cell_sizes.items())
    )


def explode_overlapping_cells(
    df: DataFrame,
    ranges: dict[str, tuple[Column, Column]],
    cell_sizes: dict[str, float],
) -> DataFrame:
    """Explode each row into one row per `cell` that overlaps the given range on every axis."""
    for axis, cell_size in cell_sizes.items():
        first, last = (F.floor(bound / cell_size) for bound in ranges[axis])
        df = df.withColumn(f"_{axis}", F.explode(F.sequence(first, last)))
    index_cols = [f"_{axis}" for axis in cell_sizes]
    return df.withColumn("cell", F.array(*index_cols)).drop(*index_cols)


def expand_box(box: Box, margin: float) -> dict[str, tuple[Column, Column]]:
    return {axis: (box.low[axis] - margin, box.high[axis] + margin) for axis in AXES}


def slice_index(
    site: Column, box: Box, axis: str, extent: Column, num_slices: int
) -> Column:
    """Return the site's index among `num_slices` equal slices of `extent`, starting at the box's lower bound."""
    fraction = F.coalesce(F.try_divide(site[axis] - box.low[axis], extent), F.lit(0.0))
    return F.least(F.floor(fraction * num_slices), F.lit(num_slices - 1))


def quartered(site: Column, box: Box) -> list[Column]:
    """Return the site's per-axis indices when the box is split into cubes a quarter of its longest side."""
    return [slice_index(site, box, axis, box.extent(*AXES), 4) for axis in AXES]


def iter_grid_levels(
    points: DataFrame,
    group_cols: Sequence[str],
    subdivide: Callable[[Column, Box], list[Column]] = quartered,
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Subdivide dense cells until all are sparse. `points` must be materialized and have `site` and `cell` columns.

    Each level yields the points in sparse cells, and the points in dense cells along with their `child`
    cell for the next level. At the last level the latter is None. A child cell whose points all share
    one site is treated as sparse, since its bounding box fully describes it.
    """
    cell_keys = [*group_cols, "cell"]
    box = Box.named("box")
    threshold = DENSE_CELL_POINTS.of(points.sparkSession)
    is_dense = F.col("points") > threshold
    while True:
        cell_stats = points.groupBy(*cell_keys).agg(
            F.count("*").alias("points"),
            bounding_box(points.schema["site"].dataType.names).alias("box"),
        )
        dense_cells, dense_cell_count = materialize_with_count(
            cell_stats.where(is_dense).drop("points")
        )
        if not dense_cell_count:
            yield points, None
            return
        child = F.concat("cell", F.array(*subdivide(F.col("site"), box)))
        dense_points = materialize(
            skew_join(points, dense_cells, cell_keys, "inner")
            .withColumn("child", child)
            .drop("box")
        )
        yield skew_join(points, dense_cells, cell_keys, "left_anti"), dense_points
        points = dense_points.drop("cell").withColumnRenamed("child", "cell")
        is_dense = (F.col("points") > threshold) & (box.low != box.high)
