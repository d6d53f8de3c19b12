"""Column expressions for points, distances and polygons. Coordinates are WGS84 degrees, with x as longitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_SRID = 4326
EARTH_RADIUS_M = 6_371_000.0


def make_point(longitude: Column, latitude: Column) -> Column:
    """Build an (x, y, srid) struct, or return null if either coordinate is null."""
    point = F.struct(
        longitude.alias("x"), latitude.alias("y"), F.lit(WGS84_SRID).alias("srid")
    )
    return F.when(longitude.isNotNull() & latitude.isNotNull(), point)


def point_text(point: Column) -> Column:
    """Format a point as extended well-known text (EWKT) for spatial databases and GIS tools."""
    return F.concat(
        F.lit("SRID="),
        point["srid"],
        F.lit(";POINT("),
        point["x"],
        F.lit(" "),
        point["y"],
        F.lit(")"),
    )


def is_valid_point(longitude: Column, latitude: Column) -> Column:
    """Check that coordinates are in range and not the (0, 0) placeholder from failed lookups. Never returns null."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def has_valid_point() -> Column:
    """Apply `is_valid_point` to the `longitude` and `latitude` columns."""
    return is_valid_point(F.col("longitude"), F.col("latitude"))


def valid_point() -> Column:
    """Build a point from the `longitude` and `latitude` columns, or return null if they are invalid."""
    return F.when(has_valid_point(), make_point(F.col("longitude"), F.col("latitude")))


def distance_m(a: Column, b: Column) -> Column:
    """Return the haversine (great-circle) distance in metres, or null if either point is null."""
    sin_half_dlat = F.sin(F.radians(b["y"] - a["y"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["x"] - a["x"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(a["y"]))
        * F.cos(F.radians(b["y"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def is_valid_polygon(ring: Column) -> Column:
    """Check that a ring has at least three (x, y) vertices and that all are valid points."""
    return (F.size(ring) >= 3) & F.forall(
        ring, lambda vertex: is_valid_point(vertex["x"], vertex["y"])
    )


def polygon_edges(ring: Column) -> Column:
    """Return a ring's edges as structs of vertices `a` and `b`, including the closing edge."""
    next_vertices = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(
        ring, next_vertices, lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )


def polygon_contains(edges: Column, x: Column, y: Column, tolerance: float) -> Column:
    """Check whether (x, y) is inside the polygon (even-odd ray casting) or within `tolerance` of an edge."""

    def crosses_ray(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        crossing_x = a["x"] + F.try_divide(
            (y - a["y"]) * (b["x"] - a["x"]), b["y"] - a["y"]
        )
        return ((a["y"] > y) != (b["y"] > y)) & (x < crossing_x)

    def is_near_edge(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        dx = b["x"] - a["x"]
        dy = b["y"] - a["y"]
        px = x - a["x"]
        py = y - a["y"]
        projection = F.least(
            F.greatest(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0)),
            F.lit(1),
        )
        return F.hypot(px - projection * dx, py - projection * dy) <= tolerance

    return (F.size(F.filter(edges, crosses_ray)) % 2 == 1) | F.exists(
        edges, is_near_edge
    )
