"""Point-in-polygon spatial join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.geo import polygon_contains, polygon_edges
from platbook.operators.skew import skew_join
from platbook.sources.scratch import materialize

# Maximum distance, in degrees, at which a point is considered to lie on an edge.
EDGE_TOLERANCE = 1e-9


def join_points_to_polygons(
    points: DataFrame, polygons: DataFrame, x_col: str, y_col: str, ring_col: str
) -> DataFrame:
    """Join `points` to the `polygons` that contain them, dropping the ring column.

    Each polygon is indexed in a grid just coarse enough that it overlaps at most four cells. A large polygon
    therefore costs no more than a small one, and each cell holds few polygons at any density. Each point is looked
    up once per grid resolution in use; cell sizes are powers of four, so there are at most twenty resolutions.
    """

    def get_bounds(axis: str) -> Column:
        values = F.col(ring_col)[axis]
        low = F.array_min(values) - EDGE_TOLERANCE
        high = F.array_max(values) + EDGE_TOLERANCE
        return F.struct(low.alias("low"), high.alias("high"))

    x_bounds = F.col("_across")
    y_bounds = F.col("_up")
    cell_size = F.col("_side")
    max_extent = F.greatest(
        x_bounds["high"] - x_bounds["low"], y_bounds["high"] - y_bounds["low"]
    )
    with_bounds = polygons.withColumns(
        {"_across": get_bounds("x"), "_up": get_bounds("y")}
    )
    with_bounds = materialize(
        with_bounds.withColumn("_side", F.pow(4.0, F.ceil(F.log(4.0, max_extent))))
    )
    cell_sizes = [row[0] for row in with_bounds.select(cell_size).distinct().collect()]

    def explode_cell_indices(bounds: Column) -> Column:
        return F.explode(
            F.sequence(
                F.floor(bounds["low"] / cell_size), F.floor(bounds["high"] / cell_size)
            )
        )

    indexed_polygons = with_bounds.withColumn(
        "_column", explode_cell_indices(x_bounds)
    ).withColumn("_row", explode_cell_indices(y_bounds))
    probes = points.withColumn(
        "_side", F.explode(F.lit(cell_sizes).cast("array<double>"))
    ).withColumns(
        {
            "_column": F.floor(F.col(x_col) / cell_size),
            "_row": F.floor(F.col(y_col) / cell_size),
        }
    )
    in_bounds = F.col(x_col).between(x_bounds["low"], x_bounds["high"]) & F.col(
        y_col
    ).between(y_bounds["low"], y_bounds["high"])
    in_polygon = polygon_contains(
        polygon_edges(F.col(ring_col)), F.col(x_col), F.col(y_col), EDGE_TOLERANCE
    )
    candidates = skew_join(
        probes, indexed_polygons, ["_side", "_column", "_row"], "inner"
    )
    return candidates.where(in_bounds & in_polygon).drop(
        "_side", "_column", "_row", "_across", "_up", ring_col
    )
