"""Exact geospatial proximity queries: radius aggregation, nearest-neighbour distance and spatial clustering.

All inputs have valid `longitude` and `latitude` columns. Points are compared pairwise only in sparse grid
cells. Dense cells are resolved using their child cells' bounding boxes, which avoids a quadratic join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.geo import distance_m, make_point
from platbook.operators import cells
from platbook.operators.cells import (
    AXES,
    Box,
    bounding_box,
    cell_of,
    chord_distance,
    arc_to_chord,
    to_cartesian,
)
from platbook.operators.graph import connected_components
from platbook.operators.skew import skew_join
from platbook.sources.frames import union_all
from platbook.sources.scratch import materialize


def sum_within_radius(
    centres: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    measures: Sequence[str],
) -> DataFrame:
    """Add to each centre the sums of `measures` over the points within `radius_m` that match it on `keys`."""
    chord_radius = arc_to_chord(radius_m)
    cell_sizes = dict.fromkeys(AXES, 2 * chord_radius)
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    sites = points.groupBy(*keys, to_cartesian().alias("site")).agg(*sum_exprs)
    sites = materialize(sites.withColumn("cell", cell_of(F.col("site"), cell_sizes)))

    location_keys = [*keys, "longitude", "latitude"]
    origins = (
        centres.select(*location_keys).distinct().withColumn("origin", to_cartesian())
    )
    probes = cells.explode_overlapping_cells(
        origins, cells.expand_box(Box.at(F.col("origin")), chord_radius), cell_sizes
    )
    totals = (
        _find_sites_within_radius(probes, sites, keys, chord_radius, measures)
        .groupBy(*location_keys)
        .agg(*sum_exprs)
    )
    return skew_join(centres, totals, location_keys).fillna(0, list(measures))


def _find_sites_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    chord_radius: float,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Match each probe to the sites in its `cell` that are within `chord_radius` of its `origin`.

    Returns one row per match. A child cell entirely within the radius is returned as one aggregated row.
    """
    cell_keys = [*keys, "cell"]
    probe_cols = [name for name in probes.columns if name != "cell"]
    origin = Box.at(F.col("origin"))
    box = Box.named("box")
    matches = []
    for sparse, dense in cells.iter_grid_levels(sites, keys):
        pairs = skew_join(probes, sparse, cell_keys, "inner")
        matches.append(
            pairs.where(chord_distance(F.col("origin"), F.col("site")) <= chord_radius)
        )
        if dense is not None:
            children = dense.groupBy(*cell_keys, "child").agg(
                bounding_box().alias("box"),
                *(F.sum(name).alias(name) for name in measures),
            )
            overlaps = skew_join(probes, children, cell_keys, "inner").where(
                box.nearest(origin) <= chord_radius
            )
            overlaps = materialize(
                overlaps.withColumn("whole", box.farthest(origin) <= chord_radius).drop(
                    "box", "cell"
                )
            )
            matches.append(overlaps.where("whole"))
            probes = overlaps.where(~F.col("whole")).select(
                *probe_cols, F.col("child").alias("cell")
            )
    return union_all(df.select(*probe_cols, *measures) for df in matches)


def with_nearest_distance(
    df: DataFrame, points: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the distance in metres from each row to the nearest point matching on `keys`, or null if there is none."""
    point = make_point(F.col("longitude"), F.col("latitude"))
    root_cell = F.array().cast("array<long>")
    probe_keys = [*keys, "start"]
    cell_keys = [*keys, "cell"]
    sites = points.select(
        *keys, point.alias("end"), to_cartesian().alias("site")
    ).distinct()
    df = df.withColumn("start", point)
    probes = (
        df.select(*probe_keys, to_cartesian().alias("origin"))
        .distinct()
        .withColumn("cell", root_cell)
    )

    candidates = []
    for sparse, dense in cells.iter_grid_levels(
        materialize(sites.withColumn("cell", root_cell)), keys
    ):
        candidates.append(
            skew_join(probes, sparse, cell_keys, "inner").select(*probe_keys, "end")
        )
        if dense is not None:
            # Sample one point per child cell to bound the nearest distance, then prune cells entirely beyond it.
            children = dense.groupBy(*cell_keys, "child").agg(
                bounding_box().alias("box"), F.min("site").alias("sample")
            )
            origin = F.col("origin")
            probes = materialize(
                skew_join(probes, children, cell_keys, "inner")
                .withColumn("nearest", Box.named("box").nearest(Box.at(origin)))
                .withColumn(
                    "bound",
                    F.min(chord_distance(origin, F.col("sample"))).over(
                        Window.partitionBy(*probe_keys)
                    ),
                )
                .where(F.col("nearest") <= F.col("bound"))
                .select(*probe_keys, "origin", F.col("child").alias("cell"))
            )
    nearest = (
        union_all(candidates)
        .groupBy(*probe_keys)
        .agg(F.min(distance_m(F.col("start"), F.col("end"))).alias(output_col))
    )
    return skew_join(df, nearest, probe_keys).drop("start")


def with_spatial_clusters(
    points: DataFrame,
    keys: Sequence[str],
    id_col: str,
    radius_m: float,
    cluster_col: str,
    size_col: str,
) -> DataFrame:
    """Add each point's cluster ID and size, linking points that match on `keys` and are at most `radius_m` apart.

    `cluster_col` is the minimum `id_col` in the connected component. Cells are small enough that all their
    points are linked, so cells serve as the graph nodes and each has a bounded number of neighbours.
    """
    chord_radius = arc_to_chord(radius_m)
    cell_size = 0.99 * chord_radius / math.sqrt(len(AXES))
    indexed = points.withColumn("site", to_cartesian()).withColumn(
        "cell", cell_of(F.col("site"), dict.fromkeys(AXES, cell_size))
    )
    indexed = materialize(indexed)
    nodes = indexed.groupBy(*keys, "cell").agg(
        bounding_box().alias("box"),
        F.min("site").alias("sample"),
        F.min(id_col).alias(cluster_col),
        F.count("*").alias(size_col),
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    components = connected_components(
        _build_cell_edges(
            nodes, indexed, keys, chord_radius, 2 * (chord_radius + cell_size)
        )
    )
    nodes = skew_join(nodes, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = nodes.groupBy("component").agg(
        F.min(cluster_col).alias(cluster_col), F.sum(size_col).alias(size_col)
    )
    labels = skew_join(
        nodes.select(*keys, "cell", "component"), clusters, ["component"], "inner"
    )
    return skew_join(indexed, labels, [*keys, "cell"], "inner").drop(
        "site", "cell", "component"
    )


def _build_cell_edges(
    nodes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    chord_radius: float,
    search_cell_size: float,
) -> DataFrame:
    """Return edges (node, parent) between cells that have a pair of points within `chord_radius`."""
    cell_sizes = dict.fromkeys(AXES, search_cell_size)
    summary = F.struct("node", "cell", "box", "sample")
    node_probes = cells.explode_overlapping_cells(
        nodes.select(*keys, summary.alias("a")),
        cells.expand_box(Box.named("a.box"), search_cell_size / 2),
        cell_sizes,
    )
    node_index = nodes.select(
        *keys, summary.alias("b"), cell_of(F.col("sample"), cell_sizes).alias("cell")
    )
    is_candidate = (F.col("a.node") < F.col("b.node")) & (
        Box.named("a.box").nearest(Box.named("b.box")) <= chord_radius
    )
    pairs = materialize(
        skew_join(node_probes, node_index, [*keys, "cell"], "inner")
        .where(is_candidate)
        .select(
            *keys,
            F.col("a.node").alias("node"),
            F.col("b.node").alias("parent"),
            F.when(
                chord_distance(F.col("a.sample"), F.col("b.sample")) > chord_radius,
                F.struct("a.cell", F.col("b.cell").alias("other_cell"), "b.box"),
            ).alias("doubt"),
        )
    )

    # If the two samples are too far apart to confirm an edge, probe the second cell with each site of the first.
    sites = materialize(points.select(*keys, "cell", "site").distinct())
    unconfirmed = pairs.where(F.isnotnull("doubt")).select(
        *keys, "node", "parent", "doubt.*"
    )
    probes = (
        skew_join(sites, unconfirmed, [*keys, "cell"], "inner")
        .where(Box.named("box").nearest(Box.at(F.col("site"))) <= chord_radius)
        .select(
            *keys,
            "node",
            "parent",
            F.col("site").alias("origin"),
            F.col("other_cell").alias("cell"),
        )
    )
    confirmed = _find_sites_within_radius(probes, sites, keys, chord_radius)
    return union_all(
        df.select("node", "parent")
        for df in (pairs.where(F.isnull("doubt")), confirmed)
    )
