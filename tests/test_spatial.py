"""Compare spatial operators with brute-force results on duplicate points, dense clusters, the antimeridian and a pole."""

import math
import random
from datetime import date, timedelta

from platbook.operators.neighbours import RecentNeighbourFinder
from platbook.operators.proximity import (
    sum_within_radius,
    with_nearest_distance,
    with_spatial_clusters,
)
from platbook.transforms.relinking import link_by_outline
from tests.support import assert_rows_equal, create_dataframe, collect_sorted_rows


def scattered(seed, count):
    rng = random.Random(seed)

    def jitter_point(longitude, latitude, max_offset_deg):
        wrapped_lon = (
            longitude + rng.uniform(-max_offset_deg, max_offset_deg) + 180
        ) % 360 - 180
        return wrapped_lon, latitude + rng.uniform(-max_offset_deg, max_offset_deg)

    samplers = [
        lambda: (10.0, 50.0),
        lambda: jitter_point(10.0005, 50.0, 1e-6),
        lambda: jitter_point(10.001, 50.0002, 2e-4),
        lambda: jitter_point(10.0, 50.0, 4e-3),
        lambda: jitter_point(180.0, -20.0, 6e-4),
        lambda: (rng.uniform(-180, 180), 90 - rng.uniform(0, 8e-4)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


def metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


POINT_SCHEMA = "id long, layer int, longitude double, latitude double"


def test_sum_within_radius_matches_brute_force(any_spark):
    centres, points = (
        [(id, id % 2, *point) for id, point in enumerate(scattered(seed, 240))]
        for seed in (1, 2)
    )
    centres.append((-1, 7, 10.0, 50.0))
    weighted_df = create_dataframe(any_spark, POINT_SCHEMA, points).withColumnRenamed(
        "id", "weight"
    )
    actual_df = sum_within_radius(
        create_dataframe(any_spark, POINT_SCHEMA, centres),
        weighted_df,
        ["layer"],
        60,
        ["weight"],
    )
    expected = [
        (c[0], sum(p[0] for p in points if p[1] == c[1] and metres(c[2:], p[2:]) <= 60))
        for c in centres
    ]
    assert_rows_equal(actual_df.select("id", "weight"), expected)


def test_nearest_distance_matches_brute_force(any_spark):
    origins, points = (
        [(id, id % 2, *point) for id, point in enumerate(scattered(seed, 200))]
        for seed in (6, 7)
    )
    origins_df = create_dataframe(
        any_spark, POINT_SCHEMA, [*origins, (-1, 7, 10.0, 50.0)]
    )
    actual_df = with_nearest_distance(
        origins_df,
        create_dataframe(any_spark, POINT_SCHEMA, points),
        ["layer"],
        "metres",
    )
    expected = [
        (
            origin[0],
            min(
                metres(origin[2:], point[2:])
                for point in points
                if point[1] == origin[1]
            ),
        )
        for origin in origins
    ]
    assert_rows_equal(actual_df.select("id", "metres"), [*expected, (-1, None)])


def test_spatial_clusters_match_brute_force(any_spark):
    points = [(id, id % 2, *point) for id, point in enumerate(scattered(3, 400))]
    clusters = []
    for point in points:
        neighbours = {
            other
            for other in points
            if other[1] == point[1] and metres(other[2:], point[2:]) <= 30
        }
        connected_clusters = [
            cluster for cluster in clusters if neighbours.intersection(cluster)
        ]
        clusters = [
            cluster for cluster in clusters if cluster not in connected_clusters
        ] + [sum(connected_clusters, [point])]
    actual_df = with_spatial_clusters(
        create_dataframe(any_spark, POINT_SCHEMA, points),
        ["layer"],
        "id",
        30,
        "patch",
        "size",
    )
    expected = [
        (point[0], min(cluster)[0], len(cluster))
        for cluster in clusters
        for point in cluster
    ]
    assert_rows_equal(actual_df.select("id", "patch", "size"), expected)


def test_recent_neighbours_match_brute_force(any_spark):
    rng = random.Random(4)
    sale_dates = [
        date(2020, 1, 1) + timedelta(rng.choice([0, 365, 366, rng.randrange(900)]))
        for _ in range(500)
    ]
    sales = [
        (id, rng.choice([0, id % 90]), sale_dates[id], *point)
        for id, point in enumerate(scattered(5, 500))
    ]
    expected = []
    for id, parcel_id, sale_date, *point in sales:
        candidates = [
            (round(metres(point, s[3:])), s[0])
            for s in sales
            if s[1] != parcel_id and 1 <= (sale_date - s[2]).days <= 365
        ]
        nearest = sorted(pair for pair in candidates if pair[0] <= 200)[:3]
        expected += [
            (id, neighbour_id, distance, rank)
            for rank, (distance, neighbour_id) in enumerate(nearest, 1)
        ]
    sales_df = create_dataframe(
        any_spark,
        "id long, lot int, day date, longitude double, latitude double",
        sales,
    )
    assert_rows_equal(
        RecentNeighbourFinder(count=3, radius_m=200, days_back=365).of(
            sales_df, "id", "lot", "day"
        ),
        expected,
    )


def test_link_by_outline_handles_concave_shared_and_large_polygons(spark):
    def make_ring(*vertices):
        return [{"x": x, "y": y} for x, y in vertices]

    l_shape = make_ring((1, 1), (3, 1), (3, 2), (2, 2), (2, 3), (1, 3))
    parcels = [
        ("flat 1", l_shape),
        ("flat 1", l_shape),
        ("flat 2", l_shape),
        ("flat 2", l_shape[::-1]),
        ("scattered", l_shape[::-1]),
        ("scattered", l_shape[1:] + l_shape[:1]),
        ("scattered", make_ring((1, 1), (1.6, 1), (1.6, 1.6), (1, 1.6))),
        *(
            (parcel_id, make_ring((7, 1), (8, 1), (8, 2)))
            for parcel_id in ("scattered", "shed 1", "shed 2")
        ),
        ("estate", make_ring((-170, -80), (-170, -80), (-10, -80), (-90, 80))),
        ("line", make_ring((5, 5), (6, 6))),
        ("broken", make_ring((0, 0), (9, 0), (9, 9))),
        ("unmapped", None),
    ]
    points = [
        (1.5, 1.5),
        (2.5, 2.5),
        (3 + 5e-10, 1.5),
        (3 + 5e-9, 1.5),
        (2, 2),
        (1.5, 2),
        (-90, 0),
        (5.5, 5.5),
    ]
    geocodes = [(key, *point) for key, point in enumerate([*points, (0, 0), (1, None)])]
    links = link_by_outline(
        create_dataframe(
            spark, "address_key long, longitude double, latitude double", geocodes
        ),
        create_dataframe(
            spark,
            "parcel_id string, outline array<struct<x: double, y: double>>",
            parcels,
        ),
    )
    shared_match, no_match = ("flat 1", 3), (None, 0)
    expected = [
        shared_match,
        no_match,
        shared_match,
        no_match,
        shared_match,
        shared_match,
        ("estate", 1),
        no_match,
    ]
    assert collect_sorted_rows(links) == [
        (key, *link) for key, link in enumerate(expected)
    ]
