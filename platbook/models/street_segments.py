"""Cluster streets by their historical and recent vacancy rates."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.logic import sum_columns
from platbook.sources.scratch import materialize, materialize_with_count
from platbook.transforms.addresses import is_vacant

RATES = ["early_rate", "late_rate"]


def street_rates(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Compute vacancy rates before and from `cutoff` for each street with rows in both periods."""
    vacant = is_vacant().cast("double")
    is_late = F.col("start_date") >= cutoff
    return (
        snapshots.groupBy("zip_code", "street_name")
        .agg(
            F.avg(F.when(~is_late, vacant)).alias("early_rate"),
            F.avg(F.when(is_late, vacant)).alias("late_rate"),
        )
        .dropna()
    )


def cluster_streets(
    snapshots: DataFrame, cutoff: date, num_clusters: int = 4
) -> DataFrame:
    """Cluster streets by k-means on their two vacancy rates. Segments are numbered by ascending mean late_rate."""
    streets = materialize(street_rates(snapshots, cutoff))
    points, point_count = materialize_with_count(streets.groupBy(*RATES).count())
    if not point_count:
        return streets.withColumn("segment", F.lit(None).cast("int"))

    centroids = (
        _fit_kmeans(points, num_clusters)
        if point_count > num_clusters
        else [points.first()[:2]]
    )
    while True:
        nearest = _nearest_centroid(centroids)
        means = (
            streets.groupBy(nearest["centre"])
            .agg(F.avg("late_rate"), F.avg("early_rate"))
            .collect()
        )
        if len(means) == min(num_clusters, point_count):
            break
        # A cluster is empty, so seed a new one with the point farthest from its nearest centroid.
        farthest_point = points.orderBy(nearest["distance"].desc(), *RATES).first()
        centroids = [
            *(centroids[cluster_id] for cluster_id, *_ in means),
            farthest_point[:2],
        ]

    sorted_ids = [
        cluster_id
        for cluster_id, *_ in sorted(
            means, key=lambda row: [round(mean, 12) for mean in row[1:]]
        )
    ]
    return streets.withColumn(
        "segment", F.array_position(F.lit(sorted_ids), nearest["centre"]).cast("int")
    )


def _fit_kmeans(points: DataFrame, num_clusters: int) -> list[list[float]]:
    vectors = VectorAssembler(inputCols=RATES, outputCol="features").transform(points)
    model = KMeans(
        k=num_clusters, weightCol="count", maxIter=200, tol=1e-6, seed=1
    ).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(centroids: list) -> Column:
    """Return the index (`centre`) of the nearest centroid and the squared `distance` to it."""
    distances = [
        sum_columns((F.col(rate) - value) ** 2 for rate, value in zip(RATES, centroid))
        for centroid in centroids
    ]
    candidates = [
        F.struct(distance.alias("distance"), F.lit(index).alias("centre"))
        for index, distance in enumerate(distances)
    ]
    return F.array_min(F.array(*candidates))
