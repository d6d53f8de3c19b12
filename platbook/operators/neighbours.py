"""Find each point's k nearest neighbours within a lookback window."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators import cells
from platbook.operators.cells import AXES, Box
from platbook.operators.ranking import top_n_per_group
from platbook.operators.skew import skew_join
from platbook.sources.frames import union_all
from platbook.sources.scratch import materialize

# Dense cells narrower than this are also subdivided by day, since location barely separates their points.
COLOCATED_EXTENT_M = 0.25
DAY_SLICES = 16

# A query point's id, subject, position and day, and current search radius.
_QUERY_POINT_COLUMNS = ("seeker", "own_subject", "origin", "bound_m")


@dataclass(frozen=True)
class RecentNeighbourFinder:
    """Finds the `count` nearest points within `radius_m` that are 1 to `days_back` days older.

    Distances are rounded to whole metres and ties are broken by smallest id. The result is exact. In dense cells
    the search radius shrinks as neighbours are found, so the work per point stays small at any density.
    """

    count: int
    radius_m: int
    days_back: int

    def of(
        self, points: DataFrame, id_col: str, subject_col: str, date_col: str
    ) -> DataFrame:
        """Return `id_col`, neighbour, distance_m and rank, excluding same-subject pairs. Input ids must be unique."""
        chord_radius = cells.arc_to_chord(self.radius_m + 1)
        cell_sizes = {**dict.fromkeys(AXES, 2 * chord_radius), "day": self.days_back}
        site = cells.to_cartesian().withField("day", F.unix_date(date_col))
        indexed_points = points.select(id_col, subject_col, site).toDF(
            "neighbour", "subject", "site"
        )
        indexed_points = materialize(
            indexed_points.withColumn("cell", cells.cell_of(F.col("site"), cell_sizes))
        )

        query_points = indexed_points.select(
            "neighbour", "subject", "site", F.lit(self.radius_m)
        ).toDF(*_QUERY_POINT_COLUMNS)
        ranges = {
            **cells.expand_box(Box.at(F.col("origin")), chord_radius),
            "day": self._days,
        }
        probes = cells.explode_overlapping_cells(query_points, ranges, cell_sizes)
        candidate_dfs = []
        for sparse_points, dense_points in cells.iter_grid_levels(
            indexed_points, [], _subdivide_by_location_and_day
        ):
            candidate_dfs.append(self._candidates(probes, sparse_points))
            if dense_points is not None:
                child_probes = materialize(
                    self._promising_children(probes, dense_points)
                )
                candidate_dfs.append(
                    self._candidates(
                        child_probes.where("uniform"), self._shortlists(dense_points)
                    )
                )
                probes = child_probes.where(~F.col("uniform"))
        nearest = top_n_per_group(
            union_all(candidate_dfs),
            ["seeker"],
            ["distance_m", "neighbour"],
            self.count,
        )
        return nearest.withColumnRenamed("seeker", id_col)

    @property
    def _days(self) -> tuple[Column, Column]:
        """The first and last day of a query point's lookback window."""
        return F.col("origin.day") - self.days_back, F.col("origin.day") - 1

    def _distance_if_eligible(self, candidate: Column) -> Column:
        is_eligible = candidate["site"]["day"].between(*self._days) & (
            candidate["subject"] != F.col("own_subject")
        )
        return F.when(
            is_eligible,
            _chord_to_rounded_metres(
                cells.chord_distance(F.col("origin"), candidate["site"])
            ),
        )

    def _candidates(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        return (
            skew_join(probes, points, ["cell"], "inner")
            .withColumn(
                "distance_m", self._distance_if_eligible(F.struct("site", "subject"))
            )
            .where(F.col("distance_m") <= F.col("bound_m"))
            .select("seeker", "neighbour", "distance_m")
        )

    def _promising_children(
        self, probes: DataFrame, dense_points: DataFrame
    ) -> DataFrame:
        """Expand probes of dense cells to their child cells, pruning those that cannot contain a neighbour.

        Each child contributes its oldest or newest point as a sample, and the nearest `count` samples bound the
        search radius. In a `uniform` child all points are in the lookback window and equidistant, so they rank by id.
        """
        point = F.struct("site", "subject")
        children = dense_points.groupBy("cell", "child").agg(
            cells.bounding_box([*AXES, "day"]).alias("box"),
            F.min_by(point, "site.day").alias("oldest"),
            F.max_by(point, "site.day").alias("newest"),
        )
        box = Box.named("box")
        origin = Box.at(F.col("origin"))
        min_dist = _chord_to_rounded_metres(box.nearest(origin))
        max_dist = _chord_to_rounded_metres(box.farthest(origin))
        first_day, last_day = self._days
        overlaps_lookback = (box.high["day"] >= first_day) & (
            box.low["day"] <= last_day
        )
        within_lookback = (box.low["day"] >= first_day) & (box.high["day"] <= last_day)
        sample_dist = F.least(
            self._distance_if_eligible(F.col("oldest")),
            self._distance_if_eligible(F.col("newest")),
        )
        sample_window = (
            Window.partitionBy("seeker")
            .orderBy(F.asc_nulls_last("sample_m"))
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return (
            skew_join(probes, children, ["cell"], "inner")
            .where(overlaps_lookback & (min_dist <= F.col("bound_m")))
            .withColumns(
                {
                    "nearest_m": min_dist,
                    "sample_m": sample_dist,
                    "uniform": within_lookback & (min_dist == max_dist),
                }
            )
            .withColumn(
                "bound_m",
                F.least(
                    "bound_m", F.nth_value("sample_m", self.count).over(sample_window)
                ),
            )
            .where(F.col("nearest_m") <= F.col("bound_m"))
            .select(*_QUERY_POINT_COLUMNS, F.col("child").alias("cell"), "uniform")
        )

    def _shortlists(self, dense_points: DataFrame) -> DataFrame:
        """Keep enough points per child cell to include its `count` smallest ids after excluding any one subject."""
        per_subject = top_n_per_group(
            dense_points, ["child", "subject"], ["neighbour"], self.count
        )
        per_child = top_n_per_group(
            per_subject, ["child"], ["neighbour"], 2 * self.count
        )
        return per_child.select(
            "neighbour", "subject", "site", F.col("child").alias("cell")
        )


def _chord_to_rounded_metres(chord: Column) -> Column:
    return F.floor(cells.chord_to_arc(chord) + 0.5)


def _subdivide_by_location_and_day(site: Column, box: Box) -> list[Column]:
    day_index = cells.slice_index(site, box, "day", box.extent("day"), DAY_SLICES)
    return [
        *cells.quartered(site, box),
        F.when(box.extent(*AXES) < COLOCATED_EXTENT_M, day_index).otherwise(0),
    ]
