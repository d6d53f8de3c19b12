"""Tuning parameters read from the Spark session config. They affect how work is partitioned, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed and split across tasks instead of being sorted in one.
HOT_KEY_ROWS = Setting("spark.platbook.hotKeyRows", 50_000)

# Target number of snapshot rows per sort task.
ROWS_PER_SORT_TASK = Setting("spark.platbook.sortedRows", 250_000)

# Grid cells with more points than this are subdivided before points are compared.
DENSE_CELL_POINTS = Setting("spark.platbook.crowdedCellPoints", 256)

# Number of graph edges that a Python worker holds in memory at once.
GRAPH_CHUNK_ROWS = Setting("spark.platbook.graphChunkRows", 1_000_000)
