"""Helpers for creating, repartitioning, unioning and writing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL. Wide projections use SQL strings because they are faster to plan."""
    return "`" + name.replace("`", "``") + "`"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df if records else df.where(F.lit(False))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits (e.g. compressed files) so that expensive parsing uses all cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > parallelism
        else rows.repartition(parallelism)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def write_with_counts(
    rows: DataFrame,
    path: str,
    conditions: dict[str, Column],
    columns: Sequence[str] = ("*",),
    partition_by: Sequence[str] = (),
    mode: str = "error",
    **options: str,
) -> dict[str, int]:
    """Write the SQL expressions in `columns` to Parquet, collecting total and per-condition row counts in one pass."""
    observation = Observation()
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    observed_df = rows.observe(observation, F.count("*").alias("rows"), *count_exprs)
    observed_df.selectExpr(*columns).write.options(**options).partitionBy(
        *partition_by
    ).parquet(path, mode)
    return dict(observation.get)
