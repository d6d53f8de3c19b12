"""Skew-safe expansion of deduplicated rows back into one row per copy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_AT_ONCE = 4_096


def explode_copies(
    distinct_rows: DataFrame, key_col: str, max_copies: int
) -> DataFrame:
    """Repeat each row `copies` times and add a `copy` index. Rows with many copies are spread across partitions."""
    chunks = distinct_rows.withColumn("run", F.lit(0).cast("long"))
    if max_copies > COPIES_AT_ONCE:
        extra_offsets = F.explode(
            F.sequence(
                F.lit(COPIES_AT_ONCE), F.col("copies") - 1, F.lit(COPIES_AT_ONCE)
            )
        )
        extra_chunks = distinct_rows.where(F.col("copies") > COPIES_AT_ONCE).withColumn(
            "run", extra_offsets
        )
        n_partitions = int(
            distinct_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunks = chunks.unionByName(
            extra_chunks.repartition(n_partitions, key_col, "run")
        )
    last_copy = F.least(F.col("run") + COPIES_AT_ONCE, F.col("copies")) - 1
    return chunks.withColumn("copy", F.explode(F.sequence("run", last_copy))).drop(
        "run"
    )
