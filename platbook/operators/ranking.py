"""Per-group top-N and median operators that scale to very large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.skew import null_safe_skew_join

# Values that differ by less than about 0.4% share a bucket in the median's first pass.
_BUCKETS_PER_LOG_UNIT = 256


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task sends at most `n` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "median"
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values when the count is even.

    Spark's built-in median holds all of a group's values in memory. This version first counts values in
    logarithmic buckets, then sorts only the distinct values in the buckets that contain the median.
    """
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.where(value.isNotNull())
        .groupBy(*keys, value_col)
        .count()
        .withColumn("_band", bucket)
    )

    def filter_median_rows(counts: DataFrame) -> DataFrame:
        first_rank = F.col("_below") + 1
        last_rank = F.col("_below") + F.col("count")
        midpoint = F.col("_size") / 2
        return counts.where((first_rank <= midpoint + 1) & (last_rank >= midpoint))

    def count_preceding(window_keys: Sequence[str], order_by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*window_keys).orderBy(order_by)
        ) - F.col("count")

    buckets = value_counts.groupBy(*keys, "_band").agg(F.sum("count").alias("count"))
    buckets = buckets.withColumns(
        {
            "_below": count_preceding(keys, "_band"),
            "_size": F.sum("count").over(Window.partitionBy(*keys)),
        }
    )
    candidates = null_safe_skew_join(
        value_counts,
        filter_median_rows(buckets).drop("count"),
        [*keys, "_band"],
        "inner",
    )
    candidates = candidates.withColumn(
        "_below", F.col("_below") + count_preceding([*keys, "_band"], value_col)
    )
    return (
        filter_median_rows(candidates)
        .groupBy(*keys)
        .agg(F.avg(value_col).cast("double").alias(output_col))
    )
