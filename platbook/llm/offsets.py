"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exclusive_prefix_sum(
    value: Column, group_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> Column:
    """Sum `value` over the preceding rows in each group. Each group must fit in a single task."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def with_offset(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    stripe: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `value` within each group, ordered by `stripe` and then `order_cols`.

    Each stripe (a sub-partition of a group) is sorted independently, and only the stripe totals are combined.
    Group and stripe keys must not be null.
    """
    striped_df = df.withColumn("_stripe", stripe)
    stripe_keys = [*group_cols, "_stripe"]
    totals_df = striped_df.groupBy(*stripe_keys).agg(F.sum(value).alias("_total"))
    base_offsets_df = totals_df.select(
        *stripe_keys,
        exclusive_prefix_sum(F.col("_total"), group_cols, ["_stripe"]).alias("_base")
    )
    local_offsets_df = striped_df.withColumn(
        "offset", exclusive_prefix_sum(value, stripe_keys, order_cols)
    )
    return (
        local_offsets_df.join(base_offsets_df, stripe_keys)
        .withColumn("offset", F.col("_base") + F.col("offset"))
        .drop("_stripe", "_base")
    )
