"""Window operations over ordered groups, including groups far too large for a single task.

Lag, lead and runs of equal values all reduce to a forward fill: give each row the last non-null
value among the preceding rows. A computation written in terms of `ForwardFill` runs as a plain window for
non-skewed keys, and over range partitions across the cluster for hot keys.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.skew import HotKeys, null_safe_skew_join
from platbook.sources.scratch import materialize


class ForwardFill(Protocol):
    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        name: str,
        value: Column,
        reverse: bool = False,
    ) -> DataFrame:
        """Add column `name` with the previous non-null `value` in each row's group, or the next one if `reverse`."""


def _build_sort_order(columns: Sequence[str], reverse: bool) -> list[Column]:
    return [F.desc(name) if reverse else F.asc(name) for name in columns]


def carry_in_one_task(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    value: Column,
    reverse: bool = False,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*_build_sort_order(order, reverse))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumn(name, F.last(value, ignorenulls=True).over(window))


def carry_across_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    value: Column,
    reverse: bool = False,
) -> DataFrame:
    """Range-partition the rows into blocks, forward fill each, and propagate each block's last value to the next."""
    partitioned = rows.withColumn("_value", value).repartitionByRange(
        *_build_sort_order([*keys, *order], reverse)
    )
    # Range bounds are sampled, so materialize the blocks to keep them consistent across both uses below.
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    block_keys = [*keys, "_block"]

    last_by = F.min_by if reverse else F.max_by
    last_value = last_by("_value", F.when(F.isnotnull("_value"), F.struct(*order)))
    block_last_values = blocks.groupBy(*block_keys).agg(last_value.alias("_tail"))
    initial_values = carry_in_one_task(
        block_last_values, keys, ["_block"], "_inherited", F.col("_tail")
    ).drop("_tail")

    joined = null_safe_skew_join(blocks, initial_values, block_keys)
    filled = carry_in_one_task(
        joined, block_keys, order, name, F.col("_value"), reverse
    )
    return filled.withColumn(name, F.coalesce(name, "_inherited")).drop(
        "_value", "_block", "_inherited"
    )


def apply_to_ordered_groups(
    rows: DataFrame,
    hot_keys: HotKeys,
    transform: Callable[[DataFrame, ForwardFill], DataFrame],
) -> DataFrame:
    """Apply `transform` separately to non-skewed and hot keys, passing the appropriate forward fill for each."""
    regular_df, hot_df = hot_keys.split(rows)
    result = transform(regular_df, carry_in_one_task)
    return (
        result
        if hot_df is None
        else result.unionByName(transform(hot_df, carry_across_tasks))
    )
