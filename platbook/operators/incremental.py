"""Incrementally process the rows missing from a target. The target itself serves as the checkpoint."""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.operators.ranking import first_per_group
from platbook.operators.skew import skew_join
from platbook.sources.scratch import materialize, materialize_with_count
from platbook.sources.table import Table


def get_pending_rows(
    source: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    where: Column | str | None = None,
    first_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the source rows that match `where` and whose keys are not in the target. Null keys are always pending.

    If `first_by` is given, rows are deduplicated by key, keeping the first in that sort order.
    """
    pending = source if where is None else source.where(where)
    if first_by:
        pending = first_per_group(pending, keys, first_by)
    return (
        pending
        if target is None
        else skew_join(pending, target.select(*keys).distinct(), keys, "left_anti")
    )


def get_next_batch(
    pending: DataFrame, keys: Sequence[str], batch_rows: int
) -> DataFrame:
    """Return up to `batch_rows` pending rows with the lowest keys."""
    return pending.orderBy(*keys).limit(batch_rows)


def backlog(
    source: DataFrame, target: DataFrame | None, keys: Sequence[str], **subsets: Column
) -> DataFrame:
    """Return one row with both tables' row counts, the exact `pending` count, and an `estimate` from row counts alone.

    Each keyword argument adds a count of the pending rows that meet its condition.
    """
    target_keys = (source.limit(0) if target is None else target).select(*keys)
    joined = skew_join(
        source, target_keys.distinct().withColumn("_done", F.lit(True)), keys
    )
    is_pending = F.isnull("_done")
    source_flags = joined.select(
        F.lit(True).alias("source_rows"),
        is_pending.alias("pending"),
        *((is_pending & condition).alias(name) for name, condition in subsets.items()),
    )
    flags = source_flags.unionByName(
        target_keys.select(F.lit(True).alias("target_rows")), allowMissingColumns=True
    )
    counts = flags.agg(
        *(
            F.count_if(name).alias(name)
            for name in ("source_rows", "target_rows", "pending", *subsets)
        )
    )
    return counts.withColumn(
        "estimate", F.greatest(F.col("source_rows") - F.col("target_rows"), F.lit(0))
    )


def estimate_backlog(source: DataFrame, target: DataFrame | None) -> int:
    """Estimate the backlog from row counts, without a join. For Parquet, both counts come from file footers."""
    return max(0, source.count() - (0 if target is None else target.count()))


def iter_key_range_batches(
    df: DataFrame, row_count: int, key: Column, batch_rows: int
) -> Iterator[DataFrame]:
    """Split a materialized DataFrame into batches of about `batch_rows` rows by ranges of a non-null numeric `key`."""
    num_batches = ceil(row_count / batch_rows)
    if num_batches <= 1:
        yield from [df] * num_batches
        return
    bounds = df.agg(
        F.percentile_approx(key, [i / num_batches for i in range(1, num_batches)])
    ).first()[0]
    bounds = sorted(set(bounds))
    # Partition by batch number so each batch can be read without scanning the others.
    numbered = df.withColumn(
        "batch_number", F.size(F.filter(F.lit(bounds), lambda bound: bound < key))
    )
    partitioned = materialize(numbered, partition_by=["batch_number"])
    for batch_number in range(len(bounds) + 1):
        yield partitioned.where(F.col("batch_number") == batch_number).drop(
            "batch_number"
        )


def process_pending(
    source: DataFrame,
    target: Table,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    batch_rows: int,
    where: Column | str | None = None,
    first_by: Sequence[Column | str] = (),
) -> int:
    """Transform the pending rows in batches, append them to the target, and return the number of rows written.

    Each batch is a distributed job that is committed as a unit, so a failure loses at most one batch of work.
    """
    pending, pending_count = materialize_with_count(
        get_pending_rows(source, target.read(), keys, where, first_by)
    )
    batches = iter_key_range_batches(pending, pending_count, F.hash(*keys), batch_rows)
    return sum(target.append(transform(batch))["rows"] for batch in batches)
