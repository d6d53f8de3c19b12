"""Shuffle a corpus into equal-sized shards with a two-pass external shuffle.

The first pass assigns rows to small buckets by a seeded hash. The second applies a Fisher-Yates shuffle within
each bucket. Concatenating the buckets gives a uniformly random permutation, which is split into shards. Only Spark
built-ins are used, and the result depends only on the seed and row content, so task retries are deterministic.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.llm.columns import integer_divide
from platbook.llm.copies import explode_copies
from platbook.llm.offsets import with_offset
from platbook.sources.filesystem import escape_glob
from platbook.sources.scratch import materialize

# Number of buckets whose cumulative offsets are computed in one task.
RUN_LENGTH = 4_096


@dataclass(frozen=True)
class BucketSize:
    """Upper bounds on the average bucket size. Computing a row's shuffled position takes up to `rows` steps."""

    rows: int = 256
    text_bytes: int = 16 * 2**20


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_size: BucketSize = BucketSize(),
) -> DataFrame:
    """Add `shard`, from 0 to `n_shards` - 1, and `slot`, a contiguous zero-based index within each shard.

    Shard sizes differ by at most one row, with the larger shards first. Each output partition holds consecutive
    slots. The row hash covers all columns, and nulls and texts of any length are treated like any other value.
    Duplicate rows, such as those upsampled by a mix, are all kept and shuffled independently.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed = docs.drop("shard", "slot").select(F.struct("*").alias("row"))
    content_hash = F.xxhash64(F.lit(seed), F.col("row").cast("string")).alias("content")
    hash_stats = materialize(
        packed.groupBy(content_hash).agg(
            F.count("*").alias("copies"),
            F.sum(F.octet_length("row.text")).alias("bytes"),
        )
    )
    totals = hash_stats.agg(F.sum("copies"), F.sum("bytes"), F.max("copies")).first()
    n_rows, text_bytes, max_copies = (total or 0 for total in totals)
    n_buckets = max(
        1,
        math.ceil(max(n_rows / bucket_size.rows, text_bytes / bucket_size.text_bytes)),
    )

    if max_copies > 1:
        distinct = materialize(
            packed.groupBy("row")
            .agg(F.count("*").alias("copies"))
            .select("*", content_hash)
        )
        rows, row_keys = (
            explode_copies(df, "content", max_copies)
            for df in (distinct, distinct.drop("row"))
        )
    else:
        copy_index = F.lit(0).cast("long").alias("copy")
        rows = packed.select("row", content_hash, copy_index)
        row_keys = hash_stats.select("content", copy_index)
    shuffle_key = F.xxhash64("content", "copy")
    bucket_cols = [
        shuffle_key.alias("draw"),
        F.pmod(shuffle_key, n_buckets).alias("bucket"),
    ]
    shuffled = _shuffle_buckets(
        rows.select("row", *bucket_cols), row_keys.select(*bucket_cols), seed
    )
    return shuffled.select(
        "row.*", *_shard_and_slot(F.col("position"), n_rows, n_shards)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as Parquet, and read it back.

    Each shard is a `shard=N` partition directory. Reading its files in name order yields the rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(
        escape_glob(path)
    )
    return written.to(sharded.schema.toNullable())


def fisher_yates_position(index: Column, count: Column, seed: Column) -> Column:
    """Return the final position of the item at `index` after a Fisher-Yates shuffle of `count` items.

    Step i swaps position i with a random position from 0 to i. An item first moves at its own step, and after that
    only when a later step targets its position. Each row can therefore be computed independently, without
    collecting the items into an array.
    """

    def get_swap_target(step: Column) -> Column:
        return F.pmod(F.xxhash64(seed, step), step + 1)

    index = index.cast("long")
    steps = F.sequence(index, count.cast("long") - 1)
    return F.aggregate(
        F.slice(steps, 2, (count - index - 1).cast("int")),
        get_swap_target(index),
        lambda position, step: F.when(
            get_swap_target(step) == position, step
        ).otherwise(position),
    )


def _shuffle_buckets(rows: DataFrame, outline: DataFrame, seed: int) -> DataFrame:
    """Compute each row's global `position`. `outline` has the same bucket keys as `rows`, but is cheap to scan."""
    counts = outline.groupBy("bucket").count()
    headers = with_offset(
        counts,
        F.col("count"),
        [],
        integer_divide(F.col("bucket"), RUN_LENGTH),
        ["bucket"],
    )
    # Union in one header row per bucket, which sorts first. Unlike a join, this keeps adjacent buckets co-located.
    combined = rows.unionByName(headers, allowMissingColumns=True).repartitionByRange(
        "bucket"
    )
    window = (
        Window.partitionBy("bucket")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    indexed = combined.select(
        "row",
        F.xxhash64(F.lit(seed), "bucket").alias("seed"),
        (F.row_number().over(window) - 2).alias("index"),
        *(F.first(name).over(window).alias(name) for name in ("count", "offset")),
    )
    local_position = fisher_yates_position(
        F.col("index"), F.col("count"), F.col("seed")
    )
    return indexed.where(F.col("index") >= 0).select(
        "row", (F.col("offset") + local_position).alias("position")
    )


def _shard_and_slot(
    position: Column, n_rows: int, n_shards: int
) -> tuple[Column, Column]:
    base_size, n_larger = divmod(n_rows, n_shards)
    in_larger = position < n_larger * (base_size + 1)
    shard = F.when(in_larger, integer_divide(position, base_size + 1)).otherwise(
        integer_divide(position - n_larger, max(base_size, 1))
    )
    slot = position - shard * base_size - F.least(shard, F.lit(n_larger))
    return shard.cast("int").alias("shard"), slot.alias("slot")
