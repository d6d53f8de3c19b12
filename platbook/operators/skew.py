"""Data skew mitigation: keep the rows of a hot key from landing in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.settings import HOT_KEY_ROWS
from platbook.sources.frames import quoted

# Cap the number of hot keys to bound their broadcast size. Any other key has less than
# 1 / MAX_HOT_KEYS of the rows and is processed in full by the regular code path.
MAX_HOT_KEYS = 10_000

# A salted key is spread across at most this many tasks: one per bit of a long.
NUM_SALT_BUCKETS = 64


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can split skewed partitions of `df`.

    Spark splits a skewed join only if both sides come directly from a shuffle. A table just aggregated by
    the join keys doesn't, because its partitioning is reused. Adding a hash of the keys to the join
    condition forces a shuffle on each side, and makes sorting on string keys cheap.
    """
    cast_keys = [
        F.col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys
    ]
    left = df.withColumn("_digest", F.xxhash64(*keys))
    right = lookup_df.withColumn("_digest", F.xxhash64(*cast_keys))
    joined = left.join(right, ["_digest", *keys], how).drop("_digest")
    return joined.select(
        *df.columns, *(name for name in joined.columns if name not in df.columns)
    )


def null_safe_skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `skew_join`, but null keys match each other."""
    left, right = (
        side.withColumn("_keys", F.struct(*keys)) for side in (df, lookup_df)
    )
    return skew_join(left, right.drop(*keys), ["_keys"], how).drop("_keys")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Like `skew_join`, but always split hot keys of `df`, even if they compress too well for AQE to detect.

    Rows are salted by a hash of `salt_cols`, and lookup rows are replicated only to the salts in use.
    `df` is read twice.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_cols), NUM_SALT_BUCKETS))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return skew_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    agg_exprs: Sequence[Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Rows are salted by a hash of `salt_col`, and each group's aggregates are replicated only to the salts it
    uses. Rows with a null key, or whose group fails `having`, are dropped.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_col), NUM_SALT_BUCKETS))
    groups = salted.groupBy(*keys).agg(
        *agg_exprs, F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")
    )
    if having is not None:
        groups = groups.where(having)
    replicated = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    salted_groups = replicated.where(F.getbit("_salts", F.col("_salt")) == 1).drop(
        "_salts"
    )
    return skew_join(salted, salted_groups, [*keys, "_salt"], "inner").drop("_salt")


def _null_safe_isin(key: str, values: Sequence[int | None]) -> Column:
    """Check whether the column is in `values`, with None matching null. The result is never null."""
    literals = ", ".join(f"{value}L" for value in values if value is not None)
    is_listed = (
        F.isnotnull(key) & F.expr(f"{quoted(key)} IN ({literals})")
        if literals
        else F.lit(False)
    )
    return is_listed | F.isnull(key) if None in values else is_listed


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, plus the total row count of the other keys. Null counts as a key."""

    keys: Sequence[str]
    values: DataFrame | None
    ordinary_rows: int = 0
    condition: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], share: float = 1.0) -> "HotKeys":
        """Detect hot keys in one job that reads only the key columns. `share` is the fraction of all rows in `df`."""
        spark = df.sparkSession
        hot_key = F.when(
            F.col("count") > share * HOT_KEY_ROWS.of(spark), F.struct(*keys)
        ).alias("_hot")
        counts = (
            df.groupBy(*keys)
            .count()
            .groupBy(hot_key)
            .agg(F.sum("count").alias("count"))
        )
        top_counts = (
            counts.orderBy(F.isnotnull("_hot"), F.desc("count"))
            .limit(1 + MAX_HOT_KEYS)
            .toArrow()
        )
        non_hot_count = sum(
            top_counts["count"].filter(top_counts["_hot"].is_null()).to_pylist()
        )
        top_keys = top_counts.select(["_hot"]).drop_null()[:MAX_HOT_KEYS]
        values = spark.createDataFrame(top_keys) if top_keys.num_rows else None
        # Unlike a join, a filter is pushed down to the scan, so rows are dropped before any computation.
        first, *rest = top_keys.flatten().columns
        condition = (
            _null_safe_isin(keys[0], first.to_pylist())
            if pa.types.is_integer(first.type) and not rest
            else None
        )
        return cls(keys, values, round(non_hot_count / share), condition)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into (non-hot rows, hot rows) without a shuffle. The latter is None if no key is hot."""
        if self.values is None:
            return df, None
        if self.condition is not None:
            return df.where(~self.condition), df.where(self.condition)
        hot_keys = F.broadcast(self.values)
        is_hot = F.struct(*self.keys) == F.col("_hot")
        return df.join(hot_keys, is_hot, "left_anti"), df.join(
            hot_keys, is_hot, "left_semi"
        )
