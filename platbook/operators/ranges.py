"""Look up the narrowest range containing a number, using equi-joins instead of a range join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.operators.ranking import first_per_group
from platbook.operators.skew import skew_join
from platbook.sources.scratch import materialize

DIGITS = 9


@dataclass(frozen=True)
class RangeIndex:
    """An index of ranges split into decimal prefix blocks (1200 to 1319 becomes 12xx, 130x and 131x).

    Each block keeps only its narrowest range, so a number needs one lookup per block size in use,
    regardless of how many ranges contain it.
    """

    blocks: DataFrame
    keys: Sequence[str]
    tie_break: str

    @classmethod
    def of(
        cls,
        ranges: DataFrame,
        keys: Sequence[str],
        low_col: str,
        high_col: str,
        tie_break: str,
    ) -> "RangeIndex":
        """Build and eagerly materialize the index so it can be reused across batches."""
        with_width = ranges.withColumn(
            "_width", F.col(high_col).cast("decimal(20)") - F.col(low_col)
        )
        range_blocks = _split_ranges_into_blocks(
            with_width, F.col(low_col), F.col(high_col)
        )
        blocks = first_per_group(
            range_blocks, [*keys, "_size", "_block"], ["_width", tie_break]
        )
        return cls(materialize(blocks), keys, tie_break)

    def narrowest(self, df: DataFrame, number_col: str) -> DataFrame:
        """Join each distinct row of `df` to the narrowest range with matching keys and low <= number <= high.

        Numbers must be non-negative with at most nine digits. Rows with no matching range are dropped.
        """
        block_sizes = self.blocks.groupBy(*self.keys).agg(
            F.collect_set("_size").alias("_sizes")
        )
        probes = skew_join(df, block_sizes, self.keys, "inner").withColumn(
            "_size", F.explode("_sizes")
        )
        probes = probes.withColumn(
            "_block", F.floor(F.col(number_col) / F.col("_size"))
        )
        matches = skew_join(
            probes, self.blocks, [*self.keys, "_size", "_block"], "inner"
        )
        best_matches = first_per_group(matches, df.columns, ["_width", self.tie_break])
        return best_matches.drop("_sizes", "_size", "_block", "_width")


def _split_ranges_into_blocks(
    ranges: DataFrame, low: Column, high: Column
) -> DataFrame:
    """Explode each range into its maximal aligned blocks, each covering `_size` numbers from `_block * _size`."""
    start = F.greatest(low, F.lit(0))
    stop = F.least(high, F.lit(10**DIGITS - 1)) + 1
    size, block = F.col("_size"), F.col("_block")
    first = F.ceil(start / size)
    last = F.floor(stop / size) - 1
    # Only the nine blocks at each end can be maximal. The rest are covered by a full block of the next size.
    boundary_blocks = F.array_union(
        F.sequence(first, F.least(last, first + 8)),
        F.sequence(F.greatest(first, last - 8), last),
    )
    parent_start = F.floor(block / 10) * 10 * size
    return (
        ranges.where(low <= high)
        .withColumn(
            "_size",
            F.explode(
                F.lit([10**power for power in range(DIGITS + 1)]).cast("array<long>")
            ),
        )
        .where(first <= last)
        .withColumn("_block", F.explode(boundary_blocks))
        .where((parent_start < start) | (parent_start + 10 * size > stop))
    )
