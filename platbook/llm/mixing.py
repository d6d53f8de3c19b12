"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated for additional epochs and split into blocks of equal
word count. A golden-ratio sequence, mapped through the sources' cumulative shares, assigns a source to each output
slot, and a source's n-th slot holds its n-th block. Any contiguous range of the mix is therefore close to the target
proportions.

Uses only built-in Spark functions. Texts are scanned once to count words, and no source is sorted in a single task.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.llm.columns import integer_divide, row_key, word_count
from platbook.llm.copies import explode_copies
from platbook.llm.offsets import exclusive_prefix_sum, with_offset
from platbook.operators.skew import skew_join
from platbook.sources.scratch import materialize, materialize_with_count

# A source's documents and slots are sorted in stripes (sub-partitions): minimum count and approximate maximum size.
MIN_STRIPES = 512
STRIPE_ROWS = 100_000


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name. The key None matches documents with a null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target `budget` times the corpus word count, capping each source at `max_epochs` epochs."""

    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(
                "The budget must not be negative, and epochs and block size must be positive."
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    `documents` holds each input row's `key`, `size` and offset within its source. `sources` holds each `source` with
    its `source_size`, `weight` and `target`. `pieces` defines the output: ordered by `slot` and `position`, each row
    selects `n_words` words from document `doc_id`, starting at `first_word`.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target`, words `taken` and `first_slot` per input row."""
        join_keys = ["stream", "offset", "size"]
        usage_df = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined_df = skew_join(
            skew_join(self.documents, usage_df, join_keys), self.sources, ["stream"]
        ).fillna(0, "taken")
        return joined_df.select(
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "first_slot",
        )

    def draw(self, docs_df: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs_df` unchanged, once per epoch that uses any of their words.

        Documents are not split, so a source may exceed its target by one document. Rows with the same id, source
        and text are all repeated as many times as the most frequently sampled one.
        """
        epochs_df = self.pieces.groupBy("key").agg(F.max("epoch").alias("last_epoch"))
        keyed_df = docs_df.select(F.struct("*").alias("row"), _key().alias("key"))
        sampled_df = skew_join(keyed_df, epochs_df, ["key"], "inner")
        return sampled_df.select(
            "row", F.explode(F.sequence(F.lit(0), "last_epoch"))
        ).select("row.*")


def plan_mix(
    docs_df: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Build a mix plan from rows with `doc_id`, `source` and `text`.

    `weight` is evaluated on one row per source, with the columns `source` and `source_size`: for example
    `named_weights(...)`, or `F.sqrt("source_size")` for temperature sampling. Each source meets its target to the
    nearest word, and the plan is deterministic.

    A null source is treated as a regular source, and null or negative weights as 0. Texts that are null or contain
    no words have size 0 and are never sampled. Long texts span multiple blocks. Every row counts as a document,
    even if its id is null or duplicated. Other columns are ignored.
    """
    # Wrap the source in a struct to make the join key null-safe.
    stream = F.struct(F.col("source").cast("string").alias("source")).alias("stream")
    keyed_df = docs_df.select(
        _key().alias("key"), stream, word_count("text").alias("size")
    )
    # Duplicate rows would all land in one stripe, so collapse them to compute offsets and expand them afterwards.
    distinct_df, n_distinct = materialize_with_count(
        keyed_df.groupBy(*keyed_df.columns).agg(F.count("*").alias("copies"))
    )
    n_words = F.col("size") * F.col("copies")
    totals_df = (
        distinct_df.groupBy("stream")
        .agg(F.sum(n_words).alias("source_size"))
        .select("*", "stream.source")
    )
    weighted_df = totals_df.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    sources_df = materialize(
        _with_targets(weighted_df, config).withColumn(
            "quota", F.round("target").cast("long")
        )
    )

    hashed_df = distinct_df.withColumn("draw", F.xxhash64(F.lit(config.seed), "key"))
    offsets_df = with_offset(
        hashed_df,
        n_words,
        ["stream"],
        F.pmod("draw", _stripe_count(n_distinct)),
        ["draw", "key"],
    )
    exploded_df = explode_copies(
        offsets_df, "draw", distinct_df.agg(F.max("copies")).first()[0] or 0
    )
    copy_offset = (F.col("offset") + F.col("copy") * F.col("size")).alias("offset")
    doc_offsets_df = materialize(
        exploded_df.select("stream", "key", "size", copy_offset)
    )

    n_blocks = integer_divide(
        F.col("quota") + config.block_words - 1, config.block_words
    )
    slots_df = schedule_blocks(sources_df.select("stream", n_blocks.alias("blocks")))
    pieces_df = _pieces(
        skew_join(
            doc_offsets_df,
            sources_df.select("stream", "source_size", "quota"),
            ["stream"],
        ),
        config,
    )
    return MixPlan(
        doc_offsets_df, sources_df, pieces_df.join(slots_df, ["stream", "block"])
    )


def schedule_blocks(quotas_df: DataFrame) -> DataFrame:
    """Evenly interleave the streams in (stream, blocks) rows, assigning each `block` a `slot`, contiguous from 0.

    Slot n maps to the point n / phi modulo 1, rounded to a lattice with one point per slot. The mapping is a
    permutation, so a stream assigned a range of `blocks` consecutive points gets exactly that many slots.
    """
    n_slots = quotas_df.agg(F.sum("blocks")).first()[0] or 0
    bin_size = n_slots // _stripe_count(n_slots) + 1
    ranges_df = quotas_df.where(F.col("blocks") > 0).withColumn(
        "first", exclusive_prefix_sum(F.col("blocks"), [], ["stream"])
    )
    last_point = F.col("first") + F.col("blocks") - 1
    # Explode each range into the bins it overlaps to turn the range join into an equi-join.
    bins_df = ranges_df.withColumn(
        "cell",
        F.explode(
            F.sequence(
                integer_divide(F.col("first"), bin_size),
                integer_divide(last_point, bin_size),
            )
        ),
    )
    point = (
        F.col("slot").cast("decimal(19, 0)") * _golden_step(n_slots) % max(n_slots, 1)
    ).cast("long")
    points_df = (
        quotas_df.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    )
    assigned_df = points_df.withColumn(
        "cell", integer_divide(F.col("point"), bin_size)
    ).join(bins_df, "cell")
    assigned_df = assigned_df.where(
        F.col("point").between(F.col("first"), last_point)
    ).select("stream", "slot")
    ranked_df = with_offset(
        assigned_df,
        F.lit(1),
        ["stream"],
        integer_divide(F.col("slot"), bin_size),
        ["slot"],
    )
    return ranked_df.withColumnRenamed("offset", "block")


def _key() -> Column:
    return row_key("source", "text")


def _stripe_count(n_rows: int) -> int:
    return max(MIN_STRIPES, n_rows // STRIPE_ROWS)


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity (closed-form water-filling).

    Sources saturate in order of capacity / weight. Assuming only the preceding sources are saturated, each source
    gives a lower bound on the words per unit of weight, and the largest bound is the actual water level.
    """
    capacity = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    order_cols = [F.try_divide(capacity, weight).asc_nulls_last(), F.col("stream")]
    global_window = Window.partitionBy()
    remaining_words = F.sum("source_size").over(
        global_window
    ) * config.budget - exclusive_prefix_sum(capacity, [], order_cols)
    remaining_weight = F.sum(weight).over(global_window) - exclusive_prefix_sum(
        weight, [], order_cols
    )
    levels_df = sources_df.withColumn(
        "level", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return levels_df.withColumn(
        "target", F.least(capacity.cast("double"), level * weight)
    ).drop("level")


def _pieces(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's first `quota` words, across all epochs, at document and block boundaries."""
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    end = F.least(start + F.col("size"), F.col("quota"))
    sampled_df = docs_df.withColumn(
        "epoch", F.explode(F.lit(list(range(config.max_epochs))))
    ).where(start < end)
    block_ids = F.sequence(
        integer_divide(start, config.block_words),
        integer_divide(end - 1, config.block_words),
    )
    block_start = F.col("block") * config.block_words
    piece_start = F.greatest(start, block_start)
    return sampled_df.withColumn("block", F.explode(block_ids)).select(
        "stream",
        "block",
        (piece_start - block_start).alias("position"),
        "key.doc_id",
        "epoch",
        (piece_start - start).alias("first_word"),
        (F.least(end, block_start + config.block_words) - piece_start).alias("n_words"),
        "key",
        "offset",
        "size",
    )


def _golden_step(n_slots: int) -> int:
    """Return a step near n_slots / phi that is coprime with n_slots, so it generates every lattice point.

    Minimizes the sum of the continued fraction terms of step / n_slots, which bounds the lattice's discrepancy.
    """

    def sum_partial_quotients(step: int) -> int:
        total, remainder = 0, n_slots
        while step:
            total, remainder, step = total + remainder // step, step, remainder % step
        return total

    ideal_step = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(1, ideal_step - 100), min(n_slots, ideal_step + 100))
    return min(
        (step for step in candidates if math.gcd(step, n_slots) == 1),
        key=sum_partial_quotients,
        default=1,
    )
