"""Near-duplicate document clustering using MinHash LSH, candidate verification and connected components.

1. Documents with identical shingle sets are linked to one representative, and only it is processed further.
2. Each LSH bucket is keyed by its minimum document id, the hub. Buckets with the same hub form one candidate group,
   so any two documents that share a band share a group, and a text is shuffled once per group, not once per band.
3. A task verifies a group and returns only the edges that span its clusters, rather than all matching pairs.
4. A large group is split into blocks, with the hub replicated to each. This usually yields one dominant cluster,
   whose members need no further comparison with each other. All other members are then verified against every
   block, so no edge is missed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.columns import sanitize_utf8
from platbook.llm.components import star_components
from platbook.llm.minhash import MinHash
from platbook.operators.graph import links_by_shared_value
from platbook.operators.skew import skew_join, with_group_aggregates
from platbook.sources.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class BlockSize:
    """Approximate amount of data a task verifies at once. Affects only partitioning, not the result."""

    documents: int = 1_000
    text_bytes: int = 4 * 2**20

    def count(self, n_docs: Column, text_bytes: Column) -> Column:
        return F.ceil(F.greatest(n_docs / self.documents, text_bytes / self.text_bytes))


def find_near_duplicate_clusters(
    docs_df: DataFrame,
    minhash: MinHash = MinHash(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the minimum id in the connected component of near duplicates, and that document is kept.
    Texts that are null or contain no words never match. Texts are not truncated. Rows that share an id are treated
    as one document, with the edges of all its texts. A row with a null id can't appear in an edge, so it is
    kept, with a null component. Other columns are ignored.
    """
    sketches_df, edges_df = _build_sketches_and_edges(docs_df, minhash, block_size)
    labelled_df = skew_join(
        sketches_df.select("doc_id", "n_shingles"),
        edges_df.toDF("doc_id", "parent"),
        ["doc_id"],
    )
    component_id = F.coalesce("parent", "doc_id").alias("component_id")
    return labelled_df.select(
        "doc_id", "n_shingles", component_id, F.col("parent").isNull().alias("kept")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    minhash: MinHash = MinHash(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the rows that `find_near_duplicate_clusters` marks as kept, with their columns unchanged."""
    _, edges_df = _build_sketches_and_edges(docs_df, minhash, block_size)
    return docs_df.join(edges_df, docs_df["doc_id"] == edges_df["node"], "left_anti")


def _build_sketches_and_edges(
    docs_df: DataFrame, minhash: MinHash, block_size: BlockSize
) -> tuple[DataFrame, DataFrame]:
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    sketches_df = materialize(
        minhash.sketch(texts_df.withColumn("bytes", F.octet_length("text"))).drop(
            "text"
        )
    )
    valid_df = sketches_df.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_edges_df = links_by_shared_value(
        valid_df.select("doc_id", "digest"), "doc_id", ["digest"]
    )

    doc_groups_df = (
        _assign_candidate_groups(valid_df, block_size)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("hub", "blocks")).alias("seats"))
    )
    in_large_group = F.exists("seats", lambda group: group["blocks"] > 1)
    candidates_df, n_in_large_groups = materialize_with_count(
        texts_df.join(doc_groups_df, "doc_id").distinct(), in_large_group
    )
    members_df = candidates_df.select("doc_id", "text", F.inline("seats"))

    block_ids = F.when(
        F.col("doc_id") == F.col("hub"), _all_block_ids("blocks")
    ).otherwise(F.array(_hashed_block_id("blocks")))
    blocks_df = members_df.select(
        "hub",
        F.explode(block_ids).alias("block"),
        F.col("doc_id").alias("label"),
        "text",
        F.lit(True).alias("probe"),
    )
    edges_df = star_components(
        exact_edges_df.union(_verify_candidates(blocks_df, ["hub", "block"], minhash))
    )
    if n_in_large_groups:
        block_pairs_df = _pair_unmatched_blocks(
            members_df.where(F.col("blocks") > 1), edges_df, block_size
        )
        cross_edges_df, n_cross_edges = materialize_with_count(
            _verify_candidates(block_pairs_df, ["hub", "block", "stray_block"], minhash)
        )
        if n_cross_edges:
            edges_df = star_components(edges_df.union(cross_edges_df))
    return sketches_df, edges_df


def _assign_candidate_groups(
    sketches_df: DataFrame, block_size: BlockSize
) -> DataFrame:
    """Return the groups of each representative that shares a band with another, as (doc_id, hub, block count)."""
    representative = F.min_by(F.struct("doc_id", "bytes", "bands"), "doc_id").alias(
        "least"
    )
    representatives_df = (
        sketches_df.groupBy("digest").agg(representative).select("least.*")
    )
    bands_df = representatives_df.select(
        "doc_id", "bytes", F.explode("bands").alias("band")
    )
    id_bounds = [F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")]
    collisions_df = with_group_aggregates(
        bands_df, ["band"], "doc_id", id_bounds, having=F.col("hub") != F.col("last")
    )
    members_df = materialize(collisions_df.select("hub", "doc_id", "bytes").distinct())
    n_blocks = block_size.count(F.count("*"), F.sum("bytes")).alias("blocks")
    return with_group_aggregates(members_df, ["hub"], "doc_id", [n_blocks])


def _pair_unmatched_blocks(
    members_df: DataFrame, edges_df: DataFrame, block_size: BlockSize
) -> DataFrame:
    """Pair each block of a large group with each block of its unmatched members (those outside its largest cluster)."""
    labelled_df = members_df.join(edges_df.toDF("doc_id", "label"), "doc_id", "left")
    labelled_df = materialize(
        labelled_df.withColumn("label", F.coalesce("label", "doc_id"))
    )
    clusters_df = labelled_df.groupBy("hub", "label").agg(
        F.count("*").alias("docs"), F.sum(F.octet_length("text")).alias("bytes")
    )
    largest = F.max(F.struct("docs", "bytes", "label"))
    n_unmatched_blocks = block_size.count(
        F.sum("docs") - largest["docs"], F.sum("bytes") - largest["bytes"]
    )
    groups_df = clusters_df.groupBy("hub").agg(
        largest["label"].alias("main"), n_unmatched_blocks.alias("stray_blocks")
    )
    multi_cluster_df = skew_join(
        labelled_df, groups_df.where(F.col("stray_blocks") > 0), ["hub"], "inner"
    )

    def assign_block_pairs(
        df: DataFrame, block: Column, unmatched_block: Column, probe: bool
    ) -> DataFrame:
        block_cols = block.alias("block"), unmatched_block.alias("stray_block")
        return df.select(
            "hub", *block_cols, "label", "text", F.lit(probe).alias("probe")
        )

    targets_df = assign_block_pairs(
        multi_cluster_df,
        _hashed_block_id("blocks"),
        F.explode(_all_block_ids("stray_blocks")),
        probe=False,
    )
    unmatched_df = multi_cluster_df.where(F.col("label") != F.col("main"))
    return targets_df.union(
        assign_block_pairs(
            unmatched_df,
            F.explode(_all_block_ids("blocks")),
            _hashed_block_id("stray_blocks"),
            probe=True,
        )
    )


def _verify_candidates(
    blocks_df: DataFrame, group_cols: list[str], minhash: MinHash
) -> DataFrame:
    return blocks_df.groupBy(*group_cols).applyInArrow(
        lambda block: minhash.link_block(block), "node long, parent long"
    )


def _hashed_block_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "hub"), F.col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)
