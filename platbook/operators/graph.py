"""Connected components and root finding for graphs of arbitrary depth.

Both algorithms alternate a partition-local step, which resolves paths within each partition, with a shuffle
that shortens the remaining paths. Every iteration is materialized to shared storage.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.skew import skew_join, with_group_aggregates
from platbook.schemas import BOOLEAN, LONG, build_schema
from platbook.settings import GRAPH_CHUNK_ROWS
from platbook.sources.frames import union_all
from platbook.sources.scratch import materialize, materialize_with_count


def links_by_shared_value(
    df: DataFrame, node_col: str, shared_cols: Sequence[str]
) -> DataFrame:
    """Build edges (node, parent) that connect all nodes with equal values in `shared_cols`.

    Each node is linked to its group's minimum, so a group of n needs n - 1 edges rather than all pairs. The join
    is salted to spread the lookup of that minimum across many tasks for very large groups.
    """
    min_max_aggs = [F.min(node_col).alias("parent"), F.max(node_col).alias("_greatest")]
    linked = with_group_aggregates(
        df,
        shared_cols,
        node_col,
        min_max_aggs,
        having=F.col("parent") != F.col("_greatest"),
    )
    return linked.select(F.col(node_col).alias("node"), "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (node, parent), label each node with its `component`: the smallest reachable node.

    The smallest node of each component is omitted from the result. This is the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with the small-star step implemented
    as a union-find within each partition.
    """
    while True:
        # Contracting before the shuffle leaves each node one edge per partition, regardless of its degree.
        edges = materialize(
            _contract_partitions(_contract_partitions(edges).repartition("node"))
        )
        if _has_converged(edges):
            return edges.withColumnRenamed("parent", "component")
        grandparents = (
            edges.groupBy("node")
            .agg(F.min("parent").alias("_next"))
            .withColumnRenamed("node", "parent")
        )
        edges = skew_join(edges, grandparents, ["parent"]).select(
            "node", F.coalesce("_next", "parent").alias("parent")
        )


def with_clusters(
    nodes: DataFrame, node_col: str, edges: DataFrame, cluster_col: str, size_col: str
) -> DataFrame:
    """Add the cluster id (its smallest node) and the cluster size to `nodes`, which must be distinct."""
    components = connected_components(edges).toDF(node_col, cluster_col)
    labelled = skew_join(nodes, components, [node_col]).withColumn(
        cluster_col, F.coalesce(cluster_col, node_col)
    )
    non_root_counts = components.groupBy(cluster_col).agg(F.count("*").alias(size_col))
    return skew_join(labelled, non_root_counts, [cluster_col]).withColumn(
        size_col, F.coalesce(size_col, F.lit(0)) + 1
    )


def find_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add each node's `root` and `depth` in a forest. Every non-null parent must itself be a node.

    This takes a single pass if the rows of each tree are contiguous, and a logarithmic number of passes otherwise.
    """
    chunk_rows = GRAPH_CHUNK_ROWS.of(df.sparkSession)

    def find_partition_roots(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, chunk_rows):
            yield from _find_local_roots(chunk, node_col, parent_col).to_batches()

    schema = build_schema(
        df.schema, root=df.schema[node_col].dataType, depth=LONG, _open=BOOLEAN
    )
    current, unresolved_count = materialize_with_count(
        df.mapInArrow(find_partition_roots, schema), F.col("_open")
    )
    resolved_dfs = []
    for _ in range(unresolved_count.bit_length() + 1):
        all_nodes = union_all([*resolved_dfs, current])
        if not unresolved_count:
            return all_nodes.drop("_open")
        resolved_dfs.append(current.where(~F.col("_open")))
        ancestors = all_nodes.select(
            F.col(node_col).alias("root"),
            F.struct("root", "depth", "_open").alias("_on"),
        )
        advanced = skew_join(current.where("_open"), ancestors, ["root"]).withColumns(
            {
                "root": F.col("_on.root"),
                "depth": F.col("depth") + F.col("_on.depth"),
                "_open": F.coalesce("_on._open", F.lit(True)),
            }
        )
        current, unresolved_count = materialize_with_count(
            advanced.drop("_on"), F.col("_open")
        )
    raise ValueError(f"Some {parent_col} values form a cycle or name no {node_col}.")


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables of about `target_rows` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars. Edges are sorted first so that task retries are deterministic."""
    chunk_rows = GRAPH_CHUNK_ROWS.of(edges.sparkSession)

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deferred = []
        for chunk in _coalesce_batches(batches, chunk_rows):
            stars = _contract_to_stars(
                pa.concat_tables([*deferred, chunk], promote_options="default")
            )
            # Defer the last node's edges: more may follow in the next chunk, and they must be contracted together.
            is_last_node = pc.equal(stars["node"], chunk["node"][-1])
            deferred = [stars.filter(is_last_node)]
            yield from stars.filter(pc.invert(is_last_node)).to_batches()
        for table in deferred:
            yield from table.to_batches()

    node_type = edges.schema["node"].dataType
    non_loop_edges = edges.where(F.col("node") != F.col("parent")).select(
        "node", "parent"
    )
    return non_loop_edges.sortWithinPartitions("node", "parent").mapInArrow(
        contract, build_schema(node=node_type, parent=node_type)
    )


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Replace `edges` with a direct edge from each node to the smallest node in its local component."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    nodes = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, value_set=nodes).to_numpy().reshape(2, -1)
    labels = np.arange(len(nodes))
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "parent": nodes.take(labels[non_roots])}
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form disjoint stars, where a node that has a parent appears in no other edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "id"))
    node_stats = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return node_stats.where((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()


def _find_local_roots(chunk: pa.Table, node_col: str, parent_col: str) -> pa.Table:
    """Resolve roots within a chunk by pointer jumping. A row is marked `_open` if its path leaves the chunk."""
    parent_idx = (
        pc.index_in(chunk[parent_col], value_set=chunk[node_col].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    depth = (parent_idx >= 0).astype(np.int64)
    ancestor_idx = np.where(parent_idx >= 0, parent_idx, np.arange(len(parent_idx)))
    for _ in range(len(ancestor_idx).bit_length()):
        depth = depth + depth[ancestor_idx]
        ancestor_idx = ancestor_idx[ancestor_idx]
    external_parent = chunk[parent_col].take(ancestor_idx)
    is_unresolved = pc.is_valid(external_parent)
    return (
        chunk.append_column(
            "root", pc.coalesce(external_parent, chunk[node_col].take(ancestor_idx))
        )
        .append_column("depth", pa.array(depth + is_unresolved.to_numpy()))
        .append_column("_open", is_unresolved)
    )
