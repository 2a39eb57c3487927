"""Compute the connected components of an undirected graph from its edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.sources.scratch import checkpoint

LINKS_SCHEMA = "a bigint, b bigint"
LINKS_PER_TASK = 250_000

# Messages are partitioned by `node`. Each is an edge to a smaller node `other` that the receiving task already has
# (_HELD) or has not seen yet (_NEWS), or a query from `other` asking whether `node` is still a root (_QUESTION).
_MESSAGE_SCHEMA = "node bigint, other bigint, kind tinyint"
_HELD, _NEWS, _QUESTION = range(3)


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given edges (`a`, `b`), return each non-root `node` with the smallest reachable node as its `component`.

    Each task contracts the edges of its nodes into stars and queries the tasks that own their roots for a smaller
    label, which roughly halves every path. A task sends one query per star, so even a giant component is never
    collected into a single partition. Edges with a null endpoint and self-loops are ignored.
    """
    oriented_cols = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    messages = checkpoint(
        edges.filter("a != b").select(
            *oriented_cols, F.lit(_NEWS).cast("tinyint").alias("kind")
        )
    )
    n_partitions = max(1, math.ceil(messages.count() / links_per_task))

    def run_superstep(messages: DataFrame, partition_key: Column) -> DataFrame:
        partitioned = messages.repartitionById(
            n_partitions, F.pmod(partition_key, F.lit(n_partitions)).cast("int")
        )
        return checkpoint(partitioned.mapInArrow(_contract, _MESSAGE_SCHEMA))

    # Partition by edge first to reduce the edge count of high-degree nodes.
    messages = run_superstep(messages, F.xxhash64("node", "other"))
    # After one step without updates every node has one edge; a second confirms that all edges point to true roots.
    stable_steps = 0
    while n_partitions > 1 and stable_steps < 2:
        messages = run_superstep(messages, F.xxhash64("node"))
        stable_steps = (
            stable_steps + 1 if messages.filter(F.col("kind") == _NEWS).isEmpty() else 0
        )
    return messages.filter(F.col("kind") != _QUESTION).select(
        "node", F.col("other").alias("component")
    )


def with_component(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add `component_id` from the output of `connected_components`. Unmatched rows default to their own key."""
    joined = df.join(components.toDF(key, "component_id"), key, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", key))


def propagate_min_labels(
    a: np.ndarray, b: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return `labels` updated with edges (a, b), where `labels[i]` is the smallest node known to be connected to i."""
    labels = labels.copy()
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (received := list(batches)):
        return
    node, other, kind = (
        column.to_numpy() for column in pa.Table.from_batches(received).columns
    )
    ids, codes = np.unique(np.concatenate([node, other]), return_inverse=True)
    (node, other), is_edge, all_nodes = (
        np.split(codes, 2),
        kind != _QUESTION,
        np.arange(len(ids)),
    )
    labels = propagate_min_labels(node[is_edge], other[is_edge], all_nodes)

    def build_messages(
        targets: np.ndarray, others: np.ndarray, kind: int
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "node": ids[targets],
                "other": ids[others],
                "kind": np.full(len(targets), kind, np.int8),
            }
        )

    local_nodes = np.unique(node[is_edge])
    remote_nodes = np.setdiff1d(all_nodes[labels != all_nodes], local_nodes)
    needs_reply = ~is_edge & (labels[node] != node)
    roots, first_member = np.unique(labels[local_nodes], return_index=True)
    yield build_messages(local_nodes, labels[local_nodes], _HELD)
    yield build_messages(remote_nodes, labels[remote_nodes], _NEWS)
    yield build_messages(other[needs_reply], labels[node[needs_reply]], _NEWS)
    yield build_messages(roots, local_nodes[first_member], _QUESTION)
