"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from pitchside.core.scratch import checkpointed, staged
from pitchside.core.session import register_module_by_value

register_module_by_value(__name__)


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return a component `label` for each `node` that has an edge to another node.

    `edges` has one column per endpoint. Nodes share a label if and only if a path connects them,
    and the label is a node in that component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration distributes the
    edges evenly across tasks and relabels every node with the lowest-hash node that any task can
    reach from it. This shrinks any graph, even a long chain, by a constant factor. The final
    iteration runs once the remaining edges fit in a single task.
    """
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df.sparkSession, df))

        edges, label_mappings = _normalize_edges(edges, *edges.columns), []
        while (num_tasks := edges.count() // edges_per_task + 1) > 1:
            local_labels = _label_within_partitions(
                edges.repartition(num_tasks), seed=len(label_mappings)
            )
            min_hash_labels = local_labels.groupBy("node").agg(
                min_by("label", "luck").alias("label")
            )
            label_mappings.append(materialize(min_hash_labels))
            edges = materialize(_contract_edges(edges, label_mappings[-1]))
        labels = _label_within_partitions(
            edges.repartition(num_tasks), seed=len(label_mappings)
        ).drop("luck")
        for label_mapping in reversed(label_mappings):
            labels = label_mapping.join(
                labels.toDF("label", "later"), "label", "left"
            ).selectExpr("node", "coalesce(later, label) AS label")
        return checkpointed(labels)


def local_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the lowest index in its component, given in-memory `src`-`dst` edges."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"bigint(least({src_col}, {dst_col})) AS low",
        f"bigint(greatest({src_col}, {dst_col})) AS high",
    )


def _label_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Label each `node` with the lowest-hash node reachable within its partition.

    The `luck` column holds the hash of `label`.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if arrays := [np.stack(batch.columns) for batch in batches]:
            endpoints, hashes = np.hstack(arrays).reshape(2, -1)
            node_hashes, first_indices, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = local_component_labels(*inverse.reshape(2, -1), len(node_hashes))
            yield pa.record_batch(
                [nodes, nodes[roots], node_hashes[roots]], ["node", "label", "luck"]
            )

    # For a single 64-bit value, this hash is a permutation, so nodes cannot collide.
    hashed_edges = edges.selectExpr(
        "low", "high", f"xxhash64({seed}, low)", f"xxhash64({seed}, high)"
    )
    return hashed_edges.mapInArrow(
        label_partition, "node bigint, label bigint, luck bigint"
    )


def _contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = edges.join(label_mapping.toDF(endpoint, f"{endpoint}_label"), endpoint)
    return _normalize_edges(edges, "low_label", "high_label").distinct()
