"""Distributed connected components for graphs of any size."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from griya.operators.frames import join_skewed, project, union_by_name, summarize
from griya.sources.scratch import store

MAX_EDGES_IN_MEMORY = 1_000_000

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node id reachable from each node over the given edges. Node ids are 0-based."""
    root = np.arange(node_count)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's smallest node id.

    ``edges`` must have two integer columns. Per-task contraction into star graphs alternates with
    pointer jumping until only disjoint stars remain. Contraction emits one edge per node, so the
    neighbours of a high-degree node are never collected in a single task.
    """
    parent_edges = _contract_edges(
        edges.toDF("node", "parent").selectExpr("node", "array(parent) AS parents"),
        edges_in_memory,
    )
    while True:
        parent_edges = store(
            _contract_edges(
                summarize(parent_edges, ["node"], parents="collect_set(parent)"),
                edges_in_memory,
            )
        )
        endpoints = union_by_name([parent_edges, project(parent_edges, node="parent")])
        is_unresolved = (
            "min(parent) < max(parent) OR count(parent) BETWEEN 1 AND count(*) - 1"
        )
        nodes = store(
            summarize(endpoints, ["node"], above="min(parent)", unsettled=is_unresolved)
        )
        labels = project(nodes, "node", component="coalesce(above, node)")
        if not nodes.filter("unsettled").count():
            return labels
        parent_edges = project(
            join_skewed(parent_edges, labels.toDF("parent", "above"), ["parent"]),
            "node",
            parent="above",
        )


def _contract_edges(adjacency_df: DataFrame, edges_in_memory: int) -> DataFrame:
    """Contract edges locally within each task to a minimal set that preserves connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer: list[np.ndarray] = []
        for batch in batches:
            nodes = batch["node"].take(pc.list_parent_indices(batch["parents"]))
            edge_buffer.append(
                np.stack(
                    [nodes.to_numpy(), batch["parents"].flatten().to_numpy()], axis=1
                )
            )
            if sum(map(len, edge_buffer)) >= edges_in_memory:
                yield _to_star_edges(np.concatenate(edge_buffer))
                edge_buffer = []
        if edge_buffer:
            yield _to_star_edges(np.concatenate(edge_buffer))

    return adjacency_df.mapInArrow(contract_partition, "node bigint, parent bigint")


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges.astype(np.int64), return_inverse=True)
    parents = nodes[
        find_min_reachable_nodes(*node_indices.reshape(-1, 2).T, len(nodes))
    ]
    return pa.record_batch(
        {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
    )
