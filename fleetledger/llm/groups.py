"""Group near duplicates into connected components without enumerating every pair in a component."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from fleetledger.operators.components import connected_components
from fleetledger.operators.keyed import lookup_join
from fleetledger.sources.scratch import materialize

LINKS_PER_TASK = 1 << 20


class UnionFind:
    """Vectorised union-find over the indices in ``range(size)``."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each pair of indices. Afterwards ``roots`` maps each index to the smallest index in its component."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def build_spanning_forest(
    nodes: np.ndarray, index_pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Return at most one (``node``, ``root``) edge per node, preserving the connectivity of ``index_pairs``."""
    union_find = UnionFind(len(nodes))
    for left, right in index_pairs:
        union_find.join(left, right)
    roots = nodes[union_find.roots]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def label_components(
    nodes_df: DataFrame, edges_df: DataFrame, num_edges: int
) -> DataFrame:
    """Label each node with its component's ``root`` and ``component_id``, the smallest ``first_id`` in the component.

    ``nodes_df`` has a unique ``node`` and a ``first_id``; ``edges_df`` is a materialised table of ``node`` and
    ``root``. Edges are first reduced to spanning forests, ``LINKS_PER_TASK`` at a time, which avoids most iterations
    of the distributed connected components algorithm.
    """
    num_partitions = max(1, math.ceil(num_edges / LINKS_PER_TASK))
    reduced_edges_df = (
        edges_df.select("node", "root")
        .coalesce(num_partitions)
        .mapInArrow(_reduce_edges, "node BIGINT, root BIGINT")
    )
    components_df = nodes_df.join(
        connected_components(reduced_edges_df), "node", "left"
    )
    node_roots_df = materialize(
        components_df.select(
            *nodes_df.columns, coalesce("component", "node").alias("root")
        )
    )
    return lookup_join(
        node_roots_df,
        node_roots_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )


def _reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield from _spanning_forest_batches(buffer)
            buffer = []
    if buffer:
        yield from _spanning_forest_batches(buffer)


def _spanning_forest_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoint_idx = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    return build_spanning_forest(nodes, [np.split(endpoint_idx, 2)]).to_batches()
