"""A vantage-point tree over 64-bit fingerprints (Yianilos, 1993), built and searched one level at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetledger.llm.arrays import counts_to_offsets, slices_by_weight, expand_ranges

_LEAF_SIZE = 8
_QUERIES_PER_BATCH = 2048
_PAIRS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class VantagePointTree:
    """A binary tree in which each node splits points by whether they are within a radius of its vantage point.

    Distances are Hamming distances on the bits of ``mask``. ``levels`` holds the vantage points and radii of each
    level's nodes, and node ``n`` has the children ``2n`` (inside) and ``2n + 1`` (outside).
    """

    mask: np.uint64
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, points: np.ndarray, mask: np.uint64, depth: int) -> VantagePointTree:
        """Build the tree, sampling each node's vantage point from its points and picking the most balanced radius."""
        rng = np.random.default_rng(0)
        num_bins = int(mask).bit_count() + 1
        node_ids = np.zeros(len(points), np.int64)
        levels = []
        for level in range(depth):
            vantage_points = np.zeros(1 << level, np.uint64)
            shuffled_indices = rng.permutation(len(points))
            vantage_points[node_ids[shuffled_indices]] = points[shuffled_indices]
            distances = np.bitwise_count((points ^ vantage_points[node_ids]) & mask)
            counts = np.bincount(
                node_ids * num_bins + distances, minlength=num_bins << level
            )
            cumulative_counts = counts.reshape(-1, num_bins).cumsum(axis=1)
            radii = (
                np.abs(2 * cumulative_counts - cumulative_counts[:, -1:])
                .argmin(axis=1)
                .astype(np.int16)
            )
            levels.append((vantage_points, radii))
            node_ids = 2 * node_ids + (distances > radii[node_ids])
        return cls(mask, levels)

    @property
    def leaves(self) -> int:
        """The number of leaves, including empty ones."""
        return 1 << len(self.levels)

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query indices paired with the leaves that may contain points within ``max_distance`` of them.

        By the triangle inequality, a query's and a match's distances to a vantage point differ by at most
        ``max_distance``, so only queries near a node's boundary need to visit both children.
        """
        query_indices = np.arange(len(queries))
        node_ids = np.zeros(len(queries), np.int64)
        for vantage_points, radii in self.levels:
            margin = (
                np.bitwise_count(
                    (queries[query_indices] ^ vantage_points[node_ids]) & self.mask
                )
                - radii[node_ids]
            )
            inside = np.flatnonzero(margin <= max_distance)
            outside = np.flatnonzero(margin > -max_distance)
            query_indices = np.concatenate(
                [query_indices[inside], query_indices[outside]]
            )
            node_ids = np.concatenate([2 * node_ids[inside], 2 * node_ids[outside] + 1])
        return query_indices, node_ids

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each point."""
        point_indices, leaf_ids = self.search(points, 0)
        leaf_by_point = np.empty_like(leaf_ids)
        leaf_by_point[point_indices] = leaf_ids
        return leaf_by_point


def find_nearby_pairs(
    queries: np.ndarray, points: np.ndarray, mask: np.uint64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of query and point indices in bounded batches.

    Candidates include every pair within ``max_distance`` on the bits of ``mask``, and may include false positives.
    """
    tree = VantagePointTree.fit(points, mask, (len(points) // _LEAF_SIZE).bit_length())
    leaf_by_point = tree.leaf_of(points)
    point_order = np.argsort(leaf_by_point)
    leaf_sizes = np.bincount(leaf_by_point, minlength=tree.leaves)
    offsets = counts_to_offsets(leaf_sizes)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        query_indices, leaf_ids = tree.search(
            queries[start : start + _QUERIES_PER_BATCH], max_distance
        )
        for batch in slices_by_weight(leaf_sizes[leaf_ids], _PAIRS_PER_BATCH):
            counts = leaf_sizes[leaf_ids[batch]]
            yield np.repeat(query_indices[batch] + start, counts), point_order[
                expand_ranges(offsets[leaf_ids[batch]], counts)
            ]
