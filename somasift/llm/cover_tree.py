"""Cover trees over integer points, for exact k-means assignment (Lang and Schubert, 2023).

A node is a ball centred on one of its points. Its children are smaller balls that cover it, and the
first child shares its centre. If one centroid (codebook entry) is closer to a node's centre than
another by more than twice the radius, the triangle inequality prunes the other for that subtree.

Points are stored in tree order, so each subtree is a contiguous slice that starts with its centre.
Construction and search are both vectorized across all nodes of a level.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from somasift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)

# A child's radius is at most its parent's radius divided by this factor.
RADIUS_SHRINK_FACTOR = 1.3
LEAF_POINTS = 16
# In very high dimensions no small ball contains two points, so fan-out is capped. Points still
# uncovered at this limit are assigned to the nearest child, whose radius grows to include them.
MAX_CHILDREN = 48

_NODE = np.dtype(
    [
        *((name, "<i4") for name in ("start", "count", "child", "n_children")),
        ("radius", "<f8"),
    ]
)
_STORAGE_DTYPES = {"points": "<i4", "rows": "<i4", "nodes": _NODE, "sums": "<i8"}
_ROUNDING_MARGIN = 1 + 1e-12

PACKED_TREE = pa.struct(dict.fromkeys(_STORAGE_DTYPES, pa.binary()))


class Assignment(NamedTuple):
    """Centroid assignments for whole subtrees (`nodes`) and individual points (`places`)."""

    nodes: np.ndarray
    node_entries: np.ndarray
    places: np.ndarray
    place_entries: np.ndarray


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree.

    `rows` holds each point's input index, and `sums` holds the sum of each node's points.
    """

    points: np.ndarray
    rows: np.ndarray
    nodes: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Build a tree from one or more points whose coordinates fit in 32 bits."""
        points, rows = points.astype(np.int64), np.arange(len(points))
        sq_dists = squared_norms(points - points[0])
        start = np.array([0])
        count = np.array([len(points)])
        levels = []
        n_nodes = 0
        while len(start):
            level = np.zeros(len(start), _NODE)
            sq_radii = np.maximum.reduceat(
                sq_dists[ranges(start, count)], lengths_to_offsets(count)[:-1]
            )
            level["start"], level["count"], level["radius"] = (
                start,
                count,
                np.sqrt(sq_radii),
            )
            internal = np.flatnonzero((count > LEAF_POINTS) & (sq_radii > 0))
            point_idx = ranges(start[internal], count[internal])
            parents = internal.repeat(count[internal])
            centres = _assign_child_centres(
                points,
                sq_dists,
                point_idx,
                start[parents],
                sq_radii[parents] / RADIUS_SHRINK_FACTOR**2,
            )
            child_order = centres.argsort(kind="stable")
            for values in (points, rows, sq_dists):
                values[point_idx] = values[point_idx[child_order]]
            child_offsets = run_offsets(centres[child_order])
            start = point_idx[child_offsets[:-1]]
            count = np.diff(child_offsets)
            n_nodes += len(level)
            level["n_children"] = np.bincount(
                parents[child_offsets[:-1]], minlength=len(level)
            )
            level["child"] = n_nodes + lengths_to_offsets(level["n_children"])[:-1]
            levels.append(level)
        nodes = np.concatenate(levels)
        prefix_sums = np.cumsum(np.vstack([np.zeros_like(points[:1]), points]), axis=0)
        sums = (
            prefix_sums[nodes["start"] + nodes["count"]] - prefix_sums[nodes["start"]]
        )
        return cls(points, rows, nodes, sums)

    def pack(self) -> dict[str, bytes]:
        """Serialize the tree as a `PACKED_TREE` value."""
        return {
            name: vars(self)[name].astype(dtype).tobytes()
            for name, dtype in _STORAGE_DTYPES.items()
        }

    @classmethod
    def unpack(cls, packed: dict[str, bytes]) -> CoverTree:
        points, rows, nodes, sums = (
            np.frombuffer(packed[n], _STORAGE_DTYPES[n]) for n in _STORAGE_DTYPES
        )
        points = points.reshape(len(rows), -1).astype(np.int64)
        return cls(points, rows, nodes, sums.reshape(len(nodes), -1))

    def assign(self, centroids: np.ndarray) -> Assignment:
        """Assign each point to its nearest centroid, breaking ties by lowest index."""
        candidates = np.zeros((1, len(centroids)), bool)
        candidates[0, np.unique(centroids, axis=0, return_index=True)[1]] = True
        node_idx, assignments = np.array([0]), []
        while len(node_idx):
            nodes = self.nodes[node_idx]
            sq_dists = _squared_distances(
                self.points[nodes["start"]], centroids, candidates
            )
            nearest = sq_dists.argmin(axis=1)
            distances = np.sqrt(sq_dists)
            pruning_bound = (
                distances.min(axis=1) + 2 * nodes["radius"]
            ) * _ROUNDING_MARGIN
            candidates &= distances <= pruning_bound[:, None]
            is_resolved = (candidates.sum(axis=1) == 1) | (nodes["radius"] == 0)
            n_to_scan = np.where(
                is_resolved | (nodes["n_children"] > 0), 0, nodes["count"]
            )
            point_idx = ranges(nodes["start"], n_to_scan)
            point_sq_dists = _squared_distances(
                self.points[point_idx], centroids, candidates.repeat(n_to_scan, axis=0)
            )
            assignments.append(
                (
                    node_idx[is_resolved],
                    nearest[is_resolved],
                    point_idx,
                    point_sq_dists.argmin(axis=1),
                )
            )
            n_children = np.where(is_resolved, 0, nodes["n_children"])
            node_idx = ranges(nodes["child"], n_children)
            candidates = candidates.repeat(n_children, axis=0)
        return Assignment(*map(np.concatenate, zip(*assignments)))

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per centroid: the sum of its assigned points, followed by their count."""
        node_idx, node_labels, point_idx, point_labels = self.assign(centroids)
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        np.add.at(
            totals,
            node_labels,
            np.c_[self.sums[node_idx], self.nodes["count"][node_idx]],
        )
        np.add.at(
            totals, point_labels, np.c_[self.points[point_idx], np.ones_like(point_idx)]
        )
        return totals

    def encode(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance, in input order."""
        node_idx, node_labels, point_idx, point_labels = self.assign(centroids)
        labels = np.empty(len(self.points), np.int64)
        subtrees = self.nodes[node_idx]
        labels[ranges(subtrees["start"], subtrees["count"])] = node_labels.repeat(
            subtrees["count"]
        )
        labels[point_idx] = point_labels
        input_order = self.rows.argsort()
        return (
            labels[input_order],
            squared_norms(self.points - centroids[labels])[input_order],
        )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _assign_child_centres(
    points: np.ndarray,
    sq_dists: np.ndarray,
    places: np.ndarray,
    parents: np.ndarray,
    max_sq_radii: np.ndarray,
) -> np.ndarray:
    """Return the child centre for each point index in `places`, updating `sq_dists` in place.

    The parent's centre covers the points within `max_sq_radii`. The first uncovered point becomes
    the next centre.
    """
    centres = parents.copy()
    uncovered = np.arange(len(places))
    for _ in range(MAX_CHILDREN - 1):
        uncovered = uncovered[sq_dists[places[uncovered]] > max_sq_radii[uncovered]]
        if not len(uncovered):
            break
        point_idx = places[uncovered]
        parent_offsets = run_offsets(parents[uncovered])
        new_centres = point_idx[
            parent_offsets[offsets_to_parent_indices(parent_offsets)]
        ]
        new_sq_dists = squared_norms(points[point_idx] - points[new_centres])
        is_closer = new_sq_dists < sq_dists[point_idx]
        centres[uncovered[is_closer]], sq_dists[point_idx[is_closer]] = (
            new_centres[is_closer],
            new_sq_dists[is_closer],
        )
    return centres


def _squared_distances(
    points: np.ndarray, centroids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute exact squared distances to candidate centroids, using int64 max for the rest."""
    sq_dists = np.full(candidates.shape, np.iinfo(np.int64).max)
    for centroid_idx in np.flatnonzero(candidates.any(axis=0)):
        rows = np.flatnonzero(candidates[:, centroid_idx])
        sq_dists[rows, centroid_idx] = squared_norms(
            points[rows] - centroids[centroid_idx]
        )
    return sq_dists
