"""Vectorized decision tree inference on a batch of rows within a Spark task.

This module depends only on NumPy and is pickled by value, so executors do not need somasift.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Up to this size, a leaf index fits in one byte and evaluating every node for all rows at once is
# faster than traversing each row's decision path.
SMALL_TREE_NODES = 511
MAX_CACHED_TESTS = 1024
# Traversal batch size, chosen to keep the feature values in the CPU cache.
ROWS_PER_TRAVERSAL = 10_000
LEVELS_PER_CHECK = 3
TREES_PER_CHECK = 3

# Indices of the root and leaf sums, which follow the feature columns in the contributions array.
_ROOT, _LEAF = -2, -1


class Tree(NamedTuple):
    """Node arrays in topological order, with the root at index 0. Leaves have `feature` -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    p_somatic: np.ndarray


class Subtrees(NamedTuple):
    """A subset of one tree's nodes, sorted by ID. Their children may be loaded in a later pass.

    `root_id` is empty unless the subset contains the tree's root.
    """

    node_id: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_id: np.ndarray
    right_id: np.ndarray
    p_somatic: np.ndarray
    root_id: np.ndarray


class TraversalState(NamedTuple):
    """Per-row state carried between passes.

    Holds the running sums and, for a tree sharded across passes, each row's current node and the
    split feature that led to it.
    """

    sums: np.ndarray
    node_id: np.ndarray
    came_by: np.ndarray


# A pass is an ordered list of shards: a model number and either complete trees or one `Subtrees`.
ModelShard = tuple[int, Sequence[Sequence[np.ndarray]], Sequence[np.ndarray] | None]


def add_leaves(
    portions: Sequence[ModelShard],
    values: np.ndarray,
    wanted: np.ndarray,
    progress: TraversalState,
) -> None:
    """Accumulate leaf values per model. `wanted` selects each row's model, or all models if 0."""
    for model_no, trees, subtrees in portions:
        rows = np.flatnonzero((wanted == 0) | (wanted == model_no))
        total = progress.sums[:, model_no - 1]
        if subtrees:
            for row_idx, feature, p_somatic in _traverse_subtrees(
                Subtrees(*subtrees), values, rows, progress
            ):
                total[row_idx] += np.where(feature < 0, p_somatic, 0)
        elif rows.size:
            batch = values if rows.size == len(total) else values.take(rows, axis=1)
            total[rows] = sum_of_leaves(trees, batch, total[rows])


def add_until_decided(
    portions: Sequence[ModelShard],
    values: np.ndarray,
    n_trees: dict[int, int],
    progress: TraversalState,
) -> None:
    """Accumulate leaf values for all models, stopping early once a model's vote on a row is final.

    Leaf values must be in [0, 1]. The per-model sums are followed by the sums of their complements
    (1 - leaf value), and a vote is final once either exceeds half the number of trees.
    """
    for model_no, trees, subtrees in portions:
        if subtrees:
            add_leaves(
                [(model_no, trees, subtrees)],
                values,
                np.zeros(values.shape[1]),
                progress,
            )
        total, complement = progress.sums[:, model_no - 1 :: len(n_trees)].T
        # The margin is well above any floating-point error in the sums.
        majority = n_trees[model_no] * (0.5 + 1e-6)
        while trees:
            max_votes = np.maximum(total, complement)
            if not (rows := np.flatnonzero(max_votes <= majority)).size:
                break
            n_next = int(majority - max_votes[rows].max()) + TREES_PER_CHECK
            batch = values if rows.size == len(total) else values.take(rows, axis=1)
            next_trees = trees[:n_next]
            trees = trees[n_next:]
            prev_total = total[rows]
            total[rows] = sum_of_leaves(next_trees, batch, prev_total)
            complement[rows] += len(next_trees) - (total[rows] - prev_total)


def add_credits(
    portions: Sequence[ModelShard],
    values: np.ndarray,
    shares: dict[int, float],
    progress: TraversalState,
) -> None:
    """Accumulate `sum_contributions` for each model's trees, weighted by `shares`."""
    for model_no, trees, subtrees in portions:
        if not subtrees:
            progress.sums[:] += shares[model_no] * sum_contributions(trees, values)
            continue
        all_rows = np.arange(values.shape[1])
        for row_idx, feature, p_somatic in _traverse_subtrees(
            Subtrees(*subtrees), values, all_rows, progress
        ):
            weighted = shares[model_no] * p_somatic
            progress.sums[row_idx, progress.came_by[row_idx]] += weighted
            progress.sums[row_idx, feature] += np.where(
                feature == _LEAF, weighted, -weighted
            )


def _traverse_subtrees(
    part: Subtrees, values: np.ndarray, rows: np.ndarray, progress: TraversalState
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse the nodes in `part`, yielding (row indices, feature, p_somatic) at each step."""
    if part.root_id.size:
        progress.node_id[:], progress.came_by[:] = part.root_id, _ROOT
    while rows.size:
        node = part.node_id.searchsorted(progress.node_id[rows]).clip(
            max=len(part.node_id) - 1
        )
        in_shard = part.node_id[node] == progress.node_id[rows]
        rows, node = rows[in_shard], node[in_shard]
        yield rows, part.feature[node], part.p_somatic[node]
        is_split = part.feature[node] != _LEAF
        rows, node = rows[is_split], node[is_split]
        goes_left = values[part.feature[node], rows] <= part.threshold[node]
        progress.node_id[rows] = np.where(
            goes_left, part.left_id[node], part.right_id[node]
        )
        progress.came_by[rows] = part.feature[node]


def sum_of_leaves(
    trees: Sequence[Sequence[np.ndarray]],
    values: np.ndarray,
    start: np.ndarray | float = 0,
) -> np.ndarray:
    """Return `start` plus each row's summed leaf values. `values` has shape (features, rows)."""

    # Cache the results, since the trees in a forest reuse the same few hundred split conditions.
    @lru_cache(
        MAX_CACHED_TESTS
        * ROWS_PER_TRAVERSAL
        // max(values.shape[1], ROWS_PER_TRAVERSAL)
    )
    def get_left_mask(feature: int, threshold: float) -> np.ndarray:
        return -(values[feature] <= threshold).view(np.uint8)

    total = np.zeros(values.shape[1]) + start
    for tree in map(Tree._make, trees):
        is_small = len(tree.feature) <= SMALL_TREE_NODES
        total += (
            _evaluate_all_nodes(tree, get_left_mask)
            if is_small
            else _follow_paths(tree, values)
        )
    return total


def sum_contributions(
    trees: Sequence[Sequence[np.ndarray]], values: np.ndarray
) -> np.ndarray:
    """Return each row's feature contributions, followed by its summed root and leaf values."""
    n_features, n_rows = values.shape
    contributions = np.zeros((n_rows, n_features + 2))
    for tree in map(Tree._make, trees):
        node_by_row = np.zeros(n_rows, dtype=np.intp)
        rows = np.arange(n_rows if tree.feature[0] >= 0 else 0)
        while rows.size:
            node = node_by_row[rows]
            goes_left = values[tree.feature[node], rows] <= tree.threshold[node]
            node_by_row[rows] = child = np.where(
                goes_left, tree.left[node], tree.right[node]
            )
            contributions[rows, tree.feature[node]] += (
                tree.p_somatic[child] - tree.p_somatic[node]
            )
            rows = rows[tree.feature[child] >= 0]
        contributions[:, _ROOT] += tree.p_somatic[0]
        contributions[:, _LEAF] += tree.p_somatic[node_by_row]
    return contributions


def _evaluate_all_nodes(
    tree: Tree, get_left_mask: Callable[[int, float], np.ndarray]
) -> np.ndarray:
    """Return each row's leaf value by resolving, bottom-up, the leaf reached from every node.

    `get_left_mask` returns 0xFF for rows that go left, which allows branchless selection.
    """
    leaves = np.flatnonzero(tree.feature < 0)
    splits = np.flatnonzero(tree.feature >= 0)[::-1]
    leaf_by_node = {node: leaf_idx for leaf_idx, node in enumerate(leaves.tolist())}
    columns = (tree.feature, tree.threshold, tree.left, tree.right)
    for node, feature, threshold, left, right in zip(
        splits.tolist(), *(column[splits].tolist() for column in columns)
    ):
        left_leaf = leaf_by_node.pop(left)
        right_leaf = leaf_by_node.pop(right)
        leaf_by_node[node] = right_leaf ^ (
            get_left_mask(feature, threshold) & (left_leaf ^ right_leaf)
        )
    return tree.p_somatic[leaves].take(leaf_by_node[0])


def _follow_paths(tree: Tree, values: np.ndarray) -> np.ndarray:
    """Return each row's leaf value by traversing the tree one level at a time.

    Leaves point to themselves, so termination only needs to be checked every few levels.
    """
    is_split = tree.feature >= 0
    n_rows = values.shape[1]
    flat_values = values.ravel()
    offsets = tree.feature.clip(0) * np.intp(n_rows)
    node_ids = np.arange(len(is_split))
    children = np.column_stack(
        [np.where(is_split, side, node_ids) for side in (tree.right, tree.left)]
    )
    node_by_row = np.empty(n_rows, dtype=np.intp)
    for start in range(0, n_rows, ROWS_PER_TRAVERSAL):
        rows = np.arange(start, min(start + ROWS_PER_TRAVERSAL, n_rows))
        node = np.zeros_like(rows)
        while rows.size:
            for _ in range(LEVELS_PER_CHECK):
                goes_left = flat_values.take(
                    offsets.take(node) + rows
                ) <= tree.threshold.take(node)
                node = children.take(node + node + goes_left)
            node_by_row[rows] = node
            active_idx = np.flatnonzero(is_split.take(node))
            rows = rows.take(active_idx)
            node = node.take(active_idx)
    return tree.p_somatic.take(node_by_row)
