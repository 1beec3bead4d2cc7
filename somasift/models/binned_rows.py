"""Histogram aggregation and node splitting for a partition of binned training rows.

The root of a tree is node 1, and node `k` has the children `2k` and `2k + 1`. This module needs
only NumPy and PyArrow and is pickled by value, so executors do not need the library installed.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# `n` and `somatic` are bootstrap-weighted counts. Leaves have `feature` -1. Bins <= `cut` go left.
NODE_SCHEMA = (
    "tree long, node long, n long, somatic long, feature long, cut long, gain double"
)
NODE_DTYPE = np.dtype(
    [tuple(field.split()) for field in NODE_SCHEMA.replace("long", "i8").split(",")]
)

# In a deduplicated block, `copy_of` maps each training row to the index of its distinct row.
BLOCK_SCHEMA = "block int, bins binary, copy_of binary"

# Inverse CDF lookup table for sampling bootstrap weights from a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(n) for n in range(12)])
_POISSON_LOOKUP = _POISSON_CDF.searchsorted(
    (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

_BOTH_CLASSES = 0b11

# Chunk size for routing and counting rows, chosen so that a chunk stays in the CPU cache.
ROWS_PER_RUN = 12_000
# Number of sequential row comparisons that cost as much as one random access.
TESTS_PER_LOOKUP = 24

Batches = Iterable[pa.RecordBatch]
# Maps tree -> node -> (feature, cut) to route by, or None for a target node that collects rows.
Routes = Mapping[int, Mapping[int, tuple[int, int] | None]]


class TreeParams(NamedTuple):
    """Training parameters shared by all trees in a forest. `seed` must be non-negative."""

    n_features: int
    n_bins: int
    max_depth: int
    min_gain: float
    seed: int

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_bins - 1)

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        is_impure = (nodes["somatic"] > 0) & (nodes["somatic"] < nodes["n"])
        return is_impure & (nodes["node"] < 1 << self.max_depth)

    def tried_features(self, tree_id: int, nodes: Iterable[int]) -> np.ndarray:
        """Sample candidate features, one column per node, deterministically across tasks."""
        salts = np.random.default_rng([self.seed, tree_id]).bit_generator.random_raw(
            self.n_features
        )
        hashes = np.array(nodes, np.uint64)[:, None] + salts
        for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ hashes >> 31) * np.uint64(multiplier)
        return hashes.argsort(axis=1)[:, : math.isqrt(self.n_features)].T.copy()


class _RowChunk(NamedTuple):
    """Rows being routed through a subtree: bin array offsets, weights and histogram slots.

    With `n` active nodes, a row at active node `k` has the slot `label * n + k`.
    """

    rows: np.ndarray
    draws: np.ndarray
    slots: np.ndarray


def pack_block(batches: Batches, cuts: list[list[float]], rules: TreeParams) -> Batches:
    """Bin rows of (features, label, `block`) and pack the bins and labels into a single row."""
    binned_batches = []
    for batch in batches:
        *values, labels, block_ids = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        if np.isnan(values).any() or not np.isin(labels, (0, 1)).all():
            raise ValueError(
                "cannot train on a missing feature or a label other than 0 and 1"
            )
        binned_batches.append(
            np.array([*map(np.searchsorted, cuts, values), labels], rules.bin_type)
        )
    if binned_batches:
        yield _deduplicate_block(block_ids[0], np.hstack(binned_batches))


def narrow_blocks(blocks: Batches, places: Sequence[int], rules: TreeParams) -> Batches:
    """Select the features at indices `places` from each block. `rules` describes the input."""
    for block_id, bins, inverse_idx in _unpack_blocks(blocks, rules):
        selected = bins[[*places, -1]]
        yield _deduplicate_block(
            block_id,
            selected.take(inverse_idx, axis=1) if len(inverse_idx) else selected,
        )


def count_bins(blocks: Batches, routes: Routes, rules: TreeParams) -> Batches:
    """Build a partial weighted histogram per target node, by candidate feature, label and bin."""
    histograms = defaultdict(int)
    for block_id, bins, inverse_idx in _unpack_blocks(blocks, rules):
        for tree_id, node_id, row_idx, weights in _route_block_rows(
            block_id, bins, routes, rules, inverse_idx
        ):
            label_offsets = bins[-1].take(row_idx) * np.intp(rules.n_bins)
            cells = (
                label_offsets + bins[f].take(row_idx)
                for (f,) in rules.tried_features(tree_id, [node_id])
            )
            histograms[tree_id, node_id] += np.array(
                [np.bincount(c, weights, 2 * rules.n_bins) for c in cells]
            )
    if histograms:
        columns = *map(list, zip(*histograms)), [
            counts.tobytes() for counts in histograms.values()
        ]
        yield pa.record_batch(list(columns), ["tree", "node", "counts"])


def split_counted(counted: pa.Table, rules: TreeParams) -> pa.Table:
    """Merge a node's partial histograms from `count_bins` and return it with any children."""
    tree_id = counted["tree"][0].as_py()
    node_id = counted["node"][0].as_py()
    counts = sum(map(np.frombuffer, counted["counts"].to_pylist())).reshape(
        -1, 2, 1, rules.n_bins
    )
    nodes = _make_leaves(tree_id, [node_id], counts[0].sum(), counts[0, 1].sum())
    if rules.may_split(nodes).all():
        nodes = np.concatenate(
            _split_nodes(nodes, rules.tried_features(tree_id, [node_id]), counts, rules)
        )
    return to_arrow_table(nodes)


def deal_rows(blocks: Batches, routes: Routes, rules: TreeParams) -> Batches:
    """Yield each block's rows and bootstrap weights, grouped by the target node they reach."""
    for block_id, bins, inverse_idx in _unpack_blocks(blocks, rules):
        row_major = bins.T.copy()
        for tree_id, node_id, row_idx, weights in _route_block_rows(
            block_id, bins, routes, rules, inverse_idx
        ):
            fields = (
                tree_id,
                node_id,
                row_major.take(row_idx, axis=0).tobytes(),
                weights.tobytes(),
            )
            yield pa.record_batch(
                [[field] for field in fields], ["tree", "node", "bins", "draws"]
            )


def grow_subtree(dealt: pa.Table, rules: TreeParams) -> pa.Table:
    """Grow a node's subtree from its `deal_rows` output. `is_top` marks the subtree's root."""
    tree_id = dealt["tree"][0].as_py()
    root_id = dealt["node"][0].as_py()
    bins = np.frombuffer(b"".join(dealt["bins"].to_pylist()), rules.bin_type)
    nodes = _grow_subtree_nodes(
        tree_id, root_id, bins, _decode_weights(dealt, rules), rules
    )
    return to_arrow_table(nodes).append_column(
        "is_top", pa.array(nodes["node"] == root_id)
    )


def grow_trees(blocks: Batches, shares: Sequence[range], rules: TreeParams) -> Batches:
    """Grow the complete trees assigned to one `share` from a replica of a small training set."""
    if not (batches := list(blocks)):
        return
    unpacked = list(_unpack_blocks(batches, rules))
    row_major = np.hstack([bins for _, bins, _ in unpacked]).T.copy()
    for tree_id in shares[batches[0]["share"][0].as_py()]:
        weights = np.concatenate(
            [_bootstrap_weights(tree_id, *block, rules) for block in unpacked]
        )
        if (row_idx := np.flatnonzero(weights > 0)).size:
            bins, weights = row_major.take(row_idx, axis=0).ravel(), weights.take(
                row_idx
            ).astype(float)
            yield from to_arrow_table(
                _grow_subtree_nodes(tree_id, 1, bins, weights, rules)
            ).to_batches()


def _grow_subtree_nodes(
    tree_id: int, root_id: int, bins: np.ndarray, weights: np.ndarray, rules: TreeParams
) -> np.ndarray:
    """Grow and prune the subtree at `root_id`. `bins` holds bins and labels in row-major order."""
    labels = bins[rules.n_features :: rules.n_features + 1]
    levels = [_make_leaves(tree_id, [root_id], weights.sum(), (weights * labels).sum())]
    active = np.flatnonzero(rules.may_split(levels[0]))
    chunks = _initial_chunks(labels, weights, rules)
    while n_active := len(active):
        candidates = rules.tried_features(tree_id, levels[-1]["node"][active])
        counts, chunks = _build_histograms(chunks, bins, candidates, rules.n_bins)
        parents, children = _split_nodes(levels[-1][active], candidates, counts, rules)
        levels[-1][active] = parents
        levels.append(children)

        active = np.flatnonzero(rules.may_split(children))
        child_slots = np.full(2 * n_active, -1)
        child_slots[np.flatnonzero(parents["feature"].repeat(2) >= 0)[active]] = (
            np.arange(len(active))
        )
        chunks = _advance_chunks(chunks, bins, parents, child_slots)
    return pruned(np.concatenate(levels))


def trim_tree(upper: pa.Table, max_depth: int) -> pa.Table:
    """Given a tree's nodes down to `max_depth`, return the tree as if trained with that limit."""
    sorted_table = upper.sort_by("node")
    nodes = np.empty(len(upper), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = sorted_table[name].to_numpy()
    last_level = nodes[nodes["node"].searchsorted(1 << max_depth) :]
    last_level[:] = _make_leaves(
        last_level["tree"], last_level["node"], last_level["n"], last_level["somatic"]
    )
    return to_arrow_table(pruned(nodes))


def pruned(nodes: np.ndarray) -> np.ndarray:
    """Collapse subtrees that predict a single class into leaves. Expects one tree sorted by node.

    A split whose children are absent is treated as already pruned and is retained.
    """
    node_ids = nodes["node"].copy()
    nodes = nodes.copy()
    parent_idx = node_ids.searchsorted(node_ids >> 1)
    class_mask = np.where(
        nodes["feature"] < 0, 1 + (2 * nodes["somatic"] > nodes["n"]), _BOTH_CLASSES
    )
    for end, start in pairwise(
        node_ids.searchsorted(1 << np.arange(32, 0, -1)).clip(1)
    ):
        class_mask[parent_idx[start:end:2]] = (
            class_mask[start:end:2] | class_mask[start + 1 : end : 2]
        )
    nodes["feature"][class_mask != _BOTH_CLASSES] = -1
    return nodes[(class_mask[parent_idx] == _BOTH_CLASSES) | (node_ids == node_ids[0])]


def to_arrow_table(nodes: np.ndarray) -> pa.Table:
    return pa.table({name: nodes[name] for name in NODE_DTYPE.names})


def _make_leaves(
    tree_id: int, node_ids: Iterable[int], n: np.ndarray, somatic: np.ndarray
) -> np.ndarray:
    nodes = np.zeros(len(node_ids), NODE_DTYPE)
    for name, values in zip(NODE_DTYPE.names, (tree_id, node_ids, n, somatic, -1)):
        nodes[name] = values
    return nodes


def _initial_chunks(
    labels: np.ndarray, weights: np.ndarray, rules: TreeParams
) -> Iterator[_RowChunk]:
    for start in range(0, len(weights), ROWS_PER_RUN):
        end = min(start + ROWS_PER_RUN, len(weights))
        row_offsets = np.arange(start, end) * (rules.n_features + 1)
        yield _RowChunk(
            row_offsets, weights[start:end], labels[start:end].astype(np.intp)
        )


def _build_histograms(
    chunks: Iterable[_RowChunk], bins: np.ndarray, candidates: np.ndarray, n_bins: int
) -> tuple[np.ndarray, list[_RowChunk]]:
    """Sum weights by candidate feature, label, active node and bin. Also return the chunks."""
    features_by_slot = np.tile(candidates, 2)
    consumed_chunks = []
    counts = np.zeros((len(candidates), features_by_slot.shape[1] * n_bins))
    for chunk in chunks:
        slot_offsets = chunk.slots * n_bins
        for features, histogram in zip(features_by_slot, counts):
            indices = features.take(chunk.slots)
            indices += chunk.rows
            np.add.at(
                histogram,
                np.add(slot_offsets, bins.take(indices), out=indices),
                chunk.draws,
            )
        consumed_chunks.append(chunk)
    return counts.reshape(len(candidates), 2, -1, n_bins), consumed_chunks


def _advance_chunks(
    chunks: list[_RowChunk], bins: np.ndarray, parents: np.ndarray, places: np.ndarray
) -> Iterator[_RowChunk]:
    """Drain `chunks` into next-level chunks. `places` maps children to active indices, or -1."""
    features = np.tile(parents["feature"], 2)
    cuts = np.tile(parents["cut"], 2).astype(bins.dtype)
    next_slots = np.append(places, np.where(places < 0, -1, places + places.max() + 1))
    buffer, n_buffered = [], 0
    while chunks:
        row_offsets, weights, slots = chunks.pop()
        goes_right = bins.take(row_offsets + features.take(slots)) > cuts.take(slots)
        routed = _RowChunk(
            row_offsets, weights, next_slots.take(slots + slots + goes_right)
        )
        active = np.flatnonzero(routed.slots >= 0)
        buffer.append(
            routed
            if len(active) == len(row_offsets)
            else _RowChunk(*(c.take(active) for c in routed))
        )
        n_buffered += len(active)
        if 2 * n_buffered >= ROWS_PER_RUN or not chunks:
            yield (
                buffer[0]
                if len(buffer) == 1
                else _RowChunk(*map(np.concatenate, zip(*buffer)))
            )
            buffer, n_buffered = [], 0


def _deduplicate_block(block_id: int, bins: np.ndarray) -> pa.RecordBatch:
    """Pack a block into one row, deduplicating on bins and label if that saves at least 20%."""
    row_keys = bins.T.copy().view(f"V{len(bins) * bins.itemsize}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    if 5 * len(unique_idx) > 4 * len(row_keys):
        packed = bins.tobytes(), b""
    else:
        packed = (
            bins.take(unique_idx, axis=1).tobytes(),
            inverse_idx.astype(np.int32).tobytes(),
        )
    columns = np.array([block_id], np.int32), *([field] for field in packed)
    return pa.record_batch(list(columns), ["block", "bins", "copy_of"])


def _unpack_blocks(
    blocks: Batches, rules: TreeParams
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in blocks:
        for block_id, packed_bins, packed_inverse in zip(
            batch["block"], batch["bins"], batch["copy_of"]
        ):
            bins = np.frombuffer(packed_bins.as_buffer(), rules.bin_type)
            inverse_idx = np.frombuffer(packed_inverse.as_py(), np.int32).astype(
                np.intp
            )
            yield block_id.as_py(), bins.reshape(rules.n_features + 1, -1), inverse_idx


def _bootstrap_weights(
    tree_id: int,
    block_id: int,
    bins: np.ndarray,
    inverse_idx: Sequence[int],
    rules: TreeParams,
) -> np.ndarray:
    """Return a tree's bootstrap weight for each row of a block, summed over its duplicates."""
    rng = np.random.default_rng([rules.seed, tree_id, block_id + 1])
    n_rows = bins.shape[1]
    weights = _POISSON_LOOKUP.take(
        rng.integers(
            len(_POISSON_LOOKUP), size=len(inverse_idx) or n_rows, dtype=np.uint16
        )
    )
    if not len(inverse_idx):
        return weights
    summed_weights = np.bincount(inverse_idx, weights)
    return summed_weights.astype(np.min_scalar_type(int(summed_weights.max())))


def _decode_weights(dealt: pa.Table, rules: TreeParams) -> np.ndarray:
    """Decode bootstrap weights, which each block serializes in the smallest dtype that fits."""
    row_size = (rules.n_features + 1) * rules.bin_type.itemsize
    block_weights = []
    for bins, weights in zip(dealt["bins"], dealt["draws"].to_pylist()):
        block_weights.append(
            np.frombuffer(
                weights, f"u{len(weights) * row_size // len(bins.as_buffer())}"
            )
        )
    return np.concatenate(block_weights, dtype=float)


def _route_block_rows(
    block_id: int,
    bins: np.ndarray,
    routes: Routes,
    rules: TreeParams,
    inverse_idx: Sequence[int] = (),
) -> Iterator[tuple]:
    """Yield (tree, node, row indices, weights) per target node with sampled rows in this block."""
    for tree_id, route in routes.items():
        weights = _bootstrap_weights(tree_id, block_id, bins, inverse_idx, rules)
        stack = list(_descend_large_nodes(weights > 0, bins, route))
        while stack:
            node_id, row_idx = stack.pop()
            if row_idx.size and route[node_id]:
                feature, cut = route[node_id]
                goes_right = bins[feature].take(row_idx) > cut
                branches = enumerate((~goes_right, goes_right), 2 * node_id)
                stack += [
                    (child_id, row_idx.compress(mask))
                    for child_id, mask in branches
                    if child_id in route
                ]
            elif row_idx.size:
                yield tree_id, node_id, row_idx, weights.take(row_idx)


def _descend_large_nodes(
    in_bag: np.ndarray, bins: np.ndarray, route: Mapping
) -> Iterator[tuple]:
    """Yield (node, row indices) for the first node on each path that is a target or has few rows.

    Every pass restarts at the root, and larger datasets need more passes. Boolean masks over the
    whole block make it very cheap to traverse the levels that are already split.
    """
    stack = [(1, in_bag)]
    while stack:
        node_id, node_mask = stack.pop()
        if route[node_id] and np.count_nonzero(node_mask) * TESTS_PER_LOOKUP > len(
            node_mask
        ):
            feature, cut = route[node_id]
            goes_right = node_mask & (bins[feature] > cut)
            branches = enumerate((node_mask ^ goes_right, goes_right), 2 * node_id)
            stack += [
                (child_id, mask) for child_id, mask in branches if child_id in route
            ]
        else:
            yield node_id, np.flatnonzero(node_mask)


def _split_nodes(
    nodes: np.ndarray,
    candidates: np.ndarray,
    counts: Iterable[np.ndarray],
    rules: TreeParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Split nodes with sufficient gain and return the updated nodes and their children.

    `counts` must be in the same feature order as `candidates`.
    """
    splits = np.array(list(map(_find_best_splits, counts)))
    node_idx = np.arange(len(nodes))
    best = splits[:, 0].argmax(axis=0)
    gain, cut, n_left, somatic_left = splits[best, :, node_idx].T
    should_split = (gain > 0) & (gain >= rules.min_gain)
    nodes = nodes.copy()
    nodes["feature"] = np.where(should_split, candidates[best, node_idx], -1)
    nodes["cut"], nodes["gain"] = cut, gain
    child_fields = (
        (2 * nodes["node"], 2 * nodes["node"] + 1),
        (n_left, nodes["n"] - n_left),
        (somatic_left, nodes["somatic"] - somatic_left),
    )
    return nodes, _make_leaves(
        nodes["tree"][0],
        *(np.column_stack(f)[should_split].ravel() for f in child_fields),
    )


def _find_best_splits(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find each node's largest Gini impurity decrease from weighted counts by label, node and bin.

    Returns the gain, the lowest cut that achieves it, and the total and somatic weights to the
    left of that cut.
    """
    _, n_nodes, n_bins = counts.shape
    totals = (counts[0] + counts[1]).ravel()
    cells = np.flatnonzero(totals > 0)
    node_idx = cells // n_bins
    starts = cells.searchsorted(np.arange(n_nodes) * n_bins)
    cell_counts = np.array([totals.take(cells), counts[1].take(cells)])
    cumulative = cell_counts.cumsum(axis=1)
    n_left, somatic_left = cumulative - (
        cumulative[:, starts] - cell_counts[:, starts]
    ).take(node_idx, axis=1)
    n, somatic = np.add.reduceat(cell_counts, starts, axis=1).take(node_idx, axis=1)
    excess_somatic = (somatic_left * n - somatic * n_left) / n
    gain = 2 * excess_somatic**2 / np.maximum(n_left * (n - n_left), 1)
    ties = np.flatnonzero(gain == np.maximum.reduceat(gain, starts).take(node_idx))
    best = ties[ties.searchsorted(starts)]
    return gain[best], cells[best] % n_bins, n_left[best], somatic_left[best]
