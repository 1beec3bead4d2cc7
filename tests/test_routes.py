"""Tests for routing rows through a tree's existing splits, using synthetic binned data."""

import tracemalloc

import numpy as np

from somasift.models import binned_rows

RULES = binned_rows.TreeParams(
    n_features=9, n_bins=2, max_depth=30, min_gain=0.0, seed=1
)


def test_routing_does_not_materialize_row_indices_at_every_ancestor_level():
    n_rows = 200_000
    bins = np.random.default_rng(6).integers(2, size=(10, n_rows), dtype=np.uint8)
    route = {1 << level: (level, 0) for level in range(9)} | {512: None, 33: None}

    tracemalloc.start()
    materialized_nodes = dict(
        binned_rows._descend_large_nodes(np.ones(n_rows, bool), bins, route)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert set(materialized_nodes) == {32, 33} and peak_bytes < 8 * n_rows

    ((*_, sampled_rows, _),) = binned_rows._route_block_rows(
        0, bins, {0: {1: None}}, RULES
    )
    rows_by_node = {
        node: rows
        for _, node, rows, _ in binned_rows._route_block_rows(
            0, bins, {0: route}, RULES
        )
    }
    assert np.array_equal(
        rows_by_node[512], sampled_rows[~bins[:9, sampled_rows].any(axis=0)]
    )
    assert np.array_equal(
        rows_by_node[33],
        sampled_rows[(bins[:5, sampled_rows].T == (0, 0, 0, 0, 1)).all(axis=1)],
    )
