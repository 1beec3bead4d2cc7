"""Tests for merging training rows that fall into the same bins, using synthetic data."""

import numpy as np
import pyarrow as pa

from somasift.models import binned_rows
from tests.test_large_forest import build_reference_tree

RULES = binned_rows.TreeParams(
    n_features=2, n_bins=4, max_depth=30, min_gain=0.0, seed=1
)
ROOT = {0: {1: None}}


def test_deduplicates_rows_before_shuffle_and_preserves_weights():
    rng = np.random.default_rng(3)
    packed_blocks = []
    sampled_blocks = []
    for block_id, n_rows in enumerate((20_000, 300, 3)):
        a, b = rng.integers(4, size=(2, n_rows))
        columns = np.array([a, b, (a + b > 3) ^ (rng.random(n_rows) < 0.1)], float)
        batch = pa.record_batch(
            [*columns, np.full(n_rows, block_id)], ["a", "b", "label", "block"]
        )
        packed_blocks += binned_rows.pack_block([batch], [[0.5, 1.5, 2.5]] * 2, RULES)
        ((*_, indices, weights),) = binned_rows._route_block_rows(
            block_id, columns, ROOT, RULES
        )
        sampled_blocks.append(columns.T[indices].repeat(weights, axis=0))

    routed_table = pa.Table.from_batches(
        binned_rows.deal_rows(packed_blocks, ROOT, RULES)
    )
    assert routed_table.nbytes < 1000
    nodes = binned_rows.grow_subtree(routed_table, RULES).to_pylist()
    expected = sorted(
        node[:5]
        for node in build_reference_tree(np.vstack(sampled_blocks), 0, 1, RULES)
    )
    assert len(nodes) > 1 and [tuple(node.values())[:5] for node in nodes] == expected
