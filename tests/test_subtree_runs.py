"""Tests for growing a subtree in row chunks, using synthetic binned data."""

import tracemalloc

import numpy as np
import pyarrow as pa

from somasift.models import binned_rows

RULES = binned_rows.TreeParams(
    n_features=4, n_bins=6, max_depth=30, min_gain=0.0, seed=1
)


def make_node_table(n_rows: int) -> pa.Table:
    rng = np.random.default_rng(2)
    bins = rng.integers(
        RULES.n_bins, size=(n_rows, RULES.n_features + 1), dtype=np.uint8
    )
    bins[:, -1] = (bins[:, 0] + bins[:, 1] > 5) ^ (rng.random(n_rows) < 0.1)
    bootstrap_counts = rng.integers(1, 4, size=n_rows, dtype=np.uint8)
    return pa.table(
        [[0], [1], [bins.tobytes()], [bootstrap_counts.tobytes()]],
        "tree node bins draws".split(),
    )


def test_subtree_is_independent_of_chunk_size(monkeypatch):
    expected = binned_rows.grow_subtree(make_node_table(3000), RULES)
    monkeypatch.setattr(binned_rows, "ROWS_PER_RUN", 70)
    assert len(expected) > 100 and binned_rows.grow_subtree(
        make_node_table(3000), RULES
    ).equals(expected)


def test_grow_subtree_has_bounded_memory_overhead():
    n_rows = 400_000
    node_table = make_node_table(n_rows)
    tracemalloc.start()
    binned_rows.grow_subtree(node_table, RULES)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 55 * n_rows
