"""Test batch traversal of a large decision tree. The tree and input rows are synthetic."""

import tracemalloc

import numpy as np

from somasift.models import trees

N_SPLITS = 700


def test_large_batch_reaches_correct_leaves_with_bounded_memory():
    rng = np.random.default_rng(4)
    nodes = np.arange(2 * N_SPLITS + 1)
    feature = np.where(nodes < N_SPLITS, rng.integers(3, size=len(nodes)), -1)
    left, right = (
        np.where(feature < 0, nodes, 2 * nodes + offset) for offset in (1, 2)
    )
    threshold, p_somatic = rng.random((2, len(nodes)))
    values = rng.random((3, 305_001))

    tracemalloc.start()
    leaf_sums = trees.sum_of_leaves(
        [(feature, threshold, left, right, p_somatic)], values
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < 32 * len(leaf_sums)
    for row_idx in range(0, len(leaf_sums), 250):
        node = 0
        while feature[node] >= 0:
            node = (
                left if values[feature[node], row_idx] <= threshold[node] else right
            )[node]
        assert leaf_sums[row_idx] == p_somatic[node]
