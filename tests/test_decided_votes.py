"""Tests for early stopping once a forest's vote is decided, using synthetic stumps and rows."""

from itertools import batched
from unittest.mock import Mock

import numpy as np
import pytest

from somasift.models import trees
from somasift.models.ensemble import Ensemble
from tests.support import collect_sorted_rows


def make_stump(
    threshold: float, left_value: float, right_value: float
) -> list[np.ndarray]:
    fields = (
        [0, -1, -1],
        [threshold, 0, 0],
        [1, 1, 2],
        [2, 1, 2],
        [0, left_value, right_value],
    )
    return list(map(np.array, fields))


@pytest.mark.parametrize("trees_per_pass", [1, 7, 50])
def test_early_stopping_matches_full_evaluation_including_ties(
    monkeypatch, trees_per_pass
):
    rng = np.random.default_rng(8)
    values = rng.uniform(-2, 3, (1, 20_000))
    leaf_values = {1: (0, 1), 2: (0.1, 0.9)}
    forests = {
        n: [make_stump(threshold, *pair) for threshold in rng.random(50)]
        for n, pair in leaf_values.items()
    }
    full_sums = np.column_stack(
        [trees.sum_of_leaves(forest, values) for forest in forests.values()]
    )
    assert (full_sums == 25).any()

    monkeypatch.setattr(trees, "sum_of_leaves", Mock(wraps=trees.sum_of_leaves))
    state = trees.TraversalState(np.zeros((len(full_sums), 4)), None, None)
    for model_no, forest in forests.items():
        for tree_batch in batched(forest, trees_per_pass):
            trees.add_until_decided(
                [(model_no, tree_batch, None)], values, {1: 50, 2: 50}, state
            )
    assert np.array_equal(state.sums[:, :2] / 50 > 0.5, full_sums / 50 > 0.5)
    traversal_counts = (
        len(call.args[0]) * call.args[1].size
        for call in trees.sum_of_leaves.call_args_list
    )
    assert sum(traversal_counts) < 0.7 * 50 * full_sums.size


def test_final_leaf_value_above_one_can_flip_vote(spark):
    roots_df = spark.range(20).selectExpr(
        "1 AS model_no",
        "int(id + 1) AS tree_no",
        *(f"id AS {name}" for name in ("node_id", "left_id", "right_id")),
        *(f"0 AS {name}" for name in ("depth", "feature_no")),
        "0D AS threshold",
        "if(id = 19, 11D, 0D) AS p_somatic",
    )
    assert collect_sorted_rows(
        Ensemble(roots_df, ["id"]).vote(spark.range(1)), "pred"
    ) == [(1,)]
