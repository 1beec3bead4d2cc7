"""Tests for computation reuse across trees and forests, with synthetic data and low size limits."""

from unittest.mock import Mock

import pytest

from somasift.config import ForestSettings
from somasift.models import large_forest
from somasift.models.forest import TrainingSet
from somasift.sources.scratch import scratch_folder
from tests.support import make_df, collect_sorted_rows
from tests.test_large_forest import FEATURE_NAMES, SCHEMA, points

SETTINGS = ForestSettings(n_trees=3, split_levels=0)


@pytest.fixture(scope="module")
def train(spark) -> TrainingSet:
    return TrainingSet(make_df(spark, SCHEMA, points(900)), FEATURE_NAMES, "label")


@pytest.fixture(autouse=True)
def grown_into_tables(monkeypatch) -> None:
    monkeypatch.setattr("somasift.models.forest.MOST_MLLIB_ROWS", 0)


def test_small_training_set_is_not_shuffled_once_per_tree(train, monkeypatch):
    forest_settings = ForestSettings(n_trees=19, split_levels=0)
    with monkeypatch.context() as patch:
        patch.setattr(large_forest, "MOST_DRAWS_PER_SUBTREE", 899)
        expected = collect_sorted_rows(train.fit(forest_settings).model)
    monkeypatch.setattr(
        large_forest, "_subtrees", lambda *_: pytest.fail("dealt to each tree")
    )
    assert collect_sorted_rows(train.fit(forest_settings).model) == expected


def test_forests_on_feature_subsets_reuse_binned_rows(spark, train, monkeypatch):
    monkeypatch.setattr(large_forest, "bin_rows", Mock(wraps=large_forest.bin_rows))
    forests = [
        train.fit(SETTINGS, features=subset)
        for subset in (["b", "a"], ["flat", "c", "a"])
    ]
    assert large_forest.bin_rows.call_count == 1
    for forest in forests:
        subset_df = train._rows.select(*forest.features, "label")
        expected_model = large_forest.grow_forest(
            subset_df, 900, forest.cuts, SETTINGS, scratch_folder(spark)
        )
        assert collect_sorted_rows(forest.model) == collect_sorted_rows(expected_model)


def test_fit_parts_does_not_count_each_subset_separately(train, monkeypatch):
    monkeypatch.setattr(
        type(train._rows), "count", lambda _: pytest.fail("counted on its own")
    )
    monkeypatch.setattr(large_forest, "grow_forest", lambda df, n_rows, *_: n_rows)
    thresholds = 3, 7, 12, 12
    forests = train.fit_parts(
        SETTINGS, [f"a < {threshold}" for threshold in thresholds]
    )
    expected = [sum(a < threshold for a, *_ in points(900)) for threshold in thresholds]
    assert [forest.model for forest in forests] == expected


def test_fit_grid_trains_once_and_matches_individually_fitted_forests(
    train, monkeypatch
):
    monkeypatch.setattr(
        large_forest, "grow_forest", Mock(wraps=large_forest.grow_forest)
    )
    forests = train.fit_grid(SETTINGS, (3, 2), (9, 3))
    assert large_forest.grow_forest.call_count == 1
    param_grid = [
        (forest.settings.n_trees, forest.settings.max_depth) for forest in forests
    ]
    assert param_grid == [(2, 3), (2, 9), (3, 3), (3, 9)]
    for forest in forests[:-1]:
        assert collect_sorted_rows(forest.model) == collect_sorted_rows(
            train.fit(forest.settings).model
        )
