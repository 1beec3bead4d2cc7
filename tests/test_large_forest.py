"""Tests for training DataFrame-backed forests, using synthetic data and lowered size limits."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from somasift.config import ForestSettings
from somasift.models import binned_rows, large_forest
from somasift.models.ensemble import persist_ensemble
from somasift.models.forest import train_forest
from somasift.sources.paths import SharedPath
from somasift.sources.scratch import scratch_folder
from tests.support import assert_same_rows, make_df, collect_sorted_rows

FEATURE_NAMES = ("a", "b", "c", "flat")
SCHEMA = "a double, b double, c double, flat double, label int"
THREE_TREE_SETTINGS = ForestSettings(n_trees=3, split_levels=1)


def points(n: int, seed: int = 5) -> list[tuple]:
    """Generate integer-valued rows labelled 1 where a + b > 12, with about 10% of labels flipped."""
    rng = np.random.default_rng(seed)
    values = rng.integers(12, size=(n, 3)).astype(float)
    labels = (values[:, 0] + values[:, 1] > 12) ^ (rng.random(n) < 0.1)
    return [
        (*features, 0.0, int(label)) for features, label in zip(values.tolist(), labels)
    ]


def build_reference_tree(
    sampled_rows: np.ndarray, tree_id: int, node_id: int, rules: binned_rows.TreeParams
) -> list[tuple]:
    """Search splits exhaustively; return (tree, node, count, somatic count, feature, threshold) rows."""

    def weighted_gini(rows: np.ndarray) -> float:
        return 2 * rows[:, -1].sum() * (1 - rows[:, -1].mean()) / len(sampled_rows)

    best_split = (0, -1, None)
    node_stats = (tree_id, node_id, len(sampled_rows), sampled_rows[:, -1].sum())
    for (feature,) in rules.tried_features(tree_id, [node_id]):
        for value in np.unique(sampled_rows[:, feature])[:-1]:
            is_left = sampled_rows[:, feature] <= value
            gain = (
                weighted_gini(sampled_rows)
                - weighted_gini(sampled_rows[is_left])
                - weighted_gini(sampled_rows[~is_left])
            )
            if gain > best_split[0] + 1e-12 and gain >= rules.min_gain:
                best_split = gain, feature, value + 0.5
    _, feature, threshold = best_split
    if feature >= 0 and node_id.bit_length() <= rules.max_depth:
        is_left = sampled_rows[:, feature] <= threshold
        descendants = build_reference_tree(
            sampled_rows[is_left], tree_id, 2 * node_id, rules
        )
        descendants += build_reference_tree(
            sampled_rows[~is_left], tree_id, 2 * node_id + 1, rules
        )
        if (
            len(
                {
                    2 * n_somatic > n
                    for *_, n, n_somatic, split_feature, _ in descendants
                    if split_feature < 0
                }
            )
            == 2
        ):
            return [(*node_stats, feature, threshold), *descendants]
    return [(*node_stats, -1, None)]


@pytest.mark.parametrize(
    ("most_draws", "max_depth", "min_gain"),
    [(10_000, 30, 0.0), (300, 30, 0.0), (1, 3, 0.01)],
)
def test_trees_match_reference_regardless_of_subtree_size_limit(
    spark, monkeypatch, most_draws, max_depth, min_gain
):
    monkeypatch.setattr(large_forest, "MOST_DRAWS_PER_SUBTREE", most_draws)
    monkeypatch.setattr(
        large_forest, "TASKS_PER_CORE", 4 / spark.sparkContext.defaultParallelism
    )
    partitions = [points(450, seed) for seed in (1, 2)]
    thresholds = [[n + 0.5 for n in range(11)]] * 4
    df = spark.sparkContext.parallelize(partitions, 2).flatMap(list).toDF(SCHEMA)
    settings = ForestSettings(n_trees=3, max_depth=max_depth, min_gain=min_gain)
    nodes_df = large_forest.grow_forest(
        df, 900, thresholds, settings, scratch_folder(spark)
    )

    params = binned_rows.TreeParams(4, 12, max_depth, min_gain, settings.seed)
    expected = []
    for tree_id in range(3):
        sampled_blocks = [
            partition[indices].repeat(weights, axis=0)
            for block_id, partition in enumerate(np.array(partitions))
            for *_, indices, weights in binned_rows._route_block_rows(
                block_id, partition.T, {tree_id: {1: None}}, params
            )
        ]
        expected += build_reference_tree(np.vstack(sampled_blocks), tree_id, 1, params)
    assert collect_sorted_rows(nodes_df.drop("cut", "gain")) == sorted(expected)


def test_bootstrap_weights_are_poisson_and_feature_sampling_is_uniform():
    assert (
        binned_rows._POISSON_LOOKUP.mean(),
        binned_rows._POISSON_LOOKUP.var(),
    ) == pytest.approx((1, 1), abs=1e-3)
    sampled_features = binned_rows.TreeParams(31, 64, 30, 0.0, 42).tried_features(
        0, range(1, 62_001)
    )
    assert np.bincount(sampled_features.ravel()) == pytest.approx(
        [10_000] * 31, rel=0.04
    )
    assert np.diff(np.sort(sampled_features, axis=0), axis=0).all()


def test_large_training_set_produces_dataframe_backed_forest(spark):
    df = spark.range(60_000).selectExpr("1 AS label", "double(id % 7) AS x")
    forest = train_forest(df, ["x"], "label", THREE_TREE_SETTINGS)
    assert isinstance(forest.model, DataFrame)
    assert collect_sorted_rows(forest.predict(df).groupBy("p_somatic").count()) == [
        (1.0, 60_000)
    ]
    assert forest.importances() == [("x", 0)]


def test_large_forest_loads_in_mllib_with_same_results(spark, out, monkeypatch):
    monkeypatch.setattr("somasift.models.forest.MOST_MLLIB_ROWS", 0)
    df = make_df(spark, SCHEMA, points(2000))
    forest = train_forest(df, FEATURE_NAMES, "label", THREE_TREE_SETTINGS)
    predictions_df = forest.predict(df)
    ensemble = persist_ensemble([forest], SharedPath(spark, out))
    assert_same_rows(ensemble.predict_by(df, "1"), predictions_df)
    assert predictions_df.filter("pred = int(a + b > 12)").count() > 1700

    mllib_model = RandomForestClassificationModel.load(f"{out}/forest_1")
    assembled_df = VectorAssembler(
        inputCols=FEATURE_NAMES, outputCol="features"
    ).transform(df)
    mllib_predictions_df = mllib_model.transform(assembled_df).selectExpr(
        *FEATURE_NAMES, "int(prediction) AS pred"
    )
    assert collect_sorted_rows(mllib_predictions_df) == collect_sorted_rows(
        predictions_df, *FEATURE_NAMES, "pred"
    )
    mllib_importances = dict(
        zip(FEATURE_NAMES, mllib_model.featureImportances.toArray())
    )
    assert dict(forest.importances()) == pytest.approx(mllib_importances)
    assert forest.importances()[-1] == ("flat", 0)


@pytest.mark.parametrize("row", [(None, 1.0), (1.0, 2.0)])
def test_rejects_null_feature_or_non_binary_label(spark, row):
    df = make_df(spark, "x double, label double", [row])
    with pytest.raises(PythonException, match="cannot train"):
        large_forest.grow_forest(
            df, 1, [[0.0]], THREE_TREE_SETTINGS, scratch_folder(spark)
        )
