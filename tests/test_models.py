import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from somasift.config import ForestSettings, TrainingConfig
from somasift.errors import CheckError, ConfigError, InputError
from somasift.models import trees
from somasift.models.ensemble import Ensemble, majority_vote, persist_ensemble
from somasift.models.forest import TrainingSet, check_folds, train_forest
from somasift.plans.cohort import Cohort
from somasift.sources.paths import SharedPath
from tests.support import assert_same_rows, make_df, collect_sorted_rows

POINTS_SCHEMA = "id int, x double, y double, flat double, label int"
FEATURE_NAMES = ("x", "y", "flat")
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=5, max_depth=4)


def points(n: int) -> list[tuple]:
    """Generate rows labelled 1 where x > 0.5, with about 20% of labels assigned at random."""
    rng = random.Random(3)
    rows = []
    for row_id in range(n):
        x, y = rng.random(), rng.random()
        label = rng.randrange(2) if rng.random() < 0.2 else int(x > 0.5)
        rows.append((row_id, x, y, 1.0, label))
    return rows


def test_saved_forest_matches_fitted_probabilities(spark, out):
    df = make_df(spark, POINTS_SCHEMA, points(5000))
    deep_settings = ForestSettings(n_trees=2, max_depth=18, min_gain=0.0, max_bins=128)
    forests = [
        train_forest(df, ("x", "y"), "label", settings)
        for settings in (SMALL_FOREST_SETTINGS, deep_settings)
    ]
    ensemble = persist_ensemble(forests, SharedPath(spark, out))
    assert forests[1].model.trees[0].numNodes > trees.SMALL_TREE_NODES
    for model_no, forest in enumerate(forests, 1):
        predictions_df = ensemble.predict_by(df, str(model_no))
        assert_same_rows(predictions_df.drop("pred"), forest.predict(df).drop("pred"))

    assembled_df = VectorAssembler(
        inputCols=["x", "y"], outputCol="features"
    ).transform(df)
    mllib_predictions_df = RandomForestClassificationModel.load(
        f"{out}/forest_1"
    ).transform(assembled_df)
    assert collect_sorted_rows(
        mllib_predictions_df, "id", "prediction"
    ) == collect_sorted_rows(forests[0].predict(df), "id", "pred")


def test_trees_above_broadcast_limit_are_split_into_subtrees(spark, out):
    df = make_df(spark, POINTS_SCHEMA, points(1500))
    deep_settings = ForestSettings(n_trees=2)
    forests = [
        train_forest(df, ("x", "y"), "label", settings)
        for settings in (deep_settings, SMALL_FOREST_SETTINGS)
    ]
    single_pass = persist_ensemble(forests, SharedPath(spark, out))
    max_nodes = forests[0].model.trees[0].numNodes // 3
    multi_pass = Ensemble(single_pass.nodes, single_pass.features, max_nodes)
    assert collect_sorted_rows(multi_pass.vote(df)) == collect_sorted_rows(
        single_pass.vote(df)
    )
    assigned_forest_expr = "id % 2 + 1"
    assert collect_sorted_rows(
        multi_pass.predict_by(df, assigned_forest_expr)
    ) == collect_sorted_rows(single_pass.predict_by(df, assigned_forest_expr))
    contribution_exprs = (
        "id",
        "baseline",
        "p_mean",
        "contributions[0] AS x",
        "contributions[1] AS y",
    )
    assert_same_rows(
        *(
            ensemble.explain(df).selectExpr(*contribution_exprs)
            for ensemble in (multi_pass, single_pass)
        )
    )
    for tree_pass in multi_pass._passes:
        tree_arrays = [
            tree
            for _, whole_trees, subtree in tree_pass.value
            for tree in whole_trees or [subtree]
        ]
        assert sum(len(tree[0]) for tree in tree_arrays) <= max_nodes


def test_subtrees_do_not_require_ordered_node_ids(spark, small):
    cohort = Cohort(spark, small)
    hashed_ids = {name: F.xxhash64(name) for name in ("node_id", "left_id", "right_id")}
    nodes_df = (
        cohort["saved_forests"]
        .filter("model_no = 1 AND tree_no <= 2")
        .withColumns(hashed_ids)
    )
    test_df = cohort.ready.complete("test")
    max_nodes = nodes_df.count() // 7
    multi_pass = Ensemble(nodes_df, most_nodes=max_nodes)
    single_pass = Ensemble(nodes_df)
    assert collect_sorted_rows(
        multi_pass.predict_by(test_df, "1")
    ) == collect_sorted_rows(single_pass.predict_by(test_df, "1"))


def test_training_is_independent_of_row_order_and_partitioning(spark):
    rows = points(600)
    dfs = make_df(spark, POINTS_SCHEMA, rows), make_df(
        spark, POINTS_SCHEMA, rows[::-1]
    ).repartition(5)
    first, second = (
        train_forest(df, FEATURE_NAMES, "label", SMALL_FOREST_SETTINGS) for df in dfs
    )
    assert collect_sorted_rows(first.predict(dfs[0])) == collect_sorted_rows(
        second.predict(dfs[0])
    )
    assert [name for name, _ in first.importances()] == ["x", "y", "flat"]
    assert first.importances()[-1][1] == 0


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_predicts_that_class(spark, label):
    df = make_df(spark, POINTS_SCHEMA, [(*row[:-1], label) for row in points(2)])
    assert (
        collect_sorted_rows(
            train_forest(df, FEATURE_NAMES, "label").predict(df), "pred"
        )
        == [(label,)] * 2
    )


def test_learns_rare_class(spark):
    df = spark.range(100_000).selectExpr(
        "int(id < 40) AS label", "double(id < 40) AS x"
    )
    predictions_df = train_forest(df, ["x"], "label").predict(df)
    assert (
        collect_sorted_rows(predictions_df.filter("pred = 1"), "label") == [(1,)] * 40
    )


@pytest.mark.parametrize("positive", ["id >= 99000", "id BETWEEN 61000 AND 61011"])
def test_rare_class_within_one_quantile_is_classified_exactly(spark, positive):
    df = spark.range(100_000).selectExpr(f"int({positive}) AS label", "sqrt(id) AS x")
    assert (
        train_forest(df, ["x"], "label").predict(df).filter("pred <> label").count()
        == 0
    )


def test_value_at_threshold_goes_left_before_and_after_saving(spark, out):
    train_df = make_df(spark, "x double, label int", [(1.0, 0), (3.0, 1)] * 20)
    forest = train_forest(train_df, ["x"], "label", SMALL_FOREST_SETTINGS)
    boundary_df = make_df(spark, "x double", [[2.0], [float(np.nextafter(2, 3))]])
    ensemble = persist_ensemble([forest], SharedPath(spark, out))
    for predictions_df in (
        forest.predict(boundary_df),
        ensemble.predict_by(boundary_df, "1"),
    ):
        assert sorted(collect_sorted_rows(predictions_df, "x", "pred")) == [
            (2, 0),
            (np.nextafter(2, 3), 1),
        ]


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(4000).selectExpr(
        "int(id < 1000) AS label", "if(id < 1000, 0D, id) AS x"
    )
    predictions_df = train_forest(df, ["x"], "label").predict(df)
    assert min(
        collect_sorted_rows(predictions_df.filter("label = 1"), "p_somatic")
    ) >= (0.95,)


def test_duplicate_rows_are_preserved_and_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("somasift.models.forest.MOST_ROWS_PER_TASK", 5000)
    df = spark.range(30_500).selectExpr(
        "int(id < 20500) AS label", "if(id < 20500, 0D, id) AS x"
    )
    partitioned_df = TrainingSet(df, ["x"], "label")._rows
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(df)
    by_partition = (
        partitioned_df.filter("label = 1")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
    )
    assert max(count for _, count in collect_sorted_rows(by_partition.count())) < 10_000


def test_training_rejects_empty_input(spark):
    with pytest.raises(InputError, match="no rows"):
        train_forest(make_df(spark, POINTS_SCHEMA, []), FEATURE_NAMES, "label")


def test_value_at_threshold_goes_left(monkeypatch):
    stump = [
        np.array(a)
        for a in ([0, -1, -1], [2.0, 0, 0], [1, 1, 2], [2, 1, 2], [0, 0.25, 1])
    ]
    for limit in (0, trees.SMALL_TREE_NODES):
        monkeypatch.setattr(trees, "SMALL_TREE_NODES", limit)
        sums = trees.sum_of_leaves([stump, stump], np.array([[1.0, 2.0, 2.5]]))
        assert sums.tolist() == [0.5, 0.5, 2.0]


def test_multi_pass_votes_match_single_broadcast_votes(spark, small):
    cohort = Cohort(spark, small)
    test_df = cohort.ready.complete("test")
    nodes_df = cohort["saved_forests"]
    assert_same_rows(
        Ensemble(nodes_df, most_nodes=2500).vote(test_df),
        Ensemble(nodes_df).vote(test_df),
    )


def test_ensemble_rejects_missing_model(spark, small):
    with pytest.raises(InputError, match="expected models 1 to 5"):
        Ensemble(Cohort(spark, small)["saved_forests"].filter("model_no <> 3"))


def test_scoring_rejects_missing_feature_values(spark, awkward):
    cohort = Cohort(spark, awkward)
    with pytest.raises(PythonException, match="missing feature"):
        cohort.ensemble.vote(cohort.ready.rows).collect()


@pytest.mark.parametrize(("votes", "pred"), [("11100", 1), ("11000", 0), ("1100", 0)])
def test_vote_requires_strict_majority(spark, votes, pred):
    vote_columns = [f"v{n}" for n in range(len(votes))]
    votes_df = make_df(
        spark, ", ".join(f"{name} int" for name in vote_columns), [map(int, votes)]
    )
    assert collect_sorted_rows(majority_vote(votes_df, vote_columns), "pred") == [
        (pred,)
    ]


def test_check_folds_rejects_sample_in_two_folds(spark):
    with pytest.raises(CheckError, match="sample a"):
        check_folds(
            make_df(spark, "sample_id string, fold int", [("a", 1), ("a", 2), ("b", 2)])
        )


@pytest.mark.parametrize(
    "wrong",
    [
        {"n_train_samples": 101},
        {"n_folds": 1},
        {"features": ()},
        {"features": ("judgement",)},
    ],
    ids=str,
)
def test_rejects_invalid_training_config(wrong):
    with pytest.raises(ConfigError):
        TrainingConfig(**wrong)
