"""Test the threshold search against a brute-force reference that uses exact fractions."""

import math
import random
from fractions import Fraction
from itertools import pairwise

import pytest

from somasift.config import ForestSettings, TrainingConfig
from somasift.errors import InputError
from somasift.models.ensemble import Ensemble
from somasift.models.thresholds import choose_cuts, find_split_thresholds
from somasift.plans import experiments, training
from somasift.sources.outputs import Workspace
from tests.support import make_df, collect_sorted_rows


def reference_splits(pairs, n_levels, tolerance, group_no=1):
    def split_at(cut):
        return [pair for pair in pairs if pair[0] <= cut], [
            pair for pair in pairs if pair[0] > cut
        ]

    def count_somatic(subset):
        return sum(label for _, label in subset)

    def gini_impurity(cut):
        terms = (
            count_somatic(subset) * (1 - Fraction(count_somatic(subset), len(subset)))
            for subset in split_at(cut)
        )
        return 2 * sum(terms) / len(pairs)

    cuts = [
        (low + high) / 2
        for low, high in pairwise(sorted({value for value, _ in pairs}))
    ]
    if n_levels and cuts and 0 < count_somatic(pairs) < len(pairs):
        max_impurity = min(map(gini_impurity, cuts)) + tolerance
        left, right = split_at(
            best_cut := next(cut for cut in cuts if gini_impurity(cut) <= max_impurity)
        )
        yield group_no, best_cut, len(left), len(right), count_somatic(
            left
        ), count_somatic(right)
        yield from reference_splits(left, n_levels - 1, tolerance, 2 * group_no)
        yield from reference_splits(right, n_levels - 1, tolerance, 2 * group_no + 1)


@pytest.mark.parametrize("tolerance", [1e-12, 0.00317])
def test_thresholds_match_brute_force_search(
    spark, many_partitions, settings, monkeypatch, tolerance
):
    """The larger tolerance produces frequent near-ties across chunks and tasks."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    for module in ("thresholds", "sorted_values"):
        monkeypatch.setattr(f"somasift.models.{module}.IMPURITY_TOLERANCE", tolerance)
    rng = random.Random(10)
    features = ["value", "n", "flat", "unknown"]
    tied_values = [-0.0, 0.0, 1.0, 2.0, 3.0, -4.0, None, math.nan]
    rows = [
        (rng.gauss(), rng.choice(tied_values), 7.0, None, rng.choice([0, 0, 1, None]))
        for _ in range(150)
    ] * 2
    df = make_df(
        spark, ", ".join([*(f"{name} double" for name in features), "label int"]), rows
    )
    expected = []
    for col_idx, name in enumerate(features):
        pairs = [
            (row[col_idx], row[-1])
            for row in rows
            if None not in (row[col_idx], row[-1])
        ]
        valid_pairs = [pair for pair in pairs if not math.isnan(pair[0])]
        expected += [
            (name, *split) for split in reference_splits(valid_pairs, 6, tolerance)
        ]
    assert collect_sorted_rows(
        find_split_thresholds(df, features, "label", 6)
    ) == sorted(expected)


def test_thresholds_separate_adjacent_and_near_overflow_floats(spark):
    low = math.nextafter(1, 2)
    rows = [(low, 1.6e308, 0), (math.nextafter(low, 2), 1.7e308, 1)]
    df = make_df(spark, "a double, b double, label int", rows)
    actual = collect_sorted_rows(
        find_split_thresholds(df, ["a", "b"], "label"), "threshold"
    )
    assert actual == [(low,), (pytest.approx(1.65e308),)]


def test_quantiles_and_thresholds_are_computed_per_subset(spark):
    df = spark.range(200).selectExpr(
        "id DIV 100 AS part",
        "id % 100 AS x",
        "id % 3 AS few",
        "int(x > 6 + 80 * part) AS label",
    )
    assert choose_cuts(df, ["x"], "label", ["part = 0", "part = 1", "false"], 3, 4) == [
        {"x": [6.5, 24.5, 49.5, 74.5]},
        {"x": [24.5, 49.5, 74.5, 86.5]},
        {"x": []},
    ]
    assert choose_cuts(df, ["few"], "label", ["true"], 0, 3) == [{"few": [0.5, 1.5]}]


def test_forest_splits_at_stored_thresholds(spark, small, out):
    thresholds_df = experiments.find_split_thresholds(
        spark, small, out, features=["tumor_f"], n_levels=1
    )
    config = TrainingConfig(features=("tumor_f",), forest=ForestSettings(3, max_bins=2))
    training.train_single_forest(spark, small, out, config, thresholds_in=out)
    nodes_df = Ensemble.load(Workspace(spark, out)["models"].current()).nodes
    used_thresholds = set(
        collect_sorted_rows(nodes_df.filter("feature_no > 0"), "threshold")
    )
    assert (
        set(collect_sorted_rows(thresholds_df, "threshold")) <= used_thresholds
        and len(used_thresholds) <= 2
    )


def test_empty_input_has_no_thresholds_and_missing_feature_raises(spark):
    empty_df = make_df(spark, "x double, label int", [])
    assert find_split_thresholds(empty_df, ["x"], "label").count() == 0
    with pytest.raises(InputError, match="y are absent"):
        find_split_thresholds(empty_df, ["y"], "label")
