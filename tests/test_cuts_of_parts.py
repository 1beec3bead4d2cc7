"""Tests for finding the split thresholds of several subsets in one search, using synthetic data."""

from somasift.models import thresholds
from tests.support import make_df

ROWS = [(n % 3, float(n // 2), float(n * n % 7), int(n % 5 < 2)) for n in range(40)]
FOLDS_BY_PREDICATE = {
    "fold <> 0": (1, 2),
    "fold <> 1": (0, 2),
    "fold = 2": (2,),
    "fold = 9": (),
}


def test_subsets_share_value_counts_but_get_separate_thresholds(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    df = make_df(spark, "fold int, x double, y double, label int", ROWS)
    search_args = df, ["x", "y"], "label", list(FOLDS_BY_PREDICATE)
    assert thresholds._value_counts(*search_args).count() == 20 + 4

    def get_midpoints(column_index: int, folds: tuple) -> list[float]:
        values = sorted({row[column_index] for row in ROWS if row[0] in folds})
        return [(low + high) / 2 for low, high in zip(values, values[1:])]

    expected = [
        {"x": get_midpoints(1, folds), "y": get_midpoints(2, folds)}
        for folds in FOLDS_BY_PREDICATE.values()
    ]
    assert thresholds.choose_cuts(*search_args, n_levels=1, n_bins=32) == expected
