"""Tests for ensembles that exceed the per-broadcast node limit, using a lowered limit."""

import pytest

from somasift.models.ensemble import Ensemble
from somasift.plans.cohort import Cohort
from somasift.sources.scratch import stage_scratch
from tests.support import collect_sorted_rows

ASSIGNED_FOREST_EXPR = "row_id % 2 + 1"


@pytest.fixture(scope="module")
def scored(spark, small) -> tuple:
    """Return the nodes, test rows and expected predictions from broadcasting all nodes at once."""
    cohort = Cohort(spark, small)
    nodes_df = cohort["saved_forests"].filter("model_no <= 2 AND tree_no <= 6")
    test_df = cohort.ready.complete("test")
    return (
        nodes_df,
        test_df,
        collect_sorted_rows(
            Ensemble(nodes_df).predict_by(test_df, ASSIGNED_FOREST_EXPR)
        ),
    )


@pytest.mark.parametrize("most_nodes", [25, 100])
def test_nodes_are_not_collected_to_driver(scored, settings, monkeypatch, most_nodes):
    nodes_df, test_df, expected = scored
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    with monkeypatch.context() as patch:
        patch.setattr(
            type(nodes_df), "toArrow", lambda _: pytest.fail("nodes were collected")
        )
        patch.setattr("somasift.models.ensemble.ROWS_PER_READING", 30, raising=False)
        predictions_df = Ensemble(nodes_df, most_nodes=most_nodes).predict_by(
            test_df, ASSIGNED_FOREST_EXPR
        )
    assert collect_sorted_rows(predictions_df) == expected


def test_ensemble_is_reusable_after_stage_scratch_cleanup(scored):
    nodes_df, test_df, expected = scored
    ensemble = Ensemble(nodes_df, most_nodes=100)
    with stage_scratch():
        assert (
            collect_sorted_rows(ensemble.predict_by(test_df, ASSIGNED_FOREST_EXPR))
            == expected
        )
    assert (
        collect_sorted_rows(ensemble.predict_by(test_df, ASSIGNED_FOREST_EXPR))
        == expected
    )


def test_scores_match_when_scratch_dir_is_only_readable_by_spark(scored, monkeypatch):
    nodes_df, test_df, expected = scored
    monkeypatch.setattr(
        "somasift.models.tree_passes.StoredPass.is_readable", lambda _: False
    )
    assert (
        collect_sorted_rows(
            Ensemble(nodes_df, most_nodes=100).predict_by(test_df, ASSIGNED_FOREST_EXPR)
        )
        == expected
    )
