"""Tests for scratch table lifecycle and cleanup."""

from pathlib import Path

import pytest

from somasift.config import ForestSettings, TrainingConfig
from somasift.plans import training
from somasift.plans.cohort import Cohort
from somasift.session import run_concurrently
from somasift.sources.outputs import VersionedOutput
from somasift.sources.scratch import (
    checkpoint,
    materialize,
    scratch_folder,
    stage_scratch,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def new_files(spark):
    """Return a function that lists the remaining scratch files created during the test."""

    def list_scratch_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    initial_files = list_scratch_files()
    return lambda: list_scratch_files() - initial_files


def test_stage_cleans_up_tables_and_checkpoints_from_all_threads(spark, new_files):
    df = spark.range(5, numPartitions=1)
    with stage_scratch():
        run_concurrently(spark, lambda: materialize(df), lambda: checkpoint(df))
        assert len(new_files()) == 2
    assert not new_files()


def test_stage_cleans_up_tables_on_failure(spark, new_files):
    with pytest.raises(InterruptedError), stage_scratch():
        materialize(spark.range(5))
        raise InterruptedError
    assert not new_files()


def test_nested_stage_preserves_and_can_write_to_outer_scratch_dir(spark, new_files):
    with stage_scratch():
        outer_df = materialize(spark.range(2, numPartitions=1))
        outer_dir = scratch_folder(spark)
        with stage_scratch():
            retained_df = materialize(materialize(outer_df), outer_dir)
        assert (
            collect_sorted_rows(outer_df)
            == collect_sorted_rows(retained_df)
            == [(0,), (1,)]
            and len(new_files()) == 2
        )
    assert not new_files()


def test_cohort_invalidates_cached_tables_when_their_stage_exits(
    spark, awkward, many_partitions
):
    cohort = Cohort(spark, awkward)
    calls_df = cohort.calls
    with stage_scratch():
        stage_bins_df = cohort.panel_bins
        expected = collect_sorted_rows(stage_bins_df)
        assert cohort.panel_bins is stage_bins_df and cohort.calls is calls_df
    assert (
        cohort.panel_bins is not stage_bins_df
        and collect_sorted_rows(cohort.panel_bins) == expected
    )


def test_each_pipeline_stage_cleans_up_scratch_after_publishing(
    spark, small, out, new_files, many_partitions, monkeypatch
):
    original_resume = VersionedOutput.resume
    scratch_file_counts = {}

    def resume_and_count_scratch_files(output, *args):
        result = original_resume(output, *args)
        scratch_file_counts[Path(str(output.path)).name] = len(new_files())
        return result

    monkeypatch.setattr(VersionedOutput, "resume", resume_and_count_scratch_files)
    config = TrainingConfig(20, 2, forest=ForestSettings(2, max_depth=2))
    predictions_df = training.call_somatic_variants(spark, small, out, config)
    stage_names = "labelled_calls site_annotations enriched_calls model_table split models".split()
    assert [scratch_file_counts[name] for name in stage_names] == [0] * len(stage_names)
    assert not new_files() and predictions_df.filter("pred = 1").count() > 0
