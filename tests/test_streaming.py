"""Streaming recovery tests: each query reads out-of-order input, crashes after a write and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from somasift.plans import watch
from somasift.plans.sql import expected_sql
from somasift.schemas import SITE_KEY
from somasift.sources.outputs import AppendLog, VersionedOutput, Workspace
from somasift.streaming.runtime import StreamSettings, deduplicate_within_batches
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    read_input,
    collect_sorted_rows,
    write_input,
)

SETTINGS = StreamSettings(files_per_batch=1, state_partitions=2)


class BatchFeeder:
    """Split a table into three random batches and write them one at a time as streaming input."""

    def __init__(self, data: str, table_name: str, parent_dir: Path) -> None:
        self.table = table_name
        self.folder = parent_dir / table_name
        self.rows = read_input(data, table_name)
        random.Random(4).shuffle(self.rows)

    def deliver(self, batch_id: int) -> None:
        write_input(
            self.folder / f"{batch_id}.parquet", self.table, self.rows[batch_id::3]
        )


@pytest.fixture
def run_with_a_crash(spark, awkward, out, tmp_path, monkeypatch):
    original_write = VersionedOutput.write

    def crash_after_second_write(output, *args):
        written_df = original_write(output, *args)
        if len(output.versions()) == 2:
            raise InterruptedError
        return written_df

    def run(job, *table_names, **kwargs):
        feeders = [
            BatchFeeder(awkward, table_name, tmp_path) for table_name in table_names
        ]
        input_dirs = [str(feeder.folder) for feeder in feeders]
        for feeder in feeders:
            feeder.deliver(0)
            feeder.deliver(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedOutput, "write", crash_after_second_write)
            job(spark, *input_dirs, out_dir=out, settings=SETTINGS, **kwargs)
        for feeder in feeders:
            feeder.deliver(2)
        return job(spark, *input_dirs, out_dir=out, settings=SETTINGS, **kwargs)

    return run


@pytest.fixture
def expected(awkward):
    return lambda name: connect_duckdb(awkward).sql(expected_sql(name)).to_arrow_table()


def test_each_site_is_catalogued_and_queued_for_annotation_exactly_once(
    run_with_a_crash, expected, spark, out
):
    catalog_df = run_with_a_crash(watch.watch_sites, "call_stats")
    assert_same_rows(catalog_df, expected("site_catalog"))
    queued_sites_df = AppendLog(Workspace(spark, out)["sites_to_annotate"]).read()
    assert collect_sorted_rows(queued_sites_df, *SITE_KEY) == collect_sorted_rows(
        catalog_df, *SITE_KEY
    )


def test_curation_is_matched_to_calls_regardless_of_arrival_order(
    run_with_a_crash, expected
):
    labels_df = run_with_a_crash(watch.watch_curation, "call_stats", "curated_maf")
    assert_same_rows(labels_df, expected("label_waits"))


def test_late_arriving_calls_update_daily_aggregates(run_with_a_crash, expected):
    assert_same_rows(
        run_with_a_crash(watch.watch_intake, "call_stats"), expected("daily_intake")
    )


def test_somatic_call_retains_max_vote_count(run_with_a_crash, expected, awkward):
    calls_df = run_with_a_crash(watch.watch_somatic_calls, "call_stats", data=awkward)
    assert_same_rows(calls_df, expected("independent_somatic_calls"))


def test_higher_token_reassigns_normal_sample_to_new_bin(run_with_a_crash, expected):
    histograms_df = run_with_a_crash(watch.watch_panels, "panel_tokens")
    assert_same_rows(histograms_df, expected("token_histograms"))


def test_deduplicates_within_batches_before_shuffle(spark):
    df = make_df(
        spark, "a string, b double", [("hot", None)] * 500 + [(None, 1.0)]
    ).coalesce(1)
    assert collect_sorted_rows(deduplicate_within_batches(df)) == [
        (None, 1.0),
        ("hot", None),
    ]
