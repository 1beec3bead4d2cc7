"""Tests for scan pruning, shuffles and correctness of resources stored by genomic position."""

import random
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from somasift.errors import ConfigError, MissingOutputError
from somasift.operators import features, population
from somasift.operators.joins import BLOCK, join_bucketed
from somasift.operators.loci import LocusFilter
from somasift.plans import regions, watch
from somasift.plans.cohort import Cohort
from somasift.schemas import LOCUS_KEY
from somasift.sources import position_files
from somasift.sources.keyed_table import KeyedTable
from somasift.sources.locus_table import LocusTable
from somasift.sources.outputs import Workspace
from somasift.sources.paths import SharedPath
from somasift.sources.population_store import PopulationStore
from somasift.sources.position_files import PositionFiles
from tests.support import (
    assert_same_rows,
    iter_executed_nodes,
    make_df,
    read_input,
    collect_sorted_rows,
    write_input,
)

N_UNCALLED = 20_000
VALUES_SCHEMA = "chrom string, pos long, value int"


class ScanMetrics(NamedTuple):
    n_files: int
    n_rows: int
    all_pushed: bool
    any_shuffled: bool


def collect_scan_metrics(df, directory: str) -> ScanMetrics:
    """Execute `df` and return aggregate metrics for its Parquet scans under `directory`."""
    scans = [
        (node.metrics(), node.metadata().apply("PushedFilters"), is_shuffled)
        for node, is_shuffled in iter_executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
        and directory in node.relation().location().rootPaths().toString()
    ]
    metrics, pushed_filters, shuffle_flags = zip(*scans)
    counts = (
        sum(scan.apply(name).value() for scan in metrics)
        for name in ("numFiles", "numOutputRows")
    )
    return ScanMetrics(
        *counts,
        all("position_block" in filters for filters in pushed_filters),
        any(shuffle_flags),
    )


def list_data_files(directory: str) -> set[Path]:
    return {
        path for path in Path(directory).rglob("part-*") if "_ranges" not in path.parts
    }


def assert_scan_pruned(df, directory: str) -> None:
    metrics = collect_scan_metrics(df, directory)
    files = list_data_files(directory)
    assert metrics.all_pushed and 0 < metrics.n_files <= len(files) / 8
    assert metrics.n_rows <= sum(pq.read_metadata(file).num_rows for file in files) / 8


@pytest.fixture(scope="module")
def wide(awkward, tmp_path_factory) -> str:
    """Copy the edge-case cohort and extend its resources 20 million bases beyond its calls."""
    data_dir = tmp_path_factory.mktemp("wide")
    for path in Path(awkward).glob("*.parquet"):
        rows = read_input(awkward, path.stem)
        if path.stem in (
            "population_vcf",
            "annotated_vcf",
            "panel_histogram",
            "panel_tokens",
        ):
            rows += [
                rows[i % len(rows)] | {"pos": 100_000 + 997 * i}
                for i in range(N_UNCALLED)
            ]
        write_input(data_dir / path.name, path.stem, rows)
    return str(data_dir)


def test_micro_batch_prunes_lookup_files_and_restart_reuses_them(
    spark, wide, out, tmp_path, monkeypatch
):
    calls = [call for call in read_input(wide, "call_stats") if call["contig"] == "1"]
    original_upsert = KeyedTable.upsert
    files_per_batch = []

    def checked_upsert(table, df):
        assert_scan_pruned(df, f"{out}/lookups/")
        files_per_batch.append(list_data_files(f"{out}/lookups/"))
        original_upsert(table, df)

    monkeypatch.setattr(KeyedTable, "upsert", checked_upsert)
    for batch_id in range(2):
        write_input(
            tmp_path / "arrived" / f"{batch_id}.parquet",
            "call_stats",
            calls[batch_id::2],
        )
        watch.watch_somatic_calls(spark, str(tmp_path / "arrived"), wide, out)
    assert len(files_per_batch) == 2 and files_per_batch[0] == files_per_batch[1]


@pytest.mark.parametrize("texts", [[], ["1:9-5"], ["1:a-b"]], ids=str)
def test_fetch_regions_rejects_empty_or_invalid_regions(spark, out, texts):
    with pytest.raises(ConfigError):
        regions.fetch_regions(spark, out, texts)


def test_fetch_regions_raises_when_stores_are_missing(spark, out):
    with pytest.raises(MissingOutputError):
        regions.fetch_regions(spark, out, ["1"])


def test_source_change_invalidates_stored_frequencies(spark, awkward, out):
    store = PopulationStore(Workspace(spark, out))
    records_df = Cohort(spark, awkward).population
    store.store_source("esp", "old files", lambda: records_df.limit(0))
    store.update_frequencies()
    assert store.frequencies().read().count() == 0
    store.store_source("esp", "new files", lambda: records_df.filter("source = 'esp'"))
    assert store.frequencies() is None


def test_filtered_reads_return_latest_rows_after_upserts_and_compaction(
    spark, out, monkeypatch
):
    monkeypatch.setattr(position_files, "MOST_PUSHED_BLOCKS", 4)
    monkeypatch.setattr(position_files, "FEWEST_BUCKETS", 1)
    rng = random.Random(9)
    loci = [(rng.choice("12"), rng.randrange(100_000)) for _ in range(200)]
    expected = dict.fromkeys(loci[:150], 0)
    table = LocusTable(
        Workspace(spark, f"{out}/it's 100%")["table"], LOCUS_KEY, compact_after=2
    )
    table.replace(make_df(spark, VALUES_SCHEMA, [(*locus, 0) for locus in expected]))
    for value, n_changed in enumerate([3, 9, 120, 2], 1):
        deleted_locus, *updated_loci = set(rng.sample(loci, n_changed))
        updates_df = make_df(
            spark, VALUES_SCHEMA, [(*locus, value) for locus in updated_loci]
        )
        table.upsert(updates_df, keys=make_df(spark, VALUES_SCHEMA, [deleted_locus]))
        expected |= dict.fromkeys(updated_loci, value)
        expected.pop(deleted_locus, None)
        requested_loci = [deleted_locus, *rng.sample(loci, 2 * value)]
        filtered_df = table.read(
            LocusFilter(make_df(spark, VALUES_SCHEMA, requested_loci))
        )
        actual = {row[:2]: row[2] for row in collect_sorted_rows(filtered_df)}
        assert actual.items() <= expected.items() and set(requested_loci) & set(
            expected
        ) <= set(actual)
    assert collect_sorted_rows(table.read()) == sorted(
        (*locus, n) for locus, n in expected.items()
    )


@pytest.mark.parametrize("setting", ["adaptive.enabled", "unionOutputPartitioning"])
def test_bucketed_join_matches_regular_join_across_bucket_counts(
    spark, out, settings, setting
):
    settings({f"spark.sql.{setting}": "false"})
    expected_df = actual_df = spark.range(0, 300_000, 150).selectExpr(
        "string(id % 4) chrom", "id AS pos"
    )
    for n_buckets in (3, 7):
        lookup_df = spark.range(0, 400_000, 100 * n_buckets).selectExpr(
            "string(id % 4) AS chrom",
            "id AS pos",
            f"nullif(id % 11, 1) AS value_{n_buckets}",
        )
        table_dir = SharedPath(spark, f"{out}/{n_buckets}")
        files = PositionFiles.write(lookup_df, table_dir, n_buckets=n_buckets)
        actual_df = join_bucketed(actual_df, files.read(), LOCUS_KEY)
        expected_df = expected_df.join(lookup_df, list(LOCUS_KEY), "left")
    assert_same_rows(actual_df.drop(BLOCK), expected_df)
