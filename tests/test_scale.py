"""Tests for query plan properties that matter at cluster scale but don't show in small results."""

import pytest
from pyspark.sql import functions as F

from somasift.operators import features, joins
from somasift.operators.joins import join_lookup
from somasift.operators.loci import LocusFilter
from somasift.plans import resources, steps, watch
from somasift.plans.cohort import Cohort
from somasift.sources.keyed_table import KeyedTable
from somasift.sources.outputs import Workspace
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_input,
    collect_sorted_rows,
    shuffle_row_counts,
    override_inputs,
    write_input,
)

N_UNCALLED = 20_000


@pytest.fixture(scope="module")
def mostly_uncalled(awkward, tmp_path_factory) -> dict[str, str]:
    """Return the edge-case cohort's inputs, padded with many resource rows at uncalled loci."""

    def pad_resource(name: str) -> list[dict]:
        rows = read_input(awkward, name)
        return rows + [
            rows[i % len(rows)] | {"pos": 100_000 + i} for i in range(N_UNCALLED)
        ]

    overrides = {
        name: pad_resource(name)
        for name in ("population_vcf", "annotated_vcf", "panel_histogram")
    }
    return override_inputs(awkward, tmp_path_factory.mktemp("uncalled"), **overrides)


def test_aqe_skew_join_applies_between_two_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(90_000).groupBy(F.expr("id DIV 2 AS key")).count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").max("value", "count").filter("`max(value)` = 0")
        )

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert "skew=true" in get_aggregation_plan(
        join_lookup(skewed_df, lookup_df, ["key"])
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_distributes_hot_keys_without_changing_results(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 2, id, id % 3) AS key"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    salted_df = join_lookup(skewed_df, lookup_df, ["key"], how, scout=skewed_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_groups = salted_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).groupBy("key", "task")
    assert (
        max(count for *_, count in collect_sorted_rows(partition_groups.count()))
        < 5_000
    )


def test_detects_hundreds_of_hot_keys_for_salting(spark):
    df = spark.range(3_000_000).selectExpr("id % 300 AS key")
    assert (
        len(joins._find_hot_key_hashes(df, "xxhash64(key)", n_partitions=2000)) == 300
    )


@pytest.mark.parametrize("most_groups", [0, joins.MOST_BROADCAST_GROUPS])
def test_largest_sample_spans_multiple_partitions_after_upsert(
    spark, out, many_partitions, monkeypatch, most_groups
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_GROUPS", most_groups)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS sample", "id"
    )
    store = KeyedTable(Workspace(spark, out)["store"], ["sample"])
    store.replace(skewed_df)
    store.upsert(skewed_df.filter("id % 3 = 1"))
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(skewed_df)
    partition_groups = (
        store.read()
        .selectExpr("sample", "spark_partition_id() task")
        .groupBy("sample", "task")
    )
    assert (
        max(count for *_, count in collect_sorted_rows(partition_groups.count()))
        <= 5_000
    )


def test_records_at_uncalled_loci_are_filtered_before_shuffle(
    spark, awkward, mostly_uncalled, many_partitions, monkeypatch
):
    expected_df = Cohort(spark, awkward).model_rows()
    shuffle_counts = []
    original_materialize = features.materialize
    monkeypatch.setattr(
        features,
        "materialize",
        lambda df: shuffle_counts.extend(shuffle_row_counts(df))
        or original_materialize(df),
    )
    assert_same_rows(Cohort(spark, mostly_uncalled).model_rows(), expected_df)
    assert len(shuffle_counts) <= 13 and max(shuffle_counts) < N_UNCALLED / 4


def test_locus_filter_broadcasts_blocks_when_loci_exceed_limit(spark, many_partitions):
    genome_df = spark.range(10_000).selectExpr("'1' AS chrom", "id AS pos")
    filtered_df = LocusFilter(
        genome_df.filter("pos BETWEEN 70 AND 600"), most_blocks=10
    )(genome_df)
    assert collect_sorted_rows(filtered_df, "pos") == [(pos,) for pos in range(64, 640)]
    assert shuffle_row_counts(filtered_df) == []


def test_small_batch_does_not_shuffle_full_resource_or_result_tables(
    spark, awkward, mostly_uncalled, out, tmp_path, many_partitions, monkeypatch
):
    calls = read_input(awkward, "call_stats")
    input_dir = tmp_path / "arrived"
    columns = (
        "'1' AS chrom",
        "id AS pos",
        "'A' AS alt",
        "'' AS sample_id",
        "3 AS votes",
    )
    existing_df = spark.range(5000).selectExpr(*columns)
    KeyedTable(
        Workspace(spark, out)["arrived_somatic_calls"], existing_df.columns
    ).replace(existing_df)
    shuffle_counts = []
    original_upsert = KeyedTable.upsert
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda table, df: shuffle_counts.extend(shuffle_row_counts(df))
        or original_upsert(table, df),
    )
    write_input(input_dir / "0.parquet", "call_stats", calls[:6])
    assert (
        watch.watch_somatic_calls(spark, str(input_dir), mostly_uncalled, out).count()
        >= 5000
    )
    assert 0 < max(shuffle_counts) < 100


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="differ in type"):
        join_lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_sites_scan_prunes_unused_columns(spark, small, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    columns = "contig:string,position:bigint,ref_allele:string,alt_allele:string,failure_reasons"
    assert f"ReadSchema: struct<{columns}:string>" in get_executed_plan(
        Cohort(spark, small).sites
    )


def test_split_by_sample_does_not_repeat_deduplication_per_split(spark, small):
    assert "Aggregate" not in get_executed_plan(steps.split_by_sample(spark, small))


def test_set_name_filter_is_pushed_down_to_scan(spark, small):
    validation_df = Cohort(spark, small).ready.complete("val_")
    assert "StringStartsWith(set_name,val_)" in get_executed_plan(validation_df)


def test_scoring_udf_is_evaluated_once_when_filtering_on_prediction(spark, small):
    cohort = Cohort(spark, small)
    somatic_df = cohort.ensemble.vote(cohort.ready.complete("test")).filter("pred = 1")
    assert get_executed_plan(somatic_df).count("ArrowEvalPython") == 1
