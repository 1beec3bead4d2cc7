"""Tests for encoding cohort loci as bitmasks, using synthetic positions."""

from somasift.operators import loci
from somasift.operators.loci import LocusFilter
from tests.support import iter_executed_nodes, collect_sorted_rows


def broadcast_row_counts(df) -> list[int]:
    exchanges = (
        node
        for node, _ in iter_executed_nodes(df)
        if node.nodeName() == "BroadcastExchange"
    )
    return [node.metrics().apply("numOutputRows").value() for node in exchanges]


def test_neighbouring_loci_share_broadcast_row_without_false_positives(
    spark, many_partitions
):
    genome_df = spark.range(-640, 5760).selectExpr("'1' AS chrom", "id AS pos")
    calls_df = genome_df.filter("pos % 3 = 0")
    filtered_df = LocusFilter(calls_df)(
        genome_df.union(genome_df.selectExpr("'2'", "pos"))
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(calls_df)
    assert set(broadcast_row_counts(filtered_df)) == {100}


def test_falls_back_to_larger_blocks_above_mask_limit(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(loci, "MOST_BROADCAST_MASKS", 20)
    genome_df = spark.range(10_000).selectExpr("'1' AS chrom", "id AS pos")
    filtered_df = LocusFilter(genome_df.filter("pos % 128 = 0"))(genome_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        genome_df.filter("pos % 128 < 8")
    )
    assert broadcast_row_counts(filtered_df) == [20]
