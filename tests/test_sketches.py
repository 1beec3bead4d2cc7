"""Tests comparing sketch estimates with exact results on tables that exceed sketch capacity."""

import numpy as np
import pytest

from somasift.operators import sketches
from somasift.plans import quality
from tests.support import collect_sorted_rows


def test_quantile_rank_error_is_within_tolerance(spark):
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "if(id % 50 = 0, double('NaN'), pow(id * 7919 % 100003, 2)) AS x",
        "if(id % 3 = 2, NULL, int(id % 3)) AS label",
    )
    values_pdf = df.toArrow().to_pandas().dropna()
    estimates = collect_sorted_rows(sketches.feature_quantiles(df, ["x"], "label"))
    assert len(estimates) == 2 * len(sketches.PERCENTILES)
    for _, label, percentile, n_values, estimate in estimates:
        class_values = values_pdf.x[values_pdf.label == label].to_numpy()
        assert n_values == len(class_values) and estimate in class_values
        assert np.mean(class_values <= estimate) == pytest.approx(
            percentile / 100, abs=0.001
        )


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    calls_df = spark.range(240_000, numPartitions=5).selectExpr(
        "string(id DIV 120000) AS cancer_type",
        "'1' AS chrom",
        "id % 60000 AS pos",
        "string(id % 120000 DIV 60000) AS alt",
        "string(id % 7) AS sample_id",
    )
    columns = ("cancer_type", "chrom", "est_sites", "est_loci", "est_samples")
    estimates = collect_sorted_rows(sketches.distinct_counts(calls_df), *columns)
    expected_groups = [(None, None), ("0", None), ("0", "1"), ("1", None), ("1", "1")]
    assert [row[:2] for row in estimates] == expected_groups
    assert all(
        row[2:] == pytest.approx((120_000, 60_000, 7), rel=0.05) for row in estimates
    )
    duplicated_df = calls_df.union(calls_df.where("pos % 2 = 0")).repartition(3)
    assert (
        collect_sorted_rows(sketches.distinct_counts(duplicated_df), *columns)
        == estimates
    )


def test_detects_frequent_loci_among_many_rare_loci(spark, many_partitions):
    n_rows = 600_000
    calls_df = spark.range(n_rows, numPartitions=3).selectExpr(
        "'a:b' AS chrom", "if(id % 4 = 0, -bigint(sqrt(id / 4)), id) AS pos"
    )
    exact_counts = dict(
        collect_sorted_rows(calls_df.groupBy("pos").count().where("count > 1"))
    )
    estimates = collect_sorted_rows(sketches.frequent_loci(calls_df))
    estimates_by_pos = {
        pos: (chrom, estimate, total) for chrom, pos, estimate, total in estimates
    }
    assert {
        pos for pos, count in exact_counts.items() if count >= n_rows / 2000
    } <= set(estimates_by_pos)
    for pos, (chrom, estimate, total) in estimates_by_pos.items():
        assert (chrom, total) == ("a:b", n_rows)
        assert (
            exact_counts[pos] >= n_rows / 4000
            and abs(estimate - exact_counts[pos]) <= n_rows / 4000
        )


def test_estimated_counts_are_exact_for_small_cohorts(spark, awkward):
    calls_df = spark.read.parquet(f"{awkward}/call_stats.parquet")
    loci_pdf = quality.approx_recurrent_loci(spark, awkward).toPandas()
    assert loci_pdf.est_rows.sum() == loci_pdf.n_total[0] == calls_df.count()
    grand_total = (
        quality.approx_distinct_sites(spark, awkward)
        .where("cancer_type IS NULL")
        .first()
    )
    assert grand_total.est_samples == calls_df.select("tumor_name").distinct().count()
    assert quality.approx_feature_quantiles(spark, awkward).count() == 31 * 2 * 7
