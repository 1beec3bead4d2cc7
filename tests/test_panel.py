import math
from decimal import Decimal
from itertools import product

import pytest

from somasift.errors import CheckError
from somasift.functions.beta import beta_cdf, log_beta_scale
from somasift.operators import panel
from somasift.schemas import BIN_COLUMNS
from tests.support import make_df, collect_sorted_rows


def binomial_tail(x: float, alt: int, ref: int) -> float:
    """Compute the reference beta CDF by summing the full binomial tail at 28-digit precision."""
    p, trials = Decimal(repr(x)), alt + ref + 1
    term = p**trials
    total = term
    for successes in range(trials, alt + 1, -1):
        term *= successes * (1 - p) / ((trials - successes + 1) * p)
        total += term
    return float(total)


@pytest.mark.parametrize("x", [0.001, 0.003, 0.03, 0.2])
def test_beta_cdf_maintains_relative_accuracy_across_read_depths(spark, x):
    counts = [0, 1, 2, 3, 7, 19, 20, 21, 60, 300, 1_200, 10_000, 40_000]
    read_counts_df = make_df(spark, "alt double, ref double", product(counts, counts))
    scaled_df = read_counts_df.withColumn("scale", log_beta_scale("alt", "ref"))
    for alt, ref, actual in collect_sorted_rows(
        scaled_df.select("alt", "ref", beta_cdf(x, "alt", "ref", "scale"))
    ):
        assert actual == pytest.approx(
            binomial_tail(x, int(alt), int(ref)), rel=1e-9, abs=1e-290
        )


def test_panel_scores(spark):
    cases = [
        ([7842, 485, 7, 0, 0, 0, 0, 0], 1, 0, -5.774942662),
        ([2533, 3915, 63, 1, 0, 0, 0, 0], 4, 2, -9.317488137),
        ([1, 1, 0, 0, 0, 0, 1, 1], 0, 50_000, math.log10(0.5)),
        ([5, 5, 0, 0, 0, 0, 0, 0], 9, 0, -20.0),
        ([0] * 8, 9, 0, None),
        ([None] * 8, 9, 0, None),
        ([0, 0, 0, 0, 0, 0, 1, 1], None, 0, None),
        ([1] * 8, 3, None, None),
    ]
    schema = ", ".join(
        f"{name} bigint" for name in ("n", *BIN_COLUMNS, *panel.NORMAL_COUNTS)
    )
    df = make_df(
        spark,
        schema,
        [(i, *bins, ref, alt) for i, (bins, ref, alt, _) in enumerate(cases)],
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            panel.with_likelihoods(df, {"score": BIN_COLUMNS}), "n", "score"
        )
    ]
    assert scores == pytest.approx([case[-1] for case in cases], abs=1e-7)


def test_histogram_lookup_returns_correct_bins_with_duplicate_loci(spark):
    calls_df = make_df(
        spark, "chrom string, pos bigint", [("X", pos) for pos in (10, 20, 20, 30, 40)]
    )
    histogram_df = make_df(
        spark,
        "panel string, chrom_no int, pos bigint, bins array<bigint>",
        [("RNA", 23, pos, [pos] * 8) for pos in (10, 20, 40)],
    )
    result_df = panel.lookup_panel_histogram(
        calls_df, panel.bins_by_locus(histogram_df)
    )
    expected_bins = [(10, 10), (20, 20), (20, 20), (30, None), (40, 40)]
    assert collect_sorted_rows(result_df, "pos", "pon_rna_8") == expected_bins
    assert set(collect_sorted_rows(result_df, "pon_dna_1")) == {(None,)}


def test_rejects_histogram_with_wrong_bin_count(spark):
    schema = "panel string, chrom_no int, pos bigint, bins array<bigint>"
    with pytest.raises(CheckError, match="8 bins"):
        panel.check_bin_count(make_df(spark, schema, [("RNA", 1, 5, [1] * 7)]))
