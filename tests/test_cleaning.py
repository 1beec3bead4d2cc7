import math

import pytest

from somasift.errors import InputError
from somasift.operators import cleaning, features
from somasift.schemas import CALL_ID_COLUMNS
from tests.support import make_df, collect_sorted_rows


def test_normalize_contigs_strips_one_prefix_and_maps_sex_chromosomes(spark):
    expected = {
        "chr1": "1",
        "23": "X",
        "chr24": "Y",
        "chrchr2": "chr2",
        "Chr3": "Chr3",
        "230": "230",
    }
    contigs_df = make_df(
        spark, "given string, chrom string", [(name, name) for name in expected]
    )
    assert dict(collect_sorted_rows(cleaning.normalize_contigs(contigs_df))) == expected


def test_drops_only_scaffolds_and_mitochondrial_contig(spark):
    contigs = ["GL000192.1", "Un_GL1", "Un_gl1", "MT", "M", "X"]
    calls_df = make_df(
        spark, "chrom string, failure_reasons string", [(name, "") for name in contigs]
    )
    assert collect_sorted_rows(cleaning.filter_primary_contigs(calls_df), "chrom") == [
        ("M",),
        ("Un_gl1",),
        ("X",),
    ]
    assert collect_sorted_rows(cleaning.unknown_contig_calls(calls_df), "chrom") == [
        ("M",),
        ("Un_gl1",),
    ]


def test_artifact_filter_matches_substrings_and_keeps_nulls(spark):
    passing_reasons = [None, "", "STRAND_ARTIFACT", "normal_lod"]
    artifact_reasons = ["normal_lod,strand_artifact", "xstrand_artifactx"]
    calls_df = make_df(
        spark, "failure_reasons string", zip(passing_reasons + artifact_reasons)
    )
    assert collect_sorted_rows(cleaning.filter_artifact_reasons(calls_df)) == list(
        zip(passing_reasons)
    )


def test_duplicate_curated_key_labels_all_alleles_without_adding_rows(spark):
    schema = "chrom string, pos bigint, sample_id string, alt string"
    calls_df = make_df(
        spark, schema, [("1", 5, "a", "C"), ("1", 5, "a", "T"), ("1", 5, "A", "G")]
    )
    curated_df = make_df(spark, schema, [("1", 5, "a", "G"), ("1", 5, "a", "G")])
    labelled_df = cleaning.label_curated_calls(calls_df, curated_df)
    assert collect_sorted_rows(labelled_df, "alt", "is_real_keep") == [
        ("C", 1),
        ("G", 0),
        ("T", 1),
    ]


def test_noise_filter_drops_only_uncurated_keep_calls(spark):
    expected = [(None, 0), ("KEEP", 1), ("REJECT", 0), ("REJECT", 1)]
    calls_df = make_df(
        spark, "judgement string, is_real_keep int", [("KEEP", 0), *expected]
    )
    assert collect_sorted_rows(cleaning.drop_training_noise(calls_df)) == expected


def test_imputes_column_mean_or_zero_if_all_null(spark):
    df = make_df(
        spark,
        "a double, b double",
        [(a, None) for a in (1.0, 1.0, 4.0, None, math.nan)],
    )
    imputed_df = features.impute_column_means(df, ["a", "b"])
    assert collect_sorted_rows(imputed_df) == [
        (a, 0.0) for a in (1.0, 1.0, 2.0, 2.0, 4.0)
    ]


def test_imputation_can_be_fitted_on_separate_dataframe(spark):
    df = make_df(spark, "a double", zip([1.0, 100.0, None]))
    imputed_df = features.impute_column_means(df, ["a"], fit_on=df.filter("a < 50"))
    assert collect_sorted_rows(imputed_df) == [(1.0,), (1.0,), (100.0,)]


@pytest.mark.parametrize(
    ("feature", "problem"), [("depth", "absent"), ("gene", "not numeric")]
)
def test_rejects_missing_or_non_numeric_feature(spark, feature, problem):
    enriched_df = make_df(
        spark, ", ".join(f"{name} string" for name in (*CALL_ID_COLUMNS, "gene")), []
    )
    with pytest.raises(InputError, match=f"{feature} are {problem}"):
        features.project_model_features(enriched_df, [feature])
