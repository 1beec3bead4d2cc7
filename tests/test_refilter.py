from somasift.operators import refilter
from tests.support import make_df, collect_sorted_rows

PASSING_FEATURES = {
    "t_alt_count": 3,
    "gnomad_af": 0.05,
    "log_like_rna": -2.6,
    "log_like_dna": None,
}
RECOUNT = {
    "realigned_alt_count": 3,
    "dedup_alt_count": None,
    "edited": 0,
    "noncoding": 0,
}
ANNOTATION = {"gene": "IGF1", "variant_class": "Silent", "ref_context": "ATTCTTA"}

CASES = [
    ({}, None),
    (dict.fromkeys([*PASSING_FEATURES, *ANNOTATION]), None),
    ({"realigned_alt_count": 2, "dedup_alt_count": 2}, "realignment"),
    ({"dedup_alt_count": 2}, "duplicates"),
    ({"log_like_rna": -2.5}, "panel"),
    ({"log_like_dna": -1}, "panel"),
    ({"gnomad_af": 0.051}, "population"),
    ({"noncoding": 1}, "noncoding"),
    ({"edited": 1}, "rna_editing"),
    ({"gene": "PTENP1"}, "pseudogene"),
    ({"gene": "ptenp1"}, None),
    ({"t_alt_count": 2}, "few_alt_reads"),
    ({"gene": "IGHV3-23"}, "immunoglobulin"),
    ({"ref_context": "ACGCTTT"}, "signal_leakage"),
]


def test_call_is_removed_by_first_matching_filter(spark):
    rows = [
        PASSING_FEATURES | RECOUNT | ANNOTATION | overrides for overrides, _ in CASES
    ]

    def make_input_df(data_type: str, columns: dict):
        schema = ", ".join(["pos bigint", *(f"{name} {data_type}" for name in columns)])
        values = [
            (pos, *(row[name] for name in columns)) for pos, row in enumerate(rows)
        ]
        return make_df(spark, schema, values).selectExpr(
            "*", "'1' AS chrom", "'T' AS alt"
        )

    literal_exprs = "'C' AS ref", "'s' AS sample_id", "1 AS is_real_keep", "1 AS pred"
    predictions_df = make_input_df("double", PASSING_FEATURES).selectExpr(
        "*", *literal_exprs
    )
    recounts_df = make_input_df("bigint", RECOUNT).selectExpr("*", "'s' AS sample_id")
    flags_df = recounts_df.selectExpr("pos", "noncoding AS classification_to_remove")
    evidence_df = refilter.join_filter_evidence(
        refilter.aggregate_call_measurements(
            refilter.with_raw_measurements(predictions_df)
        ),
        predictions_df,
        make_input_df("string", ANNOTATION).join(flags_df, "pos"),
        recounts_df,
        recounts_df.filter("edited = 1"),
        make_df(spark, "gene string", [["PTENP1"]] * 2),
    )
    result_df = refilter.refilter_calls(
        evidence_df, refilter.FilterThresholds(strict=True)
    )
    assert collect_sorted_rows(result_df, "pos", "removed_by") == list(
        enumerate(name for _, name in CASES)
    )
