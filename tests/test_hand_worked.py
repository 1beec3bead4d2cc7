"""Test reports against hand-calculated values for a synthetic cohort of nine calls."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from somasift.operators.annotation import FIELD_NAMES
from somasift.plans import calling, insights, quality, resources
from somasift.schemas import INPUT_TYPES
from tests.support import collect_sorted_rows, override_inputs, write_input

CALL_FIELDS = """cancer_type tumor_name contig position ref_allele alt_allele t_alt_count judgement
          failure_reasons"""
CURATED_FIELDS = "chromosome start_position tumor_sample_barcode"
RECORD_FIELDS = "file_name chrom pos ref alt info"


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


# Forest n is a single split on t_alt_count > n, so a call with k alt reads gets k - 1 votes.
STUMPS = [
    node
    for n in range(1, 6)
    for node in table(
        "node_id model_no tree_no depth feature_no threshold left_id right_id p_somatic",
        (3 * n, n, 1, 0, 2, n, 3 * n + 1, 3 * n + 2, 0.25),
        (3 * n + 1, n, 1, 1, 0, 0, 3 * n + 1, 3 * n + 1, 0),
        (3 * n + 2, n, 1, 1, 0, 0, 3 * n + 2, 3 * n + 2, 1),
    )
]

TABLES = {
    "call_stats": table(
        CALL_FIELDS,
        ("lung", "A", "chr1", 2, "C", "T", 6, "KEEP", None),
        ("lung", "A", "1", 2, "C", "T", 6, "KEEP", None),
        ("lung", "A", "1", 3, "G", "A", 4, "KEEP", None),
        ("lung", "A", "1", 7, "T", "G", 1, "REJECT", "normal_lod"),
        ("lung", "A", "MT", 1, "A", "C", 1, "REJECT", "normal_lod, strand_artifact"),
        ("lung", "A", "1", 8, "G", "T", 1, "REJECT", "strand_artifact"),
        ("lung", "A", "Un", 1, "A", "C", 1, "KEEP", None),
        ("skin", "B", "1", 2, "C", "T", 5, "REJECT", "normal_lod"),
        ("skin", "B", "1", 5, "A", "AT", 2, "KEEP", None),
    ),
    "curated_maf": table(
        CURATED_FIELDS,
        *[("1", 2, "A"), ("1", 9, "B")] * 2,
        ("chr1", 5, "B"),
        ("1", 8, "A"),
        ("MT", 1, "A"),
        ("1", 2, "a"),
    ),
    "population_vcf": table(
        RECORD_FIELDS,
        ("gnomad_x", "chr1", 2, "C", "T", "AF_x=9;AF=0.25;AF=0.5;DP=7;COMMON"),
        ("dbsnp_x", "1", 2, "C", "T", "CAF=0.9,0.1"),
        ("dbsnp_x", "1", 7, "T", "G,TA,*", "."),
        ("gnomad_parsed", "1", 3, "G", "A", "AF=1"),
        ("esp_x", "1", 9, "TA", "GC", "MAF=;AC"),
    ),
    "annotated_vcf": table(
        RECORD_FIELDS,
        *[("a.vcf", "1", 2, "C", "T", "FUNCOTATION=[G1|Silent]")] * 2,
        ("a.vcf", "1", 3, "G", "A", "FUNCOTATION=[G2|Silent]"),
    ),
    "vcf_headers": table(
        "file_name line_no line",
        ("a.vcf", 1, f'##INFO=<"Has: {"|".join(FIELD_NAMES.values())}">'),
    ),
    "panel_histogram": table(
        "panel chrom_no pos bins",
        ("RNA", 1, 2, [3, 7, 0, 0, 0, 0, 0, 0]),
        ("RNA", 1, 3, [0, 8, 1, 0, 0, 0, 0, 0]),
        ("DNA", 1, 2, [0, 5, 0, 0, 0, 0, 0, 0]),
    ),
    "gene_features": table(
        "chrom start_pos end_pos gene variant_class priority",
        ("1", 1, 3, "G1", "Exon", 1),
        ("1", 2, 4, "G1", "Exon", 1),
        ("1", 5, 6, "G1", "Intron", 2),
        ("1", 3, 7, "G2", "Intron", 2),
        ("2", 1, 6, "G3", "Exon", 1),
    ),
    "ref_tiles": table("chrom tile seq", ("1", 0, "ACGTNacgta")),
    "feature_matrix": table(
        "t_ref_count is_somatic", (3, 1), (2, 1), (2, 0), (1, 0), (None, 0), (9, None)
    ),
    "saved_forests": STUMPS,
}

EXPECTED = {
    resources.pivot_info_fields: [
        ("dbsnp", "1", 2, "C", "T", None, "0.9,0.1", None, None, None, None, False, 1),
        ("dbsnp", "1", 7, "T", "G,TA,*", None, None, None, None, None, None, False, 0),
        ("esp", "1", 9, "TA", "GC", None, None, "", None, None, None, False, 2),
        ("gnomad", "1", 2, "C", "T", "0.25", None, None, None, None, "7", True, 4),
    ],
    resources.classify_variant_type: [
        ("1", 2, "C", "T", "SNP", 0, 2),
        ("1", 7, "T", "G", "SNP", 0, 1),
        ("1", 7, "T", "TA", "INS", 1, 1),
        ("1", 9, "TA", "GC", "DNP", 0, 1),
    ],
    quality.audit_cohort: [
        ("annotation_keeps_rows", 5, 7, False),
        ("bins_sum_to_panel_size", 3, 2, False),
        ("dna_panel_covers_loci", 4, 1, False),
        ("enough_training_samples", 100, 2, False),
        ("every_sample_has_fold", 2, 2, True),
        ("one_call_per_key", 5, 5, True),
        ("one_population_record", 2, 2, True),
        ("rna_panel_covers_loci", 4, 2, False),
    ],
    quality.filter_funnel_by_sample: [
        ("A", 7, 1, 1, 1, 1, 3, 1, 1, 1),
        ("B", 2, 0, 0, 0, 0, 2, 1, 0, 1),
    ],
    quality.failure_reason_counts: [
        ("lung", "normal_lod", False, 2, 1, 1, 2 / 7),
        ("lung", "strand_artifact", True, 2, 1, 1, 2 / 7),
        ("skin", "normal_lod", False, 1, 1, 1, 0.5),
    ],
    quality.lost_curated_mutations: [
        ("1", 2, "a", "unknown_sample", 1),
        ("1", 8, "A", "artifact_filter", 1),
        ("1", 9, "B", "never_called", 2),
        ("MT", 1, "A", "other_contig", 1),
    ],
    quality.reference_allele_check: [("A", 3, 2, 1, 0, 1 / 3), ("B", 2, 1, 0, 1, 0.0)],
    quality.substitution_spectrum: [
        ("germline", "C>T", "ACG", 1, 0.5),
        ("germline", "T>G", "ATG", 1, 0.5),
        ("noise", "C>T", "ACG", 1, 1.0),
        ("somatic", "C>T", "ACG", 1, 1.0),
    ],
    quality.site_recurrence: [("1", 2, "C", "T", 2, 1.0, 1, 0, 1, 2, 0.25)],
    quality.gene_overlap_counts: [
        ("G1", 6, 3, 2, 2),
        ("G2", 5, 3, 2, 1),
        ("G3", 6, 0, 0, 0),
    ],
    quality.population_source_overlap: [
        ("germline", 0, 0, 0, 0, 1, 1, 0.5),
        ("germline", 1, 0, 0, 1, 1, 1, 0.5),
        ("noise", 0, 0, 0, 0, 1, 1, 1.0),
        ("somatic", 0, 0, 0, 0, 1, 1, 0.5),
        ("somatic", 1, 0, 0, 1, 1, 1, 0.5),
    ],
    calling.vote_threshold_curve: [
        ("caller", 3, 2, 1, 0, 0, 2 / 3, 1.0),
        ("votes_1", 4, 2, 1, 1, 0, 0.5, 1.0),
        ("votes_2", 3, 1, 1, 1, 1, 1 / 3, 0.5),
        ("votes_3", 3, 1, 1, 1, 1, 1 / 3, 0.5),
        ("votes_4", 2, 1, 0, 1, 1, 0.5, 0.5),
        ("votes_5", 1, 1, 0, 0, 1, 1.0, 0.5),
    ],
    calling.gene_mutation_recurrence: [
        ("G1", 2, 1, 2, 1.0, 2, 1),
        ("G2", 1, 1, 1, 0.5, 1, 2),
    ],
    calling.somatic_burden_per_sample: [
        ("A", 2, 2, 1, 10, 2e5),
        ("B", 1, 1, 0, 10, 1e5),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name in INPUT_TYPES:
        write_input(data_dir / f"{name}.parquet", name, TABLES.get(name, []))
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, data):
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: collect_sorted_rows(job(spark, data)), job)
            for job in EXPECTED
        }


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(job, results):
    assert results[job].result() == approx_rows(EXPECTED[job])


def test_feature_separation_counts_ties_as_half(spark, data):
    separation_df = quality.feature_separation(spark, data).filter(
        "feature IN ('t_ref_count', 'esp')"
    )
    assert collect_sorted_rows(separation_df) == [
        ("esp", 0, 0, None, None, None),
        ("t_ref_count", 2, 2, 2.5, 1.5, 0.875),
    ]


def test_box_plot_statistics_for_five_samples(spark, data, tmp_path):
    # One letter per call: f = true positive, w = false positive, m = false negative.
    outcomes = {"a": "wm", "b": "fw", "c": "fwm", "d": "fffw", "e": "f"}
    cases = [
        (sample, pos, code)
        for sample, codes in outcomes.items()
        for pos, code in enumerate(codes, 1)
    ]
    calls = [
        ("", sample, "1", pos, "A", "C", 9 * (code != "m"), "REJECT", "")
        for sample, pos, code in cases
    ]
    curated = [("1", pos, sample) for sample, pos, code in cases if code != "w"]
    inputs = override_inputs(
        data,
        tmp_path,
        call_stats=table(CALL_FIELDS, *calls),
        curated_maf=table(CURATED_FIELDS, *curated),
    )
    assert collect_sorted_rows(
        calling.score_distribution(spark, inputs)
    ) == approx_rows(
        [
            ("precision", 5, 0.55, 0.5, 0.5, 0.75, 0.5, 1, 1),
            ("recall", 5, 0.7, 0.5, 1, 1, 0, 1, 0),
        ]
    )


def test_only_split_feature_has_nonzero_contribution(spark, data):
    contributions_df = insights.explain_somatic_calls(spark, data)
    assert contributions_df.count() == 3 * 31
    assert collect_sorted_rows(
        contributions_df.filter("contribution <> 0")
    ) == approx_rows(
        [
            ("1", 2, "T", "A", "t_alt_count", 6, 0.75, 0.25, 1.0),
            ("1", 2, "T", "B", "t_alt_count", 5, 0.55, 0.25, 0.8),
            ("1", 3, "A", "A", "t_alt_count", 4, 0.35, 0.25, 0.6),
        ]
    )
