from somasift.operators import population
from tests.support import make_df, collect_sorted_rows

RECORDS_SCHEMA = (
    "source string, chrom string, pos bigint, ref string, alt string, info string"
)
SITES_SCHEMA = "chrom string, pos bigint, ref string, alt string"


def test_allele_frequency_is_parsed_with_source_specific_rules(spark):
    cases = [
        ("dbsnp", "RS=7;CAF=0.97,0.03;COMMON", 1, 0.03),
        ("dbsnp", "CAF=1,.", 1, None),
        ("dbsnp", "CAF=1;AF=0.2", 0, None),
        ("esp", "MAF=1.0,2.0,12.5", 1, 12.5),
        ("gnomad", "AF_afr=0.9;MAF=0.8;AF=3e-04;AF=0.5", 1, 0.0003),
        ("gnomad", "AF;AF=0", 1, 0.0),
        ("gnomad", "AF=;AF=0.5", 1, None),
        ("thousand", "AF=0.1,0.2", 1, None),
        ("thousand", None, 0, None),
    ]
    records_df = make_df(
        spark,
        RECORDS_SCHEMA,
        [(case[0], "1", pos, "A", "C", case[1]) for pos, case in enumerate(cases)],
    )
    actual = collect_sorted_rows(
        population.extract_population_af(records_df), "pos", "present", "af"
    )
    assert actual == [(pos, *case[2:]) for pos, case in enumerate(cases)]


def test_site_intersection_requires_exact_ref_and_alt_match(spark):
    alleles = [("A", "C"), ("A", "C"), ("G", "C"), ("A", "C,T")]
    records_df = make_df(
        spark, RECORDS_SCHEMA, [("esp", "1", 5, ref, alt, None) for ref, alt in alleles]
    )
    sites_df = make_df(spark, SITES_SCHEMA, [("1", 5, "A", "C")])
    matched_df = population.intersect_population_sites(records_df, sites_df)
    assert collect_sorted_rows(matched_df, "ref", "alt") == [("A", "C"), ("A", "C")]


def test_deduplicates_variants_keeping_max_frequency(spark):
    records_df = make_df(
        spark,
        RECORDS_SCHEMA,
        [("gnomad", "1", 5, "A", "C", f"AF=0.{n}") for n in (1, 3, 2)],
    )
    sites_df = make_df(spark, SITES_SCHEMA, [("1", 5, "A", "C"), ("1", 6, "A", "C")])
    joined_df = population.join_population_af(
        sites_df, population.frequencies_by_variant(records_df)
    )
    assert collect_sorted_rows(joined_df, "pos", "gnomad", "gnomad_af", "esp") == [
        (5, 1, 0.3, 0),
        (6, 0, None, 0),
    ]


def test_multiallelic_only_variants_excludes_alleles_with_biallelic_record(spark):
    alt_info_pairs = [("C,T", "CAF=0.7,0.2,0.1"), ("C", "CAF=0.8,0.2")]
    records_df = make_df(
        spark,
        RECORDS_SCHEMA,
        [("dbsnp", "1", 5, "A", alt, info) for alt, info in alt_info_pairs],
    )
    assert collect_sorted_rows(
        population.multiallelic_only_variants(records_df), "alt", "af"
    ) == [("T", 0.1)]
