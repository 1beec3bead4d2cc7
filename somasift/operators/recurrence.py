"""Recurrence statistics for a cohort's calls by site, gene and population database."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from somasift.operators.calling import count_samples
from somasift.operators.cleaning import CALL_CLASSES, call_class
from somasift.operators.intervals import containing_regions, covered_bases
from somasift.operators.joins import join_lookup
from somasift.operators.population import (
    multiallelic_only_variants,
    join_population_af,
    record_frequencies,
)
from somasift.schemas import (
    LABEL,
    LOCUS_KEY,
    SAMPLE_LOCUS_KEY,
    SAMPLE_SITE_KEY,
    SITE_KEY,
    POPULATION_SOURCES,
    VARIANT_KEY,
)
from somasift.session import run_concurrently
from somasift.sources.scratch import materialize


def recurrent_sites(labelled: DataFrame, records: DataFrame) -> DataFrame:
    """Return sites in at least two samples, with per-class sample counts and population evidence."""
    sample_sites = labelled.groupBy(*SAMPLE_SITE_KEY).agg(
        F.expr("min(ref) AS ref"),
        F.expr(f"max({LABEL}) = 1 AS somatic"),
        F.expr("bool_or(judgement <=> 'KEEP') AS kept"),
    )
    sites = sample_sites.groupBy(*SITE_KEY).agg(
        F.expr("min(ref) AS ref"),
        F.expr("count(*) AS n_samples"),
        F.expr("count_if(somatic) AS n_somatic"),
        F.expr("count_if(NOT somatic AND kept) AS n_noise"),
        F.expr("count_if(NOT somatic AND NOT kept) AS n_germline"),
    )
    records_by_variant = (
        record_frequencies(records).filter("present = 1").groupBy(*VARIANT_KEY)
    )
    population_stats = records_by_variant.agg(
        F.expr("count(DISTINCT source) AS n_sources"),
        F.expr("max(if(source = 'gnomad', af, NULL)) AS gnomad_af"),
    )
    return join_lookup(
        sites.filter("n_samples >= 2"), population_stats, VARIANT_KEY
    ).select(
        *VARIANT_KEY,
        "n_samples",
        (F.col("n_samples") / count_samples(labelled)).alias("sample_share"),
        "n_somatic",
        "n_noise",
        "n_germline",
        F.expr("coalesce(n_sources, 0) AS n_sources"),
        "gnomad_af",
    )


def source_overlap(labelled: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Count calls and sites per call class and combination of databases containing the site."""
    sites = (
        labelled.withColumn("call_class", call_class())
        .groupBy(*SITE_KEY)
        .agg(
            F.expr("min(ref) AS ref"),
            *(
                F.expr(f"count_if(call_class = '{name}') AS {name}")
                for name in CALL_CLASSES
            ),
        )
    )
    combinations = (
        join_population_af(sites, frequencies)
        .unpivot(list(POPULATION_SOURCES), list(CALL_CLASSES), "call_class", "n_calls")
        .filter("n_calls > 0")
        .groupBy("call_class", *POPULATION_SOURCES)
        .agg(F.expr("sum(n_calls) AS n_calls"), F.expr("count(*) AS n_sites"))
    )
    # The window is cheap: each call class partition has at most 16 rows.
    return combinations.selectExpr(
        "*", "n_calls / sum(n_calls) OVER (PARTITION BY call_class) AS class_share"
    )


def count_missed_multiallelic_sites(calls: DataFrame, records: DataFrame) -> DataFrame:
    """Return, per source, the cohort's sites in multiallelic records that an exact join misses."""
    sites = calls.groupBy(*SITE_KEY).agg(
        F.expr("min(ref) AS ref"), F.expr("count(DISTINCT sample_id) AS n_samples")
    )
    return join_lookup(
        multiallelic_only_variants(records), sites, VARIANT_KEY, "inner"
    ).select("source", *VARIANT_KEY, "n_records", "n_samples", "af")


def count_calls_in_genes(labelled: DataFrame, regions: DataFrame) -> DataFrame:
    """Count the bases, sites, samples and curated mutations within each gene's regions."""
    calls, gene_lengths = run_concurrently(
        labelled.sparkSession,
        lambda: materialize(labelled.select(*SAMPLE_SITE_KEY, LABEL)),
        lambda: covered_bases(regions, ["gene"]),
    )
    genes = materialize(containing_regions(calls, regions, ["gene"]))

    def group_by_gene(*keys: str) -> GroupedData:
        return join_lookup(
            calls.select(*keys).distinct(), genes, LOCUS_KEY, "inner"
        ).groupBy("gene")

    site_counts = group_by_gene(*SITE_KEY).agg(F.expr("count(*) AS n_sites"))
    sample_counts = group_by_gene(*SAMPLE_LOCUS_KEY, LABEL).agg(
        F.expr("count(DISTINCT sample_id) AS n_samples"),
        F.expr(f"sum({LABEL}) AS n_curated"),
    )
    return (
        gene_lengths.join(site_counts, "gene", "left")
        .join(sample_counts, "gene", "left")
        .fillna(0)
    )
