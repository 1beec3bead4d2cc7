"""Standardize, filter, deduplicate and label raw variant calls, and extract their sites."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.functions.contigs import is_excluded, is_primary, normalize_contig
from somasift.functions.numbers import nan_to_null
from somasift.operators.joins import join_lookup
from somasift.schemas import (
    CALL_COLUMNS,
    CALLER_RENAMES,
    CALLER_TYPES,
    LABEL,
    SAMPLE_LOCUS_KEY,
    SITE_KEY,
    VARIANT_KEY,
)

# Variant caller failure reasons that indicate a technical artifact. Calls rejected for any other
# reason are assumed to be germline and are kept as the negative class.
ARTIFACT_REASONS = (
    "clustered_read_position",
    "fstar_tumor_lod",
    "nearby_gap_events",
    "seen_in_panel_of_normals",
    "poor_mapping_region_alternate_allele_mapq",
    "poor_mapping_region_mapq0",
    "possible_contamination",
    "strand_artifact",
    "triallelic_site",
)

CALL_CLASSES = ("somatic", "noise", "germline")


def normalize_contigs(df: DataFrame) -> DataFrame:
    """Normalize `chrom` so that join keys match across data sources."""
    return df.withColumn("chrom", normalize_contig("chrom"))


def standardize_calls(raw_calls: DataFrame) -> DataFrame:
    """Rename key columns, normalize contigs, and map NaN to null and null failure reasons to ''."""
    score_columns = [name for name, dtype in CALLER_TYPES.items() if dtype == "double"]
    return raw_calls.withColumnsRenamed(CALLER_RENAMES).withColumns(
        {
            "chrom": normalize_contig("chrom"),
            "failure_reasons": F.expr("coalesce(failure_reasons, '')"),
            **{name: nan_to_null(name) for name in score_columns},
        }
    )


def contains_artifact_reason(
    column: str, reasons: Sequence[str] = ARTIFACT_REASONS
) -> Column:
    """Return whether the column contains any of `reasons` as a substring; false for null."""
    text = F.coalesce(column, F.lit(""))
    return reduce(
        operator.or_, (F.contains(text, F.lit(name)) for name in reasons), F.lit(False)
    )


def filter_primary_contigs(calls: DataFrame) -> DataFrame:
    """Drop calls on unplaced scaffolds and on the mitochondrial genome."""
    return calls.filter(~is_excluded())


def filter_artifact_reasons(
    calls: DataFrame, reasons: Sequence[str] = ARTIFACT_REASONS
) -> DataFrame:
    """Drop calls that the variant caller rejected as technical artifacts."""
    return calls.filter(~contains_artifact_reason("failure_reasons", reasons))


def passes_filters() -> Column:
    """Return whether a standardized call is on a primary contig and is not an artifact."""
    return is_primary() & ~contains_artifact_reason("failure_reasons")


def passing_calls(calls: DataFrame) -> DataFrame:
    """Return the standardized calls that pass the filters, including duplicates."""
    return calls.filter(passes_filters())


def unknown_contig_calls(calls: DataFrame) -> DataFrame:
    """Return non-artifact calls whose contig is not excluded but has no genomic sort order."""
    return filter_artifact_reasons(filter_primary_contigs(calls.filter(~is_primary())))


def union_sample_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` and deduplicate, treating nulls as equal."""
    return df.select(*columns).distinct()


def clean_calls(calls: DataFrame) -> DataFrame:
    """Filter and deduplicate standardized calls."""
    return distinct_rows(passing_calls(calls), CALL_COLUMNS)


def curated_keys(maf: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each curated mutation's locus and sample, dropping null keys but not duplicates."""
    return maf.select(
        normalize_contig("chromosome").alias("chrom"),
        F.col("start_position").alias("pos"),
        F.col("tumor_sample_barcode").alias("sample_id"),
        *extra_columns,
    ).filter("chrom IS NOT NULL AND pos IS NOT NULL AND sample_id IS NOT NULL")


def label_curated_calls(
    calls: DataFrame, curated: DataFrame, scout: DataFrame | None = None
) -> DataFrame:
    """Label each call 1 if its sample has a curated mutation at the same locus, otherwise 0.

    See `join_lookup` for how `scout` is used to detect skew.
    """
    positives = distinct_rows(curated, SAMPLE_LOCUS_KEY).withColumn(LABEL, F.lit(1))
    labelled = join_lookup(calls, positives, SAMPLE_LOCUS_KEY, scout=scout)
    return labelled.selectExpr(*calls.columns, f"coalesce({LABEL}, 0) AS {LABEL}")


def call_class() -> Column:
    """Classify curated calls as somatic, other `KEEP` calls as noise and the rest as germline."""
    return F.expr(f"""
        CASE WHEN {LABEL} = 1 THEN 'somatic'
             WHEN judgement = 'KEEP' THEN 'noise'
             ELSE 'germline' END""")


def is_noise() -> Column:
    """Return whether the variant caller kept a call that curation did not confirm; never null."""
    return F.expr(f"judgement <=> 'KEEP' AND {LABEL} = 0")


def drop_training_noise(df: DataFrame) -> DataFrame:
    """Keep somatic and germline rows. Noise belongs to neither class and would contaminate both."""
    return df.filter(~is_noise())


def distinct_sites(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate calls to one row per site, with the minimum `ref` and the call count."""
    sites = calls.groupBy(*by, *SITE_KEY).agg(
        F.expr("min(ref) AS ref"), F.expr("count(*) AS n_calls")
    )
    return sites.select(*by, *VARIANT_KEY, "n_calls")
